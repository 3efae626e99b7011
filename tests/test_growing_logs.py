"""Following log files that grow in pieces of any size. All log lines are made up for the tests."""

import os
import random

import pytest

from clusterlens.sources.growing import Piece, _lines, follow_log_files, last_line_end
from clusterlens.streaming.follow import read_followed, start_log_follow

HEADS = ["2026-03-10 12:00:{:02d},000 ERROR [hive] failed {}", "2026-03-10T12:00:{:02d}Z info kdc: issued {}"]


def made_up_log(rng, lines):
    out = []
    for i in range(lines):
        kind = rng.randrange(5)
        out.append(HEADS[kind].format(i % 60, i) if kind < 2 else rng.choice(["", "\tat Frame.run", "日志 é", "junk\r"]))
    return out


def plain_events(lines):
    """{line number: (message, trace)} of a file."""
    events, current = {}, None
    for number, line in enumerate(lines, 1):
        if line.startswith("2026"):
            current = number
            events[current] = (line.split("] ")[-1].split(": ")[-1], [])
        elif current:
            events[current][1].append(line.removesuffix("\r"))
    return {n: (message, "\n".join(trace) if trace else None, len(trace)) for n, (message, trace) in events.items()}


def test_events_do_not_depend_on_where_pieces_end(spark, tmp_path):
    rng = random.Random(1)
    logs = {f"h{i}/var/log/{name}.log": made_up_log(rng, n) for i, (name, n) in enumerate([("a", 60), ("b", 1), ("c", 25), ("d", 0)])}
    logs["h1/var/log/b.log"] = ["only junk"]
    data = {name: "".join(f"{line}\n" for line in lines).encode() for name, lines in logs.items()}
    root, sink, checkpoint = (str(tmp_path / n) for n in ("logs", "out", "checkpoint"))
    cuts = {name: [0, *sorted(rng.randrange(len(d) + 1) for _ in range(3)), len(d)] for name, d in data.items()}
    for step in range(4):
        for name, content in data.items():
            path = os.path.join(root, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "ab") as file:
                file.write(content[cuts[name][step] : cuts[name][step + 1]])
        # Each run resumes from the checkpoint of the one before.
        query = start_log_follow(follow_log_files(spark, root, part_bytes=200), sink, checkpoint, available_now=True)
        query.awaitTermination()
    last = max(int(name.split("=")[1]) for name in os.listdir(f"{sink}/open"))
    got = {}
    for r in read_followed(spark, sink, last).collect():
        events = got.setdefault(r["host"] + r["path"], {})
        assert r["line_no"] not in events
        events[r["line_no"]] = (r["message"], r["trace"], r["trace_lines"])
    assert got == {name: events for name, lines in logs.items() if (events := plain_events(lines))}
    unowned = spark.read.parquet(f"{sink}/quarantine").where("host = 'h1'").collect()
    assert [r["line"] for r in unowned if r["path"].endswith("b.log")] == ["only junk"]


@pytest.mark.parametrize("part", [1, 2, 3, 7, 100])
def test_parts_share_the_lines_of_a_file(tmp_path, part):
    content = b"ab\n\ncdefg\nh\n\n\nlast"
    path = tmp_path / "x"
    path.write_bytes(content)
    found = []
    with open(path, "rb") as file:
        assert last_line_end(file, len(content)) == len(content) - 4
        for at in range(0, len(content), part):
            found += [line for *_, line in _lines(file, Piece("h/x", at, min(at + part, len(content)), at == 0))]
    assert found == content.decode().split("\n")
