"""Values that held at a time, and events that used an old key. All rows are made up for the tests."""

import datetime as dt
import random

from clusterlens.operators import audits
from clusterlens.operators.sequences import as_of


def at(seconds):
    return None if seconds is None else dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_rows_get_the_latest_state_of_their_key(spark):
    rng = random.Random(1)
    states = [(key, t, rng.choice([None, f"{key}{t}"])) for key in "ab" for t in rng.sample(range(-400, 400), 12)]
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([None, *range(-500, 500)])) for i in range(400)]
    table = spark.createDataFrame([(i, k, at(t), "own") for i, k, t in rows], "id int, user string, ts timestamp, value string").drop("value")
    known = spark.createDataFrame([(k, at(t), v) for k, t, v in states], "user string, ts timestamp, state string")
    want = {}
    for i, key, t in rows:
        earlier = [(s, v) for k, s, v in states if k == key and t is not None and s <= t]
        want[i] = max(earlier, key=lambda e: e[0])[1] if earlier else None
    for seconds in (7, 100, 3600):
        got = {r["id"]: r["state"] for r in as_of(table, known, ["user"], "state", chunk_seconds=seconds).collect()}
        assert got == want
    assert {r["state"] for r in as_of(table, known.where("false"), ["user"], "state").collect()} == {None}


def test_old_keys_are_counted_for_every_change_that_was_current(spark):
    rng = random.Random(2)
    # Key versions whose times go back and forth, as on a KDC that was restored.
    keys = [(f"p{p}", k, t) for p in range(4) for k, t in enumerate(rng.sample(range(1000), 6), 1)]
    events = [(i, f"p{rng.randrange(5)}", rng.choice([None, 1, 2, 3, 4, 6]), rng.randrange(1100), f"h{rng.randrange(3)}", rng.choice(["ERROR", "info", None])) for i in range(500)]
    table = spark.createDataFrame([("kdc01", p, k, at(t)) for p, k, t in keys], "kdc string, principal string, kvno int, changed_at timestamp")
    logs = spark.createDataFrame(
        [(i, p, k, at(t), at(t), h, level) for i, p, k, t, h, level in events],
        "event_id long, principal string, kvno int, ts timestamp, ingested_at timestamp, host string, level string",
    )
    until = {(p, k): t for p, k, t in keys}
    want = {}
    for p, k, t in keys:
        if k >= 2:
            own = [e for e in events if e[1] == p and e[2] and e[2] < k and t <= e[3] < until.get((p, k + 1), 10**9)]
            want[p, k] = (len(own), sum(e[5] == "ERROR" for e in own), len({e[4] for e in own}))
    got = {(r["principal"], r["kvno"]): (r["old_key_events"], r["error_events"], r["hosts"]) for r in audits.key_rotation_impact(table, logs).collect()}
    assert got == want
