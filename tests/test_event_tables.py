"""Event tables and streams on hand-written deliveries. All rows are made up for the tests."""

import datetime as dt

import pytest

from clusterlens.operators import logs
from clusterlens.plans import jobs
from clusterlens.streaming import monitors

SCHEMA = """event_id bigint, ts timestamp, ingested_at timestamp, host string, component string, level string,
    principal string, kvno int, flow_id bigint, message string"""


def at(minutes):
    return dt.datetime(2026, 3, 10, 12, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def delivery(spark, *rows):
    """Events from (id, minute it happened, minute it arrived[, level, message])."""
    full = [(*r, "ERROR", "text")[:5] for r in rows]
    return spark.createDataFrame([(i, at(ts), at(got), "h1", "hive", level, None, None, None, text) for i, ts, got, level, text in full], SCHEMA)


def current(spark, table):
    rows = jobs.read_event_table(spark, table).collect()
    return {r["event_id"]: (r["first_ingested_at"].minute, r["deliveries"], r["level"]) for r in rows}


def test_event_table_counts_each_delivery_once(spark, tmp_path):
    table = str(tmp_path / "events")
    first = delivery(spark, (1, 0, 5, "INFO"), (1, 0, 5, "INFO"), (2, 59, 9))
    jobs.append_deliveries(first.where("false"), table)
    assert current(spark, table) == {}
    jobs.append_deliveries(first, table)
    jobs.append_deliveries(delivery(spark, (1, 0, 7, "WARN"), (2, 59, 4), (3, 61, 8)), table)
    want = {1: (5, 2, "INFO"), 2: (4, 2, "ERROR"), 3: (8, 1, "ERROR")}
    assert current(spark, table) == want
    # Part of a batch that was stopped, then the whole batch again.
    jobs.append_deliveries(first.where("event_id = 2"), table)
    jobs.append_deliveries(first, table)
    assert current(spark, table) == want
    assert jobs.read_event_table(spark, table).where("hour = '2026-03-10-13'").count() == 1


def test_event_stream_keeps_the_earliest_copy(spark, tmp_path):
    folder, sink, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))

    def run():
        events = monitors.read_event_stream(spark, folder, delivery(spark).schema)
        monitors.start_event_dedup(events, sink, checkpoint, available_now=True).awaitTermination()
        rows = monitors.read_deduplicated(spark, sink).collect()
        return sorted((r["event_id"], r["ingested_at"].minute, r["level"]) for r in rows)

    delivery(spark, (1, 0, 9, "WARN"), (1, 0, 6, "INFO"), (2, 0, 7)).coalesce(1).write.parquet(f"{folder}/a")
    assert run() == [(1, 6, "INFO"), (2, 7, "ERROR")]
    delivery(spark, (2, 0, 3, "FATAL"), (1, 0, 50), (3, 0, 8)).coalesce(1).write.parquet(f"{folder}/b")
    assert run() == run() == [(1, 6, "INFO"), (2, 3, "FATAL"), (3, 8, "ERROR")]


def test_cause_tree_has_a_total_with_and_without_errors(spark):
    events = delivery(
        spark, (1, 0, 0, "error", "Clock  SKEW\ttoo great"), (2, 0, 0, " FATAL", "clock skew too great"), (3, 0, 0, "ERROR", "strange"), (4, 0, 0, "INFO", "http 401")
    )
    tree = logs.root_cause_tree(logs.classify_errors(events))
    got = {(r["node_level"], r["category"], r["error_code"], r["component"]): (r["errors"], r["share"]) for r in tree.collect()}
    assert got == {
        (0, None, None, None): (3, 1.0),
        (1, "environment", None, None): (2, 2 / 3), (2, "environment", "SKEW", None): (2, 2 / 3), (3, "environment", "SKEW", "hive"): (2, 2 / 3),
        (1, None, None, None): (1, 1 / 3), (2, None, "UNKNOWN", None): (1, 1 / 3), (3, None, "UNKNOWN", "hive"): (1, 1 / 3),
    }
    (total,) = logs.root_cause_tree(logs.classify_errors(events.where("event_id = 4"))).collect()
    assert (total["node_level"], total["errors"], total["share"]) == (0, 0, None)


@pytest.mark.parametrize(("exclude", "matches"), [(None, {13, 17}), ("again", {13})])
def test_search_returns_matches_with_context(spark, exclude, matches):
    texts = {13: "Lost Ticket", 17: "lost ticket again"}
    events = delivery(spark, *((10 + i, i, 9, "INFO", texts.get(10 + i, f"line {i}")) for i in range(9)), (13, 3, 20, "INFO", "Lost Ticket"))
    got = logs.search_logs(events, "lost ticket", before=1, after=1, exclude=exclude).collect()
    assert {r["event_id"] for r in got if r["is_match"]} == matches
    assert sorted(r["event_id"] for r in got) == sorted({m + d for m in matches for d in (-1, 0, 1)})
    assert {r["event_id"]: r["message"] for r in got}[13] == "Lost Ticket"
