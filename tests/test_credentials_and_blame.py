"""Hand-written rows for expiring credentials, key changes and blamed hosts.

All rows here are made up for the tests."""

import datetime as dt

from clusterlens.operators import audits, logs

NOW = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
EVENTS = "event_id long, ts timestamp, ingested_at timestamp, host string, level string, principal string, message string"
TICKETS = "kind string, principal string, service string, flags string, starts_at timestamp, ends_at timestamp, renew_until timestamp"


def at(hours):
    return NOW + dt.timedelta(hours=hours)


def event(i, hours, host, principal=None, message=""):
    return i, at(hours), at(hours), host, "INFO", principal, message


def test_jobs_losing_credentials(spark):
    runs = spark.createDataFrame(
        [(1, "h", "ann", None, False), (2, "h", "bob", None, False), (3, "h", "ann", None, True), (4, "h", "ann", NOW, False)],
        "run_id long, host string, run_as string, ended_at timestamp, has_keytab boolean",
    )
    tickets = spark.createDataFrame(
        [
            ("TGT", "ann@A", "s", "FR", at(-1), at(1), at(9)), ("TOKEN", "ann@B", "s", "F", at(0), at(2), at(20)),
            ("SERVICE", "ann@A", "s", "F", at(-1), at(50), None), ("TGT", "ann@A", "s", "R", at(-2), at(0), at(99)),
            ("TGT", "ann/x@A", "s", "F", at(-1), at(60), None), ("TGT", "Bob@A", "s", "F", at(-1), at(60), None),
        ],
        TICKETS,
    )
    got = audits.jobs_losing_credentials(runs, tickets, "2026-03-31 00:00:00").collect()
    assert {(r["run_id"], r["credentials"], r["seconds_left"]) for r in got} == {(1, 2, 9 * 3600.0), (2, 0, None)}


def test_key_change_plan(spark):
    keytabs = spark.createDataFrame([("a", "h1", "/k"), ("a", "h1", "/k"), ("a", "h2", "/k"), ("b", "h1", "/k")], "principal string, host string, path string")
    tickets = spark.createDataFrame([("TGT", "u@A", "a", "", at(-1), at(1), None), ("TGT", "u@A", "a", "", at(-2), at(0), None)], TICKETS)
    events = [event(h, h - 24, f"h{h % 3}", "a") for h in range(24) if h not in (5, 7)]
    events += [event(0, -24, "h0", "a"), event(90, 0, "h9", "a"), event(91, -24 * 30 - 1, "h9", "b"), event(92, -1, "h9", "c")]
    got = audits.key_change_plan(keytabs, tickets, spark.createDataFrame(events, EVENTS), "2026-03-31 00:00:00")
    rows = {r["principal"]: (r["keytabs"], r["live_tickets"], r["active_hosts"], r["last_used"] is None, r["quiet_hour"]) for r in got.collect()}
    assert rows == {"a": (2, 1, 3, False, 5), "b": (1, 0, 0, True, 0)}


def test_blamed_hosts(spark):
    events = spark.createDataFrame(
        [
            event(1, 0, "h1", message="Retrying  connection to H9.example.org:88, slow response 5 ms from h3"), event(1, 0, "h1", message="Retrying connection to h9"),
            event(2, 0, "h2", message="warn: slow response 31 ms\\tfrom h9".replace("\\t", "\t")), event(3, 0, "h9", message="retrying connection to h9"),
            event(4, 0, "h2", message="slow response x ms from h3"), event(5, 0, "h1", message="retrying connection to h7"),
        ],
        EVENTS,
    )
    classified = spark.createDataFrame([("h9",), ("h9",), ("h1",)], "host string")
    hosts = spark.createDataFrame([("h9", "c")], "host string, cluster string")
    got = {tuple(r) for r in logs.blamed_hosts(events, classified, hosts).collect()}
    assert got == {("h9", "c", 1, 1, 2, 2), ("h7", None, 1, 0, 1, 0)}
