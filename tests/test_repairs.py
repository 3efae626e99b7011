"""Hand-written rows for keyed diffs, policies, long host chains, KDC outages and stuck queries.

All rows here are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from clusterlens.operators import audits, graph, logs

T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_long_chain_of_hosts_is_one_group(spark):
    names = [f"h{i:04d}" for i in range(1000)]
    random.Random(1).shuffle(names)
    edges = spark.createDataFrame([*zip(names, names[1:], strict=False), ("x", "x"), ("y", None)], "src string, dst string")
    groups = {r["node"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert groups == dict.fromkeys(names, "h0000") | {"x": "x"}


def test_less_than_rule_counts_text_as_a_violation(spark):
    rows = [("a", "kdc", "age", "5"), ("b", "kdc", "age", "abc"), ("c", "kdc", "age", "50")]
    configs = spark.createDataFrame(rows, "host string, component string, key string, value string")
    got = {r["host"]: r["status"] for r in audits.audit_config(configs, [("kdc", "age", "lt", "10")]).collect()}
    assert got == {"a": "ok", "b": "violation", "c": "violation"}


EVENTS = "event_id long, ts timestamp, ingested_at timestamp, host string, component string, level string, flow_id long, principal string, message string"


def kdc_event(i, seconds, host, message, level="INFO"):
    return i, at(seconds), at(seconds + 1), host, "kdc", level, None, None, message


def test_kdc_outages(spark):
    rows = [
        kdc_event(1, 0, "k1", "AS_REP x"), kdc_event(2, 3500, "k1", "AS_REQ x"), kdc_event(3, 3550, "k2", "TGS_REQ x"),
        kdc_event(4, 3650, "k1", "AS_REQ x"), kdc_event(4, 3650, "k1", "AS_REQ x"), kdc_event(5, 3700, "k2", "AS_REP x"),
        kdc_event(6, 3800, "k1", "AS_REQ x"), kdc_event(7, 3810, "k1", "AS_REQ x"), kdc_event(8, 3900, "k1", "AS_REQ x", "ERROR"),
        kdc_event(9, 4000, "k9", "AS_REQ x"), kdc_event(10, 4030, "k9", "AS_REQ x"), kdc_event(11, 4060, "k9", "AS_REQ x"),
    ]
    hosts = spark.createDataFrame([("k1", "c"), ("k2", "c")], "host string, cluster string")
    got = logs.kdc_outages(spark.createDataFrame(rows, EVENTS), hosts).withColumn("s", F.unix_timestamp("started_at") - int(T0.timestamp()))
    got = got.withColumn("e", F.unix_timestamp("ended_at") - int(T0.timestamp()))
    assert {(r["cluster"], r["s"], r["e"], r["requests"], r["kdcs"]) for r in got.collect()} == {("c", 3500, 3700, 3, 2), (None, 4000, None, 3, 1)}


def test_messages_stay_behind_when_only_a_value_of_theirs_is_needed(spark):
    events = spark.createDataFrame([kdc_event(1, 0, "k1", "AS_REQ x")], EVENTS)
    for report in (logs.log_volume_daily, logs.auth_funnel, logs.kdc_request_rate, logs.classify_errors):
        plan = report(events)._jdf.queryExecution().optimizedPlan().toString()
        assert "min_by" in plan and "message, message#" not in plan
