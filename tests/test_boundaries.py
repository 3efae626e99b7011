"""Hand-built rows at the edges of each rule, and ordered operators checked against a
plain Python walk with chunks small enough that every boundary is crossed.

All rows here are made up for the tests."""

import datetime as dt
import random


from pyspark.sql import functions as F

from clusterlens.operators import audits, graph, logs, monitoring

T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
ASOF = "2026-03-31 00:00:00"
EVENT_SCHEMA = (
    "event_id bigint, ts timestamp, ingested_at timestamp, host string, component string, level string, "
    "principal string, kvno int, flow_id bigint, message string"
)


def events(spark, rows):
    """rows: (event_id, seconds after T0, host, level, message)."""
    data = [
        (eid, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + 1), h, "hive", lvl, None, None, None, msg)
        for eid, s, h, lvl, msg in rows
    ]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def test_clock_skew_edges(spark):
    hosts = spark.createDataFrame([("a", 300.0), ("b", -300.001), ("c", None)], "host string, clock_offset_s double")
    got = {r.host: r.status for r in audits.audit_clock_skew(hosts).collect()}
    assert got == {"a": "ok", "b": "skewed", "c": "unknown"}


def test_keytab_mode_forms(spark):
    rows = [("h", p, m, "x@R", 1, "aes", T0) for p, m in [("/a", "400"), ("/b", "0400"), ("/c", "600"), ("/d", "r--------"), ("/e", None), ("/f", " 400 ")]]
    kt = spark.createDataFrame(rows, "host string, path string, mode string, principal string, kvno int, enctype string, exported_at timestamp")
    got = {r.path: r.status for r in audits.audit_keytab_modes(kt).collect()}
    assert got == {"/a": "ok", "/b": "ok", "/c": "bad_mode", "/d": "bad_mode", "/e": "unknown", "/f": "ok"}


def test_kvno_statuses(spark):
    kt = spark.createDataFrame(
        [("h", "/k", "p1@R", 2), ("h", "/k", "p1@R", 3), ("h", "/k", "p2@R", 2), ("h", "/k", "p3@R", 4), ("h", "/k", "p4@R", 1)],
        "host string, path string, principal string, kvno int",
    )
    keys = spark.createDataFrame(
        [("kdc01", p, 3, T0) for p in ["p1@R", "p2@R", "p3@R"]] + [("kdc01", "p1@R", 9, T0 + dt.timedelta(days=60))],
        "kdc string, principal string, kvno int, changed_at timestamp",
    )
    got = {r.principal: r.status for r in audits.audit_kvno(kt, keys, ASOF).collect()}
    assert got == {"p1@R": "ok", "p2@R": "stale", "p3@R": "ahead", "p4@R": "not_in_kdc"}


def test_long_jobs_exactly_seven_days(spark):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame(
        [(1, "h", "u", start, start + dt.timedelta(days=7), False), (2, "h", "u", start, start + dt.timedelta(days=7, seconds=1), False),
         (3, "h", "u", start, None, True), (4, "h", "u", start, None, False)],
        "run_id bigint, host string, run_as string, started_at timestamp, ended_at timestamp, has_keytab boolean",
    )
    got = {r.run_id: r.status for r in audits.audit_long_jobs(runs, ASOF).collect()}
    assert got == {1: "ok", 2: "needs_keytab", 3: "ok", 4: "needs_keytab"}


def test_java_versions(spark):
    hosts = spark.createDataFrame(
        [("a", "1.8.0_92", False), ("b", "1.8.0_152", False), ("c", "17.0.9", None), ("d", "8u131", True),
         ("e", "1.8.0_141-b15", None), ("f", "1.7.0", False), ("g", None, False)],
        "host string, java_version string, jce_policy boolean",
    )
    got = {r.host: (r.java_major, r.java_update, r.status) for r in audits.audit_jce(hosts).collect()}
    assert got == {
        "a": (8, 92, "needs_policy"), "b": (8, 152, "ok"), "c": (17, None, "ok"), "d": (8, 131, "ok"),
        "e": (8, 141, "unknown"), "f": (None, None, "unknown"), "g": (None, None, "unknown"),
    }


def test_ticket_expired_at_end_instant(spark):
    asof = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
    t = spark.createDataFrame(
        [(1, asof - dt.timedelta(hours=1), asof, asof + dt.timedelta(days=1), "FRIA"),
         (2, asof - dt.timedelta(hours=1), asof + dt.timedelta(minutes=30), asof + dt.timedelta(days=1), " r i "),
         (3, asof + dt.timedelta(hours=1), asof + dt.timedelta(hours=5), None, None)],
        "ticket_id bigint, starts_at timestamp, ends_at timestamp, renew_until timestamp, flags string",
    )
    got = {r.ticket_id: (r.status, r.renewable, r.can_renew) for r in audits.ticket_status(t, ASOF).collect()}
    assert got == {1: ("expired", True, False), 2: ("expiring", True, True), 3: ("not_yet_valid", None, False)}


def test_known_bug_version_order(spark):
    hosts = spark.createDataFrame([("a", "2.3.9"), ("b", "2.3.10"), ("c", "2.3.10.1"), ("d", "x.1"), ("e", "3.1.2")], "host string, hive_version string")
    got = sorted((r.host, r.bug_id) for r in audits.match_known_bugs(hosts).collect())
    assert got == [("a", "DEMO-1"), ("e", "DEMO-2"), ("e", "DEMO-3")]


def test_principal_parsing(spark):
    kt = spark.createDataFrame(
        [("h1", "hive/_HOST@R"), ("h1", "alice@R"), ("h1", "alice"), ("h1", "a/b/c@R"), ("zz", "hive/_HOST@R")],
        "host string, principal string",
    )
    hosts = spark.createDataFrame([("h1", "H1.Example.com.")], "host string, fqdn string")
    got = {(r.host, r.principal): (r.primary, r.instance, r.realm, r.expanded, r.valid) for r in audits.parse_principals(kt, hosts).collect()}
    assert got[("h1", "hive/_HOST@R")] == ("hive", "h1.example.com", "R", True, True)
    assert got[("h1", "alice@R")] == ("alice", None, "R", False, True)
    assert got[("h1", "alice")][-1] is False
    assert got[("h1", "a/b/c@R")][-1] is False
    assert got[("zz", "hive/_HOST@R")] == (None, None, None, True, False)


def test_classification_priority_and_spacing(spark):
    ev = events(spark, [(1, 0, "h", "ERROR", "GSS: No   Valid\tCredentials: CLOCK SKEW too great"), (2, 1, "h", " fatal ", "x"),
                        (3, 2, "h", "INFO", "clock skew too great"), (4, 3, "h", None, "oops")])
    got = {r.event_id: r.error_code for r in logs.classify_errors(ev).collect()}
    assert got == {1: "SKEW", 2: "UNKNOWN"}


def test_trust_paths_directed(spark):
    keys = spark.createDataFrame([("kdc01", "krbtgt/B@A", 1, T0), ("kdc01", "krbtgt/C@B", 1, T0), ("kdc01", "krbtgt/A@A", 1, T0)],
                                 "kdc string, principal string, kvno int, changed_at timestamp")
    got = {(r.src_realm, r.dst_realm): r.hops for r in graph.trust_paths(keys).collect()}
    assert got == {("A", "B"): 1, ("B", "C"): 1, ("A", "C"): 2}


def test_incidents_merge_exactly_gap_apart(spark):
    ev = events(spark, [(1, 0, "h", "ERROR", "e"), (2, 1800, "h", "ERROR", "e"), (3, 3601, "h", "ERROR", "e"), (4, 100, "h", "INFO", "ok")])
    got = sorted((r.errors,) for r in monitoring.incident_sessions(ev, 1800).collect())
    assert got == [(1,), (2,)]


def test_alert_four_errors_then_success(spark):
    ev = events(spark, [(i, i, "h", "ERROR", "e") for i in range(1, 5)] + [(5, 5, "h", "INFO", "ok")])
    got = sorted((r.event_id, r.state) for r in monitoring.alert_transitions(ev).collect())
    assert got == [(3, "firing"), (5, "resolved")]


def _random_events(seed, n=400, hosts=3):
    rnd = random.Random(seed)
    rows = []
    for eid in range(1, n + 1):
        s = rnd.randint(0, 6 * 3600)
        level = rnd.choice(["ERROR", "ERROR", "error", "INFO", None, "FATAL", "WARN"])
        msg = "java.lang.OutOfMemoryError" if rnd.random() < 0.05 else "work"
        rows.append((eid, s, f"h{rnd.randint(1, hosts)}", level, msg))
    return rows


def _is_err(level):
    return level is not None and level.strip().upper() in ("ERROR", "FATAL")


def test_chunked_alerts_and_incidents_match_a_plain_walk(spark):
    rows = _random_events(7)
    ev = events(spark, rows).union(events(spark, rows[:50]))  # repeated deliveries
    by_host = {}
    for eid, s, h, lvl, _ in rows:
        by_host.setdefault(h, []).append((s, eid, _is_err(lvl)))
    want_alerts, want_incidents = set(), set()
    for h, seq in by_host.items():
        seq.sort()
        run, firing = 0, False
        for s, eid, err in seq:
            if err:
                run += 1
                if not firing and run == 3:
                    firing = True
                    want_alerts.add((h, eid, "firing"))
            else:
                if firing:
                    want_alerts.add((h, eid, "resolved"))
                firing, run = False, 0
        errs = [s for s, _, err in seq if err]
        start, count, prev = None, 0, None
        for s in errs:
            if prev is None or s - prev > 600:
                if start is not None:
                    want_incidents.add((h, start, count))
                start, count = s, 0
            count += 1
            prev = s
        if start is not None:
            want_incidents.add((h, start, count))
    for chunk in (60, 777, 3600 * 24):
        got = {(r.host, r.event_id, r.state) for r in monitoring.alert_transitions(ev, 3, chunk_seconds=chunk).collect()}
        assert got == want_alerts
        inc = monitoring.incident_sessions(ev, 600, chunk_seconds=chunk).collect()
        got_inc = {(r.host, int((r.started_at - T0.replace(tzinfo=None)).total_seconds()), r.errors) for r in inc}
        assert got_inc == want_incidents


def test_search_context_matches_a_plain_walk(spark):
    rows = _random_events(11, n=300)
    ev = events(spark, rows)
    by_key = {}
    for eid, s, h, _, msg in rows:
        by_key.setdefault(h, []).append((s, eid, "outofmemoryerror" in msg.lower()))
    want = set()
    for seq in by_key.values():
        seq.sort()
        for i, (_, _, m) in enumerate(seq):
            if m:
                for j in range(max(0, i - 2), min(len(seq), i + 3)):
                    want.add(seq[j][1])
    got = {r.event_id for r in logs.search_logs(ev, "OutOfMemoryError", 2, 2).collect()}
    assert got == want


def test_probe_flapping_across_chunks(spark):
    rnd = random.Random(3)
    rows = [(i, T0 + dt.timedelta(seconds=rnd.randint(0, 20000)), "h", "kinit", rnd.choice([True, False, None]), True, 5, None) for i in range(200)]
    probes = spark.createDataFrame(rows, "probe_id bigint, ts timestamp, host string, probe string, ok boolean, process_alive boolean, latency_ms int, detail string")
    seq = sorted((r[1], r[0], r[4]) for r in rows if r[4] is not None)
    flips = sum(1 for a, b in zip(seq, seq[1:]) if a[2] != b[2])
    for chunk in (100, 3600):
        r = monitoring.probe_flapping(probes, chunk_seconds=chunk).first()
        assert (r.runs, r.flips) == (len(seq), flips)


def test_rerun_adds_a_version_and_keeps_earlier_output(spark, tmp_path):
    from clusterlens.plans import jobs

    root = tmp_path / "logs"
    (root / "h1" / "var" / "log").mkdir(parents=True)
    (root / "h1" / "var" / "log" / "a.log").write_text("2026-03-01 00:00:00,000 ERROR [hdfs] clock skew too great\njunk\n")
    out = str(tmp_path / "out")
    first = jobs.ingest_logs(spark, str(root), out)
    second = jobs.ingest_logs(spark, str(root), out)
    assert first != second
    assert len(jobs.committed_versions(spark, f"{out}/lines")) == 2
    rows = sorted((r.line_no, r.parsed, r.level) for r in jobs.read_ingested(spark, out).collect())
    assert rows == [(1, True, "ERROR"), (2, False, None)]


def test_alert_segments_compose(spark):
    """Alerts over two time segments, carrying each host's run, equal alerts over all events."""
    rows = _random_events(13, n=500)
    ev = events(spark, rows).select("event_id", "host", "ts", F.coalesce(F.upper(F.trim("level")).isin("ERROR", "FATAL"), F.lit(False)).alias("err"))
    whole, _ = monitoring.alert_segment(ev, 3)
    cut = T0 + dt.timedelta(hours=3)
    first, carry = monitoring.alert_segment(ev.where(F.col("ts") < cut), 3)
    second, _ = monitoring.alert_segment(ev.where(F.col("ts") >= cut), 3, carry)
    got = {tuple(r) for r in first.unionByName(second).collect()}
    assert got == {tuple(r) for r in whole.collect()}


def test_generic_parser_keeps_unmatched_lines(spark):
    raw = spark.createDataFrame([("2026-03 x",), ("junk",), ("2026-13 y",)], "line string")
    got = [(r.parsed, r.year, r.month) for r in logs.parse_logs(raw, r"^(\d{4})-(\d{2})", [("year", "int"), ("month", "int")]).collect()]
    assert got == [(True, 2026, 3), (False, None, None), (True, 2026, 13)]


def test_search_exclude_and_context_per_component(spark):
    rows = [(1, 0, "h", "ERROR", "OutOfMemoryError in worker"), (2, 1, "h", "INFO", "a"), (3, 2, "h", "INFO", "b"),
            (4, 3, "h", "INFO", "c"), (5, 4, "h", "ERROR", "OutOfMemoryError expected in test")]
    ev = events(spark, rows)
    got = {r.event_id: r.is_match for r in logs.search_logs(ev, "outofmemoryerror", 1, 1, exclude="expected").collect()}
    assert got == {1: True, 2: False}
