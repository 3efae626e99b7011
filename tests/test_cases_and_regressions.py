"""Hand-written rows for result regressions, the case library and similar cases.

All rows here are made up for the tests."""

import datetime as dt
from functools import partial

from clusterlens.operators import cases, monitoring
from clusterlens.plans import jobs, queries
from support import data_dir

T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
DAY = 86_400


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def results(spark):
    nan, inf = float("nan"), float("inf")
    amounts = {"same": (100.0, 100.0 + 1e-8), "cent": (1.0, 1.01), "nan": (nan, nan), "was_nan": (nan, 1.0), "inf": (inf, 1.0), "null": (None, None), "was_null": (None, 0.0)}
    rows = [(1, side, key, v, 1, "a", T0) for key, pair in amounts.items() for side, v in zip(("before", "after"), pair, strict=True)]
    rows += [(2, "before", "gone", 1.0, 1, "a", T0), (2, "after", "new", 1.0, 1, "a", T0), (2, "after", "new", 1.0, 1, "a", T0), (2, "later", "x", 1.0, 1, "a", T0)]
    rows += [(3, "before", "k", 1.0, 1, "a", T0), (3, "after", "k", 1.0, None, "a ", at(1)), (3, "before", "twice", 1.0, 1, None, T0), (3, "before", "twice", 1.0, 1, None, T0), (3, "after", "twice", 1.0, 1, None, T0)]
    rows += [(4, "before", None, 1.0, 1, "a", T0), (4, "after", None, 1.0, 1, "a", T0)]
    return spark.createDataFrame(rows, "check_id long, side string, row_key string, amount double, items long, label string, latest timestamp")


def test_each_regression_query_gets_a_verdict(spark, tmp_path):
    paths = jobs.run_result_regression(spark, results(spark), str(tmp_path / "out"))
    assert dict(map(tuple, spark.read.parquet(paths["verdicts"]).collect())) == {1: "fail", 2: "fail", 3: "fail", 4: "pass"}


def symptoms(spark):
    errors = [("a", at(0), "OOM"), ("a", at(-DAY), "SKEW"), ("a", at(-DAY - 1), "TRUST"), ("a", at(1), "TRUST"), ("a", at(-5), "UNKNOWN"), ("a", at(-6), "UNKNOWN")]
    probes = [("a", at(-1), "port", False), ("a", at(-2), "port", False), ("a", at(-1), "kinit", True), ("b", at(0), "kvno", None)]
    return (
        spark.createDataFrame(errors, "host string, ts timestamp, error_code string"),
        spark.createDataFrame(probes, "host string, ts timestamp, probe string, ok boolean"),
    )


def test_case_library_holds_each_solved_incident_once(spark, tmp_path):
    stages = [(1, 0, " Report", "a"), (1, 7200, "RECORD ", "a"), (1, 9000, "record", "a"), (2, 0, "report", "b"), (2, 3600, "record", "b"), (3, 0, "fix", "a")]
    events = spark.createDataFrame([(i, at(s), stage, host) for i, s, stage, host in stages], "incident_id long, ts timestamp, stage string, host string")
    found = cases.solved_cases(monitoring.solved_incidents(events, "2026-03-31 00:00:00"), *symptoms(spark))
    add = partial(jobs.add_cases, spark, root=str(tmp_path / "library"))
    add(found.where("incident_id = 2"))
    add(found)
    got = {r["incident_id"]: (r["hours_to_close"], r["errors"], r["error_codes"], r["top_code"], r["root_cause"] is None, r["failed_probes"]) for r in add(found).collect()}
    assert got == {1: (2.0, 4, ["OOM", "SKEW"], "OOM", False, ["port"]), 2: (1.0, 0, [], None, True, [])}
    assert add(found).count() == 2


def brute_force(opened, library, k=3):
    """Every incident with every case."""
    for incident, codes in opened:
        pairs = [(len(set(codes) & set(c)) / len({*codes, *c} or {0}), closed, case) for case, c, closed in library]
        best = sorted((-s, -closed, case) for s, closed, case in pairs if s > 0)[:k]
        yield from ((incident, rank, case, -s) for rank, (s, _, case) in enumerate(best, 1))


def test_similar_cases_are_those_of_a_full_comparison(spark):
    codes = ["DNS", "KVNO", "OOM", "SKEW"]
    subsets = [[c for i, c in enumerate(codes) if n >> i & 1] for n in range(16)]
    library = [(100 + i, subsets[i * 7 % 16], i * 5 % 11) for i in range(60)]
    opened = [(i, subsets[i % 16]) for i in range(20)]
    table = spark.createDataFrame(
        [(i, c, at(closed), "t", "r", "f") for i, c, closed in library],
        "incident_id long, error_codes array<string>, closed_at timestamp, top_code string, root_cause string, fix string",
    )
    got = cases.similar_cases(spark.createDataFrame(opened, "incident_id long, error_codes array<string>"), table)
    assert sorted(map(tuple, got.select("incident_id", "rank", "case_id", "similarity").collect())) == sorted(brute_force(opened, library))


def test_written_reports_run_on_tables_with_odd_rows(spark):
    for report in (queries.result_regression_run, queries.case_library_run, queries.similar_cases):
        assert report(spark, data_dir("odd")).count() >= 0
