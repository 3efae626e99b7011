"""Approximate reports meet their error bounds; learned models meet their quality bar."""

import math

from pyspark.sql import functions as F

from clusterlens.operators import logs, sketches
from clusterlens.plans import queries
from support import data_dir


def test_distinct_principals_within_bound(spark):
    base = data_dir("sf0.01")
    est = queries.distinct_principals_approx(spark, base)
    ev = logs.distinct_events(spark.read.parquet(f"{base}/service_logs.parquet"), ["host", "ts", "principal"])
    exact = ev.where(F.col("principal").isNotNull()).groupBy("host", F.to_date("ts").alias("day")).agg(
        F.count_distinct("principal").alias("exact")
    )
    rows = est.join(exact, ["host", "day"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r.principals_est is not None and r.exact is not None
        assert abs(r.principals_est - r.exact) <= max(2, 0.05 * r.exact)


def test_distinct_principals_sketches_start_small(spark):
    """Many quiet hosts: a full-size sketch for each host and day would take 12 KB of shuffle and memory."""
    logs_ = spark.range(20_000).select(
        F.concat(F.lit("h"), (F.col("id") % 10_000).cast("string")).alias("host"), F.timestamp_seconds(F.lit(0)).alias("ts"),
        F.when(F.col("id") < 10_000, "").otherwise("p").alias("principal"),
    )
    est = sketches.distinct_principals_approx(logs_)
    assert est.where("principals_est = 2").count() == 10_000
    plan = est._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


def test_heavy_principals_guarantees(spark):
    base = data_dir("sf0.01")
    got = {r.principal: r.est_events for r in queries.heavy_principals_approx(spark, base).collect()}
    ev = logs.distinct_events(spark.read.parquet(f"{base}/service_logs.parquet"), ["principal"]).where(F.col("principal").isNotNull())
    counts = {r.principal: r["count"] for r in ev.groupBy("principal").count().collect()}
    n = sum(counts.values())
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, e in got.items():
        assert counts[p] <= e <= counts[p] + 0.001 * n


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_probe_latency_quantiles_rank_error(spark):
    base = data_dir("sf0.01")
    probes = spark.read.parquet(f"{base}/probe_results.parquet").where(F.col("latency_ms").isNotNull())
    by_probe = {}
    for r in probes.select("probe", "latency_ms").collect():
        by_probe.setdefault(r.probe, []).append(float(r.latency_ms))
    for r in queries.probe_latency_quantiles(spark, base).collect():
        vals = by_probe[r.probe]
        assert r.runs == len(vals)
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert _rank_ok(vals, q, got)


def test_error_classifier_held_out_accuracy(spark):
    base = data_dir("sf0.01")
    out = queries.error_message_classifier(spark, base).cache()
    n = out.count()
    right = out.where(F.col("true_code") == F.col("predicted_code")).count()
    assert n > 0 and right / n >= 0.95
    assert out.where(F.pmod("event_id", F.lit(5)) != 0).count() == 0


def test_error_examples_sample_laws(spark):
    base = data_dir("sf0.01")
    sample = queries.error_examples_sample(spark, base).cache()
    classified = queries.classify_errors(spark, base)
    assert sample.count() == sample.select("event_id").distinct().count()
    assert sample.join(classified, ["event_id", "error_code"], "left_anti").count() == 0
    sizes = {r.error_code: r["count"] for r in classified.groupBy("error_code").count().collect()}
    got = {r.error_code: r["count"] for r in sample.groupBy("error_code").count().collect()}
    assert got == {c: min(5, n) for c, n in sizes.items()}


def test_forecast_beats_yesterday_on_held_out_day(spark):
    """Forecast day 30 from days up to 29 and compare with the true counts of day 30."""
    from clusterlens.operators import models

    base = data_dir("sf0.1")
    classified = queries.classify_errors(spark, base)
    hosts = spark.read.parquet(f"{base}/hosts.parquet")
    fc = models.error_volume_forecast(classified, hosts, "2026-03-29")
    actual = models.daily_error_series(classified, hosts).where(F.col("day") == F.lit("2026-03-30").cast("date"))
    naive = models.daily_error_series(classified, hosts).where(F.col("day") == F.lit("2026-03-29").cast("date"))
    j = (
        fc.join(actual.select("cluster", "error_code", F.col("errors").alias("y")), ["cluster", "error_code"])
        .join(naive.select("cluster", "error_code", F.col("errors").alias("y0")), ["cluster", "error_code"])
        .agg(F.avg(F.abs(F.col("forecast") - F.col("y"))).alias("mae"), F.avg(F.abs(F.col("y0") - F.col("y"))).alias("naive"))
        .first()
    )
    assert j.mae <= j.naive


def test_host_anomaly_model_scores_every_host_with_history(spark):
    base = data_dir("sf0.01")
    out = queries.host_anomaly_model(spark, base).cache()
    assert out.count() == out.select("host").distinct().count()
    assert out.where(F.col("score") < 0).count() == 0


def test_template_families_cover_every_template(spark):
    base = data_dir("sf0.01")
    fam = queries.log_template_clustering(spark, base)
    tmpl = queries.message_templates(spark, base)
    assert fam.count() == tmpl.count()
    assert fam.groupBy("family_id").agg(F.countDistinct("signature").alias("n")).where("n > 1").count() == 0


def test_findings_history_follows_the_runs(spark):
    """Open, refresh and close findings exactly as two nightly runs say; merging a run again changes nothing."""
    import datetime as dt

    from clusterlens.operators import fleet
    from clusterlens.plans import jobs
    from clusterlens.session import work_path

    base = data_dir("sf0.01")
    tables = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in queries.FLEET_INPUTS}
    runs = queries.HISTORY_RUNS
    found = []
    root = work_path(spark, "history_test")
    for as_of in runs:
        f = fleet.fleet_doctor(*[tables[n] for n in queries.FLEET_INPUTS], as_of)
        found.append({(r.check, r.host, r.subject) for r in f.select("check", "host", "subject").distinct().collect()})
        jobs.write_findings_history(spark, root, f, as_of)
    again = fleet.fleet_doctor(*[tables[n] for n in queries.FLEET_INPUTS], runs[-1])
    jobs.write_findings_history(spark, root, again, runs[-1])
    hist = {(r.check, r.host, r.subject): r for r in jobs.read_findings_history(spark, root).collect()}
    first, second = found
    t0, t1 = (dt.datetime.fromisoformat(a) for a in runs)
    assert set(hist) == first | second
    for key, r in hist.items():
        if key in first and key in second:
            assert (r.first_seen, r.last_seen, r.closed_at, r.runs) == (t0, t1, None, 2)
        elif key in first:
            assert (r.first_seen, r.last_seen, r.closed_at, r.runs) == (t0, t0, t1, 1)
        else:
            assert (r.first_seen, r.last_seen, r.closed_at, r.runs) == (t1, t1, None, 1)
