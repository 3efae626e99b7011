"""Monitoring: failure rates, alert state, incidents, probes and troubleshooting stages.

Ordered per-host logic (alerts, incidents, probe flapping) runs in time chunks
(see :mod:`clusterlens.operators.sequences`): windows are per (key, chunk) and
only a one-row-per-chunk summary crosses chunk boundaries, so a host holding a
large share of the events is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.functions.text import is_error_level
from clusterlens.functions.time import seconds_between, ts_lit, utc_day, utc_hour
from clusterlens.operators.logs import distinct_events, error_events
from clusterlens.operators.selection import exact_percentiles
from clusterlens.operators.sequences import DEFAULT_CHUNK_SECONDS, chunk_window, summary_window, time_bucket
from clusterlens.session import written

_BEFORE = Window.unboundedPreceding


def failure_rates(service_logs: DataFrame, by: Sequence[str] = ("host",), window: str = "1 day",
                  slide: str | None = "6 hours") -> DataFrame:
    """Events, errors and error ratio per key over tumbling or sliding event-time windows.

    Window starts are multiples of ``slide`` since the epoch; each event falls in
    ``window / slide`` windows. Counting is a partial aggregation, so hot keys
    are combined map-side.
    """
    ev = distinct_events(service_logs, ["event_id", *by, "ts", "level"])
    w = F.window("ts", window, slide) if slide else F.window("ts", window)
    agg = ev.groupBy(*by, w.alias("w")).agg(
        F.count("*").alias("events"), F.count_if(is_error_level(F.col("level"))).alias("errors")
    )
    return agg.select(
        *by,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "events",
        "errors",
        (F.col("errors") / F.col("events")).alias("error_ratio"),
    )


def alert_segment(ev: DataFrame, n: int = 3, carry: DataFrame | None = None,
                  chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Alert transitions of one segment of events, and each host's state after it.

    ``ev`` has one row per event with host, event_id, ts and a boolean ``err``.
    ``carry`` gives, per host, the length of the run of errors the host ended
    the previous segment with (``run``, capped at ``n``; ``n`` means firing).
    Returns (transitions, end state with ``run`` per host seen in the segment).

    The alert state only depends on the length of the current run of errors:
    firing is the n-th error of a run, resolved is the event right after a run
    of at least n errors. Run lengths come from the position of the last
    non-error event, a running maximum that is carried across chunks.
    """
    keys = ["host"]
    w = chunk_window(keys, ["ts", "event_id"])
    staged = ev.withColumn("_chunk", time_bucket(F.col("ts"), chunk_seconds)).withColumn("_rn", F.row_number().over(w))
    staged = staged.select(
        "*",
        F.max(F.when(~F.col("err"), F.col("_rn"))).over(w.rowsBetween(_BEFORE, 0)).alias("_ne_upto"),
        F.max(F.when(~F.col("err"), F.col("_rn"))).over(w.rowsBetween(_BEFORE, -1)).alias("_ne_before"),
    )
    summary = staged.groupBy(*keys, "_chunk").agg(
        F.count("*").alias("_n"), F.max(F.when(~F.col("err"), F.col("_rn"))).alias("_ne_rn")
    )
    sw = summary_window(keys).rowsBetween(_BEFORE, -1)
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_n").over(sw), F.lit(0)))
    summary = summary.withColumn("_carry", F.max(F.col("_offset") + F.col("_ne_rn")).over(sw))
    summary = summary.withColumn("_last_ne", F.col("_offset") + F.col("_ne_rn"))
    if carry is not None:
        summary = summary.join(carry.select("host", F.col("run").alias("_r0")), "host", "left")
    else:
        summary = summary.withColumn("_r0", F.lit(0))
    summary = summary.withColumn("_r0", F.coalesce("_r0", F.lit(0)))
    joined = staged.join(summary.select(*keys, "_chunk", "_offset", "_carry", "_r0"), [*keys, "_chunk"])
    pos = F.col("_offset") + F.col("_rn")
    last_ne = F.greatest(F.col("_offset") + F.col("_ne_upto"), F.col("_carry"))
    prev_ne = F.greatest(F.col("_offset") + F.col("_ne_before"), F.col("_carry"))
    run = F.when(last_ne.isNotNull(), pos - last_ne).otherwise(pos + F.col("_r0"))
    run_before = F.when(prev_ne.isNotNull(), pos - 1 - prev_ne).otherwise(pos - 1 + F.col("_r0"))
    state = (
        F.when(F.col("err") & (run == n), "firing")
        .when(~F.col("err") & (run_before >= n), "resolved")
    )
    transitions = joined.select("host", "event_id", "ts", state.alias("state")).where(F.col("state").isNotNull())
    end = summary.groupBy("host").agg(
        F.sum("_n").alias("_total"), F.max("_last_ne").alias("_last"), F.max("_r0").alias("_r0")
    )
    end_run = F.when(F.col("_last").isNotNull(), F.col("_total") - F.col("_last")).otherwise(F.col("_total") + F.col("_r0"))
    return transitions, end.select("host", F.least(end_run, F.lit(n)).cast("int").alias("run"))


def alert_transitions(service_logs: DataFrame, n: int = 3, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Per host in (ts, event_id) order: ``firing`` at the n-th consecutive error of a
    clear host, ``resolved`` at the next non-error event. See :func:`alert_segment`."""
    ev = distinct_events(service_logs, ["event_id", "host", "ts", "level"]).select(
        "event_id", "host", "ts", is_error_level(F.col("level")).alias("err")
    )
    return alert_segment(ev, n, None, chunk_seconds)[0]


def incident_sessions(service_logs: DataFrame, gap_seconds: int = 1800, by: Sequence[str] = ("host",),
                      chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Error bursts per host: a new incident starts when an error comes more than
    ``gap_seconds`` after the previous one; errors exactly ``gap`` apart merge.

    Each error's incident is identified by its start time: the latest start at
    or before it, carried across chunks through the per-chunk summary.
    """
    keys = list(by)
    gap = gap_seconds * 1_000_000
    ev = error_events(service_logs, ["event_id", *keys, "ts"])
    w = chunk_window(keys, ["ts", "event_id"])
    micros = F.unix_micros("ts")
    staged = ev.withColumn("_chunk", time_bucket(F.col("ts"), chunk_seconds)).withColumn(
        "_prev", F.lag(micros).over(w)
    )
    staged = staged.withColumn("_inner_start", F.col("_prev").isNotNull() & ((micros - F.col("_prev")) > gap))
    summary = staged.groupBy(*keys, "_chunk").agg(
        F.min("ts").alias("_cmin"),
        F.max("ts").alias("_cmax"),
        F.max(F.when(F.col("_inner_start"), F.col("ts"))).alias("_clast_inner"),
    )
    sw = summary_window(keys)
    prev_max = F.lag("_cmax").over(sw)
    summary = summary.withColumn(
        "_first_start", prev_max.isNull() | ((F.unix_micros("_cmin") - F.unix_micros(prev_max)) > gap)
    )
    summary = summary.withColumn("_clast", F.coalesce("_clast_inner", F.when(F.col("_first_start"), F.col("_cmin"))))
    summary = summary.withColumn("_carry", F.max("_clast").over(sw.rowsBetween(_BEFORE, -1)))
    joined = staged.join(summary.select(*keys, "_chunk", "_first_start", "_carry"), [*keys, "_chunk"])
    is_start = F.col("_inner_start") | (F.col("_prev").isNull() & F.col("_first_start"))
    joined = joined.withColumn("_is_start", is_start)
    start = F.greatest(F.max(F.when(F.col("_is_start"), F.col("ts"))).over(w.rowsBetween(_BEFORE, 0)), F.col("_carry"))
    return (
        joined.withColumn("_start", start)
        .groupBy(*keys, "_start")
        .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("errors"))
        .select(*keys, "started_at", "ended_at", "errors")
    )


def error_rate_anomalies(service_logs: DataFrame, baseline_hours: int = 24, sigmas: float = 3.0,
                         min_errors: int = 5) -> DataFrame:
    """Host-hours whose error count exceeds the host's trailing mean by ``sigmas`` deviations.

    Counting is per (host, hour) first; the hourly series of a host spans its
    first to last event hour, so the baseline window's size depends on time, not
    on how many events a host sends.
    """
    hour = utc_hour(F.col("ts"))
    ev = distinct_events(service_logs, ["host", "ts", "level"])
    span = ev.groupBy("host").agg(F.min(hour).alias("h0"), F.max(hour).alias("h1"))
    errs = ev.where(is_error_level(F.col("level"))).groupBy("host", hour.alias("hour")).agg(F.count("*").alias("n"))
    series = span.select("host", F.explode(F.sequence("h0", "h1", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    filled = series.join(errs, ["host", "hour"], "left").withColumn("errors", F.coalesce("n", F.lit(0)).cast("bigint"))
    bw = Window.partitionBy("host").orderBy("hour").rowsBetween(-baseline_hours, -1)
    scored = filled.select(
        "host",
        "hour",
        "errors",
        F.avg("errors").over(bw).alias("baseline_mean"),
        F.stddev_pop("errors").over(bw).alias("baseline_std"),
        F.count("errors").over(bw).alias("_k"),
    )
    z = F.when(F.col("baseline_std") != 0, (F.col("errors") - F.col("baseline_mean")) / F.col("baseline_std"))
    return scored.where(
        (F.col("_k") == baseline_hours)
        & (F.col("errors") > F.col("baseline_mean") + sigmas * F.col("baseline_std"))
        & (F.col("errors") >= min_errors)
    ).select("host", "hour", "errors", "baseline_mean", "baseline_std", z.alias("z"))


# --------------------------------------------------------------------------- troubleshooting stages

STAGES = ["report", "reproduce", "probe", "locate", "fix", "record"]


def _stage_times(incident_events: DataFrame) -> DataFrame:
    stage = F.lower(F.trim("stage"))
    return (
        incident_events.select("incident_id", "ts", stage.alias("stage"))
        .where(F.col("stage").isin(*STAGES))
        .groupBy("incident_id")
        .agg(*[F.min(F.when(F.col("stage") == s, F.col("ts"))).alias(s) for s in STAGES])
    )


def stage_durations(incident_events: DataFrame) -> DataFrame:
    """Seconds between adjacent troubleshooting stages: count, median and p95 (interpolated)."""
    times = _stage_times(incident_events)
    pairs = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.lit(a).alias("from_stage"), F.lit(b).alias("to_stage"), seconds_between(F.col(a), F.col(b)).alias("d"))
            for i, (a, b) in enumerate(zip(STAGES, STAGES[1:]))
        ]
    )
    durations = written(times.select(F.inline(pairs)).where(F.col("d").isNotNull()), "stage_durations")
    agg = durations.groupBy("from_stage").agg(F.count("*").alias("incidents"))
    agg = agg.join(exact_percentiles(durations, "from_stage", "d", {"median_s": 0.5, "p95_s": 0.95}), "from_stage")
    spark = incident_events.sparkSession
    frame = spark.createDataFrame(list(zip(STAGES, STAGES[1:])), "from_stage string, to_stage string")
    return frame.join(agg, "from_stage", "left").select(
        "from_stage", "to_stage", F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"), "median_s", "p95_s"
    )


def _incidents(incident_events: DataFrame, as_of) -> DataFrame:
    """One row per incident known at ``as_of``; ``closed_at`` is its first ``record`` stage."""
    asof = ts_lit(as_of)
    stage = F.lower(F.trim("stage"))
    order = F.when(stage == "report", 1).when(stage == "reproduce", 2).when(stage == "probe", 3).when(
        stage == "locate", 4
    ).when(stage == "fix", 5)
    staged = incident_events.where(F.col("ts") <= asof).select(
        "incident_id", "ts", "host", stage.alias("stage"), order.alias("o")
    )
    return staged.groupBy("incident_id").agg(
        F.min(F.struct("ts", "host"))["host"].alias("host"),
        F.min("ts").alias("opened_at"),
        F.max(F.when(F.col("o").isNotNull(), F.struct("ts", "o", "stage")))["stage"].alias("last_stage"),
        F.min(F.when(F.col("stage") == "record", F.col("ts"))).alias("closed_at"),
    )


def open_incidents(incident_events: DataFrame, as_of) -> DataFrame:
    """Incidents without a ``record`` stage at ``as_of``: host, age and last stage reached."""
    return _incidents(incident_events, as_of).where(F.col("closed_at").isNull()).select(
        "incident_id", "host", "opened_at", "last_stage", seconds_between(F.col("opened_at"), ts_lit(as_of)).alias("age_s")
    )


def solved_incidents(incident_events: DataFrame, as_of) -> DataFrame:
    """Incidents with a ``record`` stage at ``as_of``: host, and when they were opened and closed."""
    return _incidents(incident_events, as_of).where(F.col("closed_at").isNotNull()).select("incident_id", "host", "opened_at", "closed_at")


# --------------------------------------------------------------------------- probes

TRIAGE_LEVELS = ["kinit", "kvno", "access", "cross_realm"]


def triage_probes(probe_results: DataFrame, as_of, levels: Sequence[str] = TRIAGE_LEVELS) -> DataFrame:
    """First level of the kinit > kvno > access > cross-realm tree that fails or was not tested."""
    asof = ts_lit(as_of)
    latest = probe_results.groupBy("host").agg(
        *[
            F.max(F.when((F.col("probe") == lv) & (F.col("ts") <= asof), F.struct("ts", "probe_id", "ok")))["ok"].alias(lv)
            for lv in levels
        ]
    )
    level = F.lit(None).cast("string")
    status = F.lit("ok")
    for lv in reversed(levels):
        failed = F.col(lv) == F.lit(False)
        untested = F.col(lv).isNull()
        level = F.when(failed | untested, F.lit(lv)).otherwise(level)
        status = F.when(failed, F.lit("failed")).when(untested, F.lit("untested")).otherwise(status)
    return latest.select("host", level.alias("level"), status.alias("status"))


def probe_availability(probe_results: DataFrame) -> DataFrame:
    """Runs, passes, failures and availability per host, probe and UTC day."""
    agg = probe_results.groupBy("host", "probe", utc_day(F.col("ts")).alias("day")).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("ok") == F.lit(True)).alias("passed"),
        F.count_if(F.col("ok") == F.lit(False)).alias("failed"),
        F.count_if(F.col("ok").isNull()).alias("no_verdict"),
    )
    denom = F.col("passed") + F.col("failed")
    return agg.withColumn("availability", F.when(denom > 0, F.col("passed") / denom))


def probe_flapping(probe_results: DataFrame, min_runs: int = 5, min_rate: float = 0.3,
                   chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Probes whose verdict keeps flipping between pass and fail on a host.

    Flips inside a chunk come from ``lag``; a flip across a chunk boundary is
    found by comparing each chunk's first verdict with the previous chunk's last.
    """
    keys = ["host", "probe"]
    runs = probe_results.where(F.col("ok").isNotNull()).select(*keys, "ts", "probe_id", "ok")
    w = chunk_window(keys, ["ts", "probe_id"])
    staged = runs.withColumn("_chunk", time_bucket(F.col("ts"), chunk_seconds)).withColumn("_prev", F.lag("ok").over(w))
    order = F.struct("ts", "probe_id")
    summary = staged.groupBy(*keys, "_chunk").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("ok"))).alias("inner"),
        F.min_by("ok", order).alias("first_ok"),
        F.max_by("ok", order).alias("last_ok"),
    )
    prev_last = F.lag("last_ok").over(summary_window(keys))
    summary = summary.withColumn("cross", F.coalesce((prev_last != F.col("first_ok")).cast("int"), F.lit(0)))
    agg = summary.groupBy(*keys).agg(F.sum("n").alias("runs"), (F.sum("inner") + F.sum("cross")).alias("flips"))
    rate = F.when(F.col("runs") > 1, F.col("flips") / (F.col("runs") - 1))
    return agg.select(
        *keys,
        F.col("runs").cast("bigint"),
        F.col("flips").cast("bigint"),
        rate.alias("flip_rate"),
        F.coalesce((F.col("runs") >= min_runs) & (rate >= min_rate), F.lit(False)).alias("flapping"),
    )


def probe_latency_quantiles(probe_results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per probe type (Greenwald-Khanna sketch).

    ``accuracy`` bounds the rank error at ``n / accuracy``; sketches merge
    map-side, so no raw latencies are shuffled.
    """
    ev = probe_results.where(F.col("latency_ms").isNotNull())
    q = F.percentile_approx(F.col("latency_ms").cast("double"), [0.5, 0.95, 0.99], accuracy)
    return ev.groupBy("probe").agg(F.count("*").alias("runs"), q.alias("q")).select(
        "probe", "runs", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms")
    )
