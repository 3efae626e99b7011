"""Continuous versions of the monitoring jobs over shipped log events.

Every stream de-duplicates re-delivered events by ``event_id`` within the
event-time watermark (state for an id is dropped once the watermark passes
it), checkpoints its progress, and writes with a sink that survives restarts:
file sinks commit each micro-batch once, and ``foreachBatch`` sinks write each
batch to a folder named by its batch id, whose reader keeps one row per key,
so a replayed batch cannot add rows.

Windows and sessions are emitted in append mode once the watermark passes
their end, i.e. each row is final when written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clusterlens.functions.text import is_error_level
from clusterlens.operators import logs
from clusterlens.plans.jobs import PARSED_COLUMNS

DEFAULT_WATERMARK = "72 hours"
DAY_US = 86_400_000_000


def read_event_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Shipped events arriving as Parquet files in ``folder``, oldest file first."""
    reader = spark.readStream.schema(schema).format("parquet").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def deduplicate(events: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Drop repeated ``event_id`` within the watermark; the first copy to arrive wins."""
    return events.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(["event_id"])


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", checkpoint).option("path", sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def earliest_copies(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the copy with the smallest ``ingested_at``, with all columns."""
    first = F.min_by(F.struct("*"), "ingested_at").alias("first")
    return events.groupBy(F.col("event_id").alias("id")).agg(first).select("first.*")


def start_event_dedup(events: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append shipped events to the Parquet table at ``sink``, each batch without repeated ids.

    Copies may also arrive in different batches, in any order and however late.
    No state is kept for them: :func:`read_deduplicated` returns the earliest
    copy, so a batch that is repeated after a stop adds nothing either.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        earliest_copies(batch).write.mode("append").parquet(sink)

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_deduplicated(spark: SparkSession, sink: str) -> DataFrame:
    """The events that :func:`start_event_dedup` wrote, each once."""
    return earliest_copies(spark.read.parquet(sink))


def start_failure_rates(events: DataFrame, sink: str, checkpoint: str, by: str = "component", window: str = "1 hour",
                        watermark: str = DEFAULT_WATERMARK, available_now: bool = False) -> StreamingQuery:
    """Finalized per-``by`` windows with events, errors and error ratio."""
    ev = deduplicate(events, watermark)
    agg = ev.groupBy(by, F.window("ts", window).alias("w")).agg(
        F.count("*").alias("events"), F.count_if(is_error_level(F.col("level"))).alias("errors")
    )
    out = agg.select(
        by,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "events",
        "errors",
        (F.col("errors") / F.col("events")).alias("error_ratio"),
    )
    return _start(out, sink, checkpoint, available_now)


def start_incidents(events: DataFrame, sink: str, checkpoint: str, gap: str = "30 minutes",
                    watermark: str = DEFAULT_WATERMARK, available_now: bool = False) -> StreamingQuery:
    """Closed error bursts per host: sessions of errors no more than ``gap`` apart."""
    ev = deduplicate(events, watermark).where(is_error_level(F.col("level")))
    agg = ev.groupBy("host", F.session_window("ts", gap).alias("s")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("errors")
    )
    return _start(agg.select("host", "started_at", "ended_at", "errors"), sink, checkpoint, available_now)


# --------------------------------------------------------------------------- alert transitions


def _seconds(interval: str) -> int:
    value, unit = interval.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    return int(value) * scale[unit.rstrip("s")]


def start_alerts(events: DataFrame, sink: str, checkpoint: str, n: int = 3, watermark: str = DEFAULT_WATERMARK,
                 available_now: bool = False, chunk_seconds: int = 3600) -> StreamingQuery:
    """Alert transitions per host: firing at the n-th consecutive error, resolved at the next non-error.

    Each micro-batch appends its de-duplicated events to ``{sink}/_pending``
    (partitioned by event day, so each batch reads back only the days it can
    finalise), then finalises the events that the watermark
    has passed since the previous batch with the batch operator
    :func:`~clusterlens.operators.monitoring.alert_segment`, which is parallel
    within a host. Between batches only one small row per host is kept: the
    length of the run of errors the host ended on. Transitions and that state
    are written as versions tagged with the batch id, so a replayed batch is
    skipped or rewrites the same version, and no per-host buffer of events ever
    sits in a single task.
    """
    from clusterlens.operators.monitoring import alert_segment
    from clusterlens.plans.jobs import attempt_path, committed_versions

    delay_us = _seconds(watermark) * 1_000_000
    ev = deduplicate(events, watermark).select(
        "host", "event_id", "ts", is_error_level(F.col("level")).alias("err"),
        F.floor(F.unix_micros("ts") / F.lit(DAY_US)).cast("bigint").alias("day_no"),
    )
    pending_root, state_root, out_root = f"{sink}/_pending", f"{sink}/_state", f"{sink}/transitions"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = f"{batch_id:012d}"
        states = committed_versions(spark, state_root)
        if tag in states:
            return
        batch = batch.persist()
        batch_max = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        if batch_max is not None:
            batch.write.mode("append").partitionBy("day_no").parquet(pending_root)
        batch.unpersist()
        earlier = [t for t in states if t < tag]
        prev = spark.read.parquet(states[max(earlier)]) if earlier else None
        prev_max = prev.where(F.col("host").isNull()).first()["max_us"] if prev is not None else None
        new_max = max(v for v in (prev_max, batch_max) if v is not None) if (prev_max or batch_max) else None
        if new_max is None or new_max == prev_max:
            return
        lo = None if prev_max is None else prev_max - delay_us
        hi = new_max - delay_us
        segment = spark.read.parquet(pending_root)
        us = F.unix_micros("ts")
        cond = (us < hi) & (F.col("day_no") <= hi // DAY_US)
        if lo is not None:
            cond = cond & (us >= lo) & (F.col("day_no") >= lo // DAY_US)
        segment = segment.where(cond).dropDuplicates(["event_id"]).select("host", "event_id", "ts", "err")
        carry = prev.where(F.col("host").isNotNull()).select("host", "run") if prev is not None else None
        transitions, end = alert_segment(segment, n, carry, chunk_seconds)
        transitions.write.parquet(attempt_path(out_root, tag))
        runs = end if carry is None else carry.join(end.withColumnRenamed("run", "_new"), "host", "full_outer").select(
            "host", F.coalesce("_new", "run").alias("run")
        )
        meta = spark.createDataFrame([(None, None, new_max)], "host string, run int, max_us bigint")
        runs.select("host", "run", F.lit(None).cast("bigint").alias("max_us")).unionByName(meta).write.parquet(
            attempt_path(state_root, tag)
        )

    writer = ev.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Transitions written by :func:`start_alerts` (one committed version per batch)."""
    from clusterlens.plans.jobs import committed_versions

    versions = committed_versions(spark, f"{sink}/transitions")
    if not versions:
        return spark.createDataFrame([], "host string, event_id bigint, ts timestamp, state string")
    return spark.read.parquet(*versions.values())


# --------------------------------------------------------------------------- raw log files


def start_log_tail(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Parse raw lines of newly arrived log files and append them.

    Each micro-batch is appended to ``{sink}/events/batch=<id>`` and unparsed
    lines to ``{sink}/quarantine/batch=<id>``; a batch replayed after a failure
    appends the same lines again, and :func:`read_log_tail` returns each
    (path, line_no) once.
    """
    parsed = logs.parse_log_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where("parsed").write.mode("append").parquet(f"{sink}/events/batch={batch_id}")
        batch.where(~F.col("parsed")).write.mode("append").parquet(f"{sink}/quarantine/batch={batch_id}")
        batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_log_tail(spark: SparkSession, sink: str) -> DataFrame:
    """Lines written by :func:`start_log_tail`, one row per (path, line_no): a file
    delivered twice keeps the lines of its first batch."""
    parts = spark.read.parquet(f"{sink}/events").unionByName(spark.read.parquet(f"{sink}/quarantine"))
    first = F.min_by(F.struct(*[c for c in PARSED_COLUMNS if c not in ("path", "line_no")]), F.col("batch"))
    return parts.groupBy("path", "line_no").agg(first.alias("_r")).select("path", "line_no", "_r.*").select(*PARSED_COLUMNS)
