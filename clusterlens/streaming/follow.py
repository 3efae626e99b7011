"""Follows growing log files and stores each event once, with its stack trace.

An event begins with a line that parses; the lines up to the next such line of
the file are its trace. So the last event of a file stays open: its lines are
kept beside the finished events until a later batch brings the next event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clusterlens.operators.logs import parse_log_lines

FILE = ["host", "path"]
HEAD = ["ts", "level", "component", "message"]
#: Lines of events: ``event`` is the number of the line that an event begins with, null before a file's first event.
LINES = "host string, path string, line_no bigint, line string, parsed boolean, ts timestamp, level string, component string, message string, event bigint"


def _earlier(value: Column, within: Window) -> Column:
    return value.over(within.rowsBetween(Window.unboundedPreceding, -1))


def number_lines(lines: DataFrame, kept: DataFrame) -> DataFrame:
    """New lines with their number in the file and the ``event`` that they belong to.

    ``lines`` come in parts (see ``follow_log_files``), and only one row for each
    part is compared with others of its file. ``kept`` holds the last lines known
    of each file.
    """
    parsed = parse_log_lines(lines.withColumn("line_no", F.col("place") + 1), keep=["part", "line"])
    parts = parsed.groupBy(*FILE, "part").agg(F.count("*").alias("n"), F.max(F.when(F.col("parsed"), F.col("line_no"))).alias("last"))
    in_order = Window.partitionBy(*FILE).orderBy("part")
    known = kept.groupBy(*FILE).agg(F.max("line_no").alias("known"), F.max("event").alias("open"))
    parts = parts.withColumn("before", F.coalesce(_earlier(F.sum("n"), in_order), F.lit(0))).join(known, FILE, "left")
    parts = parts.withColumn("before", F.col("before") + F.coalesce("known", F.lit(0)))
    earlier = _earlier(F.last(F.col("before") + F.col("last"), ignorenulls=True), in_order)
    parts = parts.select(*FILE, "part", "before", F.coalesce(earlier, "open").alias("open"))
    so_far = Window.partitionBy(*FILE, "part").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    begun = F.last(F.when(F.col("parsed"), F.col("line_no")), ignorenulls=True).over(so_far)
    numbered = parsed.withColumn("begun", begun).join(parts, [*FILE, "part"])
    return numbered.select(
        *FILE, (F.col("before") + F.col("line_no")).alias("line_no"), "line", "parsed", *HEAD, F.coalesce(F.col("before") + F.col("begun"), "open").alias("event")
    )


def assemble(lines: DataFrame) -> DataFrame:
    """One row per event of ``lines``, with its other lines joined as ``trace``."""
    first = F.max(F.when(F.col("parsed"), F.struct(*HEAD))).alias("head")
    text = F.regexp_replace("line", r"\r\z", "")
    others = F.array_sort(F.collect_list(F.when(~F.col("parsed"), F.struct("line_no", text.alias("text")))))
    events = lines.where("event is not null").groupBy(*FILE, "event").agg(first, others.alias("others"))
    trace = F.when(F.size("others") > 0, F.array_join("others.text", "\n"))
    return events.select(*FILE, F.col("event").alias("line_no"), "head.*", trace.alias("trace"), F.size("others").cast("bigint").alias("trace_lines"))


def start_log_follow(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append the events of growing log files to ``{sink}/events``, and lines before a file's first event to ``{sink}/quarantine``.

    ``{sink}/open`` has, for each batch, the lines of every file's last event;
    those of the batch before are read when the next one comes. A batch that is
    repeated after a stop writes the same rows again, and the readers take each once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = read_open_lines(spark, sink, batch_id - 1)
        new = number_lines(batch, kept).persist()
        found = new.unionByName(kept)
        last = found.groupBy(*FILE).agg(F.max("event").alias("last"), F.max("line_no").alias("end"))
        marked = found.join(last, FILE)
        finished = marked.where("event < last").drop("last", "end")
        assemble(finished).write.mode("append").parquet(f"{sink}/events")
        new.where("event is null").select(*FILE, "line_no", "line").write.mode("append").parquet(f"{sink}/quarantine")
        # Of a file without events the last line is kept, for its number.
        marked.where("event = last or last is null and line_no = end").drop("last", "end").write.mode("append").parquet(f"{sink}/open/batch={batch_id}")
        new.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_open_lines(spark: SparkSession, sink: str, batch_id: int) -> DataFrame:
    """The last known lines of each file after a batch; none before the first one."""
    if batch_id < 0:
        return spark.createDataFrame([], LINES)
    return spark.read.schema(LINES).parquet(f"{sink}/open/batch={batch_id}").dropDuplicates([*FILE, "line_no"])


def read_followed(spark: SparkSession, sink: str, last_batch: int | None = None) -> DataFrame:
    """The finished events; with ``last_batch``, also each file's last event as that batch has left it."""
    events = spark.read.parquet(f"{sink}/events").dropDuplicates([*FILE, "line_no"])
    return events if last_batch is None else events.unionByName(assemble(read_open_lines(spark, sink, last_batch)))
