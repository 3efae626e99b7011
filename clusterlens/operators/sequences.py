"""Ordered per-key processing that does not put one key's whole history in one task.

Operators such as alerting, incident grouping and grep-with-context walk each
host's events in order. A plain ``Window.partitionBy("host")`` sends every event
of a host to a single task, and one busy host can hold a third of all rows. Here
each key's history is cut into time chunks (``keys`` + a time bucket); windows
run per chunk, and whatever must cross a chunk boundary (running offsets, the
last value seen) is carried over through a small per-chunk summary table with
one row per (key, chunk). The summary's window is per key but only as long as
the number of chunks, which depends on the time span, not on the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default chunk length for ordered scans.
DEFAULT_CHUNK_SECONDS = 3600


def time_bucket(ts: Column, seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """Chunk number of ``ts``: whole ``seconds``-long periods since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def chunk_window(keys: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*keys, "_chunk").orderBy(*order)


def summary_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("_chunk")


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str = "ts",
                   chunk_seconds: int = DEFAULT_CHUNK_SECONDS, extra: dict[str, Column] | None = None) -> DataFrame:
    """Add ``_chunk``, ``_rn`` (1-based rank inside the chunk) and ``_pos`` (1-based
    rank of the row in its key's whole history, ordered by ``order``).

    ``order`` must start with the time column ``ts`` so chunk order agrees with
    row order. ``extra`` are aggregate expressions over a chunk whose results
    are joined back with the prefix columns (available as ``_offset``).
    """
    staged = df.withColumn("_chunk", time_bucket(F.col(ts), chunk_seconds))
    staged = staged.withColumn("_rn", F.row_number().over(chunk_window(keys, order)))
    aggs = [F.count("*").alias("_n")] + [c.alias(n) for n, c in (extra or {}).items()]
    summary = staged.groupBy(*keys, "_chunk").agg(*aggs)
    prior = summary_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_n").over(prior), F.lit(0)).cast("bigint"))
    out = staged.join(summary.drop("_n"), [*keys, "_chunk"])
    return out.withColumn("_pos", F.col("_offset") + F.col("_rn"))


def carry_prior(summary: DataFrame, keys: Sequence[str], value: Column, func=F.max) -> Column:
    """``func`` of ``value`` over all earlier chunks of the same key (NULL for the first)."""
    return func(value).over(summary_window(keys).rowsBetween(Window.unboundedPreceding, -1))


def as_of(rows: DataFrame, states: DataFrame, keys: Sequence[str], value: str, ts: str = "ts",
          chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """``rows`` with the ``value`` that held at their time: that of the latest row of ``states`` with the same keys, not after ``ts``.

    Rows and states are ordered together, chunk by chunk, and the last state of
    a chunk is carried into those after it. So no row is ever paired with the
    states of its key, and a busy key is spread over as many tasks as it has
    chunks. Rows before any state, or without a time, have a null ``value``;
    ``states`` hold at most one row for each key and time.
    """
    names = [f"_key{i}" for i, _ in enumerate(keys)]
    key = [F.col(k).alias(n) for k, n in zip(keys, names, strict=True)]
    state = F.struct(F.col(value).alias("value"))
    both = rows.select(*key, F.col(ts).alias("_at"), F.struct("*").alias("_row")).unionByName(
        states.select(*key, F.col(ts).alias("_at"), state.alias("_state")), allowMissingColumns=True
    ).withColumn("_chunk", time_bucket(F.col("_at"), chunk_seconds))
    # A state holds from its own instant, so it comes before rows of the same time.
    so_far = Window.partitionBy(*names, "_chunk").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("_state", F.last("_state", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())
    ends = both.groupBy(*names, "_chunk").agg(F.max_by("_state", F.when(F.col("_state").isNotNull(), F.col("_at"))).alias("_end"))
    ends = ends.withColumn("_prior", carry_prior(ends, names, F.col("_end"), lambda c: F.last(c, ignorenulls=True))).drop("_end")
    timed = within.where("_chunk is not null").join(ends, [*names, "_chunk"], "left")
    timeless = within.where("_chunk is null").withColumn("_prior", F.col("_state"))
    found = timed.unionByName(timeless).select("_row.*", F.coalesce("_state", "_prior").alias("_state"))
    return found.withColumn(value, F.col("_state.value")).drop("_state")


def next_at(rows: DataFrame, states: DataFrame, keys: Sequence[str], value: str, ts: str = "ts",
            chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """``rows`` with the ``value`` of the earliest row of ``states`` with the same keys, not before their time.

    This is ``as_of`` with time running backwards; its remarks hold here too.
    """

    def turned(df: DataFrame) -> DataFrame:
        return df.withColumn(ts, F.timestamp_micros(-F.unix_micros(ts)))

    return turned(as_of(turned(rows), turned(states), keys, value, ts, chunk_seconds))
