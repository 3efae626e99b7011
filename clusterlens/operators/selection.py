"""Exact percentiles of groups of any size.

Spark's exact percentile keeps all different values of a group in one task. Here
a group's values are counted by range instead. Only the ranges that hold a wanted
value are looked at again, until so few rows are left that one task can sort them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.session import written

#: Ranges into which a group's values are cut at a time.
RANGES = 4096
#: The most rows that one task sorts.
SORTED_ROWS = 1_000_000


def exact_percentiles(rows: DataFrame, key: str, value: str, quantiles: Mapping[str, float], interpolate: bool = True) -> DataFrame:
    """Percentiles of ``value`` for each ``key``, one column for each name in ``quantiles``.

    With ``interpolate`` they lie at q x (n - 1) in sorted order, between the two
    values next to that place; else each is the smallest value that at least
    that part of the values doesn't exceed. Values are finite numbers; nulls are
    left out, and so are keys without values. ``rows`` are read several times,
    so they should be a stored table.
    """
    values = rows.select(F.col(key).alias("key"), F.col(value).cast("double").alias("v")).where("v is not null")

    def places(q: float) -> tuple[Column, Column, Column]:
        """The ranks, from 0, of the values below and above a percentile, and how far it is from the first."""
        if not interpolate:
            rank = F.greatest(F.ceil(F.lit(q) * F.col("n")) - 1, F.lit(0)).cast("long")
            return rank, rank, F.lit(0.0)
        at = F.lit(q) * (F.col("n") - 1)
        return F.floor(at), F.ceil(at), at - F.floor(at)

    ranks = F.array_distinct(F.array(*(rank for q in quantiles.values() for rank in places(q)[:2])))
    groups = written(values.groupBy("key").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count("*").alias("n")), "value_groups")
    parts = groups.select("key", "low", "high", "n", F.lit(0).cast("long").alias("first"), ranks.alias("ranks"))
    large = (F.col("n") > SORTED_ROWS) & (F.col("low") < F.col("high"))
    while not parts.where(large).isEmpty():
        found = _within(values, parts.where(large))
        range_no = F.least(F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * RANGES), F.lit(RANGES - 1))
        counts = found.groupBy("key", "low", range_no.alias("range_no")).agg(
            F.min("v").alias("from"), F.max("v").alias("to"), F.count("*").alias("n"), F.first("first").alias("first"), F.first("ranks").alias("ranks")
        )
        earlier = Window.partitionBy("key", "low").orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("first", F.col("first") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        inside = F.filter("ranks", lambda rank: (rank >= F.col("first")) & (rank < F.col("first") + F.col("n")))
        smaller = counts.select("key", F.col("from").alias("low"), F.col("to").alias("high"), "n", "first", inside.alias("ranks"))
        parts = written(parts.where(~large).unionByName(smaller.where(F.size("ranks") > 0)), "value_ranges")
    equal = parts.where("low = high").select("key", F.explode("ranks").alias("rank"), F.col("low").alias("v"))
    in_order = F.row_number().over(Window.partitionBy("key", "low").orderBy("v")) - 1 + F.col("first")
    placed = _within(values, parts.where("low < high")).withColumn("rank", in_order).where(F.array_contains("ranks", F.col("rank")))
    by_rank = equal.unionByName(placed.select("key", "rank", "v")).groupBy(F.col("key").alias("of")).agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at")
    )

    def percentile(q: float) -> Column:
        below, above, part = places(q)
        return F.element_at("at", below) * (1 - part) + F.element_at("at", above) * part

    joined = groups.join(by_rank, F.col("key").eqNullSafe(F.col("of")))
    return joined.select(F.col("key").alias(key), *(percentile(q).alias(name) for name, q in quantiles.items()))


def _within(values: DataFrame, parts: DataFrame) -> DataFrame:
    """The values in each part's range, with the part's columns."""
    own = values.withColumnRenamed("key", "of")
    return own.join(parts, F.col("of").eqNullSafe(F.col("key")) & F.col("v").between(F.col("low"), F.col("high"))).drop("of")
