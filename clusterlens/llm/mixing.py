"""Mixing the sources of a corpus to target weights by repeating documents.

Only one row per source is ever aggregated, sorted or joined; documents are
never shuffled, so a source with a third of all rows costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.llm.common import WORD, stored


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), total_share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """How many words the mix takes from each source.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code-point order, null last, weigh ``weights`` in turn and share
    ``total_share`` times all words. No source gives more than ``max_repeats``
    times its size; what that cuts off goes to the others by weight, until none
    is above. In order of the level at which sources fill up, the level reached
    is the highest that any source sees when all before it are full.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    sources = (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(max_repeats))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    filled_before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    words = F.sum("source_size").over(everywhere) * F.lit(total_share)
    return (
        sources.withColumn("level", (words - filled_before) / weight_left)
        .withColumn("target", F.least("most", F.max("level").over(everywhere) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    total_share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    A source's repetition rate is its target over its size. Each document is
    taken floor(rate) times, and once more with a probability equal to the
    fraction, drawn from a hash of ``seed``, id and text: reruns agree. A null
    text has no words; a source without words has rate 0.

    Returns the whole input row as struct ``doc``, so that its columns can't
    clash, with ``size``, ``source_size``, ``target`` and ``copies``.
    """
    sized = docs.select(F.struct("*").alias("doc")).withColumn(
        "size", F.coalesce(F.regexp_count("doc.text", F.lit(WORD)), F.lit(0)).cast("long")
    )
    sizes = sized.groupBy(F.col("doc.source").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, total_share, max_repeats), "source_targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), 11) / F.lit(float(2**53))
    return (
        sized.join(targets, F.col("doc.source").eqNullSafe(F.col("source")), "left")
        .withColumn("copies", (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("int")).cast("int"))
        .select("doc", "size", "source_size", "target", "copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs`` repeated as ``mixing_plan`` says, with the same columns."""
    plan = mixing_plan(docs, **options)
    return plan.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("doc.*")
