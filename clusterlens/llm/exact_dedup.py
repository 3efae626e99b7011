"""Exact de-duplication of documents with frequent texts split from the rest.

A text copied millions of times would send all its rows to one task. A
Misra-Gries summary of the text digests (Spark's ``approx_top_k``) names the
few digests that can be that frequent. Their winners are found by an
aggregation that shrinks on the map side, and are joined back by a broadcast of
at most ``heavy_digests`` rows. All other digests meet in an ordinary shuffle,
in which no group is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.llm.common import cut, lower_ascii


def exact_dedup(docs: DataFrame, heavy_digests: int = 1000, tracked_digests: int = 10_000) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``), which row of its text stays.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty. The row with the largest ``doc_id`` stays (null ids come first);
    of rows repeating that id exactly one stays. Other columns are ignored, and
    an empty table gives an empty result.

    The summary counts ``tracked_digests`` digests, so a digest that it misses
    has fewer than about ``rows / tracked_digests`` copies.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    rows = cut(
        docs.select(
            "doc_id",
            F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256).alias("text_sha256"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    this = F.struct("doc_id", "row")
    frequent = rows.select(
        F.explode(F.expr(f"approx_top_k(text_sha256, {heavy_digests}, {tracked_digests})")).alias("top")
    ).select(F.col("top.item").alias("text_sha256"))
    winners = cut(
        rows.join(F.broadcast(frequent), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max(this).alias("winner"), F.count("*").alias("group_size"))
    )
    # At most heavy_digests rows, whatever the size of the table.
    split = rows.join(F.broadcast(winners), "text_sha256", "left")
    heavy = split.where(F.col("winner").isNotNull())
    same_text = Window.partitionBy("text_sha256")
    light = (
        split.where(F.col("winner").isNull())
        .withColumn("winner", F.max(this).over(same_text))
        .withColumn("group_size", F.count("*").over(same_text))
    )
    return heavy.unionByName(light).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("winner.row") == F.col("row")).alias("kept"),
        "text_sha256",
    )
