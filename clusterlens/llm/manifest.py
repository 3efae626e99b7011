"""Merkle manifest of a dataset: one root digest, and a proof for each row.

Where a row stands among those of its group is read from bitmaps: each holds 64
neighbouring ids of a group, and a directory tells how many ids come before it.
So rows are never sorted. Nodes then meet in keyed blocks of at most
``FAN_OUT ** DEPTH`` slots, each of which climbs several levels of the tree at
once; a parent level has one row for each block of the level below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clusterlens.llm.common import stored

#: Consecutive nodes that have one parent, and the levels that a block climbs.
FAN_OUT, DEPTH = 3, 6
BLOCK = FAN_OUT**DEPTH
#: Words of a group's bitmaps in one page of the directory.
PAGE_WORDS = 1 << 10


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 (hex) of the columns' texts, each after its length in bytes and a colon; ``-`` stands for null."""
    texts = [c.cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that ``digest`` leads to with the siblings in ``proof``, as ``merkle_proofs`` returns them."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digests(proof: Column) -> Column:
    """All sibling digests of a proof, from leaf to root and left to right, as one text."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def _directory(placed: DataFrame) -> DataFrame:
    """The places taken in each tree, as bitmaps of 64 (``tree``, ``word``, ``bits``), and how many there are.

    ``before`` counts the places in earlier words, ``size`` those of the tree,
    and ``n`` the rows that have their place in the word.
    """
    bit = F.expr("shiftleft(1L, int(place & 63))")
    words = placed.groupBy("tree", F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits"), F.count("*").alias("n"))
    words = stored(words.withColumn("page", F.floor(F.col("word") / PAGE_WORDS)), "manifest_bitmaps")

    def earlier(count: Column, within: WindowSpec) -> Column:
        return F.coalesce(F.sum(count).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    tree = Window.partitionBy("tree")
    pages = words.groupBy("tree", "page").agg(F.sum(F.bit_count("bits")).alias("taken"))
    pages = pages.select("tree", "page", earlier(F.col("taken"), tree.orderBy("page")).alias("first"), F.sum("taken").over(tree).alias("size"))
    inside = earlier(F.bit_count("bits"), Window.partitionBy("tree", "page").orderBy("word"))
    counted = words.withColumn("inside", inside).join(pages, ["tree", "page"])
    return counted.select("tree", "word", "bits", "n", (F.col("first") + F.col("inside")).alias("before"), "size")


def _parents(level: Column) -> Column:
    firsts = F.sequence(F.lit(1), F.size(level), F.lit(FAN_OUT))
    return F.transform(firsts, lambda i: F.sha2(F.array_join(F.slice(level, i, FAN_OUT), ""), 256))


def _siblings(slot: Column, levels: Column) -> Column:
    """On each level of a block, the digests on both sides of the node above ``slot`` that share its parent."""
    widths = F.array(*(F.lit(FAN_OUT**level) for level in range(DEPTH)))

    def beside(level: Column, depth: Column) -> Column:
        at = F.floor(slot / F.get(widths, depth)).cast("int")
        inside = at % FAN_OUT
        before = F.slice(level, at - inside + 1, inside)
        return F.struct(F.array_join(before, "").alias("before"), F.array_join(F.slice(level, at + 2, FAN_OUT - 1 - inside), "").alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _build(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, lowest first, each with the levels of digests that it climbs.

    ``nodes`` has ``tree``, ``place`` (0 to ``size`` - 1), ``size``, ``digest``
    and ``item``. The last blocks hold the roots, as ``top``.
    """
    built = []
    slot = (F.col("place") % BLOCK).cast("int").alias("slot")
    widths = F.array(*(F.lit(FAN_OUT**level) for level in range(DEPTH)))
    # A tree that fits one block ends when one node is left.
    height = F.size(F.filter(widths, lambda width: width < F.col("size")))
    levels = F.aggregate(
        F.array_repeat(F.lit(0), height), F.array("slots.digest"), lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1))))
    )
    while True:
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
            F.first("size").alias("size"),
            F.array_sort(F.collect_list(F.struct(slot, "digest"))).alias("slots"),
            F.collect_list(F.struct(slot, "item")).alias("items"),
        )
        blocks = blocks.select("tree", "block", "size", "items", levels.alias("levels"))
        built.append(stored(blocks.withColumn("top", F.element_at(F.element_at("levels", -1), 1)), "manifest_blocks"))
        if built[-1].where(F.col("size") > BLOCK).isEmpty():
            return built
        parent = F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest")
        nodes = built[-1].select("tree", *parent, F.col("block").alias("item"))


def _prove(built: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The proof of each item in the lowest blocks: ``item``, ``subroot``, ``root``, ``proof``.

    ``roots`` has a row for each ``tree``, with the ``proof`` from its ``subroot`` to the ``root``.
    """
    above, keys = roots, ["tree"]
    for blocks in reversed(built):
        joined = blocks.join(above.withColumnRenamed("proof", "above"), keys)
        proofs = F.transform(
            "items", lambda i: F.struct(i["item"].alias("item"), F.concat(_siblings(i["slot"], F.col("levels")), F.col("above")).alias("proof"))
        )
        found = joined.select("tree", "subroot", "root", F.explode(proofs).alias("node")).select("tree", "node.item", "subroot", "root", "node.proof")
        above, keys = found.withColumnRenamed("item", "block"), ["tree", "block"]
    return found


def merkle_proofs(rows: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """The Merkle tree over ``rows``, whose column ``digest`` holds their digests (hex).

    The rows of each ``group`` are leaves in ascending order of ``order``, a
    whole number. While several nodes are left, every three consecutive ones,
    or what remains at the end, become the SHA-256 of their digests. The last
    one is the group's root; these roots, by group (null first), form a tree in
    the same way. Rows whose number is null or repeats within their group are
    leaves too: null comes first, and rows with one number go by digest. An
    empty table gives an empty result.

    Returns each row as struct ``row``, its group's root ``subroot``, the
    ``root`` of all, and its ``proof``: for each level from the leaf up, the
    sibling digests ``before`` and ``after`` it, joined.
    """
    rows = stored(rows.select(F.struct("*").alias("row")), "manifest_leaves")
    groups = rows.groupBy(F.col(f"row.{group}").alias("group")).count()
    # One row for each group.
    tree = F.row_number().over(Window.orderBy(F.col("group").asc_nulls_first())) - 1
    groups = stored(groups.select("group", tree.alias("tree")), "manifest_groups")
    leaves = rows.join(groups, F.col(f"row.{group}").eqNullSafe(F.col("group"))).drop("group")
    placed = leaves.withColumn("place", F.coalesce(F.col(f"row.{order}").cast("long"), F.lit(-(2**63))))
    directory = _directory(placed)
    if not directory.where("n > bit_count(bits)").isEmpty():
        # Numbers that repeat can't tell rows apart, but their places in a sorted table can.
        keys = [f"row.{order}", f"row.{digest}", "tie"]
        in_order = leaves.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
        placed = stored(in_order.drop("tie").withColumn("place", F.monotonically_increasing_id()), "manifest_places")
        directory = _directory(placed)
    rank = F.col("before") + F.expr("bit_count(bits & ~shiftleft(-1L, int(place & 63)))")
    ranked = placed.withColumn("word", F.shiftright("place", 6)).join(directory, ["tree", "word"])
    built = _build(ranked.select("tree", rank.alias("place"), "size", F.col(f"row.{digest}").alias("digest"), F.col("row").alias("item")))
    size = F.lit(groups.count()).alias("size")
    whole = _build(built[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("place"), size, F.col("top").alias("digest"), F.struct("tree", "top").alias("item")))
    nothing = F.array().cast("array<struct<before string, after string>>")
    joined = _prove(whole, whole[-1].select("tree", F.lit("").alias("subroot"), F.col("top").alias("root"), nothing.alias("proof")))
    roots = stored(joined.select("item.tree", F.col("item.top").alias("subroot"), "root", "proof"), "manifest_roots")
    return _prove(built, roots).select(F.col("item").alias("row"), "subroot", "root", "proof")
