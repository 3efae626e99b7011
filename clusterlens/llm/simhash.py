"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints that differ in up to four bits agree, but for one bit, in the
first or second of three segments, or wholly in the third. So each fingerprint
looks up the few keys within that distance in a table of segments, and the
whole distance is verified in the join. Large tables use two segments: there
are more keys to look up then, but few fingerprints share one. Only different
fingerprints are compared; copies of a text share one.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.common import cut, stored
from clusterlens.operators.graph import connected_components

#: Shingles whose bits are counted at once.
BLOCK_SHINGLES = 1 << 16
#: Beyond so many fingerprints, those that share a key of 21 bits outnumber the further keys of two long segments.
LONG_SEGMENTS_FROM = 1 << 25


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of ``text``: each bit as in most of its word shingles' XXH64 hashes."""
    # bytes.lower and bytes.split know ASCII letters and blanks only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(len(words) - shingle, 0)].tolist()]
    stops = (ends[shingle - 1 :] - 1).tolist() or [len(joined)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK_SHINGLES):
        pairs = zip(starts[at : at + BLOCK_SHINGLES], stops[at : at + BLOCK_SHINGLES], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """SimHash of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def segment_ranges(distance: int, segments: int) -> list[tuple[int, int, int]]:
    """``segments`` parts of 64 bits as (first bit, bits, radius): within ``distance`` bits, one part is within its radius.

    The radii plus one add up to ``distance`` plus one, so not all can be exceeded.
    """
    edges = [64 * i // segments for i in range(segments, -1, -1)]
    return [(low, high - low, (distance + 1 + i) // segments - 1) for i, (high, low) in enumerate(pairwise(edges))]


def ball(bits: int, radius: int) -> list[int]:
    """All masks of ``bits`` bits with at most ``radius`` set."""
    masks = {0}
    for _ in range(radius):
        masks |= {m | 1 << b for m in masks for b in range(bits)}
    return sorted(masks)


def close_pairs(prints: DataFrame, distance: int, segments: int) -> DataFrame:
    """Pairs of different fingerprints (``src`` < ``dst``) that differ in at most ``distance`` bits.

    ``prints`` has each fingerprint once, as ``print``. Any number of
    ``segments`` finds the same pairs.
    """
    tables, probes = [], []
    for i, (at, bits, radius) in enumerate(segment_ranges(distance, segments)):
        if radius < 0:
            continue
        part = F.shiftrightunsigned("print", at).bitwiseAND(F.lit((1 << bits) - 1)) + F.lit(i << -(-64 // segments))
        tables.append(F.struct(part.alias("key")))
        probes += [F.struct(part.bitwiseXOR(F.lit(m)).alias("key")) for m in ball(bits, radius)]
    table = prints.select(F.col("print").alias("dst"), F.inline(F.array(*tables)))
    probe = prints.select(F.col("print").alias("src"), F.inline(F.array(*probes)))
    near = (F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance)
    return probe.join(table, (probe["key"] == table["key"]) & near).select("src", "dst").distinct()


def with_component(rows: DataFrame, distance: int) -> DataFrame:
    """``rows`` (``print``) with the ``component`` of each fingerprint, named by one of its fingerprints."""
    prints = stored(rows.select("print").distinct(), "distinct_fingerprints")
    segments = 3 if prints.count() <= LONG_SEGMENTS_FROM else 2
    groups = connected_components(close_pairs(prints, distance, segments)).withColumnRenamed("node", "print")
    named = prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    return rows.join(named, "print")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The group of near duplicates of every row of ``docs`` (``doc_id``, ``text``).

    Texts are lower-cased (A-Z) and split at ASCII blanks into shingles of
    ``shingle`` words, repeats included; a shorter text is one shingle, and a
    null text or one without words has fingerprint 0. Documents link when their
    fingerprints differ in at most ``distance`` bits. Other columns are ignored.

    Returns ``doc_id``, ``fingerprint`` as 16 hexadecimal digits and
    ``component_id``, the smallest ``doc_id`` reachable over links.
    """
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("print")), "fingerprints")
    rows = cut(with_component(prints, distance))
    first = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(first, "component").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group that ``near_duplicates`` finds: that with the smallest ``doc_id``.

    A row without an id stays only where none of its group has one; of rows
    that repeat the smallest id exactly one stays. Groups are found among ids
    and hashes; texts are shuffled once, to meet the rows that stay.
    """
    # 96 bits tell rows apart by id and text, whatever the type of the id.
    key = [F.xxhash64("doc_id", "text").alias("key"), F.hash("doc_id", "text").alias("key_rest")]
    prints = stored(docs.select("doc_id", *key, fingerprints(F.col("text"), shingle).alias("print")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key", "key_rest"))
    stays = with_component(prints, distance).groupBy("component").agg(first.alias("first")).select("first.key", "first.key_rest")
    rows = docs.select(F.struct("*").alias("doc"), *key).groupBy("key", "key_rest").agg(F.first("doc").alias("doc"))
    return rows.join(stored(stays, "staying"), ["key", "key_rest"], "left_semi").select("doc.*")
