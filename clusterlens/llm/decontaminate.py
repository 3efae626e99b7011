"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item when most of the item's words can be covered
by passages of the document, in whatever order they stand there. Documents and
items are joined by seeds, hashes of a few words in a row that both contain; for
the pairs that meet, the longest common passages are then marked one after
another, found by running Karp-Rabin hashes.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.common import SMALL_BATCHES, stored

#: ASCII letters lower-cased, ASCII punctuation as blanks.
PLAIN = bytes.maketrans(
    string.ascii_uppercase.encode() + string.punctuation.encode(),
    string.ascii_lowercase.encode() + b" " * len(string.punctuation),
)
STEP, PRIME = 1_000_003, (1 << 61) - 1
#: Stands between separate passages of a document.
GAP = -1
#: Word hashes that a task remembers.
CACHED_WORDS = 1 << 18


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split()


def running_hashes(tokens: Sequence[int], marked: Sequence[bool], length: int) -> Iterator[tuple[int, int]]:
    """(start, Karp-Rabin hash) of every window of ``length`` unmarked tokens."""
    top = pow(STEP, length - 1, PRIME)
    value = run = 0
    for i, token in enumerate(tokens):
        if marked[i] or token == GAP:
            value = run = 0
            continue
        if run >= length:
            value = (value - tokens[i - length] * top) % PRIME
        value = (value * STEP + token) % PRIME
        run += 1
        if run >= length:
            yield i - length + 1, value


def tile(item: Sequence[int], passages: Sequence[int], shortest: int) -> int:
    """How many tokens of ``item`` the longest non-overlapping matches in ``passages`` cover."""
    in_item, in_passages = [False] * len(item), [False] * len(passages)
    covered, length = 0, max(shortest, len(item) // 2)
    while True:
        starts = defaultdict(list)
        for i, value in running_hashes(item, in_item, length):
            starts[value].append(i)
        found = []
        for j, value in running_hashes(passages, in_passages, length):
            for i in starts.get(value, ()):
                n = 0
                while (
                    i + n < len(item) and j + n < len(passages) and item[i + n] == passages[j + n]
                    and not in_item[i + n] and not in_passages[j + n]
                ):
                    n += 1
                if n >= length:
                    found.append((-n, i, j))
        for n, i, j in sorted(found):
            if not any(in_item[i : i - n]) and not any(in_passages[j : j - n]):
                in_item[i : i - n] = in_passages[j : j - n] = [True] * -n
                covered -= n
        # What a longer match has cut short is found again with the same length.
        if not found:
            if length == shortest:
                return covered
            length = max(shortest, length // 2)


class WordHashes(dict):
    """64-bit hashes of words, each computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def seed_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on, given the words' own hashes."""
    n = max(0, len(hashes) - length + 1)
    value = np.zeros(n, np.uint64)
    for k in range(length):
        value = (value + hashes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
    return value


def seeds_of(texts: DataFrame, length: int, wanted: np.ndarray | None = None) -> DataFrame:
    """``id``, ``place`` and ``seed`` of every ``length`` words in a row in ``texts`` (``id``, ``text``).

    ``wanted`` is a bitmap over the seeds' low bits; seeds whose bit isn't set are left out.
    """
    sent = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        bits = None if sent is None else sent.value
        for batch in batches:
            for text_id, text in zip(batch["id"], batch["text"], strict=True):
                found = words(text)
                seeds = seed_hashes(np.fromiter(map(known.__getitem__, found), np.uint64, len(found)), length)
                places = np.arange(len(seeds))
                if bits is not None:
                    slots = seeds & np.uint64(8 * len(bits) - 1)
                    places = np.flatnonzero(bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1)
                if len(places):
                    yield pd.DataFrame({"id": text_id, "place": places, "seed": seeds[places].view(np.int64)})

    return texts.mapInPandas(find, "id string, place long, seed long")


def bitmap(seeds: DataFrame, bits: int) -> np.ndarray:
    """A map of 2 ** ``bits`` bits in which the low bits of every ``seed`` are set. Its size doesn't depend on the table's."""
    # Spark's bitmaps count from 1 and hold 2 ** 15 bits each.
    slot = F.col("seed").bitwiseAND(F.lit((1 << bits) - 1)) + 1
    parts = seeds.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    found = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        found[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def covered_share(text: str, shared: Sequence[int], shortest: int, coverage: float) -> float:
    """The share of the item ``text`` that a document covers.

    ``shared`` holds their common seeds in order, each as its place in the
    document times 2 ** 32 plus a place in the item. Shares that can't reach
    ``coverage`` are returned as 0.
    """
    numbers: dict[bytes, int] = {}
    item = [numbers.setdefault(w, len(numbers)) for w in words(text)]
    passages, end = [], 0
    for both in shared:
        place, at = divmod(int(both), 1 << 32)
        if place > end:
            passages.append(GAP)
        passages += item[at + max(0, end - place) : at + shortest]
        end = place + shortest
    # Fewer shared words than the threshold asks for can't reach it.
    if len(passages) < coverage * len(item):
        return 0.0
    return tile(item, passages, shortest) / len(item)


def covered_items(pairs: DataFrame, items: DataFrame, shortest: int, coverage: float) -> DataFrame:
    """Those of ``pairs`` (``text_md5``, ``item_md5``, ``shared``) that cover at least ``coverage`` of their item, with the share."""

    @F.pandas_udf("double")
    def share(item: pd.Series, shared: pd.Series) -> pd.Series:
        return pd.Series([covered_share(t, s, shortest, coverage) for t, s in zip(item, shared, strict=True)], dtype="float64")

    # Spark may compute a deterministic function once to filter and again for the column. Each would take Python workers
    # of its own, which an executor keeps for later jobs with all that they remember.
    once = share.asNondeterministic()
    scored = pairs.join(items.withColumnRenamed("id", "item_md5"), "item_md5").select("text_md5", "item_md5", once("text", "shared").alias("coverage"))
    return scored.where(F.col("coverage") >= coverage)


def leaking_texts(docs: DataFrame, benchmark: DataFrame, shortest: int, coverage: float, bits: int) -> DataFrame:
    """``text_md5``, ``item_md5`` and ``coverage`` of the different texts of ``docs`` that leak texts of ``benchmark``."""
    items = benchmark.where("text is not null").select(F.md5("text").alias("id"), "text").distinct()
    seeds = stored(seeds_of(items, shortest).groupBy(F.col("id").alias("item_md5"), "seed").agg(F.min("place").alias("at")), "benchmark_seeds")
    texts = docs.where("text is not null").select(F.md5("text").alias("id"), "text")
    # Copies of a text have the same rows here and are compared once.
    met = seeds_of(texts, shortest, bitmap(seeds, bits)).distinct().join(seeds, "seed")
    both = F.shiftleft("place", 32) + F.col("at")
    pairs = met.groupBy(F.col("id").alias("text_md5"), "item_md5").agg(F.sort_array(F.collect_list(both)).alias("shared"))

    return stored(covered_items(pairs, items, shortest, coverage), "leaks", SMALL_BATCHES)


def find_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = 5, coverage: float = 0.8, bits: int = 26) -> DataFrame:
    """Which rows of ``docs`` (``doc_id``, ``text``) leak which items of ``benchmark`` (``item_id``, ``text``).

    Words are compared without ASCII case and punctuation. An item is leaked if
    passages of at least ``shortest`` words, each used once, cover at least the
    share ``coverage`` of it. Items with fewer words, null texts and empty
    tables have no leaks; repeated rows leak each for themselves. Other columns
    are ignored.

    Before the join, a bitmap of 2 ** ``bits`` bits (15 or more) drops most
    seeds of documents that no item has. It changes the cost, not the result.

    Returns ``doc_id``, ``item_id`` and ``coverage``, a row for each leak.
    """
    leaks = leaking_texts(docs, benchmark, shortest, coverage, bits)
    named = leaks.join(benchmark.select("item_id", F.md5("text").alias("item_md5")), "item_md5")
    return docs.select("doc_id", F.md5("text").alias("text_md5")).join(named, "text_md5").select("doc_id", "item_id", "coverage")


def without_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = 5, coverage: float = 0.8, bits: int = 26) -> DataFrame:
    """The rows of ``docs`` that leak no item of ``benchmark``, by the rules of ``find_leaks``."""
    leaks = leaking_texts(docs, benchmark, shortest, coverage, bits).select("text_md5").distinct()
    return docs.join(leaks, F.md5(docs["text"]) == leaks["text_md5"], "left_anti")
