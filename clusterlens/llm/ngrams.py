"""Character n-gram language models with interpolated Kneser-Ney smoothing.

Counting and smoothing are Spark aggregations and joins of count tables, dealt
out by n-gram. The log probability of a text is a sum over its n-grams, so a
finished model can be cut into tables of bounded size. Tasks look up the n-grams
of a text in one table, by 64-bit hashes; what several tables find is added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.llm.common import cut, stored

#: Characters handled at once; larger texts are cut into overlapping pieces.
BLOCK_CHARS = 1 << 20
#: Odd multiplier of the rolling hash of code points.
STEP = np.uint64(0x9E3779B97F4A7C15)
#: The most n-grams, and models, in a table that a task holds.
TABLE_NGRAMS, TABLE_MODELS = 1 << 22, 8

Fold = Callable[[np.ndarray], np.ndarray]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def rolling_hashes(codes: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """For each length up to ``order``, a hash of the n-gram ending at each position."""
    wide, power = codes.astype(np.uint64), np.uint64(1)
    total = np.zeros(len(codes), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(order):
            total[k:] += wide[: len(codes) - k] * power
            yield total
            power = power * STEP


def keys(codes: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """For each length up to ``order``, the key of the n-gram ending at each position; 0 is that of the empty one."""
    for k, h in enumerate(rolling_hashes(codes, order), 1):
        with np.errstate(over="ignore"):
            yield ((h ^ (h >> np.uint64(29))) + np.uint64(k)) * STEP


def blocks(texts: Sequence[str | None], order: int, fold: Fold) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into blocks: (code points, index of each piece's text, first position of each piece).

    Before each piece stand ``order - 1`` characters of context: blanks at the
    start of a text, else what precedes the piece.
    """
    pad = " " * (order - 1)
    parts, owners, size = [], [], 0

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.cumsum([0, *(len(p) for p in parts[:-1])]) + order - 1
        return fold(code_points("".join(parts))), np.array(owners), starts

    for i, text in enumerate(texts):
        padded = pad + (text or "")
        for at in range(0, len(padded) - order + 1, BLOCK_CHARS):
            parts.append(padded[at : at + BLOCK_CHARS + order - 1])
            owners.append(i)
            size += len(parts[-1])
            if size >= BLOCK_CHARS:
                yield block()
                parts, owners, size = [], [], 0
    if parts:
        yield block()


def inside(n: int, starts: np.ndarray, order: int) -> np.ndarray:
    """Which of ``n`` positions belong to pieces, not to the context before them."""
    mask = np.ones(n, bool)
    for k in range(1, order):
        mask[starts - k] = False
    return mask


def ngram_counts(texts: DataFrame, order: int, fold: Fold) -> DataFrame:
    """How often each character n-gram of length ``order`` occurs, by ``model``.

    ``texts`` has ``model`` and ``text``. Each task sends one row for each
    distinct n-gram of a block.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model, rows in batch.groupby("model"):
                for codes, _, starts in blocks(rows["text"].tolist(), order, fold):
                    *_, grams = rolling_hashes(codes, order)
                    at = np.flatnonzero(inside(len(codes), starts, order))
                    _, first, n = np.unique(grams[at], return_index=True, return_counts=True)
                    joined = codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
                    yield pd.DataFrame({"model": model, "gram": [joined[i - order + 1 : i + 1] for i in at[first]], "n": n})

    found = texts.select("model", "text").mapInPandas(count, "model string, gram string, n long")
    return found.groupBy("model", "gram").agg(F.sum("n").alias("n"))


def discounts(level: DataFrame, modified: bool) -> DataFrame:
    """What to take off counts of one, two and more, from how many n-grams have each small count."""
    seen = [F.count_if(F.col("n") == k).cast("double") for k in (1, 2, 3, 4)]
    table = level.groupBy("model").agg(*(c.alias(f"n{k}") for k, c in enumerate(seen, 1)))
    base = F.when(F.col("n1") + F.col("n2") > 0, F.col("n1") / (F.col("n1") + 2 * F.col("n2"))).otherwise(F.lit(0.5))

    def off(k: int) -> Column:
        by_rule = k - (k + 1) * base * F.try_divide(F.col(f"n{k + 1}"), F.col(f"n{k}"))
        return F.when(by_rule.between(0.05, k - 0.05), by_rule).otherwise(F.lit(0.5 * k))

    one = F.greatest(F.least(base, F.lit(0.95)), F.lit(0.05))
    return table.select("model", *((off(k) if modified else one).alias(f"off{k}") for k in (1, 2, 3)))


def kneser_ney(counts: DataFrame, order: int, modified: bool) -> DataFrame:
    """What each n-gram adds to the log probability of a text.

    ``counts`` holds n-grams of length ``order`` (``model``, ``gram``, ``n``).
    A shorter n-gram counts the different characters seen before it. Each
    n-gram's count is joined with the total of its context and with the
    probability of the n-gram without its first character. ``modified`` uses a
    discount each for counts of one, two and more, else one discount for all.

    Returns ``model``, ``gram``, ``value`` and ``weight``. A character costs the
    back-off weights of all contexts before it (``weight``) and the probability
    of an unseen character (the empty n-gram's ``value``). Every known n-gram
    that ends with it puts its own probability in place of its context's weight
    and the next shorter n-gram's probability; ``value`` is that difference.
    """
    levels = {order: stored(counts, "ngram_counts")}
    for k in range(order - 1, 0, -1):
        levels[k] = cut(
            levels[k + 1].groupBy("model", F.substring("gram", 2, k).alias("gram")).agg(F.count("*").alias("n"))
        )
    shorter = levels[1].groupBy("model").agg(F.lit("").alias("gram"), (1 / (F.count("*") + 1)).alias("p"))
    none = F.lit(0.0)
    found = [shorter.select("model", "gram", F.log("p").alias("value"), none.alias("weight"))]
    for k in range(1, order + 1):
        off = F.when(F.col("n") == 1, F.col("off1")).when(F.col("n") == 2, F.col("off2")).otherwise(F.col("off3"))
        grams = (
            levels[k].join(F.broadcast(discounts(levels[k], modified)), "model")
            .select("model", "gram", "n", off.alias("off"))
            .withColumn("context", F.substring("gram", 1, k - 1))
            .withColumn("suffix", F.substring("gram", 2, k - 1))
        )
        contexts = grams.groupBy("model", "context").agg(
            F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("weight")
        )
        backed_off = F.col("weight") * F.col("p_shorter")
        level = cut(
            grams.join(contexts, ["model", "context"])
            .join(shorter.select("model", F.col("gram").alias("suffix"), F.col("p").alias("p_shorter")), ["model", "suffix"])
            .select("model", "gram", ((F.col("n") - F.col("off")) / F.col("total") + backed_off).alias("p"), backed_off.alias("backed_off"))
        )
        found.append(level.select("model", "gram", F.log(F.col("p") / F.col("backed_off")).alias("value"), none.alias("weight")))
        found.append(contexts.select("model", F.col("context").alias("gram"), none.alias("value"), F.log("weight").alias("weight")))
        shorter = level
    return reduce(DataFrame.union, found)


@dataclass(frozen=True)
class Table:
    """Some n-grams of some models: keys in ascending order, then for each model a row of what they add.

    ``sums`` holds value and weight together. A last key that no n-gram has adds nothing.
    """

    order: int
    models: range
    keys: np.ndarray
    sums: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, order: int, models: range) -> Table:
        """From ``model`` (its position), ``key``, ``value`` and ``weight``."""
        found, at = np.unique(rows["key"].to_numpy().view(np.uint64), return_inverse=True)
        found = np.append(found, np.uint64(2**64 - 1))
        cell = (rows["model"].to_numpy() - models.start) * len(found) + at

        def spread(name: str) -> np.ndarray:
            return np.bincount(cell, rows[name].to_numpy(), len(models) * len(found)).astype(np.float32).reshape(len(models), -1)

        weights = spread("weight")
        return cls(order, models, found, spread("value") + weights, weights)


class Scorer:
    """Looks the n-grams of texts up in a table; made once in each task."""

    def __init__(self, table: Table, n_models: int, fold: Fold) -> None:
        self.table, self.n_models, self.fold = table, n_models, fold
        # Keys are spread evenly: their first bits tell where to look, give or take a few places.
        bits = len(table.keys).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        counts = np.bincount((table.keys >> self.shift).astype(np.int64), minlength=1 << bits)
        self.first = (np.cumsum(counts) - counts).astype(np.int32)

    def _find(self, wanted: np.ndarray) -> np.ndarray:
        """Where each key stands in the table; the last place for those it hasn't."""
        known = self.table.keys
        at = self.first[wanted >> self.shift]
        there = known[at]
        before = np.flatnonzero(there < wanted)
        while len(before):
            at[before] += 1
            there[before] = known[at[before]]
            before = before[there[before] < wanted[before]]
        at[there != wanted] = len(known) - 1
        return at

    def __call__(self, texts: Sequence[str | None]) -> np.ndarray:
        """What the table adds to the cross-entropy of each text under each model, in nats a character."""
        table, order = self.table, self.table.order
        sums = np.zeros((len(texts), self.n_models))
        sizes = np.zeros(len(texts))
        for codes, owners, starts in blocks(texts, order, self.fold):
            context = ~inside(len(codes), starts, order)
            ends = np.append(starts[1:] - order + 1, len(codes))
            np.add.at(sizes, owners, ends - starts)
            for k, wanted in enumerate(keys(codes, order), 1):
                at = self._find(wanted)
                # An n-gram's weight counts for the character after it: from the one before a piece to the last but one.
                edges = at[starts - 1], at[ends - 1]
                at[context] = len(table.keys) - 1
                for j, model in enumerate(table.models):
                    found = np.add.reduceat(table.sums[j][at], starts - order + 1, dtype=np.float64)
                    if k < order:
                        found += table.weights[j][edges[0]] - table.weights[j][edges[1]]
                    np.add.at(sums[:, model], owners, found)
        if table.keys[0] == 0:
            sums[:, table.models] += sizes[:, None] * table.sums[:, 0]
        return -sums / np.maximum(sizes, 1)[:, None]


@dataclass(frozen=True)
class NgramModels:
    """Models by name, as tables that were sent to the executors."""

    names: tuple[str, ...]
    tables: tuple[Broadcast[Table], ...]
    fold: Fold

    def _entropy(self, shared: Broadcast[Table]) -> Column:
        n_models, fold = len(self.names), self.fold

        @F.pandas_udf("array<double>")
        def entropy(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            scorer = Scorer(shared.value, n_models, fold)
            for texts in batches:
                yield pd.Series(list(scorer(texts.tolist())))

        return entropy("text")

    def with_entropy(self, rows: DataFrame) -> DataFrame:
        """``rows`` (``text`` and others) with ``entropy``, the cross-entropy of the text under each model in nats a character.

        With several tables, each has its own tasks, which read all texts; what
        they find is added up by hashes of the text and joined to the rows.
        """
        if len(self.tables) == 1:
            return rows.withColumn("entropy", self._entropy(self.tables[0]))
        names = ["text_hash", "text_hash2"]
        hashes = F.xxhash64("text").alias(names[0]), F.xxhash64(F.lit(1), "text").alias(names[1])
        parts = reduce(DataFrame.union, (rows.select(*hashes, self._entropy(t).alias("part")) for t in self.tables))
        # Copies of a text are in all parts alike, so the mean is that of one copy.
        total = F.array(*(F.avg(F.col("part")[j]) * len(self.tables) for j in range(len(self.names))))
        found = stored(parts.groupBy(*names).agg(total.alias("entropy")), "entropies")
        return rows.select("*", *hashes).join(found, names).drop(*names)


def fit_models(texts: DataFrame, order: int, fold: Fold, modified: bool) -> NgramModels:
    """One model for each value of ``model`` in ``texts`` (``model``, ``text``).

    Every n-gram is kept. The driver receives one table at a time, of about
    ``TABLE_NGRAMS`` n-grams at most, and sends it to the executors.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["gram"].str.len()):
                *_, last = keys(code_points("".join(rows["gram"])), length) if length else [np.zeros(len(rows), np.uint64)]
                ends = last[length - 1 :: length] if length else last
                yield pd.DataFrame({"model": rows["model"], "key": ends.view(np.int64), "value": rows["value"], "weight": rows["weight"]})

    found = kneser_ney(ngram_counts(texts, order, fold), order, modified)
    found = stored(found.mapInPandas(hashed, "model string, key long, value float, weight float"), "ngram_models")
    sizes = {r["model"]: r["count"] for r in found.groupBy("model").count().collect()}
    names = sorted(sizes)
    tables = []
    for start in range(0, len(names), TABLE_MODELS):
        models = range(start, min(start + TABLE_MODELS, len(names)))
        group = [names[i] for i in models]
        parts = -(-sum(sizes[name] for name in group) // TABLE_NGRAMS)
        position = F.array_position(F.array(*map(F.lit, group)), F.col("model")) - 1 + start
        rows = found.where(F.col("model").isin(group)).select(position.cast("int").alias("model"), "key", "value", "weight")
        for part in range(parts):
            table = Table.of(rows.where(F.pmod("key", F.lit(parts)) == part).toArrow(), order, models)
            tables.append(texts.sparkSession.sparkContext.broadcast(table))
    return NgramModels(tuple(names), tuple(tables), fold)
