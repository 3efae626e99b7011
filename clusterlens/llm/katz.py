"""Katz back-off language model of words, learned from and applied to a whole corpus.

Texts are cut into blocks, and tables of n-grams into shards; neither is ever
held whole. For each length of n-grams, shortest first, a block asks the shards
once for every different n-gram that it has. With the question it sends how
often the n-gram occurs and how probable its last word is after the shorter
context. A shard adds up what all blocks send, discounts the counts by
Good-Turing, gives what is left of each context to the words not seen there, and
answers with probabilities. So each length backs off to the one before it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.common import discard, stored

#: Bytes of text after which a block ends.
BLOCK_BYTES = 6 << 20
#: Tokens of the corpus for each shard.
SHARD_TOKENS = 1 << 21
#: Contexts with a larger part of all learned tokens than this are spread over the shards.
WIDE = 1e-3
#: Counts up to this are discounted.
SMALL = 5
#: Bytes of a word's hash that tell the words after one context apart.
WORD_BYTES = 6
#: Spark hands a task's rows to Python in batches; with blocks as rows, few fit the memory.
FEW_BLOCKS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES)}
#: Codes of the signs after and before each text.
END, START = 0, 1
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit numbers."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(31))) * STEP
        return (values ^ (values >> np.uint64(29))) * STEP


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 3)


def unpacked(parts: Iterable[bytes], kind: type) -> np.ndarray:
    """What ``packed`` made into ``parts``, one after another."""
    return np.frombuffer(b"".join(map(zstandard.decompress, parts)), kind)


def cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts (``doc_id``, ``text``, ``learn``) as codes of tokens, with a hash for each code."""
    part, number, waiting = TaskContext.get().partitionId(), 0, []

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(waiting).combine_chunks()
        pieces = pc.ascii_split_whitespace(pc.ascii_lower(rows["text"].combine_chunks().fill_null("")))
        words = pieces.flatten()
        # Blanks at the edges of a text leave empty words.
        real = pc.not_equal(words, "")
        until = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
        ends = np.cumsum(pieces.value_lengths().to_numpy())
        sizes = until[ends] - until[np.append(0, ends[:-1])]
        words = words.filter(real).dictionary_encode()
        codes = np.zeros(len(words) + 2 * len(sizes), np.int32)
        codes[np.arange(len(words)) + 2 * np.repeat(np.arange(len(sizes)), sizes) + 1] = words.indices.to_numpy() + 2
        codes[np.cumsum(sizes + 2) - sizes - 2] = START
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, ["\n", "\n\n", *words.dictionary.to_pylist()]), np.uint64)
        found = {
            "block": pa.array([part << 32 | number]),
            "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.string())),
            "learn": pa.array([rows["learn"].to_pylist()]),
            "sizes": pa.array([(sizes + 1).tolist()]),
            "codes": pa.array([packed(codes)]),
            "words": pa.array([packed(hashes)]),
        }
        return pa.RecordBatch.from_pydict(found)

    size = 0
    for batch in batches:
        groups = (size + np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))) // BLOCK_BYTES
        for a, b in zip(edges := [0, *(np.flatnonzero(np.diff(groups)) + 1), len(batch)], edges[1:], strict=False):
            waiting.append(batch.slice(a, b - a))
            size += waiting[-1]["text"].nbytes
            if size >= BLOCK_BYTES:
                yield block()
                number, waiting, size = number + 1, [], 0
    if sum(map(len, waiting)):
        yield block()


@dataclass
class Level:
    """The different n-grams of one length in a block.

    ``at`` has the n-gram that ends at each token, ``hashes`` one for each
    n-gram. The answers are ``counts``, how often it was learned, and
    ``chances``, how probable its last word is after the others.
    """

    at: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    chances: np.ndarray


@dataclass(frozen=True)
class Question:
    """What a block asks about n-grams: one entry for each, by shard and context; ``word`` is a hash of the last word."""

    shard: np.ndarray
    context: np.ndarray
    wide: np.ndarray
    word: np.ndarray
    count: np.ndarray
    lower: np.ndarray

    def messages(self, block: int) -> pd.DataFrame:
        """A row for each shard, with each context once."""
        starts = np.flatnonzero(np.append(True, (np.diff(self.shard) != 0) | (self.context[1:] != self.context[:-1])))
        runs = np.diff(np.append(starts, len(self.shard))).astype(np.int32)
        shards, first = np.unique(self.shard, return_index=True)
        ends, run_ends = np.append(first, len(self.shard)), np.append(np.searchsorted(starts, first), len(starts))

        def parts(values: np.ndarray, ends: np.ndarray) -> list[bytes]:
            return [packed(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)]

        by_run = {"context": self.context[starts], "wide": self.wide[starts], "run": runs}
        by_key = {"word": self.word.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES], "count": self.count.astype(np.int32), "lower": self.lower.astype(np.float32)}
        return pd.DataFrame(
            {"shard": shards, "block": block, **{k: parts(v, run_ends) for k, v in by_run.items()}, **{k: parts(v, ends) for k, v in by_key.items()}}
        )


def follow(row: dict, order: int, shards: int, learned: int) -> tuple[list[Level], Question | None]:
    """The levels of a block for which ``row`` has answers, and the question for the next one, up to ``order``."""
    codes, words = unpacked([row["codes"]], np.int32), unpacked([row["words"]], np.uint64)
    inner = codes != START
    learn = np.repeat(np.array(row["learn"], bool), np.array(row["sizes"]) + 1) & inner
    levels: list[Level] = []
    while len(levels) < order:
        if not levels:
            at, hashes, start = codes, words, START
            asked = last_words = np.delete(np.arange(len(words)), START)
            context, wide, lower = np.zeros(len(asked), np.uint64), np.ones(len(asked), bool), np.ones(len(asked))
        else:
            # All texts start in the same context, whatever its length.
            last, start = levels[-1], 0
            _, first, at = np.unique(
                np.where(inner, np.append(0, last.at[:-1]).astype(np.int64) * len(words) + codes, -1), return_index=True, return_inverse=True
            )
            at = at.astype(np.int32)
            asked, ends = np.arange(1, len(first)), first[1:]
            last_words = codes[ends]
            before = last.at[ends - 1]
            context, wide, lower = last.hashes[before], last.counts[before] > WIDE * learned, last.chances[last.at[ends]]
            hashes = np.append(words[START], mixed(context * np.uint64(3) + words[last_words]))
        shard = (mixed(np.where(wide, hashes[asked], context)) % np.uint64(shards)).astype(np.int64)
        queue = np.lexsort((context, shard))
        asked = asked[queue]
        if len(levels) == len(row["answers"]):
            count = np.bincount(at[learn], minlength=len(hashes))[asked]
            return levels, Question(shard[queue], context[queue], wide[queue], words[last_words[queue]], count, lower[queue])
        answers = row["answers"][len(levels)]
        level = Level(at, hashes, np.zeros(len(hashes), np.int64), np.ones(len(hashes)))
        level.counts[asked] = unpacked((a["counts"] for a in answers), np.int64)
        level.chances[asked] = unpacked((a["chances"] for a in answers), np.float32)
        level.counts[start] = (levels or [level])[0].counts[END]
        levels.append(level)
    return levels, None


def good_turing(seen: list[int]) -> np.ndarray:
    """The part of each count that is kept, from how many n-grams were seen once, twice and so on; the last is for all larger counts."""
    kept = np.ones(SMALL + 2)
    share = (SMALL + 1) * seen[SMALL] / max(seen[0], 1)
    for r in range(1, SMALL + 1):
        new = (r + 1) * seen[r] / (r * max(seen[r - 1], 1))
        by_rule = (new - share) / (1 - share) if share < 1 else 0
        # Few n-grams don't follow the rule.
        kept[r] = by_rule if 0 < by_rule < 1 else 1 - 0.5 / r
    return kept


def left_over(total: np.ndarray, small: np.ndarray, lower: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What to divide the counts after each context by, and the weight of the shorter context for words not seen there.

    ``small`` has how many words followed the context once, twice and so on, and
    ``lower`` how probable all that followed are after the shorter context.
    """
    taken = small @ ((1 - kept[1:-1]) * np.arange(1, SMALL + 1))
    # Where no count is small, one more is counted, so that something is left for new words.
    whole = total + (taken == 0)
    return whole, (taken + (taken == 0)) / whole / np.maximum(1 - lower, 1e-12)


def merge(rows: pd.DataFrame) -> pd.DataFrame:
    """A shard of the table of n-grams, and which of them each block has asked for."""
    run = unpacked(rows["run"], np.int32)
    context, word = np.repeat(unpacked(rows["context"], np.uint64), run), np.zeros((run.sum(), 8), np.uint8)
    word[:, :WORD_BYTES] = unpacked(rows["word"], np.uint8).reshape(-1, WORD_BYTES)
    word = word.view(np.uint64).ravel()
    order = np.lexsort((word, context))
    new_context = np.append(True, np.diff(context[order]) != 0)
    new = new_context | np.append(True, np.diff(word[order]) != 0)
    first, at = order[new], np.empty(len(order), np.int32)
    at[order] = np.cumsum(new) - 1
    contexts, of = context[order[new_context]], np.cumsum(new_context[new]) - 1
    counts = np.bincount(at, unpacked(rows["count"], np.int32)).astype(np.int64)
    lower, seen = unpacked(rows["lower"], np.float32)[first].astype(np.float64), counts > 0
    if not contexts.any():
        # What comes before all words is one unknown word: it has what no known one takes.
        lower = (~seen).astype(float)
    sums = np.stack(
        [
            np.bincount(of, counts, len(contexts)),
            *(np.bincount(of[counts == r], minlength=len(contexts)) for r in range(1, SMALL + 1)),
            np.bincount(of[seen], lower[seen], len(contexts)),
        ],
        axis=1,
    )
    spread = np.unique(of[np.repeat(unpacked(rows["wide"], bool), run)[first]])
    found = {
        "shard": rows["shard"].iloc[0], "blocks": rows["block"].tolist(), "sizes": [int(unpacked([r], np.int32).sum()) for r in rows["run"]],
        # Blocks ask in the order of contexts, so the steps from one n-gram to the next are small.
        "steps": packed(np.diff(at, prepend=np.int32(0))), "widths": packed(np.bincount(of).astype(np.int32)),
        "counts": packed(counts), "lower": packed(lower.astype(np.float32)), "sums": packed(sums),
        "seen": [int(seen.sum()), *(int((counts == r).sum()) for r in range(1, SMALL + 2))],
        "spread": spread.tolist(), "spread_contexts": contexts[spread].view(np.int64).tolist(), "spread_sums": sums[spread].tolist(),
    }
    return pd.DataFrame([found])


def answer(shard: pd.Series, kept: np.ndarray, spread: dict[int, list[float]]) -> pd.DataFrame:
    """The counts and chances that a shard gives to each block."""
    counts, lower = unpacked([shard["counts"]], np.int64), unpacked([shard["lower"]], np.float32)
    sums = unpacked([shard["sums"]], np.float64).reshape(-1, SMALL + 2).copy()
    for at, context in zip(shard["spread"], shard["spread_contexts"], strict=True):
        sums[at] = spread[context]
    # Where nothing is taken from small counts, one more is counted, so that something is left for new words.
    untouched = sums[:, 1:-1].sum(axis=1) == 0
    whole = sums[:, 0] + untouched
    taken = sums[:, 1:-1] @ ((1 - kept[1:-1]) * np.arange(1, SMALL + 1)) + untouched
    weight = taken / whole / np.maximum(1 - sums[:, -1], 1e-12)
    of = np.repeat(np.arange(len(sums)), unpacked([shard["widths"]], np.int32))
    chances = np.where(counts > 0, counts * kept[np.minimum(counts, SMALL + 1)] / whole[of], weight[of] * lower)
    at, ends = np.cumsum(unpacked([shard["steps"]], np.int32)), np.cumsum(shard["sizes"])
    parts = [at[a:b] for a, b in zip([0, *ends], ends, strict=False)]
    return pd.DataFrame(
        {"block": shard["blocks"], "shard": shard["shard"], "counts": [packed(counts[p]) for p in parts], "chances": [packed(chances[p].astype(np.float32)) for p in parts]}
    )


def score(row: dict, levels: list[Level], known: int, learned: int) -> pd.DataFrame:
    """The documents of a block with their log10 probabilities."""
    sizes = np.array(row["sizes"])
    starts = np.cumsum(sizes + 1) - sizes - 1
    inner = levels[0].at != START
    counts = levels[0].counts[levels[0].at]
    base = np.log10((counts + 0.1) / (learned + 0.1 * (known + 1)))
    chances = np.log10(levels[-1].chances[levels[-1].at])
    columns = [np.add.reduceat(np.where(inner, values, 0), starts) for values in ((counts > 0).astype(int), base, chances)]
    return pd.DataFrame(dict(zip(["doc_id", "n_tokens", "n_known", "base_score", "score"], [row["doc_ids"], sizes, *columns], strict=True)))


BLOCKS = "block long, doc_ids array<string>, learn array<boolean>, sizes array<long>, codes binary, words binary"
QUESTIONS = "shard long, block long, context binary, wide binary, run binary, word binary, count binary, lower binary"
SHARDS = """shard long, blocks array<long>, sizes array<long>, steps binary, widths binary, counts binary, lower binary, sums binary,
    seen array<long>, spread array<long>, spread_contexts array<long>, spread_sums array<array<double>>"""
ANSWERS = "block long, shard long, counts binary, chances binary"
SCORES = "doc_id string, n_tokens long, n_known long, base_score double, score double"


def _records(batches: Iterator[pd.DataFrame], answers: int) -> Iterator[dict]:
    for batch in batches:
        for row in batch.to_dict("records"):
            yield {**row, "answers": [row[f"answers{k}"] for k in range(answers)]}


def katz_scores(docs: DataFrame, learn: str, order: int = 2) -> DataFrame:
    """How probable every row of ``docs`` (``doc_id``, ``text``) is under a model of those where column ``learn`` is true.

    Tokens are words between ASCII blanks, A-Z in lower case, and an end; a null
    text has the end only. The model predicts each token from up to ``order`` - 1
    before it. All words that were never learned count as one unknown word. Rows
    are told apart by position, so ids may be null or repeat. Other columns are
    ignored; an empty table gives an empty result.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, the tokens that were learned,
    ``train_tokens``, the number of learned tokens, ``base_score``, the log10
    probability with 0.1 added to each token's count and no context, and
    ``score``, that of the model.
    """
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    asking = stored(texts.mapInArrow(cut_blocks, BLOCKS), "katz_blocks")
    tokens = asking.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n))).first()[0]
    shards = (tokens or 0) // SHARD_TOKENS + 1
    known = learned = 0
    for length in range(1, order + 1):

        def ask(batches: Iterator[pd.DataFrame], length: int = length, learned: int = learned) -> Iterator[pd.DataFrame]:
            for row in _records(batches, length - 1):
                # Not kept in a variable, which would hold one block's arrays while the next one's are made.
                yield follow(row, order, shards, learned)[1].messages(row["block"])

        merged = stored(asking.mapInPandas(ask, QUESTIONS).groupBy("shard").applyInPandas(merge, SHARDS), "katz_shards", FEW_BLOCKS)
        seen = merged.agg(*(F.sum(F.get("seen", F.lit(k))) for k in range(SMALL + 2))).first()
        # At most one context for each WIDE-th part of the tokens.
        pairs = merged.select(F.explode(F.arrays_zip("spread_contexts", "spread_sums")).alias("s")).select("s.*")
        sums = pairs.groupBy("spread_contexts").agg(F.array(*(F.sum(F.get("spread_sums", F.lit(k))) for k in range(SMALL + 2))).alias("sums"))
        spread = {r["spread_contexts"]: r["sums"] for r in sums.collect()}
        if length == 1:
            known, learned = seen[0] or 0, int(spread[0][0]) if spread else 0
        kept = good_turing([n or 0 for n in seen[1:]])

        def reply(batches: Iterator[pd.DataFrame], kept: np.ndarray = kept, spread: dict[int, list[float]] = spread) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, shard in batch.iterrows():
                    yield answer(shard, kept, spread)

        answers = merged.mapInPandas(reply, ANSWERS).groupBy("block")
        answers = answers.agg(F.array_sort(F.collect_list(F.struct("shard", "counts", "chances"))).alias(f"answers{length - 1}"))
        asked, asking = asking, asking.join(answers, "block")
        if length < order:
            asking = stored(asking, "katz_blocks")
            discard(asked)
            discard(merged)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in _records(batches, order):
            yield score(row, follow(row, order, shards, learned)[0], known, learned)

    found = stored(asking.mapInPandas(finish, SCORES), "katz_scores", FEW_BLOCKS)
    discard(asked)
    discard(merged)
    return found.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), "n_tokens", "n_known", F.lit(learned).cast("long").alias("train_tokens"), "base_score", "score")
