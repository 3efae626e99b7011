"""Token files: documents as token ids in Simple-8b words, in ascending order of id.

A file is a Parquet dataset with one row per block of documents, so any store
that Spark reaches can hold it. A block's ids are packed into 64-bit words: the
top four bits select how many ids, of how many bits each, fill the other 60.
The selector for a single id is the escape for ids of over 30 bits. Packing
starts anew every ``CHUNK`` ids, and each block lists where its chunks' words
end, so that all chunks decode side by side.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clusterlens.llm.common import SMALL_BATCHES, applied, stored

#: Ids in a word by selector; each has 60 // count bits.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
#: Up to this selector all positions are tried, then only those that fitted so far.
DENSE = 6
CHUNK = 128
#: Characters after which a block ends.
BLOCK_CHARS = 1 << 20
#: Pieces of text whose ids a worker remembers.
CACHED_PIECES = 1 << 20
#: Pieces that are encoded as one text.
JOINED_PIECES = 1 << 10
LONG_BLANK = re.compile(r"\s\s(?:\s|\Z)")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` as words, and the number of words up to the end of each chunk."""
    chunks, row = -(-len(ids) // CHUNK), CHUNK + COUNTS[-1]
    inner = (np.arange(chunks)[:, None] * row + np.arange(CHUNK)).ravel()
    padded = np.zeros(chunks * row + COUNTS[-1], np.uint32)
    padded[inner[: len(ids)]] = ids
    # The largest selector that fits at each position; what fits many ids fits fewer, so few positions are left soon.
    best = np.zeros(chunks * row, np.int8)
    largest, alive = padded[: chunks * row].copy(), None
    for selector in range(1, len(COUNTS)):
        limit = np.uint64(1) << np.uint64(60 // COUNTS[selector])
        if selector < DENSE:
            np.maximum(largest, padded[selector : selector + len(largest)], out=largest)
            best += largest < limit
            continue
        alive = inner[best[inner] == selector - 1] if alive is None else alive
        for k in range(COUNTS[selector - 1], COUNTS[selector]):
            largest[alive] = np.maximum(largest[alive], padded[alive + k])
        alive = alive[largest[alive] < limit]
        best[alive] = selector
    # Step from word to word in all chunks at once.
    at, ends, begins = np.arange(chunks) * row, np.arange(chunks) * row + CHUNK, np.zeros(chunks * row, bool)
    while len(at):
        begins[at] = True
        at = at + COUNTS[best[at]]
        going = at < ends
        at, ends = at[going], ends[going]
    first = np.flatnonzero(begins)
    chosen = best[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector, count in enumerate(COUNTS):
        own = np.flatnonzero(chosen == selector)
        for k in range(count if len(own) else 0):
            words[own] |= padded[first[own] + k].astype(np.uint64) << np.uint64(k * (60 // count))
    return words, np.searchsorted(first, np.arange(1, chunks + 1) * row).astype(np.uint32)


def unpack(words: np.ndarray, chunk_ends: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` made into ``words``."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[chosen]
    before = np.cumsum(counts) - counts
    chunk_starts = np.concatenate([[0], chunk_ends[:-1]]).astype(np.int64)
    sizes = np.diff(np.append(chunk_starts, len(words)))
    chunk = np.repeat(np.arange(len(chunk_ends)), sizes)
    inside = before - np.repeat(before[chunk_starts] if len(words) else before, sizes)
    ids = np.zeros(len(chunk_ends) * CHUNK, np.uint64)
    for selector, count in enumerate(COUNTS):
        own, bits = np.flatnonzero(chosen == selector), 60 // count
        for k in range(count if len(own) else 0):
            place = inside[own] + k
            real = place < CHUNK
            ids[chunk[own[real]] * CHUNK + place[real]] = words[own[real]] >> np.uint64(k * bits) & np.uint64((1 << bits) - 1)
    return ids[:n].astype(np.uint32)


class PieceEncoder:
    """Encodes whole texts with a byte-level tokenizer, each different piece between blanks once.

    Byte-level pre-tokenizers cut before the last blank of a run, so a text's
    ids are those of its pieces, each with the blank or line end before it.
    Texts with three blanks in a row, or two at the end, are encoded whole; so
    are those that spell one of the tokenizer's added tokens, which are cut out
    before any blank is looked at.

    Known pieces lie one after another in a few arrays and are found by their
    hashes, which takes far less memory than a dictionary of strings. What is
    found is compared with the piece, so equal hashes do no harm.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        (self.line_end,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = pa.array([], pa.large_string())
        # In ascending order, and where the piece with each hash stands among the known ones.
        self.hashes = np.zeros(0, np.int64)
        self.places = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)
        self.met = np.zeros(0, bool)

    def _forget(self) -> None:
        """Drop the pieces not met since the last time; all, if that makes little room."""
        if self.met.sum() > CACHED_PIECES // 2:
            self.met[:] = False
        kept = np.flatnonzero(self.met)
        self.known = self.known.take(pa.array(kept))
        still = self.met[self.places]
        self.hashes, self.places = self.hashes[still], (np.cumsum(self.met, dtype=np.int32) - 1)[self.places[still]]
        self.ids, self.ends = self._gather(kept)
        self.met = np.zeros(len(kept), bool)

    def _gather(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces at the given places, one after another, and where each one's end."""
        sizes = self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(self.ends[at] - ends[:-1], sizes) + np.arange(ends[-1])], ends

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _find(self, pieces: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Where each piece stands among the known ones; -1 for new ones."""
        at = np.full(len(pieces), -1)
        slots = np.searchsorted(self.hashes, hashes)
        alike = np.flatnonzero(slots < len(self.hashes))
        alike = alike[self.hashes[slots[alike]] == hashes[alike]]
        places = self.places[slots[alike]]
        same = pc.equal(self.known.take(pa.array(places)), pieces.take(pa.array(alike))).to_numpy(zero_copy_only=False)
        at[alike[same]] = places[same]
        return at

    def _learn(self, pieces: list[str]) -> list[int]:
        """Encode new pieces: those without blanks around them as the lines of longer texts, all others one by one.

        Returns where each piece stands among the known ones from now on.
        """
        lines, others = [], []
        for p in set(pieces):
            word = p.strip()
            (lines if word and len(word) + (p[0] == "\n") == len(p) else others).append(p)
        joined = ["".join([p if p[0] == "\n" else "\n " + p for p in lines[i : i + JOINED_PIECES]]) for i in range(0, len(lines), JOINED_PIECES)]
        found = np.concatenate([np.zeros(0, np.uint32), *self._encode(joined)])
        begins = np.flatnonzero(found == self.line_end)
        # Only some pieces have a line end of their own.
        added = np.array([p[0] != "\n" for p in lines], bool)
        encoded = self._encode([p if p[:1] == "\n" else " " + p for p in others])
        places = {p: i for i, p in enumerate([*lines, *others], len(self.known))}
        self.known = pa.concat_arrays([self.known, pa.array([*places], pa.large_string())])
        hashes = np.fromiter(map(hash, places), np.int64, len(places))
        order = np.argsort(hashes)
        slots = np.searchsorted(self.hashes, hashes[order])
        self.places = np.insert(self.places, slots, order + len(self.hashes))
        self.hashes = np.insert(self.hashes, slots, hashes[order])
        self.ids = np.concatenate([self.ids, np.delete(found, begins[added]), *encoded])
        sizes = np.append(np.diff(np.append(begins, len(found))) - added, [len(x) for x in encoded]).astype(np.int64)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.met = np.concatenate([self.met, np.zeros(len(sizes), bool)])
        return [places[p] for p in pieces]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        whole = [i for i, t in enumerate(texts) if LONG_BLANK.search(t) or any(token in t for token in self.added)]
        split = list(texts)
        for i in whole:
            split[i] = ""
        lists = pc.split_pattern(pc.replace_substring(pa.array(split, pa.large_string()), "\n", " \n"), " ")
        counts, pieces = lists.value_lengths().to_numpy(), lists.flatten()
        firsts = np.cumsum(counts) - counts
        # What stands before the first blank has none of its own.
        heads = self._encode(pieces.take(pa.array(firsts)).to_pylist())
        coded = pieces.filter(pa.array(np.bincount(firsts, minlength=len(pieces)) == 0)).dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_PIECES:
            self._forget()
        at = self._find(coded.dictionary, np.fromiter(map(hash, different), np.int64, len(different)))
        unknown = np.flatnonzero(at < 0)
        at[unknown] = self._learn([different[i] for i in unknown])
        self.met[at] = True
        flat, ends = self._gather(at[coded.indices.to_numpy()])
        cuts = ends[np.cumsum([0, *(counts - 1)])]
        found = [np.concatenate([h, flat[a:b]]) for h, a, b in zip(heads, cuts, cuts[1:], strict=False)]
        for i, ids in zip(whole, self._encode([texts[i] for i in whole]), strict=True):
            found[i] = ids
        return found


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that each finds the pieces that others have met."""
    # A task has one core. Threads of the tokenizer would each keep memory of their own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) to a new token file at ``path``.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file, which all
    executors can open. Documents are in ascending order of ``doc_id``, null
    first; rows with the same id are in the order of their texts. Each ends
    with ``end_id``, so a null or empty text is that id alone. Other columns are
    ignored.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, block = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            group = np.cumsum([len(t) for t in texts]) // BLOCK_CHARS
            for a, b in zip(edges := [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)], edges[1:], strict=False):
                if a == b:
                    continue
                found = [np.append(ids, np.uint32(end_id)) for ids in encoder(texts[a:b])]
                words, chunk_ends = pack(np.concatenate(found))
                yield pd.DataFrame(
                    {
                        "part": [part],
                        "block": [block],
                        "doc_ids": [batch["doc_id"].iloc[a:b].tolist()],
                        "sizes": [[len(ids) for ids in found]],
                        "n_ids": [sum(len(ids) for ids in found)],
                        "chunk_ends": [chunk_ends.astype("<u4").tobytes()],
                        "words": [words.astype("<u8").tobytes()],
                    }
                )
                block += 1
            # The worker stays for later tasks, and Arrow would keep the memory of all blocks so far.
            pa.default_memory_pool().release_unused()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = "part int, block int, doc_ids array<string>, sizes array<long>, n_ids long, chunk_ends binary, words binary"
    # Ids travel as text, for a null among numbers would turn them into floats.
    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = in_order.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(encode, schema)
    with applied(docs.sparkSession, SMALL_BATCHES):
        blocks.withColumn("doc_ids", F.col("doc_ids").cast(f"array<{id_type}>")).write.option("compression", "none").parquet(path)


def _documents(blocks: pd.DataFrame) -> Iterator[tuple[str | None, int, np.ndarray]]:
    """(doc_id, ids before it, its ids) of each document in rows of a token file."""
    for row in blocks.itertuples(index=False):
        ids = unpack(np.frombuffer(row.words, "<u8"), np.frombuffer(row.chunk_ends, "<u4"), row.n_ids)
        ends = np.cumsum(row.sizes)
        for doc_id, size, end in zip(row.doc_ids, row.sizes, ends, strict=True):
            yield doc_id, row.start + end - size, ids[end - size : end]


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token file with ``start``, the number of ids in all blocks before."""
    blocks = spark.read.parquet(path)

    def before(within: WindowSpec) -> Column:
        return F.coalesce(F.sum("n_ids").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # One row per task that wrote, then one row per block of such a task.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", before(Window.orderBy("part")).alias("first"))
    starts = blocks.select("part", "block", "n_ids").join(parts, "part")
    starts = starts.select("part", "block", (F.col("first") + before(Window.partitionBy("part").orderBy("block"))).alias("start"))
    return blocks.join(stored(starts, "block_starts"), ["part", "block"]).withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))


def _id_type(spark: SparkSession, path: str) -> str:
    return spark.read.parquet(path).schema["doc_ids"].dataType.elementType.simpleString()


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id``, ``start`` (ids of all before it) and ``ids``."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, start, ids in _documents(batch):
                yield pd.DataFrame({"doc_id": [doc_id], "start": [start], "ids": [ids.astype(np.int64)]})

    found = _blocks(spark, path).mapInPandas(decode, "doc_id string, start long, ids array<long>")
    return found.withColumn("doc_id", F.col("doc_id").cast(_id_type(spark, path)))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of a token file starts, how many ids it has, and their checksum.

    ``ids_crc32`` is the CRC-32 of the decoded ids as little-endian 32-bit numbers.
    """

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(d, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for d, start, ids in _documents(batch)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    found = _blocks(spark, path).mapInPandas(check, "doc_id string, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.col("doc_id").cast(_id_type(spark, path)))
