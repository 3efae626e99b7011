"""Removal of passages that occur earlier in the corpus, by distributed prefix doubling.

Strings are ranked at growing lengths. A rank is a 64-bit name that equal
strings share; that of a string twice as long comes from the pair of names at a
position and at an offset from it. Spark sorts positions by their names after
three lengths, and each time only positions whose name is not unique go on:

1. ``SHORT`` bytes, at sampled positions only. Of every ``LONG``-byte string the
   position with the smallest name is taken, so equal strings are sampled at the
   same place. One position then stands for all strings sampled there.
2. The span of all those strings. Where an earlier span is equal, all of them
   repeat, and nothing more has to be compared.
3. ``LONG`` bytes, at each position of the spans that remain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.llm.common import stored

#: Lengths of the sampled strings and of those whose repeats are removed.
SHORT, LONG = 37, 100
#: Strings that one sampled position can stand for; they fit the bits of a number.
MOST = LONG - SHORT + 1
#: Bytes of text named at once. Positions in a block must fit ``PLACE_BITS``.
BLOCK_BYTES, PLACE_BITS = 1 << 20, 24
STEP = np.uint64(0x9E3779B97F4A7C15)

# A place is one number that sorts like what it holds: ten bits of the text's
# hash, which tells apart rows with the same id, the position in the text (40
# bits), and the number of strings that start there and right after (12 bits).
TIE, AT = 52, 12


def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One name for each pair of names."""
    with np.errstate(over="ignore"):
        mixed = ((first ^ (first >> np.uint64(31))) * STEP + second) * STEP
    return mixed ^ (mixed >> np.uint64(29))


def names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the strings of ``SHORT``, 64 and ``LONG`` bytes from each position on."""
    name, length = data.astype(np.uint64) + np.uint64(1), 1
    while length < 32:
        name, length = pair(name[:-length], name[length:]), 2 * length
    short = pair(name[: 32 - SHORT], name[SHORT - 32 :])
    name = pair(name[:-32], name[32:])
    return short, name, pair(name[: 64 - LONG], name[LONG - 64 :])


def blocks(offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(first document, end, first byte, last byte + 1) of blocks of texts that lie one after another.

    A text longer than a block is cut into several that overlap by ``LONG`` - 1 bytes.
    """
    first = 0
    for i, size in enumerate(np.diff(offsets)):
        if size > BLOCK_BYTES:
            if first < i:
                yield first, i, offsets[first], offsets[i]
            for at in range(offsets[i], offsets[i + 1] - LONG + 1, BLOCK_BYTES):
                yield i, i + 1, at, min(at + BLOCK_BYTES + LONG - 1, offsets[i + 1])
            first = i + 1
        elif offsets[i + 1] - offsets[first] > BLOCK_BYTES:
            yield first, i + 1, offsets[first], offsets[i + 1]
            first = i + 1
    if first < len(offsets) - 1:
        yield first, len(offsets) - 1, offsets[first], offsets[-1]


def texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a batch, and where each begins."""
    column = batch.column("text").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8), offsets


def sample(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(name, span name, first string, number of strings) of each sampled position.

    ``ends`` are the ends of the texts in ``data``; no string crosses them.
    """
    short, middle, _ = names(data)
    # The smallest name, and of equal ones the first, in a window that doubles up to MOST.
    low = (short >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(short), dtype=np.uint64)
    width = 1
    while width < MOST:
        step = min(width, MOST - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    starts = np.arange(len(low))
    starts = starts[starts + LONG <= ends[np.searchsorted(ends, starts, "right")]]
    chosen = (low[starts] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    new = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    first, count, chosen = starts[new], np.diff(np.append(new, len(starts))), chosen[new]
    last = first + count + LONG - 1 - 64
    shape = (chosen - first).astype(np.uint64) << np.uint64(8) | count.astype(np.uint64)
    span = pair(pair(middle[first], middle[last]), pair(middle[(first + last) // 2], shape))
    return short[chosen], span, first, count


def sampled(docs: DataFrame) -> DataFrame:
    """Sampled positions of ``docs`` (``doc_id``, ``text``, ``tie``): ``key``, ``span``, ``doc_id``, ``place``, ``repeats``.

    Where a batch of documents has a span several times, only its first goes
    to the common sort; the others are known to repeat, and get a ``key`` of
    their own so that a frequent passage doesn't gather in one task.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch)
            ties = batch.column("tie").to_numpy()
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for a, b, start, end in blocks(offsets):
                if end - start < LONG:
                    continue
                ends = np.minimum(offsets[a + 1 : b + 1], end) - start
                key, span, first, count = sample(data[start:end], np.append(ends, end - start + LONG))
                doc = a + np.searchsorted(ends, first, "right")
                place = ties[doc] << TIE | (first + start - offsets[doc]) << AT | count
                found.append((key, span, doc, place))
            key, span, doc, place = map(np.concatenate, zip(*found, strict=True))
            ranks = pc.rank(batch.column("doc_id"), null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)
            order = np.lexsort((place, ranks[doc], span, key))
            key, span, doc, place = key[order], span[order], doc[order], place[order]
            new = np.flatnonzero((np.diff(key, prepend=~key[:1]) != 0) | (np.diff(span, prepend=~span[:1]) != 0))
            earliest = np.repeat(new, np.diff(np.append(new, len(key))))
            repeats = (ranks[doc] != ranks[doc[earliest]]) | (place != place[earliest])
            key = np.where(repeats, pair(place.astype(np.uint64), doc.astype(np.uint64)), key)
            columns = [pa.array(key.view(np.int64)), pa.array(span.view(np.int64)), batch.column("doc_id").take(pa.array(doc))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(place), pa.array(repeats)], ["key", "span", "doc_id", "place", "repeats"]
            )

    return docs.mapInArrow(find, f"key long, span long, doc_id {kind}, place long, repeats boolean")


def after_first(*within: str) -> Column:
    """Whether a row's place comes after the first place of all rows with the same ``within``."""
    here = F.struct("doc_id", "place")
    return here > F.min(here).over(Window.partitionBy(*within))


def named_strings(docs: DataFrame, open_places: DataFrame) -> DataFrame:
    """The name of every string at ``open_places`` (``key``, ``doc_id``, ``place``), a row for each string."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    by_text = open_places.groupBy("doc_id", (F.shiftright("place", TIE)).alias("tie")).agg(
        F.collect_list("key").alias("keys"), F.collect_list("place").alias("places")
    )
    same = docs["doc_id"].eqNullSafe(by_text["doc_id"]) & (docs["tie"] == by_text["tie"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch)
            lists = batch.column("places")
            doc = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            place = lists.flatten().to_numpy()
            key = batch.column("keys").flatten()
            at = offsets[doc] + (place >> AT & (1 << TIE - AT) - 1)
            for a, b, start, end in blocks(offsets):
                own = np.flatnonzero((doc >= a) & (doc < b) & (at >= start) & (at < max(end - LONG + 1, start)))
                if not len(own):
                    continue
                *_, long_names = names(data[start:end])
                count = place[own] & (1 << AT) - 1
                ends = np.cumsum(count)
                which = np.repeat(at[own] - start - ends + count, count) + np.arange(ends[-1])
                strings = pa.ListArray.from_arrays(
                    pa.array(np.append(0, ends).astype(np.int32)), pa.array(long_names[which].view(np.int64))
                )
                columns = [key.take(pa.array(own)), batch.column("doc_id").take(pa.array(doc[own])), pa.array(place[own]), strings]
                yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "place", "names"])

    texts_with_places = docs.join(by_text, same).select(docs["doc_id"], "text", "keys", "places")
    found = texts_with_places.mapInArrow(name, f"key long, doc_id {kind}, place long, names array<long>")
    # Lists travel to their keys as one row each and are unfolded there.
    return found.repartition("key").select("key", "doc_id", "place", F.posexplode("names").alias("i", "name"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without what occurs earlier in the corpus.

    Every byte covered by a ``LONG``-byte string that also starts earlier, in a
    document with a smaller ``doc_id`` or further up in the same one, is
    removed. Strings are judged on the input and never cross documents. A null
    text counts as empty; a null id comes before all others. Rows with the same
    id are told apart by their texts; rows equal in both are treated as one
    document, so neither repeats the other. Other columns are ignored.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_text`` as bytes, for a cut can split a character, and its
    digest ``kept_sha256``.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("tie", F.pmod(F.xxhash64("text"), F.lit(1 << 10)))
    spans = Window.partitionBy("key")
    known = stored(
        sampled(docs)
        .withColumn("several", F.min("span").over(spans) != F.max("span").over(spans))
        .withColumn("repeats", F.col("repeats") | after_first("key", "span"))
        .where("repeats or several")
        .select("key", "doc_id", "place", "repeats"),
        "repeated_spans",
    )
    strings = named_strings(docs, known.where("not repeats"))
    strings = strings.withColumn("anchor", F.col("place")).withColumn("place", F.col("place") + F.col("i") * F.lit(1 << AT))
    single = stored(
        strings.withColumn("repeats", after_first("key", "name")).where("repeats")
        .groupBy("key", "doc_id", "anchor").agg(F.bit_or(F.expr("shiftleft(1L, i)")).alias("mask"))
        .select("doc_id", F.col("anchor").alias("place"), "mask"),
        "repeated_strings",
    )
    repeated = known.where("repeats").select("doc_id", "place", F.lit(-1).cast("long").alias("mask")).union(single)
    by_text = repeated.groupBy("doc_id", F.shiftright("place", TIE).alias("tie")).agg(
        F.collect_list("place").alias("places"), F.collect_list("mask").alias("masks")
    )
    same = docs["doc_id"].eqNullSafe(by_text["doc_id"]) & (docs["tie"] == by_text["tie"])
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.arange(MOST)
        for batch in batches:
            data, offsets = texts(batch)
            rows = []
            for i, (places, masks) in enumerate(zip(batch.column("places"), batch.column("masks"), strict=True)):
                text, removed = data[offsets[i] : offsets[i + 1]], 0
                spans = 0
                if places.is_valid:
                    place, mask = places.values.to_numpy(), masks.values.to_numpy()
                    repeats = (mask[:, None] >> bits & 1).astype(bool) & (bits < (place & (1 << AT) - 1)[:, None])
                    begins = np.zeros(len(text) + 1, np.int64)
                    begins[((place >> AT & (1 << TIE - AT) - 1)[:, None] + bits)[repeats]] = 1
                    begun = np.cumsum(begins)[:-1]
                    covered = begun - np.concatenate([np.zeros(LONG, np.int64), begun])[: len(text)] > 0
                    spans, removed = int((np.diff(covered, prepend=False) & covered).sum()), int(covered.sum())
                    text = text[~covered]
                kept = text.tobytes()
                rows.append((offsets[i + 1] - offsets[i], removed, spans, kept, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)] if rows else [pa.array([], t) for t in TYPES]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_text", "kept_sha256"])

    return (
        docs.join(by_text, same, "left").select(docs["doc_id"], "text", "places", "masks")
        .mapInArrow(cut_out, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_text binary, kept_sha256 string")
    )


#: Arrow types of the result's columns after the id.
TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
