"""Whitening of embeddings with an exact covariance.

Vectors are rounded to whole levels. Tasks slice the levels of a batch into bit
planes, packed 64 rows to a word; the bits that two planes share, weighted by
their places, give the sum of products of two dimensions without rounding. Only
one number for each pair of dimensions leaves a task, whatever its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows whose planes are compared at once; they fit a processor's cache.
BLOCK_ROWS = 1 << 14
#: Levels end here, so that sums of products fit a decimal of 38 digits.
MOST = 1 << 40
#: The most bits of a level for which weighted counts of a block fit 64 bits.
NARROW = 24


@dataclass(frozen=True)
class Levels:
    """How entries become whole numbers: floor(``scale`` x entry) + ``offset``, in vectors of ``size`` entries."""

    size: int
    scale: float
    offset: int

    def of(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The places of sound vectors in a batch (``id``, ``vector``), and their levels."""
        vectors = batch["vector"]
        at = np.flatnonzero(np.equal(vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False), self.size))
        flat = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        entries = flat.reshape(len(at), self.size)
        sound = np.isfinite(entries).all(axis=1)
        levels = np.clip(np.floor(entries[sound] * self.scale), -MOST, MOST).astype(np.int64)
        return at[sound], levels + self.offset


def shared_bits(levels: np.ndarray) -> np.ndarray:
    """The sum over all rows of the product of each two columns, exactly.

    ``levels`` holds whole numbers of at least 0. Only pairs with the second
    column not before the first are filled in.
    """
    n, size = levels.shape
    bits = [max(int(top).bit_length(), 1) for top in levels.max(axis=0)]
    starts = np.cumsum([0, *bits[:-1]])
    planes = np.zeros((sum(bits), -(-n // 64) * 8), np.uint8)
    for column, (first, count) in enumerate(zip(starts, bits, strict=True)):
        for bit in range(count):
            packed = np.packbits((levels[:, column] >> bit & 1).astype(np.uint8))
            planes[first + bit, : len(packed)] = packed
    words = planes.view(np.uint64)
    kind = np.int64 if max(bits) <= NARROW else object
    places = np.concatenate([np.arange(count) for count in bits])
    weights = np.array([1 << int(p) for p in places], kind)
    sums = np.zeros((size, size), object)
    for column, (first, count) in enumerate(zip(starts, bits, strict=True)):
        for plane in range(first, first + count):
            both = np.bitwise_count(words[first:] & words[plane]).sum(axis=1, dtype=np.int64).astype(kind)
            sums[column, column:] += np.add.reduceat(both * weights[first:], starts[column:] - first) * int(weights[plane])
    return sums


def products(levels: np.ndarray) -> np.ndarray:
    """Exact sums of products of the columns of ``levels`` and of a column of ones before them."""
    total = np.zeros((levels.shape[1] + 1,) * 2, object)
    for at in range(0, len(levels), BLOCK_ROWS):
        block = levels[at : at + BLOCK_ROWS]
        # Small numbers have few bits: count from the lowest level, then add it back.
        lowest = np.array([0, *block.min(axis=0).tolist()], object)
        found = shared_bits(np.column_stack([np.ones(len(block), np.int64), block - block.min(axis=0)]))
        sums = found[0]
        total += found + np.outer(lowest, sums) + np.outer(sums, lowest) + np.outer(lowest, lowest) * len(block)
    return np.triu(total)


@dataclass(frozen=True)
class Whitening:
    """What turns the levels of a vector into uncorrelated values of variance 1.

    ``sums`` are the levels' totals over all ``n`` vectors, ``axes`` has a unit
    eigenvector of their covariance in each column, by falling ``variances``.
    ``explained`` is each one's share of the total variance.
    """

    levels: Levels
    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def __call__(self, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The whitened vectors, and ``n`` x level - sum of each entry."""
        far = max(abs(self.n * int(v) - s) for edge in (levels.min(axis=0), levels.max(axis=0)) for v, s in zip(edge, self.sums, strict=True)) if levels.size else 0
        exact = np.int64 if far**2 * self.levels.size < 2**63 else object
        centred = levels.astype(exact) * self.n - np.array(self.sums, exact)
        return (centred.astype(np.float64) / self.n) @ self.axes / np.sqrt(self.variances), centred


def fit_whitening(vectors: DataFrame, levels: Levels, components: int) -> Whitening | None:
    """The whitening of all sound vectors in ``vectors`` (``id``, ``vector``), or None if there is none."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((levels.size + 1,) * 2, object)
        waiting: list[np.ndarray] = []
        for batch in batches:
            waiting.append(levels.of(batch)[1])
            if sum(map(len, waiting)) >= BLOCK_ROWS:
                total += products(np.concatenate(waiting))
                waiting = []
        if waiting:
            total += products(np.concatenate(waiting))
        a, b = np.triu_indices(len(total))
        found = pa.array([Decimal(int(v)) for v in total[a, b]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), found], ["a", "b", "total"])

    parts = vectors.mapInArrow(scatter, "a int, b int, total decimal(38,0)")
    sums = np.zeros((levels.size + 1,) * 2, object)
    for row in parts.groupBy("a", "b").agg(F.sum("total").alias("total")).collect():
        sums[row["a"], row["b"]] = sums[row["b"], row["a"]] = int(row["total"])
    n = sums[0, 0]
    if not n or not levels.size:
        return None
    scatter_matrix = sums[1:, 1:] * n - np.outer(sums[0, 1:], sums[0, 1:])
    covariance = np.array([[v / n**2 for v in row] for row in scatter_matrix], np.float64)
    variances, axes = np.linalg.eigh(covariance)
    # Below this an eigenvalue is rounding, and its axis any direction without variance.
    real = variances > np.finfo(np.float64).eps * levels.size * max(variances[-1], 0)
    kept = np.flatnonzero(real)[::-1][:components]
    return Whitening(levels, n, sums[0, 1:].tolist(), axes[:, kept], variances[kept], variances[kept] / np.trace(covariance))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity."""
    size = len(fitted.variances)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            white, _ = fitted(fitted.levels.of(batch)[1])
            total += np.vstack([white.sum(axis=0), white.T @ white])
        cells = pa.array(np.arange(total.size), pa.int32())
        yield pa.RecordBatch.from_arrays([cells, pa.array(total.ravel())], ["cell", "total"])

    total = np.zeros((size + 1) * size)
    for row in vectors.mapInArrow(moments, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        total[row["cell"]] = row["total"]
    # The mean is 0 but for rounding, so taking it off afterwards loses nothing.
    mean, second = total[:size] / fitted.n, total[size:].reshape(size, size) / fitted.n
    return float(np.abs(second - np.outer(mean, mean) - np.eye(size)).max(initial=0))


def whiten(
    embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 32, scale: float = 64.0, offset: int = 1_000_000
) -> DataFrame:
    """Each vector of ``embeddings`` as uncorrelated values of variance 1, by falling variance.

    Vectors that are null, or hold null or non-finite entries, are left out; so
    are those of another length than most (of equally frequent lengths, the
    longest counts). Repeated rows count each time. An entry becomes the whole
    number floor(``scale`` x entry) + ``offset``; scaled entries beyond 2^40
    count as 2^40. Directions without variance have no component, so there may
    be fewer than ``components``. Other columns are ignored.

    Returns the id; ``n``, the number of vectors; ``whitened`` and
    ``explained``, the components' values and shares of the total variance;
    ``deviation``, the sum of squares of ``n`` x level - sum of all levels over
    the vector's entries, null beyond 64 bits; and ``identity_error``, how far
    the covariance of all whitened vectors is from the identity.
    """
    vectors = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    lengths = vectors.where(F.size("vector") >= 0).groupBy(F.size("vector").alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    fitted = fit_whitening(vectors, Levels(usual["size"], scale, offset), components) if usual else None
    schema = f"id {vectors.schema['id'].dataType.simpleString()}, whitened array<double>, deviation long"

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, levels = fitted.levels.of(batch)
            white, centred = fitted(levels)
            squares = (centred**2).sum(axis=1)
            deviation = pa.array([int(v) if v < 2**63 else None for v in squares], pa.int64()) if squares.dtype == object else pa.array(squares)
            ends = pa.array(np.arange(len(at) + 1) * white.shape[1], pa.int32())
            rows = [batch["id"].take(pa.array(at)), pa.ListArray.from_arrays(ends, pa.array(white.ravel())), deviation]
            yield pa.RecordBatch.from_arrays(rows, ["id", "whitened", "deviation"])

    if fitted:
        found, n, explained, error = vectors.mapInArrow(project, schema), fitted.n, fitted.explained.tolist(), identity_error(vectors, fitted)
    else:
        found, n, explained, error = embeddings.sparkSession.createDataFrame([], schema), 0, [], 0.0
    return found.select(
        F.col("id").alias(id_column), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )
