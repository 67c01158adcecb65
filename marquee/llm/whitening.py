"""Whitening of embeddings, fitted on exact cross-products.

Vectors are put on a grid of whole numbers. For the cross-products, a block of
vectors is cut into bit planes: one bit of one dimension, packed across all rows
of the block into 64-bit words. Two planes share as many rows as the AND of their
words has bits, so the counts, each weighted by its powers of two, add up to the
exact products. The scatter matrix is centred in whole numbers too, and only then
turned into floating point and decomposed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import ROW, packed_row, read_table, stored, unpacked

GRID = 64  # steps to a unit
SHIFT = 1_000_000
LARGEST = 1 << 40  # whole numbers are cut there, far beyond any embedding
COMPONENTS = 16
BLOCK_ROWS = 8192


def grid_vectors(vectors: DataFrame, grid: int = GRID, shift: int = SHIFT) -> DataFrame:
    """``vectors`` (with a column embedding) as row and x, whole numbers
    floor(grid * c) + shift.

    Rows whose vector is null, empty or holds a null or an entry that isn't finite
    are left out. Of vectors of different lengths, the most common length stays (the
    longer one on a tie).
    """
    usable = (F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = lambda c: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), c * grid))) + shift
    doubles = vectors.select(packed_row(vectors), F.col("embedding").cast("array<double>").alias("x")).where(usable)
    lengths = doubles.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size"))
    size = next((r["size"] for r in lengths.take(1)), 0)
    return doubles.where(F.size("x") == size).withColumn("x", F.transform("x", whole))


def bit_planes(block: np.ndarray) -> np.ndarray:
    """The bits of whole numbers from 0 up, ``block`` (rows, dimensions), as words:
    (dimensions, bits, words), each bit of a word standing for one row."""
    rows, dimensions = block.shape
    bits = max(1, int(block.max()).bit_length())
    planes = np.zeros((dimensions, bits, -(-rows // 64) * 64), bool)
    for bit in range(bits):
        planes[:, bit, :rows] = (block.T >> bit) & 1
    return np.packbits(planes, axis=2).view(np.uint64)


def cross_products(block: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of ``block`` of the products of each two dimensions.

    Every dimension is shifted to start at 0, which keeps the planes few; the shift is
    taken out again afterwards. The result holds Python's unbounded whole numbers.
    """
    low = block.min(axis=0)
    planes = bit_planes(block - low)
    dimensions, bits, _ = planes.shape
    flat = planes.reshape(dimensions * bits, -1)
    weight = np.array([1 << b for b in range(bits)], object)
    shifted = np.zeros((dimensions, dimensions), object)
    for i in range(dimensions):
        for bit in range(bits):
            common = np.bitwise_count(flat[i * bits + bit] & flat[i * bits :]).sum(axis=1, dtype=np.int64)
            shifted[i, i:] += common.reshape(dimensions - i, bits).astype(object) @ weight << bit
    shifted = np.triu(shifted) + np.triu(shifted, 1).T
    start, total = low.astype(object), (block - low).sum(axis=0).astype(object)
    return shifted + np.outer(start, total) + np.outer(total, start) + len(block) * np.outer(start, start)


@dataclass
class Whitening:
    """A fitted transformation: the number of vectors and their sums, the eigenvalues
    of their covariance, largest first, and its unit eigenvectors as columns."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    error: float  # largest entry of the whitened vectors' covariance minus the identity

    def apply(self, x: np.ndarray) -> np.ndarray:
        mean = [s // self.n for s in self.sums]
        rest = np.array([(s % self.n) / self.n for s in self.sums])
        return ((x - np.array(mean, np.int64)) - rest) @ self.vectors / np.sqrt(self.values)


def _as_matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def fit(fit_list: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the vectors in ``fit_list.x``; None if there are none.

    Directions in which the vectors don't vary have no whitened value and are left
    out, so fewer than ``components`` may remain.
    """

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = _as_matrix(batch.column("x")[start : start + BLOCK_ROWS])
                products, (i, j) = cross_products(block), np.triu_indices(block.shape[1])
                # Row -1 has the number of vectors at -1 and the sum of each dimension.
                i, j = [-1] * (1 + block.shape[1]) + i.tolist(), [*range(-1, block.shape[1]), *j.tolist()]
                values = [len(block), *block.astype(object).sum(axis=0), *products[np.triu_indices(block.shape[1])]]
                yield pa.record_batch([pa.array(i), pa.array(j), pa.array(map(str, values))], names=["i", "j", "value"])

    parts = fit_list.select("x").mapInArrow(scatter, "i long, j long, value string")
    rows = parts.groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    total = {(r["i"], r["j"]): int(r["value"]) for r in rows}
    if not total:
        return None
    n, size = total[-1, -1], max(j for _, j in total) + 1
    sums = [total[-1, j] for j in range(size)]
    covariance = np.empty((size, size))
    for i in range(size):
        for j in range(i, size):
            covariance[i, j] = covariance[j, i] = (n * total[i, j] - sums[i] * sums[j]) / n**2
    values, vectors = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    kept = [k for k in range(size - 1, -1, -1) if values[k] > 1e-12 * trace][:components]
    values, vectors = values[kept], vectors[:, kept]
    whitened = vectors.T @ covariance @ vectors / np.sqrt(np.outer(values, values))
    error = float(np.abs(whitened - np.eye(len(kept))).max(initial=0.0))
    return Whitening(n, sums, values, vectors, trace, error)


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum over the dimensions of (n * x - sum)^2 for each row, exact; None where it
    exceeds 64 bits."""
    far = max((max(abs(n * int(v) - s) for v in (low, high)) for low, high, s in zip(x.min(0), x.max(0), sums, strict=True)))
    if far * far * x.shape[1] < 1 << 63:
        return ((n * x - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [int(v) if v < 1 << 63 else None for v in exact]


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vectors`` (embedding and others) with their whitened components.

    The transformation is fitted on the distinct grid vectors, so copies of a vector
    count once. Adds n (their number), deviation (exact squared distance from the mean
    times n squared), whitened (array of doubles), explained (share of the variance
    per component) and identity_error. ``grid_vectors`` says which rows are left out;
    repeated rows stay. An empty table gives an empty result.
    """
    x = stored(grid_vectors(vectors), "whitening")
    model = fit(x.select("x").distinct(), components)
    added = "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    empty = x.select(ROW).limit(0).selectExpr(
        ROW, *[f"cast(null as {c.split(' ')[1]}) {c.split(' ')[0]}" for c in added.split(", ")]
    )
    names = [c.split(" ")[0] for c in added.split(", ")]
    if model is None:
        return unpacked(empty, **{c: F.col(c) for c in names})
    sent = x.sparkSession.sparkContext.broadcast(vars(model))  # as large as one covariance matrix

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Whitening(**sent.value)
        for batch in batches:
            if batch.num_rows:
                values, n = _as_matrix(batch.column("x")), batch.num_rows
                shares = (model.values / model.trace).tolist() if model.trace else []
                yield pa.record_batch(
                    [batch.column(ROW), pa.repeat(pa.scalar(model.n, pa.int64()), n),
                     pa.array(deviations(values, model.n, model.sums), pa.int64()),
                     pa.array(list(model.apply(values)), pa.list_(pa.float64())),
                     pa.array([shares] * n, pa.list_(pa.float64())), pa.repeat(model.error, n)],
                    names=[ROW, *names],
                )

    return unpacked(x.mapInArrow(apply, empty.schema), **{c: F.col(c) for c in names})


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each embedding and whitened component."""
    found = whitened(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    each = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation",
        F.col("of.whitened").alias("whitened"), F.col("of.explained").alias("explained"), "identity_error",
    )
