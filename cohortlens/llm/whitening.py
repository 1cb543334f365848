"""Whitens embeddings with exact integer covariances, counted from bit planes.

Entries become integers. In each task, bit b of all entries of a dimension is packed across rows into
64-bit words: a bit plane. The product sum of two dimensions is then the number of rows in which both
planes have a one, summed over all pairs of planes with their weights; ANDs and popcounts give it without
rounding. Only these sums, as many as pairs of dimensions, leave a task. They are centred as integers,
so an offset or a large mean costs no digits, and the eigenvectors come last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import read_table

#: Rows whose planes are packed at once, and dimensions whose planes are compared with all others at once.
BLOCK_ROWS, BLOCK_DIMS = 8192, 8
#: Sums are split at this many bits, so that they fit in a long for any number of rows.
LIMB = 16
_LONGEST = 2.0**53
_NO_ROOM = 10**38


def _entries(batch: pa.RecordBatch, width: int | None, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Which rows count, and their entries as integers; ``width`` fills up shorter vectors."""
    column = batch.column("vector")
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    numbers = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(column)), lengths)
    usable = np.asarray(column.is_valid()).copy()
    usable[row[~np.isfinite(numbers)]] = False
    width = int(lengths[usable].max(initial=0)) if width is None else width
    out = np.zeros((len(column), width), np.int64)
    place, inside = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths), usable[row]
    out[row[inside], place[inside]] = np.clip(np.floor(scale * numbers[inside]), -_LONGEST, _LONGEST)
    return usable, out[usable]


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """``[bit, dimension, word]``: each bit of non-negative integers, packed across rows."""
    planes = np.zeros((bits, values.shape[1], -(-len(values) // 64) * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((values >> b & 1).astype(np.uint8).T, axis=1)
        planes[b, :, : packed.shape[1]] = packed
    return planes.view(np.uint64)


def product_sums(planes: np.ndarray) -> np.ndarray:
    """``[limb, i, j]``: the sum of products of each two dimensions is the sum of limb k times ``2 ** (LIMB * k)``."""
    bits, dims, words = planes.shape
    total, ones = np.zeros((2 * bits // LIMB + 1, dims, dims), np.int64), np.ones(words, np.float32)
    both = np.empty((dims, dims), np.int64)
    for a in range(bits):
        for b in range(a, bits):
            for i in range(0, dims, BLOCK_DIMS):
                both[i : i + BLOCK_DIMS] = np.bitwise_count(planes[a, i : i + BLOCK_DIMS, None] & planes[b, None]).astype(np.float32) @ ones
            total[(a + b) // LIMB] += (both if a == b else both + both.T) << (a + b) % LIMB
    return total


def _extent(vectors: DataFrame, scale: float) -> tuple[int, np.ndarray, np.ndarray]:
    """How many vectors count, and the least and largest entry of each dimension."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, values = _entries(batch, None, scale)
            if len(values):
                # where a vector ends early, its missing entries are zero
                shortest = int(batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)[usable].min())
                low, high = values.min(0), values.max(0)
                dims = pa.array(np.arange(-1, values.shape[1]))
                counts = np.full(len(dims), len(values))
                ends = [pa.array(np.append(end, v)) for end, v in ((shortest, low), (values.shape[1], high))]
                yield pa.RecordBatch.from_arrays([dims, *ends, pa.array(counts)], ["dim", "low", "high", "n"])

    found = vectors.mapInArrow(measure, "dim long, low long, high long, n long")
    rows = {r["dim"]: r for r in found.groupBy("dim").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).collect()}
    if not rows:
        return 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
    width, whole = rows[-1]["high"], rows[-1]["low"]
    low = np.array([rows[d]["low"] if d < whole else min(rows[d]["low"], 0) for d in range(width)], np.int64)
    high = np.array([rows[d]["high"] if d < whole else max(rows[d]["high"], 0) for d in range(width)], np.int64)
    return rows[-1]["n"], low, high


def _scatter(vectors: DataFrame, scale: float, low: np.ndarray, bits: int) -> tuple[list[int], list[list[int]]]:
    """Exact sums of each dimension and of the products of each two, of entries less ``low``."""
    width = len(low)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products = np.zeros(width, np.int64), np.zeros((2 * bits // LIMB + 1, width, width), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                _, values = _entries(batch.slice(at, BLOCK_ROWS), width, scale)
                values -= low
                sums += values.sum(0)
                products += product_sums(bit_planes(values, bits))
        limb, i, j = np.nonzero(np.triu(products))
        columns = np.append(np.arange(width), i), np.append(np.full(width, -1), j), np.append(np.zeros(width, int), limb), np.append(sums, products[limb, i, j])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["i", "j", "limb", "part"])

    parts = vectors.mapInArrow(count, "i long, j long, limb long, part long").groupBy("i", "j", "limb")
    sums, products = [0] * width, [[0] * width for _ in range(width)]
    for r in parts.agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("part")).collect():
        if r["j"] < 0:
            sums[r["i"]] = int(r["part"])
        else:
            products[r["i"]][r["j"]] += int(r["part"]) << LIMB * r["limb"]
    return sums, products


def covariance(n: int, sums: list[int], products: list[list[int]]) -> np.ndarray:
    """Covariances with divisor ``n``; numerators are exact integers, so each is rounded once."""
    out = np.zeros((len(sums), len(sums)))
    for i, row in enumerate(products):
        for j in range(i, len(sums)):
            out[i, j] = out[j, i] = (n * row[j] - sums[i] * sums[j]) / (n * n)
    return out


def _identity_error(white: DataFrame, n: int, width: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            values = batch.column("whitened").flatten().to_numpy().reshape(-1, width)
            total += np.concatenate([values.T @ values, values.sum(0)[None]])
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "part"])

    total = np.zeros((width + 1, width))
    for r in white.select("whitened").mapInArrow(add, "i long, j long, part double").groupBy("i", "j").agg(F.sum("part").alias("part")).collect():
        total[r["i"], r["j"]] = r["part"] / n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(width)).max())


def whiten(vectors: DataFrame, components: int = 32, scale: float = 64.0) -> DataFrame:
    """``(vec_id, n, deviation, whitened, explained, identity_error)`` for each row of ``vectors (vec_id, vector)``.

    An entry c counts as the integer ``floor(scale * c)``. ``whitened`` holds the vector's projections on the
    first ``components`` eigenvectors of the covariance, each over its standard deviation; ``explained`` holds
    each eigenvector's share of the variance; ``identity_error`` is the largest difference between the
    covariance of the whitened vectors and the identity. ``deviation`` is the exact sum over dimensions of
    ``(n * x - sum of x) ** 2``, a ``decimal(38,0)``; null if it doesn't fit.

    Vectors that are null or hold nulls or non-finite entries are left out. Repeated rows count and are returned
    each. Shorter vectors are filled up with zeros. Directions without variance have no component, so equal
    vectors give empty lists. Entries beyond 2**53 in size count as that. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    schema = "vec_id long, n long, deviation decimal(38,0), whitened array<double>"
    n, low, high = _extent(vectors, scale)
    if not n:
        return spark.createDataFrame([], f"{schema}, explained array<double>, identity_error double")
    width, span = len(low), int((high - low).max(initial=0))
    sums, products = _scatter(vectors, scale, low, max(1, span.bit_length()))
    variance, axes = np.linalg.eigh(covariance(n, sums, products)) if width else (np.zeros(0), np.zeros((0, 0)))
    order = np.argsort(-variance, kind="stable")[:components]
    order = order[variance[order] > width * np.finfo(float).eps * variance.max(initial=0)]
    explained = (variance[order] / variance.sum()).tolist()
    fits = n * span < 2**62 and width * (n * span) ** 2 < 2**63
    shared = spark.sparkContext.broadcast((sums, low, axes[:, order] / np.sqrt(variance[order])))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, low, axes = shared.value
        exact = np.array(sums, np.int64 if fits else object)
        for batch in batches:
            usable, values = _entries(batch, len(low), scale)
            centred = n * (values - low).astype(exact.dtype) - exact
            square = (centred * centred).sum(1)
            deviation = pa.array(square) if fits else pa.array([v if v < _NO_ROOM else None for v in map(int, square)], pa.decimal128(38, 0))
            white = (centred.astype(np.float64) / n) @ axes
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]), pa.array(white.ravel()))
            ids = batch.column("vec_id").filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.full(len(white), n)), deviation.cast(pa.decimal128(38, 0)), lists], ["vec_id", "n", "deviation", "whitened"])

    white = vectors.mapInArrow(project, schema)
    error = _identity_error(white, n, len(order)) if len(order) else 0.0
    return white.withColumn("explained", F.lit(explained).cast("array<double>")).withColumn("identity_error", F.lit(error))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding on the 32 strongest components, one row per component."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    rows = whiten(vectors).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    rows = rows.select("vec_id", "n", "deviation", "identity_error", each)
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")
