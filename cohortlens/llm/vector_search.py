"""Exact nearest vectors by distributed histogram selection.

All candidates are scored against a block of queries. Instead of sorting scores, tasks count them in
histograms; their sum shows in which bin each query's k-th score lies, and the next pass divides that
bin, until it is one score wide. A last pass then returns what reaches that score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import read_table

#: Bins of a pass, components of the queries scored at once, and scores held at once in a task.
BINS, BLOCK_COMPONENTS, SCORES = 1024, 500_000, 1_000_000
_RANGE_SIZE = 2**53


def _matrix(batch: pa.RecordBatch, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer vectors of the usable rows; missing components are zero, those beyond ``width`` are cut."""
    column = batch.column("vector").cast(pa.list_(pa.float64()))
    values, at = column.flatten(), np.diff(np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
    row = np.repeat(np.arange(len(column)), at)
    place = np.arange(len(row)) - np.repeat(np.cumsum(at) - at, at)
    bad = np.zeros(len(column), bool)
    numbers = values.to_numpy(zero_copy_only=False).astype(np.float64)
    bad[row[~np.isfinite(numbers)]] = True
    bad |= ~np.asarray(column.is_valid()) | ~np.asarray(batch.column("vec_id").is_valid())
    width = int(at.max(initial=0)) if width is None else width
    out = np.zeros((len(column), width))
    inside = (place < width) & ~bad[row]
    out[row[inside], place[inside]] = np.floor(256 * numbers[inside])
    return batch.column("vec_id").fill_null(0).to_numpy()[~bad].astype(np.int64), out[~bad]


def _scored(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Candidate ids, their scores for each query, and which pairs count."""
    step = max(1, SCORES // max(1, len(ids)))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            own, vectors = _matrix(batch.slice(at, step), queries.shape[1])
            exact = np.abs(queries).sum(1).max(initial=0) * np.abs(vectors).max(initial=0) < _RANGE_SIZE
            score = queries @ vectors.T if exact else (queries.astype(np.int64) @ vectors.T.astype(np.int64))
            yield own, score.astype(np.int64), ids[:, None] != own[None, :]


def top_by_inner_product(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best candidates of each query, all if there are fewer.

    Both tables have ``vec_id`` and ``vector``. Components x count as ``floor(256 * x)``, and a score is an
    integer inner product that has to fit in a long. Ties go to the smaller id. Rows with the query's id
    are its own and don't count; other repeated rows do. Rows without an id, and vectors that are null or
    hold nulls or non-finite numbers, take no part. Shorter vectors count as if filled up with zeros.
    Queries are taken in blocks of bounded size; of the results, only bin counts reach the driver.
    """
    spark = candidates.sparkSession
    queries = queries.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).dropDuplicates(["vec_id"])
    candidates = candidates.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    components = queries.agg(F.sum(F.greatest(F.size("vector"), F.lit(1)))).first()[0] or 0
    largest = candidates.where("forall(vector, x -> x is not null and abs(x) < double('infinity'))")
    largest = largest.agg(F.max(F.expr("aggregate(vector, 0D, (m, x) -> greatest(m, abs(x)))"))).first()[0] or 0
    found, blocks = None, 1 + 2 * components // BLOCK_COMPONENTS
    for block in range(blocks):
        own = queries if blocks == 1 else queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        ids, vectors = _matrix(own.toArrow().combine_chunks().to_batches()[0]) if own.count() else (np.zeros(0, np.int64), np.zeros((0, 1)))
        if len(ids):
            part = _search_block(spark, ids, vectors, candidates, k, largest)
            found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return found


def _search_block(spark: SparkSession, ids: np.ndarray, vectors: np.ndarray, candidates: DataFrame, k: int, largest: float) -> DataFrame:
    bound = np.minimum(np.abs(vectors).sum(1) * (np.ceil(256 * largest) + 1), 2.0**62).astype(np.int64) + 1
    low, span, left = -bound, 2 * bound + 1, np.full(len(ids), k)
    while True:
        width = -(-span // BINS)
        state = spark.sparkContext.broadcast((ids, vectors, low, span, width, left))

        def count(batches: Iterator[pa.RecordBatch], state=state) -> Iterator[pa.RecordBatch]:
            ids, vectors, low, span, width, left = state.value
            counts = np.zeros(len(ids) * BINS, np.int64)
            for _, score, valid in _scored(batches, ids, vectors):
                bins = (score - low[:, None]) // width[:, None]
                valid &= (score >= low[:, None]) & (score < (low + span)[:, None])
                counts += np.bincount((bins + np.arange(len(ids))[:, None] * BINS)[valid], minlength=len(counts))
            counts = counts.reshape(len(ids), BINS)
            above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            query, bins = np.nonzero((counts > 0) & (above < left[:, None]))  # lower bins can't hold the k-th score
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(bins), pa.array(counts[query, bins])], ["query", "bin", "n"])

        sums = candidates.mapInArrow(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        above = F.expr("sum(n) over (partition by query order by bin desc) - n")
        at = sums.withColumn("above", above).where(F.col("above") < k).groupBy("query").agg(F.sort_array(F.collect_list(F.struct("bin", "n", "above"))).alias("bins"))
        for row in at.collect():
            q = row["query"]
            hit = next((b for b in reversed(row["bins"]) if b["above"] + b["n"] >= left[q]), None)
            if hit is None:  # fewer than k candidates: all count
                low[q], width[q], left[q] = -bound[q], 1, 0
            else:
                low[q] += hit["bin"] * width[q]
                left[q] -= hit["above"]
        if (width == 1).all():
            break
        span = width
    final = spark.sparkContext.broadcast((ids, vectors, low))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, least = final.value
        best = [np.zeros((0, 2), np.int64) for _ in ids]
        for own, score, valid in _scored(batches, ids, vectors):
            valid &= score >= least[:, None]
            for q in np.flatnonzero(valid.any(1)).tolist():
                rows = np.concatenate([best[q], np.stack([-score[q, valid[q]], own[valid[q]]], 1)])
                best[q] = rows[np.lexsort((rows[:, 1], rows[:, 0]))][:k]
        query = np.repeat(ids, [len(b) for b in best])
        rows = np.concatenate([*best, np.zeros((0, 2), np.int64)])
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(rows[:, 1]), pa.array(-rows[:, 0])], ["query_id", "vec_id", "score"])

    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    hits = candidates.mapInArrow(select, "query_id long, vec_id long, score long")
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every vector whose id is divisible by 50."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return top_by_inner_product(vectors.where("vec_id % 50 = 0"), vectors)
