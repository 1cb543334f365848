"""Selects good text by importance resampling over hashed n-grams.

Two generative models over hashed n-grams are compared: the target model, from documents
labelled good, and the raw model, from all labelled documents. A document's weight is the product of the
ratios of its n-grams; a Gumbel top-k then draws the documents, so that weight and not order decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.hashing import MARKS, distinct, mix, pieces, split_words, windows
from cohortlens.llm.selection import kth_largest
from cohortlens.session import require_checkpoint_dir
from cohortlens.sources.tables import read_table

#: Hash buckets of the two models; with eight bytes each, the size of what is broadcast.
BUCKETS = 1 << 19
#: Labelled rows used at most, chosen by a hash of their id. Unlabelled text stays out of the raw model,
#: where a text copied many times would make its own words look like a mark of bad text.
MAX_LABELS = 1_000_000
#: Counts that each n-gram is given in advance at its raw rate, and log ratios too small to mean anything.
PRIOR, LEAST_RATIO = 5.0, 1.2
#: How much a log weight counts against Gumbel noise, which stays within -3 and 15 for a billion rows.
SHARPNESS = 4.0
_SLICES = 64


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of each row's distinct words and punctuation runs, and the row that each is from.

    One more feature says how many of the row's word pairs are distinct, in tenths: text that repeats
    itself has ordinary words. An n-gram counts once a row, or a few rows would make up its statistics.
    """
    rows, words = len(offsets) - 1, split_words(data, offsets, MARKS)
    row = np.repeat(np.arange(rows), np.diff(words.first))
    single = distinct(row * BUCKETS + (words.hashes % np.uint64(BUCKETS - 11)).astype(np.int64))
    inside = row[1:] == row[:-1]
    pairs = (row[1:][inside].astype(np.uint64) << np.uint64(40)) | (windows(words.hashes, 2)[inside] >> np.uint64(24))
    different = np.bincount((distinct(pairs) >> np.uint64(40)).astype(np.int64), minlength=rows)
    total = np.bincount(row[1:][inside], minlength=rows)
    some = np.flatnonzero(total)
    tenths = BUCKETS - 11 + 10 * different[some] // total[some]
    return np.concatenate([single % BUCKETS, tenths]), np.concatenate([single // BUCKETS, some])


@dataclass
class QualityModel:
    """Log ratios of the target and the raw model by bucket, and the least log weight of a good document."""

    ratios: np.ndarray
    least: float

    def weights(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        bucket, row = _features(data, offsets)
        return np.bincount(row, weights=self.ratios[bucket], minlength=len(offsets) - 1)


def _noise(ids: pa.Array, seed: int) -> np.ndarray:
    """Gumbel noise that depends on the row's id and the seed only; null counts as an id."""
    key = ids.cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False).view(np.uint64)
    uniform = (mix(mix(key) ^ np.uint64(seed)) >> np.uint64(11)).astype(np.float64) + 0.5
    return -np.log(-np.log(uniform / (1 << 53)))


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``documents (doc_id, text)`` and ``labels (doc_id, quality, toxic)``.

    Good documents have quality 1 and are not toxic. An id with several labels takes the worst of
    them; labels without id or value, or without a document, are left out.
    """
    spark = documents.sparkSession
    good = ((F.min("quality") == 1) & (F.max("toxic") == 0)).alias("good")
    known = labels.dropna(subset=["doc_id", "quality", "toxic"]).groupBy("doc_id").agg(good)
    rows = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELS).toPandas().sort_values("doc_id")
    ids, is_good = rows["doc_id"].to_numpy(np.int64), rows["good"].to_numpy(bool)
    labelled = spark.sparkContext.broadcast((ids, is_good))

    def label(doc_ids: pa.Array) -> np.ndarray:
        """1 for good, 0 for bad, -1 for not labelled."""
        ids, is_good = labelled.value
        key = doc_ids.cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(ids, key), max(len(ids) - 1, 0))
        return np.where(ids[at] == key, is_good[at], -1) if len(ids) else np.full(len(key), -1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for part, data, offsets in pieces(batch):
                bucket, row = _features(data, offsets)
                kind = label(part.column("doc_id"))[row]
                counts[0] += np.bincount(bucket[kind >= 0], minlength=BUCKETS)
                counts[1] += np.bincount(bucket[kind == 1], minlength=BUCKETS)
        parts = [x.tobytes() for x in np.split(counts, _SLICES, axis=1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in table.column("counts").to_pylist())
        return pa.table({"slice": table.column("slice")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    rows = documents.select("doc_id", "text")
    sums = rows.mapInArrow(count, "slice int, counts binary").groupBy("slice").applyInArrow(add, "slice int, counts binary").collect()
    parts = [np.frombuffer(r["counts"], np.int64).reshape(2, -1) for r in sorted(sums)]
    raw, target = np.concatenate(parts, axis=1).astype(float) if parts else np.zeros((2, BUCKETS))
    expected = raw * (target.sum() / max(raw.sum(), 1))
    ratios = np.log((target + PRIOR) / (expected + PRIOR))
    ratios[np.abs(ratios) < LEAST_RATIO] = 0
    model = QualityModel(ratios.astype(np.float32), -np.inf)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = label(batch.column("doc_id"))
            batch, kind = batch.filter(pa.array(kind >= 0)), kind[kind >= 0]
            weights = [model.weights(data, offsets) for _, data, offsets in pieces(batch)]
            level = np.clip(np.floor(np.concatenate([*weights, np.zeros(0)]) * 4), -4000, 4000).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(kind)], ["level", "good"])

    judged = rows.mapInArrow(judge, "level long, good long").groupBy("level").agg(F.sum("good").alias("good"), F.count("*").alias("n"))
    levels = judged.toPandas().sort_values("level")
    if len(levels) and 0 < levels["good"].sum() < levels["n"].sum():
        good, bad = levels["good"], levels["n"] - levels["good"]
        lost = (good.cumsum() - good) / good.sum() + (bad.sum() - bad.cumsum() + bad) / bad.sum()
        model.least = float(levels["level"].iloc[int(lost.to_numpy().argmin())]) / 4
    return model


def draw_good_documents(documents: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``documents`` that a Gumbel top-k over importance weights draws, with all their columns.

    ``k`` is the number of documents whose weight is that of a good one, so nothing has to be set by
    hand. Each row adds ``log_weight``. Null and empty texts have a weight of 1 (log 0). Repeated rows
    are drawn or left out together. Without labels of both kinds every row is kept.
    """
    require_checkpoint_dir(documents.sparkSession)
    model = train_quality_model(documents, labels)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def weigh(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        weights = [shared.value.weights(data, offsets) for _, data, offsets in pieces(batch)]
        weights = np.concatenate([*weights, np.zeros(0)])
        return weights, SHARPNESS * np.minimum(weights, 0) + _noise(batch.column("doc_id"), seed)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, drawn = weigh(batch)
            key = np.round(np.clip(drawn, -1e6, 1e6) * 1e9).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(weights >= shared.value.least)], ["key", "good"])

    scores = documents.select("doc_id", "text").mapInArrow(score, "key long, good boolean").checkpoint()
    cut = kth_largest(scores, "key", scores.where("good").count())

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, drawn = weigh(batch)
            keep = pa.array(np.round(np.clip(drawn, -1e6, 1e6) * 1e9).astype(np.int64) >= cut)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(weights)], names).filter(keep)

    names = [*documents.columns, "log_weight"]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    return documents.mapInArrow(draw, f"{kinds}, `log_weight` double")


def good_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn as good text, with their importance weights."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return draw_good_documents(documents, read_table(spark, base_dir, "labels")).select("doc_id", "log_weight")
