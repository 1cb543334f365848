"""Vector search against brute force, learned operators by held-out accuracy, and mixing by its totals."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import language, mixing, quality, selection, vector_search


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(60, 8))] + [[0.5] * 8] * 20
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    whole = np.floor(256 * np.array(vectors)).astype(int)
    want = []
    for q in range(0, 80, 7):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(80), -score)) if i != q][:5]
        want += [(q, k + 1, int(i), int(score[i])) for k, i in enumerate(best)]
    found = vector_search.top_by_inner_product(frame.where("vec_id % 7 = 0 and vec_id < 80"), frame)
    assert sorted(tuple(r) for r in found.collect()) == want
    assert vector_search.top_by_inner_product(frame.limit(0), frame).count() == 0


def test_kth_largest(spark):
    values = [5, -3, 5, 2**62, -(2**62), 0, 7]
    frame = spark.createDataFrame([(v,) for v in values] + [(None,)], "v long")
    assert [selection.kth_largest(frame, "v", k) for k in range(1, 8)] == sorted(values, reverse=True)
    assert selection.kth_largest(frame, "v", 8) == -(2**63)


def test_language_of_held_out_documents(spark, small_dir):
    found = language.document_languages(spark, small_dir)
    known = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "5 ½ 10²")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify_language(odd, {"en": b"the and of", "de": b"der und von"}).collect()} == {"und"}


def test_good_documents_are_drawn(spark, data_root):
    base = f"{data_root}/sf0.1"
    kept = quality.good_documents(spark, base).select("doc_id").distinct().withColumn("kept", F.lit(1))
    labels = spark.read.parquet(f"{base}/labels.parquet").join(kept, "doc_id", "left").fillna(0, ["kept"])
    share = {(r.quality, r.toxic): r.share for r in labels.groupBy("quality", "toxic").agg(F.avg("kept").alias("share")).collect()}
    assert share[1, 0] > 0.95 and share[0, 0] < 0.1 and share[1, 1] < 0.25


def test_mixture_limits_that_only_a_large_exponent_or_none_meets():
    sources = {"a": 9_000, "b": 900, "c": 100}
    weights, _ = mixing.mixture(sources, budget=5_000, entropy=0.2)
    assert -sum(w * np.log(w) for w in weights.values()) == pytest.approx(0.2)
    with pytest.raises(ValueError, match="repeat"):
        mixing.mixture(sources, budget=1_000_000, max_repeats=3)
    with pytest.raises(ValueError, match="entropy"):
        mixing.mixture({"a": 10, "b": 10}, entropy=0.1)


@pytest.mark.parametrize("entropy", [None, 0.5])
def test_mixture_weights(entropy):
    weights, budget = mixing.mixture({"a": 9_000, "b": 900, "c": 100, "none": 0}, max_repeats=3, entropy=entropy)
    assert sum(weights.values()) == pytest.approx(1)
    repeats = {s: budget * weights[s] / n for s, n in {"a": 9_000, "b": 900, "c": 100}.items()}
    assert min(repeats.values()) >= 0.999 and max(repeats.values()) <= 3.001
    if entropy:
        assert -sum(w * np.log(w) for w in weights.values()) <= entropy + 1e-6


def test_every_document_is_used_and_small_sources_repeat(spark):
    rows = [(i, "w " * 50, "big") for i in range(400)] + [(1000 + i, "w " * 50, None) for i in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used = mixing.mix_sources(frame).groupBy("source", "doc_id").count().groupBy("source").agg(F.count("*"), F.min("count"), F.max("count"))
    assert sorted(tuple(r)[1:] for r in used.collect()) == [(40, 4, 4), (400, 1, 1)]
