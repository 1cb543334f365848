"""Whole jobs over the small tables, against plain computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.plans import clustering, preparation, segmentation
from cohortlens.plans.base import customer_base


def _matrix(spark, small_dir):
    rows = preparation.standardize(spark, small_dir).orderBy("shopper_id").collect()
    return [r.shopper_id for r in rows], np.array([[r.income_z, r.spending_z] for r in rows])


def _silhouette(x, label):
    groups = np.unique(label)
    sums = np.zeros((len(x), len(groups)))
    for at in range(0, len(x), 500):
        apart = np.sqrt(((x[at : at + 500, None] - x[None]) ** 2).sum(-1))
        sums[at : at + 500] = np.stack([apart[:, label == g].sum(1) for g in groups], 1)
    sizes, own = np.array([(label == g).sum() for g in groups]), np.searchsorted(groups, label)
    rows = np.arange(len(x))
    inner = sums[rows, own] / np.maximum(sizes[own] - 1, 1)
    means = sums / sizes
    means[rows, own] = np.inf
    outer = means.min(1)
    return np.where(sizes[own] > 1, (outer - inner) / np.maximum(inner, outer), 0).mean()


def test_elbow_curve_equals_plain_metrics(spark, small_dir):
    ids, x = _matrix(spark, small_dir)
    fits = segmentation.fixed_start_candidates(customer_base(spark, small_dir))
    curve = {r.k: r for r in segmentation.elbow_curve_fixed_start(spark, small_dir).collect()}
    assert sorted(curve) == [2, 3, 4, 5]
    for k, (fit, labels) in fits.items():
        own = dict(tuple(r) for r in labels.collect())
        label = np.array([own[i] for i in ids])
        assert curve[k].silhouette == pytest.approx(_silhouette(x, label), abs=1e-9)
        assert curve[k].inertia == pytest.approx(((x - np.array(fit.centres)[label]) ** 2).sum())
    assert [k for k in curve if curve[k].best] == [max(curve, key=lambda k: curve[k].silhouette)]


def test_k_sweep_labels_each_distinct_vector_once(spark, small_dir, monkeypatch):
    seen, score = [], clustering.M.silhouette

    def noted(points, labellings, **more):
        seen.append((points.count(), points.select("features").distinct().count(), labellings.count()))
        return score(points, labellings, **more)

    monkeypatch.setattr(clustering.M, "silhouette", noted)
    clustering.k_sweep(spark, small_dir, ks=[2, 3], n_init=1)
    ((shoppers, vectors, labelled),) = seen
    assert labelled == 2 * vectors < 2 * shoppers


def test_k_sweep_marks_the_best_silhouette(spark, small_dir):
    rows = clustering.k_sweep(spark, small_dir, ks=[2, 3, 5], n_init=2).orderBy("k").collect()
    assert [r.k for r in rows] == [2, 3, 5] and rows[0].inertia > rows[1].inertia > rows[2].inertia
    assert [r.is_optimal for r in rows] == [r.silhouette == max(s.silhouette for s in rows) for r in rows]
    with pytest.raises(ValueError):
        clustering.k_sweep(spark, small_dir, k_min=1)


def _check_ranks(rows):
    """Scores are means of metrics scaled to 0..1, lower ones reversed where less is better."""
    scaled = {r.config_id: [] for r in rows}
    for name, less in (("silhouette", False), ("calinski_harabasz", False), ("davies_bouldin", True), ("inertia", True)):
        known = {r.config_id: r[name] for r in rows if r[name] is not None}
        low, high = min(known.values()), max(known.values())
        for config, value in known.items():
            part = 1.0 if high == low else (value - low) / (high - low)
            scaled[config].append(1 - part if less and high > low else part)
    for r in rows:
        assert r.score == pytest.approx(np.mean(scaled[r.config_id]))
    order = sorted(rows, key=lambda r: (-r.score, r.config_id))
    assert [r["rank"] for r in order] == list(range(1, len(rows) + 1))


def test_fixed_start_suite_ranks_all_candidates(spark, small_dir):
    rows = segmentation.evaluation_suite_fixed_start(spark, small_dir).collect()
    assert {r.config_id: r.n_clusters for r in rows if r.algorithm == "kmeans"} == {f"kmeans_k{k}": k for k in range(2, 6)}
    _check_ranks(rows)


def test_suite_skips_what_cannot_be_fitted(spark, small_dir, monkeypatch):
    candidates = [("kmeans_k2", "kmeans", {"n_clusters": 2, "n_init": 1}), ("ward", "agglomerative", {"n_clusters": 3}), ("too_many", "kmeans", {"n_clusters": 10**6, "n_init": 1})]
    monkeypatch.setattr(clustering, "STANDARD_CANDIDATES", candidates)
    rows = clustering.evaluation_suite(spark, small_dir).collect()
    assert {r.config_id: r.display_name for r in rows} == {"kmeans_k2": "K-Means", "ward": "Agglomerative (Ward)"}
    _check_ranks(rows)


def test_density_segments_have_personas_and_noise_has_none(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    rows = segmentation.segment_customers_dbscan(spark, small_dir, out, eps=0.15, min_samples=20)
    labels = clustering.dbscan(spark, small_dir, 0.15, 20)
    assert rows.join(labels.select("shopper_id", F.col("cluster").alias("own")), "shopper_id").where("cluster = own").count() == labels.count()
    assert rows.where("(cluster < 0) <> (persona is null)").count() == 0 < rows.where("cluster < 0").count()
    sizes = {r.cluster: r.customers for r in spark.read.parquet(f"{out}/segment_summary").collect()}
    assert sizes == {r.cluster: r["count"] for r in rows.groupBy("cluster").count().collect()}


def test_approximate_profiles_are_close(spark, small_dir):
    exact = {r["column"]: r for r in preparation.column_profile(spark, small_dir).collect()}
    for r in preparation.column_profile_approx(spark, small_dir).collect():
        *same, distinct = exact[r["column"]]
        assert list(r)[:-1] == same and r[-1] == pytest.approx(distinct, rel=0.15, abs=2)
    near = {r.feature: r for r in preparation.quartile_breakpoints_approx(spark, small_dir).collect()}
    for r in preparation.quartile_breakpoints(spark, small_dir).collect():
        assert (near[r.feature].low, near[r.feature].high) == pytest.approx((r.low, r.high), abs=0.5)
