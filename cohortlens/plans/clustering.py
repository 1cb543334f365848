"""Clustering jobs on the standardized income and spending features.

Every job reads the folder's shoppers, cleans and standardizes them once
(:func:`cohortlens.plans.base.customer_base`) and returns one row per shopper or
one row per fitted configuration.
"""

from __future__ import annotations

import json
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.geometry import nearest_centre_expr
from cohortlens.operators import hierarchy as H
from cohortlens.operators import metrics as M
from cohortlens.operators.dbscan import dbscan as dbscan_op
from cohortlens.operators.features import NUMERIC_FEATURES, fit_mode, fit_scaler, impute_mode, standardize
from cohortlens.operators.gmm import fit_gmm, gmm_labels
from cohortlens.operators.kmeans import ClusteringInputError, assign, canonical_order, kmeans_best_of, kmeans_restarts
from cohortlens.operators.single_linkage import single_linkage as single_linkage_op
from cohortlens.plans.base import customer_base
from cohortlens.session import require_checkpoint_dir
from cohortlens.sources.tables import read_table

log = logging.getLogger(__name__)

METHODS = ["kmeans", "agglomerative", "dbscan", "gmm"]


def _centres_df(spark, centres):
    return spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster int, center_income_z double, center_spending_z double",
    )


def kmeans(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42, n_init: int = 10) -> DataFrame:
    """K-Means with k-means++ starts, best of ``n_init`` by inertia: label, centre and inertia per shopper."""
    base = customer_base(spark, base_dir)
    pts = base.vectors()
    fit = kmeans_best_of(pts, k, seed, n_init)
    labels = assign(pts, fit.centres)
    return labels.join(F.broadcast(_centres_df(spark, fit.centres)), "cluster").select(
        "shopper_id", "cluster", "center_income_z", "center_spending_z", F.lit(float(fit.inertia)).alias("inertia")
    )


def k_sweep(spark: SparkSession, base_dir: str, k_min: int = 2, k_max: int = 10, seed: int = 42, n_init: int = 10,
            ks: list[int] | None = None) -> DataFrame:
    """Elbow curve and silhouette for k = k_min..k_max (or any list ``ks``); all fits share scans."""
    base = customer_base(spark, base_dir)
    n = base.n
    if ks is None:
        if not (2 <= k_min <= k_max < n):
            raise ValueError(f"need 2 <= k_min <= k_max < {n}")
        ks = list(range(k_min, k_max + 1))
    elif not ks or any(not (2 <= k < n) for k in ks):
        raise ValueError(f"every k must satisfy 2 <= k < {n}")
    pts = base.vectors()
    specs = [(k, seed * 1000 + i) for k in sorted(set(ks)) for i in range(n_init)]
    fits = kmeans_restarts(pts, specs)
    best = {}
    for (k, _), f in zip(specs, fits):
        if k not in best or f.inertia < best[k].inertia:
            best[k] = f
    # equal vectors have one label, so that each fit labels the distinct ones and not every shopper
    vectors = pts.groupBy("features").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    labs = None
    for k, f in best.items():
        part = assign(vectors, canonical_order(f).centres, keep=("features", "n")).withColumn("config_id", F.lit(f"k{k}"))
        labs = part if labs is None else labs.unionByName(part)
    sil = {r["config_id"]: r["value"] for r in M.silhouette(pts, labs, counts=labs).collect()}
    vectors.unpersist()
    rows = [(k, float(best[k].inertia), sil.get(f"k{k}")) for k in sorted(best)]
    top = max((r for r in rows if r[2] is not None), key=lambda r: (r[2], -r[0]), default=None)
    out = [(k, i, s, top is not None and k == top[0]) for k, i, s in rows]
    return spark.createDataFrame(out, "k int, inertia double, silhouette double, is_optimal boolean")


def cluster_stability(spark: SparkSession, base_dir: str, k: int = 5, n_runs: int = 10, seeds: list[int] | None = None,
                      n_init: int = 10) -> DataFrame:
    """K-Means per seed, pairwise ARI of the runs: mean, min, max, population sd and a verdict."""
    base = customer_base(spark, base_dir)
    pts = base.vectors()
    seeds = list(range(n_runs)) if seeds is None else list(seeds)
    specs = [(k, s * 1000 + i) for s in seeds for i in range(n_init)]
    fits = kmeans_restarts(pts, specs)
    # Every run labels the same rows, so the labels are columns of one projection:
    # no shuffle before the pairwise contingency counts.
    cols = []
    for j, s in enumerate(seeds):
        runs = fits[j * n_init:(j + 1) * n_init]
        f = min(runs, key=lambda r: r.inertia)
        cols.append(nearest_centre_expr([F.col("features")[i] for i in range(len(f.centres[0]))], f.centres).getField("cluster").alias(f"r{j}"))
    if len(seeds) < 2:
        stats = spark.createDataFrame([(len(seeds), 0.0, 0.0, 0.0, 0.0)], "n_runs int, mean_ari double, min_ari double, max_ari double, sd_ari double")
    else:
        wide = pts.select(*cols)
        ari = M.adjusted_rand_wide(wide, [f"r{j}" for j in range(len(seeds))], [f"seed_{s}" for s in seeds])
        stats = ari.agg(
            F.lit(len(seeds)).alias("n_runs"), F.avg("ari").alias("mean_ari"), F.min("ari").alias("min_ari"),
            F.max("ari").alias("max_ari"), F.stddev_pop("ari").alias("sd_ari"),
        )
    verdict = F.when(F.col("mean_ari") >= 0.90, "highly stable").when(F.col("mean_ari") >= 0.75, "mostly stable").otherwise("unstable")
    return stats.withColumn("verdict", verdict)


def agglomerative(spark: SparkSession, base_dir: str, k: int = 5, linkage: str = "ward") -> DataFrame:
    """Exact bottom-up clustering (ward by default): cluster and algorithm per shopper."""
    base = customer_base(spark, base_dir)
    lab = H.agglomerative(base.vectors(), k, linkage)
    return lab.withColumn("algorithm", F.lit(H.algorithm_name(linkage)))


def agglomerative_micro(spark: SparkSession, base_dir: str, k: int = 5, linkage: str = "ward") -> DataFrame:
    """Linkage over at most about 2,000 weighted micro-clusters, mapped back to every shopper."""
    base = customer_base(spark, base_dir)
    lab = H.agglomerative_micro(base.vectors(), k, linkage)
    return lab.withColumn("algorithm", F.lit(H.algorithm_name(linkage)))


def single_linkage(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    base = customer_base(spark, base_dir)
    return single_linkage_op(base.vectors(), k)


def dbscan(spark: SparkSession, base_dir: str, eps: float = 0.5, min_samples: int = 4) -> DataFrame:
    base = customer_base(spark, base_dir)
    return dbscan_op(base.vectors(), eps, min_samples)


def dbscan_full_profile(spark: SparkSession, base_dir: str, eps: float = 0.5, min_samples: int = 4) -> DataFrame:
    """Density clustering on age, income, spending and genre; the genre counts as if one-hot encoded."""
    base = customer_base(spark, base_dir)
    stats = fit_scaler(base.cleaned, NUMERIC_FEATURES)
    scaled = standardize(impute_mode(base.cleaned, fit_mode(base.cleaned)), stats, ["shopper_id", "genre"])
    points = scaled.select("shopper_id", "genre", F.array(*stats.z_columns()).alias("features"))
    return dbscan_op(points, eps, min_samples, category="genre")


def _gmm_fit(spark, base_dir, k, covariance_type, seed):
    base = customer_base(spark, base_dir)
    pts = base.vectors()
    return pts, fit_gmm(pts, k, covariance_type, seed)


def gmm(spark: SparkSession, base_dir: str, k: int = 5, covariance_type: str = "full", seed: int = 42) -> DataFrame:
    """Gaussian mixture: likeliest component and its mean per shopper."""
    pts, fit = _gmm_fit(spark, base_dir, k, covariance_type, seed)
    lab = gmm_labels(pts, fit)
    return lab.join(F.broadcast(_centres_df(spark, fit.means.tolist())), "cluster").select(
        "shopper_id", "cluster", "center_income_z", "center_spending_z"
    )


def gmm_information(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """BIC and AIC of the mixture for every covariance type."""
    rows = []
    for ct in ["full", "tied", "diag", "spherical"]:
        _, fit = _gmm_fit(spark, base_dir, k, ct, seed)
        rows.append((ct, k, float(fit.log_likelihood), fit.n_parameters(), float(fit.bic()), float(fit.aic()), fit.converged))
    return spark.createDataFrame(
        rows, "covariance_type string, n_components int, log_likelihood double, n_parameters int, bic double, aic double, converged boolean"
    )


# ----------------------------------------------------------------- by name


def normalise_name_expr(col):
    return F.regexp_replace(F.lower(col), "[-_ ]", "")


def resolve_configs(configs: DataFrame, n_rows: int) -> DataFrame:
    """Method and first parameter error for each configured algorithm name."""
    name = normalise_name_expr(F.col("algorithm"))
    method = F.when(name.isin(*METHODS), name)
    k = F.col("n_clusters")
    bad_k = ~F.coalesce((k >= 2) & (k < F.lit(n_rows)), F.lit(False))
    linkage = F.coalesce(F.col("linkage"), F.lit("ward"))
    cov = F.coalesce(F.col("covariance_type"), F.lit("full"))
    eps = F.coalesce(F.col("eps"), F.lit(0.5))
    ms = F.coalesce(F.col("min_samples"), F.lit(4))
    m = F.col("method")
    error = (
        F.when(m.isNull(), "unknown_algorithm")
        .when(m.isin("kmeans", "agglomerative", "gmm") & bad_k, "bad_k")
        .when((m == "agglomerative") & ~linkage.isin(*H.LINKAGES), "bad_linkage")
        .when((m == "gmm") & ~cov.isin("full", "tied", "diag", "spherical"), "bad_covariance")
        .when((m == "dbscan") & ~(eps > 0), "bad_eps")
        .when((m == "dbscan") & ~(ms >= 1), "bad_min_samples")
    )
    return configs.withColumn("method", method).withColumn("error", error)


def cluster_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    base = customer_base(spark, base_dir)
    return resolve_configs(read_table(spark, base_dir, "model_configs"), base.n).select("config_id", "method", "error")


def fit_config(base, method: str, params: dict) -> DataFrame:
    """Labels ``shopper_id, cluster`` of one configuration."""
    pts = base.vectors()
    k = params.get("n_clusters") or 5
    if method == "kmeans":
        f = kmeans_best_of(pts, int(k), int(params.get("random_state") or 42), int(params.get("n_init") or 10))
        return assign(pts, f.centres)
    if method == "agglomerative":
        return H.agglomerative_micro(pts, int(k), params.get("linkage") or "ward")
    if method == "dbscan":
        eps = params.get("eps")
        ms = params.get("min_samples")
        return dbscan_op(pts, 0.5 if eps is None else float(eps), 4 if ms is None else int(ms)).select("shopper_id", "cluster")
    if method == "gmm":
        f = fit_gmm(pts, int(k), params.get("covariance_type") or "full", int(params.get("random_state") or 42),
                    int(params.get("n_init") or 1))
        return gmm_labels(pts, f)
    raise ValueError(f"unknown method {method!r}")


STANDARD_CANDIDATES = [
    ("kmeans_k2", "kmeans", {"n_clusters": 2}),
    ("kmeans_k3", "kmeans", {"n_clusters": 3}),
    ("kmeans_k4", "kmeans", {"n_clusters": 4}),
    ("kmeans_k5", "kmeans", {"n_clusters": 5}),
    ("agglomerative_ward", "agglomerative", {"n_clusters": 5, "linkage": "ward"}),
    ("dbscan", "dbscan", {"eps": 5.0, "min_samples": 4}),
    ("gmm", "gmm", {"n_clusters": 5, "covariance_type": "full"}),
]


def display_name(algorithm: str) -> str:
    """Reader-facing name of an algorithm key, such as 'Agglomerative (Ward)'."""
    names = {"kmeans": "K-Means", "dbscan": "DBSCAN", "gmm": "Gaussian Mixture"}
    if algorithm.startswith("agglomerative_"):
        return f"Agglomerative ({algorithm.split('_', 1)[1].capitalize()})"
    return names.get(algorithm, algorithm)


def evaluation_suite(spark: SparkSession, base_dir: str, use_configs: bool = False) -> DataFrame:
    """Fit and compare the standard candidates (or the configured ones), skipping failed or empty fits.

    Hierarchical candidates are always fitted on micro-clusters, whatever the number of rows.
    """
    from cohortlens.plans.segmentation import score_candidates

    require_checkpoint_dir(spark)
    base = customer_base(spark, base_dir)
    if use_configs:
        cfg = resolve_configs(read_table(spark, base_dir, "model_configs"), base.n).where(F.col("error").isNull()).collect()
        cands = [(f"config_{r['config_id']}", r["method"], r.asDict()) for r in cfg]
    else:
        cands = STANDARD_CANDIDATES
    named, algos, skipped = {}, {}, {}
    for cid, method, params in cands:
        try:
            lab = fit_config(base, method, params).checkpoint()
        except (ClusteringInputError, H.HierarchyError) as exc:  # data that the method cannot fit
            skipped[cid] = f"{type(exc).__name__}: {exc}"
            continue
        if lab.where(F.col("cluster") >= 0).select("cluster").distinct().count() < 1:
            skipped[cid] = "no cluster"
            continue
        named[cid] = lab
        algos[cid] = method
    if not named:
        raise RuntimeError("every candidate fit failed or was empty: " + json.dumps(skipped))
    labs = None
    for cid, lab in named.items():
        part = lab.select(F.lit(cid).alias("config_id"), "shopper_id", "cluster")
        labs = part if labs is None else labs.unionByName(part)
    scored = score_candidates(base, labs, algos, inertia_for=[c for c, a in algos.items() if a == "kmeans"])
    shown = {cid: display_name(f"agglomerative_{(p.get('linkage') or 'ward')}" if m == "agglomerative" else m)
             for cid, m, p in cands if cid in named}
    names = spark.createDataFrame(list(shown.items()), "config_id string, display_name string")
    if skipped:
        log.warning("evaluation suite skipped: %s", json.dumps(skipped))
    return scored.join(F.broadcast(names), "config_id")
