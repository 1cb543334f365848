"""Segmentation jobs: fit, name, profile, save and score.

The default segmentation standardizes income and spending, runs K-Means from the
five anchor centres until labels settle, maps the centres back to original units
and names each segment by persona, using the quartiles of all customers as
breakpoints. The fitted model (statistics, centres, personas) is small and is
added to a store as one row.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import metrics as M
from cohortlens.operators import personas as P
from cohortlens.operators import profiles as PR
from cohortlens.operators import selection as S
from cohortlens.operators import validation as V
from cohortlens.operators.kmeans import ClusteringInputError, KMeansFit, assign, lloyd_fixed_start, lloyd_fixed_start_many, validate_fit_input
from cohortlens.operators.runs import add_row
from cohortlens.operators.scoring import ModelRejected, SegmentModel, load_saved, validate_models
from cohortlens.operators.sweep import mark_best
from cohortlens.plans.base import CustomerBase, customer_base
from cohortlens.session import output_path_for, require_checkpoint_dir, table_version
from cohortlens.sources.tables import nan_as_null, read_table

log = logging.getLogger(__name__)

DEFAULT_MODEL_ID = 7001


# --------------------------------------------------------------------- fixed start


def fixed_start_fit(base: CustomerBase, k: int = 5):
    """K-Means from the first ``k`` anchor centres; returns (fit, labels)."""
    pts = base.vectors()
    fit = lloyd_fixed_start(pts, base.anchor_starts(k))
    labels = assign(pts, fit.label_centres).persist(StorageLevel.MEMORY_AND_DISK)
    return fit, labels


def kmeans_fixed_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every shopper with its final cluster and that cluster's final centre."""
    base = customer_base(spark, base_dir)
    fit, labels = fixed_start_fit(base, 5)
    cent = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(fit.centres)],
        "cluster int, center_income_z double, center_spending_z double",
    )
    return labels.join(F.broadcast(cent), "cluster").select("shopper_id", "cluster", "center_income_z", "center_spending_z")


def fixed_start_candidates(base: CustomerBase, ks=(2, 3, 4, 5)):
    """Fixed-start fits for each k, advanced together and kept on the base for reuse."""
    cache = base.__dict__.setdefault("_fixed_fits", {})
    todo = [k for k in ks if k not in cache]
    if todo:
        pts = base.vectors()
        fits = lloyd_fixed_start_many(pts, [base.anchor_starts(k) for k in todo])
        for k, fit in zip(todo, fits):
            cache[k] = (fit, assign(pts, fit.label_centres).persist(StorageLevel.MEMORY_AND_DISK))
    return {k: cache[k] for k in ks}


def _labelling_set(named: dict[str, DataFrame]) -> DataFrame:
    parts = [lab.select(F.lit(name).alias("config_id"), "shopper_id", "cluster") for name, lab in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    require_checkpoint_dir(out.sparkSession)
    return out.checkpoint()


def settled(rows: DataFrame) -> DataFrame:
    """A few rows per model as plain values, so that ranking does not carry the plans of all fits."""
    return rows.sparkSession.createDataFrame(rows.collect(), rows.schema)


def metric_rows(base: CustomerBase, labs: DataFrame, inertia_for: list[str]) -> DataFrame:
    """Long metric rows (silhouette, Calinski-Harabasz, Davies-Bouldin, inertia) of a labelling set.

    Inertia is kept only for the labellings in ``inertia_for`` (nearest-centre models).
    """
    pts = base.vectors()
    counts = M.vector_counts(pts, labs).persist(StorageLevel.MEMORY_AND_DISK)
    mom = M.cluster_moments(pts, labs, 2, counts).persist(StorageLevel.MEMORY_AND_DISK)
    inert = M.inertia(pts, labs, 2, mom)
    inert = inert.withColumn("value", F.when(F.col("config_id").isin(*inertia_for) if inertia_for else F.lit(False), F.col("value")))
    inert = inert.withColumn("available", F.col("value").isNotNull())
    found = settled(
        M.silhouette(pts, labs, counts=counts)
        .unionByName(M.calinski_harabasz(pts, labs, 2, mom))
        .unionByName(M.davies_bouldin(pts, labs, 2, mom, counts))
        .unionByName(inert)
    )
    counts.unpersist()
    return found


def _fixed_start_scores(base: CustomerBase):
    """Labelling set ``kmeans_k2..k5`` of the fixed-start fits and its metric rows (cached)."""
    cache = base.__dict__.setdefault("_fixed_scores", {})
    if "rows" not in cache:
        cands = fixed_start_candidates(base)
        labs = _labelling_set({f"kmeans_k{k}": lab for k, (_, lab) in cands.items()})
        cache["labs"] = labs
        cache["rows"] = metric_rows(base, labs, [f"kmeans_k{k}" for k in cands])
    return cache["labs"], cache["rows"]


def elbow_curve_fixed_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inertia and silhouette for k = 2..5 from fixed starts, best silhouette marked."""
    base = customer_base(spark, base_dir)
    cands = fixed_start_candidates(base)
    pts = base.vectors()
    rows = []
    for k, (fit, labels) in cands.items():
        dist = F.sqrt(
            sum((F.col("features")[i] - F.col("c")[i]) ** 2 for i in range(2))
        )
        cent = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(fit.centres)], "cluster int, c array<double>")
        agg = pts.join(labels, "shopper_id").join(F.broadcast(cent), "cluster").agg(
            F.count_distinct("cluster").alias("n_clusters"), F.sum(dist * dist).alias("inertia")
        ).first()
        rows.append((k, int(agg["n_clusters"]), float(agg["inertia"] or 0.0)))
    _, scores = _fixed_start_scores(base)
    sil = scores.where(F.col("metric") == "silhouette").select(
        F.regexp_extract("config_id", r"(\d+)$", 1).cast("int").alias("k"), F.col("value").alias("silhouette")
    )
    curve = spark.createDataFrame(rows, "k int, n_clusters int, inertia double").join(sil, "k", "left")
    return mark_best(curve).select("k", "n_clusters", "inertia", "silhouette", "best")


def evaluation_suite_fixed_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four fixed-start K-Means candidates and DBSCAN (eps 5, min_samples 4), scored and ranked."""
    from cohortlens.operators.dbscan import dbscan

    base = customer_base(spark, base_dir)
    km_labs, km_rows = _fixed_start_scores(base)
    db = dbscan(base.vectors(), eps=5.0, min_samples=4).select(F.lit("dbscan_eps5").alias("config_id"), "shopper_id", "cluster")
    db = db.checkpoint()
    labs = km_labs.unionByName(db)
    guard = settled(M.labelling_guard(labs))
    kept = [r["config_id"] for r in guard.where(F.col("n_clusters") >= 1).collect()]
    if not kept:
        raise ClusteringInputError("every candidate fit produced no cluster")
    rows = km_rows
    if "dbscan_eps5" in kept:
        rows = rows.unionByName(metric_rows(base, db, []))
    rows = rows.where(F.col("config_id").isin(kept))
    algo = {n: ("dbscan" if n.startswith("dbscan") else "kmeans") for n in kept}
    return rank_candidates(spark, rows, guard.where(F.col("config_id").isin(kept)), algo)


def rank_candidates(spark: SparkSession, rows: DataFrame, guard: DataFrame, algorithms: dict[str, str]) -> DataFrame:
    """Comparison table with composite score and rank, plus each candidate's algorithm."""
    cmp = settled(S.compare_models(rows, guard))
    ranked = S.rank_models(cmp)
    alg = spark.createDataFrame(list(algorithms.items()), "config_id string, algorithm string")
    return cmp.join(ranked, "config_id").join(F.broadcast(alg), "config_id").select(
        "config_id", "algorithm", "n_clusters", *M.METRICS, "score", "rank"
    )


def score_candidates(base: CustomerBase, labs: DataFrame, algorithms: dict[str, str], inertia_for: list[str]) -> DataFrame:
    """The four metrics, composite score and rank for a labelling set on the standardized features."""
    rows = metric_rows(base, labs, inertia_for)
    return rank_candidates(base.spark, rows, settled(M.labelling_guard(labs)), algorithms)


# --------------------------------------------------------------- whole segmentation


def _centre_personas(base: CustomerBase, centres_orig: list[tuple[int, float, float]]) -> DataFrame:
    cdf = base.spark.createDataFrame(centres_orig, "cluster int, income double, spending double")
    return P.assign_personas(cdf, PR.quartile_breakpoints(base.cleaned))


def _validate_and_check(base: CustomerBase, k: int) -> None:
    V.raise_first_failure(V.validate_table(base.raw))
    validate_fit_input(base.vectors(), k)


def model_of_fit(base: CustomerBase, fit: KMeansFit, labels: DataFrame, all_centres: bool = False) -> SegmentModel:
    """The model of a fixed-start fit; clusters without members have a persona only with ``all_centres``."""
    st = base.stats
    orig = [[float(c[j] * st.sds[j] + st.means[j]) for j in range(2)] for c in fit.centres]
    members = range(len(orig)) if all_centres else sorted(r["cluster"] for r in labels.select("cluster").distinct().collect())
    personas = _centre_personas(base, [(i, *orig[i]) for i in members])
    return SegmentModel(
        algorithm="kmeans",
        feature_names=list(st.columns),
        medians=[None if m is None else float(m) for m in st.medians],
        means=list(st.means),
        sds=list(st.sds),
        scaled_centers=[list(map(float, c)) for c in fit.centres],
        centers_orig=orig,
        personas={r["cluster"]: r["persona"] for r in personas.collect()},
        config={"algorithm": "kmeans", "n_clusters": len(orig), "init": "anchor centres", "max_iter": 300},
    )


def fit_default_model(base: CustomerBase, k: int = 5):
    """The default fit: returns (model, labels DataFrame, personas DataFrame)."""
    fit, labels = fixed_start_fit(base, k)
    model = model_of_fit(base, fit, labels)
    rows = [(i, *model.centers_orig[i], persona) for i, persona in sorted(model.personas.items())]
    return model, labels, base.spark.createDataFrame(rows, "cluster int, income double, spending double, persona string")


def segment_customers_fixed_start(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, clean, standardize, fit from fixed starts and name segments.

    Writes the labelled shoppers and the segment summary under ``out_dir``.
    """
    base = customer_base(spark, base_dir)
    _validate_and_check(base, 5)
    model, labels, personas = fit_default_model(base, 5)
    out = labels.join(personas.select("cluster", "persona"), "cluster", "left").select("shopper_id", "cluster", "persona")
    out_dir = out_dir or output_path_for(spark, "segmentation-fixed-start", base_dir)
    out.write.mode("overwrite").parquet(f"{out_dir}/labelled_shoppers")
    summary = P.persona_profiles(base.cleaned, labels, personas)
    summary.write.mode("overwrite").parquet(f"{out_dir}/segment_summary")
    return spark.read.parquet(f"{out_dir}/labelled_shoppers")


def segment_customers_dbscan(spark: SparkSession, base_dir: str, out_dir: str | None = None, eps: float = 0.5, min_samples: int = 4) -> DataFrame:
    """Density segmentation: DBSCAN on the standardized features, personas for clusters, noise apart."""
    from cohortlens.operators.dbscan import dbscan

    base = customer_base(spark, base_dir)
    lab = dbscan(base.vectors(), eps=eps, min_samples=min_samples).select("shopper_id", "cluster").persist(StorageLevel.MEMORY_AND_DISK)
    cent = P.centres_from_members(base.imputed(), lab, list(base.stats.columns), ["income", "spending"])
    personas = P.assign_personas(cent, PR.quartile_breakpoints(base.cleaned))
    out = lab.join(personas.select("cluster", "persona"), "cluster", "left").select("shopper_id", "cluster", "persona")
    out_dir = out_dir or output_path_for(spark, "segmentation-dbscan", base_dir)
    out.write.mode("overwrite").parquet(f"{out_dir}/labelled_shoppers")
    summary = PR.segment_sizes(lab, personas)
    summary.write.mode("overwrite").parquet(f"{out_dir}/segment_summary")
    return spark.read.parquet(f"{out_dir}/labelled_shoppers")


# ------------------------------------------------------------------------- models


def model_rows(spark: SparkSession, model: SegmentModel) -> DataFrame:
    rows = [
        (i, [float(v) for v in c], [float(v) for v in o], model.personas.get(i), model.model_version, model.algorithm,
         list(model.feature_names), list(model.medians), list(model.means), list(model.sds))
        for i, (c, o) in enumerate(zip(model.scaled_centers, model.centers_orig))
        if i in model.personas
    ]
    return spark.createDataFrame(
        rows,
        "cluster int, center_z array<double>, center_orig array<double>, persona string, model_version string, "
        "algorithm string, feature_names array<string>, medians array<double>, means array<double>, sds array<double>",
    )


def default_model_path(spark: SparkSession, base_dir: str) -> str:
    return output_path_for(spark, "segment-model", base_dir)


def _train_default(spark: SparkSession, base_dir: str, store: str) -> SegmentModel:
    """Fit the default segmentation, save it with the state of the table it comes from, return the saved copy."""
    state = _shoppers_state(spark, base_dir)
    model, _, _ = fit_default_model(customer_base(spark, base_dir), 5)
    model.config["trained_on"] = state
    return load_saved(spark, store, model.save(spark, store))


def _shoppers_state(spark: SparkSession, base_dir: str) -> list:
    path = f"{base_dir.rstrip('/')}/shoppers.parquet"
    return [path, *table_version(spark, path)]


def train_segment_model(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Fit the default segmentation and save it in the store, where it becomes the model in use."""
    return model_rows(spark, _train_default(spark, base_dir, store or default_model_path(spark, base_dir)))


def validate_saved_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_models(read_table(spark, base_dir, "saved_models"))


def _saved_model(spark: SparkSession, base_dir: str, model_id: int):
    saved = read_table(spark, base_dir, "saved_models")
    checked = saved.join(validate_models(saved), "model_id").where(F.col("model_id") == F.lit(model_id)).collect()
    if not checked:
        return None, "absent"
    row = checked[0]
    if not row["valid"]:
        return None, row["reason"]
    return SegmentModel.from_row(row), None


def load_or_train_model(spark: SparkSession, base_dir: str, model_id: int = DEFAULT_MODEL_ID,
                        retrain: bool = False, store: str | None = None) -> DataFrame:
    """Centres in use: the requested saved model if valid, else the default model.

    The default model is taken from the store if the last one there is valid and was trained on the same
    state of ``shoppers``; otherwise, and always with ``retrain``, it is trained and saved. Why the
    requested model was discarded is logged and added to the table ``<store>-discarded``.
    """
    model, reason = (None, "retrain requested") if retrain else _saved_model(spark, base_dir, model_id)
    if model is not None:
        rows = [(model_id, i, [float(v) for v in c] if c is not None else None, model.personas.get(i), "loaded")
                for i, c in enumerate(model.scaled_centers)]
        return spark.createDataFrame(rows, "model_id long, cluster int, center_z array<double>, persona string, source string")
    log.warning("saved model %s not used: %s", model_id, reason)
    store = store or default_model_path(spark, base_dir)
    add_row(spark.createDataFrame([(model_id, reason)], "model_id long, reason string").withColumn("at", F.current_timestamp()), f"{store}-discarded")
    trained = None
    if not retrain:
        try:
            trained = load_saved(spark, store)
        except ModelRejected as exc:
            log.info("no default model in use: %s", exc.reason)
    if trained is None or trained.config.get("trained_on") != _shoppers_state(spark, base_dir):
        trained = _train_default(spark, base_dir, store)
    return model_rows(spark, trained).select(
        F.lit(None).cast("long").alias("model_id"), "cluster", "center_z", "persona", F.lit("trained").alias("source")
    )


def scoring_model(spark: SparkSession, base_dir: str, model_id: int) -> SegmentModel:
    model, reason = _saved_model(spark, base_dir, model_id)
    if model is None:
        raise ModelRejected(model_id, reason)
    return model


def score_signups(spark: SparkSession, base_dir: str, model_id: int = DEFAULT_MODEL_ID, out_dir: str | None = None) -> DataFrame:
    """Range-check distinct sign-ups and assign the accepted ones to the model's nearest segment.

    Rejected rows go to a quarantine table with their problems; scored rows to
    the output table.
    """
    model = scoring_model(spark, base_dir, model_id)
    signups = nan_as_null(read_table(spark, base_dir, "signups").dropDuplicates(["request_id"]))
    checked = V.range_problems(signups)
    out_dir = out_dir or output_path_for(spark, "signup-scores", base_dir)
    checked.where(~F.col("accepted")).select("request_id", "shopper_id", "problems", "received_at") \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    scored = score_with_catalog(model, checked.where(F.col("accepted")), read_table(spark, base_dir, "persona_catalog"))
    scored.write.mode("overwrite").parquet(f"{out_dir}/scored")
    return spark.read.parquet(f"{out_dir}/scored")


def score_with_catalog(model: SegmentModel, rows: DataFrame, catalog: DataFrame) -> DataFrame:
    scored = model.score(rows, ["request_id", "shopper_id"])
    cat = catalog.select("persona", "strategy")
    # The catalogue is a dimension table; the adaptive planner broadcasts it when
    # its runtime size is small.
    return scored.join(cat, "persona", "left").select(
        "request_id", "shopper_id", "cluster", "distance", "persona", "strategy"
    )


def rescore_all_shoppers(spark: SparkSession, base_dir: str, model_id: int = DEFAULT_MODEL_ID, out_dir: str | None = None) -> DataFrame:
    """Assign every cleaned shopper to the model's nearest segment; replaces the previous table."""
    model = scoring_model(spark, base_dir, model_id)
    base = customer_base(spark, base_dir)
    scored = model.score(base.cleaned, ["shopper_id"])
    out = out_dir or output_path_for(spark, "shopper-assignments", base_dir)
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def segment_summary_fixed_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which segments do the customers form, how big are they, and what persona is each?

    One row per persona segment of the default fit: size, share, means, top
    genre, summary and traits.
    """
    base = customer_base(spark, base_dir)
    _, labels, personas = fit_default_model(base, 5)
    return P.persona_profiles(base.cleaned, labels, personas)
