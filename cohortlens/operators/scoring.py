"""Segmentation models: validation, storage and nearest-centre scoring.

A model is small (a few statistics, k centres, k persona names). Scoring puts
its numbers into the plan as literals, so assigning a table of any size is one
narrow projection: no join against the centres, no shuffle, no Python.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.geometry import nearest_centre_expr, usable_centre
from cohortlens.operators.runs import add_row
from cohortlens.session import path_exists

MODEL_VERSION = "0.2.0"
MODEL_FEATURES = ["annual_income_k", "spending_score"]
KNOWN_ALGORITHMS = ["kmeans", "agglomerative", "dbscan", "gmm"]
MODEL_SCHEMA = (
    "model_id long, saved_at timestamp, model_version string, algorithm string, config string, "
    "preprocessor struct<fitted:boolean,feature_names:array<string>,medians:array<double>,means:array<double>,sds:array<double>>, "
    "scaled_centers array<array<double>>, centers_orig array<array<double>>, personas array<struct<cluster:int,persona:string>>"
)
REQUIRED_KEYS = ["model_version", "algorithm", "config", "preprocessor", "scaled_centers", "centers_orig", "personas"]


class ModelRejected(RuntimeError):
    """A saved model failed validation; ``reason`` says why."""

    def __init__(self, model_id, reason):
        super().__init__(f"model {model_id} cannot be used: {reason}")
        self.model_id = model_id
        self.reason = reason


def model_reason_expr() -> Column:
    """First failing check of a ``saved_models`` row, NULL when the model is usable."""
    missing = None
    for k in REQUIRED_KEYS:
        c = F.col(k).isNull()
        missing = c if missing is None else missing | c
    feats = F.col("preprocessor.feature_names")
    want = F.array(*[F.lit(f) for f in MODEL_FEATURES])
    n_ids = F.size(F.array_distinct(F.filter(F.transform("personas", lambda p: p["cluster"]), lambda c: c.isNotNull())))
    return (
        F.when(missing, "missing_keys")
        .when(F.col("model_version") != F.lit(MODEL_VERSION), "version_mismatch")
        .when(~F.coalesce(F.col("preprocessor.fitted"), F.lit(False)), "not_fitted")
        .when(feats.isNull() | ~F.coalesce(feats == want, F.lit(False)), "feature_mismatch")
        .when(~F.col("algorithm").isin(*KNOWN_ALGORITHMS), "unknown_algorithm")
        .when(F.size("scaled_centers") == 0, "no_centers")
        .when(F.size("scaled_centers") != n_ids, "persona_count_mismatch")
    )


def validate_models(saved: DataFrame) -> DataFrame:
    """``model_id, valid, reason`` for every saved model."""
    r = model_reason_expr()
    return saved.select("model_id", r.isNull().alias("valid"), r.alias("reason"))


@dataclass
class SegmentModel:
    """A fitted segmentation: preprocessor statistics, centres and personas."""

    algorithm: str
    feature_names: list[str]
    medians: list[float]
    means: list[float]
    sds: list[float]
    scaled_centers: list[list[float]]
    centers_orig: list[list[float]]
    personas: dict[int, str]
    config: dict = field(default_factory=dict)
    model_version: str = MODEL_VERSION
    fitted: bool = True
    model_id: int | None = None

    @classmethod
    def from_row(cls, row) -> "SegmentModel":
        pre = row["preprocessor"]
        personas = {int(p["cluster"]): p["persona"] for p in (row["personas"] or []) if p["cluster"] is not None}
        cfg = row["config"]
        return cls(
            algorithm=row["algorithm"],
            feature_names=list(pre["feature_names"] or []),
            medians=list(pre["medians"] or []),
            means=list(pre["means"] or []),
            sds=list(pre["sds"] or []),
            scaled_centers=[list(c) if c is not None else None for c in (row["scaled_centers"] or [])],
            centers_orig=[list(c) if c is not None else None for c in (row["centers_orig"] or [])],
            personas=personas,
            config=json.loads(cfg) if cfg else {},
            model_version=row["model_version"],
            fitted=bool(pre["fitted"]),
            model_id=row["model_id"],
        )

    def usable(self) -> bool:
        return any(usable_centre(c) for c in self.scaled_centers) and bool(self.personas)

    # ---------------------------------------------------------------- storage

    def save(self, spark: SparkSession, store: str) -> int:
        """Add the model to a store and return its id.

        A store is a table of models with one file each. The file appears in one step, so a save that is
        stopped leaves the store as it was, and earlier models stay.
        """
        model_id = time.time_ns()
        preprocessor = (self.fitted, list(self.feature_names), list(self.medians), list(self.means), list(self.sds))
        row = (model_id, self.model_version, self.algorithm, json.dumps(self.config), preprocessor, self.scaled_centers, self.centers_orig, sorted(self.personas.items()))
        add_row(spark.createDataFrame([row], MODEL_SCHEMA.replace("saved_at timestamp, ", "")).withColumn("saved_at", F.current_timestamp()), store)
        return model_id

    # ---------------------------------------------------------------- scoring

    def z_exprs(self) -> list[Column]:
        out = []
        for name, med, m, s in zip(self.feature_names, self.medians, self.means, self.sds):
            x = F.coalesce(F.col(name).cast("double"), F.lit(float(med)))
            out.append((x - F.lit(float(m))) / F.lit(float(s)))
        return out

    def score(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """Nearest usable centre, its distance and persona for every row of ``df``.

        A model without usable centres or personas scores nothing.
        """
        if not self.usable():
            return df.select(*keep, F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"),
                             F.lit(None).cast("string").alias("persona")).where(F.lit(False))
        best = nearest_centre_expr(self.z_exprs(), self.scaled_centers)
        lookup = F.create_map(*[x for k, v in sorted(self.personas.items()) for x in (F.lit(k), F.lit(v))])
        scored = df.select(*keep, best.alias("_b"))
        return scored.select(
            *keep,
            F.col("_b.cluster").cast("int").alias("cluster"),
            F.col("_b.distance").alias("distance"),
            F.try_element_at(lookup, F.col("_b.cluster")).alias("persona"),
        )


def load_saved(spark: SparkSession, store: str, model_id: int | None = None) -> SegmentModel:
    """A model of a store, by default the one saved last; :class:`ModelRejected` if it can't be used."""
    if not path_exists(spark, store):
        raise ModelRejected(model_id, "absent")
    saved = spark.read.schema(MODEL_SCHEMA).parquet(store)
    saved = saved if model_id is None else saved.where(F.col("model_id") == F.lit(model_id))
    row = saved.withColumn("reason", model_reason_expr()).orderBy(F.desc("saved_at"), F.desc("model_id")).first()
    if row is None or row["reason"]:
        raise ModelRejected(model_id, row["reason"] if row else "absent")
    return SegmentModel.from_row(row)
