"""Jobs that check, clean, profile and prepare the customer table.

Each job takes a Spark session and the folder holding the tables and returns a
DataFrame; parameters have the defaults the application uses.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import features as FE
from cohortlens.operators import profiles as PR
from cohortlens.operators import validation as V
from cohortlens.operators.cleaning import deduplicate as dedup_op
from cohortlens.operators.kmeans import check_feature_matrix
from cohortlens.operators.personas import classify_rows
from cohortlens.plans.base import customer_base
from cohortlens.session import output_path_for
from cohortlens.sources.tables import nan_as_null, read_table

log = logging.getLogger(__name__)


def deduplicate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct shopper rows; the number of copies removed is logged.

    The count comes from the same persisted group-by as the rows.
    """
    res = dedup_op(read_table(spark, base_dir, "shoppers"))
    log.info("deduplicate: removed %d repeated shopper rows", res.removed())
    return res.rows


def deduplicate_report(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int]:
    """Distinct shopper rows and the number of copies removed."""
    res = dedup_op(read_table(spark, base_dir, "shoppers"))
    return res.rows, res.removed()


def validate_customer_table(spark: SparkSession, base_dir: str, fail: bool = True) -> DataFrame:
    """The three table checks; with ``fail`` the first failing check stops the job."""
    results = V.validate_table(read_table(spark, base_dir, "shoppers"))
    if fail:
        V.raise_first_failure(results)
    return V.validation_rows(spark, results)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.column_profile(read_table(spark, base_dir, "shoppers"))


def column_profile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.column_profile(read_table(spark, base_dir, "shoppers"), approx=True)


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    base = customer_base(spark, base_dir)
    cols = FE.NUMERIC_FEATURES
    med = FE.fit_medians(base.cleaned, cols)
    return FE.impute_median(base.cleaned.select("shopper_id", *cols), med)


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    base = customer_base(spark, base_dir)
    mode = FE.fit_mode(base.cleaned)
    return FE.impute_mode(base.cleaned.select("shopper_id", "genre"), mode).withColumn(
        "mode_value", F.lit(mode).cast("string")
    )


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_base(spark, base_dir).features


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign-up genres encoded over the vocabulary fitted on cleaned shoppers."""
    base = customer_base(spark, base_dir)
    mode = FE.fit_mode(base.cleaned)
    vocab = FE.fit_vocabulary(FE.impute_mode(base.cleaned.select("genre"), mode))
    signups = read_table(spark, base_dir, "signups").dropDuplicates(["request_id"])
    filled = F.coalesce(F.col("genre"), F.lit(mode))
    return signups.select(
        "request_id",
        FE.text_array(vocab).alias("vocabulary"),
        FE.one_hot_expr(filled, vocab).alias("encoding"),
    )


def preprocess(spark: SparkSession, base_dir: str) -> DataFrame:
    base = customer_base(spark, base_dir)
    pre = FE.CustomerPreprocessor()
    pre.fit(base.cleaned)
    return pre.transform(base.cleaned)


def feature_checks(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Figures of the preprocessed feature matrix and whether a k-cluster fit may run."""
    vecs = preprocess(spark, base_dir)
    s = check_feature_matrix(vecs)
    n = s["n_rows"] or 0
    k_valid = 2 <= k < n
    ok = n >= 2 and s["min_dims"] is not None and s["min_dims"] == s["max_dims"] and s["min_dims"] >= 1 and s["rows_missing"] == 0 and k_valid
    return spark.createDataFrame(
        [(int(n), s["min_dims"], s["max_dims"], int(s["rows_missing"] or 0), k, k_valid, ok)],
        "n_rows long, min_dims int, max_dims int, rows_missing long, k int, k_valid boolean, ok boolean",
    )


def select_features(spark: SparkSession, base_dir: str, features: list[str] | None = None) -> DataFrame:
    base = customer_base(spark, base_dir)
    return FE.select_features(base.distinct, features)


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.category_counts(customer_base(spark, base_dir).cleaned)


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.histogram(customer_base(spark, base_dir).cleaned)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.correlation_matrix(customer_base(spark, base_dir).cleaned)


def quartile_breakpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.quartile_breakpoints(customer_base(spark, base_dir).cleaned)


def quartile_breakpoints_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.quartile_breakpoints(customer_base(spark, base_dir).cleaned, approx=True)


def classify_persona(spark: SparkSession, base_dir: str) -> DataFrame:
    base = customer_base(spark, base_dir)
    return classify_rows(base.cleaned, PR.quartile_breakpoints(base.cleaned))


def validate_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range problems of each distinct sign-up request; rejected rows also go to a quarantine table."""
    signups = nan_as_null(read_table(spark, base_dir, "signups").dropDuplicates(["request_id"]))
    checked = V.range_problems(signups)
    rejected = checked.where(~F.col("accepted")).select("request_id", "shopper_id", "problems", "received_at")
    rejected.write.mode("overwrite").parquet(output_path_for(spark, "signup-quarantine", base_dir))
    return checked.select("request_id", "problems", "accepted")
