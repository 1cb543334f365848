"""Segment centres, persona assignment and persona profiles.

Centres are one row per cluster; the persona catalogue a handful of rows. Both
are joined with the adaptive planner choosing broadcast for them at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.personas import band_expr, persona_expr, traits_expr
from cohortlens.functions.text import py_format, py_str
from cohortlens.operators.features import ScalerStats
from cohortlens.operators.profiles import quartile_breakpoints, top_category

GENERIC_GUIDANCE = "No specific guidance for this segment."


def centres_z(features: DataFrame, labels: DataFrame, k: int, z_cols: list[str]) -> DataFrame:
    """Mean standardized vector per cluster id 0..k-1; NaN and 0 members when empty."""
    spark = features.sparkSession
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    agg = (
        features.join(labels.where(F.col("cluster") >= 0), "shopper_id")
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("members"), *[F.avg(c).alias(c) for c in z_cols])
    )
    out = ids.join(agg, "cluster", "left")
    nan = F.lit(float("nan"))
    return out.select(
        "cluster",
        F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        *[F.coalesce(F.col(c), nan).alias(c) for c in z_cols],
    )


def inverse_centres(centres: DataFrame, stats: ScalerStats, z_cols: list[str], names: list[str] | None = None) -> DataFrame:
    """Centres back in original units (``z * sd + mean``), clusters with members only."""
    names = stats.columns if names is None else names
    return centres.where(F.col("members") > 0).select(
        "cluster",
        *[
            (F.col(z) * F.lit(s) + F.lit(m)).alias(nm)
            for z, nm, m, s in zip(z_cols, names, stats.means, stats.sds)
        ],
    )


def centres_from_members(imputed: DataFrame, labels: DataFrame, cols: list[str], names: list[str]) -> DataFrame:
    """Centres in original units as members' means of the imputed columns (noise excluded)."""
    return (
        imputed.join(labels.where(F.col("cluster") >= 0), "shopper_id")
        .groupBy("cluster")
        .agg(*[F.avg(c).alias(n) for c, n in zip(cols, names)])
    )


def _breakpoint_row(bp: DataFrame, income_feature: str, spending_feature: str) -> DataFrame:
    return bp.agg(
        F.max(F.when(F.col("feature") == income_feature, F.col("low"))).alias("il"),
        F.max(F.when(F.col("feature") == income_feature, F.col("high"))).alias("ih"),
        F.max(F.when(F.col("feature") == spending_feature, F.col("low"))).alias("sl"),
        F.max(F.when(F.col("feature") == spending_feature, F.col("high"))).alias("sh"),
    )


def breakpoint_values(breakpoints: DataFrame, income_feature: str = "annual_income_k",
                      spending_feature: str = "spending_score") -> tuple:
    """The four breakpoints (income low, high, spending low, high) on the driver."""
    r = _breakpoint_row(breakpoints, income_feature, spending_feature).first()
    return r["il"], r["ih"], r["sl"], r["sh"]


def classify(df: DataFrame, breakpoints: DataFrame, income: str, spending: str,
             income_feature: str = "annual_income_k", spending_feature: str = "spending_score",
             keep: list[str] | None = None) -> DataFrame:
    """Add ``income_band``, ``spending_band`` and ``persona`` to every row of ``df``.

    ``breakpoints`` is a ``feature, low, high`` table; its four numbers enter the
    plan as literals, so banding is a narrow projection.
    """
    keep = df.columns if keep is None else keep
    il, ih, sl, sh = (F.lit(v).cast("double") for v in breakpoint_values(breakpoints, income_feature, spending_feature))
    ib = band_expr(F.col(income), il, ih)
    sb = band_expr(F.col(spending), sl, sh)
    return df.select(*keep, ib.alias("income_band"), sb.alias("spending_band")).withColumn(
        "persona", persona_expr(F.col("income_band"), F.col("spending_band"))
    )


def assign_personas(centres: DataFrame, breakpoints: DataFrame | None = None) -> DataFrame:
    """Persona per centre (``cluster, income, spending``); breakpoints default to the centres' quartiles."""
    if breakpoints is None:
        breakpoints = quartile_breakpoints(centres, ["income", "spending"])
        out = classify(centres, breakpoints, "income", "spending", "income", "spending")
    else:
        out = classify(centres, breakpoints, "income", "spending")
    return out.select("cluster", "income", "spending", "persona")


def assign_personas_from_data(centres: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Persona per centre with the quartiles of all customers as breakpoints."""
    return assign_personas(centres, quartile_breakpoints(cleaned))


def classify_rows(cleaned: DataFrame, breakpoints: DataFrame) -> DataFrame:
    """Bands and persona for every customer row."""
    return classify(
        cleaned.select("shopper_id", F.col("annual_income_k").cast("double").alias("inc"), F.col("spending_score").cast("double").alias("spd")),
        breakpoints, "inc", "spd", keep=["shopper_id"],
    )


def persona_profiles(cleaned: DataFrame, labels: DataFrame, personas: DataFrame) -> DataFrame:
    """Per persona-bearing cluster: size, share, means, top genre, summary and traits."""
    lab = cleaned.join(labels, "shopper_id")
    total = cleaned.count()
    stats = lab.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("age").cast("double")).alias("mean_age"),
        F.avg(F.col("annual_income_k").cast("double")).alias("mean_income"),
        F.avg(F.col("spending_score").cast("double")).alias("mean_spending"),
    )
    top = top_category(lab, "cluster")
    p = (
        personas.select("cluster", "persona")
        .join(stats, "cluster", "left")
        .join(top, "cluster", "left")
    )
    customers = F.coalesce("customers", F.lit(0)).cast("long")
    p = p.select(
        F.col("cluster").cast("int"),
        "persona",
        customers.alias("customers"),
        F.bround(F.lit(100.0) * customers / F.lit(total), 1).alias("percentage"),
        "mean_age",
        "mean_income",
        "mean_spending",
        F.coalesce("top_genre", F.lit("Unknown")).alias("top_genre"),
    )
    summary = F.concat(
        F.col("customers").cast("string"), F.lit(" customers ("), py_str(F.col("percentage")),
        F.lit("% of total), avg age "), py_format(F.col("mean_age"), ".1f"),
        F.lit(", avg income $"), py_format(F.col("mean_income"), ".1f"),
        F.lit("k, avg spending score "), py_format(F.col("mean_spending"), ".1f"),
        F.lit(", predominantly "), F.col("top_genre"), F.lit("."),
    )
    return p.withColumn("summary", summary).withColumn(
        "traits", traits_expr(F.col("mean_income"), F.col("mean_spending"), F.col("mean_age"), F.col("top_genre"))
    )


def persona_recommendations(profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue texts per profile; generic guidance for a persona not in the catalogue."""
    cat = catalog.select("persona", "display_name", "interpretation", "opportunity", "marketing", "retention")
    j = profiles.select("cluster", "persona").join(cat, "persona", "left")
    g = F.lit(GENERIC_GUIDANCE)
    return j.select(
        "cluster",
        "persona",
        F.coalesce("display_name", "persona").alias("display_name"),
        *[F.coalesce(c, g).alias(c) for c in ("interpretation", "opportunity", "marketing", "retention")],
    )
