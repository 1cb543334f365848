"""Descriptive statistics of the customer base and of its segments.

Every statistic is a partial-aggregated group-by (map-side combine, then one
shuffle of per-group buffers), so a segment or mall holding a third of the rows
costs no more than any other. Medians use the two-pass exact percentile of
:mod:`cohortlens.operators.quantiles`. Rounding is half to even (``bround``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.stats import f_sf_col
from cohortlens.operators.quantiles import accuracy_for, percentiles_long

PROFILE_FEATURES = ["age", "annual_income_k", "spending_score"]


def _missing(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def column_profile(df: DataFrame, approx: bool = False, rsd: float = 0.015) -> DataFrame:
    """Per column: position, Spark SQL type, non-missing, missing, distinct non-missing.

    Missing is NULL or NaN. With ``approx`` the distinct count is HyperLogLog++
    (``approx_distinct``, relative standard deviation ``rsd``), one pass with no
    per-value state.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        kept = F.when(~_missing(f), F.col(f.name))
        aggs.append(F.count(kept).alias(f"_nm{i}"))
        if approx:
            aggs.append(F.approx_count_distinct(kept, rsd).alias(f"_d{i}"))
        else:
            aggs.append(F.count_distinct(kept).alias(f"_d{i}"))
    row = df.agg(*aggs)
    dname = "approx_distinct" if approx else "distinct"
    recs = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col(f"_nm{i}").cast("long").alias("non_missing"),
                (F.col("_rows") - F.col(f"_nm{i}")).cast("long").alias("missing"),
                (F.col(f"_d{i}").cast("double") if approx else F.col(f"_d{i}").cast("long")).alias(dname),
            )
            for i, f in enumerate(fields)
        ]
    )
    return row.select(F.inline(recs))


def category_counts(df: DataFrame, column: str = "genre") -> DataFrame:
    """Rows per distinct non-null value; values compare exactly."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("customers"))


def _long(df: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    return df.select(
        *keep,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
        ).alias("_kv"),
    ).select(*keep, "_kv.feature", F.col("_kv.value").alias("value"))


def histogram(df: DataFrame, features: list[str] | None = None, bins: int = 20, group_col: str | None = None) -> DataFrame:
    """Equal-width bins over [min, max] per feature; the maximum falls in the last bin.

    All bins are reported, empty ones with count 0; when min = max every value is
    in bin 1 and the width is 0. With ``group_col`` the same edges are counted per
    group; a group gets every bin of each feature it has values for.
    """
    features = PROFILE_FEATURES if features is None else features
    keep = [group_col] if group_col else []
    long = _long(df, features, keep).where(F.col("value").isNotNull())
    rng = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    b = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.floor((F.col("value") - F.col("lo")) / F.col("w")) + 1).cast("int"))
    )
    # The range table has one row per feature; the adaptive planner broadcasts it.
    counts = long.join(rng, "feature").groupBy(*keep, "feature", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    # Every bin of every (group, feature) that has values, from an equi-join on feature.
    pairs = long.select(*keep, "feature").distinct().join(rng.select("feature", "lo", "w"), "feature")
    grid = pairs.select(*keep, "feature", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*keep, "feature", "bin"], "left")
    return out.select(
        *keep,
        "feature",
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def correlation_matrix(df: DataFrame, features: list[str] | None = None, digits: int = 2) -> DataFrame:
    """Pearson r of every ordered pair over rows where both are present.

    Built from population covariance and deviations over the same rows, so a
    constant column gives NULL instead of an error.
    """
    features = PROFILE_FEATURES if features is None else features
    aggs = []
    pairs = []
    for i, x in enumerate(features):
        for j, y in enumerate(features):
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xm = F.when(both, F.col(x).cast("double"))
            ym = F.when(both, F.col(y).cast("double"))
            aggs += [
                F.covar_pop(xm, ym).alias(f"c{i}_{j}"),
                F.stddev_pop(xm).alias(f"sx{i}_{j}"),
                F.stddev_pop(ym).alias(f"sy{i}_{j}"),
                F.count(xm).alias(f"n{i}_{j}"),
            ]
            pairs.append((i, j, x, y))
    row = df.agg(*aggs)
    recs = []
    for i, j, x, y in pairs:
        den = F.col(f"sx{i}_{j}") * F.col(f"sy{i}_{j}")
        r = F.when((F.col(f"n{i}_{j}") >= 2) & (den > 0), F.bround(F.col(f"c{i}_{j}") / den, digits))
        recs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("r")))
    return row.select(F.inline(F.array(*recs)))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Unrounded Pearson r of two columns over rows where both are present."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xm, ym = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
    den = F.stddev_pop(xm) * F.stddev_pop(ym)
    return df.agg(F.when((F.count(xm) >= 2) & (den > 0), F.covar_pop(xm, ym) / den).alias("r"))


def top_category(df: DataFrame, group_col: str, column: str = "genre") -> DataFrame:
    """Commonest non-null value per group, the smallest in code-point order on a tie."""
    c = df.where(F.col(column).isNotNull()).groupBy(group_col, column).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group_col).orderBy(F.desc("_n"), F.asc(column))
    return c.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(group_col, F.col(column).alias("top_genre"))


def cluster_profiles(rows: DataFrame, labels: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Per segment (noise included) and feature: size, share, mean, median, min, max, sample sd, top genre."""
    features = PROFILE_FEATURES if features is None else features
    # The labelled rows feed five passes (size, moments, sketch, bracket, top
    # genre), so they are joined once and kept.
    lab = rows.join(labels, "shopper_id").persist(StorageLevel.MEMORY_AND_DISK)
    n_rows = lab.count()
    # One label per cleaned row, so the sizes add up to all rows; the window runs
    # over one row per segment.
    sizes = lab.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"))
    sizes = sizes.withColumn("_total", F.sum("customers").over(Window.partitionBy()))
    long = _long(lab, features, ["cluster"])
    stats = long.groupBy("cluster", "feature").agg(
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.stddev_samp("value").alias("sd"),
    )
    med = percentiles_long(lab, features, [0.5], accuracy=accuracy_for(n_rows), group_cols=["cluster"]).select(
        "cluster", "feature", F.col("value").alias("median")
    )
    top = top_category(lab, "cluster")
    out = (
        sizes.join(stats, "cluster")
        .join(med, ["cluster", "feature"], "left")
        .join(top, "cluster", "left")
    )
    def r2(c):
        return F.bround(F.col(c), 2).alias(c)

    return out.select(
        F.col("cluster").cast("int"),
        "feature",
        F.col("customers").cast("long"),
        F.bround(F.lit(100.0) * F.col("customers") / F.col("_total"), 1).alias("percentage"),
        r2("mean"), r2("median"), r2("min"), r2("max"), r2("sd"),
        "top_genre",
    )


def segment_vs_overall(rows: DataFrame, labels: DataFrame, features: list[str] | None = None, digits: int = 3) -> DataFrame:
    """``(segment mean - overall mean) / overall population sd`` per segment and feature."""
    features = PROFILE_FEATURES if features is None else features
    lab = rows.join(labels, "shopper_id")
    long = _long(lab, features, ["cluster"])
    overall = long.groupBy("feature").agg(F.avg("value").alias("overall_mean"), F.stddev_pop("value").alias("_sd"))
    seg = long.groupBy("cluster", "feature").agg(F.avg("value").alias("segment_mean"))
    j = seg.join(overall, "feature")
    sd = F.when(F.col("_sd") == 0, F.lit(1e-9)).otherwise(F.col("_sd"))
    delta = F.bround((F.col("segment_mean") - F.col("overall_mean")) / sd, digits)
    return j.select(
        F.col("cluster").cast("int"), "feature", "segment_mean", "overall_mean", delta.alias("delta")
    ).withColumn(
        "direction",
        F.when(F.col("delta") > 0, "above").when(F.col("delta") < 0, "below").when(F.col("delta") == 0, "level"),
    )


def segment_vs_overall_wide(comparison: DataFrame) -> DataFrame:
    """One row per segment, one delta column per feature."""
    return comparison.groupBy("cluster").pivot("feature").agg(F.first("delta"))


def segment_vs_overall_sentences(comparison: DataFrame) -> DataFrame:
    """A signed sentence per segment and feature, such as '+0.879 sd above average age'."""
    signed = F.format_string("%+.3f", F.col("delta"))
    text = F.when(F.col("direction") == "level", F.concat(F.lit("level with average "), F.col("feature"))).otherwise(
        F.concat(signed, F.lit(" sd "), F.col("direction"), F.lit(" average "), F.col("feature"))
    )
    return comparison.select("cluster", "feature", text.alias("sentence"))


def feature_separation(rows: DataFrame, labels: DataFrame, features: list[str] | None = None) -> DataFrame:
    """One-way ANOVA per feature across segments (noise a group, NULL skipped).

    ``F = (SSB / (k - 1)) / (SSW / (n - k))`` from per-group count, mean and
    population variance; ``(inf, 0)`` when SSW = 0 or n <= k. The p-value is the F
    distribution's upper tail, computed on the per-feature rows only.
    """
    features = PROFILE_FEATURES if features is None else features
    order = {f: i for i, f in enumerate(features)}
    lab = rows.join(labels, "shopper_id")
    long = _long(lab, features, ["cluster"]).where(F.col("value").isNotNull())
    g = long.groupBy("feature", "cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"), F.var_pop("value").alias("v")
    )
    tot = g.groupBy("feature").agg(
        F.sum("n").alias("n_all"), F.count(F.lit(1)).alias("k"), (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("gm")
    )
    j = g.join(tot, "feature")
    a = j.groupBy("feature", "n_all", "k").agg(
        F.sum(F.col("n") * (F.col("m") - F.col("gm")) ** 2).alias("ssb"),
        F.sum(F.col("n") * F.col("v")).alias("ssw"),
    ).where(F.col("k") >= 2)
    inf = F.lit(float("inf"))
    fstat = F.when((F.col("ssw") == 0) | (F.col("n_all") <= F.col("k")), inf).otherwise(
        (F.col("ssb") / (F.col("k") - 1)) / (F.col("ssw") / (F.col("n_all") - F.col("k")))
    )
    a = a.withColumn("_f", fstat)
    p = F.when(F.col("_f") == inf, F.lit(0.0)).otherwise(
        f_sf_col(F.col("_f"), F.col("k") - 1, F.col("n_all") - F.col("k"))
    )
    pos = F.create_map(*[x for f in features for x in (F.lit(f), F.lit(order[f]))])[F.col("feature")]
    out = a.select(
        "feature",
        F.when(F.col("_f") == inf, inf).otherwise(F.bround("_f", 4)).alias("f_stat"),
        F.bround(p, 4).alias("p_value"),
        pos.alias("_pos"),
    )
    # One row per feature, so the ranking window sees only a few rows.
    w = Window.orderBy(F.desc("f_stat"), F.asc("_pos"))
    return out.select("feature", "f_stat", "p_value", F.row_number().over(w).cast("int").alias("rank"))


def quartile_breakpoints(rows: DataFrame, features: list[str] | None = None, approx: bool = False) -> DataFrame:
    """25th and 75th percentiles per feature: ``feature, low, high``.

    Exact (linear interpolation) by default; with ``approx`` one sketch pass whose
    rank error is at most n / 10000.
    """
    features = ["annual_income_k", "spending_score"] if features is None else features
    if approx:
        long = _long(rows, features).where(F.col("value").isNotNull())
        a = long.groupBy("feature").agg(F.percentile_approx("value", F.array(F.lit(0.25), F.lit(0.75)), 10000).alias("q"))
        return a.select("feature", F.col("q")[0].alias("low"), F.col("q")[1].alias("high"))
    p = percentiles_long(rows, features, [0.25, 0.75])
    return p.groupBy("feature").agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("low"),
        F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("high"),
    )


def overview_kpis(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Customers, mean income and spending, segments, noise rows and the largest k offered.

    Two single-row aggregates; their figures are combined on the driver.
    """
    base = rows.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("annual_income_k").cast("double")).alias("mean_income"),
        F.avg(F.col("spending_score").cast("double")).alias("mean_spending"),
    ).first()
    lab = labels.agg(
        F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).alias("segments"),
        F.count_if(F.col("cluster") < 0).alias("noise_rows"),
    ).first()
    n = int(base["customers"])
    return rows.sparkSession.createDataFrame(
        [(n, base["mean_income"], base["mean_spending"], int(lab["segments"]), int(lab["noise_rows"]), max(2, min(10, n // 5)))],
        "customers long, mean_income double, mean_spending double, segments int, noise_rows long, max_k int",
    )


def segment_sizes(labels: DataFrame, personas: DataFrame | None = None) -> DataFrame:
    """Rows per label with its display name: the persona, else Noise or Segment n."""
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"))
    if personas is not None:
        sizes = sizes.join(personas.select("cluster", "persona"), "cluster", "left")
    else:
        sizes = sizes.withColumn("persona", F.lit(None).cast("string"))
    name = (
        F.when(F.col("cluster") < 0, F.lit("Noise"))
        .when(F.col("persona").isNotNull(), F.col("persona"))
        .otherwise(F.concat(F.lit("Segment "), F.col("cluster").cast("string")))
    )
    return sizes.select(F.col("cluster").cast("int"), F.col("customers").cast("long"), name.alias("name"))
