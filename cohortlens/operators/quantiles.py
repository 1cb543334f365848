"""Exact, distributed percentiles.

Spark's ``percentile`` keeps every distinct value of a group in one buffer, which
does not survive a group holding a third of a 100 TB table. Here the exact
percentile is found in two scans instead:

1. ``percentile_approx`` (a mergeable sketch, partial-aggregated) brackets each
   wanted rank between two values ``lo`` and ``hi`` that lie a few sketch errors
   to either side of it.
2. Only rows inside the bracket are grouped by value; a running count over those
   few distinct values, offset by the count below ``lo``, finds the values at the
   two ranks around ``(n - 1) q``, which are interpolated linearly.

The bracket holds about ``8 n / accuracy`` rows of a group. If a sketch ever
misses its bound for a group, that group falls back to Spark's exact
``percentile``, so results are always exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 2000
MAX_ACCURACY = 1_000_000
BRACKET_ROWS = 100_000


def accuracy_for(n_rows: int) -> int:
    """Sketch accuracy keeping a bracket near ``BRACKET_ROWS`` rows (8 n / accuracy)."""
    return int(min(MAX_ACCURACY, max(DEFAULT_ACCURACY, 8 * n_rows // BRACKET_ROWS)))


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int | None = None,
) -> DataFrame:
    """Linear-interpolated percentiles of ``value_col`` (NULL skipped).

    Returns one row per group and probability: ``*group_cols, prob, value``.
    Groups without values give no rows. Without an ``accuracy`` the sketch is
    sized from the row count, so a bracket holds at most about 10^5 rows of even
    the largest group.
    """
    if accuracy is None:
        accuracy = accuracy_for(df.count())
    group_cols = list(group_cols)
    added = not group_cols
    if added:
        df = df.withColumn("_all", F.lit(0))
        group_cols = ["_all"]
    probs = [float(p) for p in probs]
    delta = 4.0 / accuracy
    lows = [max(0.0, p - delta) for p in probs]
    highs = [min(1.0, p + delta) for p in probs]

    base = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull()
    )
    sketch = base.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", F.array(*[F.lit(p) for p in lows + highs]), accuracy).alias("_a"),
    )
    m = len(probs)
    brackets = sketch.select(
        *group_cols,
        "_n",
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in probs]).alias("prob"),
                F.slice("_a", 1, m).alias("lo"),
                F.slice("_a", m + 1, m).alias("hi"),
            )
        ).alias("_b"),
    ).select(
        *group_cols,
        "_n",
        F.col("_b.prob").alias("prob"),
        F.col("_b.lo").alias("_lo"),
        F.col("_b.hi").alias("_hi"),
    )
    brackets = brackets.withColumn("_pos", (F.col("_n") - 1) * F.col("prob")).withColumn(
        "_r0", F.floor("_pos")
    ).withColumn("_r1", F.ceil("_pos"))

    keys = group_cols + ["prob"]
    # A group may hold any share of the rows, so these stay where they are and the few brackets go to them.
    joined = base.join(F.broadcast(brackets), on=group_cols, how="inner").where(F.col("_v") <= F.col("_hi"))
    # Values below the bracket collapse into one NULL-valued row per group that
    # carries their count.
    counted = joined.groupBy(
        *keys,
        "_pos",
        "_r0",
        "_r1",
        F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_bv"),
    ).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(F.col("_bv").asc_nulls_first())
    ranked = counted.withColumn(
        "_before", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_before", F.coalesce("_before", F.lit(0)))
    hit0 = (F.col("_before") <= F.col("_r0")) & (F.col("_r0") < F.col("_before") + F.col("_c"))
    hit1 = (F.col("_before") <= F.col("_r1")) & (F.col("_r1") < F.col("_before") + F.col("_c"))
    inside = F.col("_bv").isNotNull()
    # One row per group and probability; kept so the result and the miss check
    # below read it once.
    picked = ranked.groupBy(*keys, "_pos", "_r0").agg(
        F.max(F.when(inside & hit0, F.col("_bv"))).alias("_v0"),
        F.max(F.when(inside & hit1, F.col("_bv"))).alias("_v1"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    frac = F.col("_pos") - F.col("_r0")
    good = picked.where(F.col("_v0").isNotNull() & F.col("_v1").isNotNull()).select(
        *keys, (F.col("_v0") + (F.col("_v1") - F.col("_v0")) * frac).alias("value")
    )
    # Groups whose bracket missed: exact percentile over the whole group.
    missed = picked.where(F.col("_v0").isNull() | F.col("_v1").isNull()).select(*keys)
    fb_rows = base.join(F.broadcast(missed.select(*group_cols).distinct()), on=group_cols, how="left_semi")
    fallback = (
        fb_rows.groupBy(*group_cols)
        .agg(F.percentile("_v", F.array(*[F.lit(p) for p in probs])).alias("_p"))
        .select(
            *group_cols,
            F.explode(
                F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("prob"), F.col("_p").alias("v"))
            ).alias("_z"),
        )
        .select(*group_cols, F.col("_z.prob").alias("prob"), F.col("_z.v").alias("value"))
        .join(F.broadcast(missed), on=keys, how="left_semi")
    )
    out = good.unionByName(fallback)
    return out.drop("_all") if added else out


def percentiles_long(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Exact percentiles of several columns at once: ``*group_cols, feature, prob, value``.

    The columns are unpivoted so one sketch pass and one bracket pass serve all.
    """
    long = df.select(
        *group_cols,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_kv"),
    ).select(*group_cols, "_kv.feature", F.col("_kv.value").alias("value"))
    if accuracy is None:
        accuracy = accuracy_for(df.count())
    return exact_percentiles(long, "value", probs, list(group_cols) + ["feature"], accuracy)


def collect_percentiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float]
) -> dict[str, dict[float, float | None]]:
    """Driver-side map feature -> prob -> value (model-sized: columns x probs)."""
    out: dict[str, dict[float, float | None]] = {c: {p: None for p in probs} for c in columns}
    for r in percentiles_long(df, columns, probs).collect():
        out[r["feature"]][float(r["prob"])] = r["value"]
    return out
