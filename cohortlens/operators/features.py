"""Feature preparation: selection, imputation, scaling and one-hot encoding.

Fitting collects only model-sized statistics (a median, mean and deviation per
column, a mode and a vocabulary per category) to the driver; applying them is a
single narrow projection that stays inside whole-stage codegen.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.quantiles import collect_percentiles

NUMERIC_FEATURES = ["age", "annual_income_k", "spending_score"]
CLUSTER_FEATURES = ["annual_income_k", "spending_score"]
CATEGORY_COLUMN = "genre"
ID_COLUMN = "shopper_id"


class NotFittedError(RuntimeError):
    """Raised when a preprocessor is applied before it was fitted."""


class MissingColumnsError(ValueError):
    """Raised when requested columns are absent from a table."""


def select_features(df: DataFrame, features: list[str] | None = None, id_col: str = ID_COLUMN) -> DataFrame:
    """Ordered projection onto ``features`` (default age, income, spending).

    Fails, naming every absent column, before any row is read.
    """
    features = list(NUMERIC_FEATURES if features is None else features)
    absent = [c for c in features if c not in df.columns]
    if absent:
        raise MissingColumnsError("absent feature columns: " + ", ".join(absent))
    return df.select(id_col, *features)


def fit_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median (mean of the two middle values for an even count) per column."""
    got = collect_percentiles(df, columns, [0.5])
    return {c: got[c][0.5] for c in columns}


def impute_median(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill NULLs of each column with its median; the columns become double."""
    return df.select(
        *[
            (F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double")).alias(c) if c in medians else F.col(c))
            for c in df.columns
        ]
    )


def fit_mode(df: DataFrame, column: str = CATEGORY_COLUMN) -> str | None:
    """Commonest non-null value; the smallest in code-point order on a tie.

    Counting is a partial-aggregated group-by; only the top row reaches the driver.
    """
    top = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), F.asc(column))
        .limit(1)
        .collect()
    )
    return top[0][column] if top else None


def impute_mode(df: DataFrame, mode_value: str | None, column: str = CATEGORY_COLUMN) -> DataFrame:
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(mode_value)))


@dataclass
class ScalerStats:
    """Statistics of a fitted z-scaler, in ``columns`` order."""

    columns: list[str]
    medians: list[float | None]
    means: list[float]
    sds: list[float]

    def z_columns(self, suffix: str = "_z") -> list[str]:
        return [c + suffix for c in self.columns]


def fit_scaler(df: DataFrame, columns: list[str], medians: dict[str, float | None] | None = None) -> ScalerStats:
    """Median-impute, then take mean and population sd (0 replaced by 1)."""
    medians = fit_medians(df, columns) if medians is None else medians
    imputed = impute_median(df.select(*columns), medians)
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    r = imputed.agg(*aggs).first()
    means = [float(r[f"m_{c}"]) if r[f"m_{c}"] is not None else 0.0 for c in columns]
    sds = []
    for c in columns:
        s = r[f"s_{c}"]
        sds.append(1.0 if s is None or s == 0.0 else float(s))
    return ScalerStats(list(columns), [medians[c] for c in columns], means, sds)


def scale_expr(col, mean: float, sd: float):
    return (col - F.lit(mean)) / F.lit(sd)


def standardize(df: DataFrame, stats: ScalerStats, keep: list[str] | None = None, suffix: str = "_z") -> DataFrame:
    """``(x - mean) / sd`` after median imputation, one ``<col>_z`` column each."""
    keep = [ID_COLUMN] if keep is None else keep
    exprs = []
    for c, med, m, s in zip(stats.columns, stats.medians, stats.means, stats.sds):
        x = F.coalesce(F.col(c).cast("double"), F.lit(med).cast("double"))
        exprs.append(scale_expr(x, m, s).alias(c + suffix))
    return df.select(*keep, *exprs)


def unscale_expr(z, mean: float, sd: float):
    return z * F.lit(sd) + F.lit(mean)


def inverse_scale(df: DataFrame, stats: ScalerStats, z_cols: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Map standardized columns back to original units: ``z * sd + mean``."""
    z_cols = stats.z_columns() if z_cols is None else z_cols
    keep = [] if keep is None else keep
    return df.select(
        *keep,
        *[unscale_expr(F.col(z), m, s).alias(c) for z, c, m, s in zip(z_cols, stats.columns, stats.means, stats.sds)],
    )


def fit_vocabulary(df: DataFrame, column: str = CATEGORY_COLUMN) -> list[str]:
    """Sorted distinct non-null values (code-point order)."""
    return [r[column] for r in df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column).collect()]


def text_array(values: list[str]) -> Column:
    """Texts as one literal array, however many there are."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def one_hot_expr(col: Column, vocabulary: list[str]) -> Column:
    """0/1 slot per vocabulary word; an unseen value gives all zeros.

    The value's place is looked up once and the slots follow from it, so the plan doesn't grow with the vocabulary.
    """
    if not vocabulary:
        return F.array().cast("array<double>")
    place = F.coalesce(F.array_position(text_array(vocabulary), col), F.lit(0)).cast("int")
    zeros = F.array_repeat(F.lit(0.0), len(vocabulary) - 1)
    return F.when(place == 0, F.array_repeat(F.lit(0.0), len(vocabulary))).otherwise(F.array_insert(zeros, F.greatest(place, F.lit(1)), F.lit(1.0)))


@dataclass
class FittedPreprocessor:
    numeric: list[str]
    categorical: list[str]
    scaler: ScalerStats | None
    modes: dict[str, str | None] = field(default_factory=dict)
    vocabularies: dict[str, list[str]] = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}_{v}" for v in self.vocabularies[c]]
        return names

    @property
    def n_features(self) -> int:
        return len(self.feature_names)

    def features_expr(self):
        parts = []
        if self.scaler is not None:
            for c, med, m, s in zip(self.scaler.columns, self.scaler.medians, self.scaler.means, self.scaler.sds):
                x = F.coalesce(F.col(c).cast("double"), F.lit(med).cast("double"))
                parts.append(F.array(scale_expr(x, m, s)))
        for c in self.categorical:
            filled = F.coalesce(F.col(c), F.lit(self.modes[c]))
            parts.append(one_hot_expr(filled, self.vocabularies[c]))
        if not parts:
            return F.array().cast("array<double>")
        return F.concat(*parts) if len(parts) > 1 else parts[0]

    def inverse_transform_centres(self, centres: list[list[float]]) -> list[list[float]]:
        """Centres from standardized back to original units (``z * sd + mean``).

        Only a purely numeric preprocessor can be inverted: categories have no
        inverse and a preprocessor without numerics has nothing to invert.
        """
        if self.categorical:
            raise ValueError("cannot invert a preprocessor with categorical features")
        if self.scaler is None or not self.numeric:
            raise ValueError("the preprocessor has no numeric features to invert")
        return [[z * s + m for z, m, s in zip(c, self.scaler.means, self.scaler.sds)] for c in centres]

    def transform(self, df: DataFrame, id_col: str = ID_COLUMN) -> DataFrame:
        return df.select(
            id_col,
            self.features_expr().alias("features"),
            text_array(self.feature_names).alias("feature_names"),
        )


class CustomerPreprocessor:
    """Median + z-score for numerics, mode + one-hot for categories.

    ``fit`` runs two small aggregates (medians, then moments of the imputed
    columns) plus one per category; ``transform`` is one projection. Numerics come
    first in the feature vector.
    """

    def __init__(self, numeric: list[str] | None = None, categorical: list[str] | None = None):
        self.numeric = list(NUMERIC_FEATURES if numeric is None else numeric)
        self.categorical = list([CATEGORY_COLUMN] if categorical is None else categorical)
        self.fitted: FittedPreprocessor | None = None

    def fit(self, df: DataFrame) -> FittedPreprocessor:
        absent = [c for c in self.numeric + self.categorical if c not in df.columns]
        if absent:
            raise MissingColumnsError("absent columns: " + ", ".join(absent))
        scaler = fit_scaler(df, self.numeric) if self.numeric else None
        modes, vocabs = {}, {}
        for c in self.categorical:
            modes[c] = fit_mode(df, c)
            vocabs[c] = fit_vocabulary(impute_mode(df.select(c), modes[c], c), c)
        self.fitted = FittedPreprocessor(self.numeric, self.categorical, scaler, modes, vocabs)
        return self.fitted

    def transform(self, df: DataFrame, id_col: str = ID_COLUMN) -> DataFrame:
        if self.fitted is None:
            raise NotFittedError("the preprocessor must be fitted before it is applied")
        return self.fitted.transform(df, id_col)

    def inverse_transform_centres(self, centres: list[list[float]]) -> list[list[float]]:
        if self.fitted is None:
            raise NotFittedError("the preprocessor must be fitted before centres can be mapped back")
        return self.fitted.inverse_transform_centres(centres)

    def fit_transform(self, df: DataFrame, id_col: str = ID_COLUMN) -> DataFrame:
        self.fit(df)
        return self.transform(df, id_col)
