"""Reading the customer tables.

Every table lives as ``<base_dir>/<name>.parquet``. Floating columns may carry NaN,
which the analysis treats as missing; :func:`nan_as_null` turns it into NULL so
Spark's aggregates skip it instead of returning NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHOPPER_COLUMNS = [
    "shopper_id",
    "genre",
    "age",
    "annual_income_k",
    "spending_score",
    "mall_code",
    "registered_at",
]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def nan_as_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating columns (all of them by default)."""
    floating = {
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    targets = floating if columns is None else floating & set(columns)
    if not targets:
        return df
    return df.select(
        *[
            (F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in targets else F.col(c))
            for c in df.columns
        ]
    )
