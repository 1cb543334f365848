"""Reading customer CSV files with a header.

Spark keeps ``NA`` as text where analysts expect a missing value, and one bad
cell turns an inferred numeric column into a string. So all columns are read as
text, the missing-value tokens become NULL, and numeric columns are cast with a
check: a cell that is present but not a number is a parse failure, reported with
its column, instead of a silent NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.session import path_exists

MISSING_TOKENS = ["", "NA", "N/A", "NaN", "null"]


class CsvPathError(FileNotFoundError):
    """The CSV path does not exist."""


class CsvParseError(ValueError):
    """A cell could not be read as its column's type."""


def read_customer_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                      numeric: list[str] | None = None) -> DataFrame:
    """Read a headed CSV folder or file; numeric columns typed, missing tokens as NULL.

    ``schema`` fixes the column types; otherwise ``numeric`` names the columns to
    read as double (by default every column whose non-missing cells all parse).
    """
    if not path_exists(spark, path):
        raise CsvPathError(f"no such CSV path: {path}")
    raw = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
    cleaned = raw.select(
        *[F.when(~F.trim(F.col(c)).isin(*MISSING_TOKENS), F.col(c)).alias(c) for c in raw.columns]
    )
    if schema is not None:
        targets = {f.name: f.dataType for f in schema.fields if not isinstance(f.dataType, T.StringType)}
    else:
        if numeric is None:
            checks = cleaned.agg(
                *[F.count_if(F.col(c).isNotNull() & F.trim(F.col(c)).try_cast("double").isNull()).alias(c) for c in cleaned.columns],
                *[F.count(F.col(c)).alias(f"_n_{c}") for c in cleaned.columns],
            ).first()
            numeric = [c for c in cleaned.columns if checks[c] == 0 and checks[f"_n_{c}"] > 0]
        targets = {c: T.DoubleType() for c in numeric}
    bad = cleaned.agg(
        *[F.count_if(F.col(c).isNotNull() & F.trim(F.col(c)).try_cast(t).isNull()).alias(c) for c, t in targets.items()]
    ).first() if targets else None
    if bad is not None:
        failed = {c: bad[c] for c in targets if bad[c]}
        if failed:
            raise CsvParseError("cells that are not numbers: " + ", ".join(f"{c} ({n})" for c, n in sorted(failed.items())))
    return cleaned.select(
        *[(F.trim(F.col(c)).cast(targets[c]).alias(c) if c in targets else F.col(c)) for c in cleaned.columns]
    )
