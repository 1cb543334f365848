"""Row cleaning: exact duplicates and missing markers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.tables import nan_as_null


@dataclass
class Deduplicated:
    """Distinct rows plus the number of copies that were dropped."""

    rows: DataFrame
    _grouped: DataFrame

    def removed(self) -> int:
        """Input rows minus output rows, from the same grouped pass."""
        r = self._grouped.agg(
            (F.sum("_copies") - F.count(F.lit(1))).alias("removed")
        ).first()
        return int(r["removed"] or 0)


def deduplicate(df: DataFrame) -> Deduplicated:
    """Drop rows equal to another in every column (NULL = NULL, NaN = NaN).

    One hash aggregate on all columns; Spark combines copies map-side before the
    shuffle, so a batch loaded twice costs one partial aggregate, not a second
    shuffle of its rows.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    grouped = grouped.persist(StorageLevel.MEMORY_AND_DISK)
    return Deduplicated(rows=grouped.select(*cols), _grouped=grouped)


def clean_shoppers(shoppers: DataFrame) -> DataFrame:
    """The cleaned shoppers: distinct rows, NaN read as missing."""
    return nan_as_null(shoppers.dropDuplicates())
