"""The customer base every job starts from.

Reading, cleaning and the feature statistics are shared by most jobs, so they are
computed once per session and version of the table: the distinct rows and the
standardized features are persisted (memory, then disk), and the cleaned table is a
view of the distinct rows; the statistics are a few numbers on the driver. When the table changes, the next job reads it anew and
the old tables are released.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.features import CLUSTER_FEATURES, ScalerStats, fit_scaler
from cohortlens.session import table_version
from cohortlens.sources.tables import nan_as_null, read_table

# Anchor points of the five persona segments, as (annual_income_k, spending_score)
# in original units; ids 0 to 4. They seed the deterministic fixed-start K-Means.
ANCHOR_CENTRES = [(70.0, 40.0), (110.0, 60.0), (30.0, 60.0), (110.0, 20.0), (30.0, 20.0)]

Z_COLUMNS = ["income_z", "spending_z"]


@dataclass
class CustomerBase:
    spark: SparkSession
    base_dir: str
    raw: DataFrame
    distinct: DataFrame  # distinct rows with all values as they were entered
    cleaned: DataFrame  # the same with NaN read as missing
    stats: ScalerStats
    features: DataFrame  # shopper_id, income_z, spending_z

    @property
    def n(self) -> int:
        if not hasattr(self, "_n"):
            self._n = self.cleaned.count()
        return self._n

    def release(self) -> None:
        """Free the persisted tables."""
        for table in (self.features, self.distinct):
            table.unpersist()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def vectors(self) -> DataFrame:
        """``shopper_id, features array<double>`` in (income_z, spending_z) order."""
        return self.features.select("shopper_id", F.array(*Z_COLUMNS).alias("features"))

    def imputed(self) -> DataFrame:
        """Cleaned shoppers with median-imputed income and spending (double)."""
        cols = []
        for c, med in zip(self.stats.columns, self.stats.medians):
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(med).cast("double")).alias(c))
        return self.cleaned.select("shopper_id", *cols)

    def anchor_starts(self, k: int = 5) -> list[list[float]]:
        """The first ``k`` anchor centres in standardized units."""
        out = []
        for pt in ANCHOR_CENTRES[:k]:
            out.append([(v - m) / s for v, m, s in zip(pt, self.stats.means, self.stats.sds)])
        return out


_CACHE: dict[tuple[str, str], tuple[tuple[int, int], CustomerBase]] = {}


def build_base(spark: SparkSession, shoppers: DataFrame, base_dir: str = "") -> CustomerBase:
    # copies share their id: dealt by it, a task compares the rows of one share and not of a whole file
    distinct = shoppers.repartition("shopper_id").dropDuplicates().persist(StorageLevel.MEMORY_AND_DISK)
    cleaned = nan_as_null(distinct)
    stats = fit_scaler(cleaned, CLUSTER_FEATURES)
    features = cleaned.select(
        "shopper_id",
        *[
            ((F.coalesce(F.col(c).cast("double"), F.lit(med).cast("double")) - F.lit(m)) / F.lit(s)).alias(z)
            for c, med, m, s, z in zip(stats.columns, stats.medians, stats.means, stats.sds, Z_COLUMNS)
        ],
    ).persist(StorageLevel.MEMORY_AND_DISK)
    return CustomerBase(spark, base_dir, shoppers, distinct, cleaned, stats, features)


def customer_base(spark: SparkSession, base_dir: str) -> CustomerBase:
    """Cleaned shoppers and their standardized features for a folder of tables."""
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"))
    version = table_version(spark, f"{base_dir.rstrip('/')}/shoppers.parquet")
    known, base = _CACHE.get(key, (None, None))
    if known != version:
        if base is not None:
            base.release()
        base = build_base(spark, read_table(spark, base_dir, "shoppers"), base_dir)
        _CACHE[key] = version, base
    return base
