"""Ingesting raw customer CSV drops into the customer table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import output_path_for
from cohortlens.sources.intake import file_verdicts, parse_accepted
from cohortlens.sources.tables import read_table


def ingest_customer_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every dropped file; load accepted files, quarantine rejected ones.

    Outputs are written with overwrite semantics, so a rerun after a stop leaves
    exactly one verdict per file and one row per accepted data line.
    """
    lines = read_table(spark, base_dir, "intake_lines")
    verdicts = file_verdicts(lines).persist(StorageLevel.MEMORY_AND_DISK)
    out_dir = out_dir or output_path_for(spark, "customer-intake", base_dir)
    verdicts.write.mode("overwrite").parquet(f"{out_dir}/file_verdicts")
    parse_accepted(lines, verdicts).write.mode("overwrite").parquet(f"{out_dir}/customers")
    verdicts.where(F.col("status") == "rejected").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/file_verdicts")


def parse_customer_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed customer rows of the accepted files."""
    return parse_accepted(read_table(spark, base_dir, "intake_lines"))
