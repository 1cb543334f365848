"""Runs of a job that publish all their outputs at once.

A run writes its tables and files into a folder of its own. Its last step adds one row to the list of
finished runs, as one new file, so readers find either all outputs of a run or none, and a stopped run
changes nothing for them. Earlier runs stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import path_exists

_SCHEMA = "run_id string, folder string, outputs array<string>, finished_at timestamp"


def add_row(rows: DataFrame, path: str) -> None:
    """Append a few rows as a single file, which readers see whole or not at all."""
    rows.coalesce(1).write.mode("append").parquet(path)


class Run:
    """One run of a job below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.run_id = spark, root, uuid.uuid4().hex
        self.folder = f"{root}/run-{self.run_id}"
        self.outputs: list[str] = []

    def path(self, name: str) -> str:
        """Where this run writes the output ``name``."""
        self.outputs.append(name)
        return f"{self.folder}/{name}"

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table and return it as read back."""
        path = self.path(name)
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def publish(self) -> None:
        """Let readers find this run's outputs."""
        row = self.spark.createDataFrame([(self.run_id, self.folder, self.outputs)], "run_id string, folder string, outputs array<string>")
        add_row(row.withColumn("finished_at", F.current_timestamp()), f"{self.root}/finished")


def latest_folder(spark: SparkSession, root: str) -> str | None:
    """The folder of the run that was published last, if there is one."""
    if not path_exists(spark, f"{root}/finished"):
        return None
    last = spark.read.schema(_SCHEMA).parquet(f"{root}/finished").orderBy(F.desc("finished_at"), "run_id").first()
    return last["folder"] if last else None
