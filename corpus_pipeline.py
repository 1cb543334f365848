"""Prepares training text: good documents, one of each group of near copies, no benchmark items, no
personal data, mixed over the sources.

Each stage takes and returns documents; the last returns which documents to read, how often and in
which order. A stage's result is written before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.decontamination import without_benchmark_items
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.ngram_join import one_of_each
from cohortlens.llm.personal_data import mask_personal_data
from cohortlens.llm.quality import draw_good_documents
from cohortlens.session import require_checkpoint_dir
from cohortlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return draw_good_documents(docs, read_table(spark, sf_dir, "labels")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, one document stays."""
    return one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with benchmark items go."""
    return without_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data is replaced by its kind."""
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources are mixed to target weights."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram join", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_people),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; results go to new folders beside the checkpoints."""
    root = f"{require_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
