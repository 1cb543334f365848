"""Connected components of a graph of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import require_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; the root is the component's smallest node.

    Alternates two star steps until nothing changes: larger neighbours, then smaller ones, are tied
    to the smallest node known nearby. The number of links never grows, the steps needed grow with
    the logarithm of the component's size, and a node with very many links is only ever aggregated
    and joined, never gathered. Each round is written to the shared checkpoint folder.
    """
    require_checkpoint_dir(links.sparkSession)
    ends = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = links.where("a <> b").select(*ends).distinct().checkpoint()
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.join(near, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        near = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(near, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        now = small.unionByName(near.withColumnRenamed("low", "b")).distinct().checkpoint()
    roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
