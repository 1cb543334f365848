"""Putting labels on rows, and looking up the rows of one segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LabelMismatchError(RuntimeError):
    """Labels and rows do not pair up one to one."""


def segment_name(cluster) -> "F.Column":
    return F.when(cluster < 0, F.lit("Noise")).otherwise(F.concat(F.lit("Segment "), cluster.cast("string")))


def attach_labels(rows: DataFrame, labels: DataFrame, key: str = "shopper_id", check: bool = True) -> DataFrame:
    """Rows with their ``cluster`` and display ``segment``; fails on unmatched keys.

    The check is two anti-joins counted in one job: a label without a row, or a
    row without a label.
    """
    if check:
        lone_labels = labels.select(key).join(rows.select(key), key, "left_anti").select(F.lit("label").alias("side"))
        lone_rows = rows.select(key).join(labels.select(key), key, "left_anti").select(F.lit("row").alias("side"))
        bad = {r["side"]: r["n"] for r in lone_labels.unionByName(lone_rows).groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
        if bad:
            raise LabelMismatchError(
                f"labels and rows do not match: {bad.get('label', 0)} labels without a row, "
                f"{bad.get('row', 0)} rows without a label"
            )
    return rows.join(labels.select(key, "cluster"), key).withColumn("segment", segment_name(F.col("cluster")))


def segment_members(labelled: DataFrame, cluster: int = 0) -> DataFrame:
    """Rows of one segment (``-1`` selects noise); an absent segment gives no rows."""
    return labelled.where(F.col("cluster") == F.lit(cluster))


def _text(c: str, dtype: str):
    # Integers print as plain digits; doubles in Spark's round-trip form, which
    # keeps at least one decimal ('60.0').
    return F.lower(F.col(c).cast("string"))


def segment_search(members: DataFrame, q: str = "60", columns: list[str] | None = None) -> DataFrame:
    """Members where any listed column, written as text, contains ``q`` ignoring case."""
    columns = ["shopper_id", "genre", "age", "annual_income_k", "spending_score"] if columns is None else columns
    if q == "":
        return members
    needle = F.lit(q.lower())
    cond = None
    types = dict(members.dtypes)
    for c in columns:
        hit = F.coalesce(_text(c, types[c]).contains(needle), F.lit(False))
        cond = hit if cond is None else cond | hit
    return members.where(cond)
