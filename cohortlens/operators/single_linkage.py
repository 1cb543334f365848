"""Exact single linkage on Spark: a minimum spanning tree without its longest edges, without all pairs.

Points closer than some eps are joined first, as in DBSCAN with one sample. If that leaves at least k
groups, the k - 1 longest edges of the tree all lie between groups, so only those edges are needed. They are
found in rounds: every group looks for its nearest outside point, and groups that found each other merge.
Most cells are ruled out by their boxes; only points of facing cells are compared. Equal lengths are ordered by
the ids of the points, so ties need no other method.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.components import connected, numbered
from cohortlens.operators.dbscan import cell_boxes, cell_groups, cell_of, cell_side, close_cells, distance_blocks, facing_points, widest
from cohortlens.operators.hierarchy import HierarchyError
from cohortlens.session import require_checkpoint_dir

#: By how much eps falls while it leaves too few groups.
STEP = 4.0
_EDGE = ["length", "low_id", "high_id"]


def _shortest(core: DataFrame, boxes: DataFrame, reach: float, side: float, dims: int, grid: list[int]) -> DataFrame:
    """``group, edge``: each group's shortest edge to another one, where one is within ``reach``."""
    pairs = close_cells(boxes, reach, side, dims, "euclidean", grid, ["category"], ["root"]).where("root_a <> root_b").checkpoint()
    both = [pairs.select(F.col(f"root_{end}").alias("root"), "apart") for end in "ab"]
    # no group's nearest outside point is farther than the middle points of two cells
    bound = both[0].unionByName(both[1]).groupBy("root").agg(F.min("apart").alias("bound"))
    for end in "ab":
        pairs = pairs.join(bound.select(F.col("root").alias(f"root_{end}"), F.col("bound").alias(f"bound_{end}")), f"root_{end}")
    pairs = pairs.withColumn("reach", F.least(F.lit(reach), F.greatest("bound_a", "bound_b"))).where("gap <= reach * (1 + 1e-9)")

    def nearest(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["is_a"]], rows[~rows["is_a"]]
        best = None
        if len(left) and len(right):
            ids, others = left["id"].to_numpy(), right["id"].to_numpy()
            for at, apart in distance_blocks(left, right, "euclidean"):
                i, j = np.nonzero(apart == apart.min())
                low, high = np.minimum(ids[at + i], others[j]), np.maximum(ids[at + i], others[j])
                first = np.lexsort((high, low))[0]
                found = (float(apart.min()), int(low[first]), int(high[first]))
                best = found if best is None else min(best, found)
        rows = [] if best is None else [(rows["root_a"].iloc[0], rows["root_b"].iloc[0], *best)]
        return pd.DataFrame(rows, columns=["a", "b", *_EDGE])

    edges = facing_points(core, pairs, dims, "euclidean", F.col("reach")).groupBy("a", "b", "i", "j")
    edges = edges.applyInPandas(nearest, "a long, b long, length double, low_id long, high_id long").where(F.col("length") <= reach)
    edge = F.struct(*_EDGE, "a", "b").alias("edge")
    return edges.select(F.explode(F.array("a", "b")).alias("group"), edge).groupBy("group").agg(F.min("edge").alias("edge"))


def single_linkage(points: DataFrame, k: int = 5) -> DataFrame:
    """``shopper_id, cluster`` for ``points (shopper_id, features)``; identical points share a cluster."""
    require_checkpoint_dir(points.sparkSession)
    vectors = points.groupBy("features").agg(F.min("shopper_id").alias("id"))
    vectors = vectors.select("id", F.struct(F.col("features").alias("x"), F.lit("").alias("category")).alias("point")).checkpoint()
    n = vectors.count()
    if not (isinstance(k, int) and 2 <= k <= n):
        raise HierarchyError(f"k must satisfy 2 <= k <= {n}, the number of different points, got {k}")
    dims = vectors.select(F.size("point.x")).first()[0]
    grid, eps = widest(vectors, dims)
    while True:
        eps /= STEP
        side = cell_side(eps, dims, "euclidean")
        core = vectors.withColumn("cell", cell_of(side, dims))
        boxes = cell_boxes(core, side, dims).checkpoint()
        groups = cell_groups(core, boxes, eps, side, dims, "euclidean", grid, ["category"]).checkpoint()
        left = groups.select("root").distinct().count()
        if left >= k:
            break
    core = core.join(boxes.select("cell", "node"), "cell").checkpoint()
    boxes, tree, reach = boxes.join(groups, "cell").checkpoint(), None, eps * STEP
    while left > 1:
        edges = _shortest(core, boxes, reach, side, dims, grid).select("edge.*").distinct().checkpoint()
        tree = edges if tree is None else tree.unionByName(edges)
        merged = connected(edges.select("a", "b")).select(F.col("node").alias("root"), F.col("root").alias("top"))
        boxes = boxes.join(merged, "root", "left").withColumn("root", F.coalesce("top", "root")).drop("top").checkpoint()
        left, reach = boxes.select("root").distinct().count(), reach * STEP
    cut = tree.orderBy(*[F.desc(c) for c in _EDGE]).limit(k - 1)
    kept = tree.join(cut, _EDGE, "left_anti")
    # the ends of an edge are points; their cells lead to the groups before the rounds
    ends = core.join(groups, "cell").select("id", "root")
    for end in ("low_id", "high_id"):
        kept = kept.join(ends.select(F.col("id").alias(end), F.col("root").alias(f"root_{end}")), end)
    joined = connected(kept.select(F.col("root_low_id").alias("a"), F.col("root_high_id").alias("b")))
    final = groups.join(joined, groups.root == joined.node, "left").select("cell", F.coalesce(joined.root, groups.root).alias("root"))
    final = final.join(numbered(final.select("root").distinct(), "root", "cluster"), "root")
    labels = core.join(final, "cell").select(F.col("point.x").alias("features"), "cluster")
    return points.select("shopper_id", "features").join(labels, "features").select("shopper_id", "cluster")
