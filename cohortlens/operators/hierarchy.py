"""Hierarchical (agglomerative) clustering on Spark.

Identical vectors always merge first at cost 0, so every method starts from the
distinct vectors with their row counts (one Spark group-by). What follows depends
on the method:

* **Exact** (:func:`agglomerative`): the distinct
  vectors, after a counted size check, go to one Arrow task that runs the exact
  merge: nearest-neighbour chains with centroid costs for Ward (O(m) memory), a
  Lance-Williams matrix for complete and average linkage, Prim's minimum
  spanning tree for single linkage. Labels return to rows by a join on the
  vector. The size limits keep that task bounded. With Ward, more vectors are first
  merged in rounds over all tasks, with the same result (:func:`reduce_by_pairs`). For the
  other linkages, larger inputs must use the micro-cluster path or, for single linkage,
  :mod:`cohortlens.operators.single_linkage`.
* **Micro-clusters** (:func:`agglomerative_micro`): rows are summarised on an
  adaptive grid into at most about 2,000 weighted cells (count, sum, sum of
  squares, as in BIRCH), the cells are merged with the same exact routines, and
  the cell-to-cluster map (bounded by the cell limit) is broadcast back. Ward on
  cells is exact with respect to the cells; the result is an approximation of
  the row-level hierarchy unless every cell holds one distinct vector.

Final clusters are numbered 0..k-1 by their smallest ``shopper_id``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.kmeans import stack_vectors, validate_fit_input
from cohortlens.session import require_checkpoint_dir

LINKAGES = ["ward", "complete", "average", "single"]
#: Vectors that one task can merge with Ward, and to how many clusters all tasks reduce more than that.
MAX_EXACT_WARD, REDUCED_WARD = 100000, 20000
MAX_EXACT_MATRIX = 6000
MAX_EXACT_SINGLE = 120000
MICRO_CLUSTERS = 2000
BLOCK_SIZE = 8192


class HierarchyError(ValueError):
    """Bad linkage, k, or an input too large for the exact path."""


# ------------------------------------------------------------------ merge kernels


def ward_merges(X: np.ndarray, w: np.ndarray) -> list[tuple[float, int, int]]:
    """NN-chain Ward on weighted points: merges as (cost, a, b), cost = rise in SSE.

    Coordinates are kept as one array per dimension and every search reuses two
    scratch arrays; the arrays are compacted whenever half of their clusters have
    been merged away, so a search scans only live clusters.
    """
    n, d = X.shape
    ids = np.arange(n)
    cols = [X[:, j].astype(np.float64).copy() for j in range(d)]
    size = w.astype(np.float64).copy()
    dead = np.zeros(n, dtype=bool)
    pos = {i: i for i in range(n)}
    cost = np.empty(n)
    tmp = np.empty(n)
    merges: list[tuple[float, int, int]] = []
    chain: list[int] = []
    remaining = n
    live = n
    while remaining > 1:
        if remaining * 2 < live:
            keep = np.nonzero(~dead)[0]
            ids, size = ids[keep], size[keep]
            cols = [c[keep] for c in cols]
            dead = np.zeros(len(keep), dtype=bool)
            pos = {int(v): i for i, v in enumerate(ids)}
            cost, tmp = np.empty(len(keep)), np.empty(len(keep))
            live = remaining
        if not chain:
            chain.append(int(ids[np.argmin(dead)]))
        a = chain[-1]
        ia = pos[a]
        np.subtract(cols[0], cols[0][ia], out=cost)
        np.multiply(cost, cost, out=cost)
        for c in cols[1:]:
            np.subtract(c, c[ia], out=tmp)
            np.multiply(tmp, tmp, out=tmp)
            np.add(cost, tmp, out=cost)
        sa = size[ia]
        np.add(size, sa, out=tmp)
        np.divide(size, tmp, out=tmp)
        np.multiply(tmp, sa, out=tmp)
        np.multiply(cost, tmp, out=cost)
        cost[dead] = np.inf
        cost[ia] = np.inf
        ib = int(np.argmin(cost))
        if len(chain) >= 2 and cost[pos[chain[-2]]] <= cost[ib]:
            b = chain[-2]
            ib = pos[b]
            c_ab = float(cost[ib])
            chain.pop()
            chain.pop()
            r, o = (ia, ib) if a < b else (ib, ia)
            tot = size[ia] + size[ib]
            for c in cols:
                c[r] = (size[ia] * c[ia] + size[ib] * c[ib]) / tot
            size[r] = tot
            dead[o] = True
            merges.append((c_ab, a, b))
            remaining -= 1
        else:
            chain.append(int(ids[ib]))
    return merges


def matrix_merges(X: np.ndarray, w: np.ndarray, linkage: str) -> list[tuple[float, int, int]]:
    """NN-chain with a Lance-Williams distance matrix (complete or average)."""
    n = len(X)
    D = np.sqrt(np.maximum(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1), 0.0))
    np.fill_diagonal(D, np.inf)
    size = w.astype(np.float64).copy()
    active = np.ones(n, dtype=bool)
    merges = []
    chain: list[int] = []
    remaining = n
    nxt = 0
    while remaining > 1:
        if not chain:
            while not active[nxt]:
                nxt += 1
            chain.append(nxt)
        a = chain[-1]
        row = D[a]
        b = int(np.argmin(row))
        if len(chain) >= 2 and row[chain[-2]] <= row[b]:
            b = chain[-2]
            c = float(row[b])
            chain.pop()
            chain.pop()
            r, o = (a, b) if a < b else (b, a)
            if linkage == "complete":
                new = np.maximum(D[a], D[b])
            else:
                new = (size[a] * D[a] + size[b] * D[b]) / (size[a] + size[b])
            D[r, :] = new
            D[:, r] = new
            D[r, r] = np.inf
            D[o, :] = np.inf
            D[:, o] = np.inf
            size[r] = size[a] + size[b]
            active[o] = False
            merges.append((c, a, b))
            remaining -= 1
        else:
            chain.append(b)
    return merges


def mst_edges(X: np.ndarray) -> list[tuple[float, int, int]]:
    """Prim's minimum spanning tree over all pairs, O(n) memory."""
    n = len(X)
    if n <= 1:
        return []
    in_tree = np.zeros(n, dtype=bool)
    best = np.full(n, np.inf)
    parent = np.full(n, -1)
    in_tree[0] = True
    cur = 0
    edges = []
    for _ in range(n - 1):
        d = np.sqrt(((X - X[cur]) ** 2).sum(1))
        upd = (~in_tree) & (d < best)
        best[upd] = d[upd]
        parent[upd] = cur
        cand = np.where(in_tree, np.inf, best)
        nxt = int(np.argmin(cand))
        edges.append((float(best[nxt]), int(parent[nxt]), nxt))
        in_tree[nxt] = True
        cur = nxt
    return edges


def cut(n: int, merges: list[tuple[float, int, int]], k: int) -> np.ndarray:
    """Apply the n - k cheapest merges (stable on ties) with union-find; root per point."""
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    order = sorted(range(len(merges)), key=lambda i: merges[i][0])
    done = 0
    for i in order:
        if done >= n - k:
            break
        _, a, b = merges[i]
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
            done += 1
    return np.asarray([find(i) for i in range(n)])


def merge_labels(X: np.ndarray, w: np.ndarray, min_ids: np.ndarray, k: int, linkage: str) -> np.ndarray:
    """Cluster number 0..k-1 per point, numbered by smallest id."""
    n = len(X)
    if linkage == "ward":
        merges = ward_merges(X, w)
    elif linkage in ("complete", "average"):
        merges = matrix_merges(X, w, linkage)
    elif linkage == "single":
        merges = mst_edges(X)
    else:
        raise HierarchyError(f"unknown linkage {linkage!r}")
    roots = cut(n, merges, min(k, n))
    first: dict[int, int] = {}
    for r, mid in zip(roots, min_ids):
        first[r] = min(first.get(r, mid), mid)
    order = sorted(first, key=lambda r: first[r])
    num = {r: i for i, r in enumerate(order)}
    return np.asarray([num[r] for r in roots], dtype=np.int32)


# ------------------------------------------------------------------- Spark plans


def _check(linkage: str, k: int, n: int | None = None) -> None:
    if linkage not in LINKAGES:
        raise HierarchyError(f"linkage must be one of {LINKAGES}, got {linkage!r}")
    if not isinstance(k, int) or k < 2 or (n is not None and k >= n):
        raise HierarchyError(f"k must satisfy 2 <= k < {n}, got {k}")


def _merge_in_task(summary: DataFrame, k: int, linkage: str) -> DataFrame:
    """Run the exact merge over a bounded summary table in one Arrow task.

    ``summary`` has ``key, features array<double>, w double, min_id long``;
    returns ``key, cluster``.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        X = np.asarray([np.asarray(v, dtype=np.float64) for v in pdf["features"]])
        lab = merge_labels(X, pdf["w"].to_numpy(np.float64), pdf["min_id"].to_numpy(), k, linkage)
        return pd.DataFrame({"key": pdf["key"].values, "cluster": lab})

    key_type = dict(summary.dtypes)["key"]
    return summary.withColumn("_one", F.lit(0)).groupBy("_one").applyInPandas(
        lambda pdf: run(pdf.drop(columns=["_one"])), f"key {key_type}, cluster int"
    )


def _cheapest(A: pd.DataFrame, B: pd.DataFrame, chunk: int = 512) -> pd.DataFrame:
    """For each cluster of ``A`` the one of ``B`` that it merges with at the lowest Ward cost, the smaller id on a tie."""
    B = B.sort_values("rid")
    ids, other, w, v = A["lid"].to_numpy(), B["rid"].to_numpy(), A["lw"].to_numpy(), B["rw"].to_numpy()
    X, Y = stack_vectors(A["lf"]), stack_vectors(B["rf"])
    best, cost = np.empty(len(A), np.int64), np.empty(len(A))
    for lo in range(0, len(A), chunk):
        part = slice(lo, lo + chunk)
        rise = np.zeros((len(ids[part]), len(other)))
        for j in range(X.shape[1]):
            rise += (X[part, j][:, None] - Y[:, j][None, :]) ** 2
        rise *= w[part, None] * v[None, :] / (w[part, None] + v[None, :])
        rise[ids[part, None] == other[None, :]] = np.inf
        at = rise.argmin(1)
        best[part], cost[part] = other[at], rise[np.arange(len(at)), at]
    return pd.DataFrame({"id": ids, "other": best, "cost": cost})


def _mutual_pairs(clusters: DataFrame, m: int) -> DataFrame:
    """``id, other, cost`` of clusters that are each other's cheapest partner; ``id`` is the smaller one."""
    blocks = math.ceil(m / BLOCK_SIZE)
    dealt = clusters.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = dealt.select(F.col("block").alias("lb"), every.alias("rb"), F.col("id").alias("lid"), F.col("w").alias("lw"), F.col("features").alias("lf"))
    right = dealt.select(every.alias("lb"), F.col("block").alias("rb"), F.col("id").alias("rid"), F.col("w").alias("rw"), F.col("features").alias("rf"))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return _cheapest(a, b) if len(a) and len(b) else pd.DataFrame({"id": [], "other": [], "cost": []})

    found = left.groupBy("lb", "rb").cogroup(right.groupBy("lb", "rb")).applyInPandas(compare, "id long, other long, cost double")
    nearest = found.groupBy("id").agg(F.min(F.struct("cost", "other")).alias("best")).select("id", "best.other", "best.cost").checkpoint()
    back = nearest.select(F.col("id").alias("other"), F.col("other").alias("id"))
    return nearest.where("id < other").join(back, ["id", "other"], "left_semi")


def reduce_by_pairs(vectors: DataFrame, k: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """Ward merges of ``vectors (features, w, min_id)`` in rounds, until at most ``limit`` clusters are left.

    Each round merges the pairs that are each other's cheapest partner. Ward never brings clusters closer by
    merging others, so these are merges of the full hierarchy, in whatever order they are made. The k - 1 most
    expensive pairs of a round wait: all others are cheaper than k - 1 merges and lie below the cut.
    Returns the clusters (``key, features, w, min_id``) and each vector's cluster (``features, key``).
    """
    require_checkpoint_dir(vectors.sparkSession)
    clusters = vectors.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    members = clusters.select("features", "id")
    d = len(clusters.first()["features"])
    m = clusters.count()
    while m > limit:
        pairs = _mutual_pairs(clusters, m).checkpoint()
        waiting = pairs.orderBy(F.desc("cost"), "id").limit(k - 1).select("id")
        gone = pairs.join(waiting, "id", "left_anti").select(F.col("other").alias("id"), F.col("id").alias("into")).checkpoint()
        merged = gone.count()
        if not merged:  # k is so large that every pair has to wait
            if m > MAX_EXACT_WARD:
                raise HierarchyError(f"{m} clusters are too many for one task, and k = {k} for merging pairs; use agglomerative_micro")
            break
        into = F.coalesce("into", "id").alias("id")
        xs = [F.col("features")[i] for i in range(d)]
        centre = [F.when(F.count("*") == 1, F.max(x)).otherwise(F.sum(F.col("w") * x) / F.sum("w")) for x in xs]
        clusters = (
            clusters.join(gone, "id", "left").select(into, "features", "w", "min_id")
            .groupBy("id").agg(F.array(*centre).alias("features"), F.sum("w").alias("w"), F.min("min_id").alias("min_id")).checkpoint()
        )
        members = members.join(gone, "id", "left").select("features", into).checkpoint()
        m -= merged
    return clusters.withColumnRenamed("id", "key"), members.withColumnRenamed("id", "key")


def agglomerative(points: DataFrame, k: int = 5, linkage: str = "ward", max_exact: int | None = None) -> DataFrame:
    """Exact bottom-up clustering: ``shopper_id, cluster``.

    ``max_exact`` is how many distinct vectors one task merges.
    """
    _check(linkage, k)
    validate_fit_input(points)
    limit = max_exact or (MAX_EXACT_SINGLE if linkage == "single" else MAX_EXACT_WARD if linkage == "ward" else MAX_EXACT_MATRIX)
    vec = (
        points.groupBy("features")
        .agg(F.count(F.lit(1)).cast("double").alias("w"), F.min("shopper_id").alias("min_id"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    m = vec.count()
    if m > limit and linkage != "ward":
        raise HierarchyError(
            f"{m} distinct vectors exceed the exact {linkage} limit of {limit}; use agglomerative_micro"
        )
    _check(linkage, k, int(vec.agg(F.sum("w")).first()[0]))
    if m > limit:
        clusters, members = reduce_by_pairs(vec, k, min(limit, REDUCED_WARD))
        lab = members.join(_merge_in_task(clusters, k, linkage), "key")
        return points.select("shopper_id", "features").join(lab, "features").select("shopper_id", "cluster")
    summary = vec.select(F.col("features").alias("key"), "features", "w", "min_id")
    lab = _merge_in_task(summary, k, linkage).withColumnRenamed("key", "features")
    return points.select("shopper_id", "features").join(lab, "features").select("shopper_id", "cluster")


def micro_cells(points: DataFrame, max_cells: int = MICRO_CLUSTERS) -> tuple[DataFrame, float]:
    """Grid cells over the features with at most ``max_cells`` non-empty cells.

    The side starts from the data's extent and doubles until the count fits.
    Returns (cells with count, centroid and min id; side).
    """
    d = validate_fit_input(points)
    ext = points.agg(*[(F.max(F.col("features")[i]) - F.min(F.col("features")[i])).alias(f"e{i}") for i in range(d)]).first()
    span = max(float(ext[f"e{i}"] or 0.0) for i in range(d)) or 1.0
    side = span / (max_cells ** (1.0 / d)) / 8.0
    while True:
        cell = F.array(*[F.floor(F.col("features")[i] / F.lit(side)).cast("long") for i in range(d)])
        n_cells = points.select(cell.alias("c")).distinct().count()
        if n_cells <= max_cells:
            break
        side *= 1.5
    cellc = F.array(*[F.floor(F.col("features")[i] / F.lit(side)).cast("long") for i in range(d)])
    cells = points.withColumn("key", cellc).groupBy("key").agg(
        F.count(F.lit(1)).cast("double").alias("w"),
        F.min("shopper_id").alias("min_id"),
        F.array(*[F.avg(F.col("features")[i]) for i in range(d)]).alias("features"),
    )
    return cells, side


def agglomerative_micro(points: DataFrame, k: int = 5, linkage: str = "ward", max_cells: int = MICRO_CLUSTERS) -> DataFrame:
    """Scalable linkage on at most ``max_cells`` weighted grid cells: ``shopper_id, cluster, cell``."""
    _check(linkage, k)
    cells, side = micro_cells(points, max_cells)
    cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
    n_cells = cells.count()
    if n_cells < k:
        raise HierarchyError(f"only {n_cells} distinct cells for k = {k}")
    lab = _merge_in_task(cells, k, linkage)
    d = int(points.select(F.max(F.size("features"))).first()[0])
    cellc = F.array(*[F.floor(F.col("features")[i] / F.lit(side)).cast("long") for i in range(d)])
    # The map has at most max_cells rows, so it is broadcast.
    return points.withColumn("key", cellc).join(F.broadcast(lab), "key").select("shopper_id", "cluster")


def algorithm_name(linkage: str) -> str:
    return "agglomerative_" + linkage
