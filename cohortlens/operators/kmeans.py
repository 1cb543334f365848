"""K-Means on Spark.

Points are first reduced to distinct feature vectors with a row count: equal
vectors always share a label, so every step works on the reduced table and the
result is the same as on all rows.

* :func:`lloyd_fixed_start` runs Lloyd rounds from given centres until a round
  changes no label (or ``max_iter``). Each round is one aggregate over the cached
  points with the centres as literals: no join, no growing lineage.
* :func:`kmeans_restarts` runs many K-Means fits at once (restarts, a k sweep or a
  stability study). Seeding is exact k-means++: each of the k seeding steps is one
  scan in which every partition runs a weighted exponential race per fit, keyed
  by a hash of the point and the seed, so the draw does not depend on
  partitioning. Lloyd steps then advance every unfinished fit in one scan:
  an Arrow task computes distances to all fits' centres and emits per-fit,
  per-cluster partial sums that Spark adds up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.geometry import nearest_centre_expr


#: Distinct vectors for each task of a step, if there are more than the cores can share.
TASK_VECTORS = 100_000


class ClusteringInputError(ValueError):
    """Bad matrix or parameters for a fit."""


def weighted_points(points: DataFrame, d: int) -> DataFrame:
    """``features array<double>, w double`` over distinct vectors."""
    return points.groupBy("features").agg(F.count(F.lit(1)).cast("double").alias("w"))


def kept_points(points: DataFrame, d: int) -> tuple[DataFrame, DataFrame]:
    """The weighted points, persisted, and the same in as few partitions as their number needs.

    Every step of a fit scans them. Grouping leaves partitions for the number of rows, and with few distinct
    vectors the tasks of a step would then take much longer to start than to run.
    """
    kept = weighted_points(points, d).persist(StorageLevel.MEMORY_AND_DISK)
    tasks = max(points.sparkSession.sparkContext.defaultParallelism, -(-kept.count() // TASK_VECTORS))
    return kept, kept.coalesce(tasks)


def _xs(d: int):
    return [F.col("features")[i] for i in range(d)]


@dataclass
class KMeansFit:
    centres: list[list[float]]
    n_iter: int
    inertia: float | None = None
    seed: int | None = None
    # Centres the final labels were assigned with (the round before the last
    # update); equal to ``centres`` up to rounding once labels are stable.
    assign_centres: list[list[float]] | None = None

    @property
    def label_centres(self) -> list[list[float]]:
        return self.assign_centres if self.assign_centres is not None else self.centres


def lloyd_fixed_start(points: DataFrame, starts: list[list[float]], max_iter: int = 300) -> KMeansFit:
    """Lloyd rounds from ``starts``; a centre without points stays where it is.

    Stops after the first round that changes no label. The returned centres are
    the means of the final labels, and the final labels are the assignment to the
    centres of the round before, so both laws hold exactly.
    """
    d = len(starts[0])
    k = len(starts)
    kept, wp = kept_points(points, d)
    prev: list[list[float]] | None = None
    cur = [list(map(float, c)) for c in starts]
    xs = _xs(d)
    n_iter = 0
    for r in range(1, max_iter + 1):
        n_iter = r
        lab = nearest_centre_expr(xs, cur).getField("cluster")
        cols = [lab.alias("cl"), F.col("w"), *[x.alias(f"x{i}") for i, x in enumerate(xs)]]
        if prev is not None:
            cols.append(nearest_centre_expr(xs, prev).getField("cluster").alias("pl"))
        t = wp.select(*cols)
        aggs = [F.sum("w").alias("n"), *[F.sum(F.col("w") * F.col(f"x{i}")).alias(f"s{i}") for i in range(d)]]
        if prev is not None:
            aggs.append(F.sum(F.when(F.col("pl") != F.col("cl"), F.col("w")).otherwise(0.0)).alias("chg"))
        rows = t.groupBy("cl").agg(*aggs).collect()
        new = [list(c) for c in cur]
        changed = 0.0
        for row in rows:
            c = int(row["cl"])
            if row["n"] and row["n"] > 0:
                new[c] = [row[f"s{i}"] / row["n"] for i in range(d)]
            if prev is not None:
                changed += row["chg"] or 0.0
        if prev is not None and changed == 0:
            fit = KMeansFit(new, r, assign_centres=cur)
            kept.unpersist()
            return fit
        prev, cur = cur, new
    fit = KMeansFit(cur, n_iter, assign_centres=prev if prev is not None else cur)
    kept.unpersist()
    return fit


def lloyd_fixed_start_many(points: DataFrame, starts: list[list[list[float]]], max_iter: int = 300) -> list[KMeansFit]:
    """Several fixed-start Lloyd fits advanced together, one scan per round.

    Same rule as :func:`lloyd_fixed_start` for each fit: stop after the first
    round that changes no label; an empty centre stays where it is.
    """
    d = len(starts[0][0])
    kept, wp = kept_points(points, d)
    fits = [{"id": i, "cur": [list(map(float, c)) for c in st], "prev": None, "done": False, "iters": 0, "result": None}
            for i, st in enumerate(starts)]
    for _ in range(max_iter):
        active = [f for f in fits if not f["done"]]
        if not active:
            break
        rows = _lloyd_round_scan(wp, active, d)
        for f in active:
            f["iters"] += 1
            new = [list(c) for c in f["cur"]]
            changed = 0.0
            for r in rows.get(f["id"], []):
                if r["n"] > 0:
                    new[int(r["cl"])] = [r[f"s{j}"] / r["n"] for j in range(d)]
                changed += r["chg"]
            if f["prev"] is not None and changed == 0:
                f["result"] = KMeansFit(new, f["iters"], assign_centres=f["cur"])
                f["done"] = True
            else:
                f["prev"], f["cur"] = f["cur"], new
    kept.unpersist()
    out = []
    for f in fits:
        if f["result"] is None:
            f["result"] = KMeansFit(f["cur"], f["iters"], assign_centres=f["prev"] if f["prev"] is not None else f["cur"])
        out.append(f["result"])
    return out


def _lloyd_round_scan(wp: DataFrame, fits: list[dict], d: int) -> dict[int, list]:
    """Per fit and cluster: weight and sums under the current centres, plus label changes."""
    spark = wp.sparkSession
    payload = [(f["id"], np.asarray(f["cur"], dtype=np.float64),
                None if f["prev"] is None else np.asarray(f["prev"], dtype=np.float64)) for f in fits]
    bc = spark.sparkContext.broadcast(payload)

    def nearest(X, C):
        # Euclidean distances compared as in the column expressions; lowest id on a tie.
        D = np.sqrt(_sqdist(X, C))
        return np.argmin(D, axis=1)

    def part(it):
        out = []
        acc: dict[int, tuple] = {}
        for pdf in it:
            if pdf.empty:
                continue
            X = stack_vectors(pdf["features"])
            w = pdf["w"].to_numpy(dtype=np.float64)
            for fid, C, P in bc.value:
                lab = nearest(X, C)
                k = C.shape[0]
                n = np.bincount(lab, weights=w, minlength=k)
                s = np.stack([np.bincount(lab, weights=w * X[:, j], minlength=k) for j in range(d)], axis=1)
                chg = np.zeros(k)
                if P is not None:
                    moved = nearest(X, P) != lab
                    chg = np.bincount(lab, weights=w * moved, minlength=k)
                if fid in acc:
                    a = acc[fid]
                    acc[fid] = (a[0] + n, a[1] + s, a[2] + chg)
                else:
                    acc[fid] = (n, s, chg)
        for fid, (n, s, chg) in acc.items():
            for c in range(len(n)):
                out.append((fid, c, float(n[c]), s[c].tolist(), float(chg[c])))
        if out:
            yield pd.DataFrame(out, columns=["fid", "cl", "n", "s", "chg"])

    res = (
        wp.mapInPandas(part, "fid long, cl int, n double, s array<double>, chg double")
        .select("fid", "cl", "n", "chg", *[F.col("s")[j].alias(f"s{j}") for j in range(d)])
        .groupBy("fid", "cl")
        .agg(F.sum("n").alias("n"), F.sum("chg").alias("chg"), *[F.sum(f"s{j}").alias(f"s{j}") for j in range(d)])
        .collect()
    )
    bc.unpersist()
    by: dict[int, list] = {}
    for r in res:
        by.setdefault(int(r["fid"]), []).append(r)
    return by


# ----------------------------------------------------------------- batched restarts

_M64 = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix64(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser, vectorised."""
    with np.errstate(over="ignore"):
        z = x + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def _point_hash(X: np.ndarray) -> np.ndarray:
    h = np.zeros(X.shape[0], dtype=np.uint64)
    bits = np.ascontiguousarray(X, dtype=np.float64).view(np.uint64)
    with np.errstate(over="ignore"):
        for j in range(X.shape[1]):
            h = _mix64(h ^ bits[:, j])
    return h


def _uniform(h: np.ndarray, salt: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = _mix64(h ^ np.uint64(salt & 0xFFFFFFFFFFFFFFFF))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def stack_vectors(col: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of a matrix."""
    return np.concatenate(col.to_numpy()).astype(np.float64, copy=False).reshape(len(col), -1)


def _sqdist(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    out = np.zeros((X.shape[0], C.shape[0]))
    for j in range(X.shape[1]):
        diff = X[:, j][:, None] - C[:, j][None, :]
        out += diff * diff
    return out


def _race_scan(wp: DataFrame, fits: list[dict], step: int, d: int) -> dict[int, list[float]]:
    """One k-means++ step for every fit: the point winning a D^2-weighted race."""
    spark = wp.sparkSession
    payload = [(f["id"], f["seed"], np.asarray(f["centres"], dtype=np.float64).reshape(-1, d)) for f in fits]
    bc = spark.sparkContext.broadcast(payload)

    def part(it):
        best: dict[int, tuple[float, list[float]]] = {}
        for pdf in it:
            if pdf.empty:
                continue
            X = stack_vectors(pdf["features"])
            w = pdf["w"].to_numpy(dtype=np.float64)
            h = _point_hash(X)
            for fid, seed, C in bc.value:
                u = _uniform(h, seed * 1000003 + step * 7919 + 17)
                if C.shape[0] == 0:
                    weight = w
                else:
                    weight = w * _sqdist(X, C).min(axis=1)
                with np.errstate(divide="ignore"):
                    key = np.where(weight > 0, -np.log(u) / weight, np.inf)
                i = int(np.argmin(key))
                if np.isfinite(key[i]) and (fid not in best or key[i] < best[fid][0]):
                    best[fid] = (float(key[i]), X[i].tolist())
        if best:
            yield pd.DataFrame(
                {"fid": list(best.keys()), "key": [v[0] for v in best.values()], "pt": [v[1] for v in best.values()]}
            )

    rows = (
        wp.mapInPandas(part, "fid long, key double, pt array<double>")
        .groupBy("fid")
        .agg(F.min_by("pt", "key").alias("pt"))
        .collect()
    )
    bc.unpersist()
    return {int(r["fid"]): list(r["pt"]) for r in rows}


def _lloyd_scan(wp: DataFrame, fits: list[dict], d: int):
    """Per fit and cluster: weight, coordinate sums and cost, for the fits' centres."""
    spark = wp.sparkSession
    payload = [(f["id"], np.asarray(f["centres"], dtype=np.float64)) for f in fits]
    bc = spark.sparkContext.broadcast(payload)

    def part(it):
        acc: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for pdf in it:
            if pdf.empty:
                continue
            X = stack_vectors(pdf["features"])
            w = pdf["w"].to_numpy(dtype=np.float64)
            for fid, C in bc.value:
                D = _sqdist(X, C)
                lab = np.argmin(D, axis=1)
                k = C.shape[0]
                n = np.bincount(lab, weights=w, minlength=k)
                s = np.zeros((k, d))
                for j in range(d):
                    s[:, j] = np.bincount(lab, weights=w * X[:, j], minlength=k)
                cost = np.bincount(lab, weights=w * D[np.arange(len(lab)), lab], minlength=k)
                if fid in acc:
                    a = acc[fid]
                    acc[fid] = (a[0] + n, a[1] + s, a[2] + cost)
                else:
                    acc[fid] = (n, s, cost)
        out = []
        for fid, (n, s, cost) in acc.items():
            for c in range(len(n)):
                out.append((fid, c, float(n[c]), s[c].tolist(), float(cost[c])))
        if out:
            yield pd.DataFrame(out, columns=["fid", "cl", "n", "s", "cost"])

    part_df = wp.mapInPandas(part, "fid long, cl int, n double, s array<double>, cost double")
    rows = (
        part_df.select("fid", "cl", "n", "cost", *[F.col("s")[j].alias(f"s{j}") for j in range(d)])
        .groupBy("fid", "cl")
        .agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"), *[F.sum(f"s{j}").alias(f"s{j}") for j in range(d)])
        .collect()
    )
    bc.unpersist()
    return rows


def kmeans_restarts(
    points: DataFrame,
    specs: list[tuple[int, int]],
    max_iter: int = 300,
    tol: float = 1e-4,
) -> list[KMeansFit]:
    """Fit K-Means for every ``(k, seed)`` in ``specs`` with k-means++ starts.

    Returns one fit per spec, in order, with its inertia. Convergence per fit is
    sklearn's rule: total squared centre shift at most ``tol`` times the mean
    per-dimension variance of the data.
    """
    d = validate_fit_input(points)
    kept, wp = kept_points(points, d)
    stats = wp.agg(
        F.sum("w").alias("n"),
        *[F.sum(F.col("w") * F.col("features")[j]).alias(f"s{j}") for j in range(d)],
        *[F.sum(F.col("w") * F.col("features")[j] * F.col("features")[j]).alias(f"q{j}") for j in range(d)],
        F.count(F.lit(1)).alias("m"),
    ).first()
    n = stats["n"] or 0.0
    m = int(stats["m"] or 0)
    for k, _ in specs:
        if not (isinstance(k, int) and 2 <= k < n):
            raise ClusteringInputError(f"k must be an integer with 2 <= k < {int(n)}, got {k}")
    var = [max(0.0, stats[f"q{j}"] / n - (stats[f"s{j}"] / n) ** 2) for j in range(d)]
    thresh = tol * (sum(var) / d)
    fits = [{"id": i, "k": k, "seed": seed, "centres": []} for i, (k, seed) in enumerate(specs)]
    # Seeding: step t adds the t-th centre to every fit that still needs one.
    for step in range(max(k for k, _ in specs)):
        need = [f for f in fits if len(f["centres"]) < f["k"] and len(f["centres"]) < m]
        if not need:
            break
        won = _race_scan(wp, need, step, d)
        for f in need:
            if f["id"] in won:
                f["centres"].append(won[f["id"]])
    for f in fits:
        while len(f["centres"]) < f["k"]:
            f["centres"].append(list(f["centres"][-1]))
        f["done"] = False
        f["iters"] = 0
    active = list(fits)
    for _ in range(max_iter):
        active = [f for f in fits if not f["done"]]
        if not active:
            break
        rows = _lloyd_scan(wp, active, d)
        by = {}
        for r in rows:
            by.setdefault(int(r["fid"]), []).append(r)
        for f in active:
            C = np.asarray(f["centres"], dtype=np.float64)
            new = C.copy()
            for r in by.get(f["id"], []):
                if r["n"] > 0:
                    new[int(r["cl"])] = [r[f"s{j}"] / r["n"] for j in range(d)]
            f["iters"] += 1
            shift = float(((new - C) ** 2).sum())
            f["centres"] = new.tolist()
            if shift <= thresh:
                f["done"] = True
    # Final assignment cost with the final centres.
    rows = _lloyd_scan(wp, fits, d)
    cost = {}
    for r in rows:
        cost[int(r["fid"])] = cost.get(int(r["fid"]), 0.0) + float(r["cost"])
    kept.unpersist()
    return [KMeansFit(f["centres"], f["iters"], cost.get(f["id"], 0.0), f["seed"]) for f in fits]


def kmeans_best_of(points: DataFrame, k: int = 5, seed: int = 42, n_init: int = 10, max_iter: int = 300) -> KMeansFit:
    """Best of ``n_init`` k-means++ restarts by inertia (the lowest wins; first on a tie)."""
    if n_init < 1:
        raise ClusteringInputError("n_init must be at least 1")
    fits = kmeans_restarts(points, [(k, seed * 1000 + i) for i in range(n_init)], max_iter)
    best = min(range(len(fits)), key=lambda i: (fits[i].inertia, i))
    return canonical_order(fits[best])


def canonical_order(fit: KMeansFit) -> KMeansFit:
    """Renumber clusters by centre, lexicographically, so ids do not depend on seeds."""
    order = sorted(range(len(fit.centres)), key=lambda i: tuple(fit.centres[i]))
    return KMeansFit([fit.centres[i] for i in order], fit.n_iter, fit.inertia, fit.seed)


def assign(points: DataFrame, centres: list[list[float]], d: int | None = None, keep: tuple[str, ...] = ("shopper_id",)) -> DataFrame:
    """The columns ``keep`` and ``cluster``, the nearest centre (lowest id on a tie)."""
    d = len(centres[0]) if d is None else d
    return points.select(*keep, nearest_centre_expr(_xs(d), centres).getField("cluster").alias("cluster"))


def check_feature_matrix(points: DataFrame) -> dict:
    """Rows, shortest and longest vector, and rows with missing values, in one aggregate."""
    r = points.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.size("features")).alias("min_dims"),
        F.max(F.size("features")).alias("max_dims"),
        F.count_if(F.exists("features", lambda v: v.isNull() | F.isnan(v))).alias("rows_missing"),
    ).first()
    return r.asDict()


def validate_fit_input(points: DataFrame, k: int | None = None, least_rows: int = 2) -> int:
    """The length of the feature vectors; :class:`ClusteringInputError` with the first condition that is violated.

    Every fit starts with this scan, which it needs for the length anyway.
    """
    s = check_feature_matrix(points)
    if s["n_rows"] < least_rows:
        raise ClusteringInputError("need at least two rows to cluster")
    if s["min_dims"] != s["max_dims"] or (s["min_dims"] or 0) < 1:
        raise ClusteringInputError("feature vectors must all have the same, non-zero length")
    if s["rows_missing"]:
        raise ClusteringInputError(f"{s['rows_missing']} feature vectors hold missing values")
    if k is not None and not (isinstance(k, int) and 2 <= k < s["n_rows"]):
        raise ClusteringInputError(f"k must satisfy 2 <= k < {s['n_rows']}, got {k}")
    return s["min_dims"]
