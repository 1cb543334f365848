"""Clustering quality metrics over a set of labellings.

A labelling set is a long table ``config_id, shopper_id, cluster`` (``-1`` is
noise) and the points a table ``shopper_id, features array<double>``. Every metric
is computed for all labellings at once, grouped by ``config_id``.

* Labels and points meet once, in :func:`vector_counts`; every metric can start from these counts.
  Where labels follow from the vectors alone, the counts need no join, and also serve as the labelling set.
* Calinski-Harabasz, Davies-Bouldin and inertia need only per-cluster moments:
  one partial-aggregated group-by on ``(config_id, cluster)`` plus k-row joins.
* The silhouette needs every pairwise distance. Rows with the same feature vector
  have the same distances, so points are first reduced to distinct vectors that
  carry, per labelling slot ``(config_id, cluster)``, how many rows sit there.
  The distinct vectors are hashed into blocks; block pairs meet in a co-grouped
  Arrow task that turns a distance block ``D`` into ``D @ W`` (distance sums per
  slot). Memory per task is two blocks; work is spread over ``B^2`` tasks.
* For very large tables :func:`silhouette_sampled` scores a deterministic,
  hash-chosen sample of rows against all points: the sample is broadcast (its
  size is fixed by the caller), every partition adds its distance sums, O(s n).

Guards follow one rule: a labelling with fewer than two distinct non-noise labels
is unavailable (value NULL); otherwise noise counts as one more cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.kmeans import stack_vectors

METRICS = ["silhouette", "calinski_harabasz", "davies_bouldin", "inertia"]
HIGHER_IS_BETTER = {"silhouette": True, "calinski_harabasz": True, "davies_bouldin": False, "inertia": False}
BLOCK_SIZE = 8192


def _dims(points: DataFrame) -> int:
    r = points.select(F.max(F.size("features")).alias("d")).first()
    return int(r["d"] or 0)


def vector_counts(points: DataFrame, labellings: DataFrame) -> DataFrame:
    """``config_id, cluster, features, n``: the rows that each cluster has at each distinct vector."""
    rows = labellings.select("config_id", "shopper_id", "cluster").join(points.select("shopper_id", "features"), "shopper_id")
    return rows.groupBy("config_id", "cluster", "features").agg(F.count(F.lit(1)).alias("n"))


def _coordinates(counts: DataFrame, d: int) -> DataFrame:
    return counts.select("config_id", "cluster", "n", *[F.col("features")[i].alias(f"x{i}") for i in range(d)])


def cluster_moments(points: DataFrame, labellings: DataFrame, d: int | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Per ``(config_id, cluster)``: size, mean and population variance per dim."""
    d = _dims(points) if d is None else d
    rows = _coordinates(vector_counts(points, labellings) if counts is None else counts, d)
    n, xs = F.col("n"), [F.col(f"x{i}") for i in range(d)]
    # equal values have exactly their own value as mean, so that their variance is exactly 0
    means = [F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.sum(n * x) / F.sum(n)).alias(f"m{i}") for i, x in enumerate(xs)]
    mom = rows.groupBy("config_id", "cluster").agg(F.sum("n").alias("size"), *means)
    centres = mom.select(F.col("config_id").alias("_config"), F.col("cluster").alias("_cluster"), "size", *[f"m{i}" for i in range(d)])
    same = (F.col("config_id") == F.col("_config")) & F.col("cluster").eqNullSafe(F.col("_cluster"))
    spread = [(F.sum(n * (x - F.col(f"m{i}")) ** 2) / F.sum(n)).alias(f"v{i}") for i, x in enumerate(xs)]
    means = [F.first(f"m{i}").alias(f"m{i}") for i in range(d)]
    return rows.join(F.broadcast(centres), same).groupBy("config_id", "cluster").agg(F.first("size").alias("n"), *means, *spread)


def _label_sizes(labellings: DataFrame, size: str) -> DataFrame:
    """Rows of each label; a labelling set may hold single rows or counts ``n``."""
    rows = F.sum("n") if "n" in labellings.columns else F.count(F.lit(1))
    return labellings.groupBy("config_id", "cluster").agg(rows.alias(size))


def labelling_guard(labellings: DataFrame) -> DataFrame:
    """Per labelling: distinct non-noise labels, all labels, rows, noise rows."""
    per = _label_sizes(labellings, "n")
    return per.groupBy("config_id").agg(
        F.count_if(F.col("cluster") >= 0).cast("int").alias("n_clusters"),
        F.count(F.lit(1)).cast("int").alias("k_all"),
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("cluster") < 0, F.col("n"))), F.lit(0)).alias("n_noise"),
    )


def _metric_rows(values: DataFrame, guard: DataFrame, metric: str, always: bool = False) -> DataFrame:
    g = guard.select("config_id", "n_clusters")
    out = g.join(values, "config_id", "left")
    avail = F.lit(True) if always else (F.col("n_clusters") >= 2)
    return out.select(
        "config_id",
        F.lit(metric).alias("metric"),
        F.when(avail, F.col("value")).alias("value"),
        (avail & F.col("value").isNotNull()).alias("available"),
    )


def calinski_harabasz(points: DataFrame, labellings: DataFrame, d: int | None = None, moments: DataFrame | None = None) -> DataFrame:
    """``(B / (k - 1)) / (W / (n - k))``, 1 when W = 0. Rows: config_id, metric, value, available."""
    d = _dims(points) if d is None else d
    mom = cluster_moments(points, labellings, d) if moments is None else moments
    tot = mom.groupBy("config_id").agg(
        F.sum("n").alias("n_total"),
        F.count(F.lit(1)).alias("k_total"),
        *[(F.sum(F.col("n") * F.col(f"m{i}")) / F.sum("n")).alias(f"g{i}") for i in range(d)],
    )
    j = mom.join(tot, "config_id")
    between = sum((F.col(f"m{i}") - F.col(f"g{i}")) ** 2 for i in range(d)) * F.col("n")
    within = sum(F.col(f"v{i}") for i in range(d)) * F.col("n")
    agg = j.groupBy("config_id").agg(
        F.sum(between).alias("between_ss"), F.sum(within).alias("within_ss"), F.first("n_total").alias("n_total"), F.first("k_total").alias("k_total")
    )
    value = F.when(F.col("within_ss") == 0, F.lit(1.0)).otherwise(
        F.try_divide(
            F.try_divide(F.col("between_ss"), F.col("k_total") - 1),
            F.try_divide(F.col("within_ss"), F.col("n_total") - F.col("k_total")),
        )
    )
    return _metric_rows(agg.select("config_id", value.alias("value")), labelling_guard(labellings), "calinski_harabasz")


def inertia(points: DataFrame, labellings: DataFrame, d: int | None = None, moments: DataFrame | None = None) -> DataFrame:
    """Sum over non-noise rows of the squared distance to their cluster mean."""
    d = _dims(points) if d is None else d
    mom = cluster_moments(points, labellings, d) if moments is None else moments
    within = sum(F.col(f"v{i}") for i in range(d)) * F.col("n")
    agg = mom.where(F.col("cluster") >= 0).groupBy("config_id").agg(F.sum(within).alias("value"))
    guard = labelling_guard(labellings)
    vals = guard.select("config_id").join(agg, "config_id", "left").select(
        "config_id", F.coalesce("value", F.lit(0.0)).alias("value")
    )
    return _metric_rows(vals, guard, "inertia", always=True)


def davies_bouldin(
    points: DataFrame, labellings: DataFrame, d: int | None = None, moments: DataFrame | None = None, counts: DataFrame | None = None
) -> DataFrame:
    """Mean over clusters of the worst ``(S_i + S_j) / d(c_i, c_j)``; coincident means give 0."""
    d = _dims(points) if d is None else d
    counts = vector_counts(points, labellings) if counts is None else counts
    mom = cluster_moments(points, labellings, d, counts) if moments is None else moments
    cent = mom.select("config_id", "cluster", *[F.col(f"m{i}") for i in range(d)])
    rows = _coordinates(counts, d)
    # The centroid table has one row per cluster of each labelling; Spark's
    # adaptive planner broadcasts it when it is small and shuffles otherwise.
    dist = F.sqrt(sum((F.col(f"x{i}") - F.col(f"m{i}")) ** 2 for i in range(d)))
    spread = rows.join(cent, ["config_id", "cluster"]).groupBy("config_id", "cluster").agg((F.sum(F.col("n") * dist) / F.sum("n")).alias("S"))
    c = cent.join(spread, ["config_id", "cluster"])
    a = c.select("config_id", F.col("cluster").alias("ci"), F.col("S").alias("Si"), *[F.col(f"m{i}").alias(f"a{i}") for i in range(d)])
    b = c.select("config_id", F.col("cluster").alias("cj"), F.col("S").alias("Sj"), *[F.col(f"m{i}").alias(f"b{i}") for i in range(d)])
    pairs = a.join(b, "config_id").where(F.col("ci") != F.col("cj"))
    cd = F.sqrt(sum((F.col(f"a{i}") - F.col(f"b{i}")) ** 2 for i in range(d)))
    ratio = F.when(cd == 0, F.lit(0.0)).otherwise((F.col("Si") + F.col("Sj")) / cd)
    worst = pairs.groupBy("config_id", "ci").agg(F.max(ratio).alias("r"))
    vals = worst.groupBy("config_id").agg(F.avg("r").alias("value"))
    return _metric_rows(vals, labelling_guard(labellings), "davies_bouldin")


# --------------------------------------------------------------------------- silhouette


def _slots(labellings: DataFrame) -> pd.DataFrame:
    """Slot table (config_id, cluster, slot, size): model-sized, on the driver."""
    rows = _label_sizes(labellings, "size").orderBy("config_id", "cluster").collect()
    if len(rows) > 100000:
        raise ValueError("too many (labelling, cluster) pairs for a silhouette")
    pdf = pd.DataFrame([(r["config_id"], int(r["cluster"]), int(r["size"])) for r in rows], columns=["config_id", "cluster", "size"])
    pdf["slot"] = np.arange(len(pdf), dtype=np.int64)
    return pdf


def _weighted_points(counts: DataFrame, slots: pd.DataFrame, spark) -> DataFrame:
    """Distinct feature vectors: ``vid, features, W`` with W the row count per slot.

    ``vid`` is a 64-bit hash of the vector; if two vectors ever share one, ids are
    assigned by rank instead, so results never merge distinct vectors.
    """
    n_slots = len(slots)
    sdf = spark.createDataFrame(slots[["config_id", "cluster", "slot"]])
    # One aggregate keyed by the vector; each labelled row counts in its slot.
    dense = (
        counts.join(F.broadcast(sdf), ["config_id", "cluster"])
        .groupBy("features")
        .agg(F.array(*[F.sum(F.when(F.col("slot") == i, F.col("n")).otherwise(0)).cast("double") for i in range(n_slots)]).alias("W"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    with_id = dense.withColumn("vid", F.xxhash64("features"))
    ids = with_id.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("vid").alias("d")).first()
    if ids["n"] != ids["d"]:
        with_id = dense.withColumn("vid", F.row_number().over(Window.orderBy("features")).cast("long"))
    return with_id.select("vid", "features", "W")


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    sq = np.zeros((a.shape[0], b.shape[0]))
    for j in range(a.shape[1]):
        diff = a[:, j][:, None] - b[:, j][None, :]
        sq += diff * diff
    return np.sqrt(sq)


def _distance_sums(A: np.ndarray, B: np.ndarray, W: np.ndarray, chunk: int = 1024) -> np.ndarray:
    """``D(A, B) @ W`` computed in row chunks so a task holds chunk x |B| distances."""
    out = np.empty((A.shape[0], W.shape[1]))
    for lo in range(0, A.shape[0], chunk):
        out[lo:lo + chunk] = _distances(A[lo:lo + chunk], B) @ W
    return out


def distance_sums(points: DataFrame, labellings: DataFrame, block_size: int = BLOCK_SIZE, counts: DataFrame | None = None):
    """Per distinct vector: ``vid, S`` with S[slot] = sum of distances to the slot's rows.

    Returns ``(sums DataFrame, weights DataFrame, slots pandas frame)``.
    """
    spark = points.sparkSession
    slots = _slots(labellings)
    n_slots = len(slots)
    wp = _weighted_points(vector_counts(points, labellings) if counts is None else counts, slots, spark).persist(StorageLevel.MEMORY_AND_DISK)
    m = wp.count()
    nb = max(1, int(math.ceil(m / block_size)))
    wpb = wp.withColumn("blk", F.pmod(F.xxhash64("vid"), F.lit(nb)).cast("int"))
    # Fresh column names on each side keep the two branches of one table apart.
    seq = F.explode(F.sequence(F.lit(0), F.lit(nb - 1)))
    left = wpb.select(F.col("blk").alias("lb"), seq.alias("rb"), F.col("vid").alias("lv"), F.col("features").alias("lf"))
    right = wpb.select(seq.alias("lb"), F.col("blk").alias("rb"), F.col("features").alias("rf"), F.col("W").alias("rw"))

    def block_pair(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if lpdf.empty or rpdf.empty:
            return pd.DataFrame({"vid": pd.Series([], dtype="int64"), "S": []})
        S = _distance_sums(stack_vectors(lpdf["lf"]), stack_vectors(rpdf["rf"]), stack_vectors(rpdf["rw"]))
        return pd.DataFrame({"vid": lpdf["lv"].values, "S": list(S)})

    partial = left.groupBy("lb", "rb").cogroup(right.groupBy("lb", "rb")).applyInPandas(block_pair, "vid long, S array<double>")
    sums = partial.groupBy("vid").agg(F.array(*[F.sum(F.col("S")[i]) for i in range(n_slots)]).alias("S"))
    return sums, wp, slots


def _scorable(labellings: DataFrame, guard: DataFrame) -> tuple[DataFrame, bool]:
    """Only labellings with two or more non-noise labels need pairwise work."""
    ok = [r["config_id"] for r in guard.where(F.col("n_clusters") >= 2).select("config_id").collect()]
    return labellings.where(F.col("config_id").isin(ok)) if ok else labellings.limit(0), bool(ok)


def silhouette(points: DataFrame, labellings: DataFrame, block_size: int = BLOCK_SIZE, counts: DataFrame | None = None) -> DataFrame:
    """Exact mean silhouette per labelling (Euclidean; noise is a cluster)."""
    spark = points.sparkSession
    guard = labelling_guard(labellings).persist(StorageLevel.MEMORY_AND_DISK)
    scorable, any_ok = _scorable(labellings, guard)
    if not any_ok:
        empty = spark.createDataFrame([], "config_id string, value double")
        return _metric_rows(empty, guard, "silhouette")
    sums, wp, slots = distance_sums(points, scorable, block_size, counts)
    rows = sums.join(wp.select("vid", "W"), "vid")
    value = _silhouette_from_sums(spark, rows, slots)
    return _metric_rows(value, guard, "silhouette")


def _slot_groups(slots: pd.DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    out = []
    for cfg, g in slots.groupby("config_id", sort=True):
        out.append((cfg, g["slot"].to_numpy(np.int64), g["size"].to_numpy(np.float64)))
    return out


def point_silhouettes(S: np.ndarray, W: np.ndarray, groups) -> dict[str, tuple[float, float]]:
    """Per labelling: (sum of w * s, sum of w) over the vectors of one batch.

    ``S[i, slot]`` is the distance sum from vector i to the slot's rows and
    ``W[i, slot]`` how many rows of the slot sit at vector i.
    """
    out = {}
    for cfg, idx, size in groups:
        Sj = S[:, idx]
        Wj = W[:, idx]
        mean = Sj / size[None, :]
        tot_ws = 0.0
        tot_w = 0.0
        for c in range(len(idx)):
            w = Wj[:, c]
            mask = w > 0
            if not mask.any():
                continue
            if len(idx) < 2 or size[c] <= 1:
                tot_w += w[mask].sum()
                continue
            a = Sj[mask, c] / (size[c] - 1)
            others = np.delete(mean[mask], c, axis=1)
            b = others.min(axis=1)
            mx = np.maximum(a, b)
            with np.errstate(invalid="ignore", divide="ignore"):
                s = np.where(mx > 0, (b - a) / mx, 0.0)
            tot_ws += float((w[mask] * s).sum())
            tot_w += float(w[mask].sum())
        out[cfg] = (tot_ws, tot_w)
    return out


def _silhouette_from_sums(spark, rows: DataFrame, slots: pd.DataFrame, s_col: str = "S", w_col: str = "W") -> DataFrame:
    groups = _slot_groups(slots)

    def part(it):
        acc: dict[str, list[float]] = {}
        for pdf in it:
            if pdf.empty:
                continue
            got = point_silhouettes(stack_vectors(pdf[s_col]), stack_vectors(pdf[w_col]), groups)
            for cfg, (ws, w) in got.items():
                a = acc.setdefault(cfg, [0.0, 0.0])
                a[0] += ws
                a[1] += w
        if acc:
            yield pd.DataFrame({"config_id": list(acc), "ws": [v[0] for v in acc.values()], "w": [v[1] for v in acc.values()]})

    partial = rows.select(s_col, w_col).mapInPandas(part, "config_id string, ws double, w double")
    return partial.groupBy("config_id").agg((F.sum("ws") / F.sum("w")).alias("value"))


def silhouette_sampled(
    points: DataFrame, labellings: DataFrame, sample_size: int = 10000, seed: int = 42
) -> DataFrame:
    """Silhouette estimated from a deterministic sample of rows scored against all points.

    Rows are chosen by a seeded hash of ``shopper_id``: at least ``sample_size``
    rows (all rows when there are fewer). Columns: config_id, metric, value,
    available, estimated.
    """
    spark = points.sparkSession
    all_labellings = labellings
    guard = labelling_guard(labellings).persist(StorageLevel.MEMORY_AND_DISK)
    labellings, any_ok = _scorable(labellings, guard)
    if not any_ok:
        empty = spark.createDataFrame([], "config_id string, value double")
        return _metric_rows(empty, guard, "silhouette").withColumn("estimated", F.lit(False))
    slots = _slots(labellings)
    n_slots = len(slots)
    ids = points.select("shopper_id")
    n = ids.count()
    if n <= sample_size:
        exact = silhouette(points, all_labellings)
        return exact.withColumn("estimated", F.lit(False))
    # Hash threshold on 2^-63-scaled hashes; widened until the sample is large enough.
    frac = min(1.0, 1.3 * sample_size / n)
    h = (F.abs(F.xxhash64(F.col("shopper_id"), F.lit(seed)).cast("double")) / F.lit(float(2**63)))
    while True:
        chosen = points.where(h < F.lit(frac))
        cnt = chosen.count()
        if cnt >= sample_size or frac >= 1.0:
            break
        frac = min(1.0, frac * 1.5)
    if frac >= 1.0:
        return silhouette(points, all_labellings).withColumn("estimated", F.lit(False))
    sample_rows = chosen.select("shopper_id", "features").collect()
    pos = {r["shopper_id"]: i for i, r in enumerate(sample_rows)}
    A = np.asarray([r["features"] for r in sample_rows], dtype=np.float64)
    # One-hot slot weights of the sampled rows (bounded: sample x slots).
    slot_of = {(r.config_id, int(r.cluster)): int(r.slot) for r in slots.itertuples()}
    ids_df = spark.createDataFrame([(int(k),) for k in pos], "shopper_id long")
    Wa = np.zeros((len(sample_rows), n_slots))
    for r in labellings.join(F.broadcast(ids_df), "shopper_id").select("shopper_id", "config_id", "cluster").collect():
        Wa[pos[r["shopper_id"]], slot_of[(r["config_id"], int(r["cluster"]))]] = 1.0
    wp = _weighted_points(vector_counts(points, labellings), slots, spark)
    bc = spark.sparkContext.broadcast(A)

    def part(it):
        Av = bc.value
        acc = np.zeros((Av.shape[0], n_slots))
        seen = False
        for pdf in it:
            if pdf.empty:
                continue
            seen = True
            acc += _distance_sums(Av, stack_vectors(pdf["features"]), stack_vectors(pdf["W"]))
        if seen:
            yield pd.DataFrame({"idx": np.arange(Av.shape[0], dtype=np.int64), "S": list(acc)})

    sums = (
        wp.select("features", "W").mapInPandas(part, "idx long, S array<double>")
        .groupBy("idx")
        .agg(F.array(*[F.sum(F.col("S")[i]) for i in range(n_slots)]).alias("S"))
        .collect()
    )
    bc.unpersist()
    S = np.zeros((len(sample_rows), n_slots))
    for r in sums:
        S[int(r["idx"])] = np.asarray(r["S"])
    got = point_silhouettes(S, Wa, _slot_groups(slots))
    vals = spark.createDataFrame(
        [(cfg, float(ws / w) if w else None) for cfg, (ws, w) in got.items()], "config_id string, value double"
    )
    return _metric_rows(vals, guard, "silhouette").withColumn("estimated", F.lit(True))


# --------------------------------------------------------------------------- ARI


def _pairs(c):
    """C(c, 2) as an exact integer."""
    c = c.cast("decimal(38,0)")
    return (c * (c - 1) / 2).cast("decimal(38,0)")


def adjusted_rand(labellings: DataFrame) -> DataFrame:
    """ARI for every unordered pair of labellings (a < b by name), noise an ordinary label.

    The long table is turned into one row per shopper with a label per
    labelling (one shuffle), then :func:`adjusted_rand_wide` does the rest.
    """
    names = [r["config_id"] for r in labellings.select("config_id").distinct().orderBy("config_id").collect()]
    wide = labellings.groupBy("shopper_id").agg(
        *[F.max(F.when(F.col("config_id") == n, F.col("cluster"))).alias(f"_l{i}") for i, n in enumerate(names)]
    )
    return adjusted_rand_wide(wide, [f"_l{i}" for i in range(len(names))], names)


def adjusted_rand_wide(rows: DataFrame, label_cols: list[str], names: list[str] | None = None) -> DataFrame:
    """ARI for every pair of label columns of the same rows.

    Each row emits one (pair, label, label) key per pair of columns; Spark's
    map-side aggregation collapses them into contingency counts before the
    shuffle, so only the small tables move. Sums are exact integers.
    """
    names = label_cols if names is None else names
    pairs = [(i, j) for i in range(len(label_cols)) for j in range(i + 1, len(label_cols))]
    cells = rows.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(label_cols[i]).alias("ca"), F.col(label_cols[j]).alias("cb"))
                for i, j in pairs
            ])
        ).alias("p")
    ).select("p.*")
    cont = cells.groupBy("i", "j", "ca", "cb").agg(F.count(F.lit(1)).alias("nij"))
    keys = ["i", "j"]
    pair_sum = cont.groupBy(*keys).agg(F.sum(_pairs(F.col("nij"))).alias("sij"), F.sum("nij").alias("n"))
    amarg = cont.groupBy(*keys, "ca").agg(F.sum("nij").alias("ai")).groupBy(*keys).agg(F.sum(_pairs(F.col("ai"))).alias("A"))
    bmarg = cont.groupBy(*keys, "cb").agg(F.sum("nij").alias("bj")).groupBy(*keys).agg(F.sum(_pairs(F.col("bj"))).alias("B"))
    j = pair_sum.join(amarg, keys).join(bmarg, keys)
    sij, A, B = (F.col(c).cast("double") for c in ("sij", "A", "B"))
    n = F.col("n").cast("double")
    E = A * B / (n * (n - 1) / 2)
    den = (A + B) / 2 - E
    ari = F.when(den == 0, F.lit(1.0)).otherwise((sij - E) / den)
    name_of = F.create_map(*[x for k, nm in enumerate(names) for x in (F.lit(k), F.lit(nm))])
    return j.select(name_of[F.col("i")].alias("labelling_a"), name_of[F.col("j")].alias("labelling_b"), ari.alias("ari"))
