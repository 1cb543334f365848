import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlens.operators import hierarchy as H
from cohortlens.operators import metrics as M
from cohortlens.operators.kmeans import ClusteringInputError, assign, kept_points, kmeans_best_of, lloyd_fixed_start, lloyd_fixed_start_many, validate_fit_input
from cohortlens.operators.single_linkage import single_linkage

from sample_points import blobs, points_df


def _ari(a, b):
    from math import comb

    cont = {}
    for x, y in zip(a, b):
        cont[(x, y)] = cont.get((x, y), 0) + 1
    n = len(a)
    sij = sum(comb(v, 2) for v in cont.values())
    A = sum(comb(int((np.asarray(a) == x).sum()), 2) for x in set(a))
    B = sum(comb(int((np.asarray(b) == y).sum()), 2) for y in set(b))
    E = A * B / comb(n, 2)
    return (sij - E) / ((A + B) / 2 - E)


def _labels(df):
    return dict((r.shopper_id, r.cluster) for r in df.collect())


def test_steps_scan_few_vectors_in_few_tasks(spark):
    X, _ = blobs(40, seed=1)
    pts = points_df(spark, X).repartition(100, "features")
    kept, scanned = kept_points(pts, 2)
    assert kept.rdd.getNumPartitions() == 100
    assert scanned.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert scanned.selectExpr("sum(w)").first()[0] == len(X)
    kept.unpersist()


def test_lloyd_fixed_start_laws(spark):
    X, y = blobs(40, seed=1)
    pts = points_df(spark, X)
    fit = lloyd_fixed_start(pts, [[0.5, 0.5], [4, 4], [1, 5]])
    lab = _labels(assign(pts, fit.label_centres))
    L = np.asarray([lab[i] for i in range(len(X))])
    C = np.asarray(fit.centres)
    for c in range(3):
        assert np.allclose(C[c], X[L == c].mean(0))
    d = ((X[:, None] - C[None]) ** 2).sum(-1)
    assert (d.argmin(1) == L).all()
    assert _ari(L, y) == pytest.approx(1.0)


def test_lloyd_empty_centre_stays(spark):
    X = np.asarray([[0.0, 0.0], [0.1, 0.0], [5.0, 5.0]])
    fit = lloyd_fixed_start(points_df(spark, X), [[0, 0], [5, 5], [100, 100]])
    assert fit.centres[2] == [100.0, 100.0]


def test_kmeans_restarts_recover_blobs(spark):
    X, y = blobs(50, centres=((0, 0, 0, 0), (3, 3, 3, 3), (-3, 3, -3, 3)), seed=2)
    pts = points_df(spark, X)
    fit = kmeans_best_of(pts, 3, seed=42, n_init=5)
    lab = _labels(assign(pts, fit.centres))
    assert _ari([lab[i] for i in range(len(X))], y) > 0.9
    want = sum(((X[y == c] - X[y == c].mean(0)) ** 2).sum() for c in range(3))
    assert fit.inertia == pytest.approx(want, rel=1e-6)


def test_fit_input_checks(spark):
    one = points_df(spark, [[1.0, 2.0]])
    with pytest.raises(ClusteringInputError):
        validate_fit_input(one, 2)
    nan = points_df(spark, [[1.0, float("nan")], [1.0, 2.0], [3.0, 4.0]])
    with pytest.raises(ClusteringInputError):
        validate_fit_input(nan, 2)
    ok = points_df(spark, [[1.0, 2.0], [1.0, 3.0], [3.0, 4.0]])
    with pytest.raises(ClusteringInputError):
        validate_fit_input(ok, 3)
    with pytest.raises(ClusteringInputError):
        validate_fit_input(ok, 1)


def brute_dbscan(X, eps, ms):
    n = len(X)
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    N = D <= eps
    core = N.sum(1) >= ms
    comp = -np.ones(n, int)
    c = 0
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for k in np.nonzero(N[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = c
                        stack.append(k)
            c += 1
    mins = {}
    for i in range(n):
        if core[i]:
            mins[comp[i]] = min(mins.get(comp[i], n), i)
    ren = {q: i for i, q in enumerate(sorted(mins, key=lambda q: mins[q]))}
    lab = -np.ones(n, int)
    for i in range(n):
        if core[i]:
            lab[i] = ren[comp[i]]
        else:
            cs = [ren[comp[k]] for k in np.nonzero(N[i] & core)[0]]
            lab[i] = min(cs) if cs else -1
    return lab, core


def brute_linkage(X, k, linkage):
    clusters = [[i] for i in range(len(X))]
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))

    def cost(a, b):
        if linkage == "single":
            return D[np.ix_(a, b)].min()
        if linkage == "complete":
            return D[np.ix_(a, b)].max()
        if linkage == "average":
            return D[np.ix_(a, b)].mean()
        ab = X[a + b]
        return ((ab - ab.mean(0)) ** 2).sum() - ((X[a] - X[a].mean(0)) ** 2).sum() - ((X[b] - X[b].mean(0)) ** 2).sum()

    while len(clusters) > k:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                c = cost(clusters[i], clusters[j])
                if best is None or c < best[0] - 1e-12:
                    best = (c, i, j)
        _, i, j = best
        clusters[i] = clusters[i] + clusters[j]
        del clusters[j]
    lab = np.zeros(len(X), int)
    for num, c in enumerate(sorted(clusters, key=min)):
        lab[c] = num
    return lab


@pytest.mark.parametrize("linkage", ["ward", "complete", "average", "single"])
def test_agglomerative_matches_brute_force(spark, linkage):
    rng = np.random.default_rng(11)
    X = rng.normal(0, 1, (40, 2)) + np.repeat([[0, 0], [4, 0], [0, 4]], [15, 15, 10], axis=0)
    got = _labels(H.agglomerative(points_df(spark, X), 4, linkage))
    want = brute_linkage(X, 4, linkage)
    assert [got[i] for i in range(len(X))] == list(want)


@pytest.mark.parametrize("k", [2, 7])
def test_ward_of_more_vectors_than_one_task_merges(spark, k):
    X = np.random.default_rng(5).normal(0, 1, (300, 2)).round(3)
    X = np.concatenate([X, X[:40], [[9, 9], [9.5, 9], [-9, 9]]])  # copies, and far points that merge late
    points = points_df(spark, X)
    assert _labels(H.agglomerative(points, k, "ward", max_exact=60)) == _labels(H.agglomerative(points, k, "ward"))


def test_agglomerative_identical_points_share_cluster(spark):
    X = [[0, 0], [0, 0], [0, 0], [5, 5], [5, 5.1], [10, 0]]
    got = _labels(H.agglomerative(points_df(spark, X), 3, "ward"))
    assert got[0] == got[1] == got[2] == 0 and got[3] == got[4] == 1 and got[5] == 2


def test_agglomerative_micro_recovers_blobs(spark):
    X, y = blobs(60, seed=4)
    got = _labels(H.agglomerative_micro(points_df(spark, X), 3, "ward", max_cells=50))
    assert _ari([got[i] for i in range(len(X))], y) > 0.95


def test_stability_on_blobs(spark):
    X, y = blobs(50, centres=((0, 0, 0, 0), (3, 3, 3, 3), (-3, 3, -3, 3)), sd=0.3, seed=8)
    pts = points_df(spark, X)
    parts = []
    for s in range(5):
        fit = kmeans_best_of(pts, 3, seed=s, n_init=1)
        parts.append(assign(pts, fit.centres).select(F.lit(f"s{s}").alias("config_id"), "shopper_id", "cluster"))
    ls = parts[0]
    for p in parts[1:]:
        ls = ls.unionByName(p)
    aris = [r.ari for r in M.adjusted_rand(ls).collect()]
    assert np.mean(aris) > 0.9


def test_single_linkage_matches_tree(spark):
    rng = np.random.default_rng(12)
    X = np.vstack([rng.normal(0, 0.4, (60, 2)), rng.normal(5, 0.4, (60, 2)), [[20.0, 20.0], [-9.0, 3.0], [2.5, 30.0]]])
    pts = points_df(spark, X)
    got = _labels(single_linkage(pts, 4))
    want = brute_linkage(X, 4, "single")
    assert [got[i] for i in range(len(X))] == list(want)


def test_lloyd_many_equals_single(spark):
    X, y = blobs(40, seed=9)
    pts = points_df(spark, X)
    starts = [[[0.5, 0.5], [4, 4], [1, 5]], [[0.0, 0.0], [5.0, 5.0]]]
    many = lloyd_fixed_start_many(pts, starts)
    for st, m in zip(starts, many):
        one = lloyd_fixed_start(pts, st)
        assert np.allclose(one.centres, m.centres) and one.n_iter == m.n_iter


@pytest.mark.parametrize("k", [2, 5, 12])
def test_single_linkage_with_ties_at_the_cut(spark, k):
    """On a lattice all edges tie: whatever is cut, k connected clusters remain, and equal points stay together."""
    X = np.array([[x, y] for x in range(5) for y in range(4)] + [[0, 0], [30, 0], [30, 1]], float)
    got = _labels(single_linkage(points_df(spark, X), k))
    assert set(got.values()) == set(range(k)) and got[0] == got[20]
    assert list(dict.fromkeys(got[i] for i in range(len(X)))) == list(range(k))
    assert got[21] not in {got[i] for i in range(21)}
    for c in range(k):
        members = [i for i in got if got[i] == c]
        seen, todo = {members[0]}, [members[0]]
        while todo:
            here = todo.pop()
            near = [j for j in members if j not in seen and np.abs(X[j] - X[here]).sum() <= 1]
            seen.update(near)
            todo += near
        assert len(seen) == len(members)
