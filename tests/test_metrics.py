import numpy as np
import pytest

from cohortlens.operators import metrics as M

from sample_points import points_df


def brute_silhouette(X, lab):
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    s = np.zeros(len(X))
    for i in range(len(X)):
        own = lab == lab[i]
        if own.sum() == 1:
            continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    return s.mean()


def brute_ch(X, lab):
    n, k = len(X), len(set(lab))
    m = X.mean(0)
    B = sum((lab == c).sum() * ((X[lab == c].mean(0) - m) ** 2).sum() for c in set(lab))
    W = sum(((X[lab == c] - X[lab == c].mean(0)) ** 2).sum() for c in set(lab))
    return 1.0 if W == 0 else (B / (k - 1)) / (W / (n - k))


def brute_db(X, lab):
    cs = sorted(set(lab))
    cent = {c: X[lab == c].mean(0) for c in cs}
    S_ = {c: np.sqrt(((X[lab == c] - cent[c]) ** 2).sum(1)).mean() for c in cs}
    vals = []
    for i in cs:
        r = []
        for j in cs:
            if i == j:
                continue
            d = np.sqrt(((cent[i] - cent[j]) ** 2).sum())
            r.append(0.0 if d == 0 else (S_[i] + S_[j]) / d)
        vals.append(max(r))
    return float(np.mean(vals))


def brute_ari(a, b):
    from math import comb

    n = len(a)
    cont = {}
    for x, y in zip(a, b):
        cont[(x, y)] = cont.get((x, y), 0) + 1
    sij = sum(comb(v, 2) for v in cont.values())
    A = sum(comb(int((a == x).sum()), 2) for x in set(a))
    B = sum(comb(int((b == y).sum()), 2) for y in set(b))
    E = A * B / comb(n, 2)
    den = (A + B) / 2 - E
    return 1.0 if den == 0 else (sij - E) / den


@pytest.fixture(scope="module")
def case(spark):
    rng = np.random.default_rng(3)
    X = np.round(np.vstack([rng.normal(0, 1, (60, 2)), rng.normal(4, 1, (60, 2))]), 1)
    X = np.vstack([X, X[:5]])  # identical points are separate points
    n = len(X)
    labs = {
        "two": (X[:, 0] > 2).astype(int),
        "noisy": np.where(np.arange(n) % 7 == 0, -1, (X[:, 1] > 2).astype(int)),
        "single": np.where(np.arange(n) == 3, 2, (X[:, 0] > 2).astype(int)),
        "one": np.zeros(n, dtype=int),
        "mod": np.arange(n) % 4,
    }
    pts = points_df(spark, X)
    rows = [(name, int(i), int(c)) for name, lab in labs.items() for i, c in enumerate(lab)]
    ls = spark.createDataFrame(rows, "config_id string, shopper_id long, cluster int")
    return X, labs, pts, ls


def _vals(df):
    return {r.config_id: (r.value, r.available) for r in df.collect()}


def test_silhouette_exact_matches_brute_force(case):
    X, labs, pts, ls = case
    got = _vals(M.silhouette(pts, ls, block_size=40))
    for name, lab in labs.items():
        if name == "one":
            assert got[name] == (None, False)
        else:
            assert got[name][0] == pytest.approx(brute_silhouette(X, lab), abs=1e-12)


def test_silhouette_sampled_is_exact_when_small(case):
    X, labs, pts, ls = case
    got = {r.config_id: (r.value, r.estimated) for r in M.silhouette_sampled(pts, ls, sample_size=10000).collect()}
    assert got["two"][0] == pytest.approx(brute_silhouette(X, labs["two"]), abs=1e-12)
    assert got["two"][1] is False


def test_silhouette_sampled_estimate(case):
    X, labs, pts, ls = case
    got = {r.config_id: (r.value, r.estimated) for r in M.silhouette_sampled(pts, ls, sample_size=60).collect()}
    exact = brute_silhouette(X, labs["two"])
    assert got["two"][1] is True
    assert abs(got["two"][0] - exact) <= max(0.1, 0.2 * abs(exact))


def test_ch_db_inertia_match_brute_force(case):
    X, labs, pts, ls = case
    ch = _vals(M.calinski_harabasz(pts, ls))
    db = _vals(M.davies_bouldin(pts, ls))
    ine = _vals(M.inertia(pts, ls))
    for name, lab in labs.items():
        if name == "one":
            assert ch[name] == (None, False) and db[name] == (None, False)
        else:
            assert ch[name][0] == pytest.approx(brute_ch(X, lab), rel=1e-9)
            assert db[name][0] == pytest.approx(brute_db(X, lab), rel=1e-9)
        keep = lab >= 0
        want = sum(((X[keep & (lab == c)] - X[keep & (lab == c)].mean(0)) ** 2).sum() for c in set(lab[keep]))
        assert ine[name][0] == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_adjusted_rand_matches_brute_force(case):
    X, labs, pts, ls = case
    got = {(r.labelling_a, r.labelling_b): r.ari for r in M.adjusted_rand(ls).collect()}
    names = sorted(labs)
    assert len(got) == len(names) * (len(names) - 1) // 2
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            assert got[(a, b)] == pytest.approx(brute_ari(labs[a], labs[b]), abs=1e-12)
