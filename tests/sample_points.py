"""Points made up for clustering tests."""

import numpy as np


def points_df(spark, X, ids=None):
    ids = list(range(len(X))) if ids is None else ids
    return spark.createDataFrame(
        [(int(i), [float(v) for v in x]) for i, x in zip(ids, X)], "shopper_id long, features array<double>"
    )


def blobs(n_per=50, centres=((0, 0), (5, 5), (0, 6)), sd=0.3, seed=0, d=None):
    rng = np.random.default_rng(seed)
    cs = np.asarray(centres, dtype=float)
    X = np.vstack([rng.normal(c, sd, (n_per, cs.shape[1])) for c in cs])
    y = np.repeat(np.arange(len(cs)), n_per)
    return X, y
