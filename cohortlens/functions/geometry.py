"""Distance and nearest-centre expressions.

Centres are model-sized (k rows of d numbers), so they enter plans as literals:
assigning a row is a narrow projection with no join and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean_expr(xs: Sequence[Column], centre: Sequence[float]) -> Column:
    total = None
    for x, c in zip(xs, centre):
        d = x - F.lit(float(c))
        term = d * d
        total = term if total is None else total + term
    return F.sqrt(total)


def usable_centre(centre: Sequence[float] | None) -> bool:
    return centre is not None and len(centre) > 0 and all(
        v is not None and not math.isnan(v) for v in centre
    )


def nearest_centre_expr(xs: Sequence[Column], centres: Sequence[Sequence[float] | None]) -> Column:
    """``struct(distance, cluster)`` of the nearest centre, the lowest id on a tie.

    Centres holding NaN are skipped but keep their list position as id. NULL when
    no centre is usable or an input is NULL.
    """
    cands = [
        F.struct(euclidean_expr(xs, c).alias("distance"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centres)
        if usable_centre(c)
    ]
    if not cands:
        return F.lit(None).cast("struct<distance:double,cluster:int>")
    any_null = None
    for x in xs:
        cond = x.isNull()
        any_null = cond if any_null is None else (any_null | cond)
    best = F.array_min(F.array(*cands)) if len(cands) > 1 else cands[0]
    return F.when(~any_null, best)


def nearest_label_expr(xs: Sequence[Column], centres: Sequence[Sequence[float]], noise: int = -1) -> Column:
    """Index of the nearest centre, or ``noise`` when an input is NULL."""
    return F.coalesce(nearest_centre_expr(xs, centres).getField("cluster"), F.lit(noise))
