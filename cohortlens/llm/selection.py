"""Exact order statistics of whole columns from a few small histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits by which each pass narrows the range; a histogram has at most 2 ** BITS rows.
BITS = 16


def kth_largest(rows: DataFrame, column: str, k: int) -> int:
    """The ``k``-th largest value of a column of longs, or the smallest long if there are fewer.

    Each pass counts the values by their leading bits within the range found so far, so four passes
    settle 64 bits and only counts leave the executors. Nulls are left out.
    """
    if k < 1:
        return 2**63 - 1
    value, low = F.col(column), -(2**63)
    for shift in range(64 - BITS, -1, -BITS):
        top = low + (1 << (shift + BITS)) - 1
        bins = rows.where(value.between(low, top)).groupBy(F.shiftright(value, shift).alias("bin")).count().collect()
        for b, n in sorted(bins, reverse=True):
            if n >= k:
                low = b << shift
                break
            k -= n
        else:
            return -(2**63)
    return low
