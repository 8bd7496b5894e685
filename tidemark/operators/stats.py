"""Exact order statistics without gathering a column in one place.

The k-th smallest value is found by repeated histograms: each pass counts
the values of the current range in at most ``bins`` equal-width bins, keeps
the bin holding rank k, and stops when a bin is a single value.  Only the
histograms (at most ``bins`` rows) reach the driver; each pass reads just
the one column, with the range filter pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kth_smallest(df: DataFrame, col: str, k: int, bins: int = 4096) -> int:
    """The k-th smallest (1-based) non-null integer value of ``col``."""
    values = df.select(F.col(col).cast("bigint").alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n")).first()
    if bounds["n"] is None or not 1 <= k <= bounds["n"]:
        raise ValueError(f"rank {k} outside 1..{bounds['n']}")
    lo, hi, below = int(bounds["lo"]), int(bounds["hi"]), 0
    while lo < hi:
        width = -(-(hi - lo + 1) // bins)
        hist = (values.where((F.col("v") >= lo) & (F.col("v") <= hi))
                .groupBy(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("bigint").alias("b"))
                .count().orderBy("b").collect())
        for row in hist:
            if below + row["count"] >= k:
                lo, hi = lo + row["b"] * width, min(hi, lo + row["b"] * width + width - 1)
                break
            below += row["count"]
        if width == 1:
            break
    return lo


def exact_median(df: DataFrame, col: str) -> float:
    """Median of the non-null values of an integer column (mean of the two
    middle values when their number is even)."""
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        raise ValueError("median of no values")
    if n % 2:
        return float(kth_smallest(df, col, (n + 1) // 2))
    return (kth_smallest(df, col, n // 2) + kth_smallest(df, col, n // 2 + 1)) / 2
