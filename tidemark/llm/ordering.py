"""Places in a sorted table that no single task holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def offsets(parts: DataFrame, part: str, amount: Column) -> DataFrame:
    """(part, before) for a table stored in numbered parts: how much ``amount``
    sums up to in all earlier parts.  Only one row per part is sorted."""
    totals = parts.groupBy(part).agg(F.sum(amount).alias("total"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum("total").over(earlier), F.lit(0)).cast("bigint").alias("before"))
