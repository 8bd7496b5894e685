"""Order-dependent column computations that stay balanced under skew.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, so a key holding a third of the data becomes one huge task.  The
helpers here split each key's rows into *coarse* buckets that follow the
order (a range of ``seq``, a file, an hour) and work in two phases:

1. aggregate each (key, bucket) to one row and run the order-dependent step
   over that small table (one row per bucket, not per event);
2. join the per-bucket result back on (key, bucket) and finish with a
   window partitioned by (key, bucket), whose partitions are bounded by the
   bucket size.

The join and the final window share one struct column of key and bucket, so
each helper shuffles the event rows once (besides partial aggregates).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEQ_BUCKET = 1 << 16


def seq_bucket(col: str | Column, width: int = SEQ_BUCKET) -> Column:
    """Coarse bucket of an integer arrival position."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width)).cast("bigint")


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where null keys match null keys; keeps one copy of the keys."""
    renamed = right
    for c in on:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in on]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{c}" for c in on])


def _with_bucket_values(df: DataFrame, values: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    """``df`` with the further columns of ``values``, which has one row per
    (keys, bucket), and the struct ``__at`` of both.

    Structs are equal where their fields are, nulls included.  A null-safe join
    on the columns themselves would leave a partitioning that no window can use.
    """
    at = F.struct(*keys, bucket).alias("__at")
    return df.select("*", at).join(values.select(at, *[c for c in values.columns if c not in (*keys, bucket)]), "__at")


def running_sum(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                value: Column, out: str, peers: bool = False) -> DataFrame:
    """Inclusive running sum of ``value`` per key, in (bucket, *order) order.

    ``bucket`` names a column of ``df`` that is monotone in the order.
    Rows tied on the order (exact copies) get consecutive sums, or with
    ``peers`` all the same sum (that of the whole tie group), which does not
    depend on how the sort happens to place the copies.
    """
    keys = list(keys)
    tagged = df.withColumn("__v", value.cast("bigint"))
    per_bucket = tagged.groupBy(*keys, bucket).agg(F.sum("__v").alias("__bsum"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, bucket,
                                F.coalesce(F.sum("__bsum").over(before), F.lit(0)).alias("__boff"))
    joined = _with_bucket_values(tagged, offsets, keys, bucket)
    within = Window.partitionBy("__at").orderBy(*order)
    frame = (within.rangeBetween(Window.unboundedPreceding, Window.currentRow) if peers
             else within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (joined.withColumn(out, F.col("__boff") + F.sum("__v").over(frame))
            .drop("__v", "__boff", "__at"))


def arrival_rank(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                 out: str = "rn") -> DataFrame:
    """1-based position of each row within its key, in (bucket, *order) order."""
    return running_sum(df, keys, bucket, order, F.lit(1), out)


def previous_row(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                 cols: Sequence[str], out: str = "prev") -> DataFrame:
    """Struct ``out`` holding ``cols`` of the key's previous row in (bucket, *order) order.

    Null for a key's first row.  The first row of a bucket takes the last row
    of the key's nearest earlier bucket.
    """
    keys = list(keys)
    payload = F.struct(*[F.col(c) for c in cols])
    last = (df.groupBy(*keys, bucket)
            .agg(F.max_by(payload, F.struct(*[F.col(c) for c in order])).alias("__last")))
    by_bucket = Window.partitionBy(*keys).orderBy(bucket)
    carried = last.select(*keys, bucket, F.lag("__last").over(by_bucket).alias("__carry"))
    joined = _with_bucket_values(df, carried, keys, bucket)
    within = Window.partitionBy("__at").orderBy(*order)
    return (joined.withColumn(out, F.coalesce(F.lag(payload).over(within), F.col("__carry")))
            .drop("__carry", "__at"))


def next_row_where(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                   cond: Column, cols: Sequence[str], out: str = "next") -> DataFrame:
    """Struct ``out`` holding ``cols`` of the key's first *later* row, in
    (bucket, *order) order, on which ``cond`` holds; null if there is none.

    Rows are scanned in reverse order, so each window frame only grows and
    the search stays linear in the bucket size.  A bucket with no such row
    takes the first one of the key's nearest later bucket that has one.
    """
    keys = list(keys)
    hit = F.when(cond, F.struct(*[F.col(c) for c in cols]))
    # min_by skips rows whose ordering value is null, i.e. rows failing cond.
    first = (df.groupBy(*keys, bucket)
             .agg(F.min_by(hit, F.when(cond, F.struct(*[F.col(c) for c in order]))).alias("__first")))
    later_buckets = (Window.partitionBy(*keys).orderBy(F.col(bucket).desc())
                     .rowsBetween(Window.unboundedPreceding, -1))
    carried = first.select(*keys, bucket,
                           F.last("__first", ignorenulls=True).over(later_buckets).alias("__carry"))
    joined = _with_bucket_values(df, carried, keys, bucket)
    later_rows = (Window.partitionBy("__at").orderBy(*[F.col(c).desc() for c in order])
                  .rowsBetween(Window.unboundedPreceding, -1))
    return (joined.withColumn(out, F.coalesce(F.last(hit, ignorenulls=True).over(later_rows),
                                              F.col("__carry")))
            .drop("__carry", "__at"))


def prior_max(df: DataFrame, order: str, value: str, out: str,
              initial: Column | None = None, max_buckets: int = 1 << 18) -> DataFrame:
    """Greatest ``value`` among all rows with a strictly smaller integer ``order``.

    This is an event-time watermark replayed over arrival order.  Rows equal
    in ``order`` do not see each other.  The bucket maxima table has at most
    ``max_buckets`` rows by construction, so broadcasting it is safe; only the
    bounds of ``order`` are brought to the driver.
    """
    bounds = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df.withColumn(out, initial if initial is not None else F.lit(None).cast(df.schema[value].dataType))
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, math.ceil((hi - lo + 1) / max_buckets))
    tagged = df.withColumn("__b", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("bigint"))
    maxima = tagged.groupBy("__b").agg(F.max(value).alias("__bmax"))
    earlier = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.select("__b", F.max("__bmax").over(earlier).alias("__before"))
    joined = tagged.join(F.broadcast(prefix), "__b")
    within = (Window.partitionBy("__b").orderBy(F.col(order))
              .rangeBetween(Window.unboundedPreceding, -1))
    parts = [F.col("__before"), F.max(value).over(within)]
    if initial is not None:
        parts.append(initial)
    return joined.withColumn(out, F.greatest(*parts)).drop("__b", "__before")
