"""Tumbling and sliding event-time window counts.

Windows are ``[start, end)``, aligned to the UTC epoch and named by their end.
An event at ``t`` lies in the windows ending at ``(floor(t/slide) + i) * slide``
for ``i = 1 .. size/slide``.

Small fan-outs use Spark's own ``window`` expression (an ``Expand`` inside
whole-stage codegen, then a partial and a final count).  Large fan-outs (a
day sliding every five seconds puts each event in 17,280 windows) would
multiply the input by the fan-out, so they use the *change-point* form:
each row adds +1 at its first window end and -1 one slide after its last; a
running sum over the net changes of each key gives the count at every change
point, and only the output rows are generated from it.  Work is proportional
to input plus output, whatever the fan-out.

Counts with very many keys are as many as the windows of all rows together.
:func:`spread_counts` therefore shuffles the rows before it expands them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import (first_window_end, floor_div, from_micros, last_window_end,
                                         to_micros, tumbling_end)
from tidemark.operators.arrival import null_safe_join

# Fan-outs up to this many windows per event use Spark's window expression.
EXPAND_LIMIT = 16
# Window steps per stretch of time, and rows per task, of ``spread_counts``.
STRETCH = 48
SPREAD_ROWS = 1 << 15
# Window steps per time bucket of the change-point form (about 3.8 days at 5 s).
CHANGE_BUCKET = 1 << 16


def _spans(df: DataFrame, keys: list[str], lo_us: Column, hi_us: Column, weight: Column | None) -> DataFrame:
    counted = F.lit(1) if weight is None else weight
    return df.select(*keys, lo_us.alias("__lo"), hi_us.alias("__hi"), counted.cast("bigint").alias("__n")).where("__lo <= __hi")


def range_counts(df: DataFrame, keys: Sequence[str], lo_us: Column, hi_us: Column,
                 step_us: int, out: str = "cnt", weight: Column | None = None) -> DataFrame:
    """Count rows per key and window end, where each row covers the ends
    ``lo_us, lo_us + step_us, ..., hi_us`` (micros; rows with ``lo > hi`` cover none).

    A row counts as ``weight``, 1 by default.  Returns ``keys..., window_end,
    out`` for every end with a positive count.
    """
    keys = list(keys)
    spans = _spans(df, keys, lo_us, hi_us, weight)
    changes = spans.select(*keys, F.explode(F.array(
        F.struct(F.col("__lo").alias("p"), F.col("__n").alias("d")),
        F.struct((F.col("__hi") + F.lit(step_us)).alias("p"), (-F.col("__n")).alias("d")),
    )).alias("__c"))
    net = (changes.groupBy(*keys, F.col("__c.p").alias("__p"))
           .agg(F.sum("__c.d").alias("__d"))
           .withColumn("__b", F.floor(F.col("__p") / F.lit(step_us * CHANGE_BUCKET)).cast("bigint")))
    # Running level and next change point per key, computed per time bucket:
    # a one-row-per-bucket table carries the level reached before the bucket
    # and the first point of the key's next bucket, so a key with a long
    # history spreads over many tasks and one join brings both back.
    by_bucket = Window.partitionBy(*keys).orderBy("__b")
    carry = (net.groupBy(*keys, "__b").agg(F.sum("__d").alias("__bd"), F.min("__p").alias("__first"))
             .select(*keys, "__b",
                     F.coalesce(F.sum("__bd").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                                F.lit(0)).alias("__off"),
                     F.lead("__first").over(by_bucket).alias("__later")))
    within = Window.partitionBy(*keys, "__b").orderBy("__p")
    level = F.col("__off") + F.sum("__d").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    levels = (null_safe_join(net, carry, keys + ["__b"])
              .select(*keys, "__p", level.alias("__level"),
                      F.coalesce(F.lead("__p").over(within), F.col("__later")).alias("__next"))
              .where(F.col("__level") > 0))
    ends = F.explode(F.sequence(F.col("__p"), F.col("__next") - F.lit(step_us), F.lit(step_us)))
    return (levels.select(*keys, ends.alias("__end"), F.col("__level").cast("bigint").alias(out))
            .select(*keys, from_micros(F.col("__end")).alias("window_end"), out))


def spread_tasks(rows: DataFrame) -> int:
    """How many tasks to deal ``rows`` to, so that none grows with their number."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows.count() / SPREAD_ROWS))


def spread_counts(df: DataFrame, keys: Sequence[str], lo_us: Column, hi_us: Column,
                  step_us: int, out: str = "cnt", weight: Column | None = None) -> DataFrame:
    """The result of :func:`range_counts` for rows that cover few ends and have very many keys.

    Ends are multiples of ``step_us``.  Rows are dealt by stretch of time and key
    to tasks whose number follows that of the rows, and expanded and counted
    there.  So no task grows with the table, and a busy key is in many of them.
    Each task has one range of time, so a window is in few of them, and a
    ranking of its keys leaves few rows to be shuffled.
    """
    keys = list(keys)
    width = step_us * STRETCH
    spans = _spans(df, keys, lo_us, hi_us, weight)
    stretches = F.explode(F.sequence(floor_div(F.col("__lo"), width), floor_div(F.col("__hi"), width)))
    dealt = spans.select("*", stretches.alias("__s")).repartitionByRange(spread_tasks(spans), "__s", *keys)
    ends = F.explode(F.sequence(F.greatest("__lo", F.col("__s") * width), F.least("__hi", (F.col("__s") + 1) * width - step_us), F.lit(step_us)))
    return (dealt.select(*keys, "__s", ends.alias("__end"), "__n").groupBy(*keys, "__s", "__end").agg(F.sum("__n").alias(out))
            .select(*keys, from_micros(F.col("__end")).alias("window_end"), out))


def sliding_counts(df: DataFrame, ts: str, keys: Sequence[str], size, slide,
                   out: str = "cnt", method: str = "auto") -> DataFrame:
    """Rows per key and sliding window; ``keys..., window_end, out``.

    ``method`` is 'expand' (Spark's window expression), 'changes' (the
    change-point form), 'spread' (:func:`spread_counts`, for very many keys and
    windows made of whole slides) or 'auto', which picks one of the first two by fan-out.
    """
    size_us, slide_us = to_micros(size), to_micros(slide)
    rows = df.where(F.col(ts).isNotNull())
    if method == "auto":
        method = "expand" if size_us // slide_us <= EXPAND_LIMIT else "changes"
    if method == "expand":
        win = F.window(ts, f"{size_us} microseconds", f"{slide_us} microseconds")
        return (rows.groupBy(win.alias("__w"), *keys).agg(F.count(F.lit(1)).alias(out))
                .select(*keys, F.col("__w.end").alias("window_end"), out))
    count = spread_counts if method == "spread" else range_counts
    return count(rows, keys, first_window_end(F.col(ts), size_us, slide_us),
                 last_window_end(F.col(ts), size_us, slide_us), slide_us, out)


def tumbling_counts(df: DataFrame, ts: str, keys: Sequence[str], size, out: str = "cnt") -> DataFrame:
    """Rows per key and tumbling window; ``keys..., window_end, out``."""
    size_us = to_micros(size)
    return (df.where(F.col(ts).isNotNull())
            .groupBy(tumbling_end(F.col(ts), size_us).alias("window_end"), *keys)
            .agg(F.count(F.lit(1)).alias(out)))
