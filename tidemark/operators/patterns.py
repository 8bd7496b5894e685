"""Two-event patterns per key, on event-time order (``ts``, then arrival).

* :func:`match_next` -- a row and the key's *immediately preceding* row
  form the pattern (nothing may lie between them).
* :func:`match_followed_by` -- a row and the key's first *later* row of the
  second kind form the pattern; other rows may lie between.

Both bound the pair by ``within`` (strictly less than).  Rows without a
time take no part.  The order-dependent step runs per (key, hour of ts)
with a carry between a key's hours (see :mod:`tidemark.operators.arrival`),
so one key holding a large share of the rows still splits into many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_div, to_micros
from tidemark.operators.arrival import next_row_where, previous_row

TIME_BUCKET = "1 hour"


def _bucketed(events: DataFrame, time_bucket) -> DataFrame:
    timed = events.where(F.col("ts").isNotNull())
    return timed.withColumn("__b", floor_div(F.unix_micros(F.col("ts")), to_micros(time_bucket)))


def _with_ts(cols: Sequence[str]) -> list[str]:
    return ["ts", *[c for c in cols if c != "ts"]]


def match_next(events: DataFrame, keys: Sequence[str], first: Column, second: Column,
               within="2 seconds", order: Sequence[str] = ("seq",), carry: Sequence[str] = ("ts",),
               out: str = "prev", time_bucket=TIME_BUCKET) -> DataFrame:
    """Rows on which ``second`` holds whose key's previous row in
    (ts, *order) order satisfies ``first`` and is less than ``within``
    earlier.  Struct ``out`` holds that row's ``carry`` columns (and ts)."""
    rows = _bucketed(events, time_bucket).withColumn("__first", F.coalesce(first, F.lit(False)))
    rows = previous_row(rows, keys, "__b", ["ts", *order], ["__first", *_with_ts(carry)], "__p")
    gap = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("__p.ts"))
    hit = F.coalesce(second, F.lit(False)) & F.coalesce(F.col("__p.__first"), F.lit(False)) \
        & (gap < F.lit(to_micros(within)))
    prev = F.struct(*[F.col(f"__p.{c}").alias(c) for c in _with_ts(carry)])
    return rows.where(hit).withColumn(out, prev).drop("__p", "__first", "__b")


def match_followed_by(events: DataFrame, keys: Sequence[str], first: Column, then: Column,
                      within="15 minutes", order: Sequence[str] = ("seq",),
                      carry: Sequence[str] = ("ts",), out: str = "next",
                      time_bucket=TIME_BUCKET) -> DataFrame:
    """Every row on which ``first`` holds, with struct ``out`` holding the
    ``carry`` columns (and ts) of the key's first later row, in (ts, *order)
    order, on which ``then`` holds (null if none), and boolean ``matched``:
    that row exists and lies less than ``within`` after this one.  Two
    ``first`` rows may take the same ``then`` row."""
    rows = _bucketed(events, time_bucket)
    rows = next_row_where(rows, keys, "__b", ["ts", *order], F.coalesce(then, F.lit(False)),
                          _with_ts(carry), out)
    gap = F.unix_micros(F.col(f"{out}.ts")) - F.unix_micros(F.col("ts"))
    return (rows.where(F.coalesce(first, F.lit(False))).drop("__b")
            .withColumn("matched", F.coalesce(gap < F.lit(to_micros(within)), F.lit(False))))
