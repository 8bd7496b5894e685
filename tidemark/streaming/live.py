"""Rankings pushed before their windows close, as add and retract rows.

Every micro-batch adds its counts per key and span of windows, recomputes the
top ``n`` of each window the batch touched from the partials of all batches
so far, and compares it with the window's previous ranking: rows that left
are retracted (``is_add`` false), rows that entered or changed count are
added.  A dashboard applying the rows in batch order always shows the
ranking of everything that has arrived.  Work per batch is bounded by the
windows it touches, never by the whole history of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_div, from_micros
from tidemark.operators import ranking, traffic
from tidemark.operators.windows import EXPAND_LIMIT, range_counts, spread_counts
from tidemark.streaming.engine import BATCH, BatchTables, stage


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` appear in ``keys_df`` (null matches null)."""
    renamed = keys_df.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    return df.join(renamed, [df[k].eqNullSafe(renamed[f"__k_{k}"]) for k in keys], "left_semi")


class LiveRanking:
    def __init__(self, tables: BatchTables, key: str, n: int, size_us: int, slide_us: int):
        self.tables = tables
        self.key = key
        self.n = n
        self.size_us = size_us
        self.slide_us = slide_us

    def _counts(self, spans: DataFrame) -> DataFrame:
        count = spread_counts if self.size_us // self.slide_us <= EXPAND_LIMIT else range_counts
        return count(spans, [self.key], F.col("lo_us"), F.col("hi_us"), self.slide_us, weight=F.col("cnt"))

    def _touched(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Spans of all batches so far that can count in a window of this one, and its windows."""
        mine = self.tables.read("partial", upto=batch_id)
        ends = F.explode(F.sequence("lo_us", "hi_us", F.lit(self.slide_us)))
        touched = mine.where(F.col(BATCH) == batch_id).select("lo_us", "hi_us").distinct().select(ends.alias("end_us")).distinct()
        # A span is shorter than a window, so it begins in the period of each of its ends or in the one before.
        period = floor_div(F.col("end_us"), self.size_us)
        periods = touched.select(F.explode(F.array(period, period - 1)).alias("period")).distinct()
        near = semi_join(mine.withColumn("period", floor_div(F.col("lo_us"), self.size_us)), periods, ["period"])
        return near.drop(BATCH, "period"), touched.select(from_micros(F.col("end_us")).alias("window_end"))

    def update(self, rows: DataFrame, lo_us: Column, hi_us: Column, batch_id: int) -> None:
        """Count ``rows`` in the window ends ``lo_us .. hi_us`` and publish ranking changes."""
        spans = rows.select(self.key, lo_us.alias("lo_us"), hi_us.alias("hi_us")).where("lo_us <= hi_us")
        self.tables.write("partial", spans.groupBy(self.key, "lo_us", "hi_us").agg(F.count("*").alias("cnt")), batch_id)
        spans, touched = self._touched(batch_id)
        counts = semi_join(self._counts(spans), touched, ["window_end"])
        after = traffic.ranked(counts, self.key, self.n).select("window_end", "rank", self.key, "cnt")
        after = stage(self.tables, after, batch_id, "ranking")
        earlier = self.tables.read("ranking", before=batch_id)
        if earlier is None:
            before = after.limit(0)
        else:
            versions = semi_join(earlier, touched, ["window_end"])
            newest = F.max(BATCH).over(Window.partitionBy("window_end"))
            before = (versions.withColumn("__newest", newest)
                      .where(F.col(BATCH) == F.col("__newest")).drop(BATCH, "__newest"))
        changes = ranking.changelog(before, after)
        self.tables.write("changes", changes, batch_id)

    def changes(self) -> DataFrame:
        """All published changes with the ``batch`` that published them."""
        return self.tables.read("changes")
