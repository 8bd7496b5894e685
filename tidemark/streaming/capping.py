"""The daily click cap of a stream.

Each micro-batch ranks its own clicks per (user_id, ad_id, day) in ``seq``
order and lands their number per key.  A streaming sum keeps the clicks seen so
far in Spark's state store.  It gives the number before each micro-batch, which
is added to the ranks, and frees a count once a click of a later day has arrived.

A click counts however late it arrives.  For days that were over before its
micro-batch, the numbers landed earlier are added up instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import DAY_MICROS, from_micros, local_day, offset_micros
from tidemark.operators.ads import ranked_clicks, warnings_of
from tidemark.operators.arrival import null_safe_join
from tidemark.streaming.clocked import follow
from tidemark.streaming.engine import BATCH, BatchTables, Clock

KEYS = ["user_id", "ad_id", "day_end"]


class ClickCap:
    LANDED, SO_FAR = "clicks_per_batch", "clicks_so_far"

    def __init__(self, tables: BatchTables, cap: int = 100, offset: str = "+08:00"):
        self.tables = tables
        self.cap = cap
        self.offset = offset
        self.clock = Clock(tables)

    def _follow(self, rows: DataFrame) -> DataFrame:
        # Days end a day apart: all but the newest are behind this watermark.
        in_time = rows.where("NOT day_over").withWatermark("day_end", "1 day")
        return in_time.groupBy(*KEYS).agg(F.sum("seen").alias("so_far"), F.max(F.struct(BATCH, "seen")).alias("latest"))

    def _before(self, batch_id: int) -> DataFrame:
        """Clicks seen before micro-batch ``batch_id``, for the keys that it has and that had any."""
        follow(self.tables, self.LANDED, self._follow, self.SO_FAR, output_mode="update")
        before = self.tables.read(self.SO_FAR).where(F.col(f"latest.{BATCH}") == batch_id).select(
            *KEYS, (F.col("so_far") - F.col("latest.seen")).alias("before")).where("before > 0")
        landed = self.tables.read(self.LANDED, upto=batch_id)
        late = landed.where((F.col(BATCH) == batch_id) & F.col("day_over")).select(*KEYS)
        if late.isEmpty():
            return before
        earlier = landed.where(F.col(BATCH) < batch_id).select(*KEYS, "seen")
        return before.unionByName(null_safe_join(earlier, late, KEYS).groupBy(*KEYS).agg(F.sum("seen").alias("before")))

    def rank(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Clicks with a known time, their ``day`` and their rank ``rn`` over
        all batches so far; writes the batch's warnings."""
        carried = self.clock.before(batch_id)
        self.clock.advance(batch_id, clicks)
        day_end = from_micros((F.unix_date("day") + 1).cast("bigint") * DAY_MICROS - offset_micros(self.offset))
        if not self.tables.finished(self.LANDED, batch_id):
            # A watermark starts at 1970, so the state has no day that was over by then.
            day_over = F.unix_micros("day_end") <= max(carried or 0, 0)
            days = clicks.where("ts IS NOT NULL").withColumn("day", local_day(F.col("ts"), self.offset)).withColumn("day_end", day_end)
            self.tables.write(self.LANDED, days.groupBy(*KEYS).agg(F.count("*").alias("seen")).withColumn("day_over", day_over), batch_id)
        ranked = ranked_clicks(clicks, "day", self.offset, ("seq",)).withColumn("day_end", day_end)
        ranked = null_safe_join(ranked, self._before(batch_id), KEYS, "left")
        ranked = ranked.withColumn("rn", F.col("rn") + F.coalesce("before", F.lit(0))).drop("before", "day_end")
        self.tables.write("warnings", warnings_of(ranked, self.cap), batch_id)
        return ranked

    def warnings(self) -> DataFrame:
        return self.tables.read("warnings").drop(BATCH)
