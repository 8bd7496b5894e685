"""Event-time window counts kept by a stream and emitted when windows close.

A row's watermark is the greatest event time among rows that arrived before
it (delay 1 ms): it counts in one of its windows only if that window's end is
after that time.  Each micro-batch

1. lands its rows and replays the watermark over them in ``seq`` order,
   starting from the clock carried from earlier batches;
2. writes its *partial* aggregate per (window, key): a count, or the distinct
   values when the measure is a distinct count;
3. emits the windows that closed during the batch -- ends in
   ``(clock before, clock after]`` -- from the partials of all batches so far.
   No later row can reach a closed window, so each window is emitted once.

When the input ends, the windows still open are published.  The
partial of a batch is bounded by its distinct (window, key) pairs, not by its
rows, and the change-point form of :func:`range_counts` keeps wide fan-outs
(a day sliding every five seconds) proportional to input plus output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import first_window_end, floor_div, from_micros, last_window_end, to_micros
from tidemark.operators.arrival import prior_max
from tidemark.operators.windows import range_counts
from tidemark.streaming.engine import BATCH, BatchTables, Clock, stage


def _identity(df: DataFrame) -> DataFrame:
    return df


@dataclass
class WindowedCounts:
    """What to count: ``select`` picks the counted rows (after the watermark
    is known), ``keys`` group them, ``distinct`` switches to a distinct count
    of that column, ``finish`` shapes closed windows (a ranking, say)."""

    keys: Sequence[str]
    size: str
    slide: str
    select: Callable[[DataFrame], DataFrame] = _identity
    distinct: str | None = None
    finish: Callable[[DataFrame], DataFrame] = _identity
    prepare: Callable[[DataFrame, int, BatchTables], DataFrame] | None = field(default=None)

    @property
    def size_us(self) -> int:
        return to_micros(self.size)

    @property
    def slide_us(self) -> int:
        return to_micros(self.slide)

    def partial(self, rows: DataFrame) -> DataFrame:
        """Per (keys, window_end) partial of watermarked rows (``__prior`` in micros)."""
        ts = F.col("ts")
        first = first_window_end(ts, self.size_us, self.slide_us)
        after_prior = (floor_div(F.col("__prior"), self.slide_us) + 1) * F.lit(self.slide_us)
        lo = F.when(F.col("__prior").isNull(), first).otherwise(F.greatest(first, after_prior))
        hi = last_window_end(ts, self.size_us, self.slide_us)
        keys = list(self.keys)
        if self.distinct is None:
            return range_counts(rows, keys, lo, hi, self.slide_us)
        if self.size_us != self.slide_us:
            raise ValueError("distinct counts are kept for tumbling windows")
        return (rows.where(lo <= hi)
                .select(*keys, from_micros(hi).alias("window_end"), self.distinct).distinct())

    def combine(self, partials: DataFrame) -> DataFrame:
        keys = list(self.keys)
        if self.distinct is None:
            return partials.groupBy(*keys, "window_end").agg(F.sum("cnt").cast("bigint").alias("cnt"))
        return partials.groupBy(*keys, "window_end").agg(
            F.count_distinct(F.col(self.distinct)).cast("bigint").alias("cnt"))


class WindowedStream:
    """Runs a :class:`WindowedCounts` over micro-batches of one job."""

    def __init__(self, tables: BatchTables, spec: WindowedCounts):
        self.tables = tables
        self.spec = spec
        self.clock = Clock(tables)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = stage(self.tables, batch, batch_id)
        if self.spec.prepare is not None:
            rows = self.spec.prepare(rows, batch_id, self.tables)
        carried = self.clock.before(batch_id)
        now = self.clock.advance(batch_id, rows)
        rows = rows.withColumn("__ts_us", F.unix_micros(F.col("ts")))
        initial = F.lit(carried).cast("bigint") if carried is not None else None
        rows = prior_max(rows, "seq", "__ts_us", "__prior", initial=initial)
        counted = self.spec.select(rows.where(F.col("ts").isNotNull()))
        self.tables.write("partial", self.spec.partial(counted), batch_id)
        if now is None:
            return
        ends = F.unix_micros(F.col("window_end"))
        closing = ends <= F.lit(now)
        if carried is not None:
            closing = closing & (ends > F.lit(carried))
        closed = self.tables.read("partial", upto=batch_id).where(closing).drop(BATCH)
        self.tables.write("emitted", self.spec.finish(self.spec.combine(closed)), batch_id)

    def _flush(self) -> None:
        """Publish the windows still open once the input has ended."""
        partials = self.tables.read("partial")
        if partials is None:
            return
        now = self.clock.latest()
        still_open = partials.drop(BATCH)
        if now is not None:
            still_open = still_open.where(F.unix_micros(F.col("window_end")) > F.lit(now))
        self.tables.replace("open", self.spec.finish(self.spec.combine(still_open)))

    def result(self, ended: bool) -> DataFrame:
        """Every window that has closed; if the input has ``ended``, also those still open."""
        if ended:
            self._flush()
        parts = [df for df in (self.tables.read("emitted"), self.tables.read_plain("open") if ended else None) if df is not None]
        emitted = [p.drop(BATCH) if BATCH in p.columns else p for p in parts]
        out = emitted[0]
        for other in emitted[1:]:
            out = out.unionByName(other)
        return out
