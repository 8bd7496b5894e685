"""Streams whose results wait for the event-time clock.

The clock is the greatest event time that has arrived.  Such a stream has two
steps.  The first takes micro-batches in arrival order, leaves out rows that are
too far behind the clock, and lands the others.  The second reads what has
landed and keeps its state in Spark's state store, by key, with timers or closed
windows that free it.  A row is judged against every row before it, also those
of its own micro-batch, so results don't depend on where batches are cut.

Each landed batch is one micro-batch of the second step.  A landed batch is never
written twice, and the second step's own checkpoint tells what it has read, so a
stop at any point loses and repeats nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_div, from_micros, to_micros
from tidemark.operators.arrival import next_row_where, prior_max
from tidemark.streaming.engine import BATCH, BatchTables, Clock, replay, run

LANDED, EMITTED = "landed", "emitted"
#: Later than any event: when the input has ended, the clock passes everything.
END = {"ts": "2200-01-01 00:00:00", "ts_us": 7_258_118_400_000_000, "seq": 0, "event_type": "end of input"}
#: For timers that wait for the end of the input: a day before that.
INPUT_ENDS_MS = END["ts_us"] // 1000 - 86_400_000
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def follow(tables: BatchTables, name: str, change: Callable[[DataFrame], DataFrame], out: str,
           finish: Callable[[DataFrame], DataFrame] = lambda df: df, output_mode: str = "append") -> None:
    """Let a stream whose state Spark keeps read what table ``name`` has got since
    it last ran, and write what ``change`` makes of it to table ``out``.  With the
    output mode ``update`` that is the new state of each key that got rows."""
    rows = replay(tables.spark, tables.path(name), tables.read(name).schema)
    run(change(rows), f"{tables.folder}/{out}-state", lambda df, i: tables.write(out, finish(df), i), conf=_STATE_STORE,
        output_mode=output_mode)


class ClockedStream:
    """Lands rows with ``seq`` and ``ts`` and follows them with ``follow``.

    ``prepare`` takes a micro-batch whose column ``prior_us`` is the clock
    before each row and ``clock`` the one after the micro-batch, and returns the
    rows to land.  With a watermark on ``clock``, timers follow the clock and
    no row comes too late.
    ``follow`` takes the landed rows as a stream and returns what is to be
    emitted; ``finish`` shapes each of its micro-batches.
    """

    def __init__(self, tables: BatchTables, prepare: Callable[[DataFrame], DataFrame],
                 follow: Callable[[DataFrame], DataFrame], finish: Callable[[DataFrame], DataFrame] = lambda df: df):
        self.tables = tables
        self.prepare = prepare
        self.follow = follow
        self.finish = finish
        self.clock = Clock(tables)

    def run(self, source: DataFrame, end_row: dict | None = None) -> None:
        """Process what has arrived.  ``end_row`` tells that the input has ended:
        a last row, late enough to pass all that still waits."""
        run(source, self.tables.folder, self._land)
        if end_row is not None and self.clock.latest() is not None and not self.tables.finished(LANDED, "9" * 18):
            landed = self.tables.read(LANDED).drop(BATCH)
            last = landed.sparkSession.range(1).select(*[F.lit(end_row.get(f.name)).cast(f.dataType).alias(f.name) for f in landed.schema])
            self.tables.write(LANDED, last, int("9" * 18))
        if self.tables.read(LANDED) is not None:
            self._emit()

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        if not self.tables.finished(LANDED, batch_id):
            carried = self.clock.before(batch_id)
            now = self.clock.advance(batch_id, batch)
            rows = prior_max(batch.withColumn("ts_us", F.unix_micros("ts")), "seq", "ts_us", "prior_us",
                             initial=F.lit(carried).cast("bigint")).withColumn("clock", from_micros(F.lit(now).cast("bigint")))
            self.tables.write(LANDED, self.prepare(rows.where("ts IS NOT NULL")), batch_id)
        self._emit()

    def _emit(self) -> None:
        follow(self.tables, LANDED, lambda rows: self.follow(rows.drop(BATCH)), EMITTED, self.finish)

    def emitted(self) -> DataFrame:
        """All that was emitted, with the ``batch`` of the second step."""
        return self.tables.read(EMITTED)


def keep_within(delay: str) -> Callable[[DataFrame], DataFrame]:
    """Leave out rows more than ``delay`` behind the clock, and mark those that move it on."""
    def prepare(rows: DataFrame) -> DataFrame:
        first = F.col("prior_us").isNull()
        on_time = first | (F.col("ts_us") >= F.col("prior_us") - to_micros(delay))
        return rows.where(on_time).withColumn("moves_clock", first | (F.col("ts_us") > F.col("prior_us"))).drop("prior_us", "clock")

    return prepare


def add_passing(emitted: DataFrame, landed: DataFrame, at_us: str, out: str) -> DataFrame:
    """Add the least ``seq`` of a landed row later than ``at_us``: the row with
    which the clock passed that time; null if none did."""
    steps = landed.where("moves_clock").select(F.col("ts_us").alias("__time"), F.lit(0).alias("__kind"), F.col("seq").alias("__seq"))
    rows = emitted.withColumn("__time", F.col(at_us)).withColumn("__kind", F.lit(1))
    both = rows.unionByName(steps, allowMissingColumns=True).withColumn("__hour", floor_div(F.col("__time"), to_micros("1 hour")))
    found = next_row_where(both.withColumn("__all", F.lit(0)), ["__all"], "__hour", ["__time", "__kind"], F.col("__kind") == 0, ["__seq"], "__next")
    return found.where("__kind = 1").withColumn(out, F.col("__next.__seq")).select(*emitted.columns, out)
