"""Payment-to-receipt reconciliation.

Pays are order events of type exactly 'pay' with a non-empty transaction id
and a known time; receipts are receipt events with a known time.  Each side
keeps its earliest row per transaction id by (ts, arrival order).  A pay and
a receipt with the same id match iff at most ``tolerance`` apart; a pair
further apart yields one leftover on each side.  Everything is one full
outer equi-join on ``tx_id`` of two tables that each hold one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import to_micros


def earliest_pays(order_events: DataFrame, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """``tx_id, order_id, pay_ts``: the earliest pay per transaction id."""
    pays = order_events.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull()
                              & (F.col("tx_id") != "") & F.col("ts").isNotNull())
    first = F.min(F.struct(F.col("ts"), *[F.col(c) for c in order], F.col("order_id")))
    return (pays.groupBy("tx_id").agg(first.alias("__p"))
            .select("tx_id", F.col("__p.order_id").alias("order_id"), F.col("__p.ts").alias("pay_ts")))


def earliest_receipts(receipts: DataFrame, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """``tx_id, pay_channel, receipt_ts``: the earliest receipt per transaction id."""
    first = F.min(F.struct(F.col("ts"), *[F.col(c) for c in order], F.col("pay_channel")))
    return (receipts.where(F.col("ts").isNotNull()).groupBy("tx_id").agg(first.alias("__r"))
            .select("tx_id", F.col("__r.pay_channel").alias("pay_channel"),
                    F.col("__r.ts").alias("receipt_ts")))


def paired(pays: DataFrame, receipts: DataFrame, tolerance="5 seconds") -> DataFrame:
    """Full outer join of earliest pays and receipts with a ``status`` per row:
    'matched', 'pay_only', 'receipt_only', or 'apart' (both sides, too far apart).

    ``tolerance=None`` matches on the id alone.
    """
    joined = pays.join(receipts, "tx_id", "full_outer")
    both = F.col("pay_ts").isNotNull() & F.col("receipt_ts").isNotNull()
    if tolerance is None:
        close = F.lit(True)
    else:
        diff = F.abs(F.unix_micros(F.col("receipt_ts")) - F.unix_micros(F.col("pay_ts")))
        close = diff <= F.lit(to_micros(tolerance))
    status = (F.when(both & close, "matched").when(both, "apart")
              .when(F.col("pay_ts").isNotNull(), "pay_only").otherwise("receipt_only"))
    return joined.withColumn("status", status)


def tx_matched(pairs: DataFrame) -> DataFrame:
    return (pairs.where(F.col("status") == "matched")
            .select("tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts"))


def tx_unmatched_pays(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("status").isin("pay_only", "apart")).select("tx_id", "order_id", "pay_ts")


def tx_unmatched_receipts(pairs: DataFrame) -> DataFrame:
    return (pairs.where(F.col("status").isin("receipt_only", "apart"))
            .select("tx_id", "pay_channel", "receipt_ts"))


def reconciliation(pairs: DataFrame) -> DataFrame:
    """Matched pairs and both kinds of leftovers in one table with ``status``
    'matched', 'pay_only' or 'receipt_only'; absent columns are null.

    A pair too far apart becomes one row of each leftover kind.
    """
    kinds = (F.when(F.col("status") == "apart", F.array(F.lit("pay_only"), F.lit("receipt_only")))
             .otherwise(F.array(F.col("status"))))
    rows = pairs.select("tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts",
                        F.explode(kinds).alias("kind"))
    keep_pay = F.col("kind") != "receipt_only"
    keep_receipt = F.col("kind") != "pay_only"
    return rows.select(
        "tx_id", F.when(keep_pay, F.col("order_id")).alias("order_id"),
        F.when(keep_pay, F.col("pay_ts")).alias("pay_ts"),
        F.when(keep_receipt, F.col("pay_channel")).alias("pay_channel"),
        F.when(keep_receipt, F.col("receipt_ts")).alias("receipt_ts"),
        F.col("kind").alias("status"))


def tx_matched_by_id(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per transaction id on either side: status, both sides and the gap in seconds."""
    pairs = paired(pays, receipts, tolerance=None)
    gap = F.when(F.col("status") == "matched",
                 F.unix_seconds(F.col("receipt_ts")) - F.unix_seconds(F.col("pay_ts")))
    return pairs.select("tx_id", "status", "order_id", "pay_ts", "pay_channel", "receipt_ts",
                        gap.cast("bigint").alias("gap_seconds"))
