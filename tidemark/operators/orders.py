"""Order life cycle: create-then-pay matching, timeouts and four-way status.

Only event types exactly 'create' and 'pay' with a known time take part.
Create-then-pay pairing searches each order's events per hour of event time
with a carry between hours, so even an order id repeated across a large
share of the rows is split over many tasks; the status per order is a
plain aggregate with map-side partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import to_micros
from tidemark.operators.patterns import match_followed_by

STATUSES = ("paid", "paid_late", "timeout", "pay_without_create")


def lifecycle_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type").isin("create", "pay") & F.col("ts").isNotNull())


def creates_with_next_pay(events: DataFrame, within="15 minutes",
                          order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Each create with the first pay after it in (ts, *order) order.

    Columns ``order_id, create_ts, pay_ts, tx_id, deadline, matched``; a
    create matches iff ``pay_ts - create_ts < within``.  Two creates may take
    the same pay; a pay with no earlier create yields nothing.
    """
    rows = match_followed_by(lifecycle_events(events), ["order_id"], F.col("event_type") == "create",
                             F.col("event_type") == "pay", within, order, carry=["ts", "tx_id"],
                             out="__next")
    deadline = F.timestamp_micros(F.unix_micros(F.col("ts")) + F.lit(to_micros(within)))
    return rows.select("order_id", F.col("ts").alias("create_ts"), F.col("__next.ts").alias("pay_ts"),
                       F.col("__next.tx_id").alias("tx_id"), deadline.alias("deadline"), "matched")


def orders_paid(events: DataFrame, within="15 minutes", order=("seq",)) -> DataFrame:
    """Matched creates: ``order_id, create_ts, pay_ts, tx_id``."""
    return (creates_with_next_pay(events, within, order).where("matched")
            .select("order_id", "create_ts", "pay_ts", "tx_id"))


def orders_timed_out(events: DataFrame, within="15 minutes", order=("seq",)) -> DataFrame:
    """Unmatched creates: ``order_id, create_ts, deadline``."""
    return (creates_with_next_pay(events, within, order).where(~F.col("matched"))
            .select("order_id", "create_ts", "deadline"))


def order_outcomes(events: DataFrame, within="15 minutes", order=("seq",)) -> DataFrame:
    """One row per create: status 'paid' with ``pay_ts`` or 'timeout' with ``deadline``."""
    rows = creates_with_next_pay(events, within, order)
    return rows.select(
        "order_id", F.when(F.col("matched"), "paid").otherwise("timeout").alias("status"),
        "create_ts", F.when(F.col("matched"), F.col("pay_ts")).alias("pay_ts"),
        F.when(~F.col("matched"), F.col("deadline")).alias("deadline"))


def order_status(events: DataFrame, timeout="15 minutes", grace="15 minutes") -> DataFrame:
    """``order_id, status, create_ts, pay_ts`` from each order's earliest create and pay.

    'paid' if ``0 <= gap < timeout``, 'paid_late' if ``timeout <= gap <
    timeout + grace``; otherwise a create gives 'timeout' and a pay gives
    'pay_without_create' (both rows when the order has both).
    """
    per_order = (lifecycle_events(events).groupBy("order_id")
                 .agg(F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("create_ts"),
                      F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("pay_ts")))
    gap = F.unix_micros(F.col("pay_ts")) - F.unix_micros(F.col("create_ts"))
    t_us, g_us = to_micros(timeout), to_micros(grace)
    statuses = (F.when(gap.isNotNull() & (gap >= 0) & (gap < t_us), F.array(F.lit("paid")))
                .when(gap.isNotNull() & (gap >= t_us) & (gap < t_us + g_us), F.array(F.lit("paid_late")))
                .otherwise(F.filter(F.array(
                    F.when(F.col("create_ts").isNotNull(), F.lit("timeout")),
                    F.when(F.col("pay_ts").isNotNull(), F.lit("pay_without_create"))),
                    lambda s: s.isNotNull())))
    return per_order.select("order_id", F.explode(statuses).alias("status"), "create_ts", "pay_ts")


def earliest_pay_tx(events: DataFrame) -> DataFrame:
    """``order_id, tx_id`` of each order's earliest pay by (ts, seq)."""
    pays = events.where((F.col("event_type") == "pay") & F.col("ts").isNotNull())
    return (pays.groupBy("order_id").agg(F.min(F.struct("ts", "seq", "tx_id")).alias("__p"))
            .select("order_id", F.col("__p.tx_id").alias("tx_id")))
