"""Jobs over order events and payment receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import orders, reconcile
from tidemark.plans.common import publish, table
from tidemark.session import new_output
from tidemark.sources.sinks import route_outputs


def order_events(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "order_events")


def pairs(spark: SparkSession, root: str, tolerance="5 seconds") -> DataFrame:
    pays = reconcile.earliest_pays(order_events(spark, root))
    receipts = reconcile.earliest_receipts(table(spark, root, "receipt_events"))
    return reconcile.paired(pays, receipts, tolerance)


def orders_paid(spark: SparkSession, root: str) -> DataFrame:
    return orders.orders_paid(order_events(spark, root))


def orders_timed_out(spark: SparkSession, root: str, job: str = "orders_timed_out") -> DataFrame:
    return publish(spark, orders.orders_timed_out(order_events(spark, root)), job, "timed_out")


def order_status(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_status(order_events(spark, root))


def order_outcome_folders(spark: SparkSession, root: str, job: str = "order_outcome_folders") -> DataFrame:
    """Order statuses written one folder per status; rows per folder returned."""
    return route_outputs(orders.order_status(order_events(spark, root)), "status",
                         new_output(spark, job, "by_status"))


def tx_matched(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.tx_matched(pairs(spark, root))


def tx_unmatched_pays(spark: SparkSession, root: str, job: str = "tx_unmatched_pays") -> DataFrame:
    return publish(spark, reconcile.tx_unmatched_pays(pairs(spark, root)), job, "unmatched_pays")


def tx_unmatched_receipts(spark: SparkSession, root: str, job: str = "tx_unmatched_receipts") -> DataFrame:
    return publish(spark, reconcile.tx_unmatched_receipts(pairs(spark, root)), job, "unmatched_receipts")


def tx_matched_by_id(spark: SparkSession, root: str) -> DataFrame:
    pays = reconcile.earliest_pays(order_events(spark, root))
    receipts = reconcile.earliest_receipts(table(spark, root, "receipt_events"))
    return reconcile.tx_matched_by_id(pays, receipts)


def order_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Each order status row with its earliest pay's transaction and whether
    that transaction was reconciled with a receipt."""
    events = order_events(spark, root)
    status = orders.order_status(events)
    tx = orders.earliest_pay_tx(events)
    matched = reconcile.tx_matched(pairs(spark, root)).select("tx_id", F.lit(True).alias("__m"))
    joined = status.join(tx, "order_id", "left").join(matched, "tx_id", "left")
    receipt = (F.when(F.col("__m"), "matched")
               .when(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""), "unmatched"))
    return joined.select("order_id", "status", "create_ts", "pay_ts", "tx_id", receipt.alias("receipt"))
