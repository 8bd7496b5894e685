"""Whole jobs over landed files, the message-queue feed and the access log:
parse, quarantine, compute, and publish the main and side tables.

Landed lines have no sequence number; their arrival order is
(file_path, line_no), and the file is the coarse bucket of that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ads, lateness, logins, orders, reconcile, traffic
from tidemark.plans import shop, web
from tidemark.plans.common import publish, table
from tidemark.plans.ingest import ingest, parsed_feed
from tidemark.session import run_folder
from tidemark.sources.access_log import parse_access_log
from tidemark.sources.sinks import write_table

ARRIVAL = ("file_path", "line_no")


def ad_click_job(spark: SparkSession, root: str, cap: int = 100, job: str = "ad_click_job") -> DataFrame:
    parsed = ingest(spark, root, "ad_clicks", job)
    ranked = ads.ranked_clicks(parsed, "day", "+08:00", ARRIVAL, F.col("file_path"))
    # One written copy of the ranked clicks feeds both outputs.
    staged = write_table(ranked, f"{run_folder(spark, job)}/ranked")
    publish(spark, ads.warnings_of(staged, cap, ARRIVAL), job, "warnings")
    counts = ads.clicks_by_province(staged.where(F.col("rn") <= cap))
    return publish(spark, counts, job, "province_counts")


def login_fail_job(spark: SparkSession, root: str, job: str = "login_fail_job") -> DataFrame:
    parsed = ingest(spark, root, "logins", job)
    return publish(spark, logins.login_fail_bursts(parsed, order=ARRIVAL), job, "alerts")


def login_fail_advance_job(spark: SparkSession, root: str, job: str = "login_fail_advance_job") -> DataFrame:
    parsed = ingest(spark, root, "logins", job)
    alerts = logins.login_fail_pairs(parsed, order=ARRIVAL, bucket=F.col("file_path"))
    return publish(spark, alerts, job, "alerts")


def login_fail_pattern_job(spark: SparkSession, root: str, job: str = "login_fail_pattern_job") -> DataFrame:
    parsed = ingest(spark, root, "logins", job)
    return publish(spark, logins.login_fail_pattern(parsed, order=ARRIVAL), job, "alerts")


def order_timeout_pattern_job(spark: SparkSession, root: str, job: str = "order_timeout_pattern_job") -> DataFrame:
    parsed = ingest(spark, root, "orders", job)
    outcomes = write_table(orders.order_outcomes(parsed, order=ARRIVAL), f"{run_folder(spark, job)}/outcomes")
    publish(spark, outcomes.where(F.col("status") == "paid"), job, "paid")
    publish(spark, outcomes.where(F.col("status") == "timeout"), job, "timed_out")
    return outcomes


def order_status_job(spark: SparkSession, root: str, job: str = "order_status_job") -> DataFrame:
    parsed = ingest(spark, root, "orders", job)
    status = write_table(orders.order_status(parsed), f"{run_folder(spark, job)}/status")
    publish(spark, status.where(F.col("status") == "paid"), job, "paid")
    publish(spark, status.where(F.col("status") != "paid"), job, "side", partition_by="status")
    return status


def tx_match_job(spark: SparkSession, root: str, job: str = "tx_match_job") -> DataFrame:
    pays = reconcile.earliest_pays(ingest(spark, root, "orders", job + "_orders"), ARRIVAL)
    receipts = reconcile.earliest_receipts(ingest(spark, root, "receipts", job + "_receipts"), ARRIVAL)
    result = write_table(reconcile.reconciliation(reconcile.paired(pays, receipts)),
                         f"{run_folder(spark, job)}/result")
    publish(spark, result.where(F.col("status") == "matched"), job, "matched")
    publish(spark, result.where(F.col("status") == "pay_only"), job, "unmatched_pays")
    publish(spark, result.where(F.col("status") == "receipt_only"), job, "unmatched_receipts")
    return result


def hot_items_feed_job(spark: SparkSession, root: str, job: str = "hot_items_feed_job") -> DataFrame:
    events = parsed_feed(spark, root, job)
    return publish(spark, traffic.hot_items(events, 5), job, "ranking")


def hot_items_sql_job(spark: SparkSession, root: str, job: str = "hot_items_sql_job") -> DataFrame:
    parsed = ingest(spark, root, "behavior", job)
    return publish(spark, shop.hot_items_sql_over(spark, parsed, 5, view="landed_behavior"), job, "ranking")


def hot_pages_job(spark: SparkSession, root: str, job: str = "hot_pages_job") -> DataFrame:
    parsed, rejects = parse_access_log(table(spark, root, "access_lines"))
    publish(spark, rejects, job, "quarantine")
    requests = lateness.get_requests(lateness.with_watermark(parsed, web.DELAY))
    staged = write_table(requests, f"{run_folder(spark, job)}/requests")
    classes = lateness.late_classes(staged)
    publish(spark, classes.where(F.col("class") == "dropped"), job, "late_data")
    ranking = web.hot_pages_from(lateness.url_counts_with_lateness(staged), 3)
    return publish(spark, ranking, job, "ranking")


def page_view_job(spark: SparkSession, root: str, job: str = "page_view_job") -> DataFrame:
    parsed = ingest(spark, root, "behavior", job)
    return publish(spark, traffic.page_views(parsed).select("window_end", "cnt"), job, "page_views")


def unique_visitor_job(spark: SparkSession, root: str, job: str = "unique_visitor_job") -> DataFrame:
    parsed = ingest(spark, root, "behavior", job)
    return publish(spark, traffic.unique_visitors(parsed).select("window_end", "cnt"), job, "visitors")
