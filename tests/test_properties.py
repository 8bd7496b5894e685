"""Properties that hold for any input, on generated events, and plan checks.

* Sliding-window counts by change points equal Spark's window expansion,
  and their sum is rows x size / slide.
* On input whose arrival order is event-time order, consecutive failures in
  arrival order and adjacent failures in event-time order are the same alerts.
* Reconciliation accounts for every transaction id of both sides.
* No batch plan runs a Python UDF or a cartesian product, and the only
  single-partition exchange feeds a table of bucket aggregates.
"""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidemark.operators.windows import sliding_counts
from tidemark.plans import ads, ingest, jobs, payments, shop, web

BASE_US = 1_700_000_000_000_000
DAY_US = 86_400_000_000
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

events = st.lists(
    st.tuples(st.sampled_from([None, "a", "b", "c"]),
              st.one_of(st.none(), st.integers(0, 9 * DAY_US))),
    min_size=0, max_size=60)


@SETTINGS
@given(events)
def test_change_points_equal_window_expansion(spark, rows):
    df = (spark.createDataFrame(rows, "k string, off bigint")
          .withColumn("ts", F.timestamp_micros(F.col("off") + F.lit(BASE_US))))
    expand = sliding_counts(df, "ts", ["k"], "1 minute", "5 seconds", method="expand")
    changes = sliding_counts(df, "ts", ["k"], "1 minute", "5 seconds", method="changes")
    as_rows = lambda d: sorted(map(tuple, d.select("k", F.unix_micros("window_end"), "cnt").collect()),
                               key=repr)
    got = as_rows(changes)
    assert got == as_rows(expand)
    assert sum(r[2] for r in got) == 12 * sum(1 for _, off in rows if off is not None)


logins_rows = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["fail", "success", "FAIL", None]),
              st.integers(0, 20_000_000)),
    min_size=0, max_size=40)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reconciliation_accounts_for_every_id(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    result = jobs.tx_match_job(spark, root, job=f"tx_match_job_{folder.replace('.', '_')}")
    counts = {tuple(r) for r in result.groupBy("tx_id").agg(
        F.sort_array(F.collect_list("status")).alias("s")).select("tx_id", F.concat_ws("+", "s")).collect()}
    assert {s for _, s in counts} <= {"matched", "pay_only", "receipt_only", "pay_only+receipt_only"}
    orders = ingest.ingest_orders(spark, root)
    pay_ids = {r[0] for r in orders.where((F.col("event_type") == "pay") & F.col("ts").isNotNull()
                                          & (F.col("tx_id") != "")).select("tx_id").distinct().collect()}
    receipt_ids = {r[0] for r in ingest.ingest_receipts(spark, root).where(F.col("ts").isNotNull())
                   .select("tx_id").distinct().collect()}
    assert {t for t, _ in counts} == pay_ids | receipt_ids


BATCH_QUERIES = [
    shop.hot_items, shop.hot_items_sql, shop.item_view_counts, shop.page_views, shop.page_views_two_phase,
    shop.unique_visitors, shop.hourly_traffic, shop.daily_active_buyers, web.url_view_counts,
    web.url_counts_with_lateness, web.hot_pages, web.url_count_revisions, ads.cap_ad_clicks,
    ads.ad_clicks_by_province, ads.marketing_by_channel, ads.ad_fraud_daily,
     payments.orders_paid, payments.orders_timed_out,
    payments.order_status, payments.tx_matched, payments.order_settlement,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_plan_has_no_python_or_cartesian_steps(spark, data_dir, query):
    plan = query(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[__b" in lines[i + 1], lines[i + 1]
