"""Windows of items: what is shuffled, stored and read, on small made-up tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidemark.operators import ranking, traffic, windows
from tidemark.plans import shop

VIEWS = "item_id bigint, behavior string, ts timestamp, seq bigint"


def views(spark, n: int = 80):
    start = datetime(2024, 5, 1)
    return spark.createDataFrame([(i % 3, "pv", start + timedelta(minutes=7 * i), i) for i in range(n)], VIEWS)


def test_changelog_computes_each_ranking_once(spark):
    before, after = views(spark, 40), views(spark)
    changes = ranking.changelog(before, after)
    assert changes.where("is_add").count() == 40 and changes.count() == 40
    assert changes._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 2


@pytest.mark.parametrize("ranked", [
    lambda df: traffic.hot_items(df),
    lambda df: ranking.leaderboard_report(traffic.hot_items(df), "item_id"),
    lambda df: shop.hot_items_sql_over(df.sparkSession, df, view="made_up_views"),
])
def test_tasks_follow_the_number_of_views(spark, monkeypatch, ranked):
    monkeypatch.setattr(windows, "SPREAD_ROWS", 2)
    found = ranked(views(spark))
    assert ", 40), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_spread_counts_equal_expanded_ones(spark):
    # Views before 1970 as well, and a window that is no whole number of stretches.
    rows = views(spark).withColumn("ts", F.col("ts") - F.expr("make_interval(54, 4)"))
    count = lambda method: sorted(map(tuple, windows.sliding_counts(rows, "ts", ["item_id"], "1 hour", "5 minutes", method=method).collect()))
    assert count("spread") == count("expand")


def test_a_window_of_very_many_items_is_in_few_tasks(spark):
    rows = views(spark, 800).withColumn("item_id", F.col("seq"))
    counts = windows.sliding_counts(rows, "ts", ["item_id"], "1 hour", "5 minutes", method="spread")
    placed = counts.select("window_end", F.spark_partition_id().alias("task")).distinct()
    assert placed.groupBy("window_end").count().agg(F.max("count")).first()[0] <= 2


def test_a_task_gets_some_ten_thousand_views(spark):
    assert windows.spread_tasks(spark.range(1 << 20)) == 32


def test_report_takes_its_ranking_from_tasks_of_one_range_of_time(spark):
    report = ranking.leaderboard_report(traffic.hot_items(views(spark)), "item_id")
    assert "rangepartitioning(__s" in report._jdf.queryExecution().executedPlan().toString()
