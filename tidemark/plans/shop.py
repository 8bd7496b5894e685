"""Jobs over the shop behaviour table: item rankings, page views, visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import to_micros
from tidemark.operators import ranking, stats, traffic
from tidemark.operators.windows import STRETCH, spread_tasks
from tidemark.plans.common import table

# Views are dealt by period and item before they are put in their windows,
# since windows of items are many more than views.
HOT_ITEMS_SQL_TEXT = """
WITH views AS (
  SELECT item_id, (floor((unix_micros(ts) - {size}L) / {slide}) + 1) * {slide} AS first_start,
         floor(unix_micros(ts) / {slide}) * {slide} AS last_start
  FROM {view} WHERE behavior = 'pv' AND ts IS NOT NULL AND item_id IS NOT NULL
), dealt AS (
  SELECT /*+ REPARTITION_BY_RANGE({tasks}, period, item_id) */ * FROM (
    SELECT *, explode(sequence(floor(first_start / {period}), floor(last_start / {period}))) AS period
    FROM views WHERE first_start <= last_start)
), windows AS (
  SELECT item_id, period, explode(sequence(greatest(first_start, period * {period}L),
                                           least(last_start, (period + 1) * {period}L - {slide}), {slide}L)) AS start
  FROM dealt
), counts AS (
  SELECT timestamp_micros(start + {size}L) AS window_end, item_id, count(*) AS cnt
  FROM windows GROUP BY item_id, period, start
)
SELECT window_end, item_id, cnt, row_num FROM (
  SELECT window_end, item_id, cnt,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id ASC) AS BIGINT) AS row_num
  FROM counts
) WHERE row_num <= {n}
"""


def behavior(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "user_behavior")


def item_view_counts(spark: SparkSession, root: str) -> DataFrame:
    return traffic.item_view_counts(behavior(spark, root))


def hot_items(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return traffic.hot_items(behavior(spark, root), n)


def hot_items_sql_over(spark: SparkSession, events: DataFrame, n: int = 5, view: str = "user_behavior",
                       size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Register ``events`` as a temporary view and rank items per window in SQL."""
    events.createOrReplaceTempView(view)
    return spark.sql(HOT_ITEMS_SQL_TEXT.format(view=view, n=int(n), size=to_micros(size), slide=to_micros(slide),
                                               period=STRETCH * to_micros(slide), tasks=spread_tasks(events)))


def hot_items_sql(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return hot_items_sql_over(spark, behavior(spark, root), n)


def hot_categories(spark: SparkSession, root: str) -> DataFrame:
    return traffic.hot_categories(behavior(spark, root))


def hot_items_by_behavior(spark: SparkSession, root: str) -> DataFrame:
    return traffic.hot_items_by_behavior(behavior(spark, root))


def hot_items_report(spark: SparkSession, root: str) -> DataFrame:
    return ranking.leaderboard_report(traffic.hot_items(behavior(spark, root), 5), "item_id")


def hot_items_changelog(spark: SparkSession, root: str, cutoff_seq: float | None = None) -> DataFrame:
    """Add and retract rows turning the ranking of rows up to ``cutoff_seq``
    (default: the median seq) into the ranking of all rows."""
    rows = behavior(spark, root)
    cutoff = stats.exact_median(rows, "seq") if cutoff_seq is None else cutoff_seq
    before = traffic.hot_items(rows.where(F.col("seq") <= F.lit(cutoff)), 5)
    after = traffic.hot_items(rows, 5)
    return ranking.changelog(before, after)


def page_views(spark: SparkSession, root: str) -> DataFrame:
    return traffic.page_views(behavior(spark, root)).select("window_end", "cnt")


def page_views_two_phase(spark: SparkSession, root: str, buckets: int = 16) -> DataFrame:
    return traffic.page_views_two_phase(behavior(spark, root), buckets).select("window_end", "cnt")


def unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    return traffic.unique_visitors(behavior(spark, root)).select("window_end", "cnt")


def unique_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    return traffic.unique_visitors_approx(behavior(spark, root)).select("window_end", "approx_cnt")


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    return traffic.hourly_traffic(behavior(spark, root)).select(
        "window_end", "views", "visitors", "views_per_visitor")


def daily_active_buyers(spark: SparkSession, root: str) -> DataFrame:
    return traffic.daily_active_buyers(behavior(spark, root)).select("day", "purchases", "buyers", "items")


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    return traffic.visitor_retention(behavior(spark, root))


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    return traffic.purchase_funnel(behavior(spark, root))
