"""Jobs over ad clicks and app-marketing events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import ads, marketing
from tidemark.plans.common import publish, table

CAP, OFFSET = 100, "+08:00"


def clicks(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "ad_clicks")


def cap_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    return ads.cap_ad_clicks(clicks(spark, root), CAP, "day", OFFSET)


def ad_blacklist_warnings(spark: SparkSession, root: str, job: str = "ad_blacklist_warnings") -> DataFrame:
    """Warnings, published to the job's side table and returned from it."""
    return publish(spark, ads.ad_blacklist_warnings(clicks(spark, root), CAP, OFFSET), job, "warnings")


def ad_blacklist_lifetime(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_blacklist_lifetime(clicks(spark, root), CAP)


def ad_clicks_by_province(spark: SparkSession, root: str) -> DataFrame:
    passed = ads.cap_ad_clicks(clicks(spark, root), CAP, "day", OFFSET)
    return ads.clicks_by_province(passed)


def ad_fraud_daily(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_fraud_daily(clicks(spark, root), CAP, OFFSET)


def marketing_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return marketing.marketing_by_channel(table(spark, root, "market_events"))


def marketing_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return marketing.marketing_daily_totals(table(spark, root, "market_events"), OFFSET)


def ad_attribution_job(spark: SparkSession, root: str, job: str = "ad_attribution_job") -> DataFrame:
    """Purchases per ad and local day, each credited to the buyer's last click
    of the past day that passed the cap."""
    purchases = table(spark, root, "user_behavior").where("behavior = 'buy' AND ts IS NOT NULL")
    credited = ads.credit_purchases(purchases, cap_ad_clicks(spark, root))
    return publish(spark, ads.purchases_per_ad(credited, OFFSET), job, "attribution")


def install_retention(spark: SparkSession, root: str) -> DataFrame:
    return marketing.install_retention(table(spark, root, "market_events"))
