"""Ad clicks: click-fraud capping, blacklist warnings and province counts.

Per (user, ad) and local day, clicks are taken in arrival order; clicks 1 to
``cap`` pass, click ``cap + 1`` raises one warning and is dropped, later
clicks are dropped silently.  Earlier clicks stay counted, and the ban
covers one (user, ad), not the user.

One (user, ad) pair can hold a large share of all clicks, so the arrival
rank is computed with :func:`tidemark.operators.arrival.arrival_rank`, which
splits each key over buckets of arrival positions instead of ranking a whole
key inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_div, local_day, to_micros
from tidemark.operators.arrival import SEQ_BUCKET, arrival_rank, next_row_where, seq_bucket
from tidemark.operators.windows import sliding_counts

WARNING_TEXT = "Click ad over {cap} times today."


def ranked_clicks(clicks: DataFrame, reset: str | None = "day", offset: str = "+08:00",
                  order: tuple[str, ...] = ("seq",), bucket=None) -> DataFrame:
    """Clicks with a known time, their local ``day`` and arrival rank ``rn``
    within (user_id, ad_id[, day]).

    ``order`` names the arrival-order columns; ``bucket`` is a column that is
    monotone in that order (defaults to ranges of the first order column).
    """
    rows = clicks.where(F.col("ts").isNotNull()).withColumn("day", local_day(F.col("ts"), offset))
    rows = rows.withColumn("__bucket", bucket if bucket is not None else seq_bucket(order[0], SEQ_BUCKET))
    keys = ["user_id", "ad_id"] + (["day"] if reset == "day" else [])
    return arrival_rank(rows, keys, "__bucket", list(order), "rn").drop("__bucket")


def cap_ad_clicks(clicks: DataFrame, cap: int = 100, reset: str | None = "day",
                  offset: str = "+08:00", order: tuple[str, ...] = ("seq",), bucket=None) -> DataFrame:
    """Clicks that pass the cap, columns unchanged."""
    cols = clicks.columns
    ranked = ranked_clicks(clicks, reset, offset, order, bucket)
    return ranked.where(F.col("rn") <= cap).select(*cols)


def warnings_of(ranked: DataFrame, cap: int = 100, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Warning rows (click ``cap + 1`` of a key) of already ranked clicks."""
    return (ranked.where(F.col("rn") == cap + 1)
            .select("user_id", "ad_id", "day", "ts", *order,
                    F.lit(WARNING_TEXT.format(cap=cap)).alias("message")))


def ad_blacklist_warnings(clicks: DataFrame, cap: int = 100, offset: str = "+08:00",
                          order: tuple[str, ...] = ("seq",), bucket=None) -> DataFrame:
    """One row per (user_id, ad_id, day) over the cap, describing click ``cap + 1``."""
    return warnings_of(ranked_clicks(clicks, "day", offset, order, bucket), cap, order)


def ad_blacklist_lifetime(clicks: DataFrame, cap: int = 100) -> DataFrame:
    """Cap without daily reset: per (user_id, ad_id) over the cap, click ``cap + 1``
    with ``passed = cap`` and ``dropped`` = total clicks - cap."""
    ranked = ranked_clicks(clicks, reset=None)
    totals = (ranked.groupBy("user_id", "ad_id").agg(F.count(F.lit(1)).alias("__total"))
              .where(F.col("__total") > cap))
    first_dropped = ranked.where(F.col("rn") == cap + 1).select("user_id", "ad_id", "ts", "seq")
    return (first_dropped.join(totals, ["user_id", "ad_id"])
            .select("user_id", "ad_id", "ts", "seq", F.lit(cap).cast("bigint").alias("passed"),
                    (F.col("__total") - F.lit(cap)).cast("bigint").alias("dropped")))


def clicks_by_province(passed: DataFrame, size="1 hour", slide="5 seconds") -> DataFrame:
    """Passed clicks per province and sliding window: ``window_end, province, cnt``."""
    return sliding_counts(passed, "ts", ["province"], size, slide).select("window_end", "province", "cnt")


def ad_fraud_daily(clicks: DataFrame, cap: int = 100, offset: str = "+08:00") -> DataFrame:
    """Per (day, province): clicks, passed, dropped and warned (user, ad) pairs."""
    ranked = ranked_clicks(clicks, "day", offset)
    return (ranked.groupBy("day", "province")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count(F.when(F.col("rn") <= cap, 1)).alias("passed"),
                 F.count(F.when(F.col("rn") == cap + 1, 1)).alias("warned_pairs"))
            .select("day", "province", "clicks", "passed",
                    (F.col("clicks") - F.col("passed")).alias("dropped"), "warned_pairs"))


def credit_purchases(purchases: DataFrame, clicks: DataFrame, within: str = "24 hours") -> DataFrame:
    """``purchases`` (user_id, ts) with the ``ad_id`` of the user's last click
    at or before each, if less than ``within`` before; null without one.

    Of clicks at the same time the last to arrive counts.  Both tables are put
    in one order, from late to early, and searched per user and hour, so one
    busy user is spread over many tasks.
    """
    back = -F.unix_micros("ts")
    sides = purchases.select("user_id", "ts", F.lit(0).alias("__kind"), back.alias("__back"), F.lit(0).cast("bigint").alias("__arrival")).unionByName(
        clicks.where("ts IS NOT NULL").select("user_id", "ad_id", F.lit(1).alias("__kind"), back.alias("__back"), (-F.col("seq")).alias("__arrival")),
        allowMissingColumns=True)
    rows = next_row_where(sides.withColumn("__hour", floor_div(F.col("__back"), to_micros("1 hour"))), ["user_id"], "__hour",
                          ["__back", "__kind", "__arrival"], F.col("__kind") == 1, ["ad_id", "__back"], "__click")
    recent = F.col("__click.__back") - F.col("__back") < to_micros(within)
    return rows.where("__kind = 0").select("user_id", "ts", F.when(recent, F.col("__click.ad_id")).alias("ad_id"))


def purchases_per_ad(credited: DataFrame, offset: str = "+08:00") -> DataFrame:
    """``day, ad_id, purchases, buyers``; purchases without an ad have a null one."""
    return credited.groupBy(local_day(F.col("ts"), offset).alias("day"), "ad_id").agg(
        F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers"))
