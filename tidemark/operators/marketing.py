"""App-marketing counts per channel and behaviour.

The default window is one day sliding every five seconds, so each
event lies in 17,280 windows; the change-point form of
:func:`tidemark.operators.windows.sliding_counts` keeps the work
proportional to input plus output instead of input times fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import local_day, to_micros
from tidemark.operators.windows import sliding_counts


def counted_market_events(events: DataFrame, exclude: str | None = "uninstall") -> DataFrame:
    """Events with a known time whose behaviour is not exactly ``exclude`` (null kept)."""
    rows = events.where(F.col("ts").isNotNull())
    if exclude is not None:
        rows = rows.where(~F.col("behavior").eqNullSafe(exclude))
    return rows


def marketing_by_channel(events: DataFrame, size="1 day", slide="5 seconds") -> DataFrame:
    """``window_start, window_end, channel, behavior, cnt`` per sliding window."""
    counts = sliding_counts(counted_market_events(events), "ts", ["channel", "behavior"], size, slide)
    start = F.timestamp_micros(F.unix_micros(F.col("window_end")) - F.lit(to_micros(size)))
    return counts.select(start.alias("window_start"), "window_end", "channel", "behavior", "cnt")


def marketing_daily_totals(events: DataFrame, offset: str = "+08:00") -> DataFrame:
    """Per local day, channel and behaviour (uninstalls included): events and distinct users."""
    rows = counted_market_events(events, exclude=None)
    return (rows.groupBy(local_day(F.col("ts"), offset).alias("day"), "channel", "behavior")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


def install_retention(events: DataFrame) -> DataFrame:
    """Per channel of a user's first install: users who installed, and how many
    still have the app, as their last install or removal tells."""
    place = F.struct("ts", "seq")
    installed = F.col("behavior") == "install"
    users = (events.where(F.col("behavior").isin("install", "uninstall") & F.col("ts").isNotNull())
             .groupBy("user_id").agg(F.min_by("channel", F.when(installed, place)).alias("channel"),
                                     F.max_by("behavior", place).alias("last"), F.count_if(installed).alias("installs"))
             .where("installs > 0"))
    return (users.groupBy("channel").agg(F.count("*").alias("installers"), F.count_if(F.col("last") == "install").alias("retained"))
            .withColumn("retention", F.col("retained") / F.col("installers")))
