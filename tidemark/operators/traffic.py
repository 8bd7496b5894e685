"""Shop and web traffic: item and URL view counts, rankings, page views and
unique visitors.

Behaviour values are compared exactly ('pv', not 'PV' or 'pv '), as the
landed logs are; cleaning them would change the counts the jobs publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_div, local_day, to_micros, tumbling_end
from tidemark.operators.arrival import previous_row, running_sum
from tidemark.operators.ranking import top_n
from tidemark.operators.windows import EXPAND_LIMIT, sliding_counts

BEHAVIORS = ("pv", "cart", "fav", "buy")


def views(behavior: DataFrame, kind: str = "pv") -> DataFrame:
    """Rows of one exact behaviour with a known event time."""
    return behavior.where((F.col("behavior") == kind) & F.col("ts").isNotNull())


def _many_keys(size, slide) -> str:
    """How to count windows of items, of which there are very many."""
    slides, rest = divmod(to_micros(size), to_micros(slide))
    return "spread" if slides <= EXPAND_LIMIT and not rest else "auto"


def item_view_counts(behavior: DataFrame, size="1 hour", slide="5 minutes",
                     item: str = "item_id") -> DataFrame:
    """Views per item and sliding window: ``window_end, <item>, cnt``."""
    rows = views(behavior).where(F.col(item).isNotNull())
    method = _many_keys(size, slide) if item == "item_id" else "auto"
    return sliding_counts(rows, "ts", [item], size, slide, method=method).select("window_end", item, "cnt")


def ranked(counts: DataFrame, key: str, n: int, group=("window_end",), rank: str = "rank") -> DataFrame:
    """Rank ``key`` per group by ``cnt`` descending, then ``key`` ascending; keep ``n``."""
    return top_n(counts, list(group), [F.col("cnt").desc(), F.col(key).asc()], n, rank)


def hot_items(behavior: DataFrame, n: int = 5, size="1 hour", slide="5 minutes") -> DataFrame:
    """Top ``n`` viewed items per sliding window: ``window_end, rank, item_id, cnt``."""
    counts = item_view_counts(behavior, size, slide)
    return ranked(counts, "item_id", n).select("window_end", "rank", "item_id", "cnt")


def hot_categories(behavior: DataFrame, n: int = 5, size="1 hour", slide="5 minutes") -> DataFrame:
    """Top ``n`` viewed categories per sliding window: ``window_end, rank, category_id, cnt``."""
    counts = item_view_counts(behavior, size, slide, item="category_id")
    return ranked(counts, "category_id", n).select("window_end", "rank", "category_id", "cnt")


def hot_items_by_behavior(behavior: DataFrame, n: int = 5, size="1 hour", slide="5 minutes",
                          kinds=BEHAVIORS) -> DataFrame:
    """Top ``n`` items per sliding window for each behaviour kind."""
    rows = behavior.where(F.col("behavior").isin(*kinds) & F.col("ts").isNotNull()
                          & F.col("item_id").isNotNull())
    counts = sliding_counts(rows, "ts", ["behavior", "item_id"], size, slide, method=_many_keys(size, slide))
    return (ranked(counts, "item_id", n, group=("window_end", "behavior"))
            .select("window_end", "behavior", "rank", "item_id", "cnt"))


def page_views(behavior: DataFrame, size="1 hour") -> DataFrame:
    """Views per tumbling window: ``window_end, cnt``."""
    return (views(behavior).groupBy(tumbling_end(F.col("ts"), to_micros(size)).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def page_views_two_phase(behavior: DataFrame, buckets: int = 16, size="1 hour") -> DataFrame:
    """Page views counted under ``buckets`` spread keys per window, then summed.

    Spark's partial aggregation already combines map-side; the explicit
    spread additionally splits one window's final count over several tasks.
    """
    spread = F.pmod(F.xxhash64("seq", "user_id", "item_id"), F.lit(buckets))
    partial = (views(behavior)
               .groupBy(tumbling_end(F.col("ts"), to_micros(size)).alias("window_end"), spread.alias("__s"))
               .agg(F.count(F.lit(1)).alias("__n")))
    return partial.groupBy("window_end").agg(F.sum("__n").cast("bigint").alias("cnt"))


def unique_visitors(behavior: DataFrame, size="1 hour") -> DataFrame:
    """Exact distinct viewing users per tumbling window: ``window_end, cnt``."""
    return (views(behavior).groupBy(tumbling_end(F.col("ts"), to_micros(size)).alias("window_end"))
            .agg(F.count_distinct("user_id").alias("cnt")))


def unique_visitors_approx(behavior: DataFrame, size="1 hour", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewing users per window (fixed memory per window)."""
    return (views(behavior).groupBy(tumbling_end(F.col("ts"), to_micros(size)).alias("window_end"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_cnt")))


def hourly_traffic(behavior: DataFrame, size="1 hour") -> DataFrame:
    """Views, exact visitors and views per visitor per tumbling window, in one aggregate."""
    agg = (views(behavior).groupBy(tumbling_end(F.col("ts"), to_micros(size)).alias("window_end"))
           .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("visitors")))
    return agg.withColumn("views_per_visitor", F.when(
        F.col("visitors") > 0, F.col("views").cast("double") / F.col("visitors")))


def daily_active_buyers(behavior: DataFrame, offset: str = "+08:00") -> DataFrame:
    """Per local calendar day: purchases, distinct buyers, distinct items bought."""
    return (views(behavior, "buy").groupBy(local_day(F.col("ts"), offset).alias("day"))
            .agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"),
                 F.count_distinct("item_id").alias("items")))


def url_view_counts(requests: DataFrame, size="10 minutes", slide="5 seconds",
                    method: str = "GET") -> DataFrame:
    """Requests of one exact method per URL and sliding window: ``window_end, url, cnt``."""
    rows = requests.where(F.col("method") == method)
    return sliding_counts(rows, "ts", ["url"], size, slide).select("window_end", "url", "cnt")


def visitor_retention(behavior: DataFrame, offset: str = "+08:00") -> DataFrame:
    """Per cohort (the local day its users were first seen on) and number of days
    later: how many of its users came back, and their share.

    A user is gathered with the days of their visits, not with their events.
    """
    days = F.collect_set(local_day(F.col("ts"), offset))
    seen = (behavior.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .groupBy("user_id").agg(days.alias("days")).withColumn("cohort", F.array_min("days")))
    counts = (seen.select("cohort", F.explode("days").alias("day"))
              .groupBy("cohort", F.date_diff("day", "cohort").alias("days_later")).agg(F.count("*").alias("users")))
    size = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("users") / size)


def purchase_funnel(behavior: DataFrame, offset: str = "+08:00") -> DataFrame:
    """Per local day: users who viewed, filled a cart after a view, and bought after such a cart.

    A user bought if a cart lies between their first view and their last
    purchase, so no user's events have to be sorted.
    """
    at = F.struct("ts", "seq")
    of = lambda kind: F.when(F.col("behavior") == kind, at)
    events = (behavior.where(F.col("behavior").isin("pv", "cart", "buy") & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
              .select(local_day(F.col("ts"), offset).alias("day"), "user_id", "behavior", "ts", "seq"))
    visits = (events.groupBy("day", "user_id")
              .agg(F.min(of("pv")).alias("view"), F.max(of("cart")).alias("last_cart"), F.max(of("buy")).alias("last_buy"))
              .where(F.col("view").isNotNull()))
    carts = events.where("behavior = 'cart'").select(F.col("day").alias("cart_day"), F.col("user_id").alias("cart_user"), at.alias("cart"))
    bought = visits.where(F.col("last_buy") > F.col("view")).join(
        carts, (F.col("day") == F.col("cart_day")) & (F.col("user_id") == F.col("cart_user"))
        & (F.col("cart") > F.col("view")) & (F.col("cart") < F.col("last_buy")), "left_semi")
    stages = (visits.groupBy("day").agg(F.count("*").alias("viewed"), F.count_if(F.col("last_cart") > F.col("view")).alias("carted"))
              .join(bought.groupBy("day").agg(F.count("*").alias("bought")), "day", "left"))
    return stages.select("day", "viewed", "carted", F.coalesce("bought", F.lit(0)).alias("bought"))


def visits(requests: DataFrame, idle="30 minutes", time_bucket="1 hour") -> DataFrame:
    """Requests (seq, ts, ip, user_id, url) split into visits at pauses of ``idle``
    or more: visitor, start_ts, end_ts, requests, pages (different URLs), entry_url and exit_url.

    A visitor is a user, or an address where none is logged in.
    """
    visitor = F.when(F.col("user_id") == "-", F.col("ip")).otherwise(F.col("user_id"))
    order = ["ts", "seq"]
    rows = requests.select("seq", "ts", "url", visitor.alias("visitor"),
                           floor_div(F.unix_micros("ts"), to_micros(time_bucket)).alias("__b"))
    rows = previous_row(rows, ["visitor"], "__b", order, ["ts"], "__before")
    goes_on = F.unix_micros("ts") - F.unix_micros("__before.ts") < to_micros(idle)
    opens = F.when(goes_on, 0).otherwise(1)
    numbered = running_sum(rows, ["visitor"], "__b", order, opens, "__visit")
    place = F.struct(*order)
    return (numbered.groupBy("visitor", "__visit")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("requests"),
                 F.count_distinct("url").alias("pages"), F.min_by("url", place).alias("entry_url"),
                 F.max_by("url", place).alias("exit_url")).drop("__visit"))
