"""Late data on the access log: the replayed watermark, lateness-aware URL
counts, late-request classes and the revisions late requests cause.

A parsed line's watermark is the greatest ``ts`` among parsed lines that
arrived earlier (smaller ``seq``, any method) minus ``delay``; the first line
has none.  A window has *fired* for a request when ``end - 1 ms`` is at or
before the request's watermark and has *expired* when ``end - 1 ms +
lateness`` is.  A request counts in the windows that have not expired.

Window ends are multiples of ``slide``, and a request's windows form a
contiguous range of ends, so every rule reduces to integer bounds on that
range and the counts come from :func:`tidemark.operators.windows.range_counts`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import (first_window_end, floor_div, from_micros, last_window_end,
                                         to_micros, tumbling_end)
from tidemark.operators.arrival import prior_max
from tidemark.operators.windows import range_counts

MS = 1_000


def with_watermark(parsed: DataFrame, delay="1 second", initial_us: Column | None = None) -> DataFrame:
    """Add ``watermark`` (timestamp, null for the first line) to parsed lines."""
    rows = parsed.withColumn("__ts_us", F.unix_micros(F.col("ts")))
    rows = prior_max(rows, "seq", "__ts_us", "__prior", initial=initial_us)
    wm = F.col("__prior") - F.lit(to_micros(delay))
    return rows.withColumn("watermark", from_micros(wm)).drop("__ts_us", "__prior")


def _smallest_end_after(bound_us: Column, slide_us: int) -> Column:
    """Smallest multiple of ``slide_us`` strictly greater than ``bound_us``."""
    return (floor_div(bound_us, slide_us) + 1) * F.lit(slide_us)


def window_bounds(requests: DataFrame, size="10 minutes", slide="5 seconds",
                  lateness="1 minute") -> DataFrame:
    """Add micros bounds: ``__first``/``__last`` window ends of each request,
    ``__lo`` the first end it still counts in, ``__fired_to`` the last end
    that has fired (ends up to it fired; below ``__lo`` expired)."""
    size_us, slide_us, late_us = to_micros(size), to_micros(slide), to_micros(lateness)
    wm = F.unix_micros(F.col("watermark"))
    first = first_window_end(F.col("ts"), size_us, slide_us)
    # counts iff end - 1ms + lateness > wm  <=>  end > wm - lateness + 1ms
    lo = F.when(wm.isNull(), first).otherwise(
        F.greatest(first, _smallest_end_after(wm - F.lit(late_us) + F.lit(MS), slide_us)))
    # fired iff end - 1ms <= wm  <=>  end <= wm + 1ms
    fired_to = F.when(wm.isNotNull(), floor_div(wm + F.lit(MS), slide_us) * F.lit(slide_us))
    return requests.select("*", first.alias("__first"),
                           last_window_end(F.col("ts"), size_us, slide_us).alias("__last"),
                           lo.alias("__lo"), fired_to.alias("__fired_to"))


def get_requests(parsed_with_wm: DataFrame, method: str = "GET") -> DataFrame:
    return parsed_with_wm.where(F.col("method") == method)


def url_counts_with_lateness(requests: DataFrame, size="10 minutes", slide="5 seconds",
                             lateness="1 minute") -> DataFrame:
    """``window_end, url, cnt`` counting each request in its unexpired windows."""
    bounded = window_bounds(requests, size, slide, lateness)
    return (range_counts(bounded, ["url"], F.col("__lo"), F.col("__last"), to_micros(slide))
            .select("window_end", "url", "cnt"))


def url_counts_when_fired(requests: DataFrame, size="10 minutes", slide="5 seconds",
                          lateness="1 minute") -> DataFrame:
    """``window_end, url, cnt`` as counted when each window fires, before any revision."""
    slide_us = to_micros(slide)
    bounded = window_bounds(requests, size, slide, lateness)
    not_fired = F.greatest(F.col("__lo"), F.col("__fired_to") + slide_us)
    return range_counts(bounded, ["url"], not_fired, F.col("__last"), slide_us).select("window_end", "url", "cnt")


def late_classes(requests: DataFrame, size="10 minutes", slide="5 seconds",
                 lateness="1 minute") -> DataFrame:
    """``seq, ts, url, watermark, class``: on_time, late_accepted, partial or dropped."""
    b = window_bounds(requests, size, slide, lateness)
    fired_any = F.col("__fired_to").isNotNull() & (F.col("__first") <= F.col("__fired_to"))
    expired_any = F.col("__lo") > F.col("__first")
    expired_all = F.col("__lo") > F.col("__last")
    cls = (F.when(~fired_any, "on_time").when(~expired_any, "late_accepted")
           .when(~expired_all, "partial").otherwise("dropped"))
    return b.select("seq", "ts", "url", "watermark", cls.alias("class"))


def late_events_hourly(classes: DataFrame, size="1 hour") -> DataFrame:
    """``window_end, class, requests`` per tumbling hour of the request's ts."""
    return (classes.groupBy(tumbling_end(F.col("ts"), to_micros(size)).alias("window_end"), "class")
            .agg(F.count(F.lit(1)).alias("requests")))


def url_count_revisions(requests: DataFrame, size="10 minutes", slide="5 seconds",
                        lateness="1 minute") -> DataFrame:
    """``seq, window_end, url, cnt`` for each request and each of its windows
    that has fired but not expired; ``cnt`` counts the window's counting
    requests with ``seq`` up to the revising one.

    Only requests of URLs with some revision are expanded to their counting
    windows, and only windows that are revision targets are kept (an equi-join
    on url and window end, balanced even for a hot URL).
    """
    slide_us = to_micros(slide)
    b = window_bounds(requests, size, slide, lateness)
    live = b.where(F.col("__lo") <= F.col("__last"))
    revising = (live.where(F.col("__fired_to").isNotNull() & (F.col("__lo") <= F.col("__fired_to")))
                .select("seq", "url", F.explode(F.sequence(
                    F.col("__lo"), F.least(F.col("__fired_to"), F.col("__last")), F.lit(slide_us))).alias("__end")))
    targets = revising.select("url", "__end").distinct()
    counting = (live.join(targets.select("url").distinct(), "url", "left_semi")
                .select(F.col("seq").alias("__cseq"), "url", F.explode(F.sequence(
                    F.col("__lo"), F.col("__last"), F.lit(slide_us))).alias("__end"))
                .join(targets, ["url", "__end"], "left_semi"))
    upto = (Window.partitionBy("url", "__end").orderBy("__cseq")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    running = counting.select("url", "__end", F.col("__cseq").alias("seq"),
                              F.count(F.lit(1)).over(upto).alias("cnt"))
    return (revising.join(running, ["url", "__end", "seq"])
            .select("seq", from_micros(F.col("__end")).alias("window_end"), "url",
                    F.col("cnt").cast("bigint").alias("cnt")))
