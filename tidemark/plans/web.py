"""Jobs over the web access log: parsing, URL counts, late data, hot pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import lateness, ranking, traffic
from tidemark.plans.common import publish, table
from tidemark.session import new_output
from tidemark.sources.access_log import parse_access_log
from tidemark.sources.keyed_table import KeyedTable

DELAY, LATENESS = "1 second", "1 minute"


def ingest_access_log(spark: SparkSession, root: str, job: str = "ingest_access_log") -> DataFrame:
    """Typed requests; rejected lines go to the job's quarantine table."""
    parsed, rejects = parse_access_log(table(spark, root, "access_lines"))
    publish(spark, rejects, job, "quarantine")
    return parsed


def requests_with_watermark(spark: SparkSession, root: str) -> DataFrame:
    parsed, _ = parse_access_log(table(spark, root, "access_lines"))
    return lateness.get_requests(lateness.with_watermark(parsed, DELAY))


def url_view_counts(spark: SparkSession, root: str) -> DataFrame:
    parsed, _ = parse_access_log(table(spark, root, "access_lines"))
    return traffic.url_view_counts(parsed)


def url_counts_with_lateness(spark: SparkSession, root: str) -> DataFrame:
    return lateness.url_counts_with_lateness(requests_with_watermark(spark, root))


def hot_pages_from(counts: DataFrame, n: int = 3) -> DataFrame:
    return traffic.ranked(counts, "url", n).select("window_end", "rank", "url", "cnt")


def hot_pages(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return hot_pages_from(url_counts_with_lateness(spark, root), n)


def hot_pages_report(spark: SparkSession, root: str) -> DataFrame:
    return ranking.leaderboard_report(hot_pages(spark, root), "url")


def late_access_events(spark: SparkSession, root: str, job: str = "late_access_events") -> DataFrame:
    """Every GET request with its watermark and lateness class; dropped ones
    are also published as the late-data table."""
    classes = lateness.late_classes(requests_with_watermark(spark, root))
    published = publish(spark, classes, job, "classified")
    publish(spark, published.where(F.col("class") == "dropped"), job, "late_data")
    return published


def late_events_hourly(spark: SparkSession, root: str) -> DataFrame:
    classes = lateness.late_classes(requests_with_watermark(spark, root))
    return lateness.late_events_hourly(classes).select("window_end", "class", "requests")


def url_count_revisions(spark: SparkSession, root: str, job: str = "url_count_revisions",
                        path: str | None = None) -> DataFrame:
    """Revisions of URL counts by late requests, applied to the stored count
    table at ``path`` (new; by default among the job's tables)."""
    requests = requests_with_watermark(spark, root)
    revisions = publish(spark, lateness.url_count_revisions(requests), job, "revisions")
    counts = KeyedTable(spark, path or new_output(spark, job, "counts"), ["window_end", "url"], "window_end")
    counts.create(lateness.url_counts_when_fired(requests))
    counts.upsert(revisions.groupBy("window_end", "url").agg(F.max("cnt").alias("cnt")))
    return revisions


def hot_pages_backfill_job(spark: SparkSession, root: str, job: str = "hot_pages_backfill_job",
                           path: str | None = None, n: int = 3) -> DataFrame:
    """Places of the hot-pages ranking that change once all requests count,
    however late, with what was published there before.  The stored ranking at
    ``path`` (new; by default among the job's tables) is corrected."""
    ranking_table = KeyedTable(spark, path or new_output(spark, job, "ranking"), ["window_end", "rank"], "window_end")
    ranking_table.create(hot_pages(spark, root, n))
    published = ranking_table.read().select("window_end", "rank", F.col("url").alias("old_url"), F.col("cnt").alias("old_cnt"))
    corrected = hot_pages_from(url_view_counts(spark, root), n)
    same = F.col("url").eqNullSafe(F.col("old_url")) & F.col("cnt").eqNullSafe(F.col("old_cnt"))
    changes = publish(spark, corrected.join(published, ["window_end", "rank"], "left").where(~same), job, "changes")
    ranking_table.upsert(changes.select("window_end", "rank", "url", "cnt"))
    return changes


def web_visits_job(spark: SparkSession, root: str, job: str = "web_visits_job") -> DataFrame:
    """Where each visit to the site began and ended; lines that do not parse are quarantined."""
    return publish(spark, traffic.visits(ingest_access_log(spark, root, job)), job, "visits")
