"""Ingestion jobs: landed files and message-queue frames into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.common import publish, table
from tidemark.sources import feed, landing
from tidemark.streaming.engine import BATCH, BatchTables, job_folder


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "landing_lines")


def ingest(spark: SparkSession, root: str, feed_name: str, job: str | None = None,
           fail_fast: bool = False) -> DataFrame:
    """Parsed rows of one landed feed; rejects go to the job's quarantine table
    (or raise on the first one with ``fail_fast``)."""
    parsed, rejects = landing.parse_feed(landing_lines(spark, root), feed_name)
    if fail_fast:
        landing.fail_on_reject(rejects)
    publish(spark, rejects, job or f"ingest_{feed_name}", "quarantine")
    return parsed


def ingest_behavior(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, "behavior")


def ingest_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, "ad_clicks")


def ingest_logins(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, "logins")


def ingest_orders(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, "orders")


def ingest_receipts(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, "receipts")


def landing_rejects(spark: SparkSession, root: str) -> DataFrame:
    return landing.landing_rejects(landing_lines(spark, root))


def feed_decode(spark: SparkSession, root: str) -> DataFrame:
    return feed.decode_frames(table(spark, root, "behavior_feed"))


def parsed_feed(spark: SparkSession, root: str, job: str) -> DataFrame:
    """Behaviour events parsed from the message-queue frames; failures are
    quarantined with partition, offset and reason."""
    checked = feed.parse_feed_records(feed.decode_frames(table(spark, root, "behavior_feed")))
    publish(spark, checked.where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", "value"), job, "quarantine")
    return checked.where(F.col("reason").isNull()).drop("reason")


def landing_load_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load landed files of all feeds into one typed table each, and report per
    file how many lines were loaded and rejected.

    The same ``folder`` continues an earlier run: only files that it has not
    loaded are read.  A load writes its typed rows and rejected lines first and
    its report last.  Without that the load doesn't count, and the next one
    takes its number and replaces what it left.
    """
    tables = BatchTables(spark, job_folder(spark, "landing_load_job", folder))
    lines = landing_lines(spark, root).where(landing.feed_of(F.col("file_path")).isin(*landing.LAYOUTS))
    report, load = tables.read("files"), 0
    if report is not None:
        load = report.agg(F.max(BATCH)).first()[0] + 1
        lines = lines.join(report.select("file_path"), "file_path", "left_anti")
    if report is None or not lines.isEmpty():
        parts = []
        for name in landing.LAYOUTS:
            parsed, rejects = landing.parse_feed(lines, name)
            for target, rows in ((name, parsed), (f"rejected_{name}", rejects)):
                tables.write(target, rows, load)
                written = spark.read.schema(rows.schema).parquet(f"{tables.path(target)}/{BATCH}={load}")
                loaded = target == name
                parts.append(written.select("file_path", F.lit(name).alias("feed"), F.lit(loaded).alias("loaded"),
                                            F.col("ts") if loaded else F.lit(None).cast("timestamp").alias("ts")))
        both = parts[0]
        for part in parts[1:]:
            both = both.unionByName(part)
        tables.write("files", both.groupBy("file_path", "feed").agg(
            F.count("*").alias("lines"), F.count_if("loaded").alias("loaded"), F.count_if(~F.col("loaded")).alias("rejected"),
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")), load)
    return tables.read("files").drop(BATCH)
