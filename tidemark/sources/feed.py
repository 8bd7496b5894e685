"""Message-queue frames (the Kafka source layout) into text records.

A frame has ``key, value`` (binary), ``topic, partition, offset, timestamp,
timestampType``.  Decoding keeps every record: bytes that are not valid
UTF-8 become U+FFFD, a null value stays null, and retried values at later
offsets stay separate rows.  Arrival order within a partition is ``offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.landing import LAYOUTS, rejection_reason, field_value, clean_line


def decode_frames(frames: DataFrame) -> DataFrame:
    """``partition, offset, broker_ts, value`` with ``value`` as UTF-8 text."""
    return frames.select(
        "partition", "offset", F.col("timestamp").alias("broker_ts"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"))


def parse_feed_records(records: DataFrame, feed: str = "behavior") -> DataFrame:
    """Decoded records with the feed's typed fields and a rejection ``reason``."""
    layout = LAYOUTS[feed]
    line = clean_line(F.coalesce(F.col("value"), F.lit("")))
    parts = F.split(line, ",", -1)
    typed = [field_value(parts, f).alias(f.name) for f in layout.fields]
    return records.select("*", *typed, rejection_reason(line, parts, layout).alias("reason"))


def read_kafka(spark: SparkSession, servers: str, topic: str, streaming: bool = True,
               starting_offsets: str = "earliest") -> DataFrame:
    """Frames of a Kafka topic; needs the Spark Kafka connector on the classpath."""
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
