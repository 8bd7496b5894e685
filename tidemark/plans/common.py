"""Helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_output, read_table
from tidemark.sources.sinks import write_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def publish(spark: SparkSession, df: DataFrame, job: str, name: str,
            partition_by: str | None = None) -> DataFrame:
    """Write one of a job's tables, in a folder of this run, and return it read
    back; tables of earlier runs stay readable."""
    return write_table(df, new_output(spark, job, name), partition_by)
