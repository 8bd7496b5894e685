"""A stored table with one row per key, corrected in place.

The table is partitioned by the UTC day of a time column that is part of the
key, so a correction rewrites only the days that it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import local_day
from tidemark.session import run_folder
from tidemark.sources.sinks import write_table

DAY = "stored_day"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], time: str):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.time = time

    def _with_day(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(DAY, local_day(F.col(self.time), "+00:00"))

    def create(self, rows: DataFrame) -> None:
        """Store the first ``rows``; the folder must not exist."""
        self._with_day(rows).write.partitionBy(DAY).parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop(DAY)

    def upsert(self, changes: DataFrame) -> None:
        """Put ``changes``, one row per key, in place of the rows with their keys.

        The same changes applied again leave the table as it is.  New days are
        written aside first, then replace the old ones.
        """
        changes = write_table(self._with_day(changes), f"{run_folder(self.spark, 'upsert')}/changes")
        stored = self.spark.read.parquet(self.path)
        touched = stored.join(changes.select(DAY).distinct(), DAY, "left_semi")
        merged = touched.join(changes.select(*self.keys), self.keys, "left_anti").unionByName(changes)
        aside = write_table(merged, f"{run_folder(self.spark, 'upsert')}/days")
        (aside.repartition(DAY, F.pmod(F.xxhash64(*self.keys), F.lit(8))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(self.path))
