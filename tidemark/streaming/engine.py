"""Micro-batch plumbing shared by the streaming jobs.

A streaming job reads its table with ``readStream`` (a declared schema, files
taken in landing order, ``maxFilesPerTrigger`` bounding each micro-batch) and
hands every micro-batch to ``foreachBatch``.  Everything a batch writes goes
to a folder named by its batch id, replacing that folder, so when Spark
re-runs a batch after a failure or a restart (it re-runs the last batch whose
commit was not recorded in the checkpoint) the rewrite is harmless: output is
exactly once although execution is at least once.

Files are assumed to land in arrival order, so every row of batch ``n`` comes
after every row of batches before ``n``; within a batch, arrival order is the
``seq`` column.  The carried *clock* (greatest event time seen so far) is one
row per batch, so the state a batch reads from its predecessors stays tiny.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import run_folder

BATCH = "batch"


def replay(spark: SparkSession, path: str, schema: StructType | None = None,
           max_files: int | None = None) -> DataFrame:
    """The Parquet table at ``path`` read as a stream with a declared schema.

    Without ``schema`` the schema is taken from the table's footers once, up
    front; the stream itself never infers.
    """
    declared = schema if schema is not None else spark.read.parquet(path).schema
    reader = spark.readStream.schema(declared)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if _is_file(spark, path):
        # A table stored as one file: the stream watches its folder for that name.
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class BatchTables:
    """Tables of one streaming job, each partitioned by the batch that wrote it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id`` of table ``name``, replacing an earlier attempt."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{BATCH}={int(batch_id)}")

    def finished(self, name: str, batch_id: int | str) -> bool:
        """Whether batch ``batch_id`` of table ``name`` has been written completely."""
        return _exists(self.spark, f"{self.path(name)}/{BATCH}={int(batch_id)}/_SUCCESS")

    def replace(self, name: str, df: DataFrame) -> None:
        """Write the unpartitioned table ``name`` anew (used for end-of-input flushes)."""
        df.write.mode("overwrite").parquet(self.path(name))

    def read(self, name: str, schema: StructType | None = None, before: int | None = None,
             upto: int | None = None) -> DataFrame | None:
        """Rows of table ``name`` (with a ``batch`` column), optionally only of
        batches ``< before`` or ``<= upto``; None while the table has no batch."""
        if not _exists(self.spark, self.path(name)):
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema.add(BATCH, "bigint"))
        df = reader.option("basePath", self.path(name)).parquet(self.path(name))
        if before is not None:
            df = df.where(F.col(BATCH) < F.lit(int(before)))
        if upto is not None:
            df = df.where(F.col(BATCH) <= F.lit(int(upto)))
        return df

    def read_plain(self, name: str) -> DataFrame | None:
        if not _exists(self.spark, self.path(name)):
            return None
        return self.spark.read.parquet(self.path(name))


class Clock:
    """Greatest event time (micros) seen up to each batch, one row per batch."""

    TABLE = "clock"

    def __init__(self, tables: BatchTables):
        self.tables = tables

    def before(self, batch_id: int) -> int | None:
        """Greatest ``ts`` of all rows of earlier batches (None at the start)."""
        df = self.tables.read(self.TABLE, before=batch_id)
        if df is None:
            return None
        row = df.agg(F.max("max_us").alias("m")).first()
        return None if row is None else row["m"]

    def advance(self, batch_id: int, rows: DataFrame, ts: str = "ts") -> int | None:
        """Record the clock after ``batch_id`` and return it."""
        prior = self.before(batch_id)
        mine = rows.agg(F.max(F.unix_micros(F.col(ts))).alias("m")).first()["m"]
        now = max([v for v in (prior, mine) if v is not None], default=None)
        self.tables.write(self.TABLE, self.tables.spark.createDataFrame(
            [(now,)], "max_us bigint"), batch_id)
        return now

    def latest(self) -> int | None:
        df = self.tables.read(self.TABLE)
        if df is None:
            return None
        return df.agg(F.max("max_us").alias("m")).first()["m"]


def stage(tables: BatchTables, batch: DataFrame, batch_id: int, name: str = "arrived") -> DataFrame:
    """Land a micro-batch durably and return it read back.

    Reading the landed copy cuts the batch's lineage, so a lost executor
    recomputes from the landed files, and the history of earlier batches is
    available to jobs that revisit it.
    """
    tables.write(name, batch, batch_id)
    return tables.spark.read.parquet(f"{tables.path(name)}/{BATCH}={int(batch_id)}")


def run(source: DataFrame, folder: str, handle: Callable[[DataFrame, int], None],
        query_name: str | None = None, conf: dict[str, str] | None = None, output_mode: str = "append") -> None:
    """Process everything available in ``source`` with ``handle(batch, id)``.

    The checkpoint lives in ``folder``; calling again with the same folder
    resumes after the last committed batch.  ``availableNow`` drains what has
    landed in bounded micro-batches and stops; a service would use a
    processing-time trigger instead.  ``conf`` are settings for this query alone.
    """
    writer = (source.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", f"{folder.rstrip('/')}/checkpoint")
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    settings = source.sparkSession.conf
    before = {key: settings.get(key, None) for key in conf or {}}
    try:
        for key, value in (conf or {}).items():
            settings.set(key, value)
        query = writer.start()  # takes a copy of the settings
    finally:
        for key, value in before.items():
            settings.unset(key) if value is None else settings.set(key, value)
    query.awaitTermination()


def job_folder(spark: SparkSession, job: str, folder: str | None) -> str:
    """The job's folder: the caller's (to resume a run) or a fresh one."""
    return folder.rstrip("/") if folder else run_folder(spark, job)
