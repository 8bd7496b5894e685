"""Adding columns that Python computes from Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Rows that Python turns into objects at a time.
SLICE_ROWS = 256
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_batches_small(spark: SparkSession, size: int = 4 << 20) -> None:
    """Like ``small_batches``, for results that are computed later: the setting
    stays for the session, unless the session has one of its own."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(size))


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Within this block, Spark hands Python at most about ``size`` bytes at a
    time, however long the rows are; Spark's own limit is sixteen times that."""
    before = spark.conf.get(_BATCH_BYTES, None)
    spark.conf.set(_BATCH_BYTES, str(size))
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES) if before is None else spark.conf.set(_BATCH_BYTES, before)


@contextmanager
def removing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark removes the shuffle files of a query as soon as it
    ends; else they stay until the driver's garbage is collected."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


_models: list[Callable] = []
_stage: list[int] = []


def kept_for_stage(maxsize: int) -> Callable[[Callable], Callable]:
    """Like ``lru_cache``, for models that the tasks of a stage share in a Python
    worker: it forgets them when it gets a task of another stage."""
    def keep(make: Callable) -> Callable:
        _models.append(lru_cache(maxsize=maxsize)(make))
        return _models[-1]

    return keep


def releasing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches of a task.  After the last, memory that is free goes back to
    the system: a Python worker stays, also while its executor runs other jobs.
    Before the first, models of earlier stages are dropped."""
    stage = [TaskContext.get().stageId()]
    if _stage != stage:
        _stage[:] = stage
        for model in _models:
            model.cache_clear()
    yield from batches
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in releasing(batches):
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def add_columns(df: DataFrame, columns: str,
                compute: Callable[[pa.RecordBatch], Iterable[pa.Array]]) -> DataFrame:
    """``df`` with the columns of the DDL string ``columns`` added, computed
    batch by batch.

    A column of ``df`` with the name of a new one is replaced.  Rows are
    neither moved between tasks nor gathered: a task holds one batch at a time.
    """
    added = StructType.fromDDL(columns)
    kept = [f for f in df.schema if f.name not in added.names]
    names = [f.name for f in kept] + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            old = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*old, *compute(batch)], names=names)

    return df.mapInArrow(run, StructType([*kept, *added]))


def texts_of(batch: pa.RecordBatch, column: str) -> list[str | None]:
    return batch.column(column).to_pylist()
