"""Writers for published tables.

Every writer replaces what it owns (``overwrite``) so a rerun gives the same
folders instead of appending twice, and returns the table read back from
storage, which also cuts the lineage of what follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def route_outputs(df: DataFrame, tag_col: str, path: str) -> DataFrame:
    """Write one sub-folder per value of ``tag_col`` (``<path>/<tag_col>=<value>``),
    replacing earlier runs, and return ``tag_col, rows`` per folder written."""
    df.write.mode("overwrite").partitionBy(tag_col).parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)  # without rows there is no file to tell it
    return written.groupBy(tag_col).agg(F.count(F.lit(1)).alias("rows"))


def show(df: DataFrame, label: str | None = None, n: int | None = None) -> None:
    """Print every row, or the first ``n``, to the console, optionally under a
    label.  Values are separated by tabs; one partition is held at a time."""
    if label:
        print(f"== {label}")
    print(*df.columns, sep="\t")
    for row in (df if n is None else df.limit(n)).toLocalIterator():
        print(*row, sep="\t")


def show_stream(df: DataFrame, checkpoint: str, label: str | None = None, n: int | None = None,
                output_mode: str = "append", available_now: bool = False) -> StreamingQuery:
    """Print every micro-batch of a streaming ``df`` to the console under
    ``label`` and the batch id; returns the running query.

    ``checkpoint`` must be a folder only this query uses.  With
    ``available_now`` the query stops once everything present is printed.
    """
    def print_batch(batch: DataFrame, batch_id: int) -> None:
        show(batch, f"{label} batch {batch_id}" if label else f"batch {batch_id}", n)

    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(print_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
