"""Plain text files as line tables, in batch or as a stream.

:func:`read_lines` gives the ``file_path, line_no, value`` layout the landed
feed parsers take, straight from ``.csv``/``.log`` files in a landing folder.
Line numbers count from 1 within a file, so each file is read whole by one
task (files are parallel, lines of one file are not); landing part files are
bounded in size, which keeps that task bounded too.  Without numbering the
files are split into blocks like any text scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _relative_path(root: str | None):
    path = F.col("_metadata.file_path")
    if root is None:
        return path
    # Paths come back as URIs (file:/..., s3a://...); drop everything up to the root folder.
    prefix = "^.*?" + re.escape(root.rstrip("/").split(":", 1)[-1].lstrip("/")) + "/"
    return F.regexp_replace(path, prefix, "")


def read_lines(spark: SparkSession, path: str, root: str | None = None, numbered: bool = True,
               streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows ``file_path, line_no, value`` (``file_path, value`` unless
    ``numbered``) for every line of the text files under ``path``.

    ``file_path`` is relative to ``root`` when given.  A final newline does
    not make an extra empty line; a carriage return before a newline is kept
    in ``value`` (the feed parsers drop it).  With ``streaming`` new files are
    picked up as they land, ``max_files_per_trigger`` at a time.
    """
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader = reader.format("text").option("wholetext", numbered).option("recursiveFileLookup", True)
    files = reader.load(path).select(_relative_path(root).alias("file_path"), "value")
    if not numbered:
        return files
    # Split the whole file on newlines; a trailing newline leaves one empty last piece.
    pieces = F.split(F.col("value"), "\n")
    trimmed = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return (files.select("file_path", F.posexplode(trimmed).alias("pos", "value"))
            .select("file_path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value"))
