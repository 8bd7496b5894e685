"""Token ids of a corpus as Parquet files that can be read in part.

A folder holds ``tokens``, one row per document in the order of doc_id, and
``parts``, one row per part of that table with the number of ids before it.
Ids are a list column of its own encoding, so sizes and places are read without
them.  Row groups are short, and Parquet keeps the least and greatest value of
each page: a reader that wants some documents, or some stretch of the corpus,
skips the pages of all others.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tidemark.llm.batches import add_columns
from tidemark.llm.ordering import offsets
from tidemark.llm.words import Runs, totals

#: Documents of a row group and of a page.
GROUP_ROWS = 16_384
PAGE_ROWS = 1_024
#: Bytes of text that a task encodes at a time, about.
PART_BYTES = 1 << 23
#: Characters of the words that a Python worker remembers before it starts afresh.
REMEMBERED_CHARS = 1 << 23
#: New words that are encoded at a time; far more or fewer take longer.
LISTED_WORDS = 64
ADDED = "token_ids array<int>, n_tokens bigint, part int, part_start bigint"


class WordIds:
    """The token ids of words, each encoded once and remembered in one array.

    Tokens never reach across a space, so the ids of a text are those of what
    lies between its spaces.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
        self._model = Tokenizer.from_str(vocabulary)
        self._bar, = self._ids_of(["|"])[0].tolist()
        self._forget()

    def _ids_of(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self._model.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._chars = 0
        self._ids = Runs(np.int32)

    def _learn(self, words: list[str]) -> None:
        new = [w for w in words if w not in self._places]
        # Some words at a time, parted by bars, take less than half as long as one by one.
        barred = [w for w in new if "|" in w]
        plain = [w for w in new if "|" not in w] if barred else new
        listed = [" | ".join([*plain[i:i + LISTED_WORDS], ""]) for i in range(0, len(plain), LISTED_WORDS)]
        ids = np.concatenate([np.empty(0, np.int32), *self._ids_of(listed)])
        is_bar = ids == self._bar
        singly = self._ids_of(barred)
        sizes = np.concatenate([np.diff(np.flatnonzero(is_bar), prepend=-1) - 1, np.array([len(i) for i in singly], np.int64)])
        self._places.update(zip(chain(plain, barred), range(len(self._places), len(self._places) + len(new))))
        self._chars += sum(map(len, new))
        self._ids.append(np.concatenate([ids[~is_bar], *singly]), sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where those of each text end."""
        if self._chars > REMEMBERED_CHARS:
            self._forget()
        lists = pc.split_pattern(texts.fill_null(""), " ")
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        self._learn(distinct)
        places = np.fromiter(map(self._places.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        ids, sizes = self._ids.take(places)
        return ids, np.cumsum(totals(sizes, lists.value_lengths().to_numpy()))


@lru_cache(maxsize=2)
def _word_ids(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with about ``PART_BYTES`` of text at a time, or with one longer text."""
    for batch in batches:
        parts = np.cumsum(pc.binary_length(batch.column("text").fill_null("")).to_numpy(), dtype=np.int64) // PART_BYTES
        edges = [0, *(np.flatnonzero(np.diff(parts)) + 1), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def write(documents: DataFrame, vocabulary: str, folder: str, end_id: int = 1, encoding: str = "dictionary",
          group_rows: int = GROUP_ROWS, page_rows: int = PAGE_ROWS) -> None:
    """Encode ``documents`` (doc_id, text, and columns to keep beside the ids)
    and write them to the new folder ``folder``.

    ``vocabulary`` is the content of a tokenizers file whose tokens leave out
    white space.  Every document ends with ``end_id``;
    a null or empty text has no other id.  ``encoding`` is that of the ids:
    ``dictionary``, or ``delta`` for vocabularies too large for one.  Documents
    without doc_id come first; those that share one are ordered by a hash of their text.
    A column with the name of one that is written here is replaced.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"encoding {encoding!r} is neither 'dictionary' nor 'delta'")
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    added = StructType.fromDDL(ADDED)
    kept = [f for f in documents.schema if f.name not in (*added.names, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, done = _word_ids(shared.value), TaskContext.get().partitionId(), 0
        for batch in _parts(batches):
            ids, ends = words.encode(batch.column("text"))
            ids = np.insert(ids, ends, end_id)
            ends = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            new = [lists, pa.array(np.diff(ends)), pa.array(np.full(batch.num_rows, part, np.int32)), pa.array(done + ends[:-1])]
            done += int(ends[-1])
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], *new], names=[*[f.name for f in kept], *added.names])

    order = ["doc_id", F.xxhash64("text")]
    ordered = documents.repartitionByRange(*order).sortWithinPartitions(*order)
    (ordered.mapInArrow(run, StructType([*kept, *added])).write
     .option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary#token_ids.list.element", str(encoding == "dictionary").lower())
     .option("parquet.block.row.count.limit", group_rows)
     .option("parquet.page.row.count.limit", page_rows)
     .parquet(f"{folder}/tokens"))
    written = documents.sparkSession.read.parquet(f"{folder}/tokens")
    offsets(written, "part", F.col("n_tokens")).coalesce(1).write.parquet(f"{folder}/parts")


def read(spark: SparkSession, folder: str, wanted: Column | None = None) -> DataFrame:
    """The documents of ``folder``, or those ``wanted``, with ``start``: the
    number of ids before each.

    Columns that are not selected are not read, and conditions on doc_id rule
    out pages.
    """
    tokens = spark.read.parquet(f"{folder}/tokens")
    tokens = tokens if wanted is None else tokens.where(wanted)
    places = spark.read.parquet(f"{folder}/parts")
    return tokens.join(places, "part").withColumn("start", F.col("before") + F.col("part_start")).drop("part", "part_start", "before")


def read_stretch(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """(start, token_ids): the ids at the places from ``start`` to before
    ``end`` of the whole corpus, cut where documents or the stretch end."""
    before = F.col("before")
    parts = spark.read.parquet(f"{folder}/parts").agg(
        F.max(F.when(before <= start, F.col("part"))).alias("first"), F.max(F.when(before < end, F.col("part"))).alias("last")).first()
    # Parts are numbered in order, so row groups of all others are skipped.
    documents = read(spark, folder, F.col("part").between(parts["first"], parts["last"]))
    begin, stop = F.greatest("start", F.lit(start)), F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
    return documents.where(begin < stop).select(
        begin.alias("start"), F.slice("token_ids", (begin - F.col("start") + 1).cast("int"), (stop - begin).cast("int")).alias("token_ids"))


def add_checksums(tokens: DataFrame) -> DataFrame:
    """Add ``ids_crc32``: the CRC-32 of each document's ids as little-endian
    32-bit integers, to compare files with their source."""
    def compute(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        column = batch.column("token_ids")
        ids = column.values.to_numpy().astype("<i4", copy=False)
        ends = column.offsets.to_numpy()
        yield pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return add_columns(tokens, "ids_crc32 bigint", compute)
