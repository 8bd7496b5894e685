"""Drawing the documents that are most like a target, by hashed n-grams.

Every run of one to three words falls into a bucket.  What a bucket is worth
follows from how often it occurs in the target and in the documents; a
document weighs what its runs are worth together.  Documents are then drawn by
weight, with noise of its own for each, so that a draw is random but repeatable.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import add_columns, texts_of
from tidemark.llm.ordering import offsets
from tidemark.session import run_folder

BUCKETS = 10_000

# Letters and digits of ASCII, the former in lower case, and all other
# characters stay; what stands between words becomes a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_RUNS = regex.compile(rb"(?<![^ ])([^ ]++)( [^ ]++)?( [^ ]++)?(?![^ ])")


def run_hashes(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words in a text, and the CRC-32 of every run of one to
    three of them, joined by single spaces."""
    words = b" ".join((text or "").encode().translate(_WORD_BYTES).split())

    def each() -> Iterator[int]:
        for found in _RUNS.finditer(words, overlapped=True):
            hashed = 0
            for word in found.groups():
                if word is None:
                    break
                hashed = zlib.crc32(word, hashed)  # goes on from the shorter run
                yield hashed

    return words.count(b" ") + 1 if words else 0, np.fromiter(each(), np.uint32)


def _with_buckets(documents: DataFrame, buckets: int) -> DataFrame:
    def compute(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        words, runs = zip(*map(run_hashes, texts_of(batch, "text")))
        yield pa.array(words, pa.int64())
        ends = np.cumsum([0, *map(len, runs)])
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((np.concatenate(runs) % buckets).astype(np.int32)))

    return add_columns(documents, "n_words bigint, runs array<int>", compute).drop("text")


def _counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; only ``buckets`` rows leave Spark."""
    counts = np.zeros(buckets)
    for bucket, n in hashed.select(F.explode("runs").alias("run")).groupBy("run").count().collect():
        counts[bucket] = n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one run in each bucket adds to a document's weight, in thousandths
    of the logarithm of how much more usual it is in the target."""
    all_documents, all_target = documents.sum() + len(documents), target.sum() + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def rank(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
         seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for each of ``documents``.

    Both tables have a column ``text``.  ``rank`` counts from 1 and is null for
    documents that are not drawn.  Of those with ``least_words`` or more words,
    ``percent`` in 100 are drawn, rounded down: the highest scores, equal ones
    by doc_id.  A null text has no words and weighs nothing.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "target-sampling")
    _with_buckets(documents.select("doc_id", "text"), buckets).write.parquet(f"{folder}/runs")
    hashed = spark.read.parquet(f"{folder}/runs")
    worth = gains(_counts(hashed, buckets), _counts(_with_buckets(target.select("text"), buckets), buckets))

    def compute(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        runs = batch.column("runs")
        ends = runs.offsets.to_numpy()
        sums = np.concatenate([[0], np.cumsum(worth[runs.values.to_numpy()[ends[0]:ends[-1]]])])
        yield pa.array(np.diff(ends), pa.int64())
        yield pa.array(np.diff(sums[ends - ends[0]]), pa.int64())

    # Noise of a Gumbel distribution turns the highest scores into a weighted draw.
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(even)))
    able = F.col("n_words") >= least_words
    scored = add_columns(hashed, "n_features bigint, weight bigint", compute).withColumn("score", score)
    order = [able.desc(), F.desc("score"), F.asc("doc_id")]
    # An increasing id is the part of a row and its place there.
    (scored.select("doc_id", "n_words", "n_features", "weight", "score").repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)).write.parquet(f"{folder}/ordered"))
    ordered = spark.read.parquet(f"{folder}/ordered")
    drawn = percent * ordered.where(able).count() // 100
    place = F.col("before") + F.col("place").bitwiseAND(F.lit(2 ** 33 - 1)) + 1
    return (ordered.join(offsets(ordered, "part", F.lit(1)), "part")
            .select("doc_id", "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank")))


def sample(documents: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents, all columns kept; ``options`` are those of ``rank``."""
    drawn = rank(documents, target, **options).where("rank IS NOT NULL")
    return documents.join(drawn.select("doc_id"), "doc_id", "left_semi").select(*documents.columns)
