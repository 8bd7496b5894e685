"""From raw documents to token ids: the steps that make a training corpus.

``STAGES`` lists them in order.  Each takes the documents that the one before
has kept, as read back from storage, and returns documents with the same
columns; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, decontaminate, language, near_copies, secret_scan
from tidemark.llm.batches import keep_batches_small
from tidemark.llm.jobs import RANK_FILE
from tidemark.llm.joins import sized
from tidemark.session import read_table, run_folder


def _without(spark: SparkSession, documents: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Documents whose doc_id is not among ``ids``; those without one stay."""
    folder = run_folder(spark, name)
    ids.select("doc_id").distinct().write.parquet(folder)
    return documents.join(sized(spark.read.parquet(folder)), "doc_id", "left_anti").select(*documents.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, and those whose language is in doubt."""
    keep_batches_small(spark)
    # The other columns travel as one, so none is lost to a verdict of its name.
    rows = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    found = language.identify(rows, language.learn(docs)).where("confident")
    return found.select(*["text" if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near copies."""
    groups = near_copies.link(docs)
    return _without(spark, docs, groups.where("doc_id <> component_id"), "near-copies-dropped")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ten words or more of a benchmark
    item.  Shorter items occur in ordinary text and drop nothing."""
    items = read_table(spark, sf_dir, "benchmark").where(F.size(decontaminate.words(F.col("text"))) >= decontaminate.SPAN)
    hits = decontaminate.find_hits(docs, items)
    return _without(spark, docs, hits.where("contaminated"), "contaminated-dropped")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind; every document stays."""
    keep_batches_small(spark)
    masked = secret_scan.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    keep_batches_small(spark)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return byte_bpe.encode(docs, ranks).select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("known languages", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
