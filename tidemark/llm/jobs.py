"""The corpus operators applied to the tables of a folder.

Every job takes ``(spark, root)``; ``root`` holds ``documents``, ``benchmark``,
``embeddings``, ``pages`` and ``conversations`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    byte_bpe, chat_tree, decontaminate, language, near_copies, nearest, repeats, secret_scan, target_sampling,
    token_alignment, token_files, url_filter)
from tidemark.session import read_table, run_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def _vocabulary(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes
    they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode(documents, ranks).select("doc_id", "token_ids")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    hits = decontaminate.find_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from two thirds of them.

    ``held_out`` marks the third that was not learned from.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    dictionaries = language.learn(documents.where(~held_out))
    return (language.identify(documents.select("doc_id", held_out.alias("held_out"), "text"), dictionaries)
            .select("doc_id", "held_out", "lang_pred", "score", "confident"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = secret_scan.scan(read_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation as the prefix tree gives it back: number of turns,
    length, and digests of its turns and of the text that is learned."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    read = chat_tree.conversations_from(*chat_tree.build(conversations, ranks), ranks)
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


#: Which addresses an editor has decided on; the rest are judged by their looks.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the URL of each page."""
    return url_filter.judge(read_table(spark, root, "pages").select("page_id", "url"), URL_RULES).drop("url")


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most similar embeddings for every twentieth one."""
    table = read_table(spark, root, "embeddings")
    component = F.col("embedding")
    usable = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.where(component.isNotNull() & usable).select(
        F.col("vec_id").alias("id"), F.transform(component, lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    found = nearest.top_k(vectors, vectors.where(F.col("id") % 20 == 0), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others."""
    return near_copies.link(read_table(spark, root, "documents").select("doc_id", "text"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    return repeats.remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, number and checksum of the token ids of each document, as read
    back from the files that hold them."""
    folder = run_folder(spark, "token-files")
    token_files.write(read_table(spark, root, "documents").select("doc_id", "text"), _vocabulary(WORD_FILE).decode(), folder)
    return token_files.add_checksums(token_files.read(spark, folder)).select("doc_id", "start", "n_tokens", "ids_crc32")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, and how usual
    the matches are."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    aligned = token_alignment.align(documents, _vocabulary(BYTE_FILE).decode(), _vocabulary(PIECE_FILE))
    count = lambda ids: F.size(F.flatten(ids)).cast("bigint")
    # JSON lists ids with commas between them, and takes less time than joining each group's ids.
    listed = F.to_json("groups")
    for json, mark in ((']},{"a":[', ";"), ('],"b":[', "|"), ('[{"a":[', ""), ("]}]", "")):
        listed = F.replace(listed, F.lit(json), F.lit(mark))
    digests = aligned.select(
        "doc_id", count("groups.a").alias("n_a"), count("groups.b").alias("n_b"), F.size("groups").cast("bigint").alias("n_groups"),
        F.aggregate("links.times", F.lit(0).cast("bigint"), lambda n, times: n + times).alias("n_links"),
        F.when(F.size("groups") > 0, F.sha2(listed.cast("binary"), 256)).otherwise("").alias("groups_sha256"), "links")
    return token_alignment.rate_links(digests).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Weight and score of each document, and the rank of those that are drawn
    because they resemble the benchmark."""
    return target_sampling.rank(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
