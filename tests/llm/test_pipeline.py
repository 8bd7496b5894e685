"""Stages of the corpus pipeline on rows made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_only_long_passages_of_benchmark_items_drop_a_document(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([("short", "Paris"), ("long", passage + " eleven"), ("none", None)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    documents = spark.createDataFrame([(1, "I went to Paris last week"), (2, f"As read: {passage}!"), (3, None), (4, "")], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_benchmark_passages(spark, documents, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]


def test_columns_named_like_a_verdict_are_kept(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("*", "source AS confident", "lang AS lang_pred")
    kept = corpus_pipeline.keep_known_languages(spark, documents, "")
    assert kept.columns == documents.columns
    assert not kept.isEmpty() and kept.where("NOT (confident <=> source AND lang_pred <=> lang)").isEmpty()


def test_one_document_of_each_group_of_near_copies_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(5, text), (3, text + " more"), (9, text.upper()), (4, "something else altogether, with words of its own"), (6, None), (7, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_one_of_near_copies(spark, documents, "").collect()) == [3, 4, 6, 7]
