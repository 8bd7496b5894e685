"""What Python workers hold at a time, on texts made up for the tests."""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa

from tidemark.llm import byte_bpe
from tidemark.llm.batches import removing_shuffles, slices, small_batches


def test_small_batches_hold_a_few_long_texts(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = spark.range(0, 24, numPartitions=1).selectExpr("repeat('a word ', 100000) AS text")
    with small_batches(spark):
        assert max(r["size"] for r in texts.mapInArrow(sizes, "size bigint").collect()) < 6 << 20


def test_tokenizer_forgets_pieces():
    codec = byte_bpe.Codec(b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256)))
    for start in range(0, 300_000, 50_000):
        text = " ".join(map(str, range(start, start + 50_000)))
        assert codec.decode(codec.encode([text])[0]) == text.encode()
    assert len(codec._ids) <= 160_000


def test_free_memory_goes_back_after_a_task(spark):
    def held() -> int:
        with open("/proc/self/smaps_rollup") as f:
            return int(re.search(r"Private_Dirty: +(\d+)", f.read()).group(1)) // 1024

    def run(batches):
        before = held()
        for batch in slices(batches):
            arrays = [np.ones(4096) for _ in range(4000)]  # 125 MB in small pieces, the last of which stays
            last = arrays[-1]
            del arrays
        yield pa.RecordBatch.from_pydict({"grown": [held() - before + 0 * len(last)]})

    assert spark.range(0, 1, numPartitions=1).mapInArrow(run, "grown bigint").first()["grown"] < 40


def test_shuffle_files_are_removed_only_within_the_block(spark):
    setting = lambda: spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    before = setting()
    with removing_shuffles(spark):
        assert setting() == "true"
        assert spark.range(100).repartition(3, "id").groupBy("id").count().count() == 100
    assert setting() == before


def test_workers_drop_the_models_of_earlier_stages(spark):
    ranks = b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256))

    def models(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({"models": [byte_bpe.codec_for.cache_info().currsize]})

    texts = spark.range(0, 8, numPartitions=8).selectExpr("'some text' AS text")
    assert byte_bpe.encode(texts, ranks).where("size(token_ids) = 9").count() == 8
    assert texts.mapInArrow(models, "models bigint").agg({"models": "max"}).first()[0] == 0
