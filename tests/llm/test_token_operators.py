"""Token files, token alignment and target sampling against plain computations.
The texts are made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidemark.llm import byte_bpe, jobs, target_sampling, token_alignment, token_files, words

PROSE = " ".join(f"Word{i * i % 97}x{i}" for i in range(300))
TEXTS = ["", " ", "a", " a", "a ", "a  b", "a \n b\n\n c", "naïve café — 東京 🙂 'll  x\x1c y\x85z\xa0", "x" * 3000, PROSE, PROSE, None,
         "held ▁ piece", "<|endoftext|> </s> <s><0x41>", "̈ ñ \x00 ﻿", "the cat 's hat\t\tis  \t here "]


def vocabulary(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, part int")


@pytest.mark.parametrize("segment", [5, 1 << 20])
def test_words_give_the_text_back(monkeypatch, segment):
    monkeypatch.setattr(words, "SEGMENT_CHARS", segment)
    for text in TEXTS:
        assert " ".join(w for own in words.segments(text or "") for w in own) == (text or "")


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_hold_the_ids_of_the_tokenizer_in_order(spark, documents, tmp_path, encoding):
    file = vocabulary("word_bpe_49k.json").decode()
    model = Tokenizer.from_str(file)
    expected = [[*model.encode(t or "", add_special_tokens=False).ids, 1] for t in TEXTS]
    token_files.write(documents, file, f"{tmp_path}/out", encoding=encoding, group_rows=4, page_rows=2)
    rows = token_files.add_checksums(token_files.read(spark, f"{tmp_path}/out")).orderBy("doc_id").collect()
    assert [r["token_ids"] for r in rows] == expected
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert [r["ids_crc32"] for r in rows] == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in expected]
    assert {r["lang"] for r in rows} == {"en"}
    every = [i for own in expected for i in own]
    for start, end in ((0, 1), (3, 2000), (len(every) - 5, len(every) + 9), (7, 7)):
        found = token_files.read_stretch(spark, f"{tmp_path}/out", start, end).orderBy("start").collect()
        assert [i for r in found for i in r["token_ids"]] == every[start:end]


def test_new_words_are_encoded_some_at_a_time(monkeypatch):
    ids = token_files.WordIds(vocabulary("word_bpe_49k.json").decode())
    asked, encode = [], ids._ids_of
    monkeypatch.setattr(ids, "_ids_of", lambda texts: asked.extend(texts) or encode(texts))
    found, _ = ids.encode(pa.array([PROSE]))
    assert max(text.count(" | ") for text in asked) <= 100
    assert found.tolist() == Tokenizer.from_str(vocabulary("word_bpe_49k.json").decode()).encode(PROSE, add_special_tokens=False).ids


def test_files_of_an_empty_table(spark, documents, tmp_path):
    token_files.write(documents.where("false"), vocabulary("word_bpe_49k.json").decode(), f"{tmp_path}/out")
    assert token_files.read(spark, f"{tmp_path}/out").count() == 0
    assert token_files.read_stretch(spark, f"{tmp_path}/out", 0, 9).count() == 0


def token_spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([0, *map(len, tokens)]).tolist()
    return list(zip(ends, ends[1:]))


def plain_alignment(text: str, model_a: Tokenizer, model_b) -> tuple[list, list]:
    """Groups and links of one text by comparing every token with every other."""
    ids_a, ids_b = model_a.encode(" " + text, add_special_tokens=False).ids, model_b.encode(text)
    byte_of = {c: b for b, c in enumerate(byte_bpe.byte_characters())}
    a = [bytes(byte_of[c] for c in model_a.id_to_token(i)) for i in ids_a]
    b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(model_b.id_to_piece, ids_b)]
    if not text or not b"".join(a) == b"".join(b) == b" " + text.encode():
        return [], []
    spans_a, spans_b = token_spans(a), token_spans(b)
    links = [(i, j) for i, (s, e) in zip(ids_a, spans_a) for j, (t, f) in zip(ids_b, spans_b) if s < f and t < e]
    ends = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
    groups = [([i for i, (_, e) in zip(ids_a, spans_a) if start < e <= end], [i for i, (_, e) in zip(ids_b, spans_b) if start < e <= end])
              for start, end in zip([0, *ends], ends)]
    return groups, links


def test_alignment_equals_a_comparison_of_all_tokens(spark, documents, tmp_path):
    files = vocabulary("byte_bpe_50k.json").decode(), vocabulary("piece_bpe_32k.model")
    model_a = Tokenizer.from_str(files[0])
    model_a.encode_special_tokens = True
    model_b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    expected = [plain_alignment(t or "", model_a, model_b) for t in TEXTS]
    assert any(g for g, _ in expected) and not expected[TEXTS.index("held ▁ piece")][0]
    counts = Counter(link for _, links in expected for link in set(links))
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    aligned = token_alignment.align(documents, *files)
    for row in aligned.collect():
        groups, links = expected[row["doc_id"]]
        assert [(g["a"], g["b"]) for g in row["groups"]] == groups
        assert {(k["a"], k["b"]): k["times"] for k in row["links"]} == Counter(links)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    for row in jobs.aligned_tokens(spark, str(tmp_path)).collect():
        groups, links = expected[row["doc_id"]]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert row["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if text else "")
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert (row["n_links"], row["count_sum"]) == (len(links), sum(counts[k] for k in links))
        assert row["n_best"] == sum(counts[k] == most[k[0]] for k in links)


def test_new_words_are_aligned_some_at_a_time():
    aligner = token_alignment.Aligner(vocabulary("byte_bpe_50k.json").decode(), vocabulary("piece_bpe_32k.model"))
    asked, model = [], aligner._a

    class Listening:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return model.encode_batch_fast(texts, **options)

    aligner._a = Listening()
    (ids, _), *_ = aligner.align([PROSE])
    assert len(asked) <= 10 and ids.tolist() == model.encode(" " + PROSE, add_special_tokens=False).ids


def test_groups_of_tokens_that_seldom_end_together():
    a, b = np.array([2, 4, 6, 8, 9, 10]), np.array([1, 3, 5, 7, 8, 10])
    first, second = token_alignment.group_of_tokens(a, b)
    assert (first.tolist(), second.tolist()) == ([0, 0, 0, 0, 1, 1], [0, 0, 0, 0, 0, 1])


def plain_runs(text: str | None) -> list[int]:
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(own[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(own) - n + 1)]


def test_draw_equals_a_plain_computation(spark):
    texts = [*TEXTS, *(f"{PROSE[:200 + i]} shared words {i}" for i in range(60))]
    documents = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, score int")
    target = spark.createDataFrame([("shared words",), (PROSE[:90],), (None,)], "text string")
    s, t = Counter(b for x in texts for b in plain_runs(x)), Counter(b for r in target.collect() for b in plain_runs(r["text"]))
    total = (s.total() + 10000) / (t.total() + 10000)
    scores, able = {}, []
    for i, x in enumerate(texts):
        own = plain_runs(x)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) / (s[b] + 1) * total)) for b in own)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = (len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
        if len(own) >= 3 * 20 - 3:
            able.append(i)
    drawn = sorted(able, key=lambda i: (-scores[i][2], i))[:30 * len(able) // 100]
    found = {r["doc_id"]: r for r in target_sampling.rank(documents, target, percent=30).collect()}
    assert {i: (r["n_features"], r["weight"], r["score"]) for i, r in found.items()} == scores
    assert {r["rank"]: i for i, r in found.items() if r["rank"]} == dict(enumerate(drawn, 1))
    assert sorted(r["doc_id"] for r in target_sampling.sample(documents, target, percent=30).collect()) == sorted(drawn)
    assert target_sampling.rank(documents.where("false"), target).count() == 0
    assert {r["rank"] for r in target_sampling.rank(documents, target.where("false"), least_words=10 ** 6).collect()} == {None}
