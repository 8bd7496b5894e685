"""Aligning the tokens that two tokenizers make of the same text.

Tokens of both kinds are nodes; each points to the farthest-right token of the
other kind that it overlaps, or to itself where both end.  Replacing every
pointer by its target's pointer, again and again, doubles the distance covered
each time, until all tokens of a group point to its last one.  That is done for
all new words of a batch at once; no group reaches beyond a word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.batches import add_columns, kept_for_stage, texts_of
from tidemark.llm.byte_bpe import byte_characters
from tidemark.llm.joins import sized
from tidemark.llm.words import REMEMBERED_CHARS, Runs, segments, totals
from tidemark.session import run_folder

ADDED = ("groups array<struct<a array<int>, b array<int>>>, "
         "links array<struct<a int, b int, times int>>")
#: New words that are encoded as one text.
LISTED_WORDS = 64


def group_of_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group of each token, for two ways to cut the same
    bytes, given as the rising ends of the tokens.  Groups end where both do."""
    n = len(ends_a)
    over_a = np.searchsorted(ends_b, ends_a) + n  # the token at the last byte
    over_b = np.searchsorted(ends_a, ends_b)
    own = np.arange(n, n + len(ends_b))
    points = np.concatenate([over_a, np.where(ends_a[over_b] > ends_b, over_b, own)])
    while True:
        further = points[points]
        if np.array_equal(further, points):
            break
        points = further
    groups = np.unique(points, return_inverse=True)[1]
    return groups[:n], groups[n:]


class Aligner:
    """Two vocabularies: a byte-level one of the tokenizers library (a) and one
    of sentencepiece (b) that puts a space before each text.

    Each word is aligned once and remembered: its ids of both kinds, how many of
    them each group has, and a number for each two tokens that overlap.
    """

    def __init__(self, vocabulary_a: str, model_b: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
        self._a = Tokenizer.from_str(vocabulary_a)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        known = {i: bytes(byte_of[c] for c in t) for t, i in self._a.get_vocab(with_added_tokens=False).items()}
        bytes_a = [known.get(i, b"") for i in range(max(known) + 1)]
        bytes_b = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
                   for i, piece in ((i, self._b.id_to_piece(i)) for i in range(len(self._b)))]
        if any(re.search(r"\S ", token.decode(errors="replace")) for token in [*bytes_a, *bytes_b]):
            raise ValueError("tokens with a space after a visible character can't be aligned word by word")
        self._bytes = [Runs(np.uint8), Runs(np.uint8)]
        for runs, tokens in zip(self._bytes, (bytes_a, bytes_b)):
            runs.append(np.frombuffer(b"".join(tokens), np.uint8), np.array(list(map(len, tokens))))
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._chars = 0
        self._spelt = np.empty(0, bool)
        self._found = [Runs(np.int32), Runs(np.int32), Runs(np.int32), Runs(np.int32), Runs(np.int64)]

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """For texts with a space before each: their lengths in bytes, which of
        them tokens of both kinds spell, and the tokens of those and their lengths."""
        spaced = [" " + t for t in texts]
        own = np.frombuffer("".join(spaced).encode(), np.uint8)
        lengths = pc.binary_length(pa.array(spaced, pa.string())).to_numpy().astype(np.int64)
        listed = [e.ids for e in self._a.encode_batch_fast(spaced, add_special_tokens=False)], self._b.encode(texts, num_threads=1)
        counts = [np.fromiter(map(len, ids), np.int64, len(texts)) for ids in listed]
        tokens = [np.fromiter(chain.from_iterable(ids), np.int32, count.sum()) for ids, count in zip(listed, counts)]
        spelt = lengths > 1
        spelling = [runs.take(ids) for runs, ids in zip(self._bytes, tokens)]
        sizes = [totals(each, count) for (_, each), count in zip(spelling, counts)]
        for size in sizes:
            spelt &= size == lengths
        for (text, _), size in zip(spelling, sizes):
            differs = text[np.repeat(spelt, size)] != own[np.repeat(spelt, lengths)]
            spelt[spelt] = totals(differs, lengths[spelt]) == 0
        kept = [np.repeat(spelt, count) for count in counts]
        return lengths, spelt, [(ids[k], each[k]) for ids, (_, each), k in zip(tokens, spelling, kept)]

    def _learn(self, words: list[str]) -> None:
        """Align new words, each with a space before it; those that tokens don't spell get nothing."""
        new = list(set(words).difference(self._places))
        if not new:
            return
        # Some words at a time take less time than one by one.  Only those that could stand
        # side by side in a text are joined, and only if tokens spell them all.
        plain = [w for w in new if w and len(w.strip()) == len(w)]
        lists = [plain[i:i + LISTED_WORDS] for i in range(0, len(plain), LISTED_WORDS)]
        _, joined, together = self._tokens([" ".join(own) for own in lists])
        plain = list(chain.from_iterable(compress(lists, joined)))
        singly = list(set(new).difference(plain))
        lengths, spelt, apart = self._tokens(singly)
        self._places.update(zip(chain(plain, singly), range(len(self._places), len(self._places) + len(new))))
        self._chars += sum(map(len, new))
        lengths = np.concatenate([pc.binary_length(pa.array(plain, pa.string())).to_numpy() + 1, lengths], dtype=np.int64)
        spelt = np.concatenate([np.ones(len(plain), bool), spelt])
        self._spelt = np.concatenate([self._spelt, spelt])
        (a, ends_a), (b, ends_b) = [(np.concatenate([ids, more]), np.cumsum(np.concatenate([each, others])))
                                    for (ids, each), (more, others) in zip(together, apart)]
        group_a, group_b = group_of_tokens(ends_a, ends_b) if len(a) else (a, b)
        edges = np.cumsum(np.where(spelt, lengths, 0))
        # Between two neighbouring ends of either kind, one token of each overlaps.
        is_end = np.zeros(edges[-1] + 1, bool)
        is_end[ends_a] = is_end[ends_b] = True
        ends = np.flatnonzero(is_end)
        links = a[np.searchsorted(ends_a, ends)].astype(np.int64) << 32 | b[np.searchsorted(ends_b, ends)]
        until = lambda places: np.diff(np.searchsorted(places, edges, side="right"), prepend=0)
        sizes_a, sizes_b = np.bincount(group_a), np.bincount(group_b)
        groups = until(ends_a[np.cumsum(sizes_a) - 1])
        for runs, values, count in zip(self._found, (a, b, sizes_a, sizes_b, links), (until(ends_a), until(ends_b), groups, groups, until(ends))):
            runs.append(values, count)

    def align(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For all texts one after the other, and with how many belong to each:
        ids a, ids b, tokens a of each group, tokens b of each group, and links.
        A text that is empty or that tokens don't spell has none."""
        if self._chars > REMEMBERED_CHARS:
            self._forget()
        words = [[w for own in segments(t or "") for w in own] for t in texts]
        every = list(chain.from_iterable(words))
        self._learn(every)
        places = np.fromiter(map(self._places.__getitem__, every), np.int64, len(every))
        counts = np.array(list(map(len, words)))
        spelt = totals(~self._spelt[places], counts) == 0
        places, counts = places[np.repeat(spelt, counts)], np.where(spelt, counts, 0)
        return [(values, totals(sizes, counts)) for values, sizes in (runs.take(places) for runs in self._found)]


@kept_for_stage(maxsize=2)
def _aligner(vocabulary_a: str, model_b: bytes) -> Aligner:
    return Aligner(vocabulary_a, model_b)


def _lists(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


def align(documents: DataFrame, vocabulary_a: str, model_b: bytes) -> DataFrame:
    """Add ``groups`` and ``links`` to documents with a column ``text``.

    A group holds the ids ``a`` and ``b`` of the fewest tokens that begin and
    end together; a link is two ids whose tokens overlap, and how many ``times``
    they do in the text.  The arguments are the contents of both files.  A text
    that is null or empty, or that either tokenizer doesn't keep unchanged, has
    neither.  Strings of special tokens are ordinary text.
    """
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary_a, model_b))

    def compute(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        (a, _), (b, _), (sizes_a, n_groups), (sizes_b, _), (links, n_links) = _aligner(*shared.value).align(texts_of(batch, "text"))
        yield _lists(n_groups, pa.StructArray.from_arrays([_lists(sizes_a, pa.array(a)), _lists(sizes_b, pa.array(b))], names=["a", "b"]))
        pairs, times = zip(*[np.unique(own, return_counts=True) for own in np.split(links, np.cumsum(n_links)[:-1])])
        pair = np.concatenate(pairs)
        yield _lists(np.array([len(p) for p in pairs]), pa.StructArray.from_arrays(
            [pa.array((pair >> 32).astype(np.int32)), pa.array(pair.astype(np.int32)), pa.array(np.concatenate(times).astype(np.int32))],
            names=["a", "b", "times"]))

    return add_columns(documents, ADDED, compute)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by ``count_sum`` and ``n_best``, which tell how usual
    the links of each document are.

    The count of two ids is the number of documents that hold them linked.
    ``count_sum`` adds up the counts of all links, and ``n_best`` counts links
    whose ``b`` is the most usual one, or one of those, for their ``a``.
    """
    spark, folder = aligned.sparkSession, run_folder(aligned.sparkSession, "linked-tokens")
    pair = F.shiftleft(F.col("link.a").cast("bigint"), 32).bitwiseOR(F.col("link.b").cast("bigint"))
    aligned.withColumn("__row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    stored = spark.read.parquet(f"{folder}/documents")
    links = stored.select("__row", F.explode("links").alias("link")).select("__row", pair.alias("pair"), "link.times")
    links.groupBy("pair").agg(F.count("*").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts").withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best")).write.parquet(f"{folder}/rated")
    rated = sized(spark.read.parquet(f"{folder}/rated"))
    sums = links.join(rated, "pair").groupBy("__row").agg(
        F.sum(F.col("n") * F.col("times")).alias("count_sum"), F.sum(F.col("best") * F.col("times")).alias("n_best"))
    return (stored.drop("links", "count_sum", "n_best").join(sums, "__row", "left").drop("__row")
            .fillna(0, ["count_sum", "n_best"]))
