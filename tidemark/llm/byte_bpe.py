"""Byte-level BPE: texts to token ids with offsets, and ids back to bytes.

The vocabulary is a rank file: one ``<base64 of the token's bytes> <rank>``
line per token; a token's rank is its id.  The tokenizers library holds its
vocabulary as printable characters, so each byte is mapped to one character
on the way in, and decoding reverses that table.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from tidemark.llm.batches import add_columns, kept_for_stage, texts_of

# The split pattern published with these rank files.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
# What it means for texts of ASCII characters only, where it is twice as fast.
_SPLIT_ASCII = (r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"
                r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
#: Characters split and looked up at a time; a longer text is cut where a
#: piece must end, so its ids are those of the whole text.
SEGMENT_CHARS = 1 << 18
#: Pieces whose ids a Python worker remembers before it starts afresh.  They take
#: some 200 bytes each, and stay in the worker while it runs other jobs.
REMEMBERED_PIECES = 100_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it is printable
    and not a space, otherwise the next free one from U+0100 on."""
    out, free = [], 256
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            out.append(chr(b))
        else:
            out.append(chr(free))
            free += 1
    return out


class Codec:
    """One vocabulary, ready to encode and decode."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        chars = byte_characters()
        name = {t: "".join(chars[b] for b in t) for t in ranks}
        merges = []
        for token in sorted(ranks, key=ranks.get):
            halves = [(token[:i], token[i:]) for i in range(1, len(token))]
            known = [h for h in halves if h[0] in ranks and h[1] in ranks]
            merges += [(name[a], name[b])
                       for a, b in sorted(known, key=lambda h: (ranks[h[0]], ranks[h[1]]))]
        self._model = Tokenizer(models.BPE(vocab={name[t]: r for t, r in ranks.items()},
                                           merges=merges, cache_capacity=0))
        self._model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._split = regex.compile(SPLIT)
        self._split_ascii = re.compile(_SPLIT_ASCII)
        self._cut = regex.compile(r"(?<=\S)(?=\s)")
        self._ids: dict[str, bytes] = {}
        self.token_bytes = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self._lengths = np.array([len(t) for t in self.token_bytes], dtype=np.int64)

    def _segments(self, text: str) -> Iterator[str]:
        """The text in parts that end where the split pattern ends a piece: a
        piece never goes on from a visible character to white space."""
        start = 0
        while len(text) - start > SEGMENT_CHARS:
            cut = self._cut.search(text, start + SEGMENT_CHARS)
            if cut is None:
                break
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def _pieces_to_ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as int32 bytes; each new piece is encoded once."""
        pieces = [(self._split_ascii if t.isascii() else self._split).findall(t) for t in texts]
        if len(self._ids) > REMEMBERED_PIECES:
            self._ids.clear()
        new = list(set().union(*pieces).difference(self._ids))
        for piece, found in zip(new, self._model.encode_batch_fast(new, add_special_tokens=False)):
            self._ids[piece] = np.array(found.ids, dtype=np.int32).tobytes()
        return [b"".join(map(self._ids.__getitem__, own)) for own in pieces]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null text has none."""
        out: list[np.ndarray] = []
        group: list[str] = []
        owners: list[int] = []
        parts: list[list[bytes]] = [[] for _ in texts]

        def flush() -> None:
            for owner, ids in zip(owners, self._pieces_to_ids(group)):
                parts[owner].append(ids)
            group.clear()
            owners.clear()

        size = 0
        for i, text in enumerate(texts):
            for segment in self._segments(text or ""):
                group.append(segment)
                owners.append(i)
                size += len(segment)
                if size >= SEGMENT_CHARS:
                    flush()
                    size = 0
        flush()
        for own in parts:
            out.append(np.frombuffer(b"".join(own), dtype=np.int32))
        return out

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end character of each token.  A token that holds only a
        part of a character covers that whole character."""
        ends = np.cumsum(self._lengths[ids])
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        # character_of[i]: characters that begin before byte i.
        begins = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        starts = ends - self._lengths[ids]
        return begins[np.minimum(starts + 1, len(raw))] - 1, begins[ends]

    def decode(self, ids) -> bytes:
        return b"".join([self.token_bytes[i] for i in ids])


@kept_for_stage(maxsize=4)
def codec_for(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def lists(arrays: list[np.ndarray], kind) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate(arrays) if arrays else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, type=kind))


def encode(df: DataFrame, ranks: bytes, text: str = "text", offsets: bool = False) -> DataFrame:
    """Add ``token_ids``, and with ``offsets`` also ``token_starts`` and
    ``token_ends``: the characters of the text that each token covers.

    ``ranks`` is the content of a rank file.  A null or empty text has no
    tokens.  Strings that look like special tokens are ordinary text.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def compute(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        codec, texts = codec_for(shared.value), texts_of(batch, text)
        ids = codec.encode(texts)
        yield lists(ids, pa.int32())
        if offsets:
            both = [codec.offsets(t or "", i) for t, i in zip(texts, ids)]
            yield lists([b[0] for b in both], pa.int32())
            yield lists([b[1] for b in both], pa.int32())

    more = ", token_starts array<int>, token_ends array<int>" if offsets else ""
    return add_columns(df, "token_ids array<int>" + more, compute)


def decode(df: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that the ids stand for.

    Bytes, since a list of ids may begin or end inside a character; cast to a
    string once the list is complete.  Null ids decode to no bytes; an id that
    the vocabulary lacks fails the job.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def compute(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        codec = codec_for(shared.value)
        column = batch.column(ids)
        flat = column.flatten().to_numpy(zero_copy_only=False).tolist()
        ends = np.cumsum(np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False))).astype(int).tolist()
        yield pa.array([codec.decode(flat[a:b]) for a, b in zip([0, *ends], ends)], type=pa.binary())

    return add_columns(df, "decoded binary", compute)
