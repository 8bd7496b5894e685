"""Finding credentials in text.

Three patterns find strings that are assigned to a secret's name, access key
ids and long hexadecimal strings.  Further candidates are reported only when
their structure confirms them: encoded data must decode to the fields of a
private key, with nested lengths that add up, and a signed token must have a
header that names its algorithm.  Public keys and certificates are no secrets.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.batches import add_columns, texts_of

#: All kinds, in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "pem", "key", "token"]

_NAMES = ["password", "passwd", "secret", "token", "apikey", "api_key"]
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_LONG_HEX = re.compile(r"[0-9a-fA-F]{24}")
# Line ends may be written as "\n", as in JSON.  Encrypted keys have a few header lines.
_PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]+)-----((?:\s*[A-Za-z-]{1,40}: [^\n]{0,200}\n){0,8}+)"
                  r"((?:[A-Za-z0-9+/=\s]|\\[rn])++)-----END \1-----")
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
# The header of a signed token is a JSON object, and an encoded "{" begins so.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[wy][A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")

# Tags of an encoded key's fields, and how the names of ciphers with a password begin.
_INTEGER, _OCTETS, _SEQUENCE = 0x02, 0x04, 0x30
_PASSWORD_CIPHERS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

Span = tuple[str, int, int]


def _decoded(text: str) -> bytes:
    """The bytes that base64 text (either alphabet) or hexadecimal text stands for."""
    if len(text) % 2 == 0 and re.fullmatch(r"[0-9a-fA-F]+", text):
        return bytes.fromhex(text)
    body = re.sub(r"\s+|\\[rn]", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _parts(data: bytes) -> list[tuple[int, bytes]]:
    """Tag and content of each part of a tagged sequence, as keys are stored.
    Empty unless its length spans all bytes and those of its parts add up to it."""
    def elements(data: bytes) -> list[tuple[int, bytes]]:
        found, at = [], 0
        while at < len(data):
            size, body = (data[at + 1], at + 2) if at + 1 < len(data) else (0x80, at)
            if size & 0x80:
                width = size & 0x7F
                if not 1 <= width <= 4 or body + width > len(data):
                    return []
                size, body = int.from_bytes(data[body:body + width]), body + width
            if body + size > len(data):
                return []
            found.append((data[at], data[body:body + size]))
            at = body + size
        return found

    whole = elements(data) if data[:1] == b"\x30" else []
    return elements(whole[0][1]) if len(whole) == 1 else []


def _is_private_key(data: bytes) -> bool:
    """Whether ``data`` has the fields of a private key.  Public keys and
    certificates are encoded alike, but have other fields."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    parts = _parts(data)
    tags, values = bytes(tag for tag, _ in parts), [value for _, value in parts]
    if len(parts) >= 2 and tags[0] == _INTEGER and values[0] in (b"\0", b"\1"):
        return (len(parts) >= 6 and set(tags[:6]) == {_INTEGER}          # version and numbers
                or tags[1:3] == bytes([_SEQUENCE, _OCTETS])               # version, algorithm, key
                or tags[1] == _OCTETS and 20 <= len(values[1]) <= 66)     # version, number on a curve
    if tags == bytes([_SEQUENCE, _OCTETS]):                               # cipher, encrypted key
        return values[0][2:].startswith(_PASSWORD_CIPHERS)
    return False


def _is_private_pem(headers: str, body: str) -> bool:
    """An encrypted body has no fields to see, but headers that name its cipher."""
    data = _decoded(body)
    return _is_private_key(data) or "ENCRYPTED" in headers and "DEK-Info:" in headers and len(data) >= 16


def _is_token_header(text: str) -> bool:
    try:
        header = json.loads(_decoded(text))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find(text: str | None) -> list[Span]:
    """All spans (kind, first character, end), sorted by start, then kind."""
    if not text:
        return []
    spans: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if "-----BEGIN " in text:
        spans += [("pem", *m.span()) for m in _PEM.finditer(text) if _is_private_pem(m[2], m[3])]
    # Everything below is longer than any string between two spaces of prose.
    if max(map(len, text.split()), default=0) >= 20:
        if _LONG_HEX.search(text):
            spans += [("hex", *m.span()) for m in _HEX.finditer(text) if len(m[0]) >= 24]
        spans += [("key", *m.span()) for m in _ENCODED.finditer(text) if _is_private_key(_decoded(m[0]))]
        spans += [("token", *m.span()) for m in _TOKEN.finditer(text) if _is_token_header(m[1])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with each stretch that spans cover replaced by its first kind in brackets."""
    if not text or not spans:
        return text
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def scan(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: the spans found in the whole text, as an array of
    (kind, start, end) in characters, the end exclusive; sorted by start, then
    by the order of ``KINDS``.  A null or empty text has none."""
    def compute(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find(t)] for t in texts_of(batch, text)],
                       type=SPANS_TYPE)

    return add_columns(df, "secrets array<struct<kind string, start bigint, end bigint>>", compute)


def mask(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret in the text column by its kind in brackets; other
    text, and nulls, stay as they are."""
    def compute(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        yield pa.array([redact(t, find(t)) for t in texts_of(batch, text)], type=pa.string())

    columns = df.columns
    return add_columns(df, f"`{text}` string", compute).select(*[f"`{c}`" for c in columns])
