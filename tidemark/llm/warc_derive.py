"""Derived records of a web archive.

Each response record gives a ``metadata`` record, with what the server said
about the page, and, if it is text, a ``conversion`` record with its plain
text.  Both refer to the response by its record id and carry its address, its
date and the digest of its payload.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tidemark.llm.batches import slices

COLUMNS = ("warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
           "content_type string, payload_digest string, block_digest string, header string, block binary")

# Comments, and elements whose content is not text, up to their end or the
# end of the page; then any other tag.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)|<[/!?]?([a-z][a-z0-9]*)[^>]*(?:>|\Z)",
                     re.IGNORECASE | re.DOTALL)
# The line before a chunk: its size, and what extends it.
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
#: Tags that do not end a line of text.
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
                    "sub sup time tt u var wbr".split())


def plain_text(page: str) -> str:
    """The text of an HTML page, one line per block of text."""
    bare = _MARKUP.sub(lambda m: "" if (m[2] or "").lower() in _INLINE else "\n", page)
    lines = (" ".join(line.split()) for line in html.unescape(bare).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[list[tuple[str, str]], str, bytes]:
    """Header fields, status line and payload of an HTTP message, the payload
    without the chunks it was sent in.  A block without a status line is all payload."""
    if not block.startswith(b"HTTP/"):
        return [], "", block
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    fields = [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines) if k.strip()]
    if any(k.lower() == "transfer-encoding" and "chunked" in v.lower() for k, v in fields):
        payload = joined_chunks(payload)
    return fields, status, payload


def joined_chunks(payload: bytes) -> bytes:
    """A chunked payload in one piece; as it is if it has no chunks, since some
    crawlers join them but keep the header.  A cut off payload ends where it was cut."""
    parts, at = [], 0
    while at < len(payload):
        size = _CHUNK_SIZE.match(payload, at)
        if size is None:
            return payload
        length = int(size[1], 16)
        if not length:
            break
        parts.append(payload[size.end():size.end() + length])
        at = size.end() + length + 2  # a line end follows
    return b"".join(parts)


def unpacked(payload: bytes, codings: str) -> bytes | None:
    """A payload without its content codings, the last of which was applied last.
    None if one is unknown or the data are broken; cut off data give what they hold."""
    for coding in reversed([c.strip().lower() for c in codings.split(",")]):
        try:
            if coding in ("gzip", "x-gzip"):
                parts = []
                while payload[:2] == b"\x1f\x8b":  # members follow each other
                    member = zlib.decompressobj(wbits=31)
                    parts.append(member.decompress(payload))
                    payload = member.unused_data
                if not parts:
                    return None
                payload = b"".join(parts)
            elif coding == "deflate":  # with a header, as it should be, or without
                try:
                    payload = zlib.decompressobj().decompress(payload)
                except zlib.error:
                    payload = zlib.decompressobj(wbits=-15).decompress(payload)
            elif coding == "zstd":
                payload = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
            elif coding not in ("", "identity"):
                return None
        except (zlib.error, zstandard.ZstdError):
            return None
    return payload


def _text_of(payload: bytes, fields: dict[str, str]) -> str | None:
    """Plain text of a payload; None if it is not text or cannot be unpacked."""
    kind, _, rest = fields.get("content-type", "text/html").partition(";")
    kind = kind.strip().lower()
    if not kind.startswith("text/") and kind != "application/xhtml+xml":
        return None
    payload = unpacked(payload, fields.get("content-encoding", ""))
    if payload is None:
        return None
    charset = re.search(r"charset\s*=\s*[\"']?([\w.:-]+)", rest, re.IGNORECASE)
    try:
        text = payload.decode(charset[1] if charset else "utf-8", errors="replace")
    except LookupError:
        text = payload.decode(errors="replace")
    return text if kind == "text/plain" else plain_text(text)


def _record(kind: str, source: dict, payload_digest: str, content_type: str, block: bytes) -> dict:
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} of {source['record_id']}")
    record = {"warc_type": kind, "record_id": f"<urn:uuid:{name}>", "refers_to": source["record_id"],
              "target_uri": source["target_uri"], "warc_date": source["warc_date"], "content_type": content_type,
              "payload_digest": payload_digest, "block_digest": digest(block), "block": block}
    lines = [("WARC-Type", kind), ("WARC-Record-ID", record["record_id"]), ("WARC-Refers-To", record["refers_to"]),
             ("WARC-Target-URI", record["target_uri"]), ("WARC-Date", record["warc_date"]),
             ("WARC-Block-Digest", record["block_digest"]), ("Content-Type", content_type),
             ("Content-Length", str(len(block)))]
    record["header"] = "WARC/1.1\r\n" + "".join(
        f"{k}: {' '.join(v.split())}\r\n" for k, v in lines if v is not None) + "\r\n"
    return record


def derived_records(source: dict) -> Iterator[dict]:
    """The metadata record of a response and, for text, its conversion record."""
    fields, status, payload = split_response(source["block"] or b"")
    payload_digest = digest(payload)
    about = [("source-status", status), ("source-payload-digest", payload_digest),
             ("source-payload-length", str(len(payload))), *((f"source-header-{k}", v) for k, v in fields)]
    block = "".join(f"{k}: {v}\r\n" for k, v in about if v).encode()
    yield _record("metadata", source, payload_digest, "application/warc-fields", block)
    text = _text_of(payload, {k.lower(): v for k, v in fields})
    if text is not None:
        yield _record("conversion", source, payload_digest, "text/plain; charset=utf-8", text.encode())


def derive(responses: DataFrame) -> DataFrame:
    """The derived records of response records (record_id, target_uri,
    warc_date, block), with the columns of ``COLUMNS``.

    ``header`` and ``block``, followed by two line ends, are the record as an
    archive file holds it.  ``payload_digest`` is that of the source's
    payload, chunks joined.  Record ids follow from the source's, so a second run, or a task
    that runs again, gives the same records.  A null block counts as empty; a
    null address or date is left out of the header.  Rows repeated in the
    input are repeated in the output.
    """
    source = responses.select("record_id", "target_uri", "warc_date", "block")
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [r for row in batch.to_pylist() for r in derived_records(row)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[n] for r in found], type=pa.binary() if n == "block" else pa.string()) for n in names],
                names=names)

    return source.mapInArrow(run, COLUMNS)
