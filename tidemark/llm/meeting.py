"""Finding equal keys among very many, without a row for each.

Entries (key, owner, note) travel in packs: one row per task, bucket of keys
and some thousand documents, with the entries as arrays.  A task then sorts
one bucket at a time and keeps the keys that have more than one entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import slices
from tidemark.llm.shingles import mix

#: Entries that a task sorts at a time, about.
BUCKET_ENTRIES = 1 << 21
LEAST_BUCKETS = 64
#: Entries of one key in one pack from which on they are taken for themselves.
LONG = 64
#: Notes of entries by owners: the owner is the name of a list of owners, or
#: the key is such a name and the owner is in that list.
NAMED, LISTED = -1, -2

# 48 bits of a key are enough here: keys that fall together only cost comparisons.
_PARTS = {"high": np.uint16, "low": np.uint32, "owner": np.int64, "note": np.int32}
PACK_FIELDS = [(c, pa.binary()) for c in _PARTS]
PACK_COLUMNS = ", ".join(f"{c} binary" for c in _PARTS)
ENTRY_FIELDS = [("key", pa.int64()), ("owner", pa.int64()), ("note", pa.int32())]
ENTRY_COLUMNS = "key bigint, owner bigint, note int"


def buckets_for(entries: int) -> int:
    return max(LEAST_BUCKETS, entries // BUCKET_ENTRIES)


def _pack(bucket: int, keys: np.ndarray, owners: np.ndarray, notes: np.ndarray) -> dict:
    parts = {"high": keys >> np.uint64(32), "low": keys, "owner": owners, "note": notes}
    return {"bucket": bucket, **{c: parts[c].astype(kind).tobytes() for c, kind in _PARTS.items()}}


def _names(owners: np.ndarray, notes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A name for each set of owners, which does not depend on their order."""
    return np.add.reduceat(mix((owners ^ notes).view(np.uint64)), begins)


def packs(keys: np.ndarray, owners: np.ndarray, notes: np.ndarray, buckets: int, by_owners: bool = False) -> Iterator[dict]:
    """Rows with ``bucket`` and ``PACK_FIELDS`` for some entries.  With
    ``by_owners``, for ``lists_of_owners``, all notes are to be 0."""
    if not len(keys):
        return
    order = np.argsort(keys, kind="stable")
    keys, owners, notes = keys[order], owners[order], notes[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    times = np.diff(begins, append=len(keys))
    # A common key's entries are passed on by themselves, in a bucket below 0,
    # and only one meets those of other packs: the first, which is enough to see
    # that the key is repeated, or by owners one that stands for all of them.
    common = times >= LONG
    long = np.repeat(common, times)
    if long.any():
        passed = keys[long], owners[long], notes[long]
        if by_owners:
            sizes = times[common]
            names = _names(*passed[1:], np.cumsum(sizes) - sizes) & np.uint64(2 ** 48 - 1)
            once = np.zeros(len(names), bool)
            once[np.unique(names, return_index=True)[1]] = True
            rows = np.repeat(once, sizes)
            passed = np.repeat(names, sizes)[rows], passed[1][rows], np.full(rows.sum(), LISTED)
            owners[begins[common]], notes[begins[common]] = names.view(np.int64), NAMED
        yield _pack(-1 - int(passed[0][0] % np.uint64(buckets)), *passed)
        kept = ~long
        kept[begins] = True
        keys, owners, notes = keys[kept], owners[kept], notes[kept]
    # Packs keep the lower 48 bits, so buckets go by the other 16.
    bucket = (keys >> np.uint64(48)).astype(np.int64) * buckets >> 16
    edges = np.flatnonzero(np.diff(bucket, prepend=-1))
    for start, end in zip(edges, [*edges[1:], len(keys)]):
        yield _pack(int(bucket[start]), keys[start:end], owners[start:end], notes[start:end])


def _shared(held: list[dict], by_owners: bool) -> list[pa.Array]:
    part = {c: np.frombuffer(b"".join(p[c] for p in held), kind) for c, kind in _PARTS.items()}
    keys = part["high"].astype(np.int64) << 32 | part["low"]
    order = np.argsort(keys)
    keys, owners, notes = keys[order], part["owner"][order], part["note"][order]
    begins = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(begins, append=len(keys))
    kept = times > 1
    if by_owners:
        kept |= np.minimum.reduceat(notes, begins) == NAMED
        members = _names(owners, notes, begins)
        keys = np.repeat(members, times).view(np.int64)
        kept[np.setdiff1d(np.flatnonzero(kept), np.flatnonzero(kept)[np.unique(members[kept], return_index=True)[1]])] = False
    rows = np.repeat(kept, times)
    return [pa.array(keys[rows]), pa.array(owners[rows]), pa.array(notes[rows])]


def meetings(filed: DataFrame, others: dict[str, str], by_owners: bool = False) -> DataFrame:
    """Entries of ``filed`` whose key has more than one, as rows of
    ``ENTRY_COLUMNS``; rows of ``filed`` that are no packs pass through with
    their columns ``others`` (name to type).  With ``by_owners``, keys
    are renamed after the set of their owners, so keys that the same owners
    share become one; each bucket then gives it once, for ``lists_of_owners``."""
    schema = pa.schema(ENTRY_FIELDS)
    names = [*schema.names, *others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, rest = None, [], []

        def found() -> pa.RecordBatch:
            arrays = _shared(held, by_owners and current >= 0)
            return pa.RecordBatch.from_arrays([*arrays, *[pa.nulls(len(arrays[0]), f) for f in rest]], names=names)

        for batch in slices(batches):
            rest = [batch.column(c).type for c in others]
            if others:
                own = batch.filter(pc.is_null(batch.column("low")))
                yield pa.RecordBatch.from_arrays([*[pa.nulls(own.num_rows, f.type) for f in schema],
                                                  *[own.column(c) for c in others]], names=names)
            for pack in batch.filter(pc.is_valid(batch.column("low"))).select(["bucket", *_PARTS]).to_pylist():
                if held and (pack["bucket"] != current or current < 0):
                    yield found()
                    held = []
                current = pack["bucket"]
                held.append(pack)
        if held:
            yield found()

    columns = ", ".join([ENTRY_COLUMNS, *[f"{c} {t}" for c, t in others.items()]])
    return filed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, columns)


def lists_of_owners(met: DataFrame) -> DataFrame:
    """Rows (key, owner) for what ``meetings`` found by owners: under each key
    all of its owners, also those that a pack passed on under a name."""
    part = lambda note, *columns: met.where(F.col("note") == note).select(*columns).distinct()
    named = part(NAMED, "key", F.col("owner").alias("name")).join(part(LISTED, F.col("key").alias("name"), "owner"), "name")
    return met.where("note = 0").select("key", "owner").unionByName(named.select("key", "owner")).distinct()
