"""Documents linked by the Jaccard similarity of their shingle sets.

Two sets are compared only if they meet in a list.  Small sets are filed under
all their subsets of the size that a similar set must share.  For large sets
that would be too many: they are filed under pairs of shingles.  Sorted in one
common order, two sets of similarity 3/4 or more have two shared shingles next
to each other, in both, among their first n / 2 + 2; so each set is filed under
the neighbouring pairs there.  Which sets are small is decided by cost.

Lists can be long where a group of texts is alike.  So members are first
compared with one other each, turn by turn; that links most groups.  Then only
members of a list that still lie in different components are compared, the
likeliest pairs of two components first: one link makes the others needless.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import add_columns, releasing, removing_shuffles, slices, small_batches, texts_of
from tidemark.llm.components import components
from tidemark.llm.joins import sized
from tidemark.llm.meeting import PACK_COLUMNS, PACK_FIELDS, buckets_for, lists_of_owners, meetings, packs
from tidemark.llm.shingles import distinct, mix, shingles
from tidemark.session import run_folder

#: Shingles known to be frequent, which come last in the common order.  Any
#: order finds all links; this one keeps lists short.
FREQUENT = 65_536
#: Bits of a set's sketch.
PARITY_BITS = 2048
#: Entries of a list that are compared with others at a time, about.
BLOCK = 512
#: Largest size at which subsets are considered for small sets.
MOST_SMALL = 16

#: Documents whose entries a task packs together, at most; long ones are fewer in a batch.
PACK_DOCUMENTS = 2048


def parity(own: np.ndarray) -> bytes:
    """For each of ``PARITY_BITS`` classes of shingles, whether the set has an
    odd number of them.  Two sets differ in at least as many shingles as their
    sketches do in bits, so sketches can rule a link out, exactly."""
    counts = np.bincount((own % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits(counts & 1).tobytes()


def _difference(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """How much of both sets differs, at least, by their sketches (rows of
    64-bit words), times 7: above 1 their similarity is below 3/4."""
    return 7 * np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64) / (size_a + size_b)


def _subset_sizes(n: int) -> list[int]:
    """What a set of n shares at least with a similar one, for each size that
    the larger of the two can have."""
    return sorted({ceil(3 * larger / 4) for larger in range(n, 4 * n // 3 + 1)})


def small_boundary(sizes: dict[int, int], list_length: float) -> int:
    """Up to which size subsets cost less than lists of pairs.

    A set of n costs its number of subsets, or its n / 2 + 1 pairs times the
    mean number of sets that a list leads to.
    """
    best, gain, total = 1, 0.0, 0.0
    for n in range(1, MOST_SMALL + 1):
        subsets = sum(comb(n, c) for c in _subset_sizes(n))
        total += sizes.get(n, 0) * ((n // 2 + 1) * list_length - subsets)
        if total > gain:
            best, gain = n, total
    return best


def _keys(own: np.ndarray, frequent: np.ndarray, boundary: int) -> np.ndarray:
    """The lists that a set is filed in."""
    n, keys = len(own), []
    if n <= boundary:
        for c in _subset_sizes(n):
            chosen = np.array(list(combinations(own, c)), dtype=np.uint64)
            keys.append(mix(np.bitwise_xor.reduce(mix(chosen), axis=1) + np.uint64(c)))
    if n > 1 and 4 * n // 3 > boundary:
        at = np.searchsorted(frequent, own)
        is_frequent = frequent[np.minimum(at, len(frequent) - 1)] == own if len(frequent) else np.zeros(n, bool)
        ordered = np.concatenate([own[~is_frequent], own[is_frequent]])[:n // 2 + 2]
        keys.append(mix(ordered[:-1] * np.uint64(3) + mix(ordered[1:])))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def _statistics(documents: DataFrame) -> tuple[np.ndarray, dict[int, int], int, float]:
    """The most frequent shingles, sorted; how many sets have each small size;
    the sum of all sizes; and how many sets share a shingle on average."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in releasing(batches):
            for start in range(0, batch.num_rows, PACK_DOCUMENTS):
                sets = [shingles(t) for t in batch.column("text").slice(start, PACK_DOCUMENTS).to_pylist()]
                found, times = distinct(np.concatenate(sets))
                sizes = np.bincount([min(len(s), MOST_SMALL + 1) for s in sets], minlength=MOST_SMALL + 2)
                often = times > 2
                kind = np.repeat([0, 1, 2], [often.sum(), len(sizes), 2])
                what = np.concatenate([found[often].view(np.int64), np.arange(len(sizes)), [0, 1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kind, pa.int32()), pa.array(what, pa.int64()),
                     pa.array(np.concatenate([times[often], sizes, [times.sum(), len(found)]]), pa.int64())],
                    names=["kind", "what", "n"])

    folder = run_folder(documents.sparkSession, "shingle-counts")
    (documents.select("text").mapInArrow(count, "kind int, what bigint, n bigint")
     .groupBy("kind", "what").agg(F.sum("n").alias("n")).write.parquet(folder))
    counts = documents.sparkSession.read.parquet(folder)
    few = {(r["kind"], r["what"]): r["n"] for r in counts.where("kind > 0").collect()}
    top = counts.where("kind = 0").orderBy(F.desc("n"), "what").limit(FREQUENT).select("what").toArrow()
    frequent = np.sort(top.column("what").to_numpy().view(np.uint64))
    sizes = {what: n for (kind, what), n in few.items() if kind == 1}
    total = few.get((2, 0), 0)
    return frequent, sizes, total, total / max(1, few.get((2, 1), 0))


def _filed(documents: DataFrame) -> DataFrame:
    """One row per document (doc_id, n, first, parity), and packs of entries of lists.

    Of equal sets that a task sees only the first is filed; ``first`` is its
    doc_id.  Documents without words or doc_id are in no list.
    """
    frequent, small_sizes, total, list_length = _statistics(documents)
    boundary = small_boundary(small_sizes, list_length)
    buckets = buckets_for(total // 2)
    shared = documents.sparkSession.sparkContext.broadcast(frequent)
    schema = pa.schema([("bucket", pa.int32()), ("doc_id", pa.int64()), ("n", pa.int32()), ("first", pa.int64()),
                        ("parity", pa.binary()), *PACK_FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in releasing(batches):
            for start in range(0, batch.num_rows, PACK_DOCUMENTS):
                part = batch.slice(start, PACK_DOCUMENTS)
                rows, keys, owners, notes = [], [], [], []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    own, first = shingles(text), doc_id
                    if len(own) and doc_id is not None:
                        first = seen.setdefault(blake2b(own.tobytes(), digest_size=16).digest(), doc_id)
                        if first == doc_id:
                            keys.append(_keys(own, shared.value, boundary))
                            owners.append(np.full(len(keys[-1]), doc_id))
                            notes.append(np.zeros(len(keys[-1]), np.int32))
                    rows.append({"bucket": (len(own) if doc_id is None else doc_id) % buckets, "doc_id": doc_id, "n": len(own), "first": first, "parity": parity(own)})
                if keys:
                    rows += packs(*map(np.concatenate, (keys, owners, notes)), buckets, by_owners=True)
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, f"bucket int, doc_id bigint, n int, first bigint, parity binary, {PACK_COLUMNS}")


def _sets(documents: DataFrame) -> DataFrame:
    """The shingle set of each document, as bytes."""
    def compute(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        yield pa.array([shingles(t).tobytes() for t in texts_of(batch, "text")], pa.binary())

    return add_columns(documents, "shingles binary", compute).drop("text")


def _close(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that sketches do not rule out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in releasing(batches):
            words = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
                     for c in ("parity_a", "parity_b")]
            sizes = [batch.column(c).to_numpy().astype(np.int64) for c in ("n_a", "n_b")]
            yield batch.select(["a", "b"]).filter(pa.array(_difference(*words, *sizes) <= 1))

    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("parity").alias(f"parity_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "n_a", "n_b", "parity_a", "parity_b").mapInArrow(
        run, "a bigint, b bigint")


def _verified(pairs: DataFrame, documents: DataFrame, folder: str) -> DataFrame:
    """Those of the pairs (a, b), which are stored in ``folder``, whose sets are similar."""
    def similar(a: bytes, others: list[bytes]) -> np.ndarray:
        """100 * shared >= 75 * united, for one set with several."""
        own, theirs = np.frombuffer(a, np.uint64), np.frombuffer(b"".join(others), np.uint64)
        sizes = np.array([len(o) // 8 for o in others])
        shared = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        counts = np.add.reduceat(shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return 100 * counts >= 75 * (len(own) + sizes - counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            a, others = batch.column("a").to_numpy(), batch.column("set_b").to_pylist()
            edges = [0, *(np.flatnonzero(a[1:] != a[:-1]) + 1), len(a)]  # the join leaves rows sorted by a
            kept = [similar(batch.column("set_a")[i].as_py(), others[i:j]) for i, j in zip(edges, edges[1:])]
            yield batch.select(["a", "b"]).filter(pa.array(np.concatenate(kept)))

    pairs.write.parquet(f"{folder}/pairs")
    pairs = documents.sparkSession.read.parquet(f"{folder}/pairs")
    pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().write.parquet(f"{folder}/ids")
    ids = sized(documents.sparkSession.read.parquet(f"{folder}/ids"))
    _sets(documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")).dropDuplicates(["doc_id"]).write.parquet(f"{folder}/sets")
    sets = documents.sparkSession.read.parquet(f"{folder}/sets")
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "set_a", "set_b").mapInArrow(run, "a bigint, b bigint")


def _likeliest(ours: list[np.ndarray], theirs: list[np.ndarray], most: int) -> np.ndarray:
    """Rows (a, b, more) for members of two blocks, each given as doc_id,
    component, size and sketch: for each two components the ``most`` most alike
    pairs that sketches allow, and whether there are more of them."""
    gaps = np.array([_difference(own, theirs[3], n, theirs[2]) for n, own in zip(ours[2], ours[3])])
    i, j = np.nonzero((gaps <= 1) & (ours[1][:, None] != theirs[1]))
    order = np.lexsort((theirs[0][j], ours[0][i], gaps[i, j], theirs[1][j], ours[1][i]))
    i, j = i[order], j[order]
    both = np.stack([ours[1][i], theirs[1][j]])
    begins = np.flatnonzero(np.concatenate([np.ones(min(1, len(i)), bool), (both[:, 1:] != both[:, :-1]).any(axis=0)]))
    times = np.diff(begins, append=len(i))
    kept = np.arange(len(i)) - np.repeat(begins, times) < most
    return np.stack([ours[0][i], theirs[0][j], np.repeat(times > most, times)], axis=1)[kept]


def _close_in_lists(mixed: DataFrame, sketches: DataFrame, most: int) -> DataFrame:
    """Pairs (a, b) that meet in a list, lie in different components, and are
    not ruled out by their sketches.  Lists are compared block by block; of two
    components, two blocks give ``most`` pairs, marked if they have ``more``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.empty((0, 3), np.int64)]
            for row in batch.to_pylist():
                found.append(_likeliest(*([np.array([e[c] for e in side]) for c in ("doc_id", "component", "n")]
                                          + [np.frombuffer(b"".join(e["parity"] for e in side), np.uint64).reshape(len(side), -1)]
                                          for side in (row["others"], row["entries"])), most))
            a, b, more = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(more > 0)], names=["a", "b", "more"])

    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") / BLOCK))
    known = mixed.join(sketches.select("doc_id", "n", "parity"), "doc_id").withColumn("block", block)
    entry = F.struct("doc_id", "component", "n", "parity")
    blocks = known.groupBy("key", "block").agg(
        F.collect_list(entry).alias("entries"), F.collect_list(F.when(F.col("component") != F.col("main"), entry)).alias("others"))
    others = blocks.where(F.size("others") > 0).select("key", "others")
    return others.join(blocks.select("key", "entries"), "key").select("others", "entries").mapInArrow(
        run, "a bigint, b bigint, more boolean").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
        F.max("more").alias("more"))


def _apart(lists: DataFrame, known: DataFrame | None) -> DataFrame:
    """The entries of lists with members of several components, each with its
    component, the list's largest one (``main``) and a member of that (``hub``)."""
    if known is None:
        placed = lists.withColumn("component", F.col("doc_id"))
    else:
        placed = lists.join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
    main = (placed.groupBy("key", "component").agg(F.count("*").alias("m"), F.min("doc_id").alias("hub"))
            .groupBy("key").agg(F.max(F.struct("m", "component", "hub")).alias("top"), F.count("*").alias("parts"), F.sum("m").alias("members"))
            .where(F.col("parts") > 1).select("key", "members", F.col("top.component").alias("main"), F.col("top.hub").alias("hub")))
    return placed.select("key", "doc_id", "component").join(main, "key")


def link(documents: DataFrame) -> DataFrame:
    """The component of each document (doc_id, text) under links between sets
    of five-word shingles whose Jaccard similarity is at least 0.75.

    Returns doc_id, n_shingles and component_id, the least doc_id that links
    lead to, itself included.  Texts that are null or have no words are linked
    with nothing.  Rows that share a doc_id are returned each, in one
    component; a row without doc_id has no component.
    """
    with small_batches(documents.sparkSession), removing_shuffles(documents.sparkSession):
        return _linked(documents)


def _linked(documents: DataFrame) -> DataFrame:
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "near-copies")
    meetings(_filed(documents), {"doc_id": "bigint", "n": "int", "first": "bigint", "parity": "binary"},
             by_owners=True).write.parquet(f"{folder}/lists")
    rows = spark.read.parquet(f"{folder}/lists")
    every = rows.where(F.col("key").isNull())
    (lists_of_owners(rows.where(F.col("key").isNotNull())).withColumnRenamed("owner", "doc_id")
     .write.parquet(f"{folder}/distinct-lists"))
    lists = spark.read.parquet(f"{folder}/distinct-lists")
    copies = every.select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where(F.col("a") != F.col("b"))
    sketches = every.where(F.col("n") > 0).dropDuplicates(["doc_id"])

    # Lists whose members lie in different components: at first, each in its own.
    # One member of each component is compared with one of the list's largest.
    known, turn, most = None, 0, 0
    new_links = lambda: spark.read.schema("a bigint, b bigint").parquet(f"{folder}/links/{turn}")
    while True:
        mixed = _apart(lists, known)
        tried = (mixed.where(F.col("component") != F.col("main")).groupBy("component", "main")
                 .agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "hub")).alias("pair"))
                 .groupBy("component").agg(F.max_by("pair", F.struct("times", "main")).alias("pair"))
                 .select(F.col("pair.doc_id").alias("a"), F.col("pair.hub").alias("b")))
        tried.write.parquet(f"{folder}/tried/{turn}")
        tried = spark.read.parquet(f"{folder}/tried/{turn}")
        _verified(_close(tried, sketches), documents, f"{folder}/turn/{turn}").write.parquet(f"{folder}/links/{turn}")
        links = new_links()
        known = components(links, known)
        similar = links.count()
        turn += 1
        most = max(most, similar)
        # While turns find links, the next one has fewer components to compare.
        if similar <= most // 10:
            break

    # What lies apart now is mostly not alike: compare all members that are not
    # of their list's largest component with the members of other components,
    # until no two components have pairs left that were not compared.
    most, complete = 1, False
    while not complete:
        _close_in_lists(_apart(lists, known), sketches, most).write.parquet(f"{folder}/close/{turn}")
        close = spark.read.parquet(f"{folder}/close/{turn}")
        complete = close.where("more").isEmpty()
        _verified(close.select("a", "b"), documents, f"{folder}/turn/{turn}").write.parquet(f"{folder}/links/{turn}")
        known = components(new_links() if not complete else new_links().unionByName(copies), known)
        most, turn = 256 * most, turn + 1

    return (every.join(known, every["doc_id"] == known["node"], "left")
            .select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))
