"""Exact top-k search by inner product, with a pivot-distance index.

Every vector is filed under its nearest pivot and its distance from it: the
vectors of a pivot lie in rings (annuli) around it.  For a query, the triangle
inequality bounds how near, and so how well scored, any vector of a ring can
be.  A first round searches each query's most promising rings; its k-th best
score then rules out rings that can hold nothing better, and a second round
searches the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import run_folder

#: Vectors that pivots and ring edges are chosen from.  All vectors are
#: indexed; the sample only decides how evenly they spread.
SAMPLE = 4096
PIVOTS = 16
RINGS = 8
CHUNK = 1024
QUERY_BLOCK = 512


@dataclass
class _Rings:
    """Where rings lie; after indexing, also what each of them holds."""
    pivots: np.ndarray
    edges: np.ndarray
    #: Per ring: distances of its nearest and farthest vector, and the greatest squared norm.
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    norm: np.ndarray | None = None
    count: np.ndarray | None = None

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(((vectors[:, None, :].astype(float) - self.pivots[None]) ** 2).sum(axis=2))

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """Per query and ring, a score that no vector of the ring exceeds."""
        at = np.repeat(self.distances(queries), RINGS, axis=1)
        gap = np.maximum(0, np.maximum(at - self.far, self.near - at))
        bound = ((queries.astype(float) ** 2).sum(axis=1)[:, None] + self.norm - gap ** 2) / 2
        return np.where(self.count > 0, bound + 1e-9 * np.abs(bound) + 1e-6, -np.inf)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(column), width), dtype=np.int64)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; by floating point where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2 ** 53 else a @ b.T


def _choose_rings(sample: np.ndarray) -> _Rings:
    """Pivots by a few rounds of k-means, ring edges by quantiles of distance."""
    rng = np.random.default_rng(0)
    points = np.unique(sample, axis=0).astype(float)
    pivots = points[rng.permutation(len(points))[:PIVOTS]]
    rings = _Rings(pivots, np.zeros((len(pivots), RINGS - 1)))
    for _ in range(5):
        own = rings.distances(points).argmin(axis=1)
        rings.pivots = np.array([points[own == p].mean(axis=0) if (own == p).any() else rings.pivots[p]
                                 for p in range(len(pivots))])
    distance = rings.distances(points)
    own = distance.argmin(axis=1)
    for p in range(len(pivots)):
        if (own == p).any():
            rings.edges[p] = np.quantile(distance[own == p, p], np.arange(1, RINGS) / RINGS)
    return rings


def _file(vectors: DataFrame, rings: _Rings, width: int) -> DataFrame:
    """Each vector with its ring and its distance from the ring's pivot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                distance = rings.distances(_matrix(part.column("vector"), width))
                own = distance.argmin(axis=1)
                nearest = distance[np.arange(len(own)), own]
                ring = own * RINGS + (rings.edges[own] < nearest[:, None]).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("vector"), pa.array(ring, pa.int32()), pa.array(nearest)],
                    names=["id", "vector", "ring", "distance"])

    return vectors.select("id", "vector").mapInArrow(run, "id bigint, vector array<bigint>, ring int, distance double")


def _chunks(filed: DataFrame, width: int) -> DataFrame:
    """Filed vectors as matrices: up to ``CHUNK`` neighbours of one ring per row."""
    schema = "ring int, n bigint, near double, far double, norm double, ids binary, vectors binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ring = batch.column("ring").to_numpy()
            breaks = np.flatnonzero(np.diff(ring)) + 1
            for start, end in zip([0, *breaks], [*breaks, len(ring)]):
                for at in range(start, end, CHUNK):
                    part = batch.slice(at, min(CHUNK, end - at))
                    vectors, distance = _matrix(part.column("vector"), width), part.column("distance").to_numpy()
                    row = {"ring": int(ring[at]), "n": part.num_rows, "near": distance.min(), "far": distance.max(),
                           "norm": float((vectors.astype(float) ** 2).sum(axis=1).max()),
                           "ids": part.column("id").to_numpy().astype(np.int64).tobytes(), "vectors": vectors.tobytes()}
                    yield pa.RecordBatch.from_pylist([row], schema=arrow)

    arrow = pa.schema([("ring", pa.int32()), ("n", pa.int64()), ("near", pa.float64()), ("far", pa.float64()),
                       ("norm", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())])
    # The id breaks ties, so that many equal vectors do not end up in one task.
    return (filed.repartitionByRange("ring", "distance", "id").sortWithinPartitions("ring", "distance", "id")
            .mapInArrow(run, schema))


def _search(queries: DataFrame, chunks: DataFrame, rings: _Rings, k: int, width: int, first: bool) -> DataFrame:
    """The best k of each chunk for each query (id, vector, least) that needs
    its ring; ``first`` takes a query's most promising rings that hold enough
    vectors, otherwise all others that may hold a score of ``least``."""
    def needs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(start, QUERY_BLOCK)
                vectors = _matrix(part.column("vector"), width)
                ids = part.column("id").to_numpy().astype(np.int64)
                least = part.column("least").to_numpy()
                bound = rings.best_scores(vectors)
                order = np.argsort(-bound, axis=1, kind="stable")
                held_before = np.cumsum(rings.count[order], axis=1) - rings.count[order]
                promising = np.empty(bound.shape, dtype=bool)
                np.put_along_axis(promising, order, held_before <= k, axis=1)
                wanted = np.isfinite(bound) & (promising if first else ~promising & (bound >= least[:, None]))
                for ring in np.flatnonzero(wanted.any(axis=0)):
                    rows = wanted[:, ring]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ring], pa.int32()), pa.array([ids[rows].tobytes()]),
                         pa.array([least[rows].tobytes()]), pa.array([vectors[rows].tobytes()])],
                        names=["ring", "query_ids", "least", "queries"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_buffer() for n in ("ids", "vectors", "query_ids", "least", "queries")}
                ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                scores = _products(np.frombuffer(row["queries"], np.int64).reshape(-1, width),
                                   np.frombuffer(row["vectors"], np.int64).reshape(-1, width))
                q, v = np.nonzero((scores >= np.frombuffer(row["least"], np.int64)[:, None]) & (ids != asked[:, None]))
                order = np.lexsort((ids[v], -scores[q, v], q))
                q, v = q[order], v[order]
                rank = np.arange(len(q)) - np.searchsorted(q, q)
                q, v = q[rank < k], v[rank < k]
                yield pa.RecordBatch.from_arrays([pa.array(asked[q]), pa.array(ids[v]), pa.array(scores[q, v])],
                                                 names=["query_id", "id", "score"])

    asked = queries.mapInArrow(needs, "ring int, query_ids binary, least binary, queries binary")
    return asked.join(chunks.select("ring", "ids", "vectors"), "ring").mapInArrow(score, "query_id bigint, id bigint, score bigint")


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best-scored vectors for each query, by integer inner product.

    Both tables have ``id`` and ``vector`` (array<bigint>).  Returns query_id,
    rank (from 1), id and score; ties go to the smaller id, and a vector with
    the query's id is left out.  With fewer vectors than k, all are returned.
    Rows with a null id or vector take no part, repeated rows count once, and
    of several vectors with one id the least is taken.  Shorter vectors count
    as filled up with zeros.  Scores must fit in 64 bits.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "nearest")
    one_each = lambda df: (df.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
                           .groupBy(F.col("id").cast("bigint").alias("id")).agg(F.min("vector").alias("vector")))
    sizes = vectors.agg(F.max(F.size("vector")).alias("width"), F.count("id").alias("n")).first()
    width = max(1, sizes["width"] or 1)
    share = min(1.0, SAMPLE / 2 / max(1, sizes["n"]))
    drawn = one_each(vectors).where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) <= share * 1_000_003).limit(SAMPLE).toArrow()
    if drawn.num_rows == 0:
        drawn = one_each(vectors).limit(1).toArrow()
    if drawn.num_rows == 0:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")
    rings = _choose_rings(_matrix(drawn.column("vector").combine_chunks(), width))

    _chunks(_file(one_each(vectors), rings, width), width).write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    held = {r["ring"]: r for r in chunks.groupBy("ring").agg(
        F.min("near").alias("near"), F.max("far").alias("far"), F.max("norm").alias("norm"), F.sum("n").alias("count")).collect()}
    for name in ("near", "far", "norm", "count"):
        setattr(rings, name, np.array([held[r][name] if r in held else 0 for r in range(len(rings.pivots) * RINGS)], dtype=float))

    # Queries in the order of their rings, so that those of a block need the same ones.
    asked = _file(one_each(queries), rings, width).repartitionByRange("ring", "id").sortWithinPartitions("ring", "id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    lowest = F.lit(-2 ** 63).cast("bigint")
    ranked(_search(asked.withColumn("least", lowest), chunks, rings, k, width, first=True)).write.parquet(f"{folder}/first")
    found = spark.read.parquet(f"{folder}/first")
    reached = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    rest = asked.join(reached, "id", "left").withColumn("least", F.coalesce("least", lowest)).sortWithinPartitions("ring", "id")
    more = _search(rest, chunks, rings, k, width, first=False)
    return ranked(found.drop("rank").unionByName(more)).select("query_id", "rank", "id", "score")
