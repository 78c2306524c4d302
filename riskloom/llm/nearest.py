"""Nearest neighbours of vectors through multi-index hashing.

Vectors become binary codes: the signs of their coordinates after learned rotations. The rotations come from
a principal component analysis and are then turned, step by step, to bring the coordinates near the corners
of a cube, so that close vectors share most of their bits. A code of ``BITS`` bits is split into bytes, and
each byte has an index from its value to the codes that hold it.

If two codes differ in at most ``r`` bits, then some byte differs in at most ``r`` / (number of bytes) bits.
So probing each index for all values within that many bits finds every code within radius ``r``. Those codes
are ranked by the distance of the original vectors, in double precision.

Rotations and radius are fitted to at most ``SAMPLE_ROWS`` vectors, those with the smallest hash of their
id. The radius holds ``COVERED`` of the sample's own nearest neighbours; in the full table the nearest are
closer still. Where fewer than ``k`` codes of a block lie within it, the radius grows until there are enough.

All vectors are indexed, in blocks of about ``BLOCK_ROWS``; queries lie in blocks too. Each pair of blocks is
one group of bounded size, and passes on at most ``k`` results for each query.

Odd input: null and zero vectors, and those with null or non-finite components or another length than most,
take no part; rows with the same id count as one, with the smallest of their vectors; ties go to the smaller
id; with fewer than ``k`` candidates all are returned, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 256
MAX_COMPONENTS = 64
SAMPLE_ROWS = 8_192
COVERED = 0.99
BLOCK_ROWS = 16_384
QUERY_ROWS = 2_048

_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass(frozen=True)
class Coder:
    """Centre, projection onto ``BITS`` directions, and search radius."""

    centre: np.ndarray
    projection: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.projection > 0, axis=1)


def _rotation(points: np.ndarray, rng: np.random.Generator, steps: int = 20) -> np.ndarray:
    """A rotation that brings points near the corners of a cube, from a random start."""
    turn = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.sign(points @ turn).T @ points)
        turn = (left @ right).T
    return turn


def fit(sample: np.ndarray, k: int = 10, seed: int = 11) -> Coder:
    """Learn the codes from a sample of vectors, one per row."""
    rng = np.random.default_rng(seed)
    centre = sample.mean(axis=0)
    size = min(sample.shape[1], MAX_COMPONENTS)
    axes = np.linalg.svd(np.cov((sample - centre).T).reshape(sample.shape[1], -1))[0][:, :size]
    points = (sample - centre) @ axes
    turns = [_rotation(points, rng) for _ in range(-(-BITS // size))]
    coder = Coder(centre, (axes @ np.hstack(turns))[:, :BITS], BITS)
    codes, seen = coder.codes(sample), []
    for i in range(min(len(sample), 256)):
        distance = ((sample - sample[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        near = np.argsort(distance)[: min(k, len(sample) - 1)]
        seen.append(np.bitwise_count(codes[near] ^ codes[i]).sum(axis=1))
    found = np.concatenate(seen) if seen else np.zeros(0)
    return Coder(centre, coder.projection, int(np.ceil(np.quantile(found, COVERED))) if len(found) else BITS)


class CodeIndex:
    """For each byte of the codes, the rows in order of its value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.words = np.ascontiguousarray(codes).view(np.uint64)
        self.rows = np.argsort(codes, axis=0, kind="stable").T
        self.bounds = np.stack([np.searchsorted(np.sort(column), np.arange(257)) for column in codes.T.astype(np.int64)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        flips, found = radius // len(code), np.zeros(len(self.codes), bool)
        for byte, rows, bounds in zip(code, self.rows, self.bounds):
            for value in np.flatnonzero(_DISTANCE[byte] <= flips):
                found[rows[bounds[value] : bounds[value + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.words[rows] ^ code.view(np.uint64)).sum(axis=1) <= radius]


def search(
    ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, query_codes: np.ndarray, radius: int, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its id, and the ids and distances of its nearest rows."""
    index = CodeIndex(codes)
    for query_id, query, code in zip(query_ids, queries, query_codes):
        reach = radius
        while True:
            rows = index.within(code, reach)
            rows = rows[ids[rows] != query_id]
            if len(rows) >= k or reach >= BITS:
                break
            reach = min(reach + BITS // 16, BITS)
        distance = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[rows], distance))[:k]
        yield query_id, ids[rows][best], distance[best]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _bytes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BITS // 8)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and Euclidean distance ``score`` of each query's ``k`` nearest."""
    spark = vectors.sparkSession
    schema = "query_id long, vec_id long, score double"
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(usable & F.col("vec_id").isNotNull())
    lengths = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("embedding") == lengths["size"]).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    coder = spark.sparkContext.broadcast(fit(_matrix(sample.column("embedding")), k))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = coder.value.codes(_matrix(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary())], names=[*batch.schema.names, "code"]
                )

    is_asked = is_query.alias("asked")
    coded = rows.select("vec_id", "embedding", is_asked).mapInArrow(
        encode, f"vec_id long, embedding {rows.schema['embedding'].dataType.simpleString()}, asked boolean, code binary"
    )
    total, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = -(-total // BLOCK_ROWS), max(-(-asked // QUERY_ROWS), 1)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    query_block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).alias("query_block")
    every_block, every_query_block = (
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (blocks, query_blocks)
    )
    stored = coded.select("vec_id", "embedding", "code", block, every_query_block.alias("query_block"))
    queries = coded.filter("asked").select("vec_id", "embedding", "code", every_block.alias("block"), query_block)

    def search_block(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            sides = [(t.column("vec_id").to_numpy(), _matrix(t.column("embedding")), _bytes(t.column("code"))) for t in (left, right)]
            found = list(search(*sides[0], *sides[1], coder.value.radius, k))
        return pa.table(
            {
                "query_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(np.full(len(ids), q) for q, ids, _ in found)]), pa.int64()),
                "vec_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(ids for _, ids, _ in found)]), pa.int64()),
                "score": pa.array(np.concatenate([np.zeros(0), *(d for _, _, d in found)])),
            }
        )

    pairs = stored.groupBy("block", "query_block").cogroup(queries.groupBy("block", "query_block"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        pairs.applyInArrow(search_block, schema)
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
