"""Nearest neighbours of vectors through binary codes and multi-index hashing.

Vectors become 64-bit codes by a learned rotation. Codes are cut into eight
bytes, each with an index of its own. If two codes differ in at most r bits,
some byte of them differs in at most r // 8: so looking up all nearby values of
every byte finds every code within r. Their vectors are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS, PARTS = 64, 8
_BYTE_DISTANCE = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)[None, :])
RESULT = "query_id long, vec_id long, score double"


@dataclass
class BinaryCodes:
    """``center``, ``scale`` and ``rotation`` turn vectors into codes; neighbours
    usually lie within ``radius`` bits."""

    center: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of eight bytes per vector."""
        return np.packbits((vectors - self.center) @ self.rotation > 0, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls, of equal lengths, as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without vectors that are null,
    empty or zero, or that hold a null, an infinity or a NaN."""
    limit = F.lit(float("inf"))
    values = F.col("embedding").cast("array<double>")
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")).where(
        F.col("vec_id").isNotNull()
        & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)), F.lit(False))
        & F.exists("embedding", lambda x: x != 0)
    )


def learn_codes(vectors: DataFrame, neighbours: int, sample_rows: int = 4_000, recall: float = 0.98) -> BinaryCodes:
    """Fit rotation and radius on about ``sample_rows`` vectors, chosen by a hash of their id.

    The rotation lets the codes lose as little as possible: it alternates between
    the codes of the rotated sample and the rotation that best fits them. The
    radius holds the share ``recall`` of the sample's own nearest neighbours,
    which lie farther apart than those in all rows.
    """
    share = min(1.0, sample_rows / max(1, vectors.count()))
    chosen = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = sorted((r.vec_id, r.embedding) for r in chosen.toLocalIterator())
    if not rows:
        return BinaryCodes(np.zeros(1), np.zeros((1, BITS)), BITS)
    sample = np.array([v for _, v in rows])
    width = sample.shape[1]
    rng = np.random.default_rng(0)
    # more bits than dimensions come from further random directions of the same space
    rotation = np.linalg.qr(rng.normal(size=(max(width, BITS), max(width, BITS))))[0][:width, :BITS]
    center = sample.mean(axis=0)
    moved = sample - center
    for _ in range(40):
        left, _, right = np.linalg.svd(moved.T @ np.sign(moved @ rotation), full_matrices=False)
        rotation = left @ right
    codes = BinaryCodes(center, rotation, BITS)
    asked = sample[:: max(1, len(sample) // 400)]
    products = asked @ sample.T
    order = np.argsort(-products, axis=1)[:, : neighbours + 1]
    packed, own = codes.encode(sample), codes.encode(asked)
    distance = np.bitwise_count(packed[order] ^ own[:, None, :]).sum(axis=2)
    codes.radius = int(np.quantile(distance, recall))
    return codes


class _MultiIndex:
    """The vectors of one block, found by the bytes of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: BinaryCodes):
        self.ids, self.vectors, self.radius = ids, vectors, codes.radius
        self.packed = codes.encode(vectors)
        self.words = np.ascontiguousarray(self.packed).view(np.uint64)[:, 0]
        self.order = np.argsort(self.packed, axis=0, kind="stable")
        self._near: dict[tuple[int, int], np.ndarray] = {}

    def _probe(self, part: int, value: int) -> np.ndarray:
        """Rows whose byte ``part`` is near enough to ``value`` by the pigeonhole rule."""
        found = self._near.get((part, value))
        if found is None:
            order = self.order[:, part]
            near = _BYTE_DISTANCE[value][self.packed[order, part]] <= self.radius // PARTS
            found = self._near[part, value] = order[near].astype(np.int32)
        return found

    def search(self, own_id: int, vector: np.ndarray, code: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        found = np.zeros(len(self.ids), bool)
        for part in range(PARTS):
            found[self._probe(part, int(code[part]))] = True
        rows = np.flatnonzero(found)
        rows = rows[np.bitwise_count(self.words[rows] ^ code.view(np.uint64)[0]) <= self.radius]
        rows = rows[self.ids[rows] != own_id]
        scores = self.vectors[rows] @ vector
        if len(rows) > 4 * count:
            kept = scores >= np.partition(scores, -count)[-count]
            rows, scores = rows[kept], scores[kept]
        best = np.lexsort((self.ids[rows], -scores))[:count]
        return self.ids[rows[best]], scores[best]


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, count: int = 20, block_rows: int = 50_000, query_rows: int = 20_000
) -> DataFrame:
    """For each query the ``count`` vectors with the largest inner product.

    Both tables have ``vec_id`` and ``embedding``; vectors of one length.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id. A vector is no
    neighbour of its own id. Vectors that are null, zero or not finite take no
    part. Of rows with the same id and vector, one counts.

    All vectors are indexed, in blocks of ``block_rows``, and each block answers
    all queries, which are sent in parts of ``query_rows``. Where fewer than
    ``count`` neighbours lie within the radius, all vectors are compared.
    """
    usable = usable_vectors(vectors).dropDuplicates(["vec_id", "embedding"])
    asked = usable_vectors(queries).dropDuplicates(["vec_id", "embedding"])
    codes = learn_codes(usable, count)
    context = vectors.sparkSession.sparkContext
    found = None
    for ids, matrix in _parts(asked, query_rows):
        sent = context.broadcast((ids, matrix, codes))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            own_ids, asked_vectors, codes = sent.value
            for block_ids, block in _blocks(batches, block_rows):
                own_codes = codes.encode(asked_vectors)
                index = _MultiIndex(block_ids, block, codes)
                every = _MultiIndex(block_ids, block, BinaryCodes(codes.center, codes.rotation, BITS))
                for begin in range(0, len(own_ids), 1_000):
                    answers = []
                    for at in range(begin, min(begin + 1_000, len(own_ids))):
                        near, scores = index.search(own_ids[at], asked_vectors[at], own_codes[at], count)
                        if len(near) < min(count, len(block_ids)):
                            near, scores = every.search(own_ids[at], asked_vectors[at], own_codes[at], count)
                        answers.append((np.full(len(near), own_ids[at]), near, scores))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*answers)], ["query_id", "vec_id", "score"])

        part = usable.mapInArrow(search, RESULT)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def _parts(queries: DataFrame, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids: list[int] = []
    rows: list[list[float]] = []
    for row in queries.toLocalIterator():
        ids.append(row.vec_id)
        rows.append(row.embedding)
        if len(ids) == size:
            yield np.array(ids), np.array(rows)
            ids, rows = [], []
    if ids:
        yield np.array(ids), np.array(rows)


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    rows = 0
    for batch in batches:
        if batch.num_rows:
            held.append((batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"))))
            rows += batch.num_rows
        if rows >= size:
            yield tuple(np.concatenate(part) for part in zip(*held))
            held, rows = [], 0
    if held:
        yield tuple(np.concatenate(part) for part in zip(*held))
