"""SimHash fingerprints of texts, linked by exact search in vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to a chosen
one. Two fingerprints within the radius of each other have distances to any third
that differ by the radius at most (the triangle inequality), so a pair can only be
torn apart near a boundary. What lies there goes to both sides, and every shard
then finds its own pairs without asking another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import components
from tillsight.llm.documents import keyed_texts
from tillsight.session import ensure_checkpoint_dir

#: Fingerprints a shard should hold, and the sample per shard from which the tree is built.
SHARD, SAMPLE_PER_SHARD, LARGEST_SAMPLE = 40_000, 64, 1 << 20
#: Fingerprints that are compared with each other directly.
LEAF, MATRIX = 256, 1 << 21
VANTAGE_TRIALS, SPREAD_SAMPLE = 12, 512
_BLANK = re.compile(rb"[ \t-\r]")
_PIECE = 1 << 20


def _distance(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return np.bitwise_count(one ^ two)


def _pieces(text: bytes) -> Iterator[bytes]:
    """Parts of about a megabyte, cut at white space."""
    begin = 0
    while begin < len(text):
        cut = _BLANK.search(text, begin + _PIECE)
        end = cut.start() if cut else len(text)
        yield text[begin:end]
        begin = end


def fingerprint(text: bytes, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of the ``words``-word shingles of a text, repeats included.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. A text of
    fewer words is one shingle; without words the fingerprint is zero."""
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for piece in _pieces(text.lower()):
        found = tail + piece.split()
        if len(found) >= words:
            shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
            hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), np.uint64, len(found) - words + 1)
            for begin in range(0, len(hashes), 1 << 16):
                part = hashes[begin : begin + (1 << 16)].astype("<u8").view(np.uint8)
                ones += np.unpackbits(part.reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(hashes)
            found = found[len(found) - words + 1 :]
        tail = found
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(tail), seed) if tail else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(texts: DataFrame, words: int) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_buffer().to_pybytes(), words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "print"])

    return texts.select("doc_id", "text").mapInArrow(compute, "doc_id long, print long")


def _vantage(points: np.ndarray, radius: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A point and a distance that split ``points`` with few of them near the boundary.

    Up to the distance a point lies inside. Without a split that leaves both sides
    clearly smaller than the whole, returns nothing."""
    seen = points if len(points) <= SPREAD_SAMPLE else rng.choice(points, SPREAD_SAMPLE, replace=False)
    best, choice = 0.85, None
    for vantage in rng.choice(points, VANTAGE_TRIALS):
        held = np.cumsum(np.bincount(_distance(seen, vantage), minlength=65))[:65] / len(seen)
        outside = 1 - np.concatenate([np.zeros(radius), held[: 65 - radius]])
        larger = np.maximum(held, outside)
        # the cost of comparing all points on each side with each other
        cost = np.where(larger < 0.9, held**2 + outside**2, 2)
        cut = int(np.argmin(cost))
        if cost[cut] < best:
            best, choice = cost[cut], (vantage, cut)
    return choice


class VantageTree:
    """A tree whose leaves are numbered shards, built over a sample."""

    def __init__(self, sample: np.ndarray, shards: int, radius: int):
        self.radius, self.leaves, rng = radius, 0, np.random.default_rng(5)
        self.root = self._build(sample, max(len(sample) // max(shards, 1), 2), rng)

    def _build(self, points: np.ndarray, size: int, rng: np.random.Generator):
        split = _vantage(points, self.radius, rng) if len(points) > size else None
        if split is None:
            self.leaves += 1
            return self.leaves - 1
        near = _distance(points, split[0]) <= split[1]
        return (*split, self._build(points[near], size, rng), self._build(points[~near], size, rng))

    def shards(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each shard the positions of the points that belong to it or lie so
        near its boundary that their partners may be in it."""
        waiting = [(self.root, np.arange(len(points)))]
        while waiting:
            node, at = waiting.pop()
            if len(at) == 0:
                continue
            if isinstance(node, int):
                yield node, at
                continue
            vantage, cut, inside, outside = node
            distance = _distance(points[at], vantage)
            waiting.append((inside, at[distance <= cut]))
            waiting.append((outside, at[distance.astype(np.int64) > cut - self.radius]))


def _groups(points: np.ndarray, radius: int) -> np.ndarray:
    """For each point the position of one that stands for its connected group.

    Reached points are not compared again, so dense groups cost little."""
    group = np.arange(len(points))
    left = np.arange(len(points))
    while len(left):
        start, left = left[0], left[1:]
        front = np.array([start])
        while len(front) and len(left):
            step = max(MATRIX // len(left), 1)
            now, front = front[:step], front[step:]
            near = (_distance(points[now][:, None], points[left][None, :]) <= radius).any(axis=0)
            group[left[near]] = start
            front, left = np.concatenate([front, left[near]]), left[~near]
    return group


def linked_points(points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``a``, ``b`` that connect different points exactly as all pairs within
    ``radius`` would: each point has at most one link per leaf of the local tree."""
    rng, waiting, links = np.random.default_rng(6), [points], []
    while waiting:
        part = waiting.pop()
        split = _vantage(part, radius, rng) if len(part) > LEAF else None
        if split:
            distance = _distance(part, split[0]).astype(np.int64)
            waiting += [part[distance <= split[1]], part[distance > split[1] - radius]]
            continue
        if len(part) <= LEAF and ((_distance(part[:, None], part[None, :]) <= radius).sum() == len(part)):
            continue
        group = _groups(part, radius)
        joined = group != np.arange(len(part))
        links.append(np.stack([part[group[joined]], part[joined]]))
    found = np.unique(np.concatenate(links, axis=1), axis=1) if links else np.zeros((2, 0), np.uint64)
    return found[0], found[1]


def _near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints (``print``, each once)."""
    count = prints.count()
    shards = -(-count // SHARD)
    wanted = min(shards * SAMPLE_PER_SHARD, LARGEST_SAMPLE)
    sample = np.zeros(0, np.uint64)
    if shards > 1:
        # fingerprints are alike in no order, so their hashes thin them evenly
        share = F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < int(min(wanted / count, 1) * (1 << 30))
        sample = prints.where(share).toPandas()["print"].to_numpy().view(np.uint64)
    tree = VantageTree(np.sort(sample), shards, radius)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("print").to_numpy().view(np.uint64)
            for shard, at in tree.shards(points):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), shard, np.int32)), pa.array(points[at].view(np.int64))], ["shard", "print"])

    dealt = prints.mapInArrow(deal, "shard int, print long")
    # a shard that cannot be split (many fingerprints all close together) is cut into slices, each two of which meet
    sizes = dealt.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / (4 * SHARD)).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("print"), F.col("slices")).cast("int")
    met = dealt.join(sizes, "shard").withColumn("own", own).select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other"), "own", "print")

    def link(block: pa.Table) -> pa.Table:
        a, b = linked_points(block.column("print").to_numpy().view(np.uint64), radius)
        return pa.table({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    return met.select("shard", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "print").groupBy(
        "shard", "one", "two").applyInArrow(link, "a long, b long")


def as_hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def simhash_groups(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most ``radius`` bits.

    Texts are lower-cased (A-Z) and split at white space. Returns one row per input
    row: ``doc_id``, ``fingerprint`` as 16 hexadecimal digits and ``component_id``,
    the smallest id reached over any number of links.

    Null and empty texts have the fingerprint zero and are linked like any other.
    Rows without an id take part and get the smallest id of their group, null if it
    has none. Repeated rows are returned each. Only ``doc_id`` and ``text`` are read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = _fingerprints(keyed_texts(docs), words).checkpoint()
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("least")).checkpoint()
    links = _near_links(prints.select("print"), radius)
    reached = prints.join(components(links), F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    least = reached.groupBy("component").agg(F.min("least").alias("component_id"))
    named = reached.join(least, "component").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", as_hex(F.col("print")).alias("fingerprint"), "component_id")
