"""Phrases whose words occur together more often than their parts would suggest.

Phrases of all lengths are counted in the same scans (dynamic itemset counting). The
corpus lies in shards that are scanned in turn. A longer phrase is counted from the
scan after the one in which both phrases of one word less reached the threshold, and
until it has seen every shard once. So a phrase need not wait for a full pass over
the shorter ones, and phrases with rare parts are never counted.

These scans count in a fixed number of cells, which several phrases may share. That
never makes a count too low. What reached the threshold is then counted exactly.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.arrow_rows import rows_of
from tillsight.llm.documents import ROWS_PER_BATCH
from tillsight.llm.text_arrays import TextBlock, Words, mix, text_blocks
from tillsight.session import ensure_checkpoint_dir

#: A long text is counted in parts of this many bytes.
PART_BYTES = 1 << 20
#: There is a cell for so many bytes of text, within these bounds: a task holds a byte or
#: two for each. With more text, more rare phrases are counted exactly as well.
BYTES_PER_CELL, LEAST_LOG_CELLS, MOST_LOG_CELLS = 16, 16, 28
SLICE, MERGE_TASKS = 1 << 16, 8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORDS = ~_BREAKS
_IN_WORDS[[0x20, 0x09]] = False


def _parts(block: TextBlock, overlap: int, size: int) -> Iterator[tuple[TextBlock, int]]:
    """The block, or, of a single long text, parts of about ``size`` bytes that begin with the last
    ``overlap`` words of the part before, and the number of these words."""
    if block.rows > 1 or len(block.data) <= size:
        yield block, 0
        return
    begin, end, skip = 0, 0, 0
    while end < len(block.data):
        end = min(end + size, len(block.data))
        rest = _IN_WORDS[block.data[end : end + size]]
        while len(rest) and rest.all():
            end += len(rest)
            rest = _IN_WORDS[block.data[end : end + size]]
        end += int(np.argmin(rest)) if len(rest) else 0
        part = block.data[begin:end]
        yield TextBlock(part, np.array([0, len(part)]), block.first_row), skip
        inside = _IN_WORDS[part]
        starts = np.flatnonzero(inside & np.append(True, ~inside[:-1]))[-overlap:] if overlap else np.zeros(0, int)
        skip, begin = len(starts), begin + int(starts[0]) if len(starts) else end


def _keys(words: Words, langs: np.ndarray, longest: int) -> list[np.ndarray]:
    """For 1, 2, ... words the 64-bit hashes of the phrases that start at each word."""
    keys = [mix(words.hashes() ^ langs[words.rows()])]
    while len(keys) < longest:
        before = keys[-1]
        keys.append(mix(before[:-1] * _FACTOR + keys[0][len(keys) :]) if len(before) else before)
    return keys


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One string per row of the word bounds ``starts`` and ``ends``, joined by spaces."""
    count, size = starts.shape
    data = np.append(data, np.uint8(0x20))
    begins = np.full((count, 2 * size - 1), len(data) - 1)
    lengths = np.ones((count, 2 * size - 1), np.int64)
    begins[:, ::2], lengths[:, ::2] = starts, ends - starts
    lengths = lengths.ravel()
    at = np.cumsum(lengths)
    source = np.repeat(begins.ravel() - (at - lengths), lengths) + np.arange(at[-1] if len(at) else 0)
    offsets = np.append(0, at[2 * size - 2 :: 2 * size - 1]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), count, [None, pa.py_buffer(offsets), pa.py_buffer(data[source])]).cast(pa.string())


class _Cells:
    """How often the phrases in each cell were seen, up to the threshold, and which
    cells reached it: ever, and within the last cycle of scans."""

    def __init__(self, log_cells: int, support: int, shards: int):
        self.log_cells, self.support, self.shards = log_cells, support, shards
        self.totals = np.zeros(1 << log_cells, np.min_scalar_type(support))
        self.turns: list[np.ndarray] = []
        self.ever = self.recent = np.zeros((1 << log_cells) // 8, np.uint8)

    def at(self, keys: np.ndarray) -> np.ndarray:
        return keys >> np.uint64(64 - self.log_cells)

    def add(self, slices: Iterator) -> None:
        """End a scan that found these counts, in slices of the cells."""
        for number, counts in slices:
            part = self.totals[number * SLICE : (number + 1) * SLICE]
            more = np.frombuffer(zlib.decompress(counts), part.dtype)
            part[:] = np.minimum(part.astype(np.int64) + more, self.support)
        reached = np.packbits(self.totals == self.support, bitorder="little")
        self.turns = [*self.turns, reached & ~self.ever][-self.shards :]
        self.ever, self.recent = reached, np.bitwise_or.reduce(self.turns)

    def __getstate__(self) -> dict:
        """What tasks need; mostly empty cells travel compressed."""
        bits = {name: zlib.compress(getattr(self, name), 1) for name in ("ever", "recent")}
        return {"log_cells": self.log_cells, "support": self.support, **bits}

    def __setstate__(self, state: dict) -> None:
        self.log_cells, self.support = state["log_cells"], state["support"]
        self.ever, self.recent = (np.frombuffer(zlib.decompress(state[name]), np.uint8) for name in ("ever", "recent"))

    def _held(self, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        cells = self.at(keys)
        return (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        return self._held(self.ever, keys)

    def growing(self, keys: np.ndarray) -> np.ndarray:
        """Whether the phrases one word longer than ``keys``, which start at each
        word, are in the cycle in which they are counted."""
        ever, recent = self._held(self.ever, keys), self._held(self.recent, keys)
        return ever[:-1] & ever[1:] & (recent[:-1] | recent[1:])


Found = tuple[int, np.ndarray, np.ndarray, Words, np.ndarray]


def _found(batch: pa.RecordBatch, longest: int, part_bytes: int, wanted: Callable[[list[np.ndarray]], np.ndarray]) -> Iterator[Found]:
    """The wanted phrases of some texts by size: the positions of their first words, their
    hashes, all words and the row of each. ``wanted`` gets the hashes up to a size. With
    size 0 come all words."""
    langs = batch.column("lang_key").to_numpy().view(np.uint64)
    for text in text_blocks(batch.column("text"), lower=True, block_bytes=part_bytes):
        for block, skip in _parts(text, longest - 1, part_bytes):
            words = block.words(_IN_WORDS)
            row, keys = words.rows(), _keys(words, langs[block.first_row :][: block.rows], longest)
            piece = np.cumsum(_BREAKS[block.data], dtype=np.int64)[words.starts]
            together = (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])
            yield 0, np.arange(skip, len(row)), keys[0][skip:], words, row
            whole = np.ones(len(row), bool)
            for size in range(1, min(longest, len(row)) + 1):
                if size > 1:
                    whole = whole[:-1] & together[size - 2 :]
                at = np.flatnonzero(whole & wanted(keys[:size]))
                at = at[at + size > skip]
                yield size, at, keys[size - 1][at], words, row


def _tallied(shard: DataFrame, cells: _Cells, with_words: bool, longest: int) -> DataFrame:
    """What a scan adds to the cells, by slice."""
    width, part_bytes = SLICE, PART_BYTES
    kind = cells.totals.dtype

    def wanted(keys: list[np.ndarray]) -> np.ndarray:
        return cells.growing(keys[-2]) if len(keys) > 1 else np.full(len(keys[0]), with_words)

    def packed(number: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"number": [number], "counts": [zlib.compress(counts.astype(kind), 1)]})

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << cells.log_cells, kind)
        for batch in batches:
            for size, _, keys, _, _ in _found(batch, longest, part_bytes, wanted):
                if size == 0:
                    continue
                cell, n = np.unique(cells.at(keys), return_counts=True)
                counts[cell] = np.minimum(counts[cell] + n, cells.support)
        for number, part in enumerate(counts.reshape(-1, width)):
            if part.any():
                yield packed(number, part)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in groupby(rows_of(batches), itemgetter("number")):
            total = np.zeros(width, np.int64)
            for row in rows:
                total += np.frombuffer(zlib.decompress(row["counts"]), kind)
            yield packed(number, np.minimum(total, cells.support))

    slices = shard.mapInArrow(tally, "number long, counts binary")
    # the cells are few, however long the texts are
    return slices.repartition("number").coalesce(MERGE_TASKS).sortWithinPartitions("number").mapInArrow(merge, "number long, counts binary")


def _counted(stored: DataFrame, cells: _Cells, longest: int) -> DataFrame:
    """Occurrences ``n`` of each ``phrase`` of ``size`` words in a frequent cell, in parts,
    and of all words, as the phrase of size 0."""
    part_bytes = PART_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, keys, words, row in _found(batch, longest, part_bytes, lambda keys: cells.frequent(keys[-1])):
                block = words.block
                if size == 0:
                    texts, n = np.unique(row[at], return_counts=True)
                    yield rows(batch, 0, pa.array([""] * len(n), pa.string()), texts + block.first_row, n)
                    continue
                _, first, n = np.unique(keys, return_index=True, return_counts=True)
                spans = at[first][:, None] + np.arange(size)
                yield rows(batch, size, _spelled(block.data, words.starts[spans], words.ends[spans]), row[at[first]] + block.first_row, n)

    def rows(batch: pa.RecordBatch, size: int, phrase: pa.Array, row: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            batch.column("lang").take(pa.array(row)), phrase, pa.array(np.full(len(row), size, np.int32)), pa.array(n.astype(np.int64)),
        ], ["lang", "phrase", "size", "n"])

    return stored.mapInArrow(count, "lang string, phrase string, size int, n long")


def phrase_counts(docs: DataFrame, longest: int = 3, support: int = 10, shards: int = 3) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``support`` times in a language.

    Returns ``lang``, ``phrase``, ``size`` and its occurrences ``n``, and per language a
    row of size 0 with the number of all words. See :func:`collocations` for what
    words and phrases are."""
    spark = docs.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    path = f"{ensure_checkpoint_dir(spark)}/shards/{uuid.uuid4().hex}"
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    docs.select(
        lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        (F.spark_partition_id() % shards).alias("shard"),
    ).write.partitionBy("shard").parquet(path)
    stored = spark.read.schema("lang string, lang_key long, text string, shard int").parquet(path)

    size = stored.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    log_cells = min(max((size // BYTES_PER_CELL).bit_length(), LEAST_LOG_CELLS), MOST_LOG_CELLS)
    cells, turn = _Cells(log_cells, support, shards), 0
    # each length starts at most one cycle after the one before
    while turn < shards or turn < longest * shards and cells.recent.any():
        shard = stored.where(F.col("shard") == turn % shards)
        cells.add(_tallied(shard, cells, turn < shards, longest).toLocalIterator())
        turn += 1
    # large partitions combine more of their phrases before the shuffle
    large = stored.coalesce(max(spark.sparkContext.defaultParallelism, size >> 28))
    counts = _counted(large, cells, longest).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= support) | (F.col("size") == 0)).checkpoint()


def _inner_phrases(size: int) -> list:
    """The shorter phrases of at least two words within ``words``."""
    return [
        F.array_join(F.slice("words", begin, length), " ")
        for length in range(2, size) for begin in range(1, size - length + 2)
    ]


def collocations(
    docs: DataFrame, longest: int = 3, support: int = 10, covered_percent: int = 50, limit: int = 2000, shards: int = 3
) -> DataFrame:
    """The phrases of 2 to ``longest`` words of each language that hold together best.

    Texts are lower-cased (A-Z) and cut at ``. , ; : ! ?`` and line ends; words lie
    between blanks and tabs, phrases within one piece. With ``a`` occurrences of a
    phrase and ``l`` and ``r`` of its two parts, its ``score`` is a million times
    a * a / (l * r), rounded down, for the cut with the lowest score (the first of
    equals). A phrase is left out if a longer one that holds it has at least
    ``covered_percent`` of its occurrences.

    Returns the first ``limit`` phrases per language by score, then ``a``, then
    text: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``. A null language is ``und``, a null text is empty.
    Repeated rows count each time; only ``lang`` and ``text`` are read. An empty
    table gives no rows."""
    counts = phrase_counts(docs, longest, support, shards)
    known = counts.where("size > 0").select("lang", "phrase", F.col("n").cast("decimal(15,0)").alias("n"))
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ")).withColumn(
        "right", F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " "))
    part = lambda name, n: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (l * r)"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.lit(None).cast("array<string>")
    for size in range(3, longest + 1):
        inner = F.when(F.col("size") == size, F.array(*_inner_phrases(size))).otherwise(inner)
    longer = phrases.select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("most") < covered_percent * F.col("a"), F.lit(True)))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    flat = kept.select("lang", "phrase", "a", F.col("cut.l").cast("long").alias("l"), F.col("cut.r").cast("long").alias("r"), "cut.score")
    # the best of many small parts first, so that no task sorts a whole language
    few = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    flat = flat.withColumn("rank", F.row_number().over(few)).where(F.col("rank") <= limit)
    flat = flat.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= limit)
    totals = counts.where("size = 0").select("lang", "n")
    return flat.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
