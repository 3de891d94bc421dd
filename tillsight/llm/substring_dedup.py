"""Removes passages of words that an earlier document already has.

First pass: merged count-min sketches of window anchors. Second pass: exact
grouping of only those windows that the sketches call repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.documents import keyed_texts
from tillsight.llm.repeated_passages import positions_within, repeated_runs, whole_groups, window_runs
from tillsight.llm.sketch import count_keys
from tillsight.llm.text_arrays import BLANK_SEPARATED, RollingHash, Words, binary_column, mix, text_blocks


def repeated_word_spans(docs: DataFrame, window: int = 50, log_width: int = 26) -> DataFrame:
    """Word spans covered by a window that also starts in an earlier document.

    ``docs`` are rows of ``keyed_texts``. Returns ``doc_key``, ``text_key`` and
    the half-open span ``start``, ``stop`` in words; spans of a document may
    overlap. Windows are compared by 128-bit hashes.
    """
    gram = window // 2 + 1
    session = docs.sparkSession

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in text_blocks(batch.column("text")):
            words = block.words(BLANK_SEPARATED)
            yield window_runs(RollingHash(words.hashes()), words.first, window, gram).anchors

    found = session.sparkContext.broadcast(count_keys(docs.select("text"), anchors, log_width))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of windows that may be repeated, each with its windows' hashes.

        Of equal runs in a block only the earliest document's is compared. The
        others are repeated for certain: they carry no hashes and any key."""
        for batch in batches:
            ids, texts = (batch.column(c).to_numpy() for c in ("doc_key", "text_key"))
            for block in text_blocks(batch.column("text")):
                words = block.words(BLANK_SEPARATED)
                one, two = RollingHash(words.hashes()), RollingHash(words.hashes(1), 1)
                runs = repeated_runs(window_runs(one, words.first, window, gram), found.value, one, window)
                if len(runs.starts) == 0:
                    continue
                row = np.searchsorted(words.first, runs.starts, "right") - 1
                owner = ids[row + block.first_row]
                ends = runs.starts + runs.counts + window - 1
                earliest = _earliest(one.of(runs.starts, ends), two.of(runs.starts, ends), owner)
                settled = owner > earliest
                counts = np.where(settled, 0, runs.counts)
                begins = np.repeat(runs.starts, counts) + positions_within(counts)
                hashes = np.stack([h.of(begins, begins + window) for h in (one, two)], axis=1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(settled, mix(one.of(runs.starts, ends) ^ owner.view(np.uint64)), runs.anchors).view(np.int64)),
                    pa.array(owner), pa.array(texts[row + block.first_row]),
                    pa.array((runs.starts - words.first[row]).astype(np.int32)),
                    pa.array(runs.counts.astype(np.int32)),
                    binary_column(hashes, counts * 16),
                ], ["anchor", "doc_key", "text_key", "start", "windows", "hashes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            ids, texts, begins, counts = (
                table[c].to_numpy() for c in ("doc_key", "text_key", "start", "windows"))
            packed = table["hashes"].to_pylist()
            settled = np.array([len(x) == 0 for x in packed])
            hashes = np.frombuffer(b"".join(packed), np.uint64).reshape(-1, 2)
            sizes = np.where(settled, 0, counts)
            row = np.repeat(np.arange(len(ids)), sizes)
            place = begins[row] + positions_within(sizes)
            covered = ids[row] > _earliest(hashes[:, 0], hashes[:, 1], ids[row])
            row, place = row[covered], place[covered]
            new = np.ones(len(row), bool)
            new[1:] = (np.diff(place) != 1) | (row[1:] != row[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(row))[: len(first)] - 1
            whole = np.flatnonzero(settled)
            take = np.concatenate([row[first], whole])
            starts = np.concatenate([place[first], begins[whole]])
            stops = np.concatenate([place[last], begins[whole] + counts[whole] - 1]) + window
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[take]), pa.array(texts[take]), pa.array(starts.astype(np.int32)), pa.array(stops.astype(np.int32))],
                ["doc_key", "text_key", "start", "stop"])

    runs = docs.mapInArrow(
        candidates, "anchor long, doc_key long, text_key long, start int, windows int, hashes binary"
    )
    return (
        runs.repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(compare, "doc_key long, text_key long, start int, stop int")
    )


def _earliest(one: np.ndarray, two: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each 128-bit hash, the smallest owner that any equal hash has."""
    order = np.lexsort((owner, two, one))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)
    head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    result = np.empty_like(owner)
    result[order] = owner[order][head]
    return result


def remove_repeated_passages(docs: DataFrame, window: int = 50, log_width: int = 26) -> DataFrame:
    """Each document without the words that earlier documents already have.

    A word goes if it lies in a window of ``window`` words of its document that
    also starts in a document with a smaller ``doc_id``; windows are judged on
    the texts as given. Words are separated by ASCII white space and compared
    as they are. The first document that has a passage keeps it, so do repeats
    inside one document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the words left, joined by one space. A null text counts as empty.
    Rows without an id come after all others: they lose what any identified
    document has. Rows that share an id never remove words from each other.
    """
    texts = keyed_texts(docs)
    spans = (
        repeated_word_spans(texts, window, log_width).groupBy("doc_key", "text_key")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans")
            for block in text_blocks(batch.column("text")):
                words = block.words(BLANK_SEPARATED)
                removed = np.zeros(len(words.starts) + 1, np.int64)
                for row in range(block.rows):
                    if found := spans[block.first_row + row].as_py():
                        for span in found:
                            removed[words.first[row] + span["start"]] += 1
                            removed[words.first[row] + span["stop"]] -= 1
                gone = np.cumsum(removed)[:-1] > 0
                kept, ends = joined_words(words, ~gone)
                gone_before = np.append(0, np.cumsum(gone))[words.first]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.first_row, block.rows),
                    pa.array(np.diff(words.first)), pa.array(np.diff(gone_before)),
                    binary_column(kept, ends).cast(pa.string()),
                ], ["doc_id", "n_words", "n_removed", "kept"])

    return (
        texts.join(spans, ["doc_key", "text_key"], "left").select("doc_id", "text", "spans")
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
    )


def joined_words(words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of every row, joined by one space: all bytes, and the
    number of bytes per row."""
    last = np.zeros(len(keep), bool)
    rows = words.rows()[keep]
    at = np.flatnonzero(keep)
    last[at[np.append(rows[1:] != rows[:-1], True)[: len(at)]]] = True
    lengths = np.where(keep, words.ends - words.starts + ~last, 0)
    data = np.full(int(lengths.sum()), 0x20, np.uint8)
    begins = np.cumsum(lengths) - lengths
    sizes = np.where(keep, words.ends - words.starts, 0)
    offset = positions_within(sizes)
    data[np.repeat(begins, sizes) + offset] = words.block.data[np.repeat(words.starts, sizes) + offset]
    return data, np.diff(np.append(0, np.cumsum(lengths))[words.first])
