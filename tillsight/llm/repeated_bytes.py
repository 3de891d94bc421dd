"""Removes long byte strings that occur more than once in a corpus.

Candidates come from window anchors that a count-min sketch finds repeated. All
texts around one anchor meet in one place, where an enhanced suffix array gives
their maximal repeats with all occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.documents import keyed_texts
from tillsight.llm.repeated_passages import Runs, anchor_places, positions_within, whole_groups, window_runs
from tillsight.llm.sketch import count_keys
from tillsight.llm.suffix_array import maximal_repeats
from tillsight.llm.text_arrays import RollingHash, TextBlock, binary_column, merged_spans, mix, text_blocks

RUN_SCHEMA = "anchor long, doc_key long, text_key long, start int, size int, known boolean, content binary"
DIGEST_BYTES = 16


def repeated_byte_spans(docs: DataFrame, least: int = 400, log_width: int = 26) -> DataFrame:
    """Byte spans of strings of at least ``least`` bytes that start more than
    once, in one document or in several.

    ``docs`` are rows of ``keyed_texts``. Returns ``doc_key``, ``text_key`` and
    the half-open span ``start``, ``stop`` in bytes; spans may overlap.
    """
    gram = least * 3 // 8
    context = docs.sparkSession.sparkContext

    def runs_of(block: TextBlock) -> tuple[RollingHash, Runs]:
        codes = RollingHash(block.byte_codes())
        return codes, window_runs(codes, block.offsets, least, gram)

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in text_blocks(batch.column("text")):
            yield anchor_places(RollingHash(block.byte_codes()), block.offsets, least, gram)

    def frequent_windows(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in text_blocks(batch.column("text")):
            codes, runs = runs_of(block)
            starts = _window_starts(runs.take(found.value.frequent(runs.anchors)))
            yield codes.of(starts, starts + least)

    counted = count_keys(docs.select("text"), anchors, log_width)
    found = context.broadcast(counted)
    has_frequent = bool(counted.levels[1].any())
    common = context.broadcast(count_keys(docs.select("text"), frequent_windows, log_width) if has_frequent else None)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of text around repeated anchors, each different one once
        per block; the other copies are ``known`` to be repeated.

        Around a frequent anchor, single windows that are repeated themselves
        stand for the text, by digest: so a passage that very many documents
        share never brings their different surroundings together."""
        for batch in batches:
            ids, texts = (batch.column(c).to_numpy() for c in ("doc_key", "text_key"))
            for block in text_blocks(batch.column("text")):
                one, runs = runs_of(block)
                runs = runs.take(found.value.repeated(runs.anchors))
                if len(runs.starts) == 0:
                    continue
                two = RollingHash(block.byte_codes(1), 1)
                frequent = found.value.frequent(runs.anchors)
                usual, starts = runs.take(~frequent), _window_starts(runs.take(frequent))
                if len(starts):
                    starts = starts[common.value.repeated(one.of(starts, starts + least))]
                begins = np.concatenate([usual.starts, starts])
                sizes = np.concatenate([usual.counts + least - 1, np.full(len(starts), least)])
                single = np.arange(len(begins)) >= len(usual.starts)
                a, b = one.of(begins, begins + sizes), two.of(begins, begins + sizes)
                group, copies = _equal(a, b)
                leader = np.zeros(len(begins), bool)
                leader[np.unique(group, return_index=True)[1]] = True
                known = copies[group] > 1
                keys = np.where(single, mix(a), np.concatenate([usual.anchors, np.zeros(len(starts), np.uint64)]))
                row = np.searchsorted(block.offsets, begins, "right") - 1

                def rows(which: np.ndarray, content: pa.Array, begins=begins, sizes=sizes) -> pa.RecordBatch:
                    owner = row[which]
                    return pa.RecordBatch.from_arrays([
                        pa.array(keys[which].view(np.int64)), pa.array(ids[owner + block.first_row]),
                        pa.array(texts[owner + block.first_row]),
                        pa.array((begins[which] - block.offsets[owner]).astype(np.int32)),
                        pa.array(sizes[which].astype(np.int32)), pa.array(known[which]), content,
                    ], ["anchor", "doc_key", "text_key", "start", "size", "known", "content"])

                texts_sent = np.flatnonzero(leader & ~single)
                at = np.repeat(begins[texts_sent], sizes[texts_sent]) + positions_within(sizes[texts_sent])
                yield rows(texts_sent, binary_column(block.data[at], sizes[texts_sent]))
                digests = np.flatnonzero(leader & single)
                yield rows(digests, binary_column(
                    np.stack([a[digests], b[digests]], axis=1), np.full(len(digests), DIGEST_BYTES)))
                rest = np.flatnonzero(~leader)
                starts, stops, owner = _joined(row[rest], begins[rest], begins[rest] + sizes[rest])
                if len(starts):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(mix(one.of(starts, stops)).view(np.int64)), pa.array(ids[owner + block.first_row]),
                        pa.array(texts[owner + block.first_row]),
                        pa.array((starts - block.offsets[owner]).astype(np.int32)),
                        pa.array((stops - starts).astype(np.int32)), pa.array(np.ones(len(starts), bool)),
                        binary_column(np.zeros(0, np.uint8), np.zeros(len(starts), np.int64)),
                    ], ["anchor", "doc_key", "text_key", "start", "size", "known", "content"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", rows=4_000):
            starts, stops, row = _repeats(table, least)
            if len(starts):
                yield pa.RecordBatch.from_arrays([
                    pa.array(table["doc_key"].to_numpy()[row]), pa.array(table["text_key"].to_numpy()[row]),
                    pa.array(starts.astype(np.int32)), pa.array(stops.astype(np.int32)),
                ], ["doc_key", "text_key", "start", "stop"])

    return (
        docs.mapInArrow(candidates, RUN_SCHEMA)
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(compare, "doc_key long, text_key long, start int, stop int")
    )


def _window_starts(runs: Runs) -> np.ndarray:
    return np.repeat(runs.starts, runs.counts) + positions_within(runs.counts)


def _equal(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for every different 128-bit hash, and how often each occurs."""
    order = np.lexsort((two, one))
    new = np.ones(len(order), np.int64)
    new[1:] = (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return group, np.bincount(group, minlength=1)


def _joined(row: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping spans of the same row as one; spans of different rows never overlap."""
    order = np.argsort(starts, kind="stable")
    row, starts, reach = row[order], starts[order], np.maximum.accumulate(stops[order]) if len(order) else stops
    new = np.ones(len(order), bool)
    new[1:] = (starts[1:] >= reach[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(order))[: len(first)] - 1
    return starts[first], reach[last], row[first]


def _repeats(table: pa.Table, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated spans of the stretches in ``table``, whose groups of equal
    ``anchor`` are complete: starts and stops in the document, and the row."""
    anchor, begins, sizes, known = (table[c].to_numpy() for c in ("anchor", "start", "size", "known"))
    content = table["content"].to_pylist()
    texts: dict[bytes, list[int]] = {}
    for number, text in enumerate(content):
        if text:
            texts.setdefault(text, []).append(number)
    known = known.copy()
    different: dict[int, list[bytes]] = {}
    for text, rows in texts.items():
        if len(rows) > 1:
            known[rows] = True
        if len(text) >= least:
            different.setdefault(int(anchor[rows[0]]), []).append(text)
    whole = np.flatnonzero(known)
    starts, stops, row = [begins[whole]], [begins[whole] + sizes[whole]], [whole]
    # a text that lies alone around its anchor can still repeat within itself
    compared = [t for group in different.values() for t in group if len(group) > 1 or not known[texts[t][0]]]
    if compared:
        owner = np.repeat(np.arange(len(compared)), [len(t) + 1 for t in compared])
        offset = np.cumsum([0] + [len(t) + 1 for t in compared])
        ordered, groups = maximal_repeats([np.frombuffer(t, np.uint8) for t in compared], least)
        longest = np.zeros(len(ordered), np.int64)
        after: dict[int, int] = {}  # inner repeats come first: where each one's range ends
        for length, begin, end in groups:
            at = begin
            while at < end:
                stop = after.get(at)
                if stop is None:
                    longest[at] = length
                    stop = at + 1
                at = stop
            after[begin] = end
        hit = np.flatnonzero(longest)
        text, at = owner[ordered[hit]], ordered[hit] - offset[owner[ordered[hit]]]
        text, at, longest = text.tolist(), at, longest[hit]
        single = np.array([texts[compared[t]][0] for t in text], np.int64)
        fresh = ~known[single] if len(single) else np.zeros(0, bool)
        starts.append(begins[single[fresh]] + at[fresh])
        stops.append(begins[single[fresh]] + at[fresh] + longest[fresh])
        row.append(single[fresh])
    row, starts, stops = np.concatenate(row), np.concatenate(starts).astype(np.int64), np.concatenate(stops).astype(np.int64)
    if len(row) == 0:
        return starts, stops, row
    room = int(stops.max()) + 1
    starts, stops = merged_spans(row * room + starts, row * room + stops)
    return starts % room, stops - starts + starts % room, starts // room


def remove_repeated_bytes(docs: DataFrame, least: int = 400, log_width: int = 26) -> DataFrame:
    """Each document without the byte strings that occur anywhere else.

    A byte goes if a string of ``least`` bytes around it also starts at another
    place, in the same document or another one; all occurrences go, and strings
    are judged on the texts as given, in UTF-8. They never cross documents.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed stretches) and ``kept``, the bytes left, which
    need not be valid UTF-8. A null text counts as empty. Equal rows count as
    different places, so a row that is delivered twice loses what it repeats.
    """
    texts = keyed_texts(docs)
    spans = (
        repeated_byte_spans(texts, least, log_width).groupBy("doc_key", "text_key")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("spans")
            for block in text_blocks(batch.column("text")):
                edges = np.zeros(len(block.data) + 1, np.int32)
                pieces = np.zeros(block.rows, np.int64)
                for row in range(block.rows):
                    if spans := found[block.first_row + row].as_py():
                        starts, stops = merged_spans(*(np.array([s[k] for s in spans]) for k in ("start", "stop")))
                        edges[block.offsets[row] + starts] += 1
                        edges[block.offsets[row] + stops] -= 1
                        pieces[row] = len(starts)
                gone = np.cumsum(edges)[:-1] > 0
                lost = np.diff(np.append(0, np.cumsum(gone))[block.offsets])
                size = np.diff(block.offsets)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.first_row, block.rows),
                    pa.array(size), pa.array(lost), pa.array(pieces), binary_column(block.data[~gone], size - lost),
                ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (
        texts.join(spans, ["doc_key", "text_key"], "left").select("doc_id", "text", "spans")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
