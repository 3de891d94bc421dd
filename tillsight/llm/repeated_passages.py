"""Passages that repeat anywhere in a corpus: which stretches are worth comparing.

A passage is a window of ``width`` codes (words or bytes) inside one text. Every
window belongs to the smallest hash of the ``gram``-long stretches inside it, its
anchor; equal windows have equal anchors, and neighbouring windows mostly share
one, so a text splits into runs of windows with a common anchor. Anchors that a
count-min sketch finds only once need no comparison at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillsight.llm.sketch import RepeatFilter
from tillsight.llm.text_arrays import RollingHash, mix, sliding_minimum, within_rows


class Runs:
    """Runs of windows of one block: ``anchors[i]`` owns the ``counts[i]``
    windows from position ``starts[i]`` on."""

    def __init__(self, anchors: np.ndarray, starts: np.ndarray, counts: np.ndarray):
        self.anchors, self.starts, self.counts = anchors, starts, counts

    def take(self, which: np.ndarray) -> "Runs":
        return Runs(self.anchors[which], self.starts[which], self.counts[which])


def window_runs(codes: RollingHash, first: np.ndarray, width: int, gram: int) -> Runs:
    """The runs of all windows that lie within one row (``first`` has the
    starts of the rows)."""
    least = sliding_minimum(codes.windows(gram), width - gram + 1)
    inside = np.flatnonzero(within_rows(first, width)[: len(least)])
    least = least[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (least[1:] != least[:-1]) | (np.diff(inside) != 1)
    new = np.flatnonzero(new)
    return Runs(least[new], inside[new], np.diff(np.append(new, len(inside))))


def anchor_places(codes: RollingHash, first: np.ndarray, width: int, gram: int) -> np.ndarray:
    """The anchor at every place where one lies, so that an anchor which occurs
    twice in one run of windows (a text that repeats itself) appears twice."""
    grams, span = codes.windows(gram), width - gram + 1
    least = sliding_minimum(grams, span)
    least = np.where(within_rows(first, width)[: len(least)], least, np.uint64(0))
    if len(least) == 0:
        return least
    edge = np.full(span - 1, ~np.uint64(0))
    largest = ~sliding_minimum(np.concatenate([edge, ~least, edge]), span)
    return grams[grams == largest]


def repeated_runs(runs: Runs, found: RepeatFilter, codes: RollingHash, width: int) -> Runs:
    """The runs whose anchor may occur more than once.

    Runs with a frequent anchor are split into single windows that go by their
    own hash: what surrounds a very common passage then spreads over as many
    keys as it has different texts.
    """
    runs = runs.take(found.repeated(runs.anchors))
    frequent = found.frequent(runs.anchors)
    if not frequent.any():
        return runs
    hot, rest = runs.take(frequent), runs.take(~frequent)
    starts = np.repeat(hot.starts, hot.counts) + _positions(hot.counts)
    keys = mix(codes.of(starts, starts + width))
    return Runs(
        np.concatenate([rest.anchors, keys]),
        np.concatenate([rest.starts, starts]),
        np.concatenate([rest.counts, np.ones(len(starts), np.int64)]),
    )


def _positions(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each group of the given sizes."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


positions_within = _positions


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never cut a group of equal ``key``,
    from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            count -= cut
    if held:
        yield pa.Table.from_batches(held)
