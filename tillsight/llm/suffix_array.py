"""Maximal repeats of a set of texts, from an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from tillsight.llm.text_arrays import RollingHash, mix

_PACKED = 7  # codes of 9 bits in a 63-bit integer


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def _repeated_windows(codes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Those of ``starts`` whose ``width`` codes also follow another start. Equal
    hashes of different windows may add some."""
    hashes = RollingHash(mix(codes.astype(np.uint64) + np.uint64(1))).of(starts, starts + width)
    number = pd.factorize(hashes)[0]
    return starts[np.bincount(number)[number] > 1]


def enhanced_suffix_array(texts: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes that can share ``least`` bytes with another one, in order,
    with the length of the prefix that each shares with the one before it.

    Returns the joined codes (bytes + 1, each text closed by a 0), the starts of
    the suffixes in lexicographic order, and the common prefix lengths (0 for the
    first). Only stretches made of repeated strings of ``least`` bytes are sorted,
    each as a text of its own: what surrounds them is in no repeat. Built by prefix
    doubling; prefixes never reach beyond the end of a stretch.
    """
    joined = np.concatenate([np.append(t.astype(np.int64) + 1, 0) for t in texts])
    sizes = np.array([len(t) + 1 for t in texts])
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(joined)) - 1
    repeated = _repeated_windows(joined, np.flatnonzero(room >= least), least)
    if len(repeated) == 0:
        return joined, repeated, repeated
    edges = np.zeros(len(joined) + 1, np.int64)
    edges[repeated] += 1
    edges[repeated + least] -= 1
    covered = np.cumsum(edges)[:-1] > 0
    closing = np.append(False, covered[:-1]) & ~covered
    place = np.flatnonzero(covered | closing)
    codes = np.where(covered[place], joined[place], 0)
    closed = np.flatnonzero(codes == 0)
    left = np.repeat(closed, np.diff(closed, prepend=-1)) - np.arange(len(codes))
    packed = np.zeros(len(codes), np.int64)
    for step in range(_PACKED):
        packed <<= 9
        packed[: max(len(codes) - step, 0)] |= codes[step:]
    levels, width = [_ranks(packed)], _PACKED
    while width < left.max():
        after = np.zeros(len(codes), np.int64)
        after[:-width] = levels[-1][width:] + 1
        levels.append(_ranks(levels[-1] * (len(codes) + 1) + after))
        width *= 2
    starts = np.flatnonzero(left >= least)
    starts = starts[np.argsort(levels[-1][starts], kind="stable")]
    one, two = starts[:-1], starts[1:]
    shared = np.zeros(len(one), np.int64)
    limit = np.minimum(left[one], left[two])
    for ranks in reversed(levels):
        a, b = np.minimum(one + shared, len(codes) - 1), np.minimum(two + shared, len(codes) - 1)
        shared += np.where((ranks[a] == ranks[b]) & (shared < limit), width, 0)
        width //= 2
    for _ in range(_PACKED - 1):
        a, b = np.minimum(one + shared, len(codes) - 1), np.minimum(two + shared, len(codes) - 1)
        shared += (codes[a] == codes[b]) & (shared < limit)
    return joined, place[starts], np.append(0, np.minimum(shared, limit))[: len(starts)]


def maximal_repeats(texts: list[np.ndarray], least: int) -> tuple[np.ndarray, Iterator[tuple[int, int, int]]]:
    """All strings of at least ``least`` bytes that occur more than once and
    cannot be made longer without losing an occurrence.

    Returns the ordered suffix starts (positions in the texts joined by one
    separator each) and, for every repeat, ``(length, begin, end)``: its
    occurrences are the starts ``begin`` to ``end``, exclusive. Repeats inside
    another's range come before it.

    The scan keeps the open common-prefix intervals on a stack. An interval is a
    maximal repeat if the bytes before its occurrences differ; the start of a
    text differs from everything.
    """
    codes, starts, shared = enhanced_suffix_array(texts, least)

    def scan() -> Iterator[tuple[int, int, int]]:
        before = np.where(starts > 0, codes[starts - 1], 0)
        joined = shared >= least
        edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
        if len(edges) == 0:
            return
        bounds = edges.copy()
        bounds[::2] -= 1
        padded = np.append(before, 0)
        least_before, most_before = (f.reduceat(padded, bounds)[::2] for f in (np.minimum, np.maximum))
        # where the same byte precedes every occurrence, all can be extended to the left
        diverse = np.flatnonzero((least_before != most_before) | (least_before == 0))
        for first, end in zip(bounds[::2][diverse].tolist(), bounds[1::2][diverse].tolist()):
            around = before[first:end]
            chars, lengths = around.tolist(), [*shared[first + 1 : end].tolist(), 0]
            stack: list[list[int]] = []  # length, begin, the byte before (0: they differ)
            for at, length in enumerate(lengths):
                begin, char = at, chars[at]
                while stack and stack[-1][0] > length:
                    closed = stack.pop()
                    char = char if char == closed[2] else 0
                    begin = closed[1]
                    if not char:
                        yield closed[0], first + begin, first + at + 1
                if length >= least:
                    if stack and stack[-1][0] == length:
                        stack[-1][2] = char if char == stack[-1][2] else 0
                    else:
                        stack.append([length, begin, char])

    return starts, scan()
