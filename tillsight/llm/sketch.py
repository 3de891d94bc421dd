"""Count-min sketches of 64-bit keys, built per partition and merged by Spark.

A sketch never counts a key too low, so whatever it calls unique is unique and
can be left out of exact comparisons. Its size is fixed by ``log_width``: with
more keys it lets more unique ones through, but it never loses a repeated one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

DEPTH = 2
LOG_SLICE = 18
#: Counters stop here; a key that reaches it is called frequent.
FREQUENT = 255


def _cells(keys: np.ndarray, log_width: int) -> list[np.ndarray]:
    """One cell per sketch row, from different bits of the (mixed) keys."""
    mask = np.uint64((1 << log_width) - 1)
    return [(keys & mask).astype(np.int64), ((keys >> np.uint64(64 - log_width)) & mask).astype(np.int64)]


class RepeatFilter:
    """What is left of a merged sketch: per cell, whether its count reached two
    and whether it reached ``FREQUENT``."""

    def __init__(self, log_width: int):
        self.log_width = log_width
        self.levels = np.zeros((2, DEPTH, (1 << log_width) // 8), np.uint8)

    def _reached(self, level: int, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for row, cells in enumerate(_cells(keys, self.log_width)):
            bits = self.levels[level, row][cells >> 3]
            found &= (bits >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
        return found

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        return self._reached(0, keys)

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        return self._reached(1, keys)


def count_keys(
    rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], log_width: int = 26
) -> RepeatFilter:
    """Count the keys that ``keys_of`` draws from each Arrow batch of ``rows``.

    Every task fills a sketch of its own and emits its non-zero cells by slice.
    The slices are merged one after the other, each in constant memory, and
    only two bits per cell reach the driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((DEPTH, 1 << log_width), np.uint8)
        for batch in batches:
            for keys in keys_of(batch):
                for row, cells in enumerate(_cells(keys, log_width)):
                    cells, counts = np.unique(cells, return_counts=True)
                    sketch[row, cells] = np.minimum(sketch[row, cells] + counts, FREQUENT)
        for row in range(DEPTH):
            filled = np.flatnonzero(sketch[row])
            cuts = np.searchsorted(filled, np.arange(0, (1 << log_width) + 1, 1 << LOG_SLICE))
            for number, (begin, end) in enumerate(zip(cuts, cuts[1:])):
                if end > begin:
                    cells = filled[begin:end]
                    yield pa.RecordBatch.from_pydict({
                        "slice": pa.array([(row << 32) + number], pa.int64()),
                        "cells": [(cells - (number << LOG_SLICE)).astype(np.uint32).tobytes()],
                        "counts": [sketch[row, cells].tobytes()],
                    })

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, np.zeros(1 << LOG_SLICE, np.int64)

        def levels() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "slice": pa.array([current], pa.int64()),
                "repeated": [np.packbits(total >= 2).tobytes()],
                "frequent": [np.packbits(total >= FREQUENT).tobytes()],
            })

        for batch in batches:
            for number, cells, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if number != current:
                    if current is not None:
                        yield levels()
                    current = number
                    total[:] = 0
                total[np.frombuffer(cells, np.uint32)] += np.frombuffer(counts, np.uint8)
        if current is not None:
            yield levels()

    slices = rows.mapInArrow(partial, "slice long, cells binary, counts binary")
    merged = (
        slices.repartition("slice").sortWithinPartitions("slice")
        .mapInArrow(merge, "slice long, repeated binary, frequent binary")
    )
    result = RepeatFilter(log_width)
    width = (1 << LOG_SLICE) // 8
    for number, repeated, frequent in merged.toLocalIterator():
        row, start = number >> 32, (number & 0xFFFFFFFF) * width
        result.levels[0, row, start : start + width] = np.frombuffer(repeated, np.uint8)
        result.levels[1, row, start : start + width] = np.frombuffer(frequent, np.uint8)
    return result
