"""Whole Arrow batches of text as numpy arrays: bytes, words and rolling hashes.

The operators that compare passages hash every position of every text. They do
so on the raw UTF-8 bytes of an Arrow column, for all rows of a block at once.
Hashes are polynomials modulo 2**64 over random byte codes, so the hash of any
stretch comes from two prefix sums; they are mixed before use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240611)
_BYTE_CODES = _rng.integers(1, 2**63, size=(2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words split at white space.
BLANK_SEPARATED = ~SPACES
#: Bytes of lower-cased words of letters and digits; every non-ASCII byte belongs to a word.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def _power_table(which: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""
    table = _powers.get(which)
    if table is None or len(table[0]) < size:
        size = max(size, BLOCK_BYTES + 1)
        both = []
        for base in (_BASES[which], pow(_BASES[which], -1, 2**64)):
            powers = np.full(size, np.uint64(base))
            powers[0] = 1
            both.append(np.cumprod(powers, dtype=np.uint64))
        table = _powers[which] = (both[0], both[1])
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit hashes (in a new array)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class RollingHash:
    """Hashes of stretches of a sequence of 64-bit codes.

    ``which`` picks one of two independent hash functions; using both gives
    128 bits, with which unequal stretches do not meet in practice.
    """

    def __init__(self, codes: np.ndarray, which: int = 0):
        powers, self._inverse = _power_table(which, len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every stretch of ``width`` codes, by its start."""
        count = len(self._sums) - width
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:count]) * self._inverse[:count])


class TextBlock:
    """Some consecutive rows of a text column: ``data`` holds their bytes and
    ``offsets[i]`` says where row ``first_row + i`` starts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int):
        self.data, self.offsets, self.first_row = data, offsets, first_row

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def byte_codes(self, which: int = 0) -> np.ndarray:
        return _BYTE_CODES[which][self.data]

    def words(self, alphabet: np.ndarray, breaks: np.ndarray | None = None) -> "Words":
        return Words(self, alphabet, breaks)


class Words:
    """The words of a block: byte spans, and ``first[i]``, the number of words
    before row i (so row i has the words first[i] to first[i + 1]).

    With ``breaks``, a class per byte value, a word also ends between a byte of
    class 1 and one of class 2."""

    def __init__(self, block: TextBlock, alphabet: np.ndarray, breaks: np.ndarray | None = None):
        inside = alphabet[block.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        if breaks is not None:
            kinds = breaks[block.data]
            turns = kinds[1:] + kinds[:-1] == 3
            begins[1:] |= turns
            ends[:-1] |= turns
        cuts = block.offsets[(block.offsets > 0) & (block.offsets < len(inside))]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        self.block = block
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, block.offsets)

    def hashes(self, which: int = 0) -> np.ndarray:
        rolling = RollingHash(self.block.byte_codes(which), which)
        return rolling.of(self.starts, self.ends)

    def rows(self) -> np.ndarray:
        """The row (within the block) of each word."""
        return np.repeat(np.arange(self.block.rows), np.diff(self.first))


def within_rows(first: np.ndarray, width: int) -> np.ndarray:
    """Which of the positions 0.. of a sequence start a window of ``width``
    that ends in the same row; ``first`` has the start of each row."""
    total = int(first[-1])
    room = np.repeat(first[1:], np.diff(first)) - np.arange(total)
    return room >= width


def text_blocks(column: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Split a string column without nulls into blocks of about ``block_bytes``
    (a longer text is a block of its own)."""
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        part = data[offsets[row] : offsets[stop]]
        yield TextBlock(LOWER[part] if lower else part, offsets[row : stop + 1] - offsets[row], row)
        row = stop


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, by the first of them."""
    least, covered = values, 1
    while covered * 2 <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    if covered < width:
        least = np.minimum(least[: len(values) - width + 1], least[width - covered :])
    return least


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans as disjoint, maximal ones in order."""
    if len(starts) == 0:
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return starts[new], reach[np.concatenate([new[1:] - 1, [len(reach) - 1]])]


def binary_column(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary Arrow column whose values are consecutive stretches of ``data``."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    )
