"""Words, lines and shingles of whole Arrow text columns, found with NumPy.

All texts of a block are handled at once on their UTF-8 bytes, so no Python code runs
per word. A block holds about ``BLOCK_BYTES`` of text, or one longer text; memory
follows that size, not the size of the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_SHINGLE_MULTIPLIER = 0xD6E8FEB86659FD93


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler (the finaliser of SplitMix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix((np.arange(1, 257, dtype=np.uint64)) * np.uint64(_MULTIPLIER))

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_SPACE = ~SPACE

# ASCII letters and digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, ``size`` of each."""
    if len(_powers[0]) < size:
        base = [_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)]
        for k in (0, 1):
            table = np.full(size, base[k], np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers


class Block:
    """Consecutive texts: ``data`` holds their bytes, ``bounds`` the n + 1 byte limits."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds
        self.rows = len(bounds) - 1
        self._sums: np.ndarray | None = None

    def lowered(self) -> Block:
        """The same texts with A-Z in lower case."""
        return Block(self.first, _LOWER[self.data], self.bounds)

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row]:self.bounds[row + 1]].tobytes()

    def runs(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of bytes that ``members`` (256 flags) allows: start, end, row."""
        inside = members[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], inside[:-1]))
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.concatenate((inside[1:], [False]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends, np.searchsorted(self.bounds, starts, "right") - 1

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lines between newlines, empty ones included: start, end, row. A text of n
        newlines has n + 1 lines, an empty text one."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.concatenate((self.bounds[:-1], breaks + 1))
        rows = np.concatenate((np.arange(self.rows), np.searchsorted(self.bounds, breaks, "right") - 1))
        order = np.lexsort((starts, rows))
        starts, rows = starts[order], rows[order]
        ends = np.empty_like(starts)
        ends[:-1] = starts[1:] - 1
        last = np.concatenate((rows[1:] != rows[:-1], [True])) if len(rows) else np.zeros(0, bool)
        ends[last] = self.bounds[rows[last] + 1]
        return starts, ends, rows

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans, equal for equal content wherever it stands."""
        powers, inverses = _power_tables(len(self.data) + 1)
        if self._sums is None:
            terms = _BYTE_CODES[self.data] * powers[:len(self.data)]
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        return mix((self._sums[ends] - self._sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """Running count of flagged bytes; the count in a span is a difference of two."""
        return np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole texts; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column), first + 65536)
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def per_row(rows: np.ndarray, count: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Number (or summed weight) of items per row."""
    got = np.bincount(rows, weights=weights, minlength=count)
    return got.astype(np.int64)


def shingles(hashes: np.ndarray, rows: np.ndarray, width: int,
             short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` consecutive words of a row, with the index of
    each run's first word. With ``short``, a row of fewer words gives one run of all."""
    n = len(hashes)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ends = np.searchsorted(rows, rows, "right")
    at = np.arange(n)
    first = np.concatenate(([True], rows[1:] != rows[:-1]))
    whole = at + width <= ends
    chosen = at[whole | first] if short else at[whole]
    total = np.zeros(len(chosen), np.uint64)
    for step in range(width):
        where = chosen + step
        inside = where < ends[chosen]
        total[inside] += hashes[where[inside]] * np.uint64(pow(_SHINGLE_MULTIPLIER, step, 1 << 64))
    return mix(total), chosen


def distinct(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, hash) pairs in ascending order."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    if len(rows):
        fresh = np.concatenate(([True], (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])))
        rows, hashes = rows[fresh], hashes[fresh]
    return rows, hashes
