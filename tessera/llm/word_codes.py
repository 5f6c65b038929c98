"""Integer codes of the words of whole text blocks, from a table of words seen before.

Tokenisers that never join two words give a text as the codes of its words one after
another. Words repeat, so each is coded once and then found by its 64-bit hash, for all
words of a block together. A worker process keeps its table from task to task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tessera.llm.words import Block


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of all elements of spans, one span after the other."""
    ends = np.cumsum(sizes)
    if not len(ends):
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)


class WordCodes:
    """``code`` gives the codes of new words: all codes in one array, and their number per
    word. The table holds ``limit`` words; when it is full, the half used last stays."""

    def __init__(self, code: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 2_000_000):
        self.code, self.limit, self.turn = code, limit, 0
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.sizes, self.used = (np.zeros(0, np.int64) for _ in range(3))
        self.codes, self.filled = np.zeros(1 << 16, np.uint32), 0

    def _keep_recent_half(self) -> None:
        keep = self.used >= np.partition(self.used, len(self.used) // 2)[len(self.used) // 2]
        if keep.all():
            keep[:len(keep) // 2] = False
        self.hashes, self.starts, self.sizes, self.used = (
            a[keep] for a in (self.hashes, self.starts, self.sizes, self.used))
        codes = self.codes[spans(self.starts, self.sizes)]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.codes, self.filled = codes, len(codes)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Add words with their hashes, which ascend and are not in the table."""
        codes, sizes = self.code(words)
        if self.filled + len(codes) > len(self.codes):
            self.codes = np.concatenate((self.codes[:self.filled],
                                         np.zeros(self.filled + len(codes) + (1 << 16), np.uint32)))
        self.codes[self.filled:self.filled + len(codes)] = codes
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, self.filled + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.used = np.insert(self.used, at, self.turn)
        self.filled += len(codes)

    def look_up(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the words between ``starts`` and ``ends`` (bytes of ``block``), in one
        array, and their number per word."""
        self.turn += 1
        hashes, first, place = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > self.limit:
            self._keep_recent_half()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            data = block.data.tobytes()
            self._learn(hashes[new], [data[s:e] for s, e in
                                      zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
            at = np.searchsorted(self.hashes, hashes)
        self.used[at] = self.turn
        rows = at[place]
        sizes = self.sizes[rows]
        return self.codes[spans(self.starts[rows], sizes)], sizes
