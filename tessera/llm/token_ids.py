"""Token ids of whole texts by a byte-level vocabulary that lower-cases and drops white space.

Such a tokeniser splits texts into runs of letters, single digits and runs of other
marks, and codes each on its own. Here the runs of a block of texts are found with NumPy,
and the vocabulary's own model codes each distinct run once. Words with an apostrophe, a
``<|`` marker or characters outside plain Latin go through the whole tokeniser.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

from tessera.llm.word_codes import WordCodes
from tessera.llm.words import NOT_SPACE, Block, per_row

# Runs of these characters go to the vocabulary's model as they are, others through all steps.
_PLAIN = re.compile(r"[\x21-\x26\x28-\x7E\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u017F]+")

_SPACE, _LETTER, _DIGIT, _MARK, _ODD = range(5)

_CLASSES = np.full(256, _ODD, np.uint8)
_CLASSES[~NOT_SPACE] = _SPACE
_CLASSES[0x21:0x7F] = _MARK
_CLASSES[ord("'")] = _ODD
_CLASSES[0x30:0x3A] = _DIGIT
_CLASSES[0x41:0x5B] = _CLASSES[0x61:0x7B] = _LETTER
# Both bytes of U+00C0 to U+017F; trailing bytes after any other lead byte stay odd by it.
_CLASSES[0x80:0xC0] = _CLASSES[0xC3:0xC6] = _LETTER


class TokenCoder:
    """Codes blocks of texts with the tokeniser file at ``path``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        visible = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.visible = {c: visible.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x180)}
        self.table = WordCodes(self._code)

    def _ids(self, run: bytes) -> list[int]:
        text = run.decode()
        if not _PLAIN.fullmatch(text) or "<|" in text:
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return [t.id for t in self.tokenizer.model.tokenize(text.lower().translate(self.visible))]

    def _code(self, runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids(run) for run in runs]
        return (np.array([i for found in ids for i in found], np.uint32),
                np.array([len(found) for found in ids], np.int64))

    @staticmethod
    def runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of the stretches that are coded on their own."""
        data = block.data
        kind = _CLASSES[data]
        odd = kind == _ODD
        following, before = data[1:], data[:-1]
        odd[1:] |= (before == ord("<")) & (following == ord("|"))
        odd[1:] |= (before == 0xC3) & ((following == 0x97) | (following == 0xB7))
        odd[1:] |= (before == 0xC4) & (following == 0xB0)
        if odd.any():  # the whole word of an odd character is one stretch
            starts, ends, _ = block.runs(NOT_SPACE)
            count = block.totals(odd)
            within = count[ends] > count[starts]
            marks = np.zeros(len(data) + 1, np.int8)
            marks[starts[within]] += 1
            marks[ends[within]] -= 1
            kind[np.cumsum(marks[:-1], dtype=np.int8) > 0] = _ODD
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
        edge[block.bounds] = True
        at = np.flatnonzero(edge)
        full = kind[at[:-1]] != _SPACE
        starts, ends = at[:-1][full], at[1:][full]
        return starts, ends, np.searchsorted(block.bounds, starts, "right") - 1

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of ``block`` in one array, and their number per text."""
        if not len(block.data):
            return np.zeros(0, np.uint32), np.zeros(block.rows, np.int64)
        starts, ends, rows = self.runs(block)
        ids, sizes = self.table.look_up(block, starts, ends)
        return ids, per_row(rows, block.rows, sizes)


@lru_cache(maxsize=2)
def token_coder(path: str) -> TokenCoder:
    """The coder of ``path``; a worker process makes it once and uses it in all its tasks."""
    return TokenCoder(path)


def with_end_token(ids: np.ndarray, sizes: np.ndarray, end_token: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_token`` after those of each text."""
    return np.insert(ids, np.cumsum(sizes), end_token).astype(np.uint32, copy=False), sizes + 1
