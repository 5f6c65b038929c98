"""Encoding and decoding of texts with a SentencePiece vocabulary.

A text's pieces are the sequence with the highest sum of log scores, found by Viterbi
search over a double-array trie of the vocabulary. A space is written as the marker
``▁``, and one marker precedes the text. Characters without a piece, and markers that
the text itself holds, are coded as byte pieces, so decoding gives back every text.

Vocabularies made by merging pairs carry merge ranks in place of probabilities. Their log
score is taken as ``-log(rank + 2)``, the frequency that Zipf's law expects at that rank,
less a constant per piece.

Odd input: null and empty texts have no pieces and decode to an empty text. Repeated rows
and ids are coded row by row.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tessera.llm.word_codes import WordCodes, spans
from tessera.llm.words import Block, blocks, per_row

MARKER = "▁"
PIECE_COST = 8.0


@dataclass
class DoubleArrayTrie:
    """Byte transitions as two arrays: from state s by byte b to ``base[s] + b + 1``,
    valid if ``check`` there is s. ``value`` is the piece that ends in a state, or -1."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, keys: dict[bytes, int]) -> DoubleArrayTrie:
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for key, number in keys.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = number
        size = 4 * len(children) + 1024
        base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        used = bytearray(size)
        used[0] = 1
        value[0] = ends[0]
        # States with one child fill the gaps; wider ones are tried from a front that only
        # moves on, so building takes time in proportion to the vocabulary.
        lowest, front, waiting = 257, 0, [(0, 0)]
        while waiting:
            node, state = waiting.pop()
            codes = sorted(children[node])
            if not codes:
                continue
            while used[lowest]:
                lowest += 1
            start = lowest - codes[0] - 1 if len(codes) == 1 else front
            while any(used[start + c + 1] for c in codes):
                start += 1
            if len(codes) > 1:
                front = start
            base[state] = start
            for code in codes:
                target = start + code + 1
                used[target] = 1
                check[target] = state
                value[target] = ends[children[node][code]]
                waiting.append((children[node][code], target))
        top = int(np.flatnonzero(check >= 0).max(initial=0)) + 257
        return cls(base[:top], check[:top], value[:top])


@dataclass
class Vocabulary:
    """Pieces by number, their log scores, the numbers of the 256 byte pieces, and the trie."""

    pieces: list[str]
    scores: list[float]
    byte_pieces: list[int]
    trie: DoubleArrayTrie

    @classmethod
    def from_pieces(cls, pieces: list[str], scores: list[float], special: set[int]) -> Vocabulary:
        """``special`` numbers never match text; byte pieces look like ``<0x0A>``."""
        coded = {p: k for k, p in enumerate(pieces)}
        byte_pieces = [coded[f"<0x{b:02X}>"] for b in range(256)]
        left_out = special | set(byte_pieces)
        keys = {p.encode(): k for k, p in enumerate(pieces) if k not in left_out}
        return cls(pieces, scores, byte_pieces, DoubleArrayTrie.build(keys))

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file with byte pieces."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.vocab_size())
        special = {k for k in numbers if model.is_control(k) or model.is_unknown(k) or model.is_byte(k)}
        scores = [model.get_score(k) for k in numbers]
        if min((s for k, s in enumerate(scores) if k not in special), default=0.0) < -1000:
            scores = [-math.log(2 + max(0.0, -s)) - PIECE_COST for s in scores]
        return cls.from_pieces([model.id_to_piece(k) for k in numbers], scores, special)


# Longer words are searched one by one, so that the tables of a batch stay small.
LONG_WORD = 96


class PieceCoder:
    """Codes blocks of texts. Pieces never join two words, so each distinct word is searched
    once, together with the other new words of its block."""

    def __init__(self, vocabulary: Vocabulary):
        self.trie, self.byte_pieces = vocabulary.trie, np.array(vocabulary.byte_pieces)
        self.scores = np.array(vocabulary.scores)
        self.byte_cost = self.scores[np.unique(self.trie.value[self.trie.value >= 0])].min() - 10.0
        bytes_of = dict(zip(vocabulary.byte_pieces, (bytes([b]) for b in range(256)), strict=True))
        spelled = [bytes_of.get(k, p.replace(MARKER, " ").encode()) for k, p in enumerate(vocabulary.pieces)]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_sizes = np.array([len(s) for s in spelled], np.int64)
        self.whole = any(MARKER in p.lstrip(MARKER) or "\n" in p for p in vocabulary.pieces)
        self.table = WordCodes(self._code)

    def _best_pieces(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi search over all ``words`` together, spaces still written as spaces: piece
        numbers in one array, and their number per word."""
        mark = MARKER.encode()
        data = [w.replace(mark, b"\0" * 3).replace(b" ", mark) for w in words]
        sizes = np.array([len(d) for d in data])
        order = np.argsort(-sizes, kind="stable")
        sizes, width = sizes[order], int(sizes.max())
        text = np.frombuffer(b"".join(data[k].ljust(width, b"\0") for k in order), np.uint8).reshape(-1, width)
        raw = np.frombuffer(b"".join(words[k].replace(b" ", mark).ljust(width, b"\0") for k in order),
                            np.uint8).reshape(-1, width)
        best = np.full((len(data), width + 1), -np.inf)
        best[:, 0] = 0.0
        origin, piece = np.zeros((2, len(data), width + 1), np.int32)
        base, check, value = self.trie.base, self.trie.check, self.trie.value
        for start in range(width):
            # Words are sorted by length: those that reach this far come first.
            rows = np.flatnonzero(best[:np.searchsorted(-sizes, -start), start] > -np.inf)
            so_far, state, at = best[rows, start], np.zeros(len(rows), np.int32), start
            walking, scored = rows, so_far
            while len(walking):
                following = base[state] + text[walking, at] + 1
                on = (check[following] == state) & (at < sizes[walking])
                walking, state, scored = walking[on], following[on], scored[on]
                at += 1
                found = value[state]
                total = scored + self.scores[found]
                better = np.flatnonzero((found >= 0) & (total > best[walking, at]))
                best[walking[better], at] = total[better]
                origin[walking[better], at], piece[walking[better], at] = start, found[better]
                if at == width:
                    break
            better = so_far + self.byte_cost > best[rows, start + 1]
            rows = rows[better]
            best[rows, start + 1] = so_far[better] + self.byte_cost
            origin[rows, start + 1], piece[rows, start + 1] = start, -1
        rows, at, steps = np.arange(len(data)), sizes.copy(), []
        while len(rows):
            found, before = piece[rows, at], origin[rows, at]
            steps.append((rows, np.where(found >= 0, found, self.byte_pieces[raw[rows, before]])))
            rows, at = rows[before > 0], before[before > 0]
        row, codes = (np.concatenate(part)[::-1] for part in zip(*steps, strict=True))
        place = np.argsort(order[row], kind="stable")
        return codes[place].astype(np.uint32), np.bincount(row, minlength=len(data))[np.argsort(order)]

    def _code(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        together: list[bytes] = []
        for word in words:
            if together and (len(together) == 20_000 or len(word) > LONG_WORD or len(together[0]) > LONG_WORD):
                parts.append(self._best_pieces(together))
                together = []
            together.append(word)
        parts.append(self._best_pieces(together))
        return tuple(np.concatenate(part) for part in zip(*parts, strict=True))

    def encode_block(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts of ``block`` in one array, and their number per text."""
        full = np.diff(block.bounds) > 0
        data = np.insert(block.data, block.bounds[:-1][full], ord(" "))
        spaced = Block(block.first, data, block.bounds + np.concatenate(([0], np.cumsum(full))))
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(block.rows, np.int64)
        edge = np.zeros(len(data) + 1, bool)
        edge[spaced.bounds] = True
        if not self.whole:  # a word takes the spaces before it; line breaks stand alone
            line, space = data == ord("\n"), data == ord(" ")
            edge[:-1] |= line
            edge[1:] |= line
            edge[1:-1] |= space[1:] & ~space[:-1]
        at = np.flatnonzero(edge)
        codes, sizes = self.table.look_up(spaced, at[:-1], at[1:])
        return codes, per_row(np.searchsorted(spaced.bounds, at[:-1], "right") - 1, block.rows, sizes)

    def encode(self, text: str) -> list[int]:
        """Piece numbers of one text."""
        data = np.frombuffer(text.encode(), np.uint8)
        return self.encode_block(Block(0, data, np.array([0, len(data)])))[0].tolist()

    def decode(self, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts that the pieces spell, without the leading marker, in one
        array, and their number per text."""
        starts = np.cumsum(self.spelled_sizes) - self.spelled_sizes
        lengths = self.spelled_sizes[codes]
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(sizes)))]
        data = self.spelled[spans(starts[codes], lengths)]
        full = np.diff(ends) > 0
        return np.delete(data, ends[:-1][full]), np.diff(ends) - full


@lru_cache(maxsize=2)
def _coder(key: str, shared: Broadcast) -> PieceCoder:
    """The coder of a vocabulary; a worker process makes it once and uses it in all its tasks."""
    return PieceCoder(shared.value)


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``pieces`` (numbers in order), ``n_pieces`` and ``restored``, whether
    decoding gives the text back, for every row of ``docs``."""
    shared, key = docs.sparkSession.sparkContext.broadcast(vocabulary), uuid.uuid4().hex

    def encode(batches):
        coder = _coder(key, shared)
        for batch in batches:
            for block in blocks(batch.column(1)):
                codes, sizes = coder.encode_block(block)
                data, lengths = coder.decode(codes, sizes)
                restored = lengths == np.diff(block.bounds)
                if restored.all():
                    wrong = block.totals(data != block.data)
                    restored = wrong[block.bounds[1:]] == wrong[block.bounds[:-1]]
                else:
                    ends = np.cumsum(lengths)
                    restored = np.array([data[e - n:e].tobytes() == block.text(row)
                                         for row, (e, n) in enumerate(zip(ends, lengths, strict=True))])
                limits = np.concatenate(([0], np.cumsum(sizes)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows),
                     pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(codes.view(np.int32))),
                     pa.array(sizes), pa.array(restored)],
                    names=["doc_id", "pieces", "n_pieces", "restored"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, pieces array<int>, n_pieces long, restored boolean")
