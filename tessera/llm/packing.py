"""Packing of tokenised documents into fixed-length training sequences.

Shortest-pack-first over the length histogram: documents are cut into pieces of at most
``max_tokens`` tokens, lengths are placed longest first, each into the packing pattern
with the most free tokens, and pattern counts are updated. A new pattern is begun only when
no open one has room.
The histogram has at most ``max_tokens`` entries, so planning costs the same for any
corpus. Pieces then find their sequence and offset by their rank among pieces of equal
length.

Odd input: a null or empty text is a document of the end token alone. Repeated rows and
ids are packed row by row; ``piece`` numbers tell the pieces of one row apart. An empty
table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.token_ids import token_coder, with_end_token
from tessera.llm.word_codes import spans
from tessera.llm.words import blocks
from tessera.session import checkpointed

PIECES = ("doc_id long, piece long, start long, length long, ids_crc32 long, doc_tokens long, "
          "task int, place long")


def cut_documents(docs: DataFrame, tokenizer_path: str, end_token: int = 2, max_tokens: int = 4096) -> DataFrame:
    """Tokenise ``docs`` and cut each document into pieces; ``place`` counts a task's
    pieces of equal length."""
    names = [p.split()[0] for p in PIECES.split(", ")]

    def cut(batches):
        coder = token_coder(tokenizer_path)
        task = TaskContext.get().partitionId()
        seen = np.zeros(max_tokens + 1, np.int64)
        row = 0
        for batch in batches:
            for block in blocks(batch.column(1), 2 << 20):
                ids, sizes = with_end_token(*coder.encode(block), end_token)
                # Pieces of each document: full ones, then what is left.
                count = -(-sizes // max_tokens)
                doc = np.repeat(np.arange(block.rows), count)
                start = spans(np.zeros(block.rows, np.int64), count) * max_tokens
                length = np.minimum(sizes[doc] - start, max_tokens)
                at = (np.cumsum(sizes) - sizes)[doc] + start
                sums = [zlib.crc32(ids[a:a + n]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                first = np.searchsorted(length[order], length[order])
                place = np.empty(len(length), np.int64)
                place[order] = np.arange(len(length)) - first + seen[length[order]]
                seen += np.bincount(length, minlength=max_tokens + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows).take(pa.array(doc)), pa.array(row + doc),
                     pa.array(start), pa.array(length), pa.array(sums, pa.int64()), pa.array(sizes[doc]),
                     pa.array([task] * len(doc), pa.int32()), pa.array(place)], names=names)
                row += block.rows

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def plan_patterns(histogram: dict[int, int], max_tokens: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths that share a sequence, longest first) with their counts."""
    open_patterns: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)  # by free tokens
    free = np.zeros(max_tokens + 1, bool)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = int(widest[-1]) if len(widest := np.flatnonzero(free)) else 0
            if room >= length:
                made, count = open_patterns[room].popitem()
                per = 1
                if count > left:
                    open_patterns[room][made] = count - left
                    count = left
                free[room] = bool(open_patterns[room])
            else:  # the new pattern has the most room, so it takes equal lengths until it is full
                room, made = max_tokens, ()
                per = min(room // length, left)
                count = left // per
            room -= per * length
            left -= per * count
            pattern = made + (length,) * per
            open_patterns[room][pattern] = open_patterns[room].get(pattern, 0) + count
            free[room] = room > 0
    return sorted(((pattern, count) for group in open_patterns.values() for pattern, count in group.items()),
                  reverse=True)


def place_table(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length: first rank of each run of slots, first sequence of the run, offset."""
    runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    ranks: dict[int, int] = defaultdict(int)
    sequence = 0
    for pattern, count in patterns:
        for offset, length in zip(accumulate((0, *pattern[:-1])), pattern, strict=True):
            runs[length].append((ranks[length], sequence, offset))
            ranks[length] += count
        sequence += count
    return {length: tuple(np.array(c, np.int64) for c in zip(*got, strict=True)) for length, got in runs.items()}


def pack_documents(docs: DataFrame, tokenizer_path: str, end_token: int = 2, max_tokens: int = 4096) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    pieces = checkpointed(cut_documents(docs, tokenizer_path, end_token, max_tokens))
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = checkpointed(counts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = place_table(plan_patterns(histogram, max_tokens))

    def place(batches):
        for batch in batches:
            lengths, ranks = (batch.column(k).to_numpy() for k in (3, 6))
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            order = np.argsort(lengths, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
                if len(part):
                    first, sequences, offsets = places[int(lengths[part[0]])]
                    run = np.searchsorted(first, ranks[part], "right") - 1
                    sequence[part] = sequences[run] + ranks[part] - first[run]
                    offset[part] = offsets[run]
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:6], "sequence_id", "offset"])

    ranked = (pieces.join(counts.select("length", "task", "earlier"), ["length", "task"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", "doc_tokens",
                      (F.col("earlier") + F.col("place")).alias("rank")))
    return ranked.mapInArrow(place, "doc_id long, piece long, start long, length long, ids_crc32 long, "
                                    "doc_tokens long, sequence_id long, offset long")
