"""Flat token files: every document's ids one after the other, in ascending id order.

A folder of token files holds shards. Each shard is one flat file of unsigned integers
(16 bits if all ids fit, else 32), one file of 64-bit offsets, where each of its documents
starts and the last one ends, and one file of 64-bit document ids. All are little-endian
and can be memory-mapped as they are. Documents are range-partitioned by id, so shards
follow each other; the number of ids before a shard is a prefix sum over the shards.

A task writes its shard under a name of its own and reports it when the files are closed.
If it is lost and runs again, only the reported files count.

Odd input: a null or empty text is a document of the end token alone. A null id comes
first and is stored as the smallest 64-bit number. Rows that share an id stay apart, in
the order of their texts' hashes. An empty table gives no shards.
"""

from __future__ import annotations

import uuid
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.token_ids import token_coder, with_end_token
from tessera.llm.words import blocks
from tessera.session import checkpointed

NO_ID = np.iinfo(np.int64).min
SHARD = "task int, name string, n_docs long, n_ids long"


@dataclass(frozen=True)
class Shard:
    """One reported shard: its path without ending, and how many ids come before it."""

    path: str
    n_docs: int
    n_ids: int
    base: int


@dataclass(frozen=True)
class TokenFiles:
    """A written set of shards in order, and the width of an id in bytes."""

    shards: tuple[Shard, ...]
    width: int


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_token: int = 1) -> TokenFiles:
    """Tokenise ``docs`` (doc_id, text) and write their ids below ``folder``, which all
    machines must reach under that path or address."""
    place = F.monotonically_increasing_id()
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .select("*", F.xxhash64("text").alias("_content"), place.alias("_place")))
    order = ["doc_id", "_content", "_place"]
    width = 2 if max(token_coder(tokenizer_path).tokenizer.get_vocab_size() - 1, end_token) < 1 << 16 else 4

    def write(batches):
        coder = token_coder(tokenizer_path)
        task, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        target, root = fs.FileSystem.from_uri(folder)
        streams, n_docs, n_ids = None, 0, 0
        for batch in batches:
            if streams is None and len(batch):
                target.create_dir(root, recursive=True)
                streams = [target.open_output_stream(f"{root}/{name}.{kind}") for kind in ("ids", "offsets", "docs")]
                streams[1].write(np.zeros(1, "<i8").tobytes())
            numbers = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8")
            for block in blocks(batch.column(1), 2 << 20):
                ids, sizes = with_end_token(*coder.encode(block), end_token)
                streams[0].write(ids.astype(f"<u{width}").tobytes())
                streams[1].write((n_ids + np.cumsum(sizes)).astype("<i8").tobytes())
                streams[2].write(numbers[block.first:block.first + block.rows].tobytes())
                n_docs, n_ids = n_docs + block.rows, n_ids + len(ids)
        if streams:
            for stream in streams:
                stream.close()
            yield pa.RecordBatch.from_pydict({"task": pa.array([task], pa.int32()), "name": [name],
                                              "n_docs": [n_docs], "n_ids": [n_ids]})

    written = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                           .select("doc_id", "text").mapInArrow(write, SHARD))
    shards, base = [], 0
    for shard in sorted(written.collect(), key=lambda s: s.task):
        shards.append(Shard(f"{folder.rstrip('/')}/{shard.name}", shard.n_docs, shard.n_ids, base))
        base += shard.n_ids
    return TokenFiles(tuple(shards), width)


def open_numbers(path: str, kind: str, first: int, count: int) -> np.ndarray:
    """``count`` numbers of a flat file from number ``first`` on: a memory map of a local
    file, a ranged read of any other."""
    source, name = fs.FileSystem.from_uri(path)
    width = np.dtype(kind).itemsize
    if isinstance(source, fs.LocalFileSystem):
        return np.memmap(name, kind, "r", first * width, count) if count else np.zeros(0, kind)
    with source.open_input_file(name) as file:
        return np.frombuffer(file.read_at(count * width, first * width), kind)


def read_token_files(spark: SparkSession, files: TokenFiles, with_ids: bool = True,
                     ids_at_once: int = 1 << 22) -> DataFrame:
    """One row per document, from the files alone: doc_id, start (ids of all documents
    before it), n_tokens, ids_crc32 (of its ids as 32-bit integers) and, if asked for, ids.
    A task holds ``ids_at_once`` ids at a time, or those of one longer document."""
    shards, width = files.shards, files.width

    def documents(shard: Shard):
        offsets = open_numbers(f"{shard.path}.offsets", "<i8", 0, shard.n_docs + 1)
        numbers = open_numbers(f"{shard.path}.docs", "<i8", 0, shard.n_docs)
        first = 0
        while first < shard.n_docs:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + ids_at_once, "right")) - 1)
            limits, own = np.asarray(offsets[first:last + 1]), np.asarray(numbers[first:last])
            ids = open_numbers(f"{shard.path}.ids", f"<u{width}", int(limits[0]), int(limits[-1] - limits[0]))
            ids, inner = ids.astype("<u4"), limits - limits[0]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(inner[:-1].tolist(), inner[1:].tolist(), strict=True)]
            columns = {"doc_id": pa.array(own, mask=own == NO_ID), "start": pa.array(shard.base + limits[:-1]),
                       "n_tokens": pa.array(np.diff(inner)), "ids_crc32": pa.array(sums, pa.int64())}
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(inner, pa.int32()), pa.array(ids.view("<i4")))
            yield pa.RecordBatch.from_pydict(columns)
            first = last

    def read(batches):
        for batch in batches:
            for number in batch.column(0).to_pylist():
                yield from documents(shards[number])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    return spark.range(0, len(shards), 1, max(1, len(shards))).mapInArrow(read, schema)
