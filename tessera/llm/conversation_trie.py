"""The prefix tree of conversations: which opening turns they share, and what sharing saves.

A node stands for a distinct sequence of opening turns; its members are the conversations
that begin with it. Conversations are sorted by their turns, so the members of a node are
neighbours, and cut into shards of a few thousand. A shard keeps one
bitset of its conversations per (position, turn). Going down from the root, the bitset of
a node is cut with those of its members' next turns: each cut that is left is a child,
and its number of bits is the number of members.

Only the opening turns that two neighbouring shards have in common can form nodes that
reach over a shard's end. Their counts are added up, and their lists of conversations
that end there are joined, after the shards are done. All other nodes are complete.

Turns are compared by the MD5 of role and text. A task holds the turn hashes of one
shard, so the longest conversation, not the largest group of equal ones, sets its memory.

Odd input: null roles and texts count as empty, a null list of turns as no turns. Rows
that share an id are members of their own. A row without an id is left out. No
conversations give no nodes.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed

SHARD_TURNS = 1 << 17

NODE = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, parent_conv_id long, node binary, parent binary, ends string, part long")
_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
_NODE_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (c.split() for c in NODE.split(", "))])


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation from one row per turn (conv_id, turn, role, text): its turns
    in order, nulls first; turns of equal number by role and text."""
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    return (turns.where("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("turn", *text))).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"]))))


def _turn_key(turn: Column) -> Column:
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    return F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text)))


def _shared(a: Column, b: Column) -> Column:
    """Number of equal elements that two arrays begin with; -1 if one is null."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return (F.when(a.isNull() | b.isNull(), -1).when(differs > 0, differs - 1).otherwise(F.size(a))).cast("int")


def _neighbours(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """Per task of ``ordered`` with rows: how many opening turns its first conversation
    shares with the one before it, and its last one with the one after it."""

    def ends(batches):
        first = last = None
        for batch in batches:
            if len(batch):
                first = batch.column(0).slice(0, 1) if first is None else first
                last = batch.column(0).slice(len(batch) - 1, 1)
        if first is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), first, last],
                                             names=["task", "first", "last"])

    edges = ordered.select("keys").mapInArrow(ends, "task int, first array<binary>, last array<binary>")
    by_task = Window.orderBy("task")  # two conversations per task
    return {r.task: (r.before, r.after) for r in edges.select(
        "task", _shared(F.lag("last").over(by_task), F.col("first")).alias("before"),
        _shared(F.col("last"), F.lead("first").over(by_task)).alias("after")).collect()}


def _path_names(turns: list[bytes], depth: int) -> list[bytes]:
    """Names of the nodes on a conversation's path, down to ``depth``; equal turns give
    equal names in every shard."""
    names = [b"root"]
    for turn in turns[:depth]:
        names.append(hashlib.md5(names[-1] + turn).digest())
    return names


def shard_nodes(ids: list[int], keys: list[list[bytes]], words: list[list[int]],
                before: int = -1, after: int = -1, part: int = 0) -> list[tuple]:
    """Nodes of one shard of sorted conversations, as rows of ``NODE``.

    ``before`` and ``after`` say how many opening turns the shard's first and last
    conversation share with their neighbours outside (-1: there is none). Nodes on these
    turns are named and list the conversations that end there, to be joined later. Each
    such node counts its words once, as a child of its parent and in its own sum, in the
    first shard that has it, and as a leaf in the last."""
    postings: dict[tuple[int, bytes], int] = {}
    stops: dict[int, int] = {}
    for row, turns in enumerate(keys):
        stops[len(turns)] = stops.get(len(turns), 0) | 1 << row
        for place in enumerate(turns):
            postings[place] = postings.get(place, 0) | 1 << row

    found, waiting = [], [((1 << len(ids)) - 1, 0, -1)]  # members, depth, index of the parent
    while waiting:
        members, depth, parent = waiting.pop()
        left = members & ~stops.get(depth, 0)
        found.append((members, depth, parent, members ^ left))
        while left:
            example = keys[(left & -left).bit_length() - 1]
            child = left & postings[depth, example[depth]]
            waiting.append((child, depth + 1, len(found) - 1))
            left ^= child

    first_names, last_names = _path_names(keys[0], before), _path_names(keys[-1], after)
    last = 1 << (len(ids) - 1)
    children, leaves, saved = ([0] * len(found) for _ in range(3))
    smallest, names, ends = [None] * len(found), [None] * len(found), [None] * len(found)
    for k in range(len(found) - 1, -1, -1):  # children come before their parents
        members, depth, parent, stopping = found[k]
        earlier, later = members & 1 and depth <= before, members & last and depth <= after
        names[k] = first_names[depth] if earlier else last_names[depth] if later else None
        if members == stopping and not later:
            leaves[k] = 1
        if depth:
            example = words[(members & -members).bit_length() - 1]
            saved[k] += (members.bit_count() - (not earlier)) * example[depth - 1]
        ends[k] = []
        while stopping:
            ends[k].append(ids[(stopping & -stopping).bit_length() - 1])
            stopping &= stopping - 1
        smallest[k] = min(i for i in (smallest[k], *ends[k][:1]) if i is not None)
        if parent >= 0:
            smallest[parent] = smallest[k] if smallest[parent] is None else min(smallest[parent], smallest[k])
            leaves[parent] += leaves[k]
            saved[parent] += saved[k]
            children[parent] += not earlier

    rows = []
    for k, (members, depth, parent, _) in enumerate(found):
        above = names[parent] if parent >= 0 else None
        listed = ",".join(map(str, ends[k]))
        rows.append((smallest[k], depth, members.bit_count(), children[k], leaves[k], saved[k],
                     hashlib.sha256(listed.encode()).hexdigest() if names[k] is None else None,
                     smallest[parent] if parent >= 0 and above is None else None,
                     names[k], above, listed if names[k] is not None else None, part))
    return rows


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), _NODE_SCHEMA, strict=True)],
        schema=_NODE_SCHEMA)


def _common(a: list[bytes], b: list[bytes]) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _build_shards(neighbours: dict[int, tuple[int, int]], shard: int):
    """A task that cuts its sorted conversations into shards and returns their nodes."""

    def build(batches):
        task = TaskContext.get().partitionId()
        before, after = neighbours.get(task, (-1, -1))
        part = task << 32
        ids, keys, words, turns = [], [], [], 0
        for batch in batches:
            for conv_id, key, count in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if len(ids) == shard or turns > SHARD_TURNS:
                    common = _common(keys[-1], key)
                    yield _batch(shard_nodes(ids, keys, words, before, common, part))
                    before, part = common, part + 1
                    ids, keys, words, turns = [], [], [], 0
                ids.append(conv_id)
                keys.append(key)
                words.append(count)
                turns += len(key)
        if ids:
            yield _batch(shard_nodes(ids, keys, words, before, after, part))

    return build


def _join_parts(batches):
    """One row per named node from its parts, which come one after the other in order."""
    now, digest = None, None

    def done():
        return _batch([(*now[:6], digest.hexdigest(), None, now[8], now[9], None, None)])

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if now is None or row[8] != now[8]:
                if now is not None:
                    yield done()
                now, digest, listed = list(row), hashlib.sha256(), False
            else:
                now[0] = min(now[0], row[0])
                now[2:6] = [a + b for a, b in zip(now[2:6], row[2:6], strict=True)]
            if row[10]:
                digest.update(("," if listed else "").encode() + row[10].encode())
                listed = True
    if now is not None:
        yield done()


def prefix_tree(conversations: DataFrame, shard: int = 4096) -> DataFrame:
    """Nodes of the prefix tree of ``conversations``: conv_id and turns, an array of
    (role, text). ``shard`` conversations share a bitset.

    A node is named by its smallest member and its depth. Returned are conv_id, depth,
    parent_conv_id (the smallest member of the parent; null for the root), n_convs (members),
    n_children, n_leaves (nodes without children from here down), saved_tokens (words that
    need not be read again if each shared turn is read once, from here down) and ends_sha256
    (hash of the comma-joined ids of the members that end here)."""
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    slim = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform(turns, _turn_key).alias("keys"),
        F.transform(turns, lambda t: F.regexp_count(F.coalesce(t["text"], F.lit("")),
                                                    F.lit(r"[^\x20\x09-\x0D]+"))).alias("words"))
    ordered = checkpointed(slim.repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id"))
    nodes = checkpointed(ordered.select("conv_id", "keys", "words").mapInArrow(
        _build_shards(_neighbours(ordered), shard), NODE))
    joined = checkpointed(nodes.where("node is not null").repartition("node").sortWithinPartitions("node", "part")
                          .mapInArrow(_join_parts, NODE))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = nodes.where("node is null").unionByName(joined)
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (every.where("parent is null").select(*result).unionByName(
        every.where("parent is not null").drop("parent_conv_id").join(parents, "parent").select(*result)))
