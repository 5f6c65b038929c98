"""The prefix tree of conversations against a plain tree; all chat turns are made up."""

import hashlib
import random
import re

import pytest

from tessera.llm import conversation_trie as trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, node string"


def plain_tree(rows):
    """All nodes from every prefix of every conversation."""
    members, ends = {}, {}
    for conv_id, turns in rows:
        path = tuple((r or "", t or "") for r, t in turns or ())
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
        ends.setdefault(path, []).append(conv_id)
    result = []
    for path, inside in members.items():
        below = [p for p in members if p[:len(path)] == path]
        result.append((
            min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p),
            hashlib.sha256(",".join(map(str, sorted(ends.get(path, ())))).encode()).hexdigest()))
    return sorted(result, key=repr)


def made_up_conversations(seed, count):
    draw = random.Random(seed)
    rows = []
    for conv_id in draw.sample(range(10 * count), count):
        length = draw.choice((0, 1, 2, 3, 3, 4, 9))
        rows.append((conv_id, [(draw.choice(("user", "user", None)), draw.choice(("hi there", "yes", "yes", "", None)))
                               for _ in range(length)]))
    same = [("user", "how do I do this"), ("assistant", "like so")]
    return rows + [(100 * count + k, same) for k in range(count)] + [(-3, None), (-4, [])]


@pytest.mark.parametrize("shard", [1, 3, 7, 4096])
def test_tree_equals_all_prefixes(spark, shard):
    rows = made_up_conversations(shard, 60)
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)
    got = [tuple(r) for r in trie.prefix_tree(frame, shard).collect()]
    assert sorted(got, key=repr) == plain_tree(rows)


def test_turns_are_ordered_with_nulls_first(spark):
    turns = spark.createDataFrame(
        [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 0, None, None), (1, 2, "user", "b"), (None, 1, "user", "d"),
         (2, 1, "user", "e"), (2, 1, "user", "e")], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in trie.gather_turns(turns).collect()}
    assert got == {1: [("user", "a"), ("", ""), ("user", "b"), ("user", "c")], 2: [("user", "e")] * 2}


def test_no_conversations_give_no_nodes(spark):
    assert trie.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    only = trie.prefix_tree(spark.createDataFrame([(5, None, "x")], SCHEMA)).collect()
    assert [tuple(r) for r in only] == plain_tree([(5, [])])
