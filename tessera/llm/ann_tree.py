"""Approximate nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then indexed in its leaf. A query
walks the tree best bin first: a priority queue holds the branches seen so far, ordered
by the largest inner product to expect in them, and yields leaves one by one. How many
leaves a query visits is calibrated: a bounded set of queries is searched exhaustively,
and visits widen until the wanted share of their true neighbours lies in visited leaves.
A query whose leaves hold too few vectors for a full answer goes on to further ones.

Leaves are searched in blocks of bounded size, so neither a crowded leaf nor a popular
one meets in a single task. Inner products are computed in double precision on the
original vectors; equal scores are ordered by the smaller id.

Odd input: vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part, nor do rows without an id. Rows that share an id
count once, with the largest vector in array order. An empty table gives no neighbours.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed

FOUND = "query_id long, vec_id long, score double"


@dataclass
class Tree:
    """Nodes in one list: centre, spread (root mean square distance of its sample), child
    numbers; a leaf has none and carries its leaf number."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)

    @property
    def leaves(self) -> int:
        return max(self.leaf) + 1

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf number of every vector, going down to the nearest centre."""
        found = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                found[rows] = self.leaf[node]
                continue
            near = _nearest(vectors[rows], self.centres[self.children[node]])
            waiting += [(child, rows[near == k]) for k, child in enumerate(self.children[node]) if (near == k).any()]
        return found

    def visit(self, query: np.ndarray, count: int, sizes: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``count`` leaves in best-bin-first order, and more until they hold
        ``least`` vectors by the leaves' ``sizes``."""
        promise = self.centres @ query + self.spreads * math.sqrt(query @ query)
        queue, found, held = [(-promise[0], 0)], [], 0
        while queue and (len(found) < count or held < least):
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(self.leaf[node])
                held += sizes[self.leaf[node]] if sizes is not None else 0
            for child in self.children[node]:
                heapq.heappush(queue, (-promise[child], child))
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)


def fit_tree(sample: np.ndarray, branches: int = 8, leaf_size: int = 64, rounds: int = 8, seed: int = 7) -> Tree:
    """Split the sample by k-means into ``branches`` parts, again and again, until parts
    hold at most ``leaf_size`` vectors or are all alike."""
    draw = np.random.default_rng(seed)
    centres, spreads, tree = [], [], Tree(np.zeros((0, 0)), np.zeros(0))

    def grow(rows: np.ndarray) -> int:
        part = sample[rows]
        node = len(centres)
        centres.append(part.mean(0))
        spreads.append(math.sqrt(((part - centres[-1]) ** 2).sum(1).mean()))
        tree.children.append([])
        tree.leaf.append(-1)
        if len(rows) > leaf_size:
            seeds = np.unique(part[draw.permutation(len(rows))[:8 * branches]], axis=0)
            middle = seeds[draw.permutation(len(seeds))[:branches]]
            for _ in range(rounds):
                near = _nearest(part, middle)
                middle = np.array([part[near == k].mean(0) for k in range(len(middle)) if (near == k).any()])
            near = _nearest(part, middle)
            groups = [rows[near == k] for k in range(len(middle)) if (near == k).any()]
            if len(groups) > 1:
                tree.children[node] = [grow(g) for g in groups]
                return node
        tree.leaf[node] = max(tree.leaf) + 1
        return node

    grow(np.arange(len(sample)))
    tree.centres, tree.spreads = np.array(centres), np.array(spreads)
    return tree


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best of ``vectors`` but itself, smaller ids first among equals."""
    out = []
    for first in range(0, len(queries), 256):
        rough = queries[first:first + 256] @ vectors.T
        rough[query_ids[first:first + 256, None] == ids[None]] = -np.inf
        if len(ids) > k:
            limits = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k]
        else:
            limits = np.full(len(rough), -np.inf)
        for row, limit in enumerate(limits):
            # Products are computed again row by row, so that equal vectors score equally.
            near = np.flatnonzero((rough[row] >= limit - 1e-9 * (1 + abs(limit)) if np.isfinite(limit) else True)
                                  & (rough[row] > -np.inf))
            scores = (vectors[near] * queries[first + row]).sum(1)
            best = np.lexsort((ids[near], -scores))[:k]
            out.append((np.full(len(best), query_ids[first + row]), ids[near[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float)


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the rows that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select("vec_id", F.col(vector).alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
            .where(finite & F.exists("vector", lambda x: x != 0))
            .groupBy("vec_id").agg(F.max("vector").alias("vector")))
    rows = checkpointed(rows)
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (sizes.n if sizes else 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, vector: str = "embedding",
                       recall: float = 0.97, max_sample: int = 20000, max_calibration: int = 200,
                       block: int = 4000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best.

    ``queries`` holds the ids (``vec_id``) of the vectors to search for. The tree is
    fitted on at most ``max_sample`` vectors and calibrated on at most
    ``max_calibration`` queries, those with the smallest hashes of their ids."""
    rows = usable_vectors(vectors, vector)
    asked = rows.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    by_hash = (F.xxhash64("vec_id"), "vec_id")
    sample = rows.orderBy(*by_hash).limit(max_sample).toPandas()
    trial = asked.orderBy(*by_hash).limit(max_calibration).toPandas()
    if trial.empty:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(_matrix(sample["vector"]))
    trial_ids, trial_vectors = trial["vec_id"].to_numpy(), _matrix(trial["vector"])

    def index(frames):
        for frame in frames:
            yield pd.DataFrame({"vec_id": frame["vec_id"], "vector": frame["vector"],
                                "leaf": tree.assign(_matrix(frame["vector"])) if len(frame) else np.zeros(0, np.int64)})

    kind = rows.schema["vector"].dataType.simpleString()
    indexed = checkpointed(rows.mapInPandas(index, f"vec_id long, vector {kind}, leaf long"))

    def exhaustive(frames):
        for frame in frames:
            if len(frame):
                found = best_matches(trial_ids, trial_vectors, frame["vec_id"].to_numpy(), _matrix(frame["vector"]), k)
                yield found.merge(frame[["vec_id", "leaf"]], on="vec_id")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    truth = (indexed.mapInPandas(exhaustive, FOUND + ", leaf long")
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).toPandas())
    orders = {i: {leaf: n for n, leaf in enumerate(tree.visit(q, tree.leaves))}
              for i, q in zip(trial_ids.tolist(), trial_vectors, strict=True)}
    needed = np.sort([orders[i][leaf] for i, leaf in zip(truth["query_id"].tolist(), truth["leaf"].tolist(), strict=True)])
    visits = int(needed[min(len(needed) - 1, math.ceil(recall * len(needed)))]) + 1 if len(needed) else 1

    leaf_sizes = np.zeros(tree.leaves, np.int64)
    for row in indexed.groupBy("leaf").count().collect():
        leaf_sizes[row["leaf"]] = row["count"]

    def traverse(frames):
        for frame in frames:
            leaves = [tree.visit(q, visits, leaf_sizes, k + 1) for q in _matrix(frame["vector"])] if len(frame) else []
            yield pd.DataFrame({"query_id": frame["vec_id"], "query": frame["vector"], "leaf": leaves}).explode("leaf").astype({"leaf": "int64"})

    # Per leaf, how many blocks its vectors and its queries are dealt into.
    walks = checkpointed(asked.mapInPandas(traverse, f"query_id long, query {kind}, leaf long"))
    sizes = (indexed.groupBy("leaf").agg(F.ceil(F.count("*") / block).alias("vector_blocks"))
             .join(walks.groupBy("leaf").agg(F.ceil(F.count("*") / block).alias("query_blocks")), "leaf"))

    def dealt(frame: DataFrame, key: str, own: str, other: str) -> DataFrame:
        return (frame.join(F.broadcast(sizes), "leaf")
                .withColumn(own[:-1], F.pmod(F.xxhash64(key), F.col(own)))
                .withColumn(other[:-1], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .drop(own, other))

    place = ["leaf", "vector_block", "query_block"]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return best_matches(np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros(0, np.int64), np.zeros((0, 1)), k)
        return best_matches(left["query_id"].to_numpy(), _matrix(left["query"]),
                            right["vec_id"].to_numpy(), _matrix(right["vector"]), k)

    found = (dealt(walks, "query_id", "query_blocks", "vector_blocks").groupBy(*place)
             .cogroup(dealt(indexed, "vec_id", "vector_blocks", "query_blocks").groupBy(*place))
             .applyInPandas(search, FOUND))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
