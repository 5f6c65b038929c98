"""Near-duplicate documents by SuperMinHash signatures, banding and union-find.

A document's set holds its distinct shingles of five lower-cased words. Two documents
are linked if their sets share at least 75 % of their union; groups are the connected
components of all links.

1. One pass over the texts gives each document's set size, a 128-bit fingerprint of its
   set and the hashes of its signature bands. Documents with equal sets form one class
   and go on as one.
2. Classes that share a band are candidates and are compared on full sets: each class
   first with the smallest class it shares a bucket with, then with a few pivots of every
   bucket in which more than one component is left. So a bucket of near copies costs a
   few comparisons per class, never all pairs.
   Classes still open then meet in exact buckets by their rarest shingles, which no
   linked pair can miss. There, too, a few pivots come first; then all classes that are
   left in open buckets meet, if their sizes and places allow a link.
3. Confirmed links are merged by distributed union-find.

At a similarity of exactly 0.75 two sets miss all ``BANDS`` bands with a chance of
about 2 in 100,000; at 0.8 it is below one in a million.

Odd input: null, empty and wordless texts have an empty set and link with nothing. Rows
that share a doc_id count as one document with several texts. Rows without a doc_id are
kept, with a null component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import words as W
from tessera.llm.components import connected_components, release_shuffles
from tessera.session import checkpointed

WIDTH = 5
BANDS = 28
BAND_ROWS = 4
SLOTS = BANDS * BAND_ROWS
PIVOTS = (2, 16)  # per bucket in the second and third turn; all that are left in the fourth


def superminhash(rows: np.ndarray, hashes: np.ndarray, count: int, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures of ``count`` sets, given as distinct (row, hash) pairs.

    Every element visits the slots in a random order of its own; at its j-th visit it
    bids j plus a random fraction, and a slot keeps its lowest bid. Visits go on level
    by level, and a set stops once all its slots hold bids below the next level. Bids
    are kept in steps of 2**-32; an empty set keeps the highest value everywhere.
    """
    signature = np.full(count * slots, np.iinfo(np.uint64).max, np.uint64)
    orders: np.ndarray | None = None
    for level in range(slots):
        if not len(hashes):
            break
        draw = W.mix(hashes + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        bid = (draw >> np.uint64(32)) + np.uint64(level << 32)
        pick = level + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - level) >> np.uint64(32)).astype(np.int64)
        at = np.arange(len(hashes))
        if level == 0:
            chosen, first_pick = pick, pick
        else:
            if orders is None:
                orders = np.tile(np.arange(slots, dtype=np.int16), (len(hashes), 1))
                orders[at, first_pick], orders[at, 0] = 0, first_pick
            chosen = orders[at, pick].astype(np.int64)
            orders[at, pick] = orders[at, level]
            orders[at, level] = chosen
        np.minimum.at(signature, rows * slots + chosen, bid)
        open_sets = signature.reshape(count, slots).max(1) >= np.uint64((level + 1) << 32)
        going = open_sets[rows]
        if not going.all():
            rows, hashes, first_pick = rows[going], hashes[going], first_pick[going]
            orders = None if orders is None else orders[going]
    return signature.reshape(count, slots)


def shingle_sets(block: W.Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, shingle hash) pairs of the texts of a block, ascending."""
    low = block.lowered()
    starts, ends, rows = low.runs(W.NOT_SPACE)
    found, first = W.shingles(low.hashes(starts, ends), rows, WIDTH)
    return W.distinct(rows[first], found)


SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def _sketches(batches):
    for batch in batches:
        for block in W.blocks(batch.column(1)):
            rows, hashes = shingle_sets(block)
            sizes = W.per_row(rows, block.rows)
            prints = []
            for salt in (0x2545F4914F6CDD1D, 0x9E6C63D0876A9A99):
                total = np.zeros(block.rows, np.uint64)
                np.add.at(total, rows, W.mix(hashes ^ np.uint64(salt)))
                prints.append(W.mix(total + sizes.astype(np.uint64)).view(np.int64))
            signature = superminhash(rows, hashes, block.rows)
            short = np.ascontiguousarray(W.mix(signature).astype(np.uint8))
            short = pa.FixedSizeBinaryArray.from_buffers(pa.binary(SLOTS), block.rows, [None, pa.py_buffer(short)])
            signature = signature.reshape(block.rows * BANDS, BAND_ROWS)
            bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), block.rows)
            for k in range(BAND_ROWS):
                bands = W.mix(bands ^ signature[:, k])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, block.rows), pa.array(sizes), *map(pa.array, prints),
                 short.cast(pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, BANDS * block.rows + 1, BANDS), pa.int32()),
                                          pa.array(bands.view(np.int64)))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"])


def _full_sets(batches):
    for batch in batches:
        for block in W.blocks(batch.column(1)):
            rows, hashes = shingle_sets(block)
            limits = np.searchsorted(rows, np.arange(block.rows + 1)) * 8
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), block.rows, [
                None, pa.py_buffer(limits.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(hashes))])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), data.cast(pa.binary())],
                                             names=["id", "shingles"])


def _confirm(similarity_percent: int):
    def confirm(batches):
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            kept = []
            for k in range(len(batch)):
                a = np.frombuffer(left[k].as_buffer(), np.uint64)
                b = np.frombuffer(right[k].as_buffer(), np.uint64)
                small, large = (a, b) if len(a) < len(b) else (b, a)
                at = np.searchsorted(large, small)
                shared = int((large[np.minimum(at, len(large) - 1)] == small).sum()) if len(small) else 0
                kept.append(shared > 0 and 100 * shared >= similarity_percent * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))
    return confirm


def _promising(similarity_percent: int):
    """Keep pairs whose signatures agree in as many slots as a linked pair's do, less six
    standard deviations."""
    share = similarity_percent / 100
    least = SLOTS * (share - 6 * (share * (1 - share) / SLOTS) ** 0.5)

    def keep(batches):
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, SLOTS) for k in (2, 3))
            yield batch.select(["a", "b"]).filter(pa.array((left == right).sum(1) >= least))
    return keep


def _joined(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with the ``column`` of both."""
    return (pairs.join(table.select(F.col("id").alias("a"), F.col(column).alias("left")), "a")
            .join(table.select(F.col("id").alias("b"), F.col(column).alias("right")), "b")
            .select("a", "b", "left", "right"))


def _links(pairs: DataFrame, classes: DataFrame, sets: DataFrame, similarity_percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets are similar enough."""
    likely = _joined(pairs, classes, "signature").mapInArrow(_promising(similarity_percent), "a long, b long")
    return _joined(likely, sets, "shingles").mapInArrow(_confirm(similarity_percent), "a long, b long").distinct()


def _by_rare_shingles(members: DataFrame, sets: DataFrame, similarity_percent: int) -> DataFrame:
    """The same classes in new buckets, one per shingle, that no linked pair can miss.

    Put every set in one common order. Two linked sets then share a shingle among the
    first quarter of the larger and the first seventh of the smaller (at 75 %). The rarest
    shingles come first here, so documents that only have a widespread passage in common
    do not meet. ``place`` is the shingle's place in the set; ``lead`` marks places early
    enough for the smaller set of a pair."""

    def spell(batches):
        for batch in batches:
            sizes = np.array([len(v.as_buffer()) // 8 for v in batch.column(1)], np.int64)
            found = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), sizes)), pa.array(found)], names=["id", "bucket"])

    left = members.select("id", "size", "component").distinct()
    rows = checkpointed(sets.join(left.select("id"), "id", "left_semi").mapInArrow(spell, "id long, bucket long"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("spread")).where("spread > 1")
    own = Window.partitionBy("id")
    larger = F.col("size") - F.ceil(F.col("size") * similarity_percent / 100) + 1
    smaller = F.col("size") - F.ceil(F.col("size") * 2 * similarity_percent / (100 + similarity_percent)) + 1
    return (rows.join(shared, "bucket").join(left, "id")
            .withColumn("place", F.row_number().over(own.orderBy("spread", "bucket"))
                        + F.col("size") - F.count("*").over(own))
            .where(F.col("place") <= larger)
            .select("bucket", "id", "size", "component", "place", (F.col("place") <= smaller).alias("lead")))


def _mixed(members: DataFrame) -> DataFrame:
    """Members of buckets in which more than one component and a pivot to come are left."""
    open_buckets = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                  F.bool_or("lead").alias("going"))
                    .where("low <> high and going").select("bucket"))
    return members.join(open_buckets, "bucket")


def near_duplicate_groups(docs: DataFrame, similarity_percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id reachable) and ``kept``
    (whether the row is its group's smallest doc_id) for every row of ``docs``."""
    docs = docs.select("doc_id", "text")
    sketches = checkpointed(docs.mapInArrow(_sketches, SKETCH))
    classes = checkpointed(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("signature").alias("signature"),
             F.first("bands").alias("bands")))

    members = classes.select(F.explode("bands").alias("bucket"), "id", "size", F.col("id").alias("component"),
                             F.lit(1).alias("place"), F.lit(True).alias("lead"))
    members = checkpointed(_mixed(members))
    candidates = members.select(F.col("id").alias("doc_id")).distinct()
    sets = checkpointed(docs.join(candidates, "doc_id").mapInArrow(_full_sets, "id long, shingles binary").distinct())

    release_shuffles(docs.sparkSession)

    labels, turn = None, 0
    while not members.isEmpty():
        if turn == 0:
            heads = members.groupBy("bucket").agg(F.min("id").alias("a"))
            pairs = (members.join(heads, "bucket").groupBy(F.col("id").alias("b")).agg(F.min("a").alias("a"))
                     .where("a <> b").select("a", "b"))
        else:
            pivots = members.where("lead").select("bucket", F.struct("id", "size", "component", "place").alias("p"))
            if turn < 3:
                slot = F.pmod(F.xxhash64("p.id"), F.lit(PIVOTS[turn - 1]))
                pivots = pivots.groupBy("bucket", slot.alias("slot")).agg(F.min("p").alias("p")).select("bucket", "p")
            # What two sets can still share from these places on must suffice for a link.
            most = F.least(F.col("size") - F.col("place"), F.col("p.size") - F.col("p.place")) + 1
            fits = (100 + similarity_percent) * most >= similarity_percent * (F.col("size") + F.col("p.size"))
            if turn > 1:
                fits &= F.col("p.size") <= F.col("size")
            pairs = (members.join(pivots, "bucket").where((F.col("component") != F.col("p.component")) & fits)
                     .select(F.least("id", "p.id").alias("a"), F.greatest("id", "p.id").alias("b")).distinct())
        new = checkpointed(_links(pairs, classes, sets, similarity_percent))
        if not new.isEmpty():
            known = new if labels is None else new.union(labels.select("id", "component"))
            labels = checkpointed(connected_components(known))
        if turn == 3:
            break
        if not new.isEmpty():
            members = (members.drop("component").join(labels, "id", "left")
                       .withColumn("component", F.coalesce("component", "id")))
        if turn > 1:
            done = pivots.select("bucket", F.col("p.id").alias("id"), F.lit(True).alias("done"))
            members = (members.join(done, ["bucket", "id"], "left")
                       .withColumn("lead", F.col("lead") & F.col("done").isNull()).drop("done"))
        members = _mixed(members)
        if turn == 1:
            members = _mixed(_by_rare_shingles(members, sets, similarity_percent))
        members = checkpointed(members)
        release_shuffles(members.sparkSession)
        turn += 1

    found = classes.select("set_a", "set_b", F.col("id").alias("component_id"))
    if labels is not None:
        found = (found.join(labels.withColumnRenamed("id", "component_id"), "component_id", "left")
                 .select("set_a", "set_b", F.coalesce("component", "component_id").alias("component_id")))
    linked = F.col("n_shingles") > 0
    return (sketches.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(found, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNull(), None).when(linked, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
