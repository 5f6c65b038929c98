"""Toxicity scores from logistic regression fitted by FTRL-proximal descent.

Inputs of a score are only the words of the whole text: hashed single words, their first
few letters (so that inflected forms share a weight), word pairs and pairs that skip one
word, each present or absent. Per-coordinate learning
rates and an L1 penalty leave a few thousand non-zero weights, which every task gets.

Odd input: a null, empty or wordless text gets the model's base rate. Repeated rows and
ids are scored row by row. Without labelled documents of both kinds every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import words as W

BITS = 22
STEM_BYTES = (4, 5, 6, 7)


@dataclass
class SparseWeights:
    """Intercept and the non-zero weights by feature number, in ascending order."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray


def block_features(block: W.Block) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature number of all words, word beginnings, word pairs and skip pairs,
    with repeats."""
    low = block.lowered()
    starts, ends, rows = low.runs(W.ALPHANUMERIC)
    hashes = low.hashes(starts, ends)
    found, where = [hashes], [rows]
    for size in STEM_BYTES:
        longer = ends - starts > size
        found.append(low.hashes(starts[longer], starts[longer] + size) ^ np.uint64(size))
        where.append(rows[longer])
    for gap, salt in ((1, 0x5851F42D4C957F2D), (2, 0x14057B7EF767814F)):
        near = np.flatnonzero(rows[gap:] == rows[:-gap]) if len(rows) > gap else np.zeros(0, np.int64)
        found.append(W.mix(hashes[near] * np.uint64(salt) + hashes[near + gap]))
        where.append(rows[near])
    return np.concatenate(where), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def fit_ftrl(examples: list[np.ndarray], targets: np.ndarray, passes: int = 4, alpha: float = 0.3,
             beta: float = 1.0, l1: float = 5.0, l2: float = 1.0) -> SparseWeights:
    """FTRL-proximal with one accumulator pair per feature; the intercept has no L1."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    bias = 1 << BITS

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == bias, 0.0, l1), 0.0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for features, target in zip(examples, targets, strict=True):
            at = np.append(features, bias)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - target
            step = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha
            z[at] += slope - step * w
            n[at] += slope * slope
    touched = np.flatnonzero(np.abs(z[:-1]) > l1)
    return SparseWeights(float(weights(np.array([bias]))[0]), touched, weights(touched))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 12000,
                   min_documents: int = 3) -> SparseWeights:
    """Fit on at most ``max_documents`` documents with a known ``toxic`` label, those with
    the smallest hash of their id; features in fewer than ``min_documents`` of them are
    left out. The sample is read by many tasks and fitted in one; only weights reach
    the driver."""
    chosen = (labels.where("toxic is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("__toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "__toxic", "text")

    def features(batches):
        for batch in batches:
            for block in W.blocks(batch.column(2)):
                rows, found = W.distinct(*block_features(block))
                limits = np.searchsorted(rows, np.arange(block.rows + 1))
                part = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1),
                     pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(found, pa.int32()))],
                    names=["doc_id", "toxic", "features"])

    def fit(batches):
        ids, targets, examples = [], [], []
        spread = np.zeros(1 << BITS, np.int32)
        for batch in batches:
            ids += batch.column(0).to_pylist()
            targets += batch.column(1).to_pylist()
            for k in range(len(batch)):
                examples.append(np.asarray(batch.column(2)[k].values, np.int32))
                spread[examples[-1]] += 1
        if len({t > 0 for t in targets}) == 2:
            order = np.argsort(W.mix(np.asarray(ids, np.int64).view(np.uint64)), kind="stable")
            model = fit_ftrl([examples[k][spread[examples[k]] >= min_documents] for k in order],
                             np.asarray([float(targets[k] > 0) for k in order]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(model.features, -1)), pa.array(np.append(model.weights, model.intercept))],
                names=["feature", "weight"])

    got = (sample.mapInArrow(features, "doc_id long, toxic int, features array<int>")
           .repartition(1).mapInArrow(fit, "feature long, weight double").collect())
    model = {r.feature: r.weight for r in got}
    intercept = model.pop(-1, -float("inf"))
    at = np.array(sorted(model), np.int64)
    return SparseWeights(intercept, at, np.array([model[k] for k in at.tolist()], float))


def score_block(block: W.Block, model: SparseWeights) -> np.ndarray:
    """Probability of the toxic label for the texts of one block."""
    rows, found = block_features(block)
    totals = np.full(block.rows, model.intercept)
    if len(model.features):
        flags = np.zeros(1 << BITS, bool)
        flags[model.features] = True
        known = flags[found]
        rows, found = W.distinct(rows[known], found[known])
        np.add.at(totals, rows, model.weights[np.searchsorted(model.features, found)])
    return np.where(np.isneginf(totals), 0.0, 1 / (1 + np.exp(-np.clip(totals, -700, 700))))


def score_toxicity(docs: DataFrame, model: SparseWeights) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``."""

    def score(batches):
        for batch in batches:
            scores = [score_block(block, model) for block in W.blocks(batch.column(1))]
            if scores:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))],
                                                 names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
