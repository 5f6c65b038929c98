"""Quality rules: a linear-chain conditional random field labels the lines of a text.

Every line with a word gets the label content or boilerplate by Viterbi decoding over
the line sequence. A document stays if the fixed rules pass and content lines hold at
least ``min_content_share`` of its word characters.

The field is fitted here, on a bounded sample of labelled documents. Line labels are
derived from document labels: all lines of a good document are content; a line of a
poor one is boilerplate unless a first model without transitions finds it more likely
to come from a good document.

Odd input: a null or empty text has no words, so it fails the rules and goes. Repeated
rows and ids are judged row by row. Without labelled documents every line counts as
content and the fixed rules decide alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import words as W

CONTENT, BOILERPLATE = 1, 0
FEATURES = 20

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True
_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_LETTER = np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True
_MARK = np.zeros(256, bool)
_MARK[0x21:0x30] = _MARK[0x3A:0x41] = _MARK[0x5B:0x61] = _MARK[0x7B:0x7F] = True
_STOP = np.zeros(256, bool)
_STOP[np.frombuffer(b".!?:;\"')", np.uint8)] = True


@dataclass
class LineModel:
    """Weights of the field: per feature and label, per label change, per first label."""

    emission: np.ndarray
    transition: np.ndarray
    start: np.ndarray

    @classmethod
    def neutral(cls) -> LineModel:
        emission = np.zeros((FEATURES, 2))
        emission[0, CONTENT] = 1.0
        return cls(emission, np.zeros((2, 2)), np.zeros(2))


def line_features(block: W.Block) -> dict[str, np.ndarray]:
    """Rows, word characters, repeat flags and feature bits of all lines with a word."""
    word_start, word_end, _ = block.runs(W.NOT_SPACE)
    starts, ends, rows = block.lines()
    first = np.searchsorted(word_start, starts)
    n_words = np.searchsorted(word_start, ends) - first
    used = n_words > 0
    starts, ends, rows, n_words = starts[used], ends[used], rows[used], n_words[used]

    def count(members: np.ndarray) -> np.ndarray:
        total = block.totals(members[block.data])
        return total[ends] - total[starts]

    chars = count(W.NOT_SPACE & ((np.arange(256) & 0xC0) != 0x80))
    keys = block.hashes(starts, ends)
    order = np.lexsort((starts, keys, rows))
    repeated = np.zeros(len(rows), bool)
    if len(rows):
        r, k = rows[order], keys[order]
        repeated[order[1:]] = (r[1:] == r[:-1]) & (k[1:] == k[:-1])
    symbols = count(_SYMBOLS) / np.maximum(chars, 1)
    marks = count(_MARK) / np.maximum(chars, 1)
    upper = count(_UPPER) / np.maximum(count(_LETTER), 1)
    digits = count(_DIGIT) / np.maximum(chars, 1)
    last = block.data[word_end[np.searchsorted(word_start, ends) - 1] - 1] if len(ends) else np.zeros(0, np.uint8)
    flags = [np.ones(len(rows), bool), n_words == 1, (n_words > 1) & (n_words < 4), (n_words >= 4) & (n_words < 10),
             n_words >= 40, (symbols > 0) & (symbols < 0.03), (symbols >= 0.03) & (symbols < 0.12), symbols >= 0.12,
             (marks >= 0.08) & (marks < 0.2), marks >= 0.2, (upper >= 0.25) & (upper < 0.7), upper >= 0.7,
             (digits > 0.05) & (digits < 0.3), digits >= 0.3, ~_STOP[last], repeated, chars > 12 * n_words,
             chars < 2.5 * n_words]
    bits = np.zeros(len(rows), np.int64)
    for k, flag in enumerate(flags):
        bits |= flag.astype(np.int64) << k
    return {"rows": rows, "chars": chars, "repeated": repeated, "bits": bits}


def _matrix(bits: np.ndarray) -> np.ndarray:
    return ((bits[:, None] >> np.arange(FEATURES)) & 1).astype(float)


def _padded(rows: np.ndarray, values: np.ndarray, fill: float) -> tuple[np.ndarray, np.ndarray]:
    """Line values as one matrix row per sequence, sequences sorted by falling length,
    so that the sequences still running at a step are a leading slice."""
    _, first, length = np.unique(rows, return_index=True, return_counts=True)
    order = np.argsort(-length, kind="stable")
    return first[order], length[order]


def viterbi(model: LineModel, rows: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Most likely label of every line. ``rows`` is sorted; each row is one sequence."""
    labels = np.zeros(len(rows), np.int8)
    if not len(rows):
        return labels
    scores = _matrix(bits) @ model.emission
    first, length = _padded(rows, scores, 0.0)
    best = scores[first] + model.start
    back = np.zeros((len(rows), 2), np.int8)
    for step in range(1, int(length[0])):
        live = int(np.searchsorted(-length, -step, "left"))
        options = best[:live, :, None] + model.transition[None]
        back[first[:live] + step] = options.argmax(1)
        best[:live] = options.max(1) + scores[first[:live] + step]
    state = best.argmax(1).astype(np.int8)
    for step in range(int(length[0]) - 1, -1, -1):
        live = int(np.searchsorted(-length, -step, "left"))
        where = first[:live] + step
        labels[where] = state[:live]
        state[:live] = back[where, state[:live]]
    return labels


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis))


def fit_field(rows: np.ndarray, bits: np.ndarray, labels: np.ndarray, steps: int = 150,
              penalty: float = 1e-3, chained: bool = True) -> LineModel:
    """Maximum conditional likelihood by accelerated gradient steps (Adam)."""
    features = _matrix(bits)
    n = len(rows)
    first, length = _padded(rows, features, 0.0)
    truth = np.eye(2)[labels]
    follows = np.concatenate(([False], rows[1:] == rows[:-1]))
    seen_pairs = truth[:-1][follows[1:]].T @ truth[1:][follows[1:]]
    parts = [np.zeros((FEATURES, 2)), np.zeros((2, 2)), np.zeros(2)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parts]
    for turn in range(1, steps + 1):
        scores = features @ parts[0]
        scores[first] += parts[2]
        forward, backward = scores.copy(), np.zeros_like(scores)
        for step in range(1, int(length[0])):
            live = int(np.searchsorted(-length, -step, "left"))
            at = first[:live] + step
            forward[at] += _log_sum(forward[at - 1][:, :, None] + parts[1][None], 1)
        for step in range(int(length[0]) - 1, 0, -1):
            live = int(np.searchsorted(-length, -step, "left"))
            at = first[:live] + step
            backward[at - 1] = _log_sum(parts[1][None] + (scores[at] + backward[at])[:, None, :], 2)
        marginal = forward + backward
        marginal = np.exp(marginal - _log_sum(marginal, 1)[:, None])
        at = np.flatnonzero(follows)
        joint = forward[at - 1][:, :, None] + parts[1][None] + (scores[at] + backward[at])[:, None, :]
        joint = np.exp(joint - _log_sum(joint.reshape(len(at), 4), 1)[:, None, None]) if len(at) else np.zeros((0, 2, 2))
        slopes = [features.T @ (truth - marginal) / n - penalty * parts[0],
                  (seen_pairs - joint.sum(0)) / n - penalty * parts[1],
                  (truth[first] - marginal[first]).sum(0) / n - penalty * parts[2]]
        for k, slope in enumerate(slopes):
            if k and not chained:
                continue
            mean, square = moments[k]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            parts[k] = parts[k] + 0.1 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.999 ** turn)) + 1e-8)
    return LineModel(*parts)


def train_line_model(docs: DataFrame, labels: DataFrame, max_documents: int = 4000,
                     max_lines_per_document: int = 300) -> LineModel:
    """Fit the field on at most ``max_documents`` documents whose ``quality`` is known,
    those with the smallest hash of their id, and at most ``max_lines_per_document``
    lines of each. Only their feature bits reach the driver."""
    chosen = (labels.where("quality is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.max("quality").alias("__quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = (docs.select("doc_id", "text")
              .join(F.broadcast(chosen), "doc_id").select("doc_id", "__quality", "text"))

    def features(batches):
        for batch in batches:
            ids, quality = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for block in W.blocks(batch.column(2)):
                got = line_features(block)
                limits = np.searchsorted(got["rows"], np.arange(block.rows + 1))
                out = [(ids[block.first + k], quality[block.first + k],
                        got["bits"][limits[k]:min(limits[k + 1], limits[k] + max_lines_per_document)].tolist())
                       for k in range(block.rows)]
                yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], t) for k, t in enumerate(
                    (pa.int64(), pa.int32(), pa.list_(pa.int64())))], names=["doc_id", "quality", "bits"])

    got = sorted((r.doc_id, r.quality, r.bits) for r in sample.mapInArrow(
        features, "doc_id long, quality int, bits array<long>").collect() if r.bits)
    if len({quality for _, quality, _ in got}) < 2:
        return LineModel.neutral()
    rows = np.repeat(np.arange(len(got)), [len(g[2]) for g in got])
    bits = np.concatenate([np.asarray(g[2], np.int64) for g in got])
    good = np.repeat([g[1] > 0 for g in got], [len(g[2]) for g in got])
    plain = fit_field(rows, bits, good.astype(int), chained=False)
    likely = _matrix(bits) @ plain.emission
    return fit_field(rows, bits, (good | (likely[:, CONTENT] > likely[:, BOILERPLATE])).astype(int))


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_content_lines long, content_share double")


def measure_block(block: W.Block, model: LineModel) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for the texts of one block."""
    n = block.rows
    starts, ends, rows = block.runs(W.NOT_SPACE)
    n_words = W.per_row(rows, n)
    lead = block.totals(W.NOT_SPACE[block.data] & ((block.data & 0xC0) != 0x80))
    word_chars = lead[block.bounds[1:]] - lead[block.bounds[:-1]]
    marked = block.totals(_SYMBOLS[block.data])
    n_symbols = marked[block.bounds[1:]] - marked[block.bounds[:-1]]

    runs, first = W.shingles(block.hashes(starts, ends), rows, 5, short=False)
    covered = np.zeros(len(rows) + 1, np.int64)
    if len(runs):
        order = np.lexsort((runs, rows[first]))
        r, h = rows[first][order], runs[order]
        same = (r[1:] == r[:-1]) & (h[1:] == h[:-1])
        repeated = first[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]]
        np.add.at(covered, repeated, 1)
        np.add.at(covered, repeated + 5, -1)
    n_repeat = W.per_row(rows[np.cumsum(covered)[:-1] > 0], n)

    lines = line_features(block)
    content = viterbi(model, lines["rows"], lines["bits"]) == CONTENT
    chars = np.bincount(lines["rows"], lines["chars"], n)
    share = np.bincount(lines["rows"], lines["chars"] * content, n) / np.maximum(chars, 1)
    return [n_words, word_chars, n_symbols, W.per_row(lines["rows"][lines["repeated"]], n), n_repeat,
            W.per_row(lines["rows"], n), W.per_row(lines["rows"][content], n), share]


def judge_quality(docs: DataFrame, model: LineModel, min_content_share: float = 0.5) -> DataFrame:
    """All columns of ``docs`` with the measures above, ``base_failed`` and ``kept``.

    Columns of ``docs`` named like a result column are replaced."""
    made = [part.split()[0] for part in MEASURES.split(", ")] + ["base_failed", "kept"]
    docs = docs.drop(*made)
    names = docs.columns
    at = names.index("text")

    def measure(batches):
        for batch in batches:
            columns = [measure_block(block, model) for block in W.blocks(batch.column(at))]
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *(pa.array(np.concatenate(c)) for c in zip(*columns, strict=True))],
                    names=names + made[:-2])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (docs.mapInArrow(measure, f"{schema}, {MEASURES}")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= min_content_share)))
