"""Searches look for each query's best documents without writing down every candidate."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.text import stem_dictionary
from tessera.operators import analysis, scoring
from tessera.operators.ranking import order_key
from tessera.plans import search
from tessera.session import checkpointed

N_DOCUMENTS = 600


def _best(scores, depth):
    ranked = scores.withColumn("rank", F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc(order_key(F.col("score"))), "doc_id")))
    return sorted((r["query"], r["rank"], r["doc_id"]) for r in ranked.where(F.col("rank") <= depth).collect())


@pytest.mark.parametrize("depth", [7, 1000])
def test_best_scores_hold_the_best_of_all_candidates(spark, depth):
    # Scores of both signs, ties, and a term that sinks every document it occurs in.
    rows = [(t, f"d{i:03d}", float("-inf") if t == "d" else float((i * m) % 23 - 6))
            for t, m, step in (("a", 7, 1), ("b", 11, 2), ("c", 5, 3), ("d", 1, 4)) for i in range(0, 200, step)]
    scores = spark.createDataFrame(rows, "term string, doc_id string, score double")
    asked = ("a", "b c", "a b c", "a d", "d", "b b a", "c none", "none")
    queries = spark.createDataFrame([(q, q.split(), len(q.split())) for q in asked],
                                    "query string, terms array<string>, n_terms int")
    terms = scoring.query_terms(queries)
    every = scoring.query_scores(terms, scores)
    best = scoring.best_scores(terms, scores, depth)
    assert _best(best, depth) == _best(every, depth)
    assert best.count() <= min(every.count(), len(asked) * (depth + 1))


def test_a_search_keeps_a_bounded_number_of_candidates(spark, monkeypatch):
    kept = []

    def counted(frame, write=search.checkpointed):
        frame = write(frame)
        if {"query", "doc_id"} <= set(frame.columns):
            kept.append(frame.count())
        return frame

    monkeypatch.setattr(search, "checkpointed", counted)
    numbers = spark.range(N_DOCUMENTS)
    lengths = numbers.select(F.format_string("d%04d", "id").alias("doc_id"), F.md5(F.col("id").cast("string")).alias("title"),
                             (F.col("id") % 50 + 10).alias("doc_length"))
    postings = lengths.select("doc_id", F.lit("gold").alias("term"), F.lit(2).cast("long").alias("tf"))
    lines = spark.createDataFrame([(1, "gold", None)], "line_id long, query string, submitted_at timestamp")
    result = search.score_queries(spark, lines, lengths, postings, search.SearchSettings(arithmetic="exact", batch=20))
    assert result.hits.count() == 10
    assert kept and max(kept) <= 21
    assert result.candidates.count() == N_DOCUMENTS


def test_tasks_that_sum_candidates_grow_with_their_number(spark, monkeypatch):
    monkeypatch.setattr(search, "MATCHES_PER_TASK", 40, raising=False)
    lengths = spark.range(N_DOCUMENTS).select(F.format_string("d%04d", "id").alias("doc_id"), F.lit("t").alias("title"),
                                              F.lit(10).alias("doc_length"))
    postings = lengths.select("doc_id", F.lit("gold").alias("term"), F.lit(2).cast("long").alias("tf"))
    lines = spark.createDataFrame([(1, "gold", None), (2, "gold mine", None)], "line_id long, query string, submitted_at timestamp")
    found = search.score_queries(spark, lines, lengths, postings, search.SearchSettings()).candidates
    assert found.rdd.getNumPartitions() == 2 * N_DOCUMENTS // 40
    assert found.count() == 2 * N_DOCUMENTS


def _exchanges(frame):
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_candidates_are_summed_where_their_documents_are(spark):
    scores = spark.createDataFrame([(t, f"d{i}", float(i)) for t in "ab" for i in range(30)],
                                   "term string, doc_id string, score double")
    terms = spark.createDataFrame([("a b", 2, "a"), ("a b", 2, "b")], "query string, n_terms int, term string")
    best = scoring.best_scores(terms, checkpointed(scores), 5, checkpointed, F.broadcast)
    assert not [e for e in _exchanges(best) if "(query#" in e and "doc_id#" in e]
    assert _best(best, 5) == [("a b", rank, f"d{30 - rank}") for rank in range(1, 6)]


def test_tokens_and_stems_are_counted_where_their_documents_are(spark):
    documents = checkpointed(spark.createDataFrame([("d1", "mining gold", "gold mine")], "doc_id string, title string, body string"))
    counts = analysis.counts_from_tokens(checkpointed(analysis.field_tokens(documents, ())))
    postings = analysis.postings_from_counts(counts, checkpointed(stem_dictionary(counts)), 100)
    assert not [e for e in _exchanges(postings) if "token#" in e or "term#" in e]
    assert sorted(map(tuple, postings.collect())) == [("d1", "gold", 2), ("d1", "mine", 2)]
