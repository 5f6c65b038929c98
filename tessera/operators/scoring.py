"""DPH weights of postings and their combination into query-document scores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dph import dph
from tessera.operators.ranking import order_key
from tessera.session import spread


def corpus_scalars(corpus: DataFrame) -> tuple[int, float | None]:
    """(n_docs, avg_length) of a one-row corpus statistics frame, read on the driver:
    two numbers, whatever the corpus size."""
    row = corpus.select("n_docs", "avg_length").first()
    return (0, None) if row is None else (int(row["n_docs"]), row["avg_length"])


def dph_term_scores(postings: DataFrame, lengths: DataFrame, term_stats: DataFrame,
                    n_docs: int, avg_length: float | None,
                    arithmetic: str = "truncated") -> DataFrame:
    """(term, doc_id, score) for every posting given.

    ``lengths`` is (doc_id, doc_length); ``term_stats`` (term, cf); ``n_docs`` and
    ``avg_length`` come from the corpus statistics of the same arithmetic.
    """
    joined = (postings.join(lengths.select("doc_id", "doc_length"), "doc_id")
              .join(term_stats.select("term", "cf"), "term"))
    avg = F.lit(avg_length).cast("double")
    score = dph(F.col("tf"), F.col("doc_length"), F.col("cf"), avg, F.lit(n_docs), arithmetic)
    return joined.select("term", "doc_id", score.alias("score"))


def query_terms(analysed_queries: DataFrame) -> DataFrame:
    """(query, n_terms, term): the distinct terms of every query beside its term count
    with repeats."""
    return analysed_queries.where(F.col("n_terms") > 0).select(
        "query", "n_terms", F.explode(F.array_distinct("terms")).alias("term"))


def by_document(term_scores: DataFrame) -> DataFrame:
    """(doc_id, scores): one row per document with all its term scores."""
    return term_scores.groupBy("doc_id").agg(F.collect_list(F.struct("term", "score")).alias("scores"))


def scores_in_place(documents: DataFrame) -> DataFrame:
    """(doc_id, term, score) of ``by_document`` rows, with all those of a document in one
    partition. Query terms that are broadcast meet them there, so candidates are summed
    without a shuffle: there are many more of them than of term scores and query terms
    together. A written copy loses its partitioning, so the packed rows are dealt out here."""
    return spread(documents, "doc_id").select("doc_id", F.inline("scores"))


def query_scores(terms: DataFrame, term_scores: DataFrame) -> DataFrame:
    """(query, doc_id, score): sum of the scores of the query's distinct terms (see
    ``query_terms``) found in the document, over the query's term count with repeats.
    Documents matching no term are absent; -Infinity propagates."""
    return (term_scores.join(terms, "term")
            .groupBy("query", "doc_id")
            .agg((F.sum("score") / F.max("n_terms")).alias("score")))


# Room for rounding when sums of term scores are compared with a bound.
BOUND_SLACK = 1e-6


def best_scores(terms: DataFrame, term_scores: DataFrame, depth: int,
                materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
                small: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """The rows of ``query_scores`` for each query's ``depth`` best candidates and the next."""
    return best_of_documents(terms, materialize(by_document(term_scores)), depth, materialize, small)


def best_of_documents(terms: DataFrame, documents: DataFrame, depth: int,
                      materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
                      small: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """``best_scores`` from the rows of ``by_document``.

    The best documents of each single term are scored in full for the queries that use it.
    The last of a query's ``depth`` best among them is a floor: no document ranked below it
    is needed. A document's score is at most its score for one term plus the largest scores
    of the query's other terms, so most candidates are left out before they are summed, and
    the rest as soon as they are. A query with fewer such documents has no other candidates,
    and no floor. ``small`` marks frames with a few rows per query for broadcasting."""
    depth = depth + 1  # one to spare, as sums may differ in their last digits
    first = Window.partitionBy("term").orderBy(F.desc("score"), "doc_id")
    leaders = materialize(documents.select("doc_id", F.inline("scores"))
                          .withColumn("place", F.row_number().over(first)).where(F.col("place") <= depth))
    most = leaders.groupBy("term").agg(F.greatest(F.max("score"), F.lit(0.0)).alias("most"))
    seeds = small(terms).join(leaders, "term").select("query", "doc_id").distinct()
    asked = terms.groupBy("query").agg(F.max("n_terms").alias("n_terms"), F.collect_list("term").alias("terms"))
    own = F.filter("scores", lambda s: F.array_contains("terms", s["term"]))
    total = F.aggregate(own, F.lit(0.0), lambda so_far, s: so_far + s["score"])
    sums = (seeds.join(documents, "doc_id").join(small(asked), "query")
            .select("query", "doc_id", (total / F.col("n_terms")).alias("score")))
    in_order = Window.partitionBy("query").orderBy(F.desc("key"), "doc_id")
    floors = (sums.select("query", "doc_id", order_key(F.col("score")).alias("key"))
              .withColumn("place", F.row_number().over(in_order)).where(F.col("place") == depth)
              .select("query", F.col("key").alias("floor"), F.col("doc_id").alias("floor_doc")))
    bounded = terms.join(most, "term")
    reach = materialize(
        bounded.join(bounded.groupBy("query").agg(F.sum("most").alias("total")), "query").join(floors, "query", "left")
        .select("query", "term", "n_terms", "floor", "floor_doc",
                (F.col("floor") * F.col("n_terms") - (F.col("total") - F.col("most")) - BOUND_SLACK).alias("least")))
    promising = scores_in_place(documents).join(small(reach.select("query", "term", "n_terms", "least")), "term").where(
        F.col("least").isNull() | (F.greatest("score", F.lit(0.0)) >= F.col("least")))
    summed = promising.groupBy("query", "doc_id").agg((F.sum("score") / F.max("n_terms")).alias("score"))
    key, floor = F.col("key"), F.col("floor")
    return (summed.withColumn("key", order_key(F.col("score")))
            .join(small(reach.select("query", "floor", "floor_doc").distinct()), "query")
            .where(floor.isNull() | (key > floor) | ((key == floor) & (F.col("doc_id") <= F.col("floor_doc"))))
            .withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= depth)
            .select("query", "doc_id", "score"))
