"""Corpus statistics and postings restricted to the query vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dph import mean_length


def corpus_statistics(analysed_documents: DataFrame, arithmetic: str = "truncated") -> DataFrame:
    """One row (n_docs, total_length, avg_length) over all documents; avg_length is
    floored under truncated arithmetic and NULL for an empty corpus."""
    totals = analysed_documents.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.coalesce(F.sum("doc_length"), F.lit(0)).cast("long").alias("total_length"))
    return totals.withColumn("avg_length",
                             mean_length(F.col("total_length"), F.col("n_docs"), arithmetic))


def matching_postings(postings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(term, doc_id, tf): postings whose term some query uses."""
    return postings.join(vocabulary.select("term"), "term", "left_semi") \
        .select("term", "doc_id", "tf")


def term_statistics(postings: DataFrame) -> DataFrame:
    """(term, cf, df): total occurrences and number of documents per term."""
    return postings.groupBy("term").agg(
        F.sum("tf").cast("long").alias("cf"), F.count(F.lit(1)).alias("df"))


def collection_frequencies(postings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(term, cf, df) for query terms occurring in at least one document."""
    return term_statistics(matching_postings(postings, vocabulary))
