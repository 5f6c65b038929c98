"""Groups of documents with the same headline, such as wire copies."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import analysis


def title_groups(documents: DataFrame, stopwords: Iterable[str]) -> DataFrame:
    """(doc_id, group_id, group_size) for every document with a title.

    Titles are equal if their analysed terms are, in order and with repeats. group_id is
    the smallest doc_id of the group. A title without terms is a group of its own. Groups
    are summed up before they are joined back, so a large one never meets in one task."""
    titled = documents.where(F.col("title").isNotNull()).select("doc_id", "title")
    terms = analysis.analyze_queries(titled.select(F.col("title").alias("query")).distinct(), stopwords)
    keyed = (titled.join(terms.select(F.col("query").alias("title"), "terms"), "title")
             .select("doc_id", F.when(F.size("terms") == 0, F.concat(F.lit("id "), "doc_id"))
                     .otherwise(F.concat(F.lit("terms "), F.array_join("terms", " "))).alias("headline")))
    groups = keyed.groupBy("headline").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return keyed.join(groups, "headline").select("doc_id", "group_id", "group_size")
