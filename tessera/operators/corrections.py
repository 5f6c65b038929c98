"""Corrections of query words that no document contains.

Two words within two edits of each other share a word that is left after deleting at
most two characters from each. Words therefore meet in an equi-join on what is left, and
only those pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import text


def _one_less(word: Column) -> Column:
    """All results of deleting one character."""
    return F.transform(F.sequence(F.lit(1), F.length(word)),
                       lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))


def shortened(word: Column) -> Column:
    """The word itself and all results of deleting one or two of its characters."""
    once = _one_less(word)
    return F.array_distinct(F.concat(F.array(word), once, F.flatten(F.transform(once, _one_less))))


def word_corrections(unknown: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(token, correction): the best replacement of each ``unknown`` token by one word of
    the ``vocabulary`` (token, n_docs), at one point per edit, or by two, at one point.

    At most two points, and fewer than half the token's length, are allowed. The lowest
    cost wins, then the most documents, then the alphabetically first text."""
    wrong = unknown.select("token", F.least(F.lit(2), F.ceil(F.length("token") / 2) - 1).cast("int").alias("limit")) \
        .where("limit > 0")
    words = vocabulary.select(F.col("token").alias("text"), "n_docs")
    edited = (wrong.withColumn("left", F.explode(shortened(F.col("token"))))
              .join(words.withColumn("left", F.explode(shortened(F.col("text")))), "left")
              .withColumn("cost", F.levenshtein("token", "text")).where("cost <= limit")
              .select("token", "cost", "n_docs", "text"))
    cuts = wrong.select("token", F.explode(F.sequence(F.lit(1), F.length("token") - 1)).alias("at")).select(
        "token", F.substr("token", F.lit(1), F.col("at")).alias("first"), F.substr("token", F.col("at") + 1).alias("second"))
    cut = (cuts.join(words.select(F.col("text").alias("first"), F.col("n_docs").alias("n_first")), "first")
           .join(words.select(F.col("text").alias("second"), F.col("n_docs").alias("n_second")), "second")
           .select("token", F.lit(1).alias("cost"), F.least("n_first", "n_second").alias("n_docs"),
                   F.concat_ws(" ", "first", "second").alias("text")))
    best = F.min(F.struct("cost", (-F.col("n_docs")).alias("rarity"), "text"))
    return edited.unionByName(cut).groupBy("token").agg(best["text"].alias("correction"))


def query_corrections(queries: DataFrame, vocabulary: DataFrame, stopwords: list[str]) -> DataFrame:
    """(query, correction, n_unknown, n_replaced) of every query with a word whose stem no
    document contains. ``correction`` holds the query's tokens with replacements made; it
    is NULL when there are none."""
    places = queries.select("query", F.posexplode(text.tokens(F.col("query"))).alias("pos", "token"))
    asked = places.where(~text.is_stopword(F.col("token"), stopwords))
    known = text.stem_dictionary(vocabulary).select("term").distinct()
    unknown = text.stem_dictionary(asked).join(known, "term", "left_anti").select("token")
    replaced = unknown.join(word_corrections(unknown, vocabulary), "token", "left").withColumn("unknown", F.lit(True))
    in_order = F.array_sort(F.collect_list(F.struct("pos", F.coalesce("correction", "token").alias("word"))))
    return (places.join(replaced, "token", "left").groupBy("query")
            .agg(F.array_join(in_order["word"], " ").alias("corrected"),
                 F.count("unknown").cast("int").alias("n_unknown"), F.count("correction").cast("int").alias("n_replaced"))
            .where("n_unknown > 0")
            .select("query", F.when(F.col("n_replaced") > 0, F.col("corrected")).alias("correction"),
                    "n_unknown", "n_replaced"))
