"""Document and query analysis: tokens, stopwords, stems, lengths.

Documents come from ``tessera.sources.articles.clean_articles`` (doc_id, title,
body). Tokenising and stopword removal happen inside each document row, so lengths
need no shuffle; only stemming goes through a dictionary of distinct tokens.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.session import spread

FIELDS = ("title", "body")


def field_tokens(documents: DataFrame, stopwords: Iterable[str] | None,
                 keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns plus one array of non-stopword tokens per field
    (``title_tokens``, ``body_tokens``; empty for a null title). Every count and
    posting of a document can be derived from these two arrays."""
    cols = [F.col(c) for c in keep]
    for field in FIELDS:
        toks = text.tokens(F.col(field))
        if stopwords is not None:
            toks = text.without_stopwords(toks, stopwords)
        cols.append(toks.alias(f"{field}_tokens"))
    return documents.select(*cols)


def lengths_from_tokens(analysed: DataFrame) -> DataFrame:
    """(doc_id, title, title_terms, body_terms, doc_length) from ``field_tokens``."""
    return analysed.select(
        "doc_id", "title", F.size("title_tokens").alias("title_terms"),
        F.size("body_tokens").alias("body_terms"),
        (F.size("title_tokens") + F.size("body_tokens")).cast("long").alias("doc_length"))


def all_tokens(analysed: DataFrame) -> DataFrame:
    """(token) from ``field_tokens``: one row per occurrence."""
    return analysed.select(F.explode(F.concat("title_tokens", "body_tokens")).alias("token"))


def counts_from_tokens(analysed: DataFrame) -> DataFrame:
    """(doc_id, token, n) from ``field_tokens``: title and body weighted equally. Whole
    documents are dealt out, so that tokens and stems are counted where they are."""
    occurrences = spread(analysed, "doc_id").select(
        "doc_id", F.explode(F.concat("title_tokens", "body_tokens")).alias("token"))
    return occurrences.groupBy("doc_id", "token").agg(F.count(F.lit(1)).alias("n"))


def postings_from_counts(counts: DataFrame, dictionary: DataFrame,
                         broadcast_limit: int | None = None) -> DataFrame:
    """(doc_id, term, tf): token counts stemmed through the dictionary; counts of
    tokens sharing a stem are summed."""
    stemmed = join_dictionary(counts, dictionary, broadcast_limit)
    return stemmed.groupBy("doc_id", "term").agg(F.sum("n").alias("tf"))


def tokenize_corpus(documents: DataFrame) -> DataFrame:
    """(doc_id, field, pos, token): every kept token in text order; pos counts kept
    tokens from 0 within the field. Null titles give no rows."""
    per_field = documents.select("doc_id", F.explode(F.array(
        *[F.struct(F.lit(f).alias("field"), text.tokens(F.col(f)).alias("toks")) for f in FIELDS]
    )).alias("f"))
    return per_field.select("doc_id", F.col("f.field").alias("field"),
                            F.posexplode("f.toks").alias("pos", "token"))


def remove_stopwords(tokens: DataFrame, stopwords: Iterable[str]) -> DataFrame:
    """Token rows whose token is not a stopword; positions keep their gaps."""
    return tokens.where(~text.is_stopword(F.col("token"), stopwords))


def stem_corpus(tokens: DataFrame, stemming: bool = True,
                broadcast_limit: int | None = None) -> DataFrame:
    """Add ``term``, the Porter stem of each token, by joining a dictionary of the
    distinct tokens (each stemmed once)."""
    dictionary = text.stem_dictionary(tokens, "token", stemming)
    return join_dictionary(tokens, dictionary, broadcast_limit)


def join_dictionary(frame: DataFrame, dictionary: DataFrame,
                    broadcast_limit: int | None = None) -> DataFrame:
    """Equi-join ``frame`` to a (token, term) dictionary on token.

    With ``broadcast_limit`` set, the dictionary is counted first and broadcast only
    when it has at most that many rows; otherwise the join is left to the planner
    (adaptive execution still broadcasts a small shuffled side at run time, and
    splits skewed token partitions when it has to shuffle).
    """
    if broadcast_limit is not None and dictionary.count() <= broadcast_limit:
        dictionary = F.broadcast(dictionary)
    return frame.join(dictionary, "token")


def analyze_documents(documents: DataFrame, stopwords: Iterable[str]) -> DataFrame:
    """(doc_id, title, title_terms, body_terms, doc_length) for every document,
    untitled and empty ones included. Stemming maps each token to exactly one term,
    so counts are taken before it."""
    return lengths_from_tokens(field_tokens(documents, stopwords, ("doc_id", "title")))


def token_counts(documents: DataFrame, stopwords: Iterable[str]) -> DataFrame:
    """(doc_id, token, n): occurrences of each non-stopword token per document,
    title and body together. Documents arrive partitioned by doc_id, so this
    aggregation needs no shuffle of its own."""
    return counts_from_tokens(field_tokens(documents, stopwords))


def term_frequencies(documents: DataFrame, stopwords: Iterable[str], stemming: bool = True,
                     broadcast_limit: int | None = None,
                     dictionary: DataFrame | None = None) -> DataFrame:
    """Postings (doc_id, term, tf): tokens are counted per document first, then
    stemmed through the dictionary, then counts of tokens sharing a stem are summed."""
    counts = token_counts(documents, stopwords)
    if dictionary is None:
        dictionary = text.stem_dictionary(counts, "token", stemming)
    return postings_from_counts(counts, dictionary, broadcast_limit)


def analyze_queries(queries: DataFrame, stopwords: Iterable[str],
                    stemming: bool = True) -> DataFrame:
    """(query, terms, n_terms): each distinct query analysed like document text; terms
    in text order with repeats; [] and 0 for queries without terms."""
    toks = text.without_stopwords(text.tokens(F.col("query")), stopwords)
    terms = text.stem_each(toks) if stemming else toks
    analysed = queries.select("query", terms.alias("terms"))
    return analysed.withColumn("n_terms", F.size("terms"))


def query_vocabulary(analysed_queries: DataFrame) -> DataFrame:
    """(term, n_queries): every term of any query and how many distinct queries use it."""
    return (analysed_queries.select("query", F.explode(F.array_distinct("terms")).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("n_queries")))
