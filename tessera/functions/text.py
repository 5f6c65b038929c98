"""Text analysis as Column expressions: tokenise, drop stopwords, stem.

Tokenising and stopword removal are built-in array functions, so they run inside the
JVM with no Python. Stemming is the one Python step: ``stem_dictionary`` stems each
*distinct* token once (Arrow batches), and callers equi-join the dictionary back, so
Python cost grows with the vocabulary, not with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.porter import porter_stem
from tessera.functions.stopwords import ENGLISH_STOPWORDS

# Tokens are maximal runs of ASCII letters and digits.
TOKEN_PATTERN = "([A-Za-z0-9]+)"
# A token is dropped when longer than this, ...
MAX_TOKEN_LENGTH = 20
# ... when it has more digits than this, ...
MAX_TOKEN_DIGITS = 4
# ... or when one character repeats more than three times in a row.
REPEAT_PATTERN = r"(.)\1{3}"


def default_stopwords(spark: SparkSession | None = None) -> list[str]:
    """Spark's built-in English stopword list (181 lower-case words)."""
    return list(ENGLISH_STOPWORDS)


def _raw_tokens(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 1), F.lower)


def _is_kept(token: Column) -> Column:
    return ((F.length(token) <= MAX_TOKEN_LENGTH)
            & (F.length(token) - F.length(F.translate(token, "0123456789", "")) <= MAX_TOKEN_DIGITS)
            & ~token.rlike(REPEAT_PATTERN))


def tokens(text: Column) -> Column:
    """Kept lower-case tokens of ``text`` in order, repeats kept; [] for null text."""
    return F.coalesce(F.filter(_raw_tokens(text), _is_kept), F.array().cast("array<string>"))


def tokens_in_place(text: Column) -> Column:
    """Like ``tokens``, but with null in the place of every dropped token, so that elements
    match the text's runs of letters and digits one to one."""
    return F.transform(_raw_tokens(text), lambda t: F.when(_is_kept(t), t))


def without_stopwords(token_array: Column, stopwords: Iterable[str]) -> Column:
    """``token_array`` without the listed words (exact match on lower-case tokens)."""
    words = sorted(set(stopwords))
    if not words:
        return token_array
    return F.filter(token_array, lambda t: ~t.isin(words))


def is_stopword(token: Column, stopwords: Iterable[str]) -> Column:
    words = sorted(set(stopwords))
    return token.isin(words) if words else F.lit(False)


def cached_stemmer():
    """A stemming function that remembers the words it has seen."""
    cache: dict[str, str] = {}

    def stem_word(word):
        if word not in cache:
            cache[word] = porter_stem(word)
        return cache[word]

    return stem_word


@F.pandas_udf(T.StringType())
def _stem_series(words: pd.Series) -> pd.Series:
    return words.map(cached_stemmer())


@F.pandas_udf(T.ArrayType(T.StringType()))
def _stem_arrays(arrays: pd.Series) -> pd.Series:
    stem_word = cached_stemmer()
    return arrays.map(lambda a: None if a is None else [stem_word(w) for w in a])


def stem(token: Column) -> Column:
    """Porter stem of a token column (Arrow-batched Python)."""
    return _stem_series(token)


def stem_each(token_array: Column) -> Column:
    """Porter stems of every element of an array column, order kept.

    Meant for short texts such as queries; corpora use ``stem_dictionary``.
    """
    return _stem_arrays(token_array)


def stem_dictionary(token_frame: DataFrame, column: str = "token",
                    enabled: bool = True) -> DataFrame:
    """(token, term) for every distinct token of ``token_frame``.

    With ``enabled`` false the term is the token itself (analysis without stemming).
    """
    distinct = token_frame.select(column).distinct()
    term = stem(F.col(column)) if enabled else F.col(column)
    return distinct.select(F.col(column).alias("token"), term.alias("term"))


def read_stopwords(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The words of a text file with one word per line, in lower case."""
    lines = spark.read.text(path).select(F.lower(F.trim("value")).alias("word"))
    return tuple(sorted(r.word for r in lines.where("word <> ''").distinct().collect()))
