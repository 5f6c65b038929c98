"""Snippets and query corrections against plain Python."""

import os
import re

import pytest
from brute_search import clean, levenshtein, tokens

from tessera.functions.porter import porter_stem
from tessera.functions.text import default_stopwords
from tessera.operators.corrections import query_corrections as correct_queries
from tessera.tables import load


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    records = [r.asDict(recursive=True) for r in load(spark, folder, "articles").collect()]
    return folder, clean(records), set(default_stopwords(spark))


def best_passage(body, wanted, length=30):
    spans = [m for m in re.finditer("[A-Za-z0-9]+", body) if tokens(m[0])]
    if not spans:
        return "", 0
    terms = [porter_stem(m[0].lower()) for m in spans]
    scored = []
    for start in range(max(1, len(spans) - length + 1)):
        found = [t for t in terms[start:start + length] if t in wanted]
        scored.append((-len(set(found)), -len(found), start))
    start = min(scored)[2]
    return body[spans[start].start():spans[start:start + length][-1].end()], -min(scored)[0]


def expected_correction(token, n_docs):
    options = []
    for word, n in n_docs.items():
        if abs(len(word) - len(token)) <= 2 and (cost := levenshtein(token, word)) <= 2 and 2 * cost < len(token):
            options.append((cost, -n, word))
    for at in range(1, len(token)):
        pair = token[:at], token[at:]
        if len(token) > 2 and all(p in n_docs for p in pair):
            options.append((1, -min(n_docs[p] for p in pair), " ".join(pair)))
    return min(options)[2] if options else None


def expected_rows(queries, n_docs, stop):
    known, rows = {porter_stem(t) for t in n_docs}, set()
    for query in set(queries):
        words = tokens(query)
        unknown = [t for t in words if t not in stop and porter_stem(t) not in known]
        found = {t: expected_correction(t, n_docs) for t in set(unknown)}
        replaced = sum(found[t] is not None for t in unknown)
        if unknown:
            text = " ".join(found.get(t) or t for t in words)
            rows.add((query, text if replaced else None, len(unknown), replaced))
    return rows


def test_corrections_of_chosen_words(spark):
    """Words and queries are made up for the test."""
    n_docs = {"market": 3, "markets": 5, "stock": 2, "bond": 4, "band": 4, "ab": 1, "cat": 1}
    queries = ["The  MARKKET", "stockmarket news", "bnd bnd", "xy", "caat abcat", "market", "", "mrkt zzzzzzzz"]
    got = correct_queries(spark.createDataFrame([(q,) for q in queries], "query string"),
                          spark.createDataFrame(list(n_docs.items()), "token string, n_docs long"), ["the"])
    rows = {tuple(r) for r in got.collect()}
    assert rows == expected_rows(queries, n_docs, {"the"})
    assert ("bnd bnd", "band band", 2, 2) in rows and ("The  MARKKET", "the market", 1, 1) in rows
