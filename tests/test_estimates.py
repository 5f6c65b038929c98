"""Near-duplicate titles and corpus estimates against exhaustive computations."""

import os

import pytest
from pyspark.sql import functions as F

from tessera import tables
from tessera.operators import analysis
from tessera.operators.grouping import title_groups
from tessera.plans import search_jobs
from tessera.sources.articles import clean_articles


@pytest.fixture(scope="module")
def folder(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.exists(os.path.join(path, "articles.parquet")):
        pytest.skip("odd tables missing")
    return path


def test_title_groups_of_made_up_headlines(spark):
    titles = ["Gold price rises"] * 500 + ["the GOLD  price, rises!", "Rises gold price", "", "the", None, "the"]
    docs = spark.createDataFrame([(f"d{k:04}", t) for k, t in enumerate(titles)], "doc_id string, title string")
    got = {r.doc_id: (r.group_id, r.group_size) for r in title_groups(docs, search_jobs.text.default_stopwords()).collect()}
    assert len(got) == len(titles) - 1
    assert all(got[f"d{k:04}"] == ("d0000", 501) for k in range(501))
    assert all(got[f"d{k:04}"] == (f"d{k:04}", 1) for k in (501, 502, 503, 505))


def test_vocabulary_size_estimate_is_within_five_percent(spark, folder):
    got = {r.scope: r.n_terms for r in search_jobs.vocabulary_size_estimate(spark, folder).collect()}
    docs, _ = clean_articles(tables.load(spark, folder, "articles"))
    tokens = analysis.remove_stopwords(analysis.tokenize_corpus(docs), search_jobs.text.default_stopwords())
    stemmed = analysis.stem_corpus(tokens)
    exact = {"all": stemmed.select("term").distinct().count()}
    for scope in ("title", "body"):
        exact[scope] = stemmed.where(F.col("field") == scope).select("term").distinct().count()
    for scope, n in exact.items():
        assert abs(got[scope] - n) <= 0.05 * n, scope


def test_vocabulary_size_estimate_has_a_small_plan(spark, folder):
    plan = search_jobs.vocabulary_size_estimate(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "approx_count_distinct" not in plan and len(plan) < 20_000


def test_vocabulary_size_estimate_of_no_articles(spark, folder, monkeypatch):
    records = tables.load(spark, folder, "articles").limit(0)
    monkeypatch.setattr(search_jobs, "_records", lambda *_: records)
    assert [(r.scope, r.n_terms) for r in search_jobs.vocabulary_size_estimate(spark, folder).collect()] == [("all", 0)]


def test_frequent_terms_are_the_top_collection_frequencies(spark, folder):
    got = search_jobs.frequent_terms_estimate(spark, folder, k=20).collect()
    postings = search_jobs.term_frequencies(spark, folder)
    exact = {r.term: r.cf for r in postings.groupBy("term").agg(F.sum("tf").alias("cf")).collect()}
    kth = sorted(exact.values(), reverse=True)[19]
    assert len(got) == 20
    assert all(exact[r.term] == r.est_cf for r in got)
    assert {t for t, c in exact.items() if c > kth} <= {r.term for r in got}
