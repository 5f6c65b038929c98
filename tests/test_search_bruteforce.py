"""The Spark search against a plain-Python search over whole small tables."""

import os

import pyarrow.parquet as pq
import pytest

from brute_search import search as brute_search
from tessera import tables
from tessera.functions.text import default_stopwords
from tessera.plans.search import SearchSettings, search


def _folders(data_dir):
    return [f for f in (os.path.join(data_dir, "odd"), os.path.join(data_dir, "sf0.01"))
            if os.path.exists(os.path.join(f, "articles.parquet"))]


@pytest.mark.parametrize("which", [0, 1])
@pytest.mark.parametrize("arithmetic", ["truncated", "exact"])
def test_search_matches_brute_force(spark, data_dir, which, arithmetic):
    folders = _folders(data_dir)
    if which >= len(folders):
        pytest.skip("table folder missing")
    folder = folders[which]
    records = pq.read_table(os.path.join(folder, "articles.parquet")).to_pylist()
    lines = pq.read_table(os.path.join(folder, "query_lines.parquet")).to_pylist()
    words = default_stopwords(spark)
    want, docs, lengths = brute_search(records, [l["query"] for l in lines], words,
                                       arithmetic=arithmetic)

    corpus, result = search(spark, tables.load(spark, folder, "articles"),
                            tables.load(spark, folder, "query_lines"),
                            SearchSettings(arithmetic=arithmetic))
    got_lengths = {r.doc_id: r.doc_length for r in corpus.lengths.collect()}
    assert got_lengths == lengths
    got = {}
    for r in result.hits.orderBy("query", "rank").collect():
        got.setdefault(r.query, []).append((r.doc_id, r.title, r.score))
    assert sorted(got) == sorted(want)
    for q, hits in want.items():
        assert [h[0] for h in got[q]] == [h[0] for h in hits], q
        for (_, _, s1), (_, _, s2) in zip(got[q], hits):
            assert s1 == pytest.approx(s2, rel=1e-9, abs=1e-12)
