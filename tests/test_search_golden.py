import json
import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.dph import dph, mean_length
from tessera.functions.porter import porter_stem
from tessera.operators import ranking
from tessera.plans.search import SearchSettings, search
from tessera.tables import ARTICLE_SCHEMA

# Small worked example: eight articles, some with odd blocks (a null block, an image
# block with an unknown key, a date block whose content is a number).
GOLDEN_ARTICLES = [
    {"id": "a1", "title": "Gold market", "contents": [{"subtype": "paragraph", "content": "gold bank fund"}]},
    {"id": "a2", "title": "Gold markets", "contents": [{"subtype": "paragraph", "content": "The gold bank fund risk"}]},
    {"id": "a3", "title": "Storm alert", "contents": [
        {"subtype": "paragraph", "content": "wind "}, {"subtype": "paragraph", "content": ""},
        {"subtype": "paragraph", "content": "rain "}, {"subtype": "paragraph", "content": "the "},
        {"subtype": "paragraph", "content": "gold."}, {"subtype": "paragraph", "content": "gold gold"}]},
    {"id": "a4", "title": None, "contents": [{"subtype": "paragraph", "content": "gold bank"}]},
    {"id": "a5", "title": "Bank report", "contents": [
        {"subtype": "paragraph", "content": "red"}, {"subtype": "paragraph", "content": "fox cat dogs"}]},
    {"id": "a6", "title": "Film award", "contents": [None, {"type": "image", "content": "gold", "extra": 1},
                                                     {"type": "date", "content": 1325376562000}]},
    {"id": "a7", "title": "Sport club", "contents": [{"subtype": "paragraph", "content": "team wins"}]},
    {"id": "a8", "title": "Oil port", "contents": [{"subtype": "paragraph", "content": "ship dock"}]},
]
GOLDEN_QUERIES = ["gold", "gold bank", "gold gold", "redfox", "fox", "the"]
EXPECTED = {
    "truncated": {"gold": [("a2", 0.350125), ("a3", 0.269714)],
                  "gold bank": [("a1", 0.463661), ("a5", 0.294857), ("a3", 0.134857)],
                  "gold gold": [("a2", 0.175062), ("a3", 0.134857)],
                  "redfox": [("a5", 1.229714)]},
    "exact": {"gold": [("a2", 0.486253), ("a3", 0.416732)],
              "gold bank": [("a2", 0.530220), ("a5", 0.301960), ("a3", 0.208366)],
              "gold gold": [("a2", 0.243126), ("a3", 0.208366)],
              "redfox": [("a5", 1.243920)]},
}


@pytest.fixture(scope="module")
def golden_inputs(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    path = folder / "articles.json"
    path.write_text("\n".join(json.dumps(a) for a in GOLDEN_ARTICLES) + "\n")
    records = spark.read.schema(ARTICLE_SCHEMA).option("mode", "FAILFAST").json(str(path))
    lines = spark.createDataFrame([(i, q) for i, q in enumerate(GOLDEN_QUERIES)],
                                  "line_id long, query string").withColumn(
        "submitted_at", F.lit(None).cast("timestamp"))
    return records, lines


@pytest.mark.parametrize("arithmetic", ["truncated", "exact"])
def test_golden_hits(spark, golden_inputs, arithmetic):
    records, lines = golden_inputs
    corpus, result = search(spark, records, lines, SearchSettings(arithmetic=arithmetic))
    lengths = {r.doc_id: r.doc_length for r in corpus.lengths.collect()}
    assert lengths == {"a1": 5, "a2": 6, "a3": 5, "a4": 2, "a5": 5, "a6": 2, "a7": 4, "a8": 4}
    got = {}
    for r in result.hits.orderBy("query", "rank").collect():
        got.setdefault(r.query, []).append((r.doc_id, round(r.score, 6)))
    assert got == EXPECTED[arithmetic]
    cf = {r.term: r.cf for r in result.term_stats.collect()}
    assert cf["gold"] == 6 and cf["bank"] == 4


DPH_CASES = [  # tf, cf, dl, mean length, N, truncated, exact
    (1, 10, 100, 100, 1000, 3.90195181, 3.90195181),
    (3, 70, 120, 150.6, 5000, 6.24320106, 6.25349740),
    (2, 1500, 50, 80, 1000, -math.inf, 1.22343015),
    (1, 900, 400, 100, 1000, -0.33634075, -0.26071874),
    (1, 1, 1, 4, 8, -9.89536e-11, -9.89536e-11),
]


@pytest.mark.parametrize("mode", ["truncated", "exact"])
def test_dph_weights(spark, mode):
    rows = spark.createDataFrame([(c[0], c[1], c[2], float(c[3]), c[4]) for c in DPH_CASES],
                                 "tf long, cf long, dl long, avg double, n long")
    avg = F.floor("avg").cast("double") if mode == "truncated" else F.col("avg")
    got = [r.s for r in rows.select(dph(F.col("tf"), F.col("dl"), F.col("cf"), avg, F.col("n"), mode)
                                    .alias("s")).collect()]
    for value, case in zip(got, DPH_CASES):
        want = case[5] if mode == "truncated" else case[6]
        if math.isinf(want):
            assert value == want
        else:
            assert value == pytest.approx(want, rel=1e-6, abs=1e-15)


def test_mean_length_of_empty_corpus_is_null(spark):
    row = spark.range(1).select(mean_length(F.lit(0), F.lit(0), "truncated").alias("m")).first()
    assert row.m is None


@pytest.mark.parametrize("titles,kept", [
    (["aaaaa", "aaabb", "abbbb"], ["aaaaa", "abbbb"]),
    (["abcd", "abxy"], ["abcd", "abxy"]),
    (["", ""], ["", ""]),
    ([None, "abcd"], ["abcd"]),
    (["aaaaa"] * 250 + ["zzzzz"], ["aaaaa", "zzzzz"]),
])
def test_greedy_redundancy(spark, titles, kept):
    docs = spark.createDataFrame([(f"d{i:04d}", t) for i, t in enumerate(titles)],
                                 "doc_id string, title string")
    scores = spark.createDataFrame([("q", f"d{i:04d}", float(len(titles) - i)) for i in range(len(titles))],
                                   "query string, doc_id string, score double")
    hits = ranking.diversified_top_k(scores, docs, k=10, threshold=0.5, batch=100)
    assert [r.title for r in hits.orderBy("rank").collect()] == kept


def test_diversified_result_ignores_batch_size(spark):
    titles = ["aaaaa", "aaaab", "bbbbb", "bbbba", "ccccc", "aaaaa", "ddddd", "ccccd"] * 5
    docs = spark.createDataFrame([(f"d{i:03d}", t) for i, t in enumerate(titles)], "doc_id string, title string")
    scores = spark.createDataFrame([("q", f"d{i:03d}", 1.0) for i in range(len(titles))],
                                   "query string, doc_id string, score double")
    results = {b: [r.doc_id for r in ranking.diversified_top_k(scores, docs, k=10, batch=b)
                   .orderBy("rank").collect()] for b in (1, 3, 100)}
    assert results[1] == results[3] == results[100] == ["d000", "d002", "d004", "d006"]


def test_title_distances_edges(spark):
    ranked = spark.createDataFrame(
        [("q", 1, "a", 1.0, "abcd"), ("q", 2, "b", 0.9, "abxy"), ("q", 3, "c", 0.8, ""),
         ("q", 4, "d", 0.7, ""), ("q", 5, "e", 0.6, None)],
        "query string, rank int, doc_id string, score double, title string")
    rows = {(r.rank_a, r.rank_b): (r.distance, r.redundant)
            for r in ranking.title_distances(ranked, depth=100).collect()}
    assert rows[(1, 2)] == (0.5, False)
    assert rows[(3, 4)] == (None, False)
    assert (1, 5) not in rows and len(rows) == 6


def test_porter_examples():
    sentence = "The quick brown fox jumps over the lazy dog"
    words = [w for w in sentence.lower().split() if w not in ("the", "over")]
    assert [porter_stem(w) for w in words] == ["quick", "brown", "fox", "jump", "lazi", "dog"]
    assert porter_stem("jumping") == "jump"
    assert porter_stem("generalizations") == "gener"


def test_stopword_constant_is_sparks_list(spark):
    from pyspark.ml.feature import StopWordsRemover

    from tessera.functions.stopwords import ENGLISH_STOPWORDS

    assert list(ENGLISH_STOPWORDS) == list(StopWordsRemover.loadDefaultStopWords("english"))


def test_rank_documents_matches_a_window(spark):
    from pyspark.sql import Window

    rows = [(f"q{q}", f"d{d:03d}", float((d * 7 + q) % 5) if d % 9 else float("-inf"))
            for q in range(3) for d in range(40 + 30 * q)]
    scores = spark.createDataFrame(rows, "query string, doc_id string, score double").repartition(5)
    docs = spark.createDataFrame([(f"d{d:03d}", None if d % 4 == 0 else f"t{d}") for d in range(100)],
                                 "doc_id string, title string")
    got = ranking.rank_documents(scores, docs)
    w = Window.partitionBy("query").orderBy(F.desc(F.round("score", 9)), "doc_id")
    want = scores.withColumn("rank", F.row_number().over(w))
    key = lambda df: sorted((r.query, r.rank, r.doc_id) for r in df.collect())
    assert key(got) == key(want)


def test_malformed_json_line_fails_the_read(spark, tmp_path):
    from tessera.sources.articles import read_article_json

    path = tmp_path / "bad.json"
    # a deliberately broken record, made up for the test
    path.write_text('{"id": "x1", "title": "ok"}\n{"id": "x2", "title": \n')
    with pytest.raises(Exception):
        read_article_json(spark, str(path)).collect()
    rows = read_article_json(spark, str(path), mode="DROPMALFORMED").collect()
    assert [r.id for r in rows] == ["x1"]
