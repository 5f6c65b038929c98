"""The command line's search commands, and stages that are computed on demand."""

import json

from tessera import cli, tables
from tessera.operators import ranking
from tessera.plans.search import search


def _run(capsys, *arguments):
    assert cli.main([*arguments, "--master", "local[*]"]) == 0
    return json.loads(capsys.readouterr().out.strip().splitlines()[-1])


def test_an_index_gives_the_hits_of_a_direct_search(spark, data_dir, tmp_path, capsys):
    articles, queries = (f"{data_dir}/sf0.001/{name}.parquet" for name in ("articles", "query_lines"))
    words = tmp_path / "words.txt"
    words.write_text("the\nof\n\nand\n")
    own = ["--stopwords", str(words)]
    direct = _run(capsys, "search", "--articles", articles, "--queries", queries, "--out", str(tmp_path / "a"), *own)
    _run(capsys, "build-index", "--articles", articles, "--out", str(tmp_path / "index"), *own)
    found = _run(capsys, "search-index", "--index", str(tmp_path / "index"), "--queries", queries,
                 "--out", str(tmp_path / "b"))
    assert direct["hits"] == found["hits"] > 0
    one, other = (spark.read.parquet(str(tmp_path / run / "hits")).select("query", "rank", "doc_id") for run in "ab")
    assert one.exceptAll(other).isEmpty()


def test_early_stages_do_not_rank(spark, data_dir, monkeypatch):
    def fail(*_, **__):
        raise AssertionError("ranked without being asked")

    monkeypatch.setattr(ranking, "diversified_top_k", fail)
    folder = f"{data_dir}/sf0.001"
    _, result = search(spark, tables.load(spark, folder, "articles"), tables.load(spark, folder, "query_lines"))
    assert result.candidates.count() > 0
