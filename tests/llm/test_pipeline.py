"""The corpus pipeline on a small folder of tables; texts and the key in them are made up."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(8)

    def text(seed, n=60):
        own = random.Random(seed)
        return " ".join(f"{own.choice('bdgklm')}{own.choice('aeiou')}{own.randrange(10 ** 5)}" for _ in range(n)) + "."

    passage = text("shared", 55)
    rows = [(k, text(k), "en", f"s{k % 7}") for k in range(60)]
    rows += [(100 + k, text(k), "en", "copy") for k in range(5)]  # exact copies
    rows += [(200 + k, f"{text(200 + k)}\n{passage}\n{text(300 + k)}", "en", f"s{k}") for k in range(7)]
    rows += [(300, text(300) + " password = hunter2hunter2 " + text(301), "en", "s1")]
    rows += [(400 + k, "### ||| $$$ ### |||\n" * 20, "en", "s2") for k in range(20)]  # junk
    draw.shuffle(rows)
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(*r, len(r[1]), "own", 7, "own") for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, kept string, "
                                 "n_words int, content string")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int(r[0] < 400), 0) for r in rows if r[0] % 2 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, {r[0]: r[1] for r in rows}, passage


def test_stages_act_on_what_the_one_before_kept(spark, folder):
    path, texts, passage = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, seen = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path).checkpoint()
        assert docs.columns == columns
        rows = docs.collect()
        assert all((r.kept, r.n_words, r.content, r.n_chars) == ("own", 7, "own", len(r.text)) for r in rows)
        seen.append({r.doc_id: r.text for r in rows})
    good, lines, single, masked = seen
    assert good == {k: t for k, t in texts.items() if k < 400}
    assert sum(passage in t for t in lines.values()) == 1 and lines.keys() == good.keys()
    assert lines.keys() - single.keys() == {100 + k for k in range(5)}
    assert "hunter2" not in masked[300] and {k for k in masked if masked[k] != single[k]} == {300}


def test_all_left_documents_are_packed(spark, folder):
    path, texts, _ = folder
    packed = {r.doc_id for r in corpus_pipeline.run(spark, path).collect()}
    assert packed == {k for k in texts if k < 400 and not 100 <= k < 105}
