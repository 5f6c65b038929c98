"""Rows that earlier versions lost without an error; all records are made up."""

import pytest
from pyspark.errors import AnalysisException

from tessera import tables
from tessera.operators import evaluation
from tessera.sources.articles import clean_articles
from tessera.streaming import articles as article_stream


def _record(**fields):
    base = dict.fromkeys(tables.ARTICLE_SCHEMA.names)
    return tuple({**base, "id": "a", "title": "t", "published_date": 1, "contents": [], **fields}.values())


@pytest.mark.parametrize("one, other", [
    ({"type": "z"}, {"source": "z"}), ({"contents": []}, {"contents": [None]})])
def test_records_that_differ_only_in_nulls_are_quarantined(spark, one, other):
    records = spark.createDataFrame([_record(**one), _record(**other)], tables.ARTICLE_SCHEMA)
    documents, quarantine = clean_articles(records)
    assert documents.count() == 0 and quarantine.count() > 0


def test_runs_without_test_cases_are_reported(spark):
    dice = spark.createDataFrame([("r1", "c1", 0, 0.5)], "run_id string, case_id string, channel int, dice double")
    batches = spark.createDataFrame([("r1", "c1", 0)], "run_id string, case_id string, batch int")
    runs = spark.createDataFrame([("r1",), ("r2",)], "run_id string")
    got = {r.run_id: (r.dice, r.n_batches) for r in evaluation.batch_mean_dice(dice, batches, runs).collect()}
    assert got == {"r1": (0.5, 1), "r2": (0.0, 0)}


def test_only_a_missing_log_counts_as_no_index(spark, tmp_path):
    assert article_stream.latest_version(spark, str(tmp_path / "new")) is None
    (tmp_path / "bad" / "log").mkdir(parents=True)
    (tmp_path / "bad" / "log" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception) as error:
        article_stream.latest_version(spark, str(tmp_path / "bad"))
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"
