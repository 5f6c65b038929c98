"""Physical-plan properties of the search: no pair explosion, pruned scans, and
Python only in the stem dictionary."""

import os

import pytest

from tessera import tables
from tessera.plans.search import SearchSettings, search


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def searched(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    records = tables.load(spark, folder, "articles")
    lines = tables.load(spark, folder, "query_lines")
    return search(spark, records, lines, SearchSettings(materialize=False))


def test_no_cartesian_or_nested_loop_join(searched):
    corpus, result = searched
    for df in (corpus.postings, result.candidates, result.hits, result.term_scores):
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_python_runs_only_for_stems(searched):
    corpus, result = searched
    plan = _plan(result.candidates)
    udfs = [line for line in plan.splitlines() if "ArrowEvalPython" in line or "BatchEvalPython" in line]
    assert udfs and all("_stem" in line for line in udfs)


def test_run_filter_reaches_the_logit_scan(spark, data_dir):
    from tessera.operators import masks

    folder = os.path.join(data_dir, "sf0.001")
    reg = masks.logit_slabs(tables.load(spark, folder, "logit_slabs"), "reg")
    plan = _plan(reg)
    assert "PushedFilters" in plan and "StringStartsWith(run_id,reg-)" in plan
