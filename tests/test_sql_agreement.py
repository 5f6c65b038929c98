"""Spark jobs against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tessera.plans import search_jobs, search_sql, volume_jobs, volume_sql

PAIRS = {
    "read_queries": (search_jobs.read_queries, search_sql.DISTINCT_QUERIES),
    "read_articles": (search_jobs.read_articles, search_sql.CLEAN_DOCUMENTS),
    "lead_paragraphs": (search_jobs.lead_paragraphs, search_sql.LEAD_PARAGRAPH_BODIES),
    "tokenize_corpus": (search_jobs.tokenize_corpus, search_sql.CORPUS_TOKENS),
    "remove_stopwords": (search_jobs.remove_stopwords, search_sql.NON_STOPWORD_TOKENS),
    "analyze_documents": (search_jobs.analyze_documents, search_sql.DOCUMENT_LENGTHS),
    "corpus_statistics": (search_jobs.corpus_statistics, search_sql.CORPUS_TOTALS),
    "ingest_volumes": (volume_jobs.ingest_volumes, volume_sql.VALIDATED_VOXELS),
    "volume_profile": (volume_jobs.volume_profile, volume_sql.VOLUME_PROFILES),
    "minmax_scale": (volume_jobs.minmax_scale, volume_sql.MINMAX_SCALED),
    "zscore_nonzero": (volume_jobs.zscore_nonzero, volume_sql.ZSCORED),
    "stack_modalities": (volume_jobs.stack_modalities, volume_sql.STACKED_MODALITIES),
    "label_volume_stats": (volume_jobs.label_volume_stats, volume_sql.LABEL_CODE_COUNTS),
    "remap_labels": (volume_jobs.remap_labels, volume_sql.RECODED_LABELS),
    "isolate_class": (volume_jobs.isolate_class, volume_sql.ISOLATED_CLASS_ONE),
    "one_hot_labels": (volume_jobs.one_hot_labels, volume_sql.ONE_HOT_LABELS),
    "label_regions": (volume_jobs.label_regions, volume_sql.REGION_MASKS),
    "sigmoid_masks": (volume_jobs.sigmoid_masks, volume_sql.SIGMOID_MASKS),
    "softmax_masks": (volume_jobs.softmax_masks, volume_sql.SOFTMAX_MASKS),
    "merge_masks": (volume_jobs.merge_masks, volume_sql.MERGED_LABELS),
    "dice_per_case": (volume_jobs.dice_per_case, volume_sql.DICE_PER_CASE),
    "dice_per_class": (volume_jobs.dice_per_class, volume_sql.DICE_PER_CLASS),
    "dice_overall": (volume_jobs.dice_overall, volume_sql.DICE_OVERALL),
    "epoch_history": (volume_jobs.epoch_history, volume_sql.EPOCH_HISTORY),
    "best_epochs": (volume_jobs.best_epochs, volume_sql.BEST_EPOCHS),
    "case_manifest": (volume_jobs.case_manifest, volume_sql.CASE_MANIFEST),
    "split_summary": (volume_jobs.split_summary, volume_sql.SPLIT_SUMMARY),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)) and type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _folders(data_dir):
    return [os.path.join(data_dir, d) for d in ("sf0.01", "odd")
            if os.path.exists(os.path.join(data_dir, d, "articles.parquet"))]


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_reference_sql(spark, data_dir, name):
    job, sql = PAIRS[name]
    for folder in _folders(data_dir):
        df = job(spark, folder)
        cols = df.columns
        got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
        rel = _duck(folder).sql(sql)
        want_cols = rel.columns
        assert want_cols == cols, (folder, want_cols, cols)
        want = sorted((tuple(_norm(v) for v in row) for row in rel.fetchall()), key=repr)
        assert len(got) == len(want), (folder, len(got), len(want))
        assert got == want, folder
