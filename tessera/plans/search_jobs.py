"""Search jobs over a folder of input tables (``articles``, ``query_lines``).

Each function takes a session and the folder holding the tables, runs one job and
returns its result rows. Jobs that must leave tables behind write them to a new run
folder under the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import tables
from tessera.functions import text
from tessera.operators import analysis, grouping, index, ranking, reports, scoring
from tessera.plans import index_store
from tessera.plans.search import (SearchSettings, analyse_corpus, run_search, score_queries, search_opened,
                                  search, stage_counts)
from tessera.session import checkpointed, run_folder
from tessera.sources import articles as article_source
from tessera.sources import queries as query_source


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "articles")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "query_lines")


def _settings(**params) -> SearchSettings:
    return SearchSettings(**params)


def read_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw queries with first line id, line count and first submission time."""
    return query_source.read_queries(_lines(spark, folder))


def read_articles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean documents, one per id; writes documents and quarantine tables."""
    out = out or run_folder(spark, "read_articles")
    documents, quarantine = article_source.clean_articles(_records(spark, folder))
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    documents.select("doc_id", "title", "published_date", "n_blocks", "n_versions") \
        .write.mode("errorifexists").parquet(f"{out}/documents")
    return spark.read.parquet(f"{out}/documents")


def lead_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's body from its first five paragraph blocks."""
    return article_source.lead_paragraphs(_records(spark, folder))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    documents, _ = article_source.clean_articles(_records(spark, folder))
    return documents


def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered tokens of every title and body."""
    return analysis.tokenize_corpus(_documents(spark, folder))


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens without stopwords, positions unchanged."""
    tokens = analysis.tokenize_corpus(_documents(spark, folder))
    return analysis.remove_stopwords(tokens, text.default_stopwords(spark))


def stem_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Non-stopword tokens with their Porter stems."""
    tokens = analysis.remove_stopwords(analysis.tokenize_corpus(_documents(spark, folder)),
                                       text.default_stopwords(spark))
    return analysis.stem_corpus(tokens).select("doc_id", "field", "pos", "token", "term")


def analyze_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Title, body and total analysed-term counts of every document."""
    return analysis.analyze_documents(_documents(spark, folder), text.default_stopwords(spark))


def analyze_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered analysed terms of every distinct query."""
    queries = query_source.read_queries(_lines(spark, folder))
    return analysis.analyze_queries(queries, text.default_stopwords(spark))


def query_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Every query term and the number of distinct queries using it."""
    return analysis.query_vocabulary(analyze_queries(spark, folder))


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Postings: occurrences of each term in each document."""
    return analyse_corpus(spark, _records(spark, folder), SearchSettings()).postings


def corpus_statistics(spark: SparkSession, folder: str, arithmetic: str = "truncated") -> DataFrame:
    """Document count, total length and mean length over all documents."""
    return index.corpus_statistics(analyze_documents(spark, folder), arithmetic)


def matching_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings of query-vocabulary terms only."""
    _, result = search(spark, _records(spark, folder), _lines(spark, folder), SearchSettings())
    return result.matching


def collection_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences and document frequency of each query term found in the corpus."""
    _, result = search(spark, _records(spark, folder), _lines(spark, folder), SearchSettings())
    return result.term_stats.select("term", "cf", "df")


def dph_term_scores(spark: SparkSession, folder: str, arithmetic: str = "truncated") -> DataFrame:
    """DPH weight of every posting of a query term."""
    _, result = search(spark, _records(spark, folder), _lines(spark, folder),
                       SearchSettings(arithmetic=arithmetic))
    return result.term_scores


def query_scores(spark: SparkSession, folder: str, arithmetic: str = "truncated") -> DataFrame:
    """Score of every document matching at least one term of a query."""
    _, result = search(spark, _records(spark, folder), _lines(spark, folder),
                       SearchSettings(arithmetic=arithmetic))
    return result.candidates


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All candidates of each query in rank order, with raw titles."""
    corpus, result = search(spark, _records(spark, folder), _lines(spark, folder), SearchSettings())
    return ranking.rank_documents(result.candidates, corpus.lengths)


def title_distances(spark: SparkSession, folder: str, depth: int = 100) -> DataFrame:
    """Normalised title edit distances among each query's top ``depth`` hits."""
    corpus, result = search(spark, _records(spark, folder), _lines(spark, folder), SearchSettings())
    top = ranking.top_ranked(result.best_candidates(depth), corpus.lengths, depth)
    return ranking.title_distances(top, depth)


def diversified_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best hits of each query without near-duplicate titles."""
    _, result = search(spark, _records(spark, folder), _lines(spark, folder), SearchSettings())
    return result.hits


def ranking_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One text report per distinct query; the reports are written as files."""
    out = out or run_folder(spark, "ranking_report")
    _, result = search(spark, _records(spark, folder), _lines(spark, folder), SearchSettings())
    rendered = checkpointed(reports.ranking_report(result.queries, result.hits))
    reports.write_reports(rendered, f"{out}/reports")
    return rendered


def search_articles(spark: SparkSession, folder: str, out: str | None = None,
                    **params) -> DataFrame:
    """The flagship: top-k diversified DPH hits for every distinct logged query, with
    documents, quarantine, report files and stage counts written beside them."""
    out = out or run_folder(spark, "search_articles")
    return run_search(spark, _records(spark, folder), _lines(spark, folder), out,
                      _settings(**params))


def search_stage_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Row counts of each stage of the flagship search."""
    out = out or run_folder(spark, "search_articles")
    run_search(spark, _records(spark, folder), _lines(spark, folder), out, SearchSettings())
    return spark.read.parquet(f"{out}/stage_counts")


def unanswered_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Queries without hits and why: no terms, no match, or only untitled matches."""
    corpus, result = search(spark, _records(spark, folder), _lines(spark, folder), SearchSettings())
    answered = result.hits.select("query").distinct()
    matched = result.matched_queries.withColumn("matched", F.lit(True))
    missing = (result.queries.join(answered, "query", "left_anti")
               .join(result.analysed.select("query", "n_terms"), "query")
               .join(matched, "query", "left"))
    reason = (F.when(F.col("n_terms") == 0, "no terms")
              .when(F.col("matched").isNull(), "no match").otherwise("untitled only"))
    return missing.select("query", reason.alias("reason"), "n_lines")


def arithmetic_mode_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Final hits under truncated and exact arithmetic side by side."""
    records, lines = _records(spark, folder), _lines(spark, folder)
    corpus = analyse_corpus(spark, records, SearchSettings())
    runs = {}
    for mode in ("truncated", "exact"):
        result = score_queries(spark, lines, corpus.lengths, corpus.postings,
                               SearchSettings(arithmetic=mode))
        runs[mode] = result.hits.select("query", "doc_id", F.col("rank").alias(f"rank_{mode}"),
                                        F.col("score").alias(f"score_{mode}"))
    return runs["truncated"].join(runs["exact"], ["query", "doc_id"], "full") \
        .select("query", "doc_id", "rank_truncated", "score_truncated", "rank_exact", "score_exact")


def popular_query_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per returned document: distinct queries returning it, their line count, best rank."""
    _, result = search(spark, _records(spark, folder), _lines(spark, folder), SearchSettings())
    weighted = result.hits.join(result.queries.select("query", "n_lines"), "query")
    return weighted.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_queries"), F.sum("n_lines").alias("n_impressions"),
        F.min("rank").alias("best_rank"))


def build_search_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Index the whole feed once; returns postings with df and cf."""
    out = out or run_folder(spark, "search_index")
    return index_store.build(spark, _records(spark, folder), out).postings_with_stats()


def search_with_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the index, then answer all distinct queries reading only the index."""
    out = out or run_folder(spark, "search_index")
    index_store.build(spark, _records(spark, folder), out)
    return search_opened(spark, index_store.open_index(spark, out), _lines(spark, folder), SearchSettings()).hits


# Records published before this instant (epoch ms, 2025-01-01 UTC) form the initial load
# of ``update_search_index``; later and undated records form the merged batch.
UPDATE_CUTOFF_MS = 1735689600000


def update_search_index(spark: SparkSession, folder: str, out: str | None = None,
                        cutoff_ms: int = UPDATE_CUTOFF_MS) -> DataFrame:
    """Index the feed up to ``cutoff_ms``, then merge the rest into it; returns the
    merged postings with df and cf."""
    out = out or run_folder(spark, "search_index_update")
    records = _records(spark, folder)
    early = F.col("published_date") < cutoff_ms
    index_store.build(spark, records.where(early), f"{out}/initial")
    merged = index_store.merge(spark, f"{out}/initial",
                               records.where(~F.coalesce(early, F.lit(False))), f"{out}/merged")
    return merged.postings_with_stats()


def vocabulary_size_estimate(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct analysed terms overall, in titles and in bodies
    (HyperLogLog sketches with relative standard deviation ``rsd``). A sketch is one binary
    value, so the plan stays small; ``approx_count_distinct`` would plan thousands of columns."""
    documents = analysis.field_tokens(_documents(spark, folder), text.default_stopwords(spark))
    tokens = documents.select(F.explode(F.array(
        F.struct(F.lit("title").alias("scope"), F.col("title_tokens").alias("t")),
        F.struct(F.lit("body").alias("scope"), F.col("body_tokens").alias("t")))).alias("f")) \
        .select(F.col("f.scope").alias("scope"), F.explode("f.t").alias("token"))
    dictionary = text.stem_dictionary(tokens, "token")
    terms = analysis.join_dictionary(tokens, dictionary)
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    per_scope = checkpointed(terms.groupBy("scope").agg(F.hll_sketch_agg("term", registers).alias("sketch")))
    overall = per_scope.agg(F.lit("all").alias("scope"), F.hll_union_agg("sketch").alias("sketch"))
    return overall.unionByName(per_scope).select(
        "scope", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("n_terms"))


def frequent_terms_estimate(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` terms with the largest collection frequency (exact counts, which are
    within any tolerance of themselves): a partial-then-final aggregation by term and
    a top-k that keeps k rows per task."""
    postings = analyse_corpus(spark, _records(spark, folder), SearchSettings()).postings
    cf = postings.groupBy("term").agg(F.sum("tf").cast("long").alias("est_cf"))
    return cf.orderBy(F.desc("est_cf"), "term").limit(k)


def title_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that carry the same headline: (doc_id, group_id, group_size)."""
    return grouping.title_groups(_documents(spark, folder), text.default_stopwords(spark))
