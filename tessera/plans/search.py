"""The batch search job and the persisted search index.

``search`` runs the whole flow over a feed and a query log:

records -> clean documents (one shuffle by id) -> per-row analysis -> postings
(token counts, stem dictionary, stem counts) -> query terms -> postings of query
terms -> collection frequencies -> DPH weights -> query scores -> diversified top-k.

Statistics (N, total and mean length) come from all documents before any filter.
Shared intermediate results are checkpointed to the cluster's shared folder, so each
is computed once and lost executors cost only the tasks of the current stage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.functions.dph import check_arithmetic
from tessera.operators import analysis, index, ranking, reports, scoring
from tessera.session import checkpointed, spread
from tessera.sources import articles
from tessera.sources.queries import read_queries


@dataclass(frozen=True)
class SearchSettings:
    """Parameters of a search. ``stopwords`` None means Spark's English list."""

    k: int = 10
    threshold: float = 0.5
    arithmetic: str = "truncated"
    stopwords: tuple[str, ...] | None = None
    stemming: bool = True
    n_paragraphs: int = 5
    paragraph_separator: str = ""
    batch: int = 100
    # Stem dictionaries and terms of queries with at most this many rows are broadcast.
    broadcast_limit: int = 2_000_000
    materialize: bool = True
    extra: dict = field(default_factory=dict)

    def with_(self, **changes) -> "SearchSettings":
        return replace(self, **changes)

    def words(self, spark: SparkSession) -> list[str]:
        if self.stopwords is None:
            return text.default_stopwords(spark)
        return list(self.stopwords)


def _keep(settings: SearchSettings):
    return checkpointed if settings.materialize else (lambda df: df)


@dataclass
class Corpus:
    """Analysed corpus: clean documents, their lengths, postings and statistics."""

    documents: DataFrame     # doc_id, title, published_date, n_blocks, n_versions
    quarantine: DataFrame    # record columns + reason
    lengths: DataFrame       # doc_id, title, title_terms, body_terms, doc_length
    postings: DataFrame      # doc_id, term, tf


# Matches of a query's term and a document that one task sums: some 250 MB of memory.
MATCHES_PER_TASK = 500_000

DOCUMENT_COLUMNS = ("doc_id", "title", "published_date", "n_blocks", "n_versions")


def analyse_corpus(spark: SparkSession, records: DataFrame, settings: SearchSettings) -> Corpus:
    """Clean, tokenise and index a feed. Two tables are materialised: the per-id
    resolution (shared by documents and quarantine) and the per-document token
    arrays (shared by lengths, the stem dictionary and postings)."""
    keep = _keep(settings)
    documents, conflicting = articles.resolve_versions(
        articles.project_records(records, settings.n_paragraphs, settings.paragraph_separator), materialize=keep)
    if settings.materialize and conflicting.count() <= settings.broadcast_limit:
        conflicting = F.broadcast(conflicting)  # spares whole records a shuffle
    quarantine = articles.quarantine_records(records, conflicting)
    analysed = keep(analysis.field_tokens(documents, settings.words(spark), DOCUMENT_COLUMNS))
    lengths = analysis.lengths_from_tokens(analysed)
    counts = analysis.counts_from_tokens(analysed)
    dictionary = keep(text.stem_dictionary(analysis.all_tokens(analysed), "token", settings.stemming))
    postings = analysis.postings_from_counts(
        counts, dictionary, settings.broadcast_limit if settings.materialize else None)
    return Corpus(analysed.select(*DOCUMENT_COLUMNS), quarantine, lengths, postings)


class SearchResult:
    """The stages of one search. Each is computed when first asked for, together with
    the stages it needs, so asking for an early stage never ranks anything."""

    def __init__(self, spark: SparkSession, query_lines: DataFrame, lengths: DataFrame,
                 postings: DataFrame | Callable[[DataFrame], DataFrame], settings: SearchSettings,
                 term_stats: DataFrame | None = None):
        check_arithmetic(settings.arithmetic)
        self._spark, self._settings, self._keep = spark, settings, _keep(settings)
        self._lengths, self._postings, self._all_term_stats = lengths, postings, term_stats
        self.queries = read_queries(query_lines)

    @cached_property
    def analysed(self) -> DataFrame:
        """(query, terms, n_terms)"""
        return self._keep(analysis.analyze_queries(
            self.queries.select("query"), self._settings.words(self._spark), self._settings.stemming))

    @cached_property
    def vocabulary(self) -> DataFrame:
        """(term, n_queries)"""
        return analysis.query_vocabulary(self.analysed)

    @cached_property
    def matching(self) -> DataFrame:
        """(term, doc_id, tf)"""
        postings = self._postings(self.vocabulary) if callable(self._postings) else self._postings
        return self._keep(index.matching_postings(postings, self.vocabulary))

    @cached_property
    def term_stats(self) -> DataFrame:
        """(term, cf, df)"""
        if self._all_term_stats is None:
            return index.term_statistics(self.matching)
        return self._all_term_stats.join(self.vocabulary.select("term"), "term", "left_semi")

    @cached_property
    def corpus(self) -> DataFrame:
        """(n_docs, total_length, avg_length)"""
        return index.corpus_statistics(self._lengths, self._settings.arithmetic)

    @cached_property
    def _corpus_scalars(self) -> tuple[int, float | None]:
        return scoring.corpus_scalars(self.corpus)

    @cached_property
    def _query_terms(self) -> DataFrame:
        """(query, n_terms, term)"""
        return self._keep(scoring.query_terms(self.analysed))

    @cached_property
    def _small(self) -> Callable[[DataFrame], DataFrame]:
        """Broadcasts a frame with at most a row per query and term, unless these are many."""
        few = self._query_terms.count() <= self._settings.broadcast_limit
        return F.broadcast if few else (lambda df: df)

    def _scores(self, postings: DataFrame, documents: DataFrame) -> DataFrame:
        return scoring.dph_term_scores(postings, documents, self._small(self.term_stats.select("term", "cf")),
                                       *self._corpus_scalars, self._settings.arithmetic)

    @cached_property
    def term_scores(self) -> DataFrame:
        """(term, doc_id, score)"""
        return self._scores(self.matching, self._lengths)

    @cached_property
    def candidates(self) -> DataFrame:
        """(query, doc_id, score). Their number grows with queries times documents, so they
        are not written down. Each task sums those of its own documents in memory; the more
        there are, the more tasks share them. Postings are dealt out before they are joined
        to their documents: after that join Spark would drop the step and merge small
        partitions, whose few postings make very many candidates."""
        matches = self.term_stats.join(self.vocabulary, "term").agg(F.sum(F.col("df") * F.col("n_queries"))).first()[0]
        dealt = spread(self.matching, "doc_id", least=(matches or 0) // MATCHES_PER_TASK)
        return scoring.query_scores(self._small(self._query_terms), self._scores(dealt, self._lengths))

    @cached_property
    def matched_queries(self) -> DataFrame:
        """(query): those with a candidate."""
        return self._query_terms.join(self.term_stats, "term", "left_semi").select("query").distinct()

    def best_candidates(self, depth: int) -> DataFrame:
        """The rows of ``candidates`` for each query's ``depth`` best and the next."""
        return self._best(self._keep(scoring.by_document(self.term_scores)), depth)

    def _best(self, documents: DataFrame, depth: int) -> DataFrame:
        return scoring.best_of_documents(self._query_terms, documents, depth, self._keep, self._small)

    @cached_property
    def hits(self) -> DataFrame:
        """(query, rank, doc_id, score, title)"""
        titled = self._lengths.where(F.col("title").isNotNull())
        scores = self._keep(scoring.by_document(self._scores(self.matching, titled)))

        def rescore(queries: DataFrame) -> DataFrame:
            return scoring.query_scores(self._small(self._query_terms.join(queries, "query", "left_semi")),
                                        scoring.scores_in_place(scores))

        return ranking.diversified_top_k(self._best(scores, self._settings.batch), titled.select("doc_id", "title"),
                                         self._settings.k, self._settings.threshold, self._settings.batch,
                                         materialize=self._keep, rescore=rescore)


def score_queries(spark: SparkSession, query_lines: DataFrame, lengths: DataFrame,
                  postings: DataFrame | Callable[[DataFrame], DataFrame], settings: SearchSettings,
                  term_stats: DataFrame | None = None) -> SearchResult:
    """Answer every distinct query of ``query_lines`` against an analysed corpus.

    ``postings`` may be a function that reads those of a vocabulary from an index.
    ``term_stats`` (term, cf, df) may come precomputed from an index; otherwise it
    is aggregated from the postings of query terms.
    """
    return SearchResult(spark, query_lines, lengths, postings, settings, term_stats)


def search(spark: SparkSession, records: DataFrame, query_lines: DataFrame,
           settings: SearchSettings = SearchSettings()) -> tuple[Corpus, SearchResult]:
    corpus = analyse_corpus(spark, records, settings)
    result = score_queries(spark, query_lines, corpus.lengths, corpus.postings, settings)
    return corpus, result


STAGES = ("query_lines", "queries", "records", "quarantined", "documents", "vocabulary",
          "matching_postings", "candidates", "hits")


def stage_counts(spark: SparkSession, records: DataFrame, query_lines: DataFrame,
                 corpus: Corpus, result: SearchResult, hits: DataFrame | None = None) -> DataFrame:
    """(stage, n_rows) for each stage of a search, computed in one job (a union of
    single-row counts)."""
    frames = {
        "query_lines": query_lines, "queries": result.queries, "records": records,
        "quarantined": corpus.quarantine, "documents": corpus.documents,
        "vocabulary": result.vocabulary, "matching_postings": result.matching,
        "candidates": result.candidates, "hits": hits if hits is not None else result.hits,
    }
    counts = [frames[stage].agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(stage).alias("stage"), "n_rows") for stage in STAGES]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def run_search(spark: SparkSession, records: DataFrame, query_lines: DataFrame, out: str,
               settings: SearchSettings = SearchSettings()) -> DataFrame:
    """The flagship job: search, then write under ``out``

    * ``hits/``: (query, rank, doc_id, score, title), the returned rows;
    * ``documents/`` and ``quarantine/``: clean documents and unusable records;
    * ``reports/``: one text report per distinct query;
    * ``stage_counts/``: row counts of every stage.
    """
    corpus, result = search(spark, records, query_lines, settings)
    result.hits.write.mode("errorifexists").parquet(f"{out}/hits")
    hits = spark.read.parquet(f"{out}/hits")
    corpus.lengths.join(corpus.documents.drop("title"), "doc_id") \
        .write.mode("errorifexists").parquet(f"{out}/documents")
    corpus.quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    reports.write_reports(reports.ranking_report(result.queries, hits), f"{out}/reports")
    stage_counts(spark, records, query_lines, corpus, result, hits) \
        .write.mode("errorifexists").parquet(f"{out}/stage_counts")
    return hits


# ---- the persisted index -------------------------------------------------------------

def build_index(spark: SparkSession, records: DataFrame, out: str,
                settings: SearchSettings = SearchSettings()) -> None:
    """Analyse the whole feed once and write the index under ``out``:

    documents (doc_id, title, title_terms, body_terms, doc_length), postings
    (doc_id, term, tf), terms (term, df, cf over all documents), corpus (one row:
    n_docs, total_length, avg_length for both arithmetics), versions (the distinct
    record versions an update needs) and quarantine. A ``_COMMITTED`` marker is
    written last.
    """
    from tessera.plans import index_store

    index_store.build(spark, records, out, settings)


def search_opened(spark: SparkSession, opened, query_lines: DataFrame, settings: SearchSettings) -> SearchResult:
    """Answer the query log from an opened index. Queries are analysed as its texts were."""
    alike = settings.with_(stopwords=opened.settings.stopwords, stemming=opened.settings.stemming)
    return score_queries(spark, query_lines, opened.documents, opened.postings_of, alike, term_stats=opened.terms)


def search_index(spark: SparkSession, folder: str, query_lines: DataFrame, out: str,
                 settings: SearchSettings = SearchSettings()) -> DataFrame:
    """Answer the query log from an index written by ``build_index``, without the feed.

    Hits and one text report per query are written under ``out``; the index stays as it
    is. A missing or unfinished index is an error."""
    from tessera.plans import index_store

    result = search_opened(spark, index_store.open_index(spark, folder), query_lines, settings)
    result.hits.write.mode("errorifexists").parquet(f"{out}/hits")
    hits = spark.read.parquet(f"{out}/hits")
    reports.write_reports(reports.ranking_report(result.queries, hits), f"{out}/reports")
    return hits
