"""Ranking of candidates, title redundancy and the diversified top-k.

Ordering everywhere is score rounded to 9 decimals descending, then doc_id
ascending, so ties are broken the same way on every run and partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rounding applied to scores before ordering.
ORDER_DECIMALS = 9


def order_key(score: Column) -> Column:
    return F.round(score, ORDER_DECIMALS)


def _rank_window() -> Window:
    return Window.partitionBy("query").orderBy(F.desc("score_key"), F.asc("doc_id"))


def rank_documents(scores: DataFrame, documents: DataFrame) -> DataFrame:
    """(query, rank, doc_id, score, title): every candidate of every query, ranked
    from 1; -Infinity and negative scores included; title may be null.

    Candidates are numbered in one total order (query, score descending, doc_id)
    over range partitions, and each query's first position is subtracted, so a query
    with a huge candidate list is spread over many tasks instead of one window."""
    from tessera.functions.positions import with_positions

    keyed = (scores.join(documents.select("doc_id", "title"), "doc_id")
             .withColumn("score_key", order_key(F.col("score"))))
    numbered = with_positions(keyed, [F.col("query"), F.desc("score_key"), F.col("doc_id")])
    starts = numbered.groupBy("query").agg(F.min("position").alias("_start"))
    ranked = numbered.join(starts, "query").withColumn(
        "rank", (F.col("position") - F.col("_start") + 1).cast("int"))
    return ranked.select("query", "rank", "doc_id", "score", "title")


def top_ranked(scores: DataFrame, documents: DataFrame, depth: int) -> DataFrame:
    """The first ``depth`` rows of ``rank_documents`` per query. The filter on
    row_number lets Spark cut each query to ``depth`` rows inside every map task
    before the shuffle, so a query with many candidates never reaches one task whole."""
    keyed = (scores.join(documents.select("doc_id", "title"), "doc_id")
             .withColumn("score_key", order_key(F.col("score"))))
    ranked = keyed.withColumn("rank", F.row_number().over(_rank_window()))
    return ranked.where(F.col("rank") <= depth).select("query", "rank", "doc_id", "score", "title")


def edit_distance(a: Column, b: Column) -> Column:
    """Levenshtein edits over the longer length (code points, case-sensitive);
    NULL when both are empty."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest > 0, F.levenshtein(a, b).cast("double") / longest)


def redundant(a: Column, b: Column, threshold: float) -> Column:
    """True when the titles are fewer than ``threshold`` x longer-length edits apart.

    Uses the bounded Levenshtein form (stops once the bound is exceeded) and the
    length difference as a free lower bound, so long unrelated titles cost little.
    """
    longest = F.greatest(F.length(a), F.length(b))
    bound = (F.ceil(longest * F.lit(threshold)) - 1).cast("int")
    return ((bound >= 0) & (F.abs(F.length(a) - F.length(b)) <= bound)
            & (F.call_function("levenshtein", a, b, bound) >= 0))


def title_distances(ranked: DataFrame, depth: int = 100, threshold: float = 0.5) -> DataFrame:
    """(query, rank_a, rank_b, doc_a, doc_b, distance, redundant) for every pair of
    titled hits with rank_a < rank_b <= depth. Pairs are bounded by ``depth``."""
    top = ranked.where((F.col("rank") <= depth) & F.col("title").isNotNull())
    a = top.select("query", F.col("rank").alias("rank_a"), F.col("doc_id").alias("doc_a"),
                   F.col("title").alias("title_a"))
    b = top.select("query", F.col("rank").alias("rank_b"), F.col("doc_id").alias("doc_b"),
                   F.col("title").alias("title_b"))
    pairs = a.join(b, "query").where(F.col("rank_a") < F.col("rank_b"))
    longest = F.greatest(F.length("title_a"), F.length("title_b"))
    edits = F.levenshtein("title_a", "title_b")
    return pairs.select(
        "query", "rank_a", "rank_b", "doc_a", "doc_b",
        edit_distance(F.col("title_a"), F.col("title_b")).alias("distance"),
        (edits < longest * F.lit(threshold)).alias("redundant"))


def _after(last_key: Column, last_doc: Column) -> Column:
    """Rows ordered after (last_key, last_doc) in ranking order."""
    key = F.col("score_key")
    return (key < last_key) | ((key == last_key) & (F.col("doc_id") > last_doc))


def diversified_top_k(scores: DataFrame, documents: DataFrame, k: int = 10,
                      threshold: float = 0.5, batch: int = 100,
                      materialize: Callable[[DataFrame], DataFrame] | None = None,
                      rescore: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """(query, rank, doc_id, score, title): per query the greedy walk over titled
    candidates in rank order, keeping a hit unless it is redundant with one already
    kept, stopping at ``k``.

    The walk reads candidates in rounds: each round takes the next ``batch`` titled
    candidates per query (cut inside map tasks, see ``top_ranked``) and folds them
    into the kept list with ``aggregate``. A query still short of ``k`` then drops
    every unread candidate redundant with its kept hits and takes the next batch of
    survivors. The first survivor is always kept, so a query needs at most ``k``
    rounds, and the whole candidate list is considered however deep. Each round only
    touches queries still short of ``k``. ``materialize`` (for example
    ``DataFrame.checkpoint``) cuts lineage between rounds.

    ``scores`` may hold only the first ``batch`` titled candidates of each query (or a few
    more) when ``rescore`` gives all candidates of the queries (query) it is called with.
    """
    materialize = materialize or (lambda df: df)

    def with_titles(candidates: DataFrame) -> DataFrame:
        return (candidates.join(documents.where(F.col("title").isNotNull()).select("doc_id", "title"),
                                "doc_id")
                .select("query", "doc_id", "score", "title",
                        order_key(F.col("score")).alias("score_key")))

    titled = materialize(with_titles(scores))
    hit = lambda c: F.struct(c["score_key"].alias("score_key"), c["doc_id"].alias("doc_id"),
                             c["score"].alias("score"), c["title"].alias("title"))
    empty_kept = F.array().cast("array<struct<score_key:double,doc_id:string,score:double,"
                                "title:string>>")

    def take_batch(pool: DataFrame, size: int) -> DataFrame:
        w = Window.partitionBy("query").orderBy(F.desc("score_key"), F.asc("doc_id"))
        cut = pool.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= size)
        return cut.groupBy("query").agg(
            F.array_sort(F.collect_list(F.struct("rn", "score_key", "doc_id", "score", "title")))
            .alias("batch"))

    def fold(kept: Column, batch_rows: Column) -> Column:
        return F.aggregate(
            batch_rows, kept,
            lambda acc, x: F.when(
                (F.size(acc) < k)
                & ~F.exists(acc, lambda y: redundant(y["title"], x["title"], threshold)),
                F.concat(acc, F.array(hit(x)))).otherwise(acc))

    def advance(state: DataFrame, size: int) -> DataFrame:
        last = F.element_at("batch", -1)
        return state.select(
            "query",
            fold(F.col("kept"), F.col("batch")).alias("kept"),
            F.when(F.size("batch") > 0, last["score_key"]).otherwise(F.col("last_key")).alias("last_key"),
            F.when(F.size("batch") > 0, last["doc_id"]).otherwise(F.col("last_doc")).alias("last_doc"),
            (F.size("batch") < size).alias("exhausted"))

    size = batch
    first = take_batch(titled, size).select(
        "query", "batch", empty_kept.alias("kept"),
        F.lit(None).cast("double").alias("last_key"), F.lit(None).cast("string").alias("last_doc"))
    state = materialize(advance(first, size))
    finished = []
    for _ in range(k - 1):
        open_ = (F.size("kept") < k) & ~F.col("exhausted")
        finished.append(state.where(~open_).select("query", "kept"))
        active = materialize(state.where(open_))
        if active.isEmpty():
            state = active
            break
        size = min(size * 2, 1000)
        unread = titled if rescore is None else with_titles(rescore(active.select("query")))
        pool = (unread.join(active.select("query", "kept", "last_key", "last_doc"), "query")
                .where(_after(F.col("last_key"), F.col("last_doc")))
                .where(~F.exists("kept", lambda y: redundant(y["title"], F.col("title"), threshold)))
                .select("query", "doc_id", "score", "title", "score_key"))
        batches = take_batch(pool, size)
        joined = active.join(batches, "query", "left").select(
            "query", F.coalesce("batch", F.array().cast(batches.schema["batch"].dataType)).alias("batch"),
            "kept", "last_key", "last_doc")
        state = materialize(advance(joined, size))
    finished.append(state.select("query", "kept"))
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result.select("query", F.posexplode("kept").alias("pos", "h")).select(
        "query", (F.col("pos") + 1).cast("int").alias("rank"), F.col("h.doc_id").alias("doc_id"),
        F.col("h.score").alias("score"), F.col("h.title").alias("title"))
