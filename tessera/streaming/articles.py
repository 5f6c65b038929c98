"""Indexing the article feed as a stream.

Each micro-batch is analysed on its own and written as a segment: its article versions
with their lengths, and their postings. What a batch writes grows with the batch, not
with the index. Readers decide across segments which version of an article counts; older
and conflicting versions are thereby deleted without being touched. Every so many batches
all segments are merged into one that keeps only the postings still in use.

A segment is named by its batch, so a batch that runs again after a stop writes the same
segment over the old one. A version found in several segments counts once.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.operators import analysis
from tessera.plans.search import SearchSettings
from tessera.session import checkpointed
from tessera.sources import articles

VERSION = ("id", "published_date", "title", "n_blocks")
# The segment that holds all merged ones; those of batches are numbered from 0.
MERGED = -1


def latest_version(spark: SparkSession, out: str) -> str | None:
    """Folder of the segments since the last merge, None before the first. Any read error
    but a missing log stops the stream, so an index is never started over."""
    try:
        log = spark.read.schema("batch_id long, folder string").parquet(f"{out}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = log.orderBy(F.desc("batch_id")).select("folder").first()
    return None if row is None else row["folder"]


def write_segment(spark: SparkSession, records: DataFrame, folder: str, number: int, settings: SearchSettings) -> None:
    """Analyse the distinct versions among ``records`` and write them as segment ``number``."""
    projected = articles.project_records(records, settings.n_paragraphs, settings.paragraph_separator)
    versions = projected.groupBy("id", "published_date", "fp").agg(F.any_value("doc").alias("doc")).select(
        F.col("fp").alias("doc_id"), "id", "published_date", "doc.title", "doc.n_blocks", "doc.body")
    tokens = checkpointed(analysis.field_tokens(versions, settings.words(spark), ("doc_id", *VERSION)))
    counts = analysis.counts_from_tokens(tokens)
    dictionary = checkpointed(text.stem_dictionary(analysis.all_tokens(tokens), "token", settings.stemming))
    postings = analysis.postings_from_counts(counts, dictionary, settings.broadcast_limit)
    postings.withColumnRenamed("doc_id", "version").write.mode("overwrite").parquet(f"{folder}/postings/batch={number}")
    lengths = tokens.select(F.col("doc_id").alias("version"), *VERSION, F.size("title_tokens").alias("title_terms"),
                            F.size("body_tokens").alias("body_terms"))
    # Written last: postings without their versions are never read.
    lengths.write.mode("overwrite").parquet(f"{folder}/versions/batch={number}")


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version once, with the first segment that holds it."""
    return spark.read.parquet(f"{folder}/versions").groupBy("version", "id", "published_date").agg(
        F.min_by(F.struct("batch", "title", "n_blocks", "title_terms", "body_terms"), "batch").alias("v")).select(
        "version", "id", "published_date", "v.*")


def _documents(versions: DataFrame) -> DataFrame:
    """Of each article the latest version; none if several differ at the latest date."""
    dated = versions.groupBy("id", "published_date").agg(
        F.count(F.lit(1)).alias("n"), F.any_value(F.struct(*versions.columns)).alias("v"))
    latest = F.struct(F.col("published_date").isNotNull(), F.col("published_date"))
    return (dated.groupBy("id").agg(F.max_by(F.struct("n", "v"), latest).alias("w")).where("w.n = 1")
            .select("w.v.*").withColumnRenamed("id", "doc_id"))


def merge_segments(spark: SparkSession, folder: str, target: str) -> None:
    """Write one segment at ``target`` that stands for all at ``folder``. Versions stay
    known, to tell late ones; a version that no longer counts never does again, so its
    postings go."""
    versions = checkpointed(_versions(spark, folder))
    kept = _documents(versions).select("version", "batch")
    postings = spark.read.parquet(f"{folder}/postings").join(kept, ["version", "batch"], "left_semi")
    postings.drop("batch").write.mode("overwrite").parquet(f"{target}/postings/batch={MERGED}")
    versions.drop("batch").write.mode("overwrite").parquet(f"{target}/versions/batch={MERGED}")


def index_batches(spark: SparkSession, out: str, settings: SearchSettings = SearchSettings(), merge_every: int = 50):
    def index(batch: DataFrame, batch_id: int) -> None:
        folder = latest_version(spark, out) or f"{out}/segments-0"
        batch.where("id is null").write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        write_segment(spark, batch, folder, batch_id, settings)
        merged = f"{out}/segments-{batch_id + 1}-"
        if (batch_id + 1) % merge_every == 0 and not folder.startswith(merged):
            target = merged + uuid.uuid4().hex[:8]
            merge_segments(spark, folder, target)
            spark.createDataFrame([(batch_id, target)], "batch_id long, folder string") \
                .write.mode("append").parquet(f"{out}/log")

    return index


def run_stream(spark: SparkSession, records_stream: DataFrame, out: str, settings: SearchSettings = SearchSettings(),
               available_now: bool = True, merge_every: int = 50):
    writer = (records_stream.writeStream.foreachBatch(index_batches(spark, out, settings, merge_every))
              .option("checkpointLocation", f"{out}/_progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_documents(spark: SparkSession, out: str) -> DataFrame:
    """(doc_id, title, title_terms, body_terms, doc_length) of the articles indexed so far."""
    found = _documents(_versions(spark, latest_version(spark, out) or f"{out}/segments-0"))
    return found.select("doc_id", "title", "title_terms", "body_terms",
                        (F.col("title_terms") + F.col("body_terms")).cast("long").alias("doc_length"))


def read_postings(spark: SparkSession, out: str) -> DataFrame:
    """(doc_id, term, tf) of the articles indexed so far."""
    folder = latest_version(spark, out) or f"{out}/segments-0"
    return (spark.read.parquet(f"{folder}/postings")
            .join(_documents(_versions(spark, folder)).select("version", "batch", "doc_id"), ["version", "batch"])
            .select("doc_id", "term", "tf"))
