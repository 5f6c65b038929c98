"""The article feed: reading records with the fixed nested schema, building each
record's searchable body, and reducing records to one clean document per id.

Reduction runs as three partial-then-final aggregations, each shuffling already
combined rows, so neither a hot id nor a large group of exact copies lands whole in
one task:

1. ``(id, published_date, fingerprint)``: exact copies collapse map-side;
2. ``(id, published_date)``: how many distinct versions share a date;
3. ``id``: ``max_by`` picks the latest date (null lowest) and ``sum`` counts versions.

Only id, date, fingerprint, title and the lead-paragraph body travel through the
shuffles; the full record is needed again only for quarantined ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tables import ARTICLE_SCHEMA

RECORD_COLUMNS = [f.name for f in ARTICLE_SCHEMA.fields]
# Blocks whose subtype is exactly this are paragraphs.
PARAGRAPH_SUBTYPE = "paragraph"
# How many leading paragraphs make up a document's body.
LEAD_PARAGRAPHS = 5


def read_article_json(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """One JSON article per line, parsed with the fixed schema; unknown keys are
    ignored at every level. A malformed line fails the job unless ``mode`` is
    ``PERMISSIVE`` or ``DROPMALFORMED``. Blank lines are skipped."""
    return spark.read.schema(ARTICLE_SCHEMA).option("mode", mode).json(path)


def conform(records: DataFrame) -> DataFrame:
    """Select the feed's columns in schema order with the schema's types, failing
    when a column is missing."""
    return records.select([F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in ARTICLE_SCHEMA.fields])


def lead_paragraph_blocks(contents: Column, n: int = LEAD_PARAGRAPHS) -> Column:
    """The first ``n`` non-null blocks whose subtype is exactly 'paragraph'."""
    paragraphs = F.filter(contents, lambda b: b.isNotNull()
                          & F.coalesce(b["subtype"] == PARAGRAPH_SUBTYPE, F.lit(False)))
    return F.coalesce(F.slice(paragraphs, 1, n), F.array().cast(ARTICLE_SCHEMA["contents"].dataType))


def lead_body(contents: Column, n: int = LEAD_PARAGRAPHS, sep: str = "") -> Column:
    """Concatenated content of the lead paragraphs; a null content counts as ''.
    Empty paragraphs still use up a place; HTML is left in."""
    blocks = lead_paragraph_blocks(contents, n)
    return F.array_join(F.transform(blocks, lambda b: F.coalesce(b["content"], F.lit(""))), sep)


def block_count(contents: Column) -> Column:
    return F.when(contents.isNull(), F.lit(0)).otherwise(F.size(contents))


def fingerprint(columns: list[str] = RECORD_COLUMNS) -> Column:
    """Fingerprint of a whole record, used to tell exact copies from differing versions
    without shuffling full records. It is taken over text that spells out nulls, since
    Spark's hash functions skip them."""
    return F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def project_records(records: DataFrame, n_paragraphs: int = LEAD_PARAGRAPHS,
                    sep: str = "") -> DataFrame:
    """(id, published_date, fp, doc) for records with an id; ``doc`` holds only what
    search needs: title, n_blocks, body, n_paragraphs."""
    records = conform(records)
    blocks = lead_paragraph_blocks(F.col("contents"), n_paragraphs)
    return records.where(F.col("id").isNotNull()).select(
        "id", "published_date", fingerprint().alias("fp"),
        F.struct(
            F.col("title"),
            block_count(F.col("contents")).alias("n_blocks"),
            F.array_join(F.transform(blocks, lambda b: F.coalesce(b["content"], F.lit(""))),
                         sep).alias("body"),
            F.size(blocks).alias("n_paragraphs"),
        ).alias("doc"),
    )


def resolve_versions(projected: DataFrame, materialize=None) -> tuple[DataFrame, DataFrame]:
    """Documents and conflicting ids from ``project_records`` rows (copies allowed).

    ``materialize`` (for example ``DataFrame.checkpoint``) is applied to the per-id
    result, so documents and conflicting ids share one computation."""
    versions = projected.groupBy("id", "published_date", "fp").agg(F.any_value("doc").alias("doc"))
    per_date = versions.groupBy("id", "published_date").agg(
        F.count(F.lit(1)).alias("n_at_date"), F.any_value("doc").alias("doc"))
    date_key = F.struct(F.col("published_date").isNotNull(), F.col("published_date"))
    per_id = per_date.groupBy("id").agg(
        F.max_by(F.struct("published_date", "n_at_date", "doc"), date_key).alias("w"),
        F.sum("n_at_date").alias("n_versions"),
    )
    if materialize is not None:
        per_id = materialize(per_id)
    conflicting = per_id.where(F.col("w.n_at_date") > 1).select("id")
    documents = per_id.where(F.col("w.n_at_date") == 1).select(
        F.col("id").alias("doc_id"),
        F.col("w.doc.title").alias("title"),
        F.col("w.published_date").alias("published_date"),
        F.col("w.doc.n_blocks").alias("n_blocks"),
        F.col("n_versions").cast("int").alias("n_versions"),
        F.col("w.doc.body").alias("body"),
        F.col("w.doc.n_paragraphs").alias("n_paragraphs"),
    )
    return documents, conflicting


def quarantine_records(records: DataFrame, conflicting: DataFrame) -> DataFrame:
    """Records with a null id, and every record of a conflicting id, with a reason."""
    records = conform(records)
    return (records.where(F.col("id").isNull()).withColumn("reason", F.lit("null id"))
            .unionByName(records.join(conflicting, "id", "left_semi")
                         .withColumn("reason", F.lit("conflicting versions"))))


def distinct_records(records: DataFrame) -> DataFrame:
    """Distinct records with an id, full columns plus their fingerprint ``fp``."""
    records = conform(records)
    return (records.where(F.col("id").isNotNull()).withColumn("fp", fingerprint())
            .groupBy("id", "published_date", "fp")
            .agg(*[F.any_value(c).alias(c) for c in RECORD_COLUMNS
                   if c not in ("id", "published_date")]))


def clean_articles(records: DataFrame, n_paragraphs: int = LEAD_PARAGRAPHS,
                   sep: str = "", materialize=None) -> tuple[DataFrame, DataFrame]:
    """Reduce feed records to documents and a quarantine of unusable records.

    documents: doc_id, title, published_date, n_blocks, n_versions, body, n_paragraphs.
    Among an id's records the latest ``published_date`` wins (null lowest); exact
    copies count once; if the winning date holds differing versions, every record of
    the id is quarantined. quarantine: the record columns plus ``reason``
    ('null id' or 'conflicting versions').
    """
    documents, conflicting = resolve_versions(project_records(records, n_paragraphs, sep),
                                              materialize)
    return documents, quarantine_records(records, conflicting)


def read_articles(records: DataFrame) -> DataFrame:
    """One row per clean document: doc_id, title, published_date, n_blocks, n_versions."""
    documents, _ = clean_articles(records)
    return documents.select("doc_id", "title", "published_date", "n_blocks", "n_versions")


def lead_paragraphs(records: DataFrame, n: int = LEAD_PARAGRAPHS, sep: str = "") -> DataFrame:
    """One row per clean document: doc_id, title, body, n_paragraphs."""
    documents, _ = clean_articles(records, n, sep)
    return documents.select("doc_id", "title", "body", "n_paragraphs")
