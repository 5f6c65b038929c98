"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jobs, line_dedup, line_quality, near_duplicates, packing, secret_scan
from tessera.session import run_folder
from tessera.tables import load


def _documents(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with the given columns; the character count follows the text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


def _aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but those that operators read under names that no operator
    uses, so that none replaces them."""
    read = ("doc_id", "text", "source")
    return docs.toDF(*(c if c in read else f"_own_{k}" for k, c in enumerate(docs.columns)))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = line_quality.train_line_model(docs, load(spark, sf_dir, "labels"))
    own = _aside(docs)
    return line_quality.judge_quality(own, model).where("kept").select(*own.columns).toDF(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many sites share; those left without any text go."""
    own = _aside(docs)
    left = line_dedup.drop_repeated_lines(own).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return _documents(left.select(*own.columns).toDF(*docs.columns), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every secret replaced by a mask."""
    found = secret_scan.find_secrets(docs, jobs.secret_ledger(spark, docs))
    masked = found.withColumn("text", secret_scan.mask_spans(F.col("text"), F.col("secret_spans")))
    return _documents(masked, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their place in the training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what the one before it wrote."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = load(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
