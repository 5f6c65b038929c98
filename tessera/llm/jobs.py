"""Jobs over a folder of tables: documents, labels, pages and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (ann_tree, license_scan, line_dedup, line_quality, main_text, near_duplicates, packing,
                         piece_coding, secret_scan, token_files, toxicity)
from tessera.session import run_folder
from tessera.tables import load


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten sites or more share, long lines three or more,
    but for the first place."""
    return line_dedup.drop_repeated_lines(load(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = load(spark, folder, "embeddings")
    return ann_tree.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as vocabulary pieces, and whether they decode to its text."""
    vocabulary = piece_coding.Vocabulary.from_file(tokenizer_file("piece_bpe_32k.model"))
    return piece_coding.encode_pieces(load(spark, folder, "documents"), vocabulary)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and detections of every document."""
    return license_scan.scan_licenses(load(spark, folder, "documents"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return (main_text.extract_main_text(load(spark, folder, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def secret_ledger(spark: SparkSession, docs: DataFrame, earlier: str | None = None,
                  path: str | None = None) -> DataFrame:
    """A ledger of all contents of ``docs``, written to ``path`` or a new shared folder. With
    the path of an ``earlier`` ledger only contents new to it are scanned; both are kept."""
    path = path or run_folder(spark, "secret_ledger")
    known = None if earlier is None else spark.read.parquet(earlier)
    fresh = secret_scan.scan_new_contents(docs, known)
    if known is not None:
        fresh.write.parquet(f"{path}-new")
        fresh = secret_scan.merge_ledgers(known, spark.read.parquet(f"{path}-new"))
    fresh.write.parquet(path)
    return spark.read.parquet(path)


def find_secrets(spark: SparkSession, folder: str, earlier: str | None = None) -> DataFrame:
    """Counts and places of secrets in every document; ``earlier`` names a ledger to go on from."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_ledger(spark, docs, earlier))

    def of(*kinds: str):
        return F.filter("secret_spans", lambda s: s["kind"].isin(*kinds))

    base = [rule.kind for rule in secret_scan.BASE_RULES]
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(secret_scan.span_list(of(*base)), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secret_spans")).alias("spans"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    model = line_quality.train_line_model(docs, load(spark, folder, "labels"))
    return line_quality.judge_quality(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_content_lines", "content_share")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Set size, group and verdict of every document."""
    return near_duplicates.near_duplicate_groups(load(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces in sequences of at most 4096 tokens."""
    return packing.pack_documents(load(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A quarter of the ids is never learned from."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train_toxicity(docs, load(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document, read back from its written token files."""
    files = token_files.write_token_files(load(spark, folder, "documents"), run_folder(spark, "token_files"),
                                          tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, files, with_ids=False)
