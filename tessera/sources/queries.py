"""The query log: one raw query per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_query_text(spark: SparkSession, path: str) -> DataFrame:
    """A plain-text query file as query_lines rows: ``line_id`` is the line's byte
    offset-free position key (file name and line number are not kept), ``query`` the
    line unchanged, ``submitted_at`` null."""
    lines = spark.read.text(path).select(F.col("value").alias("query"))
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "query",
                        F.lit(None).cast("timestamp").alias("submitted_at"))


def read_queries(query_lines: DataFrame) -> DataFrame:
    """Distinct raw query texts, compared exactly (case, spaces, tabs and Unicode all
    matter): query, first_line_id, n_lines (repeats included), first_submitted_at."""
    return query_lines.groupBy("query").agg(
        F.min("line_id").alias("first_line_id"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min("submitted_at").alias("first_submitted_at"),
    )
