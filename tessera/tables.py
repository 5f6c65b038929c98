"""Fixed schemas of the input tables and a loader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

# One block of an article's ``contents`` list: thirteen optional strings.
CONTENT_BLOCK = T.StructType([T.StructField(name, _S, True) for name in (
    "content", "subtype", "type", "mime", "fullcaption", "imageURL", "imageHeight",
    "imageWidth", "blurb", "role", "name", "bio", "kicker")])

# One record of the article feed.
ARTICLE_SCHEMA = T.StructType([
    T.StructField("id", _S, True),
    T.StructField("article_url", _S, True),
    T.StructField("title", _S, True),
    T.StructField("author", _S, True),
    T.StructField("published_date", T.LongType(), True),
    T.StructField("contents", T.ArrayType(CONTENT_BLOCK, True), True),
    T.StructField("type", _S, True),
    T.StructField("source", _S, True),
])

QUERY_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("query", _S, True),
    T.StructField("submitted_at", T.TimestampType(), True),
])

TRAIN_METRIC_SCHEMA = T.StructType([
    T.StructField("run_id", _S, True),
    T.StructField("epoch", T.IntegerType(), True),
    T.StructField("step", T.LongType(), True),
    T.StructField("name", _S, True),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("logged_at", T.TimestampType(), True),
])

SCHEMAS = {
    "articles": ARTICLE_SCHEMA,
    "query_lines": QUERY_LINE_SCHEMA,
    "train_metrics": TRAIN_METRIC_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; tables with a fixed schema are read with it,
    so a file that does not fit the schema fails the scan instead of drifting."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
