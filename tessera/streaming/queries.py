"""Answering queries as they arrive, against a fixed article index.

The stream drops queries already seen (``dropDuplicates`` keeps the seen texts in
the stream's state store), so each distinct query is answered once, in the
micro-batch where it first appears. Each micro-batch writes its hits to
``results/batch=<id>``, overwriting that folder on a replay, so results are
appended exactly once per query across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tessera.plans.search import SearchSettings, search_opened


def read_results(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/results").select("query", "rank", "doc_id", "score", "title")
