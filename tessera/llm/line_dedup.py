"""Removal of lines that many sites share, in Spark SQL functions alone.

A line's spread is the number of distinct sites whose documents hold it. HyperLogLog
sketches of the sites are merged per line by aggregation; lines whose estimate lies near
the threshold get an exact distinct count. Of a line spread over ``min_sites`` sites or
more, the corpus keeps one place, the first by document id and position, and all other
places are removed. Short lines recur by chance; a line of ``LONG_WORDS`` words or more
does not, so ``min_sites_long`` sites are enough for it.

Odd input: null and empty texts, and lines of white space alone, stay as they are. A
null site counts as one site of its own. Rows repeated in full keep the same lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed

KEY = ["line_a", "line_b"]
ROW = ["row_id", "row_text"]
LONG_WORDS = 50


def document_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """One row per line with text: its 128-bit hash, whether it is long, site, row and position."""
    lines = docs.select(F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_text"),
                        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                        F.posexplode(F.split("text", "\n")).alias("position", "line"))
    long = (F.length("line") >= 2 * LONG_WORDS - 1) & F.col("line").rlike(rf"^\s*+(?:\S++\s++){{{LONG_WORDS - 1}}}\S")
    return (lines.where(F.col("line").rlike(r"\S"))
            .select(F.xxhash64("line").alias("line_a"), F.xxhash64(F.lit(1), "line").alias("line_b"),
                    long.alias("long"), "site", *ROW, "position"))


def widespread_lines(lines: DataFrame, min_sites: int = 10, min_sites_long: int = 3, sketch_bits: int = 8) -> DataFrame:
    """Lines on ``min_sites`` sites or more, long ones on ``min_sites_long`` or more, with
    their first place in the corpus."""
    margin = 4 * 1.04 / 2 ** (sketch_bits / 2)
    needed = F.when(F.first("long"), min(min_sites, min_sites_long)).otherwise(min_sites)
    sketches = (lines.groupBy(*KEY)
                .agg(F.count("*").alias("places"), F.hll_sketch_agg("site", sketch_bits).alias("sites"),
                     F.min(F.struct(*ROW, "position")).alias("first"), needed.alias("needed"))
                .where(F.col("places") >= F.col("needed"))
                .select(*KEY, "first", "needed", F.hll_sketch_estimate("sites").alias("estimate"))
                .where(F.col("estimate") >= F.col("needed") * (1 - margin)))
    near = sketches.where(F.col("estimate") < F.col("needed") * (1 + margin))
    exact = (lines.join(near.select(*KEY), KEY, "left_semi").groupBy(*KEY, "site").agg(F.count("*"))
             .groupBy(*KEY).agg(F.count("*").alias("exact")))
    return (sketches.join(exact, KEY, "left")
            .where(F.coalesce("exact", "estimate") >= F.col("needed")).select(*KEY, "first"))


def drop_repeated_lines(docs: DataFrame, site: str = "source", min_sites: int = 10,
                        min_sites_long: int = 3) -> DataFrame:
    """``docs`` with shortened ``text``, and how many lines each row had and lost:
    ``n_lines`` and ``n_removed``. Columns of those names in ``docs`` are replaced."""
    docs = docs.drop("n_lines", "n_removed")
    lines = document_lines(docs, site)
    widespread = checkpointed(widespread_lines(lines, min_sites, min_sites_long))
    place = F.struct(*ROW, "position")
    dropped = (lines.join(widespread, KEY).where(~place.eqNullSafe(F.col("first")))
               .groupBy(*ROW).agg(F.collect_set("position").alias("__dropped")))
    keyed = docs.withColumn("__text_hash", F.xxhash64("text"))
    joined = keyed.join(dropped, keyed["doc_id"].eqNullSafe(dropped["row_id"])
                        & (keyed["__text_hash"] == dropped["row_text"]), "left")
    parts = F.split("text", "\n")
    left = F.filter(parts, lambda line, at: ~F.array_contains("__dropped", at))
    return joined.select(
        *(F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text")
          if name == "text" else keyed[name] for name in docs.columns),
        F.coalesce(F.size(parts), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("__dropped"), F.lit(0)).cast("long").alias("n_removed"))
