"""Label volumes: recoding, one-hot channels, nested tumour regions, statistics.

Label slabs carry integer codes. The coding of a case (Decathlon or BraTS) comes from
its id prefix; class names come from the label_codes table (8 rows, broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.volumes import coding_of, explode_slabs, validate_label_slabs

# BraTS codes enhancing tumour as 4; recoded to 3 for four-class models.
BRATS_ENHANCING = 4
BRATS_ENHANCING_RECODED = 3
# Nested regions as (channel, name, class names inside).
REGIONS = [
    (0, "TC", ("necrotic", "enhancing")),
    (1, "WT", ("necrotic", "enhancing", "edema")),
    (2, "ET", ("enhancing",)),
]


def label_slabs_clean(label_slabs: DataFrame) -> DataFrame:
    """Distinct label slabs; cases with differing copies of a slab are dropped."""
    accepted, _ = validate_label_slabs(label_slabs)
    return accepted


def label_voxels(label_slabs: DataFrame) -> DataFrame:
    """(case_id, x, y, z, label) from clean label slabs."""
    return explode_slabs(label_slabs_clean(label_slabs), "labels", ["case_id"], "label", None)


def label_volume_stats(label_slabs: DataFrame, label_codes: DataFrame) -> DataFrame:
    """(case_id, code, n_voxels, valid): voxels per code present; valid is false when
    the code is not part of the case's coding."""
    counts = (explode_slabs(label_slabs_clean(label_slabs), "labels", ["case_id"], "code", None)
              .groupBy("case_id", "code").agg(F.count(F.lit(1)).alias("n_voxels")))
    codes = F.broadcast(label_codes.select("coding", "code").distinct())
    return (counts.withColumn("coding", coding_of(F.col("case_id")))
            .join(codes.withColumn("valid", F.lit(True)), ["coding", "code"], "left")
            .select("case_id", "code", "n_voxels",
                    F.coalesce("valid", F.lit(False)).alias("valid")))


def remap_slabs(slabs: DataFrame) -> DataFrame:
    """Label slabs with BraTS code 4 recoded to 3 (other codes and Decathlon cases
    unchanged)."""
    brats = coding_of(F.col("case_id")) == "brats"
    recoded = F.transform("labels", lambda v: F.when(v == BRATS_ENHANCING,
                                                     F.lit(BRATS_ENHANCING_RECODED)).otherwise(v))
    return slabs.withColumn("labels", F.when(brats, recoded).otherwise(F.col("labels")))


def remap_labels(label_slabs: DataFrame) -> DataFrame:
    """(case_id, x, y, z, label) after recoding."""
    return explode_slabs(remap_slabs(label_slabs_clean(label_slabs)), "labels", ["case_id"],
                         "label", None)


def one_hot_slabs(slabs: DataFrame, n: int = 4) -> DataFrame:
    """(case_id, channel, z, nx, ny, values): channel c is 1.0 where the label is c."""
    return (slabs.select("case_id", "z", "nx", "ny", "labels",
                         F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("channel"))
            .select("case_id", "channel", "z", "nx", "ny",
                    F.transform("labels", lambda v: F.when(v == F.col("channel"), 1.0)
                                .otherwise(0.0)).alias("values")))


def one_hot_labels(label_slabs: DataFrame, n: int = 4) -> DataFrame:
    """(case_id, channel, x, y, z, value) of recoded labels, one channel per class."""
    slabs = one_hot_slabs(remap_slabs(label_slabs_clean(label_slabs)), n)
    return explode_slabs(slabs, "values", ["case_id", "channel"])


def _class_codes(label_codes: DataFrame, names: tuple[str, ...]) -> DataFrame:
    return label_codes.where(F.col("class_name").isin(list(names))).select("coding", "code")


def region_slabs(slabs: DataFrame, label_codes: DataFrame) -> DataFrame:
    """(case_id, channel, z, nx, ny, values) of the nested regions TC, WT, ET, decided
    by the class names of each case's coding; codes outside the coding are
    background. The per-coding code lists are tiny and inlined into the plan."""
    lists = (label_codes.groupBy("coding").agg(*[
        F.collect_set(F.when(F.col("class_name").isin(list(names)), F.col("code"))).alias(f"r{ch}")
        for ch, _, names in REGIONS]))
    with_codes = slabs.withColumn("coding", coding_of(F.col("case_id"))) \
        .join(F.broadcast(lists), "coding", "left")
    regions = F.array(*[F.struct(F.lit(ch).alias("channel"),
                                 F.coalesce(F.col(f"r{ch}"), F.array().cast("array<int>")).alias("codes"))
                        for ch, _, _ in REGIONS])
    exploded = with_codes.select("case_id", "z", "nx", "ny", "labels",
                                 F.explode(regions).alias("r"))
    return exploded.select(
        "case_id", F.col("r.channel").alias("channel"), "z", "nx", "ny",
        F.transform("labels", lambda v: F.when(F.array_contains(F.col("r.codes"), v), 1.0)
                    .otherwise(0.0)).alias("values"))


def label_regions(label_slabs: DataFrame, label_codes: DataFrame) -> DataFrame:
    """(case_id, channel, x, y, z, value): 1.0 inside each nested region."""
    slabs = region_slabs(label_slabs_clean(label_slabs), label_codes)
    return explode_slabs(slabs, "values", ["case_id", "channel"])


def isolate_class(label_slabs: DataFrame, c: int = 1) -> DataFrame:
    """(case_id, x, y, z, label) after recoding: label where it equals ``c``, else NULL."""
    voxels = remap_labels(label_slabs)
    return voxels.withColumn("label", F.when(F.col("label") == c, F.col("label")))
