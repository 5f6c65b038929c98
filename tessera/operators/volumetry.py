"""Tumour volumes in millilitres from masks of the nested regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.labels import REGIONS

# Codes of merged four-class masks.
CLASS_CODES = {"necrotic": 1, "edema": 2, "enhancing": 3}


def region_masks_of_classes(merged: DataFrame) -> DataFrame:
    """Region masks (run_id, case_id, channel, z, nx, ny, values) of merged class labels."""
    regions = F.array(*[F.struct(F.lit(channel).alias("channel"),
                                 F.array(*[F.lit(CLASS_CODES[n]) for n in names]).alias("codes"))
                        for channel, _, names in REGIONS])
    return (merged.withColumn("r", F.explode(regions))
            .select("run_id", "case_id", F.col("r.channel").alias("channel"), "z", "nx", "ny",
                    F.transform("labels", lambda v: F.array_contains("r.codes", v).cast("double")).alias("values")))


def _on_voxels(masks: DataFrame, keys: list[str]) -> DataFrame:
    """Voxels on per key and channel, and the number of slices they were counted in."""
    on = F.aggregate("values", F.lit(0.0), lambda total, v: total + v)
    return masks.groupBy(*keys, "channel").agg(F.sum(on).alias("n"), F.countDistinct("z").alias("n_slices"))


def _voxel_volume(affine: Column) -> Column:
    """Absolute determinant of an affine's upper left 3 x 3 part, in cubic mm."""
    def at(row: int, column: int) -> Column:
        return F.element_at(affine, 4 * row + column + 1)

    return F.abs(at(0, 0) * (at(1, 1) * at(2, 2) - at(1, 2) * at(2, 1))
                 - at(0, 1) * (at(1, 0) * at(2, 2) - at(1, 2) * at(2, 0))
                 + at(0, 2) * (at(1, 0) * at(2, 1) - at(1, 1) * at(2, 0)))


def tumour_volumes(pred: DataFrame, truth: DataFrame, grids: DataFrame) -> DataFrame:
    """(run_id, case_id, region, predicted_ml, true_ml, difference_ml) of region masks. The
    true volume is null for cases that lack the labels of any slice. Cases without affine
    are left out."""
    sizes = grids.where(F.size("affine") == 16).select(
        "case_id", "nz", (_voxel_volume(F.col("affine")) / 1000).alias("ml"))
    true = _on_voxels(truth, ["case_id"]).select("case_id", "channel", F.col("n").alias("n_true"),
                                                 F.col("n_slices").alias("n_labelled"))
    name = F.element_at(F.array(*[F.lit(region) for _, region, _ in REGIONS]), F.col("channel") + 1)
    true_ml = F.when(F.col("n_labelled") == F.col("nz"), F.col("n_true") * F.col("ml"))
    return (_on_voxels(pred, ["run_id", "case_id"]).join(sizes, "case_id").join(true, ["case_id", "channel"], "left")
            .select("run_id", "case_id", name.alias("region"), (F.col("n") * F.col("ml")).alias("predicted_ml"),
                    true_ml.alias("true_ml"))
            .withColumn("difference_ml", F.col("predicted_ml") - F.col("true_ml")))
