"""Scoring image cohorts with a trained network, on the prepared and on the original grid.

The network reads all four modalities of a case, reoriented to RAS, at 1 mm spacing and
standardised. Cases that lack a modality, or whose header has no usable affine, are not
scored. All volumes stay slices from the input to the masks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import evaluation, geometry, inference, intensity, labels, slab_geometry
from tessera.operators.network import Network
from tessera.session import checkpointed, run_folder
from tessera.sources import volumes
from tessera.tables import load

SPACING = (1.0, 1.0, 1.0)
TILE = (240, 240, 160)


def score_volumes(spark: SparkSession, folder: str, roi: Sequence[int] = TILE, overlap: float = 0.5) -> DataFrame:
    """Logit slabs (case_id, channel, z, nx, ny, values) on each case's prepared grid."""
    network = Network.from_table(load(spark, folder, "network_layers"))
    grids = load(spark, folder, "scan_grids")
    accepted, _ = volumes.validate_image_slabs(load(spark, folder, "scan_slabs"), grids)
    images = slab_geometry.reorient_slabs(intensity.image_slabs(accepted, intensity.DEFAULT_MODALITIES), grids)
    oriented = geometry.orientation(grids)
    prepared = intensity.zscore_nonzero(slab_geometry.resample_slabs(images, oriented, SPACING, "linear"))
    return inference.tiled_predict(prepared, geometry.resampled_grids(oriented, SPACING), network, roi, overlap,
                                   network.in_channels, network.context)


def logit_masks(logits: DataFrame) -> DataFrame:
    """1.0 where a logit is 0 or more, else 0.0; NaN is off."""
    return logits.withColumn("values", F.transform(
        "values", lambda v: F.when(~F.isnan(v) & (v >= 0), F.lit(1.0)).otherwise(F.lit(0.0))))


def _true_regions(spark: SparkSession, folder: str) -> DataFrame:
    return labels.region_slabs(labels.label_slabs_clean(load(spark, folder, "label_slabs")),
                               load(spark, folder, "label_codes"))


def _region_dice(masks: DataFrame, truth: DataFrame) -> DataFrame:
    return evaluation.dice_per_case(masks.withColumn("run_id", F.lit("network")), truth)


def score_cohort_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored case and region (channel 0 tumour core, 1 whole tumour, 2 enhancing):
    predicted voxels on the prepared grid, which are cubic mm, and Dice against the labels
    prepared alike; null for cases without labels or without the region."""
    grids = load(spark, folder, "scan_grids")
    masks = checkpointed(logit_masks(score_volumes(spark, folder)))
    truth = slab_geometry.resample_slabs(slab_geometry.reorient_slabs(_true_regions(spark, folder), grids),
                                         geometry.orientation(grids), SPACING, "nearest")
    found = masks.groupBy("case_id", "channel").agg(
        F.sum(F.aggregate("values", F.lit(0.0), lambda total, v: total + v)).cast("long").alias("n_voxels"))
    dice = _region_dice(masks, truth).drop("run_id")
    return found.join(dice, ["case_id", "channel"], "left").select("case_id", "channel", "n_voxels", "dice")


def restore_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Logits of every scored case as voxels of its original grid."""
    restored = slab_geometry.restore_slabs(score_volumes(spark, folder), load(spark, folder, "scan_grids"), SPACING)
    return volumes.explode_slabs(restored, "values", ["case_id", "channel"])


def evaluate_on_original_grid(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Dice per labelled case and region after restoring logits to the original grid.

    Means per region and over all cases are written beside the result, to the folders
    ``regions`` and ``overall`` of ``out``."""
    out = out or run_folder(spark, "evaluate_on_original_grid")
    restored = slab_geometry.restore_slabs(score_volumes(spark, folder), load(spark, folder, "scan_grids"), SPACING)
    dice = checkpointed(_region_dice(logit_masks(restored), _true_regions(spark, folder)))
    evaluation.dice_per_class(dice).drop("run_id").write.parquet(f"{out}/regions")
    evaluation.dice_overall(dice).drop("run_id").write.parquet(f"{out}/overall")
    return dice.select("case_id", "channel", "dice")
