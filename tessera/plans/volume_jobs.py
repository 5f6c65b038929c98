"""Volume and training-log jobs over a folder of input tables.

Input tables: ``volume_files`` (file listing), ``scan_slabs`` / ``label_slabs`` (one
row per case, modality and axial slice), ``scan_grids`` (volume headers),
``logit_slabs`` (model outputs), ``label_codes`` and ``train_metrics``. Each
function returns its result rows; jobs that keep tables write them to a new run
folder under the cluster's shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import tables
from tessera.operators import (cohort, evaluation, geometry, inference, intensity, labels, lesions, masks,
                               slab_geometry, slices, training_logs, volumetry)
from tessera.functions.positions import with_positions
from tessera.session import checkpointed, run_folder
from tessera.sources import volumes

IMAGE_KEYS = ["case_id", "channel"]


def _load(spark, folder, name):
    return tables.load(spark, folder, name)


def _accepted(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return volumes.validate_image_slabs(_load(spark, folder, "scan_slabs"),
                                        _load(spark, folder, "scan_grids"))


def _images(spark: SparkSession, folder: str, modalities: Sequence[str] | None = None) -> DataFrame:
    accepted, _ = _accepted(spark, folder)
    return intensity.image_slabs(accepted, modalities)


def _voxels(slabs: DataFrame) -> DataFrame:
    return volumes.explode_slabs(slabs, "values", IMAGE_KEYS)


def _label_slabs(spark: SparkSession, folder: str) -> DataFrame:
    return labels.label_slabs_clean(_load(spark, folder, "label_slabs"))


def _codes(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "label_codes")


# ---- ingest and profiles -----------------------------------------------------------

def ingest_volumes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validated voxels of accepted cases; writes voxels, segments, grids and the
    rejected cases with their reasons."""
    out = out or run_folder(spark, "ingest_volumes")
    grids = _load(spark, folder, "scan_grids")
    accepted, rejected = _accepted(spark, folder)
    label_ok, label_rejected = volumes.validate_label_slabs(_load(spark, folder, "label_slabs"), grids)
    _voxels(intensity.image_slabs(accepted)).write.mode("errorifexists").parquet(f"{out}/voxels")
    volumes.explode_slabs(label_ok, "labels", ["case_id"], "label", None) \
        .write.mode("errorifexists").parquet(f"{out}/segments")
    grids.join(accepted.select("case_id").distinct(), "case_id", "left_semi") \
        .write.mode("errorifexists").parquet(f"{out}/grids")
    (rejected.withColumn("kind", F.lit("image"))
     .unionByName(label_rejected.withColumn("kind", F.lit("label")))
     .write.mode("errorifexists").parquet(f"{out}/rejected"))
    return spark.read.parquet(f"{out}/voxels")


def volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Shape, voxel, NaN and zero counts and intensity range per case and channel."""
    return intensity.volume_profile(_images(spark, folder))


def stack_modalities(spark: SparkSession, folder: str,
                     modalities: Sequence[str] = intensity.DEFAULT_MODALITIES) -> DataFrame:
    """Single-modality images of each case combined as channels in the listed order."""
    return _voxels(_images(spark, folder, modalities))


def minmax_scale(spark: SparkSession, folder: str, by: Sequence[str] = ("case_id", "channel")) -> DataFrame:
    """Intensities scaled to [0, 1] per case and channel (or per slice)."""
    return _voxels(intensity.minmax_scale(_images(spark, folder), by))


def zscore_nonzero(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero intensities standardised per case and channel."""
    return _voxels(intensity.zscore_nonzero(_images(spark, folder)))


def jitter_intensity(spark: SparkSession, folder: str, scale: float = 0.1, shift: float = 0.1,
                     seed: int = 0) -> DataFrame:
    """Random per-case intensity scale and shift."""
    return _voxels(intensity.jitter_intensity(_images(spark, folder), scale, shift, seed))


def intensity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of brain voxels per case and channel."""
    return intensity.intensity_quantiles(_images(spark, folder))


def extract_slices(spark: SparkSession, folder: str, axis: str = "z", lo: int | None = None,
                   hi: int | None = None) -> DataFrame:
    """Planes of every case and channel as pixel arrays."""
    return slices.extract_slices(_images(spark, folder), axis, lo, hi)


# ---- labels ------------------------------------------------------------------------

def label_volume_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Voxel count per case and label code, flagging codes outside the case's coding."""
    return labels.label_volume_stats(_load(spark, folder, "label_slabs"), _codes(spark, folder))


def remap_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label voxels with BraTS enhancing tumour 4 recoded to 3."""
    return labels.remap_labels(_load(spark, folder, "label_slabs"))


def one_hot_labels(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """One 0/1 channel per class of the recoded labels."""
    return labels.one_hot_labels(_load(spark, folder, "label_slabs"), n)


def label_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Nested tumour-core, whole-tumour and enhancing masks."""
    return labels.label_regions(_load(spark, folder, "label_slabs"), _codes(spark, folder))


def isolate_class(spark: SparkSession, folder: str, c: int = 1) -> DataFrame:
    """Recoded labels with every voxel outside class ``c`` blanked."""
    return labels.isolate_class(_load(spark, folder, "label_slabs"), c)


# ---- masks and Dice ----------------------------------------------------------------

def _reg_masks(spark, folder, threshold=0.5):
    return masks.sigmoid_masks(masks.logit_slabs(_load(spark, folder, "logit_slabs"), "reg"), threshold)


def _cls_masks(spark, folder, threshold=0.25):
    return masks.softmax_masks(masks.logit_slabs(_load(spark, folder, "logit_slabs"), "cls"), threshold)


def _mask_voxels(slabs: DataFrame) -> DataFrame:
    return volumes.explode_slabs(slabs, "values", ["run_id", "case_id", "channel"])


def sigmoid_masks(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Binary region masks of region-model runs."""
    return _mask_voxels(_reg_masks(spark, folder, threshold))


def softmax_masks(spark: SparkSession, folder: str, threshold: float = 0.25) -> DataFrame:
    """Class masks of four-class runs by softmax and threshold."""
    return _mask_voxels(_cls_masks(spark, folder, threshold))


def merge_masks(spark: SparkSession, folder: str, codes: Sequence[int] = (0, 1, 2, 3)) -> DataFrame:
    """Four-class masks collapsed into one label volume per run and case."""
    merged = masks.merge_masks(_cls_masks(spark, folder), codes)
    return volumes.explode_slabs(merged, "labels", ["run_id", "case_id"], "label", None)


def _region_truth(spark, folder):
    return labels.region_slabs(_label_slabs(spark, folder), _codes(spark, folder))


def _class_truth(spark, folder):
    return labels.one_hot_slabs(labels.remap_slabs(_label_slabs(spark, folder)), 4)


def _dice_rows(spark, folder, include_background=False):
    reg = evaluation.dice_per_case(_reg_masks(spark, folder), _region_truth(spark, folder))
    cls_pred = _cls_masks(spark, folder)
    if not include_background:
        cls_pred = cls_pred.where(F.col("channel") != 0)
    cls = evaluation.dice_per_case(cls_pred, _class_truth(spark, folder))
    return reg.unionByName(cls)


def dice_per_case(spark: SparkSession, folder: str, include_background: bool = False) -> DataFrame:
    """Dice per run, case and channel of region runs and four-class runs."""
    return _dice_rows(spark, folder, include_background)


def _for_both_kinds(spark: SparkSession, folder: str, measure) -> DataFrame:
    """``measure(predicted, true)`` of region runs and of class runs without background."""
    classes = _cls_masks(spark, folder).where(F.col("channel") != 0)
    return (measure(_reg_masks(spark, folder), _region_truth(spark, folder))
            .unionByName(measure(classes, _class_truth(spark, folder))))


def lesion_report(spark: SparkSession, folder: str) -> DataFrame:
    """The separate lesions of every predicted and true mask, and how far they overlap."""
    return _for_both_kinds(spark, folder, lesions.lesion_report)


def boundary_distances(spark: SparkSession, folder: str) -> DataFrame:
    """How far the boundaries of predicted and true masks lie apart, in mm."""
    grids = _load(spark, folder, "scan_grids")
    return _for_both_kinds(spark, folder, lambda pred, truth: lesions.boundary_distances(pred, truth, grids))


def tumour_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted tumour volume of every case and region beside the true one, in ml."""
    classes = volumetry.region_masks_of_classes(masks.merge_masks(_cls_masks(spark, folder)))
    return volumetry.tumour_volumes(_reg_masks(spark, folder).unionByName(classes), _region_truth(spark, folder),
                                    _load(spark, folder, "scan_grids"))


def class_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Which tissue classes four-class models mistake for which."""
    return evaluation.class_confusion(masks.merge_masks(_cls_masks(spark, folder)), _label_slabs(spark, folder),
                                      _codes(spark, folder))


def tune_mask_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """The threshold of the best mean Dice per run and class, also judged on cases not used
    to choose it."""
    logits = _load(spark, folder, "logit_slabs")
    regions = masks.logit_slabs(logits, "reg").withColumn("values", F.transform(
        "values", lambda v: F.when(~F.isnan(v), masks.sigmoid(v))))
    classes = masks.softmax(masks.logit_slabs(logits, "cls")).where(F.col("channel") != 0)
    return (evaluation.tune_thresholds(regions, _region_truth(spark, folder), 0.5)
            .unionByName(evaluation.tune_thresholds(classes, _class_truth(spark, folder), 0.25)))


def dice_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Mean Dice per run and channel over cases."""
    return evaluation.dice_per_class(_dice_rows(spark, folder))


def dice_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Mean over cases of each case's mean channel Dice, per run."""
    return evaluation.dice_overall(_dice_rows(spark, folder))


def soft_dice_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Soft Dice loss per run and case (sigmoid outputs for region runs, raw outputs
    for four-class runs)."""
    logits = _load(spark, folder, "logit_slabs")
    reg = evaluation.soft_dice_loss(masks.logit_slabs(logits, "reg"), _region_truth(spark, folder),
                                    apply_sigmoid=True, nr=0.0)
    cls = evaluation.soft_dice_loss(masks.logit_slabs(logits, "cls"), _class_truth(spark, folder),
                                    apply_sigmoid=False, nr=1.0)
    return reg.unionByName(cls)


def _paired_cases(spark, folder):
    manifest = cohort.case_manifest(_load(spark, folder, "volume_files"))
    return manifest.where(F.col("status") == "paired").select("case_id")


def test_dice_by_batch(spark: SparkSession, folder: str, batch_size: int = 2, seed: int = 0) -> DataFrame:
    """Test-set Dice of four-class runs as the mean of per-batch mean Dice (background
    included), batches of test cases in case_id order."""
    splits = cohort.split_cases(_paired_cases(spark, folder), seed)
    test = splits.where(F.col("split") == "test").select("case_id")
    cls_pred = _cls_masks(spark, folder)
    dice = evaluation.dice_per_case(cls_pred, _class_truth(spark, folder)) \
        .join(test, "case_id", "left_semi")
    cases = dice.select("run_id", "case_id").distinct()
    numbered = with_positions(cases, [F.col("run_id"), F.col("case_id")])
    starts = numbered.groupBy("run_id").agg(F.min("position").alias("_start"))
    batches = numbered.join(F.broadcast(starts), "run_id").select(
        "run_id", "case_id",
        F.expr(f"cast((position - _start) div {int(batch_size)} as int)").alias("batch"))
    return evaluation.batch_mean_dice(dice, batches, cls_pred)


def evaluate_region_predictions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Region-run evaluation: masks, per-case Dice, per-region and overall scores;
    writes the per-case Dice table and the predicted masks."""
    out = out or run_folder(spark, "evaluate_region_predictions")
    pred = _reg_masks(spark, folder)
    pred.write.mode("errorifexists").parquet(f"{out}/masks")
    pred = spark.read.parquet(f"{out}/masks")
    dice = evaluation.dice_per_case(pred, _region_truth(spark, folder))
    dice.write.mode("errorifexists").parquet(f"{out}/dice_per_case")
    dice = spark.read.parquet(f"{out}/dice_per_case")
    per_class = evaluation.dice_per_class(dice).groupBy("run_id").pivot("channel", [0, 1, 2]) \
        .agg(F.first("dice"))
    overall = evaluation.dice_overall(dice)
    runs = pred.select("run_id").distinct()
    return (runs.join(per_class, "run_id", "left").join(overall, "run_id", "left")
            .select("run_id", F.coalesce(F.col("0"), F.lit(0.0)).alias("dice_tc"),
                    F.coalesce(F.col("1"), F.lit(0.0)).alias("dice_wt"),
                    F.coalesce(F.col("2"), F.lit(0.0)).alias("dice_et"),
                    F.coalesce("dice", F.lit(0.0)).alias("dice_mean"),
                    F.coalesce("n_cases", F.lit(0)).cast("long").alias("n_cases")))


# Class names of the four-class model's output channels.
CLASS_CHANNELS = {1: "necrotic", 2: "edema", 3: "enhancing"}


def evaluate_class_predictions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Four-class-run evaluation: softmax masks, per-case Dice without background,
    per-class means and the overall mean; writes the per-case Dice table and the
    merged label maps."""
    out = out or run_folder(spark, "evaluate_class_predictions")
    pred = checkpointed(_cls_masks(spark, folder))
    volumes.explode_slabs(masks.merge_masks(pred), "labels", ["run_id", "case_id"], "label", None) \
        .write.mode("errorifexists").parquet(f"{out}/label_maps")
    dice = evaluation.dice_per_case(pred.where(F.col("channel") != 0), _class_truth(spark, folder))
    dice.write.mode("errorifexists").parquet(f"{out}/dice_per_case")
    dice = spark.read.parquet(f"{out}/dice_per_case")
    names = F.create_map(*[x for ch, n in CLASS_CHANNELS.items() for x in (F.lit(ch), F.lit(n))])
    per_class = evaluation.dice_per_class(dice).where(F.col("channel").isin(list(CLASS_CHANNELS))) \
        .select("run_id", names[F.col("channel")].alias("class_name"), "dice", "n_cases")
    overall = evaluation.dice_overall(dice).select("run_id", F.lit("mean").alias("class_name"),
                                                   "dice", "n_cases")
    return per_class.unionByName(overall)


# ---- training logs -------------------------------------------------------------------

def _metrics(spark, folder):
    return _load(spark, folder, "train_metrics")


def epoch_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per run and epoch: mean step loss, validation scores and time; written as the
    history table and read back."""
    out = out or run_folder(spark, "epoch_history")
    training_logs.epoch_history(_metrics(spark, folder)).write.mode("errorifexists") \
        .parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def best_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Epochs at which validation Dice set a new record, and the best per run."""
    return training_logs.best_epochs(training_logs.epoch_history(_metrics(spark, folder)))


def training_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per training run."""
    return training_logs.training_run_report(_metrics(spark, folder))


# ---- cohort ----------------------------------------------------------------------------

def case_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Image and label files paired per case, with orphans marked."""
    return cohort.case_manifest(_load(spark, folder, "volume_files"))


def split_cases(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Paired cases split into training, validation and test sets of fixed sizes."""
    return cohort.split_cases(_paired_cases(spark, folder), seed)


def split_summary(spark: SparkSession, folder: str, batch_size: int = 2, seed: int = 0) -> DataFrame:
    """Cases and batches per split."""
    return cohort.split_summary(spark, split_cases(spark, folder, seed), batch_size)


def assign_batches(spark: SparkSession, folder: str, size: int = 2, limit: int | None = None,
                   epoch: int = 0, seed: int = 0) -> DataFrame:
    """Cases of each split in numbered batches for one epoch."""
    return cohort.assign_batches(split_cases(spark, folder, seed), size, limit, True, epoch, seed)


# ---- review tables -----------------------------------------------------------------

def slice_label_table(spark: SparkSession, folder: str) -> DataFrame:
    """Axial image slices beside their coded region masks."""
    return slices.slice_label_table(_images(spark, folder), _region_truth(spark, folder))


def slice_comparison_table(spark: SparkSession, folder: str) -> DataFrame:
    """Axial image slices beside true (1) and predicted (2) region masks."""
    return slices.slice_comparison_table(_images(spark, folder), _region_truth(spark, folder),
                                         _reg_masks(spark, folder))


# ---- geometry ----------------------------------------------------------------------------

def _grids(spark, folder):
    return _load(spark, folder, "scan_grids")


def reorient(spark: SparkSession, folder: str) -> DataFrame:
    """Image voxels permuted and flipped to RAS orientation."""
    return _voxels(slab_geometry.reorient_slabs(_images(spark, folder), _grids(spark, folder)))


def resample_spacing(spark: SparkSession, folder: str,
                     spacing: Sequence[float] = (1.0, 1.0, 1.0)) -> DataFrame:
    """Reoriented image voxels resampled to ``spacing`` mm by linear interpolation."""
    grids = _grids(spark, folder)
    oriented = slab_geometry.reorient_slabs(_images(spark, folder), grids)
    return _voxels(slab_geometry.resample_slabs(oriented, geometry.orientation(grids), spacing, "linear"))


def resize_volumes(spark: SparkSession, folder: str, shape: Sequence[int] = (240, 240, 160)) -> DataFrame:
    """Image voxels resized to ``shape`` by box averaging."""
    return _voxels(slab_geometry.resize_slabs(_images(spark, folder), _grids(spark, folder), shape))


def random_crop(spark: SparkSession, folder: str, size: Sequence[int] = (224, 224, 144),
                seed: int = 0) -> DataFrame:
    """A fixed-size box at a random origin of each case."""
    return geometry.random_crop(_voxels(_images(spark, folder)), _grids(spark, folder), size, seed)


def random_flip(spark: SparkSession, folder: str, axes: Sequence[int] = (0, 1, 2), p: float = 0.5,
                seed: int = 0, epoch: int = 0) -> DataFrame:
    """Each listed axis of each case mirrored with probability ``p``."""
    return geometry.random_flip(_voxels(_images(spark, folder)), _grids(spark, folder), axes, p,
                                seed, epoch)


def random_rotate90(spark: SparkSession, folder: str, p: float = 0.5, seed: int = 0) -> DataFrame:
    """Each case turned 1-3 quarter turns in the x-y plane with probability ``p``."""
    return geometry.random_rotate90(_voxels(_images(spark, folder)), _grids(spark, folder), p, seed)


def random_zoom(spark: SparkSession, folder: str, lo: float = 0.9, hi: float = 1.1, p: float = 0.5,
                seed: int = 0) -> DataFrame:
    """Each case rescaled by a drawn factor, then cropped or padded to its shape."""
    return _voxels(slab_geometry.zoom_slabs(_images(spark, folder), _grids(spark, folder), lo, hi, p, seed))


def tiled_predict(spark: SparkSession, folder: str, predictor: inference.Predictor | None = None,
                  roi: Sequence[int] = (240, 240, 160), overlap: float = 0.5) -> DataFrame:
    """Standardised volumes scored tile by tile by ``predictor`` (identity by default)."""
    slabs = intensity.zscore_nonzero(_images(spark, folder))
    return _voxels(inference.tiled_predict(slabs, _grids(spark, folder),
                                           predictor or inference.identity_predictor, roi, overlap,
                                           in_channels=len(volumes.MODALITY_CHANNELS)))
