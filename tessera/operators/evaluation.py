"""Overlap measures between predicted and true masks.

Predictions and truths are slab frames; they are joined slab to slab on
(case_id, channel, z), summed inside each slab and then per run, case and channel.
Only slices present on both sides count, so missing label slices drop out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.masks import sigmoid
from tessera.session import spread
from tessera.sources.volumes import coding_of

# Smoothing added to the denominator of the soft Dice loss.
SOFT_DICE_DR = 1e-5
# Classes of a four-class model by output channel.
CLASS_NAMES = ("background", "necrotic", "edema", "enhancing")


def _sum(arr):
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def paired_slabs(pred: DataFrame, truth: DataFrame) -> DataFrame:
    """Predicted slabs beside the true ones (``t``) of the same place and size. Both sides are
    shuffled: label files are tiny for what they hold, so Spark would take the truth of a whole
    cohort for a small table and send it to every executor."""
    place = ["case_id", "channel", "z", "nx", "ny", "length"]
    p = spread(pred.withColumn("length", F.size("values")), *place)
    t = truth.select(*place[:-1], F.size("values").alias("length"), F.col("values").alias("t"))
    return p.join(spread(t, *place).hint("merge"), place).drop("length")


def dice_per_case(pred: DataFrame, truth: DataFrame) -> DataFrame:
    """(run_id, case_id, channel, dice): 2*sum(p*t) / (sum(p) + sum(t)), NULL when the
    truth has no voxel on."""
    paired = paired_slabs(pred, truth).select(
        "run_id", "case_id", "channel",
        _sum(F.zip_with("values", "t", lambda p, t: p * t)).alias("spt"),
        _sum(F.col("values")).alias("sp"), _sum(F.col("t")).alias("st"))
    sums = paired.groupBy("run_id", "case_id", "channel").agg(
        F.sum("spt").alias("spt"), F.sum("sp").alias("sp"), F.sum("st").alias("st"))
    return sums.select("run_id", "case_id", "channel",
                       F.when(F.col("st") > 0, 2 * F.col("spt") / (F.col("sp") + F.col("st")))
                       .alias("dice"))


def dice_per_class(dice: DataFrame) -> DataFrame:
    """(run_id, channel, dice, n_cases): mean of non-null case values, 0.0 if none."""
    return dice.groupBy("run_id", "channel").agg(
        F.coalesce(F.avg("dice"), F.lit(0.0)).alias("dice"),
        F.count("dice").alias("n_cases"))


def case_means(dice: DataFrame) -> DataFrame:
    """(run_id, case_id, case_dice): mean over a case's non-null channel values; cases
    with none are dropped."""
    return (dice.groupBy("run_id", "case_id").agg(F.avg("dice").alias("case_dice"))
            .where(F.col("case_dice").isNotNull()))


def dice_overall(dice: DataFrame) -> DataFrame:
    """(run_id, dice, n_cases): mean over cases of each case's channel mean; 0.0 when
    no case has a value. One row per run with any dice row."""
    runs = dice.select("run_id").distinct()
    per_run = case_means(dice).groupBy("run_id").agg(
        F.avg("case_dice").alias("dice"), F.count(F.lit(1)).alias("n_cases"))
    return runs.join(per_run, "run_id", "left").select(
        "run_id", F.coalesce("dice", F.lit(0.0)).alias("dice"),
        F.coalesce("n_cases", F.lit(0)).cast("long").alias("n_cases"))


def soft_dice_loss(pred_logits: DataFrame, truth: DataFrame, apply_sigmoid: bool,
                   nr: float, dr: float = SOFT_DICE_DR) -> DataFrame:
    """(run_id, case_id, loss): channel mean of
    1 - (2*sum(p*t) + nr) / (sum(p^2) + sum(t^2) + dr)."""
    pred = pred_logits
    if apply_sigmoid:
        pred = pred.withColumn("values", F.transform("values", sigmoid))
    paired = paired_slabs(pred, truth).select(
        "run_id", "case_id", "channel",
        _sum(F.zip_with("values", "t", lambda p, t: p * t)).alias("spt"),
        _sum(F.transform("values", lambda p: p * p)).alias("spp"),
        _sum(F.transform("t", lambda t: t * t)).alias("stt"))
    per_channel = paired.groupBy("run_id", "case_id", "channel").agg(
        (1 - (2 * F.sum("spt") + nr) / (F.sum("spp") + F.sum("stt") + dr)).alias("loss"))
    return per_channel.groupBy("run_id", "case_id").agg(F.avg("loss").alias("loss"))


def batch_mean_dice(dice: DataFrame, batches: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, dice, n_batches): mean over batches of the batch's mean case Dice
    (0.0 for a batch without values), 0.0 when there is no batch. ``batches`` is
    (run_id, case_id, batch), ``runs`` lists every run to report."""
    means = case_means(dice)
    per_batch = (batches.join(means, ["run_id", "case_id"], "left")
                 .groupBy("run_id", "batch")
                 .agg(F.coalesce(F.avg("case_dice"), F.lit(0.0)).alias("batch_dice")))
    runs = runs.select("run_id").distinct()
    per_run = per_batch.groupBy("run_id").agg(F.avg("batch_dice").alias("dice"),
                                              F.count(F.lit(1)).alias("n_batches"))
    return runs.join(per_run, "run_id", "left").select(
        "run_id", F.coalesce("dice", F.lit(0.0)).alias("dice"),
        F.coalesce("n_batches", F.lit(0)).cast("long").alias("n_batches"))


def class_confusion(predicted: DataFrame, label_slabs: DataFrame, label_codes: DataFrame) -> DataFrame:
    """(run_id, true_class, predicted_class, n_voxels, share_of_true, share_of_predicted):
    all 16 pairs of classes of every run, counted over its labelled voxels.

    ``predicted`` holds merged label slabs per run (channel numbers), ``label_slabs`` the
    true codes. Codes outside a case's coding are left out. Voxels are counted where they
    lie; only counts are shuffled. A share is NULL when its total is 0."""
    truth = label_slabs.select("case_id", "z", "nx", "ny", F.col("labels").alias("codes"))
    pairs = (predicted.join(truth, ["case_id", "z", "nx", "ny"]).where(F.size("labels") == F.size("codes"))
             .select("run_id", coding_of(F.col("case_id")).alias("coding"),
                     F.inline(F.arrays_zip("labels", "codes")).alias("label", "code"))
             .groupBy("run_id", "coding", "label", "code").agg(F.count("*").alias("n")))
    classes = F.array(*[F.lit(name) for name in CLASS_NAMES])
    counts = (pairs.join(F.broadcast(label_codes.distinct()), ["coding", "code"])
              .where(F.col("class_name").isin(*CLASS_NAMES))
              .groupBy("run_id", F.col("class_name").alias("true_class"),
                       F.get(classes, F.col("label")).alias("predicted_class")).agg(F.sum("n").alias("n")))
    every = (counts.select("run_id").distinct().withColumn("true_class", F.explode(classes))
             .withColumn("predicted_class", F.explode(classes)))
    filled = every.join(counts, ["run_id", "true_class", "predicted_class"], "left").withColumn(
        "n_voxels", F.coalesce("n", F.lit(0)).cast("long"))

    def share(side: str):
        total = F.sum("n_voxels").over(Window.partitionBy("run_id", side))
        return F.when(total > 0, F.col("n_voxels") / total)

    return filled.select("run_id", "true_class", "predicted_class", "n_voxels",
                         share("true_class").alias("share_of_true"),
                         share("predicted_class").alias("share_of_predicted"))


def tune_thresholds(probabilities: DataFrame, truth: DataFrame, default: float,
                    candidates: Sequence[float] = tuple(round(0.05 * k, 2) for k in range(1, 20))) -> DataFrame:
    """(run_id, channel, threshold, n_cases, dice, dice_default, dice_held_out): per run and
    channel the candidate threshold (ascending, ``default`` among them) of the best mean Dice.

    Voxels are counted once, by how many candidates they reach, and all thresholds follow
    from these counts. A case's held-out Dice is taken at the threshold that is best for the
    run's other cases, whose sums are the run's sums less the case's own."""
    reached = F.coalesce(sum((F.col("p") >= c).cast("int") for c in candidates), F.lit(0))
    keys = ["run_id", "channel", "case_id"]
    levels = (paired_slabs(probabilities, truth).select(*keys, F.inline(F.arrays_zip("values", "t")).alias("p", "t"))
              .groupBy(*keys, reached.alias("level")).agg(F.count("*").alias("n"), F.sum("t").alias("hits")))

    def dice(k: int):
        on = F.col("level") >= k
        both, predicted = (F.sum(F.when(on, F.col(c)).otherwise(0)) for c in ("hits", "n"))
        return 2 * both / (predicted + F.sum("hits"))

    per_case = (levels.groupBy(*keys).agg(
        F.sum("hits").alias("on"), F.array(*[F.when(F.sum("hits") > 0, dice(k + 1)) for k in range(len(candidates))])
        .alias("dice")).where("on > 0").select(*keys, F.posexplode("dice").alias("k", "dice")))
    sums = per_case.groupBy("run_id", "channel", "k").agg(F.sum("dice").alias("total"), F.count("*").alias("n_cases"))
    mean = F.col("total") / F.col("n_cases")
    best = sums.groupBy("run_id", "channel").agg(
        F.max_by(F.struct("k", mean.alias("dice")), F.struct(F.round(mean, 9), -F.col("k"))).alias("best"),
        F.max("n_cases").alias("n_cases"),
        F.max(F.when(F.col("k") == list(candidates).index(default), mean)).alias("dice_default"))
    others = F.when(F.col("n_cases") > 1, F.round((F.col("total") - F.col("dice")) / (F.col("n_cases") - 1), 9))
    held_out = (per_case.join(sums, ["run_id", "channel", "k"]).where("n_cases > 1").groupBy(*keys)
                .agg(F.max_by("dice", F.struct(others, -F.col("k"))).alias("dice"))
                .groupBy("run_id", "channel").agg(F.avg("dice").alias("dice_held_out")))
    return best.join(held_out, ["run_id", "channel"], "left").select(
        "run_id", "channel", F.get(F.array(*[F.lit(c) for c in candidates]), F.col("best.k")).alias("threshold"),
        "n_cases", F.col("best.dice").alias("dice"), "dice_default", "dice_held_out")
