"""Training logs: per-epoch history, record epochs and a per-run summary.

A run's epochs are few (hundreds), so per-run windows are small; the step-level
deduplication before them is a partial-then-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Metric names and the history column each becomes.
HISTORY_COLUMNS = {
    "loss": "loss",
    "val_mean_dice": "dice",
    "val_dice_tc": "tc",
    "val_dice_wt": "wt",
    "val_dice_et": "et",
    "val_loss": "val_loss",
    "epoch_seconds": "seconds",
}


def metric_values(metrics: DataFrame) -> DataFrame:
    """One value per (run_id, epoch, step, name): among copies the latest logged_at
    wins, then the larger value."""
    return metrics.groupBy("run_id", "epoch", "step", "name").agg(
        F.max_by("value", F.struct("logged_at", "value")).alias("value"))


def epoch_history(metrics: DataFrame) -> DataFrame:
    """(run_id, epoch, loss, dice, tc, wt, et, val_loss, seconds): the mean step loss
    of each epoch (NaN if any step is NaN) beside that epoch's validation values and
    time, NULL where not logged."""
    values = metric_values(metrics)
    names = list(HISTORY_COLUMNS)
    wide = (values.where(F.col("name").isin(names)).groupBy("run_id", "epoch")
            .pivot("name", names).agg(F.avg("value")))
    epochs = values.select("run_id", "epoch").distinct()
    history = epochs.join(wide, ["run_id", "epoch"], "left")
    return history.select("run_id", "epoch",
                          *[F.col(n).cast("double").alias(c) for n, c in HISTORY_COLUMNS.items()])


def best_epochs(history: DataFrame) -> DataFrame:
    """(run_id, epoch, dice, elapsed, is_best): epochs whose dice beats every earlier
    dice (starting from -1); elapsed sums seconds up to the epoch; is_best marks the
    last record, so the earliest epoch wins a tie."""
    ordered = Window.partitionBy("run_id").orderBy("epoch")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = history.select(
        "run_id", "epoch", "dice",
        F.coalesce(F.max("dice").over(before), F.lit(-1.0)).alias("_best_before"),
        F.sum(F.coalesce("seconds", F.lit(0.0))).over(upto).alias("elapsed"))
    records = walked.where(F.col("dice").isNotNull() & (F.col("dice") > F.col("_best_before")))
    last = F.max("epoch").over(Window.partitionBy("run_id"))
    return records.select("run_id", "epoch", "dice", "elapsed",
                          (F.col("epoch") == last).alias("is_best"))


def training_run_report(metrics: DataFrame) -> DataFrame:
    """(run_id, n_epochs, last_epoch, final_loss, best_dice, best_epoch,
    total_seconds, n_nan_steps) per run."""
    history = epoch_history(metrics)
    per_run = history.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_epochs"),
        F.max("epoch").alias("last_epoch"),
        F.max_by("loss", "epoch").alias("final_loss"),
        F.sum("seconds").alias("total_seconds"))
    best = best_epochs(history).where("is_best").select(
        "run_id", F.col("dice").alias("best_dice"), F.col("epoch").alias("best_epoch"))
    nan_steps = (metric_values(metrics).where((F.col("name") == "loss") & F.isnan("value"))
                 .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_nan_steps")))
    return (per_run.join(best, "run_id", "left").join(nan_steps, "run_id", "left")
            .select("run_id", "n_epochs", "last_epoch", "final_loss", "best_dice", "best_epoch",
                    "total_seconds",
                    F.coalesce("n_nan_steps", F.lit(0)).cast("long").alias("n_nan_steps")))
