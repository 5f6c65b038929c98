"""Live training history: epoch history and record epochs kept up to date as
training logs stream in.

Spark's keyed state holds the distinct log rows of every run and epoch. A micro-batch
hands on only the epochs that it adds rows to, each with all its rows, and their new
history is written to a folder named by the batch id; the newest batch of an epoch
counts. Late and replayed rows simply change an epoch once more, so the tables always
equal the batch jobs over everything received. A micro-batch repeated after a stop
rewrites its folder with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import training_logs

HISTORY_SCHEMA = ("epoch int, loss double, dice double, tc double, wt double, et double, val_loss double, "
                  "seconds double, batch long, run_id string")


def changed_epochs(metrics_stream: DataFrame) -> DataFrame:
    """(run_id, epoch, rows): all distinct log rows of each epoch that a micro-batch adds to."""
    return metrics_stream.groupBy("run_id", "epoch").agg(
        F.collect_set(F.struct("step", "name", "value", "logged_at")).alias("rows"))


def history_updater(spark: SparkSession, out: str):
    """The foreachBatch function maintaining ``history`` and ``best_epochs`` under ``out``."""

    def update(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out}/history/batch={batch_id}"
        history = training_logs.epoch_history(batch.select("run_id", "epoch", F.inline("rows")))
        history.write.mode("overwrite").partitionBy("run_id").parquet(folder)
        runs = read_history(spark, out, batch_id).select("run_id").distinct()
        touched = read_history(spark, out).join(F.broadcast(runs), "run_id", "left_semi")
        (training_logs.best_epochs(touched).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(f"{out}/best_epochs"))

    return update


def run_stream(spark: SparkSession, metrics_stream: DataFrame, out: str,
               available_now: bool = True):
    """Start the stream; with ``available_now`` it processes what is there and stops."""
    writer = (changed_epochs(metrics_stream).writeStream.outputMode("update")
              .foreachBatch(history_updater(spark, out))
              .option("checkpointLocation", f"{out}/_progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_history(spark: SparkSession, out: str, batch_id: int | None = None) -> DataFrame:
    """The history as it stands, or only the epochs that one micro-batch changed."""
    columns = ["loss", "dice", "tc", "wt", "et", "val_loss", "seconds"]
    written = spark.read.schema(HISTORY_SCHEMA).parquet(f"{out}/history")
    if batch_id is not None:
        written = written.where(F.col("batch") == batch_id)
    return (written.groupBy("run_id", "epoch").agg(F.max_by(F.struct(*columns), "batch").alias("newest"))
            .select("run_id", "epoch", *[f"newest.{c}" for c in columns]))
