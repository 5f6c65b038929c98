"""How predicted and true masks meet."""

from pyspark.sql import functions as F

from tessera.operators import evaluation


def test_true_masks_are_not_sent_to_every_executor(spark, tmp_path):
    """A file of empty masks is tiny, whatever it holds."""
    rows = [("a", 0, z, 4, 5, [0.0] * 20) for z in range(6)]
    (spark.createDataFrame(rows, "case_id string, channel int, z int, nx int, ny int, values array<double>")
     .write.parquet(f"{tmp_path}/masks"))
    masks = spark.read.parquet(f"{tmp_path}/masks")
    paired = evaluation.paired_slabs(masks.withColumn("run_id", F.lit("r")), masks)
    assert paired.count() == 6
    assert "BroadcastHashJoin" not in paired._jdf.queryExecution().executedPlan().toString()
