"""Model outputs to masks, on slab frames (run_id, case_id, channel, z, nx, ny, values).

Sigmoid masks are element-wise. Softmax masks need all channels of a voxel: the
channel slabs of one (run, case, z) are grouped (a handful of arrays) and combined
element by element, so no per-voxel shuffle happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import spread


def logit_slabs(logits: DataFrame, kind: str | None = None) -> DataFrame:
    """Logit slabs as doubles; ``kind`` 'reg' or 'cls' keeps runs named '<kind>-...'."""
    frame = logits if kind is None else logits.where(F.col("run_id").startswith(f"{kind}-"))
    return frame.select("run_id", "case_id", "channel", "z", "nx", "ny",
                        F.col("values").cast("array<double>").alias("values"))


def sigmoid(v):
    return 1.0 / (1.0 + F.exp(-v))


def sigmoid_masks(slabs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """1.0 where sigmoid(v) >= threshold, else 0.0; NaN is off."""
    return slabs.withColumn("values", F.transform(
        "values", lambda v: F.when(F.isnan(v), F.lit(0.0))
        .when(sigmoid(v) >= threshold, F.lit(1.0)).otherwise(F.lit(0.0))))


def _by_voxel_group(slabs: DataFrame) -> DataFrame:
    return spread(slabs, "run_id", "case_id", "z").groupBy("run_id", "case_id", "z", "nx", "ny").agg(
        F.array_sort(F.collect_list(F.struct("channel", "values"))).alias("ch"))


def softmax(slabs: DataFrame) -> DataFrame:
    """Slabs with each voxel's softmax over channels; NULL everywhere in a voxel with a
    NaN or missing logit."""
    grouped = _by_voxel_group(slabs)
    n = F.size(F.element_at("ch", 1)["values"])

    def per_voxel(i):
        vals = F.transform("ch", lambda c: F.get(c["values"], i))
        top = F.array_max(vals)
        total = F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + F.exp(v - top))
        bad = F.exists(vals, lambda v: F.isnan(v) | v.isNull())
        return F.transform(vals, lambda v: F.when(~bad, F.exp(v - top) / total))

    per = grouped.withColumn("_p", F.transform(F.sequence(F.lit(0), n - 1), per_voxel))
    channels = per.select("run_id", "case_id", "z", "nx", "ny", "_p",
                          F.posexplode(F.transform("ch", lambda c: c["channel"])).alias("k", "channel"))
    return channels.select("run_id", "case_id", "channel", "z", "nx", "ny",
                           F.transform("_p", lambda p: F.get(p, F.col("k"))).alias("values"))


def softmax_masks(slabs: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Per voxel softmax over channels; 1.0 where the probability is >= threshold.
    Several channels may be on; a voxel with any NaN logit is off everywhere."""
    return softmax(slabs).withColumn("values", F.transform(
        "values", lambda p: F.when(p >= threshold, F.lit(1.0)).otherwise(F.lit(0.0))))


def merge_masks(masks: DataFrame, codes: Sequence[int] = (0, 1, 2, 3)) -> DataFrame:
    """(run_id, case_id, z, nx, ny, labels): per voxel the code of the highest channel
    whose mask is on, 0 when none is."""
    code_array = F.array(*[F.lit(int(c)) for c in codes])
    grouped = _by_voxel_group(masks)
    n = F.size(F.element_at("ch", 1)["values"])
    label = lambda i: F.aggregate(
        "ch", F.lit(0),
        lambda acc, c: F.when(F.get(c["values"], i) == 1.0,
                              F.get(code_array, c["channel"])).otherwise(acc))
    return grouped.select("run_id", "case_id", "z", "nx", "ny",
                          F.transform(F.sequence(F.lit(0), n - 1), label).alias("labels"))
