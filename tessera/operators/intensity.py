"""Image intensities on slab frames (case_id, channel, z, nx, ny, values).

Statistics are aggregated from exploded values with map-side partial aggregation, so
no voxel row is shuffled; the per-group results (one row per case and channel) are
joined back to the slabs and applied element-wise inside each slab.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.draws import uniform

DEFAULT_MODALITIES = ("flair", "t1", "t1ce", "t2")


def image_slabs(accepted: DataFrame, modalities: Sequence[str] | None = None) -> DataFrame:
    """Slab frame from validated image slabs. With ``modalities`` the channel is the
    position in that list and cases lacking any listed modality are left out;
    otherwise channels follow flair 0, t1 1, t1ce 2, t2 3."""
    if modalities is None:
        return accepted.select("case_id", "channel", "z", "nx", "ny",
                               F.col("pixels").cast("array<double>").alias("values"))
    mods = list(modalities)
    position = None
    for i, m in enumerate(mods):
        position = (F.when(F.col("modality") == m, F.lit(i)) if position is None
                    else position.when(F.col("modality") == m, F.lit(i)))
    chosen = accepted.where(F.col("modality").isin(mods))
    complete = (chosen.groupBy("case_id").agg(F.countDistinct("modality").alias("n"))
                .where(F.col("n") == len(mods)).select("case_id"))
    return chosen.join(F.broadcast(complete), "case_id", "left_semi").select(
        "case_id", position.alias("channel"), "z", "nx", "ny",
        F.col("pixels").cast("array<double>").alias("values"))


def _valid(v):
    return ~F.isnan(v)


def volume_profile(slabs: DataFrame) -> DataFrame:
    """(case_id, channel, nx, ny, nz, n_voxels, n_nan, n_zero, lo, hi) per case and
    channel, computed per slab without exploding voxels."""
    per_slab = slabs.select(
        "case_id", "channel", "z", "ny", F.size("values").alias("n"),
        F.size(F.filter("values", lambda v: F.isnan(v))).alias("n_nan"),
        F.size(F.filter("values", lambda v: v == 0)).alias("n_zero"),
        F.array_min(F.filter("values", _valid)).alias("lo"),
        F.array_max(F.filter("values", _valid)).alias("hi"))
    max_x = F.expr("(n - 1) div ny")
    max_y = F.when(F.col("n") >= F.col("ny"), F.col("ny") - 1).otherwise(F.col("n") - 1)
    return per_slab.where(F.col("n") > 0).groupBy("case_id", "channel").agg(
        (F.max(max_x) + 1).cast("int").alias("nx"), (F.max(max_y) + 1).cast("int").alias("ny"),
        (F.max("z") + 1).cast("int").alias("nz"), F.sum("n").cast("long").alias("n_voxels"),
        F.sum("n_nan").cast("long").alias("n_nan"), F.sum("n_zero").cast("long").alias("n_zero"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def minmax_scale(slabs: DataFrame, by: Sequence[str] = ("case_id", "channel")) -> DataFrame:
    """(v - min) / (max - min) per group of ``by`` over non-NaN values; 0 when the
    group is constant; NaN stays NaN."""
    by = list(by)
    stats = slabs.groupBy(*by).agg(
        F.min(F.array_min(F.filter("values", _valid))).alias("_lo"),
        F.max(F.array_max(F.filter("values", _valid))).alias("_hi"))
    joined = slabs.join(stats if "z" in by else F.broadcast(stats), by)
    scaled = F.transform("values", lambda v: F.when(F.isnan(v), v)
                         .when(F.col("_hi") == F.col("_lo"), F.lit(0.0))
                         .otherwise((v - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))))
    return joined.withColumn("values", scaled).drop("_lo", "_hi")


def zscore_nonzero(slabs: DataFrame) -> DataFrame:
    """Standardise values that are neither 0 nor NaN per case and channel (population
    deviation, 1 when it is 0); zeros and NaN stay."""
    values = slabs.select("case_id", "channel", F.explode("values").alias("v")) \
        .where(~F.isnan("v") & (F.col("v") != 0))
    stats = values.groupBy("case_id", "channel").agg(
        F.avg("v").alias("_mean"), F.stddev_pop("v").alias("_sd"))
    joined = slabs.join(F.broadcast(stats), ["case_id", "channel"], "left")
    sd = F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd"))
    scaled = F.transform("values", lambda v: F.when(F.isnan(v) | (v == 0), v)
                         .otherwise((v - F.col("_mean")) / sd))
    return joined.withColumn("values", scaled).drop("_mean", "_sd")


def jitter_intensity(slabs: DataFrame, scale: float = 0.1, shift: float = 0.1,
                     seed: int = 0) -> DataFrame:
    """v * (1 + a) + b with a in [-scale, scale] and b in [-shift, shift], drawn once
    per case."""
    a = (uniform(seed, F.col("case_id"), "scale") * 2 - 1) * scale
    b = (uniform(seed, F.col("case_id"), "shift") * 2 - 1) * shift
    drawn = slabs.withColumn("_a", a).withColumn("_b", b)
    return drawn.withColumn("values", F.transform(
        "values", lambda v: v * (1 + F.col("_a")) + F.col("_b"))).drop("_a", "_b")


# Quantiles reported by ``intensity_quantiles``.
QUANTILES = (0.01, 0.5, 0.99)


def intensity_quantiles(slabs: DataFrame, quantiles: Sequence[float] = QUANTILES,
                        accuracy: int = 10000) -> DataFrame:
    """(case_id, channel, q, value): approximate percentiles of values that are
    neither 0 nor NaN (rank error at most 1/accuracy of the group size)."""
    values = slabs.select("case_id", "channel", F.explode("values").alias("v")) \
        .where(~F.isnan("v") & (F.col("v") != 0))
    qs = [float(q) for q in quantiles]
    per_group = values.groupBy("case_id", "channel").agg(
        F.percentile_approx("v", qs, accuracy).alias("vals"))
    return per_group.select("case_id", "channel", F.posexplode("vals").alias("i", "value")) \
        .select("case_id", "channel", F.element_at(F.array(*[F.lit(q) for q in qs]),
                                                   F.col("i") + 1).alias("q"), "value")


# ---- the same normalisations on voxel frames (after geometry has moved voxels) -----

def zscore_voxels(voxels: DataFrame) -> DataFrame:
    """``zscore_nonzero`` on (case_id, channel, x, y, z, value) rows."""
    valid = ~F.isnan("value") & (F.col("value") != 0)
    stats = voxels.where(valid).groupBy("case_id", "channel").agg(
        F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd"))
    sd = F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd"))
    joined = voxels.join(F.broadcast(stats), ["case_id", "channel"], "left")
    return joined.withColumn("value", F.when(valid, (F.col("value") - F.col("_mean")) / sd)
                             .otherwise(F.col("value"))).select(voxels.columns)


def jitter_voxels(voxels: DataFrame, scale: float = 0.1, shift: float = 0.1, seed: int = 0) -> DataFrame:
    """``jitter_intensity`` on voxel rows."""
    a = (uniform(seed, F.col("case_id"), "scale") * 2 - 1) * scale
    b = (uniform(seed, F.col("case_id"), "shift") * 2 - 1) * shift
    return voxels.withColumn("value", F.col("value") * (1 + a) + b)
