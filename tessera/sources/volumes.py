"""Image volumes held as slab tables, and their validation into voxel tables.

A slab is one axial slice of one modality of one case: ``nx * ny`` values with the
value at (x, y) at element ``x * ny + y``. Work stays on slabs (a few hundred rows
per case) for as long as possible; voxel rows (case_id, channel, x, y, z, value) are
produced by ``explode_slabs`` only where a job returns or joins voxels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import spread

# Image channel of each modality, in channel order.
MODALITY_CHANNELS = {"flair": 0, "t1": 1, "t1ce": 2, "t2": 3}
# Label coding of each case-id prefix.
CODING_OF_PREFIX = {"GLI": "decathlon", "GBX": "brats"}


def channel_of(modality: Column) -> Column:
    expr = None
    for name, channel in MODALITY_CHANNELS.items():
        expr = (F.when(modality == name, F.lit(channel)) if expr is None
                else expr.when(modality == name, F.lit(channel)))
    return expr


def coding_of(case_id: Column) -> Column:
    prefix = F.substring_index(case_id, "_", 1)
    expr = None
    for p, coding in CODING_OF_PREFIX.items():
        expr = (F.when(prefix == p, F.lit(coding)) if expr is None
                else expr.when(prefix == p, F.lit(coding)))
    return expr


def slab_headers(slabs: DataFrame, keys: list[str], values: str) -> DataFrame:
    """(keys..., nx, ny, length, conflict) per slab key; ``conflict`` is 1 when copies of the
    slab differ. Only sizes and hashes are shuffled, never the values.

    Hashes skip nulls, so the places of null elements are hashed beside them."""
    whole = F.struct("nx", "ny", values)
    hashes = {"_h1": F.xxhash64(whole), "_h2": F.hash(whole),
              "_h3": F.xxhash64(F.size(values), F.transform(values, lambda v: v.isNull()))}
    differing = F.greatest(*[(F.min(h) != F.max(h)).cast("int") for h in hashes])
    return (slabs.select(*keys, "nx", "ny", F.size(values).alias("length"), *[h.alias(n) for n, h in hashes.items()])
            .groupBy(*keys).agg(*[F.max(c).alias(c) for c in ("nx", "ny", "length")], differing.alias("conflict")))


def slabs_of_cases(slabs: DataFrame, cases: DataFrame, keys: list[str], values: str) -> DataFrame:
    """One row per slab key of the given cases, whose copies are all alike. Values are
    shuffled once."""
    return (spread(slabs.join(F.broadcast(cases), "case_id", "left_semi"), *keys).groupBy(*keys)
            .agg(*[F.any_value(c).alias(c) for c in ("nx", "ny", values)]))


def validate_image_slabs(scan_slabs: DataFrame, scan_grids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted slabs, rejected cases).

    accepted: case_id, modality, channel, z, nx, ny, pixels for cases that pass;
    rejected: case_id, reasons array<string>. A case is rejected when copies of a slab
    differ, a slab's length is not nx*ny, nx or ny disagree with its grid, a
    modality's slices are not exactly 0..nz-1, or it has no grid.
    """
    keys = ["case_id", "modality", "z"]
    grids = scan_grids.select("case_id", F.col("nx").alias("g_nx"), F.col("ny").alias("g_ny"),
                              F.col("nz").alias("g_nz"))
    checked = slab_headers(scan_slabs, keys, "pixels").join(grids, "case_id", "left")
    per_modality = checked.groupBy("case_id", "modality").agg(
        F.max("conflict").alias("conflict"),
        F.max((F.col("length") != F.col("nx") * F.col("ny")).cast("int")).alias("bad_length"),
        F.max(((F.col("nx") != F.col("g_nx")) | (F.col("ny") != F.col("g_ny"))).cast("int"))
        .alias("shape"),
        F.max(F.col("g_nz").isNull().cast("int")).alias("no_grid"),
        F.count(F.lit(1)).alias("n_z"), F.min("z").alias("z_lo"), F.max("z").alias("z_hi"),
        F.max("g_nz").alias("g_nz"))
    slices_bad = ((F.col("n_z") != F.col("g_nz")) | (F.col("z_lo") != 0)
                  | (F.col("z_hi") != F.col("g_nz") - 1))
    per_case = per_modality.groupBy("case_id").agg(
        F.max("conflict").alias("conflict"), F.max("bad_length").alias("bad_length"),
        F.max("shape").alias("shape"), F.max("no_grid").alias("no_grid"),
        F.max(F.coalesce(slices_bad, F.lit(False)).cast("int")).alias("slices"))
    reasons = F.filter(F.array(
        F.when(F.col("no_grid") == 1, F.lit("no grid row")),
        F.when(F.col("conflict") == 1, F.lit("differing slab copies")),
        F.when(F.col("bad_length") == 1, F.lit("slab length is not nx*ny")),
        F.when(F.col("shape") == 1, F.lit("nx or ny disagree with the grid")),
        F.when((F.col("no_grid") == 0) & (F.col("slices") == 1),
               F.lit("slices are not 0..nz-1"))), lambda r: r.isNotNull())
    verdict = per_case.select("case_id", reasons.alias("reasons"))
    rejected = verdict.where(F.size("reasons") > 0)
    accepted_cases = verdict.where(F.size("reasons") == 0).select("case_id")
    accepted = (slabs_of_cases(scan_slabs, accepted_cases, keys, "pixels")
                .select("case_id", "modality", channel_of(F.col("modality")).alias("channel"),
                        "z", "nx", "ny", "pixels"))
    return accepted, rejected


def validate_label_slabs(label_slabs: DataFrame, scan_grids: DataFrame | None = None
                         ) -> tuple[DataFrame, DataFrame]:
    """(accepted label slabs, rejected cases) for label slabs.

    Copies that differ reject the case; with ``scan_grids`` given, so do a slab length
    other than nx*ny, nx or ny disagreeing with the grid, a slice outside 0..nz-1 and
    a missing grid. Missing label slices are allowed (their voxels are absent).
    """
    slabs = slab_headers(label_slabs, ["case_id", "z"], "labels")
    checks = [F.max("conflict").alias("conflict")]
    if scan_grids is not None:
        slabs_g = slabs.join(scan_grids.select("case_id", F.col("nx").alias("g_nx"),
                                               F.col("ny").alias("g_ny"),
                                               F.col("nz").alias("g_nz")), "case_id", "left")
        checks += [
            F.max(F.col("g_nz").isNull().cast("int")).alias("no_grid"),
            F.max((F.col("length") != F.col("nx") * F.col("ny")).cast("int")).alias("bad_length"),
            F.max(((F.col("nx") != F.col("g_nx")) | (F.col("ny") != F.col("g_ny"))
                   | (F.col("z") < 0) | (F.col("z") >= F.col("g_nz"))).cast("int")).alias("shape")]
    else:
        slabs_g = slabs
    per_case = slabs_g.groupBy("case_id").agg(*checks)
    names = {"no_grid": "no grid row", "conflict": "differing slab copies",
             "bad_length": "slab length is not nx*ny", "shape": "slab disagrees with the grid"}
    reasons = F.filter(F.array(*[F.when(F.coalesce(F.col(c), F.lit(0)) == 1, F.lit(names[c]))
                                 for c in per_case.columns if c != "case_id"]),
                       lambda r: r.isNotNull())
    verdict = per_case.select("case_id", reasons.alias("reasons"))
    accepted = slabs_of_cases(label_slabs, verdict.where(F.size("reasons") == 0), ["case_id", "z"], "labels")
    return accepted, verdict.where(F.size("reasons") > 0)


def explode_slabs(slabs: DataFrame, values: str, keys: list[str], out: str = "value",
                  cast: str | None = "double") -> DataFrame:
    """Voxel rows (keys..., x, y, z, out) from slab rows; element i is x = i div ny,
    y = i mod ny."""
    exploded = slabs.select(*keys, "z", "ny", F.posexplode(values).alias("_i", "_v"))
    value = F.col("_v").cast(cast) if cast else F.col("_v")
    return exploded.select(
        *keys, F.expr("cast(_i div ny as int)").alias("x"),
        (F.col("_i") % F.col("ny")).cast("int").alias("y"), "z", value.alias(out))
