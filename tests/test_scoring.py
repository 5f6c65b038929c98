"""Tiles, networks and the way back to the original grid against plain NumPy."""

import os

import numpy as np
import pytest
from tessera.operators.network import Network
from tessera.plans import scoring_jobs

SLABS = "case_id string, channel int, z int, nx int, ny int, values array<double>"


def slabs_of(spark, volumes):
    """Slab rows of {case: array (channel, x, y, z)}."""
    return spark.createDataFrame(
        [(case, c, z, v.shape[1], v.shape[2], v[c, :, :, z].reshape(-1).tolist())
         for case, v in volumes.items() for c in range(v.shape[0]) for z in range(v.shape[3])], SLABS).repartition(3)


def volumes_of(slabs):
    found = {}
    for r in slabs.collect():
        found.setdefault(r.case_id, {})[r.channel, r.z] = np.array(r["values"]).reshape(r.nx, r.ny)
    return {case: np.stack([np.stack([p[c, z] for z in range(1 + max(k[1] for k in p))], -1)
                            for c in range(1 + max(k[0] for k in p))]) for case, p in found.items()}


def grids_of(spark, volumes):
    return spark.createDataFrame([(c, *v.shape[1:]) for c, v in volumes.items()],
                                 "case_id string, nx int, ny int, nz int")


def plain_network(layers, tile):
    """Every output voxel as its own sum over the 27 neighbours of each input channel."""
    for number, (weights, biases) in enumerate(layers, 1):
        out = np.zeros((len(biases), *tile.shape[1:]))
        for o, x, y, z in np.ndindex(*out.shape):
            total = biases[o]
            for c, i, j, k in np.ndindex(tile.shape[0], 3, 3, 3):
                at = (x + i - 1, y + j - 1, z + k - 1)
                if all(0 <= a < n for a, n in zip(at, tile.shape[1:], strict=True)):
                    total += weights[o][27 * c + 9 * i + 3 * j + k] * tile[(c, *at)]
            out[o, x, y, z] = total if number == len(layers) else max(total, 0.0)
        tile = out
    return tile


def test_network_without_a_channel_is_refused(spark):
    table = spark.createDataFrame([(1, 1, 0.0, [0.0] * 27)], "layer int, channel int, bias double, weights array<double>")
    with pytest.raises(ValueError, match="layer 1"):
        Network.from_table(table)


def back_to_original(prepared, shape, affine):
    """Linear sampling at the original spacing along each prepared axis, then flips and axes."""
    matrix = np.array(affine).reshape(4, 4)[:3, :3]
    world = np.abs(matrix).argmax(0)
    spacing = np.sqrt((matrix ** 2).sum(0))
    for j in range(3):
        k = world[j]
        n = prepared.shape[k + 1]
        at = np.minimum(np.arange(shape[j]) * spacing[j], n - 1)
        low = np.floor(at).astype(int)
        part = (at - low).reshape([-1 if a == k + 1 else 1 for a in range(4)])
        prepared = (np.take(prepared, low, k + 1) * (1 - part)
                    + np.take(prepared, np.minimum(low + 1, n - 1), k + 1) * part)
    prepared = prepared.transpose(0, *(world + 1))
    for j in range(3):
        if matrix[world[j], j] < 0:
            prepared = np.flip(prepared, j + 1)
    return prepared


def test_scored_cases_cover_their_original_grid(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    sizes = {r.case_id: 3 * r.nx * r.ny * r.nz for r in spark.read.parquet(f"{folder}/scan_grids.parquet").collect()}
    counts = {r.case_id: r["count"] for r in scoring_jobs.restore_geometry(spark, folder).groupBy("case_id").count().collect()}
    assert counts and all(sizes[case] == n for case, n in counts.items())
    whole = [r.dice for r in scoring_jobs.evaluate_on_original_grid(spark, folder).where("channel = 1").collect()]
    assert whole and min(whole) > 0.8
