"""Lesions, boundary distances and tumour volumes against plain Python."""

import math
import os
from itertools import product

import numpy as np
import pytest

from tessera.operators import lesions, volumetry
from tessera.plans import volume_jobs

SLABS = "case_id string, channel int, z int, nx int, ny int, values array<double>"


def flood_fill(mask, other):
    left, found = {tuple(int(i) for i in v) for v in np.argwhere(mask)}, set()
    while left:
        start = min(left)
        group, waiting = {start}, [start]
        left.discard(start)
        while waiting:
            at = waiting.pop()
            for step in product((-1, 0, 1), repeat=3):
                near = tuple(a + b for a, b in zip(at, step, strict=True))
                if near in left:
                    left.discard(near)
                    group.add(near)
                    waiting.append(near)
        found.add((*start, len(group), sum(bool(other[v]) for v in group)))
    return found


def all_pairs(a, b, spacing):
    def edge(mask):
        on = {tuple(v) for v in np.argwhere(mask)}
        steps = [(1, 0, 0), (-1, 0, 0), (0, 1, 0), (0, -1, 0), (0, 0, 1), (0, 0, -1)]
        return [v for v in on if any(tuple(np.add(v, s)) not in on for s in steps)]

    sides = edge(a), edge(b)
    if not all(sides):
        return None
    ways = [[min(math.dist(np.multiply(v, spacing), np.multiply(w, spacing)) for w in sides[1 - k]) for v in sides[k]]
            for k in (0, 1)]

    def percentile(values):
        values, at = sorted(values), 0.95 * (len(values) - 1)
        low = math.floor(at)
        return values[low] + (at - low) * (values[min(low + 1, len(values) - 1)] - values[low])

    return max(map(percentile, ways)), sum(map(sum, ways)) / sum(map(len, ways))


@pytest.mark.parametrize("seed, share", [(k, s) for k in range(6) for s in (0.05, 0.15, 0.5)])
def test_lesions_and_distances_of_random_masks(seed, share):
    rng = np.random.default_rng(seed)
    shape = tuple(rng.integers(1, 9, 3))
    a, b = rng.random(shape) < share, rng.random(shape) < share
    got = lesions.connected_lesions(a, b)
    assert {tuple(r) for r in got.tolist()} == flood_fill(a, b) and len(got) == len(flood_fill(a, b))
    spacing = (1.0, 0.9375, 2.5)
    expected = all_pairs(a, b, spacing)
    got = lesions.distances_between(a, b, spacing)
    assert got == (None if expected is None else pytest.approx(expected))
    if a.any():
        assert lesions.distances_between(a, a, spacing) == (0.0, 0.0)


def test_a_winding_lesion_is_one():
    mask = np.zeros((15, 15, 3), bool)
    mask[::2, :, 1] = True
    mask[1::4, -1, 1] = mask[3::4, 0, 1] = True
    assert lesions.connected_lesions(mask, mask).tolist() == [[0, 0, 1, mask.sum(), mask.sum()]]


def test_missing_slices_part_lesions_and_sums_hold(spark):
    on = [1.0, 1.0, 0.0, 1.0]
    pred = spark.createDataFrame([("reg-a", "GLI_1", 0, z, 2, 2, on) for z in range(4)], "run_id string, " + SLABS)
    truth = spark.createDataFrame([("GLI_1", 0, z, 2, 2, [0.0, 1.0, 0.0, 0.0]) for z in (0, 2, 3)], SLABS)
    got = {tuple(r)[3:] for r in lesions.lesion_report(pred, truth).collect()}
    assert got == {("prediction", 0, 0, 0, 3, 1), ("prediction", 0, 0, 2, 6, 2),
                   ("truth", 0, 1, 0, 1, 1), ("truth", 0, 1, 2, 2, 2)}


def test_volumes_need_every_label_slice(spark):
    affine = [0.0, -2.0, 0.0, 9.0, 1.0, 0.0, 0.0, 9.0, 0.0, 0.0, 5.0, 9.0, 0.0, 0.0, 0.0, 1.0]
    grids = spark.createDataFrame([("GLI_1", 2, 1, 2, affine), ("GLI_2", 2, 1, 2, affine), ("GLI_3", 2, 1, 2, None)],
                                  "case_id string, nx int, ny int, nz int, affine array<double>")
    pred = spark.createDataFrame([("reg-a", f"GLI_{k}", 1, z, 2, 1, [1.0, 0.0]) for k in (1, 2, 3) for z in (0, 1)],
                                 "run_id string, " + SLABS)
    truth = spark.createDataFrame([("GLI_1", 1, 0, 2, 1, [1.0, 1.0]), ("GLI_1", 1, 1, 2, 1, [1.0, 0.0]),
                                   ("GLI_2", 1, 1, 2, 1, [1.0, 0.0])], SLABS)
    got = {r.case_id: (r.region, r.predicted_ml, r.true_ml, r.difference_ml)
           for r in volumetry.tumour_volumes(pred, truth, grids).collect()}
    assert got == {"GLI_1": ("WT", 0.02, pytest.approx(0.03), pytest.approx(-0.01)), "GLI_2": ("WT", 0.02, None, None)}


def test_reports_of_both_kinds_of_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    report = volume_jobs.lesion_report(spark, folder).groupBy("run_id", "case_id", "channel").pivot(
        "source", ["truth", "prediction"]).sum("n_voxels", "n_overlap").collect()
    dice = {(r.run_id, r.case_id, r.channel): r.dice for r in volume_jobs.dice_per_case(spark, folder).collect()}
    assert report
    for r in report:
        true, common = r["truth_sum(n_voxels)"], r["truth_sum(n_overlap)"]
        assert (common or 0) == (r["prediction_sum(n_overlap)"] or 0)
        if true:
            assert dice[r.run_id, r.case_id, r.channel] == pytest.approx(2 * common / (true + (r["prediction_sum(n_voxels)"] or 0)))
    distances = volume_jobs.boundary_distances(spark, folder).collect()
    assert {r.run_id[:3] for r in distances} == {"reg", "cls"} and any(r.hd95 for r in distances)
    assert {r.run_id[:3] for r in volume_jobs.tumour_volumes(spark, folder).collect()} == {"reg", "cls"}
