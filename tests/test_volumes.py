"""Volume operators on tiny hand-made volumes with known answers, and geometric laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators import (evaluation, intensity, labels, masks,
                               training_logs)
from tessera.sources.volumes import explode_slabs

CODES = [("decathlon", 0, "background"), ("decathlon", 1, "edema"), ("decathlon", 2, "enhancing"),
         ("decathlon", 3, "necrotic"), ("brats", 0, "background"), ("brats", 1, "necrotic"),
         ("brats", 2, "edema"), ("brats", 4, "enhancing")]


def _slabs_2x2x2(values):
    """Slabs of a 2x2x2 volume listed by voxel index 4x + 2y + z."""
    out = []
    for z in range(2):
        out.append((z, [values[4 * x + 2 * y + z] for x in range(2) for y in range(2)]))
    return out


def _label_frame(spark, cases):
    rows = [(case, z, 2, 2, arr) for case, vals in cases.items() for z, arr in _slabs_2x2x2(vals)]
    return spark.createDataFrame(rows, "case_id string, z int, nx int, ny int, labels array<int>")


@pytest.fixture(scope="module")
def codes(spark):
    return spark.createDataFrame(CODES, "coding string, code int, class_name string")


@pytest.fixture(scope="module")
def dice_rows(spark, codes):
    truth = labels.region_slabs(_label_frame(spark, {"GLI_c1": [0, 1, 2, 3, 2, 0, 0, 0],
                                                     "GLI_c2": [1, 1, 0, 0, 0, 0, 0, 0]}), codes)
    pred = labels.region_slabs(_label_frame(spark, {"GLI_c1": [0, 1, 2, 1, 0, 1, 0, 0],
                                                    "GLI_c2": [1, 2, 0, 0, 0, 0, 0, 0]}), codes) \
        .withColumn("run_id", F.lit("reg-test"))
    return pred, truth, evaluation.dice_per_case(pred, truth)


def test_dice_per_case(dice_rows):
    _, _, dice = dice_rows
    got = {(r.case_id, r.channel): r.dice for r in dice.collect()}
    assert got[("GLI_c1", 0)] == pytest.approx(0.5)
    assert got[("GLI_c1", 1)] == pytest.approx(0.75)
    assert got[("GLI_c1", 2)] == pytest.approx(2 / 3)
    assert got[("GLI_c2", 0)] is None and got[("GLI_c2", 2)] is None
    assert got[("GLI_c2", 1)] == pytest.approx(1.0)


def test_dice_per_class_and_overall(dice_rows):
    _, _, dice = dice_rows
    per_class = {r.channel: (r.dice, r.n_cases) for r in evaluation.dice_per_class(dice).collect()}
    assert per_class[0][0] == pytest.approx(0.5) and per_class[0][1] == 1
    assert per_class[1][0] == pytest.approx(0.875) and per_class[1][1] == 2
    assert per_class[2][0] == pytest.approx(2 / 3)
    overall = evaluation.dice_overall(dice).first()
    assert overall.dice == pytest.approx(0.819444, abs=1e-6) and overall.n_cases == 2


def test_soft_dice_loss_on_masks(dice_rows):
    pred, truth, _ = dice_rows
    loss = {r.case_id: r.loss for r in evaluation.soft_dice_loss(pred, truth, False, 0.0).collect()}
    assert loss["GLI_c1"] == pytest.approx(0.361113, abs=1e-6)


def test_nested_regions(spark, codes):
    frame = _label_frame(spark, {"GLI_a": [0, 1, 2, 3, 2, 1, 0, 3], "GBX_b": [0, 1, 2, 4, 4, 2, 1, 7]})
    voxels = explode_slabs(labels.region_slabs(frame, codes), "values", ["case_id", "channel"])
    wide = voxels.groupBy("case_id", "x", "y", "z").pivot("channel", [0, 1, 2]).agg(F.first("value"))
    for r in wide.collect():
        assert r["2"] <= r["0"] <= r["1"]
    gbx = {(r.x, r.y, r.z): (r["0"], r["1"], r["2"]) for r in wide.where("case_id = 'GBX_b'").collect()}
    assert gbx[(1, 1, 1)] == (0.0, 0.0, 0.0)  # stray code 7 counts as background
    assert gbx[(0, 1, 1)] == (1.0, 1.0, 1.0)  # brats 4 is enhancing


def _image(spark, values, case="GLI_x", channel=0):
    rows = [(case, channel, z, 2, 2, [float(v) for v in arr]) for z, arr in _slabs_2x2x2(values)]
    return spark.createDataFrame(rows, "case_id string, channel int, z int, nx int, ny int, values array<double>")


def _values(slabs):
    vox = explode_slabs(slabs, "values", ["case_id", "channel"]).collect()
    return [v for _, v in sorted(((4 * r.x + 2 * r.y + r.z), r.value) for r in vox)]


def test_minmax_and_zscore(spark):
    img = _image(spark, [0, 2, 4, 4, 6, 0, 0, 0])
    assert _values(intensity.minmax_scale(img)) == pytest.approx([0, 1 / 3, 2 / 3, 2 / 3, 1, 0, 0, 0])
    assert _values(intensity.zscore_nonzero(img)) == pytest.approx(
        [0, -1.414214, 0, 0, 1.414214, 0, 0, 0], abs=1e-6)


def test_minmax_keeps_nan_and_constant_groups(spark):
    img = _image(spark, [3, 3, float("nan"), 3, 3, 3, 3, 3])
    got = _values(intensity.minmax_scale(img))
    assert np.isnan(got[2]) and [v for i, v in enumerate(got) if i != 2] == [0.0] * 7


def _line(spark, values, axis="x"):
    """A volume that is a line along one axis."""
    rows = [("GLI_l", 0, i if axis == "x" else 0, 0, 0, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "case_id string, channel int, x int, y int, z int, value double")


def test_mask_thresholds(spark):
    logits = spark.createDataFrame(
        [("cls-a", "GBX_1", c, 0, 1, 2, [0.0, float("nan") if c == 1 else 0.0]) for c in range(4)],
        "run_id string, case_id string, channel int, z int, nx int, ny int, values array<double>")
    soft = {r.channel: r.values for r in masks.softmax_masks(logits).collect()}
    assert all(soft[c] == [1.0, 0.0] for c in range(4))
    sig = masks.sigmoid_masks(logits.where("channel = 0")).first().values
    assert sig == [1.0, 1.0]
    nan = masks.sigmoid_masks(logits.where("channel = 1")).first().values
    assert nan == [1.0, 0.0]


def test_best_epochs(spark):
    history = spark.createDataFrame([("r", e, d, 10.0) for e, d in zip(range(1, 5), [0.2, 0.5, 0.5, 0.4])],
                                    "run_id string, epoch int, dice double, seconds double")
    got = [(r.epoch, r.is_best, r.elapsed) for r in training_logs.best_epochs(history).orderBy("epoch").collect()]
    assert got == [(1, False, 10.0), (2, True, 20.0)]


def _cube(spark, n=(3, 4, 2)):
    rows = [("GLI_g", 0, x, y, z, float(100 * x + 10 * y + z))
            for x in range(n[0]) for y in range(n[1]) for z in range(n[2])]
    voxels = spark.createDataFrame(rows, "case_id string, channel int, x int, y int, z int, value double")
    grids = spark.createDataFrame([("GLI_g",) + tuple(n)], "case_id string, nx int, ny int, nz int")
    return voxels, grids, sorted((r[2], r[3], r[4], r[5]) for r in rows)
