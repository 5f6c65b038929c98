"""Confusion of classes and tuned thresholds against NumPy."""

import numpy as np
import pytest

from tessera.operators.evaluation import CLASS_NAMES, class_confusion, tune_thresholds
from tessera.plans import volume_jobs

CODES = [("brats", 0, "background"), ("brats", 1, "necrotic"), ("brats", 2, "edema"), ("brats", 4, "enhancing")]
CANDIDATES = [round(0.05 * k, 2) for k in range(1, 20)]


def test_confusion_counts_every_labelled_voxel(spark):
    draw = np.random.default_rng(3)
    predicted, truth = draw.integers(0, 3, (2, 3, 12)), draw.choice([0, 1, 2, 4, 9], (2, 3, 12))
    pred = [("cls-a", f"GBX_{c}", z, 3, 4, predicted[c, z].tolist()) for c in range(2) for z in range(3)]
    true = [(f"GBX_{c}", z, 3, 4, truth[c, z].tolist()) for c in range(2) for z in range(3) if (c, z) != (1, 2)]
    got = class_confusion(
        spark.createDataFrame(pred, "run_id string, case_id string, z int, nx int, ny int, labels array<int>"),
        spark.createDataFrame(true, "case_id string, z int, nx int, ny int, labels array<int>"),
        spark.createDataFrame(CODES, "coding string, code int, class_name string")).collect()
    seen = np.ones((2, 3, 12), bool)
    seen[1, 2] = False
    assert len(got) == 16
    for row in got:
        code = {name: code for _, code, name in CODES}[row.true_class]
        is_true, is_pred = seen & (truth == code), seen & (truth != 9) & (predicted == CLASS_NAMES.index(row.predicted_class))
        assert row.n_voxels == (is_true & is_pred).sum()
        assert row.share_of_true == pytest.approx(row.n_voxels / is_true.sum())
        assert row.share_of_predicted == (pytest.approx(row.n_voxels / is_pred.sum()) if is_pred.any() else None)


def test_thresholds_equal_trying_each(spark):
    draw = np.random.default_rng(5)
    truth = (draw.random((5, 2, 12)) < 0.4).astype(float)
    truth[4] = 0
    chance = np.clip(truth * 0.3 + draw.random((5, 2, 12)) * 0.7, 0, 1).round(2)
    chance[0, 0, 0] = np.nan
    rows = [("reg-a", f"c{c}", 1, z, 3, 4, [None if v != v else v for v in chance[c, z].tolist()], truth[c, z].tolist())
            for c in range(5) for z in range(2)] + [("reg-b", "c0", 1, 0, 3, 4, chance[1, 0].tolist(), truth[0, 0].tolist())]
    frame = spark.createDataFrame(rows, "run_id string, case_id string, channel int, z int, nx int, ny int, "
                                        "values array<double>, t array<double>")
    got = {r.run_id: r for r in tune_thresholds(
        frame.drop("t"), frame.where("run_id = 'reg-a'").drop("run_id", "values").withColumnRenamed("t", "values"), 0.5).collect()}
    dice = np.array([[2 * ((chance[c] >= t) * truth[c]).sum() / ((chance[c] >= t).sum() + truth[c].sum())
                      for t in CANDIDATES] for c in range(4)])
    best = int(dice.mean(0).round(9).argmax())
    held = [dice[c, np.delete(dice, c, 0).mean(0).round(9).argmax()] for c in range(4)]
    row = got["reg-a"]
    assert (row.threshold, row.n_cases) == (CANDIDATES[best], 4)
    assert (row.dice, row.dice_default, row.dice_held_out) == pytest.approx((dice[:, best].mean(), dice[:, 9].mean(), np.mean(held)))
    assert got["reg-b"].n_cases == 1 and got["reg-b"].dice_held_out is None


def test_default_threshold_gives_the_known_dice(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    known = {(r.run_id, r.channel): r.dice for r in volume_jobs.dice_per_class(spark, folder).collect() if r.n_cases}
    tuned = volume_jobs.tune_mask_thresholds(spark, folder).collect()
    assert {(r.run_id, r.channel): pytest.approx(r.dice_default) for r in tuned} == known
    assert all(r.dice >= max(r.dice_default, r.dice_held_out or 0) - 1e-9 for r in tuned)


def test_shares_of_a_true_class_sum_to_one(spark, data_dir):
    rows = volume_jobs.class_confusion(spark, f"{data_dir}/sf0.1").groupBy("run_id", "true_class").sum("share_of_true")
    sums = [r[2] for r in rows.collect()]
    assert sums and sums == pytest.approx([1.0] * len(sums))
