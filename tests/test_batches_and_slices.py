"""Batches, intensity jitter and review slices on hand-made tables with known rows."""

import pytest

from tessera.operators import intensity

SLABS = "case_id string, channel int, z int, nx int, ny int, values array<double>"


@pytest.fixture(scope="module")
def slabs(spark):
    """One volume of 2 x 3 x 2 voxels whose value is 100 x + 10 y + z."""
    return spark.createDataFrame([("a", 0, z, 2, 3, [100.0 * x + 10 * y + z for x in range(2) for y in range(3)])
                                  for z in range(2)], SLABS)


def test_jitter_is_one_linear_change_per_case(slabs):
    before, after = ([v for r in df.orderBy("z").collect() for v in r["values"]]
                     for df in (slabs, intensity.jitter_intensity(slabs, seed=3)))
    shift = after[0]
    scale = (after[-1] - shift) / before[-1]
    assert after == pytest.approx([v * scale + shift for v in before])
    assert 0 < abs(shift) <= 0.1 and 0 < abs(scale - 1) <= 0.1
