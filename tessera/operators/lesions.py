"""Lesions and boundaries of predicted and true masks.

Both masks of a run, case and channel meet slice by slice; a pixel travels as one byte.
Each pair of masks is one group, so a task holds one volume of bytes at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.evaluation import paired_slabs
from tessera.session import spread

_KEYS = ["run_id", "case_id", "channel"]


def _mask_pairs(pred: DataFrame, truth: DataFrame) -> DataFrame:
    """Slices with 1 for predicted voxels, 2 for true ones and 3 for both."""
    both = F.zip_with("values", "t", lambda p, t: (p + 2 * t).cast("tinyint"))
    return spread(paired_slabs(pred, truth).select(*_KEYS, "z", "nx", "ny", both.alias("masks")), *_KEYS)


def _volumes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The predicted and the true mask (x, y, z); absent slices are off."""
    nx, ny = table["nx"][0].as_py(), table["ny"][0].as_py()
    slices = table["z"].to_numpy()
    volume = np.zeros((nx, ny, int(slices.max()) + 1), np.int8)
    volume[:, :, slices] = np.stack([m.values.to_numpy().reshape(nx, ny) for m in table["masks"]], 2)
    return (volume & 1).astype(bool), (volume & 2).astype(bool)


def connected_lesions(mask: np.ndarray, other: np.ndarray) -> np.ndarray:
    """One row (x, y, z, n_voxels, n_overlap) per set of on-voxels that hang together by a
    face, an edge or a corner: its first voxel, its size, and its voxels on in ``other``.

    Voxels are joined in runs along y. Runs of neighbouring lines touch if they overlap or
    meet at a corner; a gap after each line and each slice keeps others apart."""
    nx, ny, _ = mask.shape
    x, y, z = np.nonzero(mask)
    line, step = z * (nx + 1) + x, ny + 2
    order = np.argsort(line * step + y, kind="stable")
    x, y, z, place = x[order], y[order], z[order], (line * step + y)[order]
    if not len(place):
        return np.zeros((0, 5), np.int64)
    first = np.flatnonzero(np.concatenate(([True], np.diff(place) > 1)))
    last = np.concatenate((first[1:], [len(place)])) - 1
    starts, ends = place[first], place[last] + 1
    pairs = []
    for dx, dz in ((1, 0), (0, 1), (1, 1), (1, -1)):
        shift = (dz * (nx + 1) + dx) * step
        low = np.searchsorted(ends, starts + shift)
        count = np.searchsorted(starts, ends + shift, "right") - low
        touching = np.repeat(np.arange(len(starts)), count)
        offset = np.arange(len(touching)) - np.repeat(np.cumsum(count) - count, count)
        pairs.append((touching, low[touching] + offset))
    a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
    lesion = np.arange(len(starts))
    while True:  # the smallest run reached so far stands for a lesion
        least = np.minimum(lesion[a], lesion[b])
        joined = lesion.copy()
        np.minimum.at(joined, lesion[a], least)
        np.minimum.at(joined, lesion[b], least)
        joined = joined[joined]
        joined = joined[lesion]
        if (joined == lesion).all():
            break
        lesion = joined
    number = np.repeat(np.unique(lesion, return_inverse=True)[1], last - first + 1)
    leading = np.lexsort((z, y, x, number))
    leading = leading[np.concatenate(([True], np.diff(number[leading]) > 0))]
    return np.stack((x[leading], y[leading], z[leading], np.bincount(number),
                     np.bincount(number, other[x, y, z]).astype(np.int64)), 1)


def lesion_report(pred: DataFrame, truth: DataFrame) -> DataFrame:
    """One row per separate lesion of a predicted or true mask (``source``): its first voxel
    x, y, z, n_voxels, and n_overlap, how many of them are on in the other mask. A true
    lesion without overlap was missed, a predicted one without overlap is false."""

    def report(table: pa.Table) -> pa.Table:
        predicted, true = _volumes(table)
        found = [connected_lesions(predicted, true), connected_lesions(true, predicted)]
        rows = np.concatenate(found)
        keys = {k: pa.array([table[k][0].as_py()] * len(rows), table.schema.field(k).type) for k in _KEYS}
        source = ["prediction"] * len(found[0]) + ["truth"] * len(found[1])
        return pa.table(keys | {"source": pa.array(source, pa.string())} | {
            name: pa.array(rows[:, k], pa.int32() if k < 3 else pa.int64())
            for k, name in enumerate(("x", "y", "z", "n_voxels", "n_overlap"))})

    return _mask_pairs(pred, truth).groupBy(*_KEYS).applyInArrow(
        report, "run_id string, case_id string, channel int, source string, x int, y int, z int, "
                "n_voxels long, n_overlap long")


def boundary(mask: np.ndarray) -> np.ndarray:
    """On-voxels with at least one of their six face neighbours off or outside."""
    around = np.pad(mask, 1)
    inner = np.ones_like(mask)
    for axis in range(3):
        for by in (-1, 1):
            inner &= np.roll(around, by, axis)[1:-1, 1:-1, 1:-1]
    return mask & ~inner


def squared_distances(mask: np.ndarray, spacing: tuple[float, float, float]) -> np.ndarray:
    """Squared distance of every voxel to the nearest one in ``mask``, exact for any
    spacing: along one axis after the other, each voxel takes the least of its line's
    distances so far plus the way there."""
    squared = np.where(mask, 0.0, np.inf)
    for axis, size in enumerate(spacing):
        before = np.moveaxis(squared, axis, 0)
        after = before.copy()
        for step in range(1, len(before)):
            way = (step * size) ** 2
            if way >= after.max():
                break
            np.minimum(after[step:], before[:-step] + way, out=after[step:])
            np.minimum(after[:-step], before[step:] + way, out=after[:-step])
        squared = np.moveaxis(after, 0, axis)
    return squared


def distances_between(a: np.ndarray, b: np.ndarray, spacing: tuple[float, float, float]) -> tuple[float, float] | None:
    """95th percentile distance (the larger of both sides) and mean distance between the
    boundaries of two masks in mm; None if one is empty."""
    if not a.any() or not b.any():
        return None
    held = np.nonzero(a | b)
    box = tuple(slice(at.min(), at.max() + 1) for at in held)
    edges = [boundary(m)[box] for m in (a, b)]
    ways = [np.sqrt(squared_distances(edges[1 - k], spacing)[edges[k]]) for k in (0, 1)]
    return float(max(np.percentile(w, 95) for w in ways)), float(np.concatenate(ways).mean())


def boundary_distances(pred: DataFrame, truth: DataFrame, grids: DataFrame) -> DataFrame:
    """(run_id, case_id, channel, hd95, mean_distance) in mm between the boundaries of the
    predicted and the true mask; null if one is empty. Cases without affine are left out."""
    length = [F.sqrt(sum(F.pow(F.element_at("affine", 4 * r + c + 1), F.lit(2)) for r in range(3))) for c in range(3)]
    spacing = grids.where(F.size("affine") == 16).select("case_id", F.array(*length).alias("spacing"))

    def measure(table: pa.Table) -> pa.Table:
        got = distances_between(*_volumes(table), tuple(table["spacing"][0].as_py())) or (None, None)
        return pa.table({k: table[k].slice(0, 1) for k in _KEYS} | {
            name: pa.array([v], pa.float64()) for name, v in zip(("hd95", "mean_distance"), got, strict=True)})

    return _mask_pairs(pred, truth).join(F.broadcast(spacing), "case_id").groupBy(*_KEYS).applyInArrow(
        measure, "run_id string, case_id string, channel int, hd95 double, mean_distance double")
