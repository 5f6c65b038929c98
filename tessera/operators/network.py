"""A convolution network from its table of weights, as a predictor of image tiles.

The table holds one row per layer and output channel: the bias and 27 weights per input
channel, for the neighbours -1..1 along x, y and z, z fastest. Outside a tile all values
are zero. Layers but the last are followed by a rectifier, which cuts negative values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Network:
    """Per layer the weights (output channel, input channel, 3, 3, 3) and biases."""

    layers: tuple[tuple[np.ndarray, np.ndarray], ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> Network:
        """Read the rows (layer, channel, bias, weights) of one network."""
        rows = sorted(table.select("layer", "channel", "bias", "weights").distinct().collect())
        layers = []
        for number in sorted({r.layer for r in rows}):
            own = [r for r in rows if r.layer == number]
            if [r.channel for r in own] != list(range(len(own))):
                raise ValueError(f"layer {number} does not have one row for each channel from 0 on")
            layers.append((np.array([r.weights for r in own]).reshape(len(own), -1, 3, 3, 3),
                           np.array([r.bias for r in own])))
        return cls(tuple(layers))

    @property
    def in_channels(self) -> int:
        return self.layers[0][0].shape[1]

    @property
    def context(self) -> int:
        """How many voxels around a voxel its outputs depend on."""
        return len(self.layers)

    def __call__(self, tile: np.ndarray) -> np.ndarray:
        """Outputs of the last layer for a tile (channel, x, y, z)."""
        for number, (weights, biases) in enumerate(self.layers, 1):
            around = np.pad(tile, ((0, 0), (1, 1), (1, 1), (1, 1)))
            nx, ny, nz = tile.shape[1:]
            out = np.broadcast_to(biases[:, None, None, None], (len(biases), nx, ny, nz)).copy()
            for i, j, k in np.ndindex(3, 3, 3):
                near = around[:, i:i + nx, j:j + ny, k:k + nz]
                out += np.tensordot(weights[:, :, i, j, k], near, 1)
            tile = out if number == len(self.layers) else np.maximum(out, 0)
        return tile
