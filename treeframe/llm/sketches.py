"""Compact sketches of unit vectors, used to prune nearly all dissimilar candidate pairs.

A sketch stores a random projection of the vector, quantized to four bits per axis, along with the
quantization error. By the triangle inequality, the distance between two vectors is at least the
distance between their sketches minus both errors. Unlike the Hamming distance between sign bits,
this bound stays tight when all vectors point in roughly the same direction.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from treeframe.llm.tokens import binary_array, flatten_binary_array

MAX_AXES = 128
LEVELS = 16
# Optimal step of a 16-level uniform quantizer for a Gaussian, in standard deviations (Max 1960).
SPACING = 0.335
# Probability that projecting to fewer dimensions overestimates a distance beyond the margin.
PROJECTION_RISK = 1e-6
# Upper bound on float32 rounding error.
ROUNDING_TOLERANCE = 1e-3


class Sketcher(NamedTuple):
    """Orthogonal ``axes`` and the maximum projected distance (``reach``) of similar vectors."""

    axes: np.ndarray
    reach: float

    @classmethod
    def draw(cls, rng: np.random.Generator, dim: int, min_cosine: float) -> Sketcher:
        """Create a random sketcher for dimension ``dim`` and similarity cutoff ``min_cosine``."""
        n_axes = min(dim, MAX_AXES)
        max_distance = math.sqrt(2 - 2 * min_cosine)
        axes = np.linalg.qr(rng.normal(size=(dim, n_axes)))[0] * math.sqrt(dim / n_axes)
        if n_axes < dim:
            # Chi-squared tail bound from Laurent and Massart (2000).
            tail_term = -math.log(PROJECTION_RISK) / n_axes
            max_distance *= math.sqrt(
                min(1 + 2 * math.sqrt(tail_term) + 2 * tail_term, dim / n_axes)
            )
        return cls(
            np.pad(axes, ((0, 0), (0, n_axes % 2))), max_distance + ROUNDING_TOLERANCE
        )

    def sketch(self, unit_vectors: np.ndarray) -> pa.Array:
        """Project and quantize each unit vector into a binary sketch."""
        projected = unit_vectors @ self.axes
        levels = np.clip(projected // self._step + LEVELS // 2, 0, LEVELS - 1).astype(
            np.uint8
        )
        records = np.empty(len(unit_vectors), self._record)
        records["error"] = np.linalg.norm(projected - self._points(levels), axis=1)
        records["levels"] = levels[:, 0::2] << 4 | levels[:, 1::2]
        return binary_array(
            records.tobytes(), records.itemsize * np.arange(len(unit_vectors) + 1)
        )

    def open(self, sketches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode into two matrices, one row per sketch, so one matrix product tests all pairs.

        Each sketch defines a ball, and two vectors can be similar only if their balls intersect.
        This holds for sketches i and j when row i of the first matrix and row j of the second have
        a non-negative dot product.
        """
        records = np.frombuffer(flatten_binary_array(sketches)[0], self._record)
        nibbles = np.stack([records["levels"] >> 4, records["levels"] & 15], axis=2)
        points = self._points(nibbles.reshape(len(records), -1))
        radii = records["error"] + np.float32(self.reach / 2)
        bias = (radii**2 - np.einsum("ij,ij->i", points, points)) / 2
        bias_columns = (bias, np.ones_like(bias)), (np.ones_like(bias), bias)
        return tuple(
            np.column_stack([points, radii, *columns]) for columns in bias_columns
        )

    @property
    def _step(self) -> float:
        return SPACING / math.sqrt(self.axes.shape[1])

    @property
    def _record(self) -> np.dtype:
        return np.dtype(
            [("error", "<f4"), ("levels", "u1", (self.axes.shape[1] // 2,))]
        )

    def _points(self, levels: np.ndarray) -> np.ndarray:
        return (levels.astype(np.float32) - (LEVELS - 1) / 2) * self._step
