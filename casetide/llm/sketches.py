"""Quantize vectors to four bits per component and record each vector's exact angular error.

By the triangle inequality, the angle between two sketches is at most the angle between the original
vectors plus both quantization errors. Distant pairs can therefore be pruned without reading the
original vectors.
"""

import numpy as np

from casetide.llm.cross_polytope import hadamard_transform

LEVELS = 16
MID_LEVEL = (LEVELS - 1) / 2
ANGLE_MARGIN = 2e-3
"""Tolerance added to each angular error to cover float32 rounding in cosines between sketches."""


def quantize_vectors(vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a sketch of ``width / 2`` bytes and its error in radians for each non-zero vector.

    ``width`` must be a power of two no smaller than the vector dimension. An angle-preserving
    rotation is applied first so that a few large components do not dominate the quantization range.
    """
    signs = np.random.default_rng(0).choice([-1.0, 1.0], width)
    rotated = hadamard_transform(
        np.pad(vectors, [(0, 0), (0, width - vectors.shape[1])]) * signs
    )
    scaled = rotated / np.abs(rotated).max(axis=1, keepdims=True)
    levels = np.minimum((scaled + 1) * LEVELS / 2, LEVELS - 1).astype(np.uint8)
    sketches = levels[:, : width // 2] * LEVELS + levels[:, width // 2 :]

    dequantized = dequantize_vectors(sketches).astype(np.float64)
    norms = np.linalg.norm(rotated, axis=1) * np.linalg.norm(dequantized, axis=1)
    cosines = np.minimum(np.vecdot(rotated, dequantized) / norms, 1)
    return sketches, np.arccos(cosines) + ANGLE_MARGIN


def dequantize_vectors(sketches: np.ndarray) -> np.ndarray:
    """Decode sketches into approximate vectors in the rotated space. These are always non-zero."""
    return np.hstack([sketches >> 4, sketches & (LEVELS - 1)]) - np.float32(MID_LEVEL)
