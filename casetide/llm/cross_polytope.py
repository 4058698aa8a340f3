"""Cross-polytope locality-sensitive hashing (LSH) for angular distance.

Each vector is randomly rotated and hashed to the nearest signed axis. The rotation is approximated
by three rounds of sign flips and a fast Hadamard transform (Andoni, Indyk, Laarhoven, Razenshteyn
and Schmidt, "Practical and optimal LSH for angular distance", 2015).
"""

from dataclasses import dataclass, replace
from itertools import count
from typing import Self

import numpy as np

ROUNDS = 3
CALIBRATION_PAIRS = 2_000


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe LSH tables with ``2 ** bits`` buckets each.

    ``width`` is the maximum vector dimension and must be a power of two. In each table, a vector
    hashes to a primary bucket and also probes the ``probes - 1`` next most likely buckets.
    """

    width: int
    bits: int
    probes: int
    tables: int = 1
    seed: int = 0

    def calibrated(self, cosine: float, recall: float) -> Self:
        """Return a copy with enough tables to reach ``recall`` for pairs at similarity ``cosine``.

        The collision probability depends only on the angle, so it is estimated from random pairs
        instead of the data.
        """
        noise = np.random.default_rng(self.seed).normal(
            size=(2, CALIBRATION_PAIRS, self.width)
        )
        first = _normalize_rows(noise[0])
        orthogonal = _normalize_rows(
            noise[1] - first * (noise[1] * first).sum(axis=1, keepdims=True)
        )
        second = cosine * first + np.sqrt(1 - cosine**2) * orthogonal
        left = self._table(first, 0)
        right = self._table(second, 0)
        hits = ((left[:, :1] == right) | (right[:, :1] == left)).any(axis=1)
        hit_rate = max(hits.sum() - 2 * hits.std() * len(hits) ** 0.5, 1) / (
            len(hits) + 1
        )
        return replace(
            self, tables=next(n for n in count(1) if 1 - (1 - hit_rate) ** n >= recall)
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by vector, table and probe, with the primary bucket first.

        Bucket ids are unique across tables.
        """
        padded = np.zeros((len(vectors), self.width), np.float32)
        padded[:, : vectors.shape[1]] = vectors
        return np.stack(
            [self._table(padded, table) for table in range(self.tables)], axis=1
        )

    def _table(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Compute one table's bucket ids by concatenating polytope hashes up to ``bits`` bits.

        The last polytope may use only some of its axes. The cost of probing an axis is the squared
        gap between its projection and the largest one. Costs are additive, so only the lowest-cost
        partial codes need to be extended.
        """
        rng = np.random.default_rng([self.seed, table])
        codes = np.full((len(vectors), 1), table)
        costs = np.zeros((len(vectors), 1))
        bits_per_polytope = self.width.bit_length()
        for used_bits in range(0, self.bits, bits_per_polytope):
            bits = min(bits_per_polytope, self.bits - used_bits)
            rotated = vectors
            for signs in rng.choice(np.float32([-1, 1]), (ROUNDS, self.width)):
                rotated = hadamard_transform(rotated * signs)
            axes = rotated[:, : 1 << (bits - 1)]
            projections = np.hstack([axes, -axes])
            top_axes, top_projections = _top_k(projections, self.probes)
            probe_costs = np.square(top_projections[:, :1] - top_projections)

            codes = (codes[:, :, None] << bits | top_axes[:, None, :]).reshape(
                len(vectors), -1
            )
            costs = (costs[:, :, None] + probe_costs[:, None, :]).reshape(
                len(vectors), -1
            )
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes = np.take_along_axis(codes, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return codes


def hadamard_transform(rows: np.ndarray) -> np.ndarray:
    """Compute each row's unnormalized Walsh-Hadamard transform in ``width * log(width)`` additions.

    A row's result is bitwise identical regardless of the other rows in the batch.
    """
    values = np.ascontiguousarray(rows.T)
    half = rows.shape[1] // 2
    for _ in range(half.bit_length()):
        even, odd = values[0::2], values[1::2]
        values = np.empty_like(values)
        np.add(even, odd, out=values[:half])
        np.subtract(even, odd, out=values[half:])
    return values.T


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` largest entries, in descending order."""
    remaining = np.array(values, order="C")
    rows = np.arange(len(values))
    indices = []
    for _ in range(min(k, values.shape[1])):
        indices.append(remaining.argmax(axis=1))
        remaining[rows, indices[-1]] = -np.inf
    top_indices = np.stack(indices, axis=1)
    return top_indices, np.take_along_axis(values, top_indices, 1)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
