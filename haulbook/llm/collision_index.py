"""Query-aware collision counting over one shard of vectors (Huang et al., "QALSH", 2015).

Each hash table is the shard sorted by one random projection. A query's bucket is a window centred
on its own projection, so expanding the search only widens the windows and needs no new tables
(virtual rehashing). Vectors that fall into enough of a query's windows become candidates and are
verified with an exact inner product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_PAIR_BATCH_SIZE = 1 << 11
_NUM_PROBES = 32
_MIN_RADIUS = 1e-2


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters that control the trade-off between search cost and recall.

    A window extends ``half_width`` radii to either side of the query. The collision threshold is
    ``slack`` standard deviations below the expected count for a vector one radius away. The radius
    grows by at most a factor of ``growth`` per iteration.
    """

    projections: int = 128
    half_width: float = 1.5
    slack: float = 1.3
    growth: float = 1.2
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.projections < 256 or self.half_width <= 0 or self.growth <= 1:
            raise ValueError(
                "Needs 1 to 255 projections, a positive width and growth above 1."
            )

    @property
    def threshold(self) -> int:
        """The minimum number of collisions for a vector to become a candidate."""
        collision_prob = math.erf(self.half_width / math.sqrt(2))
        std_dev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return math.ceil(self.projections * collision_prob - self.slack * std_dev)


class CollisionIndex:
    """An index for maximum inner product search (MIPS) over finite, non-zero vectors.

    An extra coordinate maps the vectors onto the unit sphere, which reduces MIPS to a nearest
    neighbour search for the normalized query (Neyshabur and Srebro, 2015).
    """

    def __init__(self, vectors: np.ndarray, hashing: LshConfig):
        self.vectors, self.hashing = vectors, hashing
        scaled = vectors / np.abs(vectors).max()
        self._scaled = scaled / np.linalg.norm(scaled, axis=1).max()
        extra_coord = np.sqrt(np.maximum(1 - (self._scaled**2).sum(1), 0))
        self._directions = _directions(hashing, vectors.shape[1] + 1)
        projected = self._directions @ np.column_stack([self._scaled, extra_coord]).T
        sort_order = np.argsort(projected, axis=1)
        self._tables = np.take_along_axis(projected, sort_order, axis=1)
        self._slots = np.empty(sort_order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self._slots, sort_order, np.arange(len(vectors)), axis=1)

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's exact inner products with its candidates, and NaN for other vectors.

        A query terminates once ``k`` verified vectors lie within its radius. Until then the radius
        grows, capped at the distance of the current ``k``-th best candidate.
        """
        k = min(k, len(self.vectors))
        unit_queries = queries / np.abs(queries).max(1, keepdims=True)
        unit_queries /= np.linalg.norm(unit_queries, axis=1, keepdims=True)
        centres = self._directions[:, :-1] @ unit_queries.T
        scores = np.full((len(queries), len(self.vectors)), np.nan)
        radii = np.full(len(queries), self._first_radius(k))
        active_indices = np.arange(len(queries))
        while len(active_indices):
            is_candidate = (
                self._collisions(centres[:, active_indices], radii)
                >= self.hashing.threshold
            )
            rows, columns = np.nonzero(is_candidate & np.isnan(scores[active_indices]))
            self._verify(queries, active_indices[rows], columns, scores)

            kth_indices = np.argpartition(-scores[active_indices], k - 1, axis=1)[
                :, k - 1
            ]
            kth_distances = _cosine_to_euclidean(
                (self._scaled[kth_indices] * unit_queries[active_indices]).sum(1)
            )
            kth_distances[np.isnan(scores[active_indices, kth_indices])] = np.inf
            still_active = kth_distances > radii
            active_indices = active_indices[still_active]
            radii = np.minimum(kth_distances, radii * self.hashing.growth)[still_active]
        return scores

    def _first_radius(self, k: int) -> float:
        """Estimate the median ``k``-th nearest neighbour distance from a sample of the shard."""
        probes = self._scaled[:: max(1, len(self._scaled) // _NUM_PROBES)]
        probes = probes / np.maximum(
            np.linalg.norm(probes, axis=1, keepdims=True), 1e-150
        )
        kth_similarities = np.partition(probes @ self._scaled.T, -k, axis=1)[:, -k]
        return max(
            float(np.median(_cosine_to_euclidean(kth_similarities))), _MIN_RADIUS
        )

    def _collisions(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Count the tables in which each vector falls inside each query's window."""
        half_widths = self.hashing.half_width * radii
        slot_dtype = self._slots.dtype
        counts = np.zeros((len(radii), len(self.vectors)), np.uint8)
        for table, slots, centre in zip(self._tables, self._slots, centres):
            low = np.searchsorted(table, centre - half_widths, "left").astype(
                slot_dtype
            )[:, None]
            high = np.searchsorted(table, centre + half_widths, "right").astype(
                slot_dtype
            )[:, None]
            # Unsigned subtraction wraps for slots below the window, so one comparison checks both
            # bounds.
            counts += (slots - low < high - low).view(np.uint8)
        return counts

    def _verify(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Write the candidates' exact inner products into ``scores``.

        Each pair is summed separately so that identical vectors tie exactly. A NaN sum ranks last.
        """
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            row, column = (
                indices[start : start + _PAIR_BATCH_SIZE] for indices in (rows, columns)
            )
            scores[row, column] = np.fmax(
                (queries[row] * self.vectors[column]).sum(1), -np.inf
            )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _directions(hashing: LshConfig, dimension: int) -> np.ndarray:
    """Sample Gaussian directions, orthogonalized in groups to reduce collision count variance."""
    gaussian = np.random.default_rng(hashing.seed).standard_normal(
        (hashing.projections, dimension)
    )
    groups = np.array_split(gaussian, math.ceil(hashing.projections / dimension))
    orthogonal = np.vstack([np.linalg.qr(group.T).Q.T for group in groups])
    return orthogonal * np.linalg.norm(gaussian, axis=1, keepdims=True)
