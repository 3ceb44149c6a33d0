"""Voronoi partitioning around k-means centroids, with cell pruning for radius queries.

Each vector is assigned to the cell of its nearest centroid, so it lies on that centroid's side of the hyperplane
bisecting it and any other. For a query on the other side, the distance to that hyperplane is a lower bound on the
distance to the vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_LLOYD_ITERATIONS = 8
_BATCH_SIZE = 1024
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VoronoiCells:
    """One cell per row of ``centres``, plus a final cell for vectors with a different dimension."""

    centres: np.ndarray

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        if vectors.shape[1] != self.centres.shape[1]:
            return np.full(len(vectors), len(self.centres))
        return np.concatenate(
            [
                self._remoteness(vectors[rows]).argmin(axis=1)
                for rows in _pieces(len(vectors))
            ]
        )

    def others_within(
        self, vectors: np.ndarray, cell_ids: np.ndarray, radii: np.ndarray
    ) -> list[np.ndarray]:
        """For each vector, return the cells other than its own that may contain a neighbour within its radius.

        Rounding errors and overflow can only cause false positives, never missed cells.
        """
        if vectors.shape[1] != self.centres.shape[1]:
            return [np.empty(0, np.intp)] * len(vectors)
        masks = (
            self._reached(vectors[rows], cell_ids[rows], radii[rows, None])
            for rows in _pieces(len(vectors))
        )
        return [np.flatnonzero(row) for mask in masks for row in mask]

    @cached_property
    def _frame(self) -> tuple[np.ndarray, np.ndarray]:
        """The centroids' median and their offsets from it. Centring avoids precision loss from a large common offset."""
        origin = np.median(self.centres, axis=0)
        return origin, self.centres - origin

    def _remoteness(self, vectors: np.ndarray) -> np.ndarray:
        """Return the squared distances to the centroids, up to an additive constant per row."""
        with np.errstate(all="ignore"):
            origin, offsets = self._frame
            return (offsets**2).sum(axis=1) - 2 * (vectors - origin) @ offsets.T

    def _reached(
        self, vectors: np.ndarray, cell_ids: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        def excess_sq_distances(points: np.ndarray) -> np.ndarray:
            sq_distances = self._remoteness(points)
            return sq_distances - np.take_along_axis(
                sq_distances, cell_ids[:, None], axis=1
            )

        with np.errstate(all="ignore"):
            origin, offsets = self._frame
            extent = np.linalg.norm(offsets, axis=1).max()
            slack = (
                _ROUNDING_TOLERANCE
                * extent
                * (
                    extent
                    + radii
                    + np.linalg.norm(vectors - origin, axis=1, keepdims=True)
                )
            )
            centroid_distances = np.sqrt(
                excess_sq_distances(self.centres[cell_ids])
                + _ROUNDING_TOLERANCE * extent**2
            )
            is_pruned = (
                excess_sq_distances(vectors) > 2 * centroid_distances * radii + slack
            )
        return ~is_pruned & (np.arange(len(offsets)) != cell_ids[:, None])


def fit_cells(sample: np.ndarray, n_cells: int) -> VoronoiCells:
    """Fit up to ``n_cells`` centroids to non-zero vectors using k-means++ seeding and Lloyd's algorithm."""
    scale = np.abs(sample).max()
    rng = np.random.default_rng(0)
    points = sample / scale
    seeds = [0]
    min_sq_distances = np.full(len(sample), np.inf)
    while len(seeds) < n_cells:
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - points[seeds[-1]]) ** 2).sum(axis=1)
        )
        if not min_sq_distances.any():
            break
        seeds.append(
            rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
        )
    centroids = points[seeds]
    for _ in range(_LLOYD_ITERATIONS):
        cell_ids = VoronoiCells(centroids).locate(points)
        centroids = np.array(
            [points[cell_ids == cell].mean(axis=0) for cell in np.unique(cell_ids)]
        )
    return VoronoiCells(centroids * scale)


def _pieces(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _BATCH_SIZE) for start in range(0, n_rows, _BATCH_SIZE)
    ]
