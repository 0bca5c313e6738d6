"""The assignment step of ball k-means (Xia et al., "Ball k-Means", 2020), exact on integer points.

Each cluster is a ball around its centroid (a row of `entries`). A point at distance d from its centroid
can only move to a centroid within 2d of that one, so a cluster's radius bounds its set of neighbours.
Points in the stable area, less than halfway to any neighbour, keep their assignment without a comparison.
A point in the annulus (ring) beyond the first n midpoints is compared with those n neighbours.
Distances are squared, so the 2d bound becomes 4d in the code.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Number of rings searched per batch, so that one matrix multiplication covers many points.
RING_BAND = 32
_POINT_BATCH_SIZE = 4096
_MAX_EXACT_FLOAT64_INT = 1 << 53


class Assignment(NamedTuple):
    """Each point's nearest centroid and squared distance, plus the number of point-to-centroid comparisons."""

    nearest: np.ndarray
    distances: np.ndarray
    n_compared: int


def max_intermediate_value(max_component: int, n_dims: int) -> int:
    """Return an upper bound on the values that `assign` computes. It must fit in 63 bits."""
    return 4 * n_dims * (2 * max_component) ** 2


def assign(
    points: np.ndarray, entries: np.ndarray, previous: np.ndarray | None = None
) -> Assignment:
    """Assign each point to its nearest centroid in `entries`, breaking ties by lowest index.

    `previous` holds each point's prior cluster; it prunes the search without affecting the result.
    Without it, every point is compared with every centroid.
    """
    max_component = int(
        max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    )
    if max_intermediate_value(max_component, points.shape[1]) < _MAX_EXACT_FLOAT64_INT:
        # Multiplication is much faster in float64, which represents these integers exactly.
        points = points.astype(np.float64)
        entries = entries.astype(np.float64)
    if previous is None:
        nearest = _find_nearest_entries(points, entries)
        n_compared = len(points) * len(entries)
    else:
        nearest, n_compared = _reassign(points, entries, previous)
    return Assignment(
        nearest, _squared_norms(points - entries[nearest]).astype(np.int64), n_compared
    )


def _reassign(
    points: np.ndarray, entries: np.ndarray, previous: np.ndarray
) -> tuple[np.ndarray, int]:
    centroid_distances = _squared_norms(entries)[:, None] + _relative_distances(
        entries, entries
    )
    search_bounds = 4 * _squared_norms(points - entries[previous])
    sort_order = np.lexsort((search_bounds, previous))
    clusters, start_indices = np.unique(previous[sort_order], return_index=True)

    nearest, n_compared = previous.astype(np.int64), 0
    for cluster, members in zip(clusters, np.split(sort_order, start_indices[1:])):
        # The last member defines the radius. The cluster's own centroid counts as a neighbour, at distance 0.
        neighbours = np.flatnonzero(
            centroid_distances[cluster] <= search_bounds[members[-1]]
        )
        neighbour_distances = centroid_distances[cluster, neighbours]
        rings = (
            np.searchsorted(
                np.sort(neighbour_distances), search_bounds[members], side="right"
            )
            - 1
        )
        _stable, *bands = np.split(
            members, np.searchsorted(rings, np.arange(1, len(neighbours), RING_BAND))
        )
        for band in filter(len, bands):
            candidates = neighbours[neighbour_distances <= search_bounds[band[-1]]]
            nearest[band] = candidates[
                _find_nearest_entries(points[band], entries[candidates])
            ]
            n_compared += len(band) * len(candidates)
    return nearest, n_compared


def _find_nearest_entries(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    nearest = np.empty(len(points), np.int64)
    for start in range(0, len(points), _POINT_BATCH_SIZE):
        batch = slice(start, start + _POINT_BATCH_SIZE)
        nearest[batch] = _relative_distances(points[batch], entries).argmin(axis=1)
    return nearest


def _relative_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which is constant across centroids."""
    return _squared_norms(entries) - 2 * (points @ entries.T)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
