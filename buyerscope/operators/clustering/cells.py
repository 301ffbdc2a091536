"""Summarize an arbitrarily large point set as a few hundred weighted cells.

Each point is assigned to the cell of its nearest anchor. Anchors are sampled with a probability that increases with
their squared distance from the mean (Bachem, Lucic and Krause, "Scalable k-Means Clustering via Lightweight Coresets",
2018), so outlier customers get their own cells.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np

from buyerscope.operators.clustering.geometry import (
    moments,
    nearest_center,
    squares_in_steps,
)
from buyerscope.operators.clustering.points import PointCloud

# Points within this tolerance in every scaled feature are treated as duplicates.
_RESOLUTION = 2.0**-20


class Cells(NamedTuple):
    """Per-cell statistics: centroid, point count, mean squared distance from the centroid, and cluster ID."""

    positions: np.ndarray
    weights: np.ndarray
    spreads: np.ndarray
    clusters: np.ndarray


def sample_anchors(
    cloud: PointCloud, count: int, seed: int, n_draws: int = 1
) -> dict[tuple, np.ndarray]:
    """Sample ``count`` distinct points per ``(group, draw)`` in one pass, or all of them if the group has fewer.

    Draws are independent of each other and do not depend on row order or partitioning.
    """
    seeds = np.random.SeedSequence(seed).generate_state(n_draws, np.uint64)
    samplers = [
        partial(_weighted_sample, count=count, seed=draw_seed) for draw_seed in seeds
    ]
    aggregators = {
        (group, draw): samplers[draw]
        for group in cloud.groups
        for draw in range(n_draws)
    }
    return cloud.aggregate(aggregators, reapply=True)


def summarize_cells(
    cloud: PointCloud,
    anchors: dict[tuple, np.ndarray],
    clusterings: dict[tuple, np.ndarray] | None = None,
) -> dict[tuple, Cells]:
    """Compute cell statistics for each key in ``anchors``. A key's first element identifies its group.

    If ``clusterings`` has centers for a key, its cells are split so that each lies within a single cluster.
    """
    centers = clusterings or {}
    aggregators = {
        key: partial(_cell_moments, anchors=pts, centers=centers.get(key))
        for key, pts in anchors.items()
    }
    return {
        key: _non_empty_cells(anchors[key], totals)
        for key, totals in cloud.aggregate(aggregators).items()
    }


def _weighted_sample(points: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Draw a weighted sample without replacement, using a hash of each point's coordinates as its random value."""
    hashes = np.full(len(points), seed, dtype=np.uint64)
    for axis in range(points.shape[1]):
        # Adding zero normalizes -0.0 to 0.0.
        hashes = _splitmix64(
            hashes ^ (np.rint(points[:, axis] / _RESOLUTION) + 0.0).view(np.uint64)
        )
    hashes, first_indices = np.unique(hashes, return_index=True)
    distinct = points[first_indices]
    sampling_keys = -np.log((hashes + 1.0) / 2.0**64) / (
        1 + np.square(distinct).mean(axis=1)
    )
    return distinct[np.argsort(sampling_keys, kind="stable")[:count]]


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator."""
    state = state + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> 31)


def _cell_moments(
    points: np.ndarray, anchors: np.ndarray, centers: np.ndarray | None
) -> np.ndarray:
    """Compute one row of moments per anchor, or per (anchor, cluster) pair if ``centers`` is given."""
    cell_ids = np.concatenate(
        [
            sq_distances.argmin(axis=1)
            for _, sq_distances in squares_in_steps(points, anchors)
        ]
    )
    if centers is None:
        return moments(points, cell_ids, anchors)
    return moments(
        points,
        cell_ids * len(centers) + nearest_center(points, centers),
        anchors.repeat(len(centers), axis=0),
    )


def _non_empty_cells(anchors: np.ndarray, totals: np.ndarray) -> Cells:
    """Convert aggregated moments to cell statistics, dropping empty cells."""
    non_empty = np.flatnonzero(totals[:, 0])
    anchor_ids, cluster_ids = np.divmod(non_empty, len(totals) // len(anchors))
    weights = totals[non_empty, 0]
    mean_squares = totals[non_empty, 1] / weights
    mean_offsets = totals[non_empty, 2:] / weights[:, None]
    variances = np.maximum(mean_squares - np.square(mean_offsets).sum(axis=1), 0)
    return Cells(anchors[anchor_ids] + mean_offsets, weights, variances, cluster_ids)
