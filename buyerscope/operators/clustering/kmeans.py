"""K-means that fits multiple starts, cluster counts and groups in a few shared passes over the data.

As in k-means|| (Bahmani et al., "Scalable K-Means++", 2012), initial centers come from clustering a small weighted
summary of the points, sampled separately for each start. Lloyd's algorithm then runs on all points until every start
has converged. Each iteration is a single aggregation shared by all starts that have not yet converged.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from buyerscope.model import MAX_MODELS, Scaler, SegmentModel
from buyerscope.operators.clustering.cells import Cells, sample_anchors, summarize_cells
from buyerscope.operators.clustering.geometry import (
    cluster_moments,
    moments,
    nearest_center,
    squares_to_centers,
)
from buyerscope.operators.clustering.points import EVERYONE, PointCloud
from buyerscope.operators.scaling import fit_scaler, fit_scalers
from buyerscope.operators.scoring import with_segment_by
from buyerscope.settings import DEFAULTS, FitSettings

log = logging.getLogger(__name__)

_CELLS_PER_CLUSTER = 64

Candidates = dict[tuple, np.ndarray]


@dataclass(frozen=True)
class KMeansFit:
    """Centers with per-cluster statistics: size, sum of squared distances, and offset to the cluster mean."""

    centers: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    shifts: np.ndarray

    @classmethod
    def measured(cls, centers: np.ndarray, totals: np.ndarray) -> KMeansFit:
        """Build a fit from centers and their aggregated cluster moments."""
        return cls(
            centers,
            totals[:, 0].astype(int),
            totals[:, 1],
            totals[:, 2:] / np.maximum(totals[:, :1], 1),
        )

    @property
    def wcss(self) -> float:
        """The within-cluster sum of squares."""
        return float(self.costs.sum())

    @property
    def gains(self) -> np.ndarray:
        """The cost reduction per cluster from moving its center to the cluster mean."""
        return self.sizes * np.square(self.shifts).sum(axis=1)

    def has_settled(self, tolerance: float) -> bool:
        """Check convergence: no cluster is empty and each center is within ``tolerance`` of its cluster mean."""
        return (
            self.sizes.all()
            and np.square(self.shifts).sum(axis=1).max() <= tolerance**2
        )


def fit_model(
    features: DataFrame, settings: FitSettings = DEFAULTS.fit
) -> SegmentModel:
    """Fit a scaler and K-means on checkpointed features, keeping the best of several starts."""
    return _fit_models(features, {EVERYONE: fit_scaler(features)}, None, settings)[
        EVERYONE
    ]


def with_group_segments(
    features: DataFrame, group_col: str, settings: FitSettings = DEFAULTS.fit
) -> DataFrame:
    """Add ``cluster`` using a separate scaler and K-means model per value of ``group_col``, which must be non-null.

    Groups are fitted in batches of up to ``MAX_MODELS`` that share each pass. A large group spans many tasks.
    """
    labeled, remaining = [], features
    while True:
        scalers = fit_scalers(remaining, group_col, MAX_MODELS)
        is_fitted = col(group_col) <= next(reversed(scalers), None)
        batch = remaining.filter(is_fitted)
        labeled.append(
            with_segment_by(
                batch, _fit_models(batch, scalers, group_col, settings), group_col
            )
        )
        if len(scalers) < MAX_MODELS:
            return reduce(DataFrame.unionByName, labeled)
        remaining = features.filter(~is_fitted)


def fit_each_start(
    features: DataFrame, settings: FitSettings = DEFAULTS.fit
) -> list[SegmentModel]:
    """Return one model per independent start instead of selecting the best."""
    scaler = fit_scaler(features)
    with PointCloud(features, {EVERYONE: scaler}) as cloud:
        fits = next(
            iter(
                fit_starts(
                    cloud, [settings.clusters], settings, refine_seeds=False
                ).values()
            ),
            [],
        )
    return [SegmentModel.of(scaler, fit.centers) for fit in fits] or [
        SegmentModel(scaler, ())
    ] * settings.starts


def fit_best(
    cloud: PointCloud, cluster_counts: Sequence[int], settings: FitSettings
) -> dict[tuple, KMeansFit]:
    """Return the fit with the lowest within-cluster sum of squares for each ``(group, k)``."""
    return {
        key: fits[_argmin_cost([fit.wcss for fit in fits])]
        for key, fits in fit_starts(cloud, cluster_counts, settings).items()
    }


def fit_starts(
    cloud: PointCloud,
    cluster_counts: Sequence[int],
    settings: FitSettings,
    refine_seeds: bool = True,
) -> dict[tuple, list[KMeansFit]]:
    """Fit every start for each ``(group, k)``, capping k at the group's number of distinct points.

    With ``refine_seeds``, each start first converges on its own summary, which avoids most passes over the full data.
    """
    anchors = sample_anchors(
        cloud, _CELLS_PER_CLUSTER * max(cluster_counts), settings.seed, settings.starts
    )
    cells = summarize_cells(cloud, anchors)

    def compute_cell_moments(candidates: Candidates) -> Candidates:
        return {
            key: cluster_moments(
                cells[key[:2]].positions, centers, cells[key[:2]].weights
            )
            for key, centers in candidates.items()
        }

    def compute_point_moments(candidates: Candidates) -> Candidates:
        log.info("K-means pass over all points for %d candidate(s)", len(candidates))
        return cloud.aggregate(
            {
                key: partial(cluster_moments, centers=centers)
                for key, centers in candidates.items()
            }
        )

    seeds = {
        (group, start, k): _init_centers(
            summary, k, np.random.default_rng([settings.seed, k, start])
        )
        for (group, start), summary in sorted(
            cells.items(), key=lambda item: item[0][1]
        )
        for k in sorted({min(k, len(summary.weights)) for k in cluster_counts})
    }
    if refine_seeds:
        summary_fits = _run_lloyd(
            seeds, compute_cell_moments, anchors, replace(settings, tolerance=1e-9)
        )
        seeds = {key: fit.centers for key, fit in summary_fits.items()}
    initial = {key: _in_order(centers) for key, centers in seeds.items()}

    # Deduplicate starts with identical centers, since their remaining iterations would be identical too.
    distinct = {}
    fit_keys = {
        key: distinct.setdefault((key[0], centers.round(9).tobytes()), key)
        for key, centers in initial.items()
    }
    fits = _run_lloyd(
        {key: initial[key] for key in distinct.values()},
        compute_point_moments,
        anchors,
        settings,
    )

    fits_by_group_and_k = defaultdict(list)
    for (group, _, k), fit_key in fit_keys.items():
        fits_by_group_and_k[group, k].append(fits[fit_key])
    return dict(fits_by_group_and_k)


def refit(
    features: DataFrame,
    model: SegmentModel,
    max_iterations: int = DEFAULTS.fit.max_iterations,
) -> KMeansFit:
    """Warm-start Lloyd's algorithm from a model's centers and scaler, and run until no customer changes cluster.

    Cluster IDs are preserved, and the center of an empty cluster is left unchanged.
    """
    centers, previous = np.array(model.centers), None
    empty_points = np.empty((0, len(model.features)))
    with PointCloud(features, {EVERYONE: model.scaler}) as cloud:
        for _ in range(max_iterations):
            measure = partial(
                _moments_and_reassignments, centers=centers, previous=previous
            )
            totals = sum(
                cloud.aggregate({(EVERYONE,): measure}).values(),
                start=measure(empty_points),
            )
            fit, num_reassigned = (
                KMeansFit.measured(centers, totals[:, :-1]),
                totals[:, -1].sum(),
            )
            centers, previous = centers + fit.shifts, centers
            log.info("refit: %d customer(s) changed cluster", num_reassigned)
            if not num_reassigned:
                break
    return KMeansFit(
        centers, fit.sizes, np.maximum(fit.costs - fit.gains, 0), np.zeros_like(centers)
    )


def _moments_and_reassignments(
    points: np.ndarray, centers: np.ndarray, previous: np.ndarray | None
) -> np.ndarray:
    """Return cluster moments plus a final column counting the points reassigned to each cluster since ``previous``."""
    labels = nearest_center(points, centers)
    reassigned = (
        labels
        if previous is None
        else labels[labels != nearest_center(points, previous)]
    )
    return np.column_stack(
        [
            moments(points, labels, centers),
            np.bincount(reassigned, minlength=len(centers)),
        ]
    )


def _fit_models(
    features: DataFrame,
    scalers: Mapping[Hashable, Scaler],
    group_col: str | None,
    settings: FitSettings,
) -> dict[Hashable, SegmentModel]:
    with PointCloud(features, scalers, group_col) as cloud:
        centers = {
            group: fit.centers
            for (group, _), fit in fit_best(
                cloud, [settings.clusters], settings
            ).items()
        }
    return {
        group: SegmentModel.of(scaler, centers.get(group, ()))
        for group, scaler in scalers.items()
    }


def _init_centers(cells: Cells, k: int, rng: np.random.Generator) -> np.ndarray:
    """Choose initial centers from the weighted cells using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    chosen = []
    sq_distances = np.inf
    weights = cells.weights
    for _ in range(k):
        sampled = rng.choice(
            len(weights),
            2 + int(math.log(k)) if chosen else 1,
            p=weights / weights.sum(),
        )
        trial_sq_distances = np.minimum(
            sq_distances, squares_to_centers(cells.positions, cells.positions[sampled])
        )
        best = _argmin_cost(trial_sq_distances @ cells.weights)
        chosen.append(sampled[best])
        sq_distances = trial_sq_distances[best]
        weights = trial_sq_distances[best] * cells.weights
    return cells.positions[chosen]


def _run_lloyd(
    candidates: Candidates,
    moments_fn: Callable[[Candidates], Candidates],
    anchors: Mapping[tuple, np.ndarray],
    settings: FitSettings,
) -> dict[tuple, KMeansFit]:
    """Run Lloyd's algorithm. Each fit holds the last evaluated centers, so its sizes and costs are exact."""
    fits = {}
    for _ in range(settings.max_iterations):
        new_fits = {
            key: KMeansFit.measured(candidates[key], totals)
            for key, totals in moments_fn(candidates).items()
        }
        fits.update(new_fits)
        candidates = {
            key: _next_centers(fit, anchors[key[:2]])
            for key, fit in new_fits.items()
            if not fit.has_settled(settings.tolerance)
        }
        if not candidates:
            return fits
    log.warning(
        "%d K-means start(s) still moved after %d iterations",
        len(candidates),
        settings.max_iterations,
    )
    return fits


def _next_centers(fit: KMeansFit, anchors: np.ndarray) -> np.ndarray:
    """Return the cluster means, reinitializing each empty cluster at the anchor farthest from its nearest center."""
    centers = fit.centers + fit.shifts
    for empty_cluster in np.flatnonzero(fit.sizes == 0):
        centers[empty_cluster] = anchors[
            squares_to_centers(anchors, centers).min(axis=0).argmax()
        ]
    return centers


def _argmin_cost(costs: Sequence[float]) -> int:
    """Return the index of the first minimum cost, comparing as float32 so ties do not depend on summation order."""
    return int(np.asarray(costs, dtype=np.float32).argmin())


def _in_order(centers: np.ndarray) -> np.ndarray:
    """Sort centers lexicographically so that cluster IDs do not depend on sampling order."""
    return centers[np.lexsort(centers.round(9).T[::-1])]
