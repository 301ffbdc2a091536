"""Model selection for the number of segments."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from buyerscope.model import Scaler, SegmentModel
from buyerscope.operators.clustering.kmeans import KMeansFit, fit_best
from buyerscope.operators.clustering.points import EVERYONE, PointCloud
from buyerscope.operators.clustering.silhouette import estimate_silhouettes
from buyerscope.operators.scaling import fit_scaler
from buyerscope.settings import DEFAULTS, FitSettings

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sweep:
    """Results of a sweep over k: the best fit for each k, the candidates' silhouette scores, and the selected k."""

    scaler: Scaler
    fits: dict[int, KMeansFit]
    silhouettes: dict[int, float]
    chosen: int

    @property
    def elbow_curve(self) -> dict[int, float]:
        """The within-cluster sum of squares for each number of clusters."""
        return {k: fit.wcss for k, fit in self.fits.items()}

    @property
    def model(self) -> SegmentModel:
        """The selected model. It has no centers if there were no customers."""
        return SegmentModel.of(
            self.scaler, self.fits[self.chosen].centers if self.fits else ()
        )


def choose_k(
    silhouettes: Mapping[int, float], min_clusters: int = DEFAULTS.fit.min_clusters
) -> int:
    """Return the k with the highest silhouette score (smallest k on ties), with a lower bound of ``min_clusters``."""
    return max(max(sorted(silhouettes), key=silhouettes.get, default=0), min_clusters)


def sweep_cluster_counts(
    features: DataFrame, settings: FitSettings = DEFAULTS.fit
) -> Sweep:
    """Fit K-means for each k on checkpointed features, and select k by silhouette score.

    Each k is fitted once; the elbow curve, the silhouette scores and the final model reuse those fits.
    """
    scaler = fit_scaler(features)
    with PointCloud(features, {EVERYONE: scaler}) as cloud:
        fits = {
            k: fit
            for (_, k), fit in fit_best(
                cloud, range(1, settings.elbow_clusters + 1), settings
            ).items()
        }
        candidates = {
            (EVERYONE, k): fit.centers
            for k, fit in fits.items()
            if 2 <= k <= settings.silhouette_clusters
        }
        estimates = estimate_silhouettes(cloud, candidates, settings)
    silhouettes = {
        k: estimate.score
        for (_, k), estimate in estimates.items()
        if estimate.score is not None
    }
    selected_k = min(choose_k(silhouettes, settings.min_clusters), max(fits, default=0))
    log.info("chose %d segments from silhouettes %s", selected_k, silhouettes)
    return Sweep(scaler, fits, silhouettes, selected_k)
