"""Mini-batch K-means (Sculley, "Web-Scale K-Means Clustering", 2010) with exponentially decaying row weights."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from buyerscope.functions.sql import literal, named_columns
from buyerscope.model import Scaler, SegmentModel
from buyerscope.operators.scoring import offsets_from_center, with_segment
from buyerscope.settings import DEFAULTS, StreamSettings

TRACKED_CENTERS_SCHEMA = (
    "cluster int, center array<double>, weight double, request_count bigint"
)


class TrackedCenter(NamedTuple):
    """A center in scaled units, with its decayed weight and the cumulative count of rows assigned to it."""

    cluster: int
    center: Sequence[float]
    weight: float
    request_count: int


def init_tracked_centers(
    model: SegmentModel, settings: StreamSettings = DEFAULTS.stream
) -> list[TrackedCenter]:
    """Return the initial state of a model's centers, before any batch is processed."""
    weight = float(settings.prior_weight)
    return [
        TrackedCenter(cluster, center, weight, 0)
        for cluster, center in enumerate(model.centers)
    ]


def update_centers(
    centers: Sequence[TrackedCenter],
    batch: DataFrame,
    scaler: Scaler,
    settings: StreamSettings = DEFAULTS.stream,
) -> list[TrackedCenter]:
    """Update each center to the weighted mean of its current position and the batch rows assigned to it.

    Decay is applied per assigned row, so weights do not depend on batch boundaries. If set, ``max_pull`` clips each
    row's offset from its center to limit the influence of outliers. Only one row per cluster is collected.
    """
    model = SegmentModel.of(scaler, (state.center for state in centers))
    clip_divisor = (
        f"greatest(distance / {literal(settings.max_pull)}, 1D)"
        if settings.max_pull
        else "1D"
    )
    offset_sums_sql = ", ".join(
        f"sum(nanvl(({offset}) / {clip_divisor}, 0D))"
        for offset in offsets_from_center(model)
    )
    totals = (
        with_segment(batch, model, distance="distance")
        .groupBy("cluster")
        .agg(*named_columns(size="count(*)", pull=f"array({offset_sums_sql})"))
    )
    cluster_stats = {
        cluster: (size, offset_sums) for cluster, size, offset_sums in totals.collect()
    }

    def update_center(state: TrackedCenter) -> TrackedCenter:
        if state.cluster not in cluster_stats:
            return state
        count, offset_sums = cluster_stats[state.cluster]
        decay_factor = settings.decay**count
        batch_weight = (
            (1 - decay_factor) / (1 - settings.decay) if settings.decay < 1 else count
        )
        weight = float(state.weight * decay_factor + batch_weight)
        center = [
            value + offset * (batch_weight / count) / weight
            for value, offset in zip(state.center, offset_sums)
        ]
        return TrackedCenter(state.cluster, center, weight, state.request_count + count)

    return [update_center(state) for state in centers]
