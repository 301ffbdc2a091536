"""The segmentation model: a scaler and cluster centers, small enough to embed in a query plan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

MODEL_FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "customer_lifetime",
    "avg_purchase_interval",
)

# Maximum number of models (saved versions, or one per group) a job holds at once. Bounds the size of model broadcasts.
MAX_MODELS = 1_000


@dataclass(frozen=True)
class Scaler:
    """Standardizes each named feature as ``(value - mean) / scale``."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def unscale(self, point: Sequence[float]) -> tuple[float, ...]:
        """Convert a scaled point back to original units."""
        return tuple(
            float(value * scale + mean)
            for value, mean, scale in zip(point, self.means, self.scales)
        )


@dataclass(frozen=True)
class SegmentModel:
    """Cluster centers in scaled units and in the scaler's feature order. A center's index is its cluster ID."""

    scaler: Scaler
    centers: tuple[tuple[float, ...], ...]

    @classmethod
    def of(cls, scaler: Scaler, centers: Iterable[Iterable[float]]) -> SegmentModel:
        """Build a model from any nested sequence of centers, such as an array."""
        return cls(
            scaler, tuple(tuple(float(value) for value in center) for center in centers)
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in this model's order."""
        return self.scaler.features

    @property
    def centroids(self) -> list[tuple[float, ...]]:
        """The centers in original units."""
        return [self.scaler.unscale(center) for center in self.centers]

    def reordered(self, features: Sequence[str] = MODEL_FEATURES) -> SegmentModel:
        """Return an equivalent model with its features in the given order."""
        positions = [self.features.index(feature) for feature in features]

        def reorder(values: Sequence[float]) -> tuple[float, ...]:
            return tuple(values[position] for position in positions)

        scaler = Scaler(
            tuple(features), reorder(self.scaler.means), reorder(self.scaler.scales)
        )
        return SegmentModel.of(scaler, map(reorder, self.centers))
