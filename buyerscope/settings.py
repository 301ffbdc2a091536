"""Configuration options and their defaults."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date, timedelta
from typing import Any

from buyerscope.errors import ConfigurationError


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ConfigurationError(message)


@dataclass(frozen=True)
class QualityRules:
    """Inclusive bounds for a valid purchase."""

    min_price: float = 10.0
    max_price: float = 5000.0
    min_units: int = 1
    max_units: int = 50
    first_day: date = date(2023, 1, 1)
    last_day: date = date(2024, 12, 31)

    def __post_init__(self):
        _require(self.min_price <= self.max_price, "min_price is above max_price")
        _require(self.min_units <= self.max_units, "min_units is above max_units")
        _require(self.first_day <= self.last_day, "first_day is after last_day")


@dataclass(frozen=True)
class DemandFactors:
    """Calendar effects on unit demand. Uplifts are additive; the seasonal factor multiplies the result."""

    holiday_uplift: float = 0.3
    weekend_uplift: float = 0.2
    q4_factor: float = 1.4
    summer_factor: float = 0.8


@dataclass(frozen=True)
class StrategyRules:
    """Recency thresholds: a customer is recent below ``recent_days`` and inactive above ``inactive_days``."""

    recent_days: int = 60
    inactive_days: int = 180


@dataclass(frozen=True)
class FitSettings:
    """Settings for K-means training and cluster count selection.

    Attributes:
        clusters: Number of clusters for jobs that do not select it automatically.
        seed: Seed for all random operations.
        starts: Number of independent K-means initializations; the best fit is kept.
        max_iterations: Maximum number of iterations per initialization.
        tolerance: Convergence threshold on the distance from each center to its cluster's mean, in scaled units.
        elbow_clusters: Maximum k for the elbow curve, which starts at k = 1.
        silhouette_clusters: Maximum k for the silhouette comparison, which starts at k = 2.
        min_clusters: Minimum cluster count; a smaller selected k is raised to this value.
        silhouette_error: Guaranteed error bound for an estimated silhouette score.
    """

    clusters: int = 4
    seed: int = 42
    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 0.01
    elbow_clusters: int = 10
    silhouette_clusters: int = 7
    min_clusters: int = 4
    silhouette_error: float = 0.02

    def __post_init__(self):
        for name in (
            "clusters",
            "starts",
            "max_iterations",
            "tolerance",
            "min_clusters",
            "silhouette_error",
        ):
            _require(getattr(self, name) > 0, f"{name} must be positive")
        _require(self.seed >= 0, "seed must not be negative")
        _require(
            self.elbow_clusters >= max(self.silhouette_clusters, self.min_clusters),
            "elbow_clusters must cover silhouette_clusters and min_clusters",
        )


@dataclass(frozen=True)
class StreamSettings:
    """Settings for streaming triggers and online cluster center updates.

    Attributes:
        trigger_interval: Processing-time interval, such as ``"1 minute"``, for a stream that runs until stopped.
            If unset, the stream processes the available files and terminates.
        files_per_batch: Maximum number of new files per micro-batch, so that a backlog is committed incrementally.
        compact_after: Number of micro-batches between compactions of an upsert table. Lower values make reads
            cheaper and writes more expensive.
        prior_weight: Initial weight of a saved center in streaming updates, expressed as a number of requests.
        decay: Decay factor applied to a center's weight for each request assigned to it.
        max_pull: If set, clips a request's distance to its center to this value, in scaled units, during updates.
    """

    trigger_interval: str | None = None
    files_per_batch: int = 1_000
    compact_after: int = 30
    prior_weight: float = 100.0
    decay: float = 0.99999
    max_pull: float | None = None

    def __post_init__(self):
        _require(self.files_per_batch > 0, "files_per_batch must be positive")
        _require(self.compact_after > 0, "compact_after must be positive")
        _require(self.prior_weight >= 0, "prior_weight must not be negative")
        _require(0 <= self.decay <= 1, "decay must lie between 0 and 1")
        _require(
            self.max_pull is None or self.max_pull > 0, "max_pull must be positive"
        )


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a run.

    Attributes:
        cutoff: First day of the first month that is held out from training.
        strict: Fail a batch job on the first quality rule violation instead of quarantining invalid rows.
        fact_by_month: Partition the fact table by month to allow partition pruning, at the cost of more files.
        report_format: ``"parquet"`` or ``"csv"``, for the three report tables.
        model_location: Location of saved models to use instead of the data folder's ``stored_models``.
        accepted_location: The ``accepted_purchases`` of an earlier run, for batch jobs to read instead of the data
            folder's ``purchases``. That table is already deduplicated, which saves most jobs their largest shuffle.
    """

    rules: QualityRules = QualityRules()
    demand: DemandFactors = DemandFactors()
    strategy: StrategyRules = StrategyRules()
    fit: FitSettings = FitSettings()
    stream: StreamSettings = StreamSettings()
    cutoff: date = date(2024, 7, 1)
    strict: bool = False
    fact_by_month: bool = False
    report_format: str = "parquet"
    model_location: str | None = None
    accepted_location: str | None = None

    def __post_init__(self):
        _require(self.cutoff.day == 1, "cutoff must be the first day of a month")
        _require(
            self.report_format in ("parquet", "csv"),
            "report_format must be 'parquet' or 'csv'",
        )

    @property
    def as_of(self) -> date:
        """The reference date for computing recency."""
        return self.rules.last_day

    @property
    def last_training_day(self) -> date:
        """The day before the cutoff."""
        return self.cutoff - timedelta(days=1)

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a TOML file whose keys and sections match the field names. Omitted keys use defaults."""
        try:
            with open(path, "rb") as file:
                return _apply_overrides(cls(), tomllib.load(file))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigurationError(
                f"cannot read settings from {path}: {error}"
            ) from error


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    field_names = {field.name for field in fields(section)}
    changes = {}
    for name, value in overrides.items():
        _require(
            name in field_names,
            f"unknown setting '{name}'; expected one of {', '.join(sorted(field_names))}",
        )
        default = getattr(section, name)
        _require(
            type(value) in _accepted_types(default),
            f"setting '{name}' has the wrong type: {value!r}",
        )
        changes[name] = (
            _apply_overrides(default, value) if is_dataclass(default) else value
        )
    return replace(section, **changes)


def _accepted_types(default: Any) -> tuple[type, ...]:
    if is_dataclass(default):
        return (dict,)
    if default is None:
        return (str,)
    return (int, float) if isinstance(default, float) else (type(default),)


DEFAULTS = Settings()
