"""Z-score standardization. Unlike MLlib's default scaler, it centers values and uses population standard deviation."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

from pyspark.sql import DataFrame, Row

from buyerscope.functions.sql import literal, named_columns
from buyerscope.model import MODEL_FEATURES, Scaler

# Relative variation this small is floating-point error from summing doubles in different orders.
NOISE_TOLERANCE = 1e-12


def spread(feature: str) -> str:
    """Build a SQL aggregate for the population standard deviation, which is null if the feature is constant."""
    return f"IF(stddev_pop({feature}) > {literal(NOISE_TOLERANCE)} * abs(avg({feature})), stddev_pop({feature}), NULL)"


def fit_scaler(features: DataFrame, columns: Sequence[str] = MODEL_FEATURES) -> Scaler:
    """Fit each column's mean and standard deviation. A constant column gets scale 1, so its z-scores are 0."""
    return _build_scaler(_compute_scaler_statistics(features, columns).first(), columns)


def fit_scalers(
    features: DataFrame,
    group_by: str,
    count: int,
    columns: Sequence[str] = MODEL_FEATURES,
) -> dict[Hashable, Scaler]:
    """Fit one scaler for each of the ``count`` lowest values of the ``group_by`` column, in ascending order."""
    groups = (
        _compute_scaler_statistics(features, columns, group_by)
        .orderBy(group_by)
        .take(count)
    )
    return {group[group_by]: _build_scaler(group, columns) for group in groups}


def scaled_values(scaler: Scaler, within: str | None = None) -> list[str]:
    """Build SQL for each feature's z-score, in scaler order. Features are columns or fields of struct ``within``."""
    prefix = f"{within}." if within else ""
    return [
        f"(double({prefix}{feature}) - {literal(mean)}) / {literal(scale)}"
        for feature, mean, scale in zip(scaler.features, scaler.means, scaler.scales)
    ]


def standardize(features: DataFrame, scaler: Scaler) -> DataFrame:
    """Add ``z_<feature>`` for each of the scaler's features."""
    return features.selectExpr(
        "*",
        *(
            f"{z} AS z_{name}"
            for name, z in zip(scaler.features, scaled_values(scaler))
        ),
    )


def _compute_scaler_statistics(
    features: DataFrame, columns: Sequence[str], *group_by: str
) -> DataFrame:
    means = ", ".join(f"coalesce(double(avg({column})), 0D)" for column in columns)
    scales = ", ".join(f"coalesce({spread(column)}, 1D)" for column in columns)
    return features.groupBy(*group_by).agg(
        *named_columns(means=f"array({means})", scales=f"array({scales})")
    )


def _build_scaler(statistics: Row, columns: Sequence[str]) -> Scaler:
    return Scaler(tuple(columns), tuple(statistics.means), tuple(statistics.scales))
