"""Assign feature rows to the nearest cluster center.

Scoring is a projection with the model parameters inlined as literals. It needs no shuffle or Python UDF, and supports
both batch and streaming DataFrames. Distances are Euclidean in scaled units; ties go to the lowest cluster id.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from buyerscope.functions.sql import all_of, is_finite, literal
from buyerscope.model import MODEL_FEATURES, SegmentModel
from buyerscope.operators.scaling import scaled_values
from buyerscope.sources.tables import require_columns, create_small_table


def scorable_predicate(features: Sequence[str] = MODEL_FEATURES) -> str:
    """SQL that is true if every feature is present and finite, and otherwise false."""
    return all_of(map(is_finite, features))


def with_segment(
    rows: DataFrame,
    model: SegmentModel,
    name: str = "cluster",
    *,
    distance: str | None = None,
    within: str | None = None,
) -> DataFrame:
    """Add the nearest cluster's id as column ``name``. It is null if any feature is null.

    Args:
        distance: Optional name of an output column for the distance to the nearest center.
        within: Optional struct column that contains the features.
    """
    # If the squared distances overflow, the centers are negligible, so fall back to the distance from the origin.
    norm_sql = reduce(
        "hypot({}, {})".format,
        (f"_z{axis}" for axis in range(len(model.features))),
        "0D",
    )
    distance_sql = f"IF(array_min(_squares) = double('inf'), {norm_sql}, sqrt(array_min(_squares)))"
    extra_columns = [f"{distance_sql} AS {distance}"] if distance else []
    return _with_model_distances(rows, model, within).selectExpr(
        *_quoted_columns(rows), f"{_nearest('_squares')} AS {name}", *extra_columns
    )


def classify(rows: DataFrame, model: SegmentModel) -> DataFrame:
    """Score external input. ``status`` is ``scored``, or ``rejected`` with a null ``cluster`` for invalid features."""
    require_columns(rows, model.features)
    is_scorable = scorable_predicate(model.features)
    return with_segment(rows.drop("cluster", "status"), model, "_nearest").selectExpr(
        "* EXCEPT (_nearest)",
        f"IF({is_scorable}, _nearest, NULL) AS cluster",
        f"IF({is_scorable}, 'scored', 'rejected') AS status",
    )


def with_margins(rows: DataFrame, model: SegmentModel) -> DataFrame:
    """Add the nearest and second nearest cluster, the distances to both, and the ratio of those distances."""
    other_distances = ", ".join(
        f"IF(cluster = {index}, NULL, _squares[{index}])"
        for index in range(len(model.centers))
    )
    return (
        _with_model_distances(rows, model)
        .selectExpr("*", f"{_nearest('_squares')} AS cluster")
        .selectExpr("*", f"array({other_distances}) AS _others")
        .selectExpr(
            *_quoted_columns(rows),
            "cluster",
            "sqrt(array_min(_squares)) AS distance",
            f"{_nearest('_others')} AS second_cluster",
            "sqrt(array_min(_others)) AS second_distance",
        )
        .selectExpr(
            "*",
            "IF(second_distance = 0, 1D, distance / second_distance) AS distance_ratio",
        )
    )


def with_segment_by(
    rows: DataFrame, models: Mapping[Hashable, SegmentModel], key_column: str
) -> DataFrame:
    """Add ``cluster`` using the model for each row's ``key_column`` value, or null if no model matches.

    Model parameters are broadcast joined as one row per model, so expression size is independent of the model count.
    """
    if not models:
        return rows.selectExpr("*", "int(NULL) AS cluster")
    features = next(iter(models.values())).features
    num_clusters = max(len(model.centers) for model in models.values())
    means = [f"_mean_{feature}" for feature in features]
    scales = [f"_scale_{feature}" for feature in features]
    centers = [
        [f"_center{cluster}_{feature}" for feature in features]
        for cluster in range(num_clusters)
    ]

    fields = [f"{key_column} {rows.schema[key_column].dataType.simpleString()}"]
    fields += [f"{name} double" for name in chain(means, scales, *centers)]
    model_rows = [
        (key, *_as_numbers(model.reordered(features), num_clusters))
        for key, model in models.items()
    ]
    joined = rows.join(
        broadcast(create_small_table(rows.sparkSession, model_rows, ", ".join(fields))),
        key_column,
        "left",
    )

    scaled = [
        f"(double({feature}) - {mean}) / {scale}"
        for feature, mean, scale in zip(features, means, scales)
    ]
    return _with_squared_distances(joined, scaled, centers).selectExpr(
        *_quoted_columns(rows), f"{_nearest('_squares')} AS cluster"
    )


def offsets_from_center(model: SegmentModel) -> list[str]:
    """Build SQL for a row's per-feature offsets from its ``cluster`` center, in scaled units."""
    by_feature = zip(scaled_values(model.scaler), zip(*model.centers))
    return [
        f"{value} - get({literal(coordinates)}, cluster)"
        for value, coordinates in by_feature
    ]


def _as_numbers(model: SegmentModel, num_clusters: int) -> list[float | None]:
    """Flatten means, scales and centers into one list, padding the centers with nulls up to ``num_clusters``."""
    padding = [None] * len(model.features) * (num_clusters - len(model.centers))
    return list(chain(model.scaler.means, model.scaler.scales, *model.centers, padding))


def _with_model_distances(
    rows: DataFrame, model: SegmentModel, within: str | None = None
) -> DataFrame:
    centers = [[literal(value) for value in center] for center in model.centers]
    return _with_squared_distances(rows, scaled_values(model.scaler, within), centers)


def _with_squared_distances(
    rows: DataFrame, scaled: Sequence[str], centers: Sequence[Sequence[str]]
) -> DataFrame:
    """Add the ``_squares`` array of squared distances, given SQL expressions for the row and center coordinates."""
    squared_distances = [
        " + ".join(f"pow(_z{axis} - {value}, 2D)" for axis, value in enumerate(center))
        for center in centers
    ]
    return rows.selectExpr(
        "*", *(f"{value} AS _z{axis}" for axis, value in enumerate(scaled))
    ).selectExpr(
        "*", f"array({', '.join(squared_distances) or 'double(NULL)'}) AS _squares"
    )


def _nearest(distances_column: str) -> str:
    return f"int(array_position({distances_column}, array_min({distances_column}))) - 1"


def _quoted_columns(rows: DataFrame) -> list[str]:
    return [f"`{column}`" for column in rows.columns]
