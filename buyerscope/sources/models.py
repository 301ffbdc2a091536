"""Save and load models.

Models are stored as tables rather than pickles, so any SQL tool can inspect them. There are two equivalent layouts:

* nested, one row per model: ``saved_on, features, means, scales, centers``;
* flat, one row per model, cluster and feature. Models are written in this layout.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from buyerscope.errors import ModelNotFoundError, TableNotFoundError
from buyerscope.functions.sql import literal, named_columns
from buyerscope.model import MAX_MODELS, Scaler, SegmentModel
from buyerscope.sources.files import join_path
from buyerscope.sources.schemas import SCHEMAS
from buyerscope.sources.sinks import write_table
from buyerscope.sources.tables import read_parquet, require_columns, create_small_table

MODEL_TABLE = "segment_model"

_FLAT_VALUES = (
    "cluster",
    "feature_position",
    "feature",
    "feature_mean",
    "feature_scale",
    "center",
)


def flatten_models(nested: DataFrame) -> DataFrame:
    """Convert the nested layout to the flat layout, adding each center in original units as ``centroid``."""
    return (
        nested.selectExpr("*", "posexplode(centers) AS (cluster, point)")
        .selectExpr("*", "posexplode(point) AS (feature_position, center)")
        .selectExpr(
            "saved_on",
            "cluster",
            "features[feature_position] AS feature",
            "feature_position",
            "means[feature_position] AS feature_mean",
            "scales[feature_position] AS feature_scale",
            "center",
            "center * scales[feature_position] + means[feature_position] AS centroid",
        )
    )


def nest_models(flat: DataFrame) -> DataFrame:
    """Convert the flat layout to the nested layout."""
    require_columns(flat, ("saved_on", *_FLAT_VALUES))
    return (
        flat.groupBy("saved_on")
        .agg(
            *named_columns(
                parts=f"sort_array(collect_list(struct({', '.join(_FLAT_VALUES)})))"
            )
        )
        .selectExpr("*", "filter(parts, part -> part.cluster = 0) AS scaler")
        .selectExpr(
            "saved_on",
            "scaler.feature AS features",
            "scaler.feature_mean AS means",
            "scaler.feature_scale AS scales",
            "transform(array_distinct(parts.cluster), c -> filter(parts, part -> part.cluster = c).center) AS centers",
        )
    )


def save_models(nested: DataFrame, folder: str, keep_others: bool = False) -> DataFrame:
    """Save each model's scaler, centers and feature order in one file. Return the flat table read back from storage.

    Overwrites all models in the folder or, with ``keep_others``, only the matching ``saved_on`` partitions.
    """
    flat = flatten_models(nested).coalesce(1)
    return write_table(
        flat,
        folder,
        MODEL_TABLE,
        partition_by="saved_on",
        keep_other_partitions=keep_others,
    )


def save_model(
    spark: SparkSession,
    model: SegmentModel,
    folder: str,
    saved_on: date,
    keep_others: bool = False,
) -> str:
    """Save one model, versioned by ``saved_on``, and return the model table's location."""
    row = (
        saved_on,
        model.features,
        model.scaler.means,
        model.scaler.scales,
        model.centers,
    )
    save_models(
        create_small_table(spark, [row], SCHEMAS["stored_models"]), folder, keep_others
    )
    return join_path(folder, MODEL_TABLE)


def save_successor(
    spark: SparkSession,
    model: SegmentModel,
    folder: str,
    predecessor: date,
    as_of: date,
) -> str:
    """Save a model version dated the later of ``as_of`` and the day after ``predecessor``, keeping other versions."""
    return save_model(
        spark,
        model,
        folder,
        max(as_of, predecessor + timedelta(days=1)),
        keep_others=True,
    )


def save_scaler(spark: SparkSession, scaler: Scaler, folder: str) -> DataFrame:
    """Write a scaler to a standalone ``scaler`` table with one row per feature."""
    rows = zip(
        range(len(scaler.features)), scaler.features, scaler.means, scaler.scales
    )
    table = create_small_table(
        spark,
        rows,
        "feature_position int, feature string, feature_mean double, feature_scale double",
    )
    return write_table(table.coalesce(1), folder, "scaler")


def read_models(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read models saved in either layout and return them in the nested layout."""
    try:
        models = read_parquet(spark, location, schema)
    except TableNotFoundError as error:
        raise ModelNotFoundError(f"no model has been saved at {location}") from error
    return models if "centers" in models.columns else nest_models(models)


def latest_models(nested: DataFrame, count: int) -> dict[date, SegmentModel]:
    """Return the ``count`` most recently saved models keyed by date, newest first."""
    return {
        row.saved_on: SegmentModel.of(
            Scaler(tuple(row.features), tuple(row.means), tuple(row.scales)),
            row.centers,
        )
        for row in nested.orderBy("saved_on", ascending=False).take(count)
    }


def model_batches(nested: DataFrame) -> Iterator[dict[date, SegmentModel]]:
    """Yield all models keyed by date, newest first, in batches small enough to send to every task."""
    remaining = nested
    while batch := latest_models(remaining, MAX_MODELS):
        yield batch
        if len(batch) < MAX_MODELS:
            return
        remaining = nested.filter(f"saved_on < {literal(min(batch))}")


def latest_model(nested: DataFrame) -> tuple[date, SegmentModel]:
    """Return ``(saved_on, model)`` for the most recently saved model."""
    models = latest_models(nested, 1)
    if not models:
        raise ModelNotFoundError("the model table is empty")
    return models.popitem()


def load_model(spark: SparkSession, location: str) -> SegmentModel:
    """Load the most recently saved model from ``location``."""
    return latest_model(read_models(spark, location))[1]
