"""Score customers and requests with saved models, and track segment changes over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from buyerscope.functions.sql import first_match, literal, named_columns, share_of
from buyerscope.model import MODEL_FEATURES
from buyerscope.operators.features import features_around_cutoff, month_end_features
from buyerscope.operators.scoring import (
    classify,
    scorable_predicate,
    with_margins,
    with_segment,
    with_segment_by,
)
from buyerscope.operators.strategies import saved_strategies, with_cluster_strategy
from buyerscope.plans.dataset import Dataset
from buyerscope.settings import DEFAULTS, Settings
from buyerscope.sources.models import (
    flatten_models,
    load_model,
    model_batches,
    nest_models,
    save_models,
)
from buyerscope.sources.scratch import resolve_output_folder
from buyerscope.sources.tables import read_parquet, table_path

# Sentinel ``from_cluster`` value for customers with no purchases before the cutoff.
NEW_CUSTOMER = -1


def predict(model_location: str, rows: DataFrame) -> DataFrame:
    """Add ``cluster`` and ``status`` to new feature rows, using the latest model saved at ``model_location``.

    Raises ``ModelNotFoundError`` if no model exists, and ``MissingColumnsError`` if a feature column is missing.
    """
    return classify(rows, load_model(rows.sparkSession, model_location))


def predict_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify every scoring request with the latest saved model, rejecting those with invalid feature values."""
    # An explicit schema would fill a missing feature column with nulls instead of raising an error.
    requests = read_parquet(spark, table_path(data_dir, "score_requests"))
    predictions = predict(
        settings.model_location or table_path(data_dir, "stored_models"), requests
    )
    return predictions.selectExpr(
        "request_id", "customer_id", "cluster", "status"
    ).distinct()


def predict_with_model_in_force(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run point-in-time scoring: classify each valid request with the latest model saved on or before its date."""
    data = Dataset(spark, data_dir, settings)
    requests = data.requests.filter(scorable_predicate())
    predictions = []
    batches = list(model_batches(data.models)) or [{}]
    for models in batches:
        model_date_expr = first_match(
            (f"date(requested_at) >= {day}", day) for day in map(literal, models)
        )
        batch_requests = requests.selectExpr(
            "*", f"date({model_date_expr}) AS saved_on"
        )
        if models is not batches[-1]:
            predates_batch = f"requested_at < {literal(min(models))}"
            batch_requests = batch_requests.filter(f"NOT {predates_batch}")
            requests = requests.filter(predates_batch)
        predictions.append(
            with_segment_by(batch_requests, models, "saved_on").selectExpr(
                "request_id", "saved_on", "cluster"
            )
        )
    return reduce(DataFrame.union, predictions)


def score_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's features, segment and strategy using the latest saved model, without refitting."""
    data = Dataset(spark, data_dir, settings)
    return with_cluster_strategy(data.customers, data.model, settings.strategy)


def assign_strategies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the marketing strategy for each cluster of each saved model, with the metrics that determine it."""
    return saved_strategies(
        flatten_models(Dataset(spark, data_dir, settings).models), settings.strategy
    )


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the stored models as a flat table, reload them, and return their centers in scaled and original units."""
    models = Dataset(spark, data_dir, settings).models
    saved = save_models(models, resolve_output_folder(spark, output), keep_others=True)
    return flatten_models(nest_models(saved.join(models, "saved_on", "left_semi")))


def assignment_margins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's cluster assignment margin. A distance ratio near 1 indicates a borderline assignment."""
    data = Dataset(spark, data_dir, settings)
    return with_margins(data.features, data.model).drop(*MODEL_FEATURES)


def segment_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an SCD Type 2 history of customer segments by scoring each customer at every month end."""
    data = Dataset(spark, data_dir, settings)
    customer_window = "OVER (PARTITION BY customer_id ORDER BY as_of)"
    next_month_end = f"last_day(add_months({literal(settings.as_of)}, 1))"
    return (
        with_segment(month_end_features(data.purchases, settings.as_of), data.model)
        .selectExpr(
            "customer_id",
            "as_of",
            "cluster",
            f"lag(cluster) {customer_window} AS previous_cluster",
        )
        .filter("cluster IS DISTINCT FROM previous_cluster")
        .selectExpr(
            "customer_id",
            "as_of AS valid_from",
            f"lead(as_of) {customer_window} AS valid_to",
            "cluster",
        )
        .selectExpr(
            "*",
            f"int(months_between(coalesce(valid_to, {next_month_end}), valid_from)) AS month_count",
        )
    )


def segment_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute segment transition probabilities between consecutive month ends, for forecasting segment sizes."""
    data = Dataset(spark, data_dir, settings)
    next_cluster_expr = "lead(cluster) OVER (PARTITION BY customer_id ORDER BY as_of)"
    return (
        with_segment(month_end_features(data.purchases, settings.as_of), data.model)
        .selectExpr("cluster AS from_cluster", f"{next_cluster_expr} AS to_cluster")
        .filter("to_cluster IS NOT NULL")
        .groupBy("from_cluster", "to_cluster")
        .agg(*named_columns(customer_months="count(*)"))
        .selectExpr(
            "*", f"{share_of('customer_months', 'from_cluster')} AS probability"
        )
    )


def segment_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count customers by their segment on the day before the cutoff and on the as-of date.

    New customers have a ``from_cluster`` of ``NEW_CUSTOMER`` (-1).
    """
    data = Dataset(spark, data_dir, settings)
    return (
        features_around_cutoff(data.purchases, settings.cutoff, settings.as_of)
        .transform(with_segment, data.model, "from_cluster", within="train")
        .transform(with_segment, data.model, "to_cluster", within="final")
        .fillna({"from_cluster": NEW_CUSTOMER})
        .groupBy("from_cluster", "to_cluster")
        .agg(*named_columns(customer_count="count(*)"))
        .selectExpr("*", f"{share_of('customer_count', 'from_cluster')} AS from_share")
    )
