"""Assign a marketing strategy to each segment based on its centroid."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from buyerscope.functions.sql import literal, named_columns
from buyerscope.model import SegmentModel
from buyerscope.settings import DEFAULTS, StrategyRules
from buyerscope.sources.tables import create_small_table

# Strategy labels shown in reports and dashboards, formatted as "<name>: <recommended actions>".
HIGH_VALUE = "High-Value Loyal: VIP treatment, exclusive offers"
FREQUENT = "Frequent Buyer: Subscription models, volume discounts"
INACTIVE = "Inactive: Re-engagement campaigns, discounts"
MODERATE = "Moderate Buyer: Cross-sell promotions, loyalty programs"

# Each threshold is a linearly interpolated quantile of one feature over the centroids, not weighted by cluster size.
_THRESHOLDS = {
    "monetary_p75": ("monetary", 0.75),
    "frequency_median": ("frequency", 0.5),
}


def strategy_label_sql(rules: StrategyRules = DEFAULTS.strategy) -> str:
    """Build SQL for the strategy label from ``recency``, ``frequency``, ``monetary`` and the two threshold columns."""
    return f"""CASE WHEN recency < {rules.recent_days} AND monetary > monetary_p75 THEN {literal(HIGH_VALUE)}
                    WHEN frequency > frequency_median THEN {literal(FREQUENT)}
                    WHEN recency > {rules.inactive_days} THEN {literal(INACTIVE)}
                    ELSE {literal(MODERATE)} END"""


def strategy_name_sql(label: str) -> str:
    """Build SQL that extracts the strategy name from a label, dropping the recommended actions."""
    return f"substring_index({label}, ':', 1)"


def cluster_centroids(
    spark: SparkSession, model: SegmentModel, prefix: str = ""
) -> DataFrame:
    """Return one row per cluster with its centroid in original units, in columns named ``<prefix><feature>``."""
    schema = ", ".join(
        ["cluster int", *(f"{prefix}{feature} double" for feature in model.features)]
    )
    return create_small_table(
        spark,
        [(cluster, *centroid) for cluster, centroid in enumerate(model.centroids)],
        schema,
    )


def strategy_thresholds(model: SegmentModel) -> dict[str, float]:
    """Compute the monetary and frequency thresholds a segment must exceed to be labeled high-value or frequent."""
    values = dict(zip(model.features, zip(*model.centroids)))
    return {
        name: float(np.quantile(values[feature], probability)) if values else np.nan
        for name, (feature, probability) in _THRESHOLDS.items()
    }


def with_row_strategy(
    df: DataFrame, model: SegmentModel, rules: StrategyRules, name: str
) -> DataFrame:
    """Label each row (centroid or customer) with a strategy by comparing its features to the model's thresholds."""
    thresholds = (
        f"{literal(value)} AS {threshold}"
        for threshold, value in strategy_thresholds(model).items()
    )
    return df.selectExpr("*", *thresholds).selectExpr(
        *df.columns, f"{strategy_label_sql(rules)} AS {name}"
    )


def saved_strategies(
    flat_models: DataFrame, rules: StrategyRules = DEFAULTS.strategy
) -> DataFrame:
    """Return the centroid, thresholds and ``targeting_strategy`` of each cluster in a flat table of saved models."""
    rfm_features = ("recency", "frequency", "monetary")
    centroid_aggs = {
        feature: f"max(centroid) FILTER (WHERE feature = '{feature}')"
        for feature in rfm_features
    }
    thresholds = (
        f"percentile({feature}, {literal(probability)}) OVER (PARTITION BY saved_on) AS {name}"
        for name, (feature, probability) in _THRESHOLDS.items()
    )
    centroids = (
        flat_models.groupBy("saved_on", "cluster")
        .agg(*named_columns(**centroid_aggs))
        .selectExpr("*", *thresholds)
    )
    return centroids.selectExpr(
        "*", f"{strategy_label_sql(rules)} AS targeting_strategy"
    )


def with_cluster_strategy(
    df: DataFrame, model: SegmentModel, rules: StrategyRules = DEFAULTS.strategy
) -> DataFrame:
    """Add the ``targeting_strategy`` of each row's ``cluster``."""
    centroids = cluster_centroids(df.sparkSession, model)
    labels = with_row_strategy(centroids, model, rules, "targeting_strategy").drop(
        *model.features
    )
    return df.join(broadcast(labels), "cluster", "left").selectExpr(
        *df.columns, "targeting_strategy"
    )
