"""Segment profiles: feature means, radar chart values, report text and purchase activity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from buyerscope.functions.sql import literal, named_columns
from buyerscope.model import MODEL_FEATURES, SegmentModel
from buyerscope.operators.features import purchase_totals, totals_over, with_features
from buyerscope.operators.scaling import NOISE_TOLERANCE
from buyerscope.operators.scoring import with_segment
from buyerscope.operators.strategies import with_cluster_strategy
from buyerscope.settings import DEFAULTS, StrategyRules

# Title and line template for the management report.
REPORT_TITLE = "Customer Segmentation Report"
REPORT_LINE = "Cluster %d: %d customers, Strategy: %s"


def summarize_clusters(
    customers: DataFrame, model: SegmentModel, rules: StrategyRules = DEFAULTS.strategy
) -> DataFrame:
    """Return one row per non-empty cluster with its feature means, customer count and strategy."""
    means = {feature: f"avg({feature})" for feature in MODEL_FEATURES}
    return with_cluster_strategy(
        customers.groupBy("cluster").agg(
            *named_columns(**means, customer_count="count(*)")
        ),
        model,
        rules,
    )


def radar_profile(
    summary: DataFrame, metrics: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Min-max scale each summary metric to [0, 1] across clusters. Constant metrics scale to 0."""

    def min_max_scale_sql(metric: str) -> str:
        low = f"min({metric}) OVER ()"
        high = f"max({metric}) OVER ()"
        varies = f"{high} - {low} > {literal(NOISE_TOLERANCE)} * abs({high})"
        return f"IF({varies}, ({metric} - {low}) / ({high} - {low}), 0D) AS {metric}"

    return summary.selectExpr("cluster", *map(min_max_scale_sql, metrics))


def report_lines(summary: DataFrame) -> DataFrame:
    """Format one ``report_line`` per cluster in the summary."""
    line_sql = f"format_string({literal(REPORT_LINE)}, cluster, customer_count, targeting_strategy)"
    return summary.selectExpr("cluster", f"{line_sql} AS report_line")


def segment_activity(
    transactions: DataFrame, model: SegmentModel, as_of: date, *dimensions: str
) -> DataFrame:
    """Aggregate ``purchase_count``, ``units`` and ``total_spend`` by customer and dimensions, and add ``cluster``.

    The cluster is based on all of a customer's purchases. It is computed with a window over the aggregated rows, so
    purchases are scanned once and never joined. The dimensions bound the row count per customer, so their cardinality
    must not grow with purchase volume (e.g. months or regions with metadata).
    """
    activity = purchase_totals(
        transactions, ("customer_id", *dimensions), units="sum(units_purchased)"
    )
    activity = activity.selectExpr(
        "*", "frequency AS purchase_count", "monetary AS total_spend"
    )
    scored = with_segment(
        with_features(totals_over(activity, "PARTITION BY customer_id"), as_of), model
    )
    return scored.selectExpr(
        "customer_id", "cluster", *dimensions, "purchase_count", "units", "total_spend"
    )
