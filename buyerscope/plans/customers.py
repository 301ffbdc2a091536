"""Customer-level analytics derived from purchase history, independent of the segmentation model."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from buyerscope.functions.money import round_to_cents
from buyerscope.functions.sql import literal, named_columns, share_of
from buyerscope.model import MODEL_FEATURES
from buyerscope.operators import features
from buyerscope.operators.adapters import order_transactions
from buyerscope.operators.correlation import mid_ranks, pearson
from buyerscope.operators.deciles import (
    DECILE_COLUMNS,
    RFM_METRICS,
    above_quantile,
    with_deciles,
)
from buyerscope.operators.ranking import with_running_total
from buyerscope.operators.scaling import fit_scaler, standardize
from buyerscope.plans.dataset import Dataset
from buyerscope.settings import DEFAULTS, Settings
from buyerscope.sources.models import save_scaler
from buyerscope.sources.scratch import resolve_output_folder, pin
from buyerscope.sources.sinks import write_table
from buyerscope.sources.tables import read_table

# End date of the order system's history.
ORDERS_AS_OF = date(2001, 8, 1)


def rfm_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the customer feature table: RFM, purchase interval, lifetime and the global stddev of intervals."""
    return features.feature_table(
        Dataset(spark, data_dir, settings).purchases, settings.as_of
    )


def rfm_from_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    as_of: date = ORDERS_AS_OF,
) -> DataFrame:
    """Compute the five model features from a normalized schema of orders, line items and parts."""
    lineitem, orders, part = (
        read_table(spark, data_dir, name) for name in ("lineitem", "orders", "part")
    )
    return features.customer_features(
        order_transactions(lineitem, orders, part, settings.rules), as_of
    )


def purchase_rhythm(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's first and last purchase dates and the mean, max and stddev of their purchase intervals."""
    return features.purchase_interval_features(
        Dataset(spark, data_dir, settings).purchases, settings.as_of
    ).selectExpr(
        "customer_id",
        "first_purchase",
        "last_purchase",
        "gap_count",
        "avg_purchase_interval",
        "longest_gap",
        "purchase_std_days",
    )


def standardize_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Convert the five model features to z-scores and save their means and scales to ``scaler`` for later scoring."""
    customers = pin(Dataset(spark, data_dir, settings).features)
    scaler = fit_scaler(customers)
    save_scaler(spark, scaler, resolve_output_folder(spark, output))
    return standardize(customers, scaler).drop(*MODEL_FEATURES)


def rfm_deciles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign RFM deciles to each customer. All are ascending, so recency decile 0 holds the most recent buyers."""
    return with_deciles(
        pin(
            Dataset(spark, data_dir, settings).features.selectExpr(
                "customer_id", *RFM_METRICS
            )
        )
    )


def rfm_decile_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate customer count and spend for each combination of RFM deciles."""
    return (
        with_deciles(
            pin(Dataset(spark, data_dir, settings).features.selectExpr(*RFM_METRICS))
        )
        .groupBy(*DECILE_COLUMNS)
        .agg(*named_columns(customer_count="count(*)", total_spend="sum(monetary)"))
        .selectExpr("*", f"{share_of('total_spend')} AS spend_share")
    )


def spend_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all customers by descending spend and compute their cumulative share of total spend."""
    customers = pin(
        Dataset(spark, data_dir, settings).features.selectExpr(
            "customer_id", "monetary"
        )
    )
    rounded_spend = customers.selectExpr(
        "*", f"{round_to_cents('monetary')} AS rounded"
    )
    return with_running_total(
        rounded_spend, [desc("rounded"), "customer_id"], "monetary"
    ).selectExpr(
        "customer_id",
        "monetary",
        "position AS spend_rank",
        "position / row_count AS customer_share",
        "running_total / grand_total AS cumulative_share",
    )


def winback_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return inactive customers in the top spend quartile, with their last purchase, for re-engagement campaigns."""
    purchases = Dataset(spark, data_dir, settings).purchases_with("product", "region")
    totals = features.purchase_totals(
        purchases, latest="max(struct(txn_date, purchase_id, product, region))"
    )
    latest = (
        "last_purchase",
        "latest.product AS last_product",
        "latest.region AS last_region",
    )
    customers = pin(
        features.with_features(totals, settings.as_of).selectExpr(
            "customer_id", *RFM_METRICS, *latest
        )
    )
    is_high_spend = above_quantile(customers, ["monetary"], Fraction(3, 4))
    return customers.filter(
        f"recency > {settings.strategy.inactive_days} AND {is_high_spend}"
    )


def monthly_rfm_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    month: date | None = None,
) -> DataFrame:
    """Write month-end snapshots of every customer's features, partitioned by month.

    If ``month`` is given, overwrite only that partition and preserve the others.
    """
    snapshots = features.month_end_features(
        Dataset(spark, data_dir, settings).purchases, month or settings.as_of
    )
    if month:
        snapshots = snapshots.filter(f"as_of = last_day({literal(month)})")
    folder = resolve_output_folder(spark, output)
    return write_table(
        snapshots,
        folder,
        "rfm_snapshots",
        partition_by="as_of",
        keep_other_partitions=bool(month),
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the Pearson and Spearman correlations for each pair of model features."""
    customers = pin(Dataset(spark, data_dir, settings).features)
    rank_exprs = {feature: feature for feature in MODEL_FEATURES} | {
        "monetary": round_to_cents("monetary")
    }
    pearson_corr = pearson(customers, MODEL_FEATURES, "pearson")
    spearman_corr = pearson(
        mid_ranks(customers, "customer_id", rank_exprs), MODEL_FEATURES, "spearman"
    )
    return pearson_corr.join(spearman_corr, ["feature_a", "feature_b"])
