"""Fast approximate aggregates for large customer bases, using sketches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscope.functions.calendar import transaction_month
from buyerscope.functions.sql import literal, named_columns
from buyerscope.model import MODEL_FEATURES
from buyerscope.operators.deciles import RFM_METRICS
from buyerscope.plans.dataset import Dataset
from buyerscope.settings import DEFAULTS, Settings

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2 ** 14 registers give distinct counts a standard error of about 0.8%.
HLL_PRECISION = 14


def _approx_quantiles_sql(column: str, probabilities: Iterable[float]) -> str:
    return f"percentile_approx(double({column}), {literal(probabilities)}, {QUANTILE_ACCURACY})"


def approx_decile_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the decile edges of recency, frequency and spend in one pass. Edges 0 and 10 are exact."""
    probabilities = [decile / 10 for decile in range(1, 10)]
    edges = {
        metric: f"concat(array(double(min({metric}))), {_approx_quantiles_sql(metric, probabilities)}, array(double(max({metric}))))"
        for metric in RFM_METRICS
    }
    return (
        Dataset(spark, data_dir, settings)
        .features.agg(*named_columns(customer_count="count(*)", **edges))
        .unpivot("customer_count", list(edges), "metric", "edges")
        .selectExpr("metric", "posexplode(edges) AS (edge_no, edge)", "customer_count")
    )


def approx_cluster_quartiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each feature's quartiles per segment, giving a profile that is robust to outliers."""
    quartiles = {
        feature: _approx_quantiles_sql(feature, (0.25, 0.5, 0.75))
        for feature in MODEL_FEATURES
    }
    return (
        Dataset(spark, data_dir, settings)
        .customers.groupBy("cluster")
        .agg(*named_columns(customer_count="count(*)", **quartiles))
        .unpivot(["cluster", "customer_count"], list(quartiles), "feature", "q")
        .selectExpr(
            "cluster",
            "feature",
            "customer_count",
            "q[0] AS p25",
            "q[1] AS p50",
            "q[2] AS p75",
        )
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct buyers by region and month. A null dimension marks a subtotal. Purchase counts are exact.

    Subtotals merge the finest-grained HyperLogLog sketches, so purchases are aggregated only once.
    """
    # Hash the IDs because the sketch ignores empty strings, which are valid customer IDs.
    buyer_sketch = f"hll_sketch_agg(xxhash64(customer_id), {HLL_PRECISION})"
    return (
        Dataset(spark, data_dir, settings)
        .purchases_with("region")
        .groupBy("region", transaction_month("txn_date").alias("transaction_month"))
        .agg(*named_columns(purchases="count(*)", buyers=buyer_sketch))
        .cube("region", "transaction_month")
        .agg(
            *named_columns(
                purchase_count="sum(purchases)",
                active_customers="hll_sketch_estimate(hll_union_agg(buyers))",
            )
        )
    )


def approx_heavy_customers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    one_in: int = 1_000,
) -> DataFrame:
    """Find heavy hitters, such as walk-in and reseller accounts, with at least ``1 / one_in`` of all valid purchases.

    The exact total already requires shuffling the purchases, and counting by customer adds little overhead. This job
    therefore uses no sketch and returns exact counts.
    """
    purchases = Dataset(spark, data_dir, settings).purchases
    counts = purchases.groupBy("customer_id").agg(
        *named_columns(estimated_frequency="count(*)")
    )
    total = counts.agg(F.sum("estimated_frequency")).scalar()
    return counts.withColumn("total_purchases", total).filter(
        f"estimated_frequency * {one_in} >= total_purchases"
    )
