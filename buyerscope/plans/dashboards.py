"""Dashboard tables and campaign lists, segmented with the latest saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscope.functions.calendar import transaction_month
from buyerscope.functions.money import round_to_cents
from buyerscope.functions.sql import literal, named_columns, share_of
from buyerscope.operators.months import fill_months
from buyerscope.operators.offers import recommend_top_offers, customer_baskets
from buyerscope.operators.profiles import segment_activity
from buyerscope.operators.ranking import top_per_group
from buyerscope.operators.skew import find_hot_keys, salted_join
from buyerscope.operators.star import with_listed_region
from buyerscope.plans.dataset import Dataset
from buyerscope.settings import DEFAULTS, Settings
from buyerscope.sources.scratch import pin

# Width of a grid cell along the recency axis, in days.
RECENCY_STEP = 30


def _with_clusters(
    dataset: Dataset, purchases: DataFrame, *dimensions: str
) -> DataFrame:
    """Like :func:`_aggregate_customer_activity`, but salted for unbounded dimensions such as free-text products."""
    totals = named_columns(
        purchase_count="count(*)",
        units="sum(units_purchased)",
        total_spend="sum(total_spend)",
    )
    activity = purchases.groupBy("customer_id", *dimensions).agg(*totals)
    hot_keys = find_hot_keys(dataset.deliveries, "customer_id")
    return salted_join(
        activity,
        dataset.customers.select("customer_id", "cluster"),
        hot_keys,
        ", ".join(dimensions),
    )


def _aggregate_customer_activity(dataset: Dataset, *dimensions: str) -> DataFrame:
    """Return each customer's cluster and activity, aggregated by ``listed_region``, ``transaction_month`` or both.

    Purchases in regions without metadata count toward cluster assignment but are excluded when grouping by region.
    """
    text_columns = ["region"] if "listed_region" in dimensions else []
    purchases = dataset.purchases_with(*text_columns).withColumn(
        "transaction_month", transaction_month("txn_date")
    )
    if not text_columns:
        return segment_activity(
            purchases, dataset.model, dataset.settings.as_of, *dimensions
        )
    purchases = with_listed_region(purchases, dataset.lookup("region_metadata"))
    activity = segment_activity(
        purchases, dataset.model, dataset.settings.as_of, *dimensions
    )
    return activity.withColumnRenamed("listed_region", "region").filter(
        "region IS NOT NULL"
    )


def region_cluster_heatmap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate purchases, customers and spend by region and segment, with each segment's share of regional spend."""
    return (
        _aggregate_customer_activity(
            Dataset(spark, data_dir, settings), "listed_region"
        )
        .groupBy("region", "cluster")
        .agg(
            *named_columns(
                purchase_count="sum(purchase_count)",
                customer_count="count(*)",
                total_spend="sum(total_spend)",
            )
        )
        .selectExpr("*", f"{share_of('total_spend', 'region')} AS region_share")
    )


def segment_monthly_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute active customers, spend, share of monthly spend and trailing three-month spend by segment and month."""
    monthly = (
        _aggregate_customer_activity(
            Dataset(spark, data_dir, settings), "transaction_month"
        )
        .groupBy("cluster", "transaction_month")
        .agg(
            *named_columns(active_customers="count(*)", total_spend="sum(total_spend)")
        )
    )
    return fill_months(
        monthly, "cluster", literal(settings.rules.first_day), literal(settings.as_of)
    ).selectExpr(
        "*",
        f"{share_of('total_spend', 'transaction_month')} AS month_share",
        "sum(total_spend) OVER (PARTITION BY cluster ORDER BY transaction_month ROWS 2 PRECEDING) AS trailing_spend",
    )


def segment_spend_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a cube over segment, region and month with exact customer counts. A null dimension marks a subtotal.

    A distinct count inside a cube would shuffle every customer eight times. Instead, flag each customer's first row
    per group at each grouping level, so the cube only needs additive aggregates.
    """

    def first_row_flag_sql(*dimensions: str) -> str:
        partition_keys = ", ".join(("customer_id", *dimensions))
        return f"int(row_number() OVER (PARTITION BY {partition_keys} ORDER BY region, transaction_month) = 1)"

    flags = {
        "in_region": first_row_flag_sql("region"),
        "in_month": first_row_flag_sql("transaction_month"),
        "at_all": first_row_flag_sql(),
    }
    measures = {
        name: f"sum({name})" for name in ("purchase_count", "units", "total_spend")
    }
    dimensions = ("cluster", "region", "transaction_month")
    customer_count = """CASE 2 * grouping(region) + grouping(transaction_month)
                        WHEN 0 THEN sum(in_cell) WHEN 1 THEN sum(in_region) WHEN 2 THEN sum(in_month)
                        ELSE sum(at_all) END"""
    return (
        _aggregate_customer_activity(
            Dataset(spark, data_dir, settings), "listed_region", "transaction_month"
        )
        .select("*", *named_columns(**flags))
        .groupBy(*dimensions)
        .agg(
            *named_columns(
                **measures,
                in_cell="count(*)",
                **{flag: f"sum({flag})" for flag in flags},
            )
        )
        .cube(*dimensions)
        .agg(*named_columns(**measures, customer_count=customer_count))
    )


def recency_monetary_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a 2D histogram of customers per segment, using 30-day recency bins and power-of-two spend bins."""
    bit_length = f"length(bin(bigint({round_to_cents('monetary')})))"
    bin_columns = named_columns(
        recency_from=f"recency - pmod(recency, {RECENCY_STEP})",
        monetary_from=f"shiftleft(1L, {bit_length} - 1)",
    )
    return (
        Dataset(spark, data_dir, settings)
        .customers.groupBy("cluster", *bin_columns)
        .agg(
            *named_columns(
                customer_count="count(*)",
                mean_recency="avg(recency)",
                mean_monetary="avg(monetary)",
            )
        )
    )


def segment_top_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, top: int = 5
) -> DataFrame:
    """Return each segment's top products by spend. ``lift`` is the ratio of in-segment to overall spend share."""
    dataset = Dataset(spark, data_dir, settings)
    sales = pin(
        _with_clusters(dataset, dataset.purchases_with("product"), "product")
        .groupBy("cluster", "product")
        .agg(*named_columns(total_spend="sum(total_spend)", buyer_count="count(*)"))
        .selectExpr(
            "*", "sum(total_spend) OVER (PARTITION BY product) AS product_spend"
        )
    )
    cluster_shares = (
        sales.groupBy("cluster")
        .agg(*named_columns(spend="sum(total_spend)"))
        .selectExpr("cluster", f"{share_of('spend')} AS cluster_share")
    )
    return (
        top_per_group(
            sales,
            "cluster",
            "product",
            round_to_cents("total_spend"),
            top,
            "product_rank",
        )
        .join(cluster_shares, "cluster")
        .selectExpr(
            "cluster",
            "product_rank",
            "product",
            "total_spend",
            "buyer_count",
            "total_spend / product_spend / cluster_share AS lift",
        )
    )


def top_customers_per_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, top: int = 100
) -> DataFrame:
    """Return each segment's highest-spending customers for campaign targeting."""
    customers = Dataset(spark, data_dir, settings).customers
    return top_per_group(
        customers,
        "cluster",
        "customer_id",
        round_to_cents("monetary"),
        top,
        "spend_rank",
    ).selectExpr(
        "cluster", "spend_rank", "customer_id", "recency", "frequency", "monetary"
    )


def cross_sell_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, top: int = 3
) -> DataFrame:
    """Recommend catalog products each customer has never bought, ranked by buyer count in their segment.

    Products with no buyers in the segment are excluded, so a customer may get fewer than ``top`` offers, or none.
    """
    dataset = Dataset(spark, data_dir, settings)
    baskets = customer_baskets(
        dataset.purchases_with("product"),
        dataset.table("price_bands"),
        dataset.model,
        settings.as_of,
    )
    return recommend_top_offers(pin(baskets), top)
