"""Purchase behavior analytics by product, region, cohort and journey step. No segmentation model is required."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscope.functions.calendar import season_flags, transaction_month
from buyerscope.functions.sql import literal, named_columns
from buyerscope.operators.journeys import with_journeys
from buyerscope.operators.months import fill_months
from buyerscope.operators.pricing import with_demand_factors
from buyerscope.operators.skew import find_hot_keys, salted_join
from buyerscope.plans.dataset import Dataset
from buyerscope.settings import DEFAULTS, Settings
from buyerscope.sources.scratch import pin


def calendar_demand_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare observed and configured demand factors by product, season, holiday and weekend.

    The observed factor is mean units divided by the product's baseline: its mean on days with no calendar flag set.
    """
    flags = season_flags("txn_date")
    demand_by_day_type = (
        Dataset(spark, data_dir, settings)
        .purchases_with("product")
        .withColumns(flags)
        .groupBy("product", *flags)
        .agg(
            *named_columns(purchase_count="count(*)", mean_units="avg(units_purchased)")
        )
    )
    baseline_units_expr = f"max(IF({' + '.join(flags)} = 0, mean_units, NULL)) OVER (PARTITION BY product)"
    return with_demand_factors(demand_by_day_type, "1D", settings.demand).selectExpr(
        "product",
        "CASE WHEN is_q4 = 1 THEN 'q4' WHEN is_summer = 1 THEN 'summer' ELSE 'other' END AS season",
        "is_holiday",
        "is_weekend",
        "purchase_count",
        "mean_units",
        f"try_divide(mean_units, {baseline_units_expr}) AS observed_factor",
        "seasonal_units AS configured_factor",
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly active customers, spend and retention for cohorts defined by first purchase month."""
    activity = (
        Dataset(spark, data_dir, settings)
        .purchases.groupBy(
            "customer_id", transaction_month("txn_date").alias("transaction_month")
        )
        .agg(*named_columns(total_spend="sum(total_spend)"))
        .selectExpr(
            "*",
            "min(transaction_month) OVER (PARTITION BY customer_id) AS cohort_month",
        )
        .groupBy("cohort_month", "transaction_month")
        .agg(
            *named_columns(active_customers="count(*)", total_spend="sum(total_spend)")
        )
    )
    return (
        fill_months(activity, "cohort_month", "cohort_month", literal(settings.as_of))
        .selectExpr(
            "cohort_month",
            "int(months_between(transaction_month, cohort_month)) AS months_since",
            "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size",
            "active_customers",
            "total_spend",
        )
        .selectExpr("*", "active_customers / cohort_size AS retention")
    )


def repeat_purchase_funnel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    last_step: int = 10,
) -> DataFrame:
    """Compute customer reach, mean spend and mean days since the previous purchase for each purchase number.

    Purchases numbered ``last_step`` or higher are grouped into the final funnel step.
    """
    data = Dataset(spark, data_dir, settings)
    step_metrics = (
        with_journeys(data.sound_deliveries, skew=data.skew)
        .groupBy(
            *named_columns(journey_step=f"int(least(purchase_number, {last_step}))")
        )
        .agg(
            *named_columns(
                customer_count=f"count_if(purchase_number <= {last_step})",
                purchase_count="count(*)",
                mean_spend="avg(total_spend)",
                mean_gap_days="avg(days_since_last_purchase)",
            )
        )
    )
    return step_metrics.selectExpr(
        "journey_step",
        "customer_count",
        "purchase_count",
        "customer_count / max(customer_count) OVER () AS reach",
        "mean_spend",
        "mean_gap_days",
    )


def next_product_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the count, share and mean gap in days of each product-to-product transition, for cross-selling."""
    data = Dataset(spark, data_dir, settings)
    transitions = pin(
        with_journeys(data.sound_deliveries, skew=data.skew, previous=["product"])
        .filter("purchase_number > 1")
        .groupBy(*named_columns(from_product="previous_product", to_product="product"))
        .agg(
            *named_columns(
                transition_count="count(*)",
                customer_count="count(DISTINCT customer_id)",
                mean_gap_days="avg(days_since_last_purchase)",
            )
        )
    )
    # Use a salted join: product names are free text, so a best seller's window partition could be too large.
    totals = transitions.groupBy("from_product").agg(
        *named_columns(departures="sum(transition_count)")
    )
    joined = salted_join(
        transitions, totals, find_hot_keys(transitions, "from_product"), "to_product"
    )
    return joined.selectExpr(
        *transitions.columns, "transition_count / departures AS share"
    )


def price_band_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare prices paid with each product's price band, including products with no band or no sales."""
    data = Dataset(spark, data_dir, settings)
    product_sales = (
        data.purchases_with("product")
        .join(data.lookup("price_bands"), "product", "left")
        .groupBy("product")
        .agg(
            *named_columns(
                purchase_count="count(*)",
                below_band="count_if(unit_price < price_low)",
                above_band="count_if(unit_price > price_high)",
                mean_price="try_divide(sum(total_spend), sum(units_purchased))",
            )
        )
    )
    return product_sales.join(data.table("price_bands"), "product", "full").selectExpr(
        "product",
        "price_low IS NOT NULL AS has_band",
        "coalesce(purchase_count, 0) AS purchase_count",
        "IF(price_low IS NULL, NULL, coalesce(below_band, 0)) AS below_band",
        "IF(price_low IS NULL, NULL, coalesce(above_band, 0)) AS above_band",
        "mean_price",
    )


def region_spend_per_capita(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute customer count and spend for each region with metadata, normalized by population and GDP."""
    data = Dataset(spark, data_dir, settings)
    by_region = data.purchases_with("region").groupBy("region")
    sales = by_region.agg(
        *named_columns(buyers="count(DISTINCT customer_id)", spend="sum(total_spend)")
    )
    return (
        data.table("region_metadata")
        .join(sales, "region", "left")
        .selectExpr(
            "region",
            "coalesce(buyers, 0) AS customer_count",
            "coalesce(spend, 0D) AS total_spend",
            "IF(population > 0, population, NULL) AS population",
            "IF(gdp_per_capita > 0, gdp_per_capita, NULL) AS gdp_per_capita",
        )
        .selectExpr(
            "* EXCEPT (population, gdp_per_capita)",
            "1e6 * customer_count / population AS customers_per_million",
            "total_spend / population AS spend_per_capita",
            "total_spend / population / gdp_per_capita AS spend_to_gdp",
        )
    )
