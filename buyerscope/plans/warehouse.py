"""Build the star schema and reports using segments from the latest saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from buyerscope.functions.sql import named_columns
from buyerscope.operators import star
from buyerscope.operators.features import purchase_totals, with_features
from buyerscope.operators.journeys import JOURNEY_ORDER, first_purchases
from buyerscope.operators.profiles import summarize_clusters
from buyerscope.operators.scoring import with_segment
from buyerscope.plans import publishing
from buyerscope.plans.dataset import Dataset
from buyerscope.session import run_concurrently
from buyerscope.settings import DEFAULTS, Settings
from buyerscope.sources.scratch import resolve_output_folder, pin
from buyerscope.sources.tables import create_small_table


def cluster_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each segment by its customers' mean features, its size and its strategy."""
    data = Dataset(spark, data_dir, settings)
    return summarize_clusters(data.customers, data.model, settings.strategy)


def product_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product sold, with a sequential surrogate key assigned in order of first appearance."""
    return star.build_product_dimension(
        Dataset(spark, data_dir, settings).sound_deliveries
    )


def region_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the surrogate key, population and GDP per capita of each region with both purchases and metadata."""
    data = Dataset(spark, data_dir, settings)
    return star.build_region_dimension(
        data.sound_deliveries, data.table("region_metadata")
    )


def customer_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's segment, strategy, sequential surrogate key and RFM deciles."""
    data = Dataset(spark, data_dir, settings)
    return star.build_customer_dimension(
        star.rank_customers(data.features), data.model, settings.strategy
    )


def fact_preview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, rows: int = 5
) -> DataFrame:
    """Return the first fact rows in journey order, computing purchase numbers and segments for their customers only."""
    data = Dataset(spark, data_dir, settings)
    fact_purchases = data.sound_deliveries.join(
        data.lookup("region_metadata"), "region", "left_semi"
    )
    first_rows = first_purchases(
        fact_purchases.selectExpr(*JOURNEY_ORDER, "total_spend"), rows
    )
    preview = create_small_table(
        spark,
        [(row_no, *row) for row_no, row in enumerate(first_rows, start=1)],
        "row_no int, customer_id string, shown_date date, shown_id bigint, shown_spend double",
    )
    histories = data.purchases.filter(
        col("customer_id").isin([row.customer_id for row in first_rows])
    )
    totals = purchase_totals(
        histories.join(broadcast(preview), "customer_id"),
        preview.columns,
        purchase_number="count_if((txn_date, purchase_id) <= (shown_date, shown_id))",
    )
    return with_segment(with_features(totals, settings.as_of), data.model).selectExpr(
        "row_no",
        "shown_id AS purchase_id",
        "customer_id",
        "shown_date AS txn_date",
        "shown_spend AS total_spend",
        "purchase_number",
        "cluster",
    )


def fact_row_loss(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the purchases and spend dropped from the fact table for each region without metadata.

    ``vanished_customers`` counts the affected customers who have no fact rows at all.
    """
    data = Dataset(spark, data_dir, settings)
    # Collapse all regions with metadata into a single null-region group per customer.
    customer_region_totals = (
        star.with_listed_region(
            data.purchases_with("region"), data.lookup("region_metadata")
        )
        .groupBy(
            "customer_id",
            *named_columns(region="IF(listed_region IS NULL, region, NULL)"),
        )
        .agg(*named_columns(purchases="count(*)", spend="sum(total_spend)"))
        .selectExpr(
            "*",
            "bool_or(region IS NULL) OVER (PARTITION BY customer_id) AS stays_in_fact",
        )
    )
    return (
        customer_region_totals.filter("region IS NOT NULL")
        .groupBy("region")
        .agg(
            *named_columns(
                lost_purchases="sum(purchases)",
                lost_spend="sum(spend)",
                customer_count="count(*)",
                vanished_customers="count_if(NOT stays_in_fact)",
            )
        )
    )


def publish_star_schema(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the fact table and the product, region and customer dimensions for BI tools, and return the fact table."""
    star_schema, _ = _build_star(Dataset(spark, data_dir, settings))
    return publishing.write_star_schema(
        star_schema, resolve_output_folder(spark, output), settings.fact_by_month
    ).fact


def publish_report_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the three report tables, then read them back and reconcile them per cluster."""
    data = Dataset(spark, data_dir, settings)
    star_schema, features = _build_star(data)
    summary = summarize_clusters(
        with_segment(features, data.model), data.model, settings.strategy
    )
    written = publishing.write_report_tables(
        star_schema,
        summary,
        resolve_output_folder(spark, output),
        settings.report_format,
    )
    return written.reconciliation()


def publish_radar(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the radar chart table: each segment's mean features, min-max scaled to [0, 1]."""
    return publishing.write_radar(
        cluster_summary(spark, data_dir, settings), resolve_output_folder(spark, output)
    )


def segment_report_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the management report's text, with one line per segment giving its size and strategy."""
    return publishing.write_report_text(
        pin(cluster_summary(spark, data_dir, settings)),
        resolve_output_folder(spark, output),
    )


def _build_star(data: Dataset) -> tuple[star.StarSchema, DataFrame]:
    """Return the star schema and the checkpointed customer features it is built from."""
    inputs = data.sound_deliveries, data.features, data.table("region_metadata")
    model = data.model
    prepared, skew = run_concurrently(
        data.spark, lambda: star.prepare_star(*inputs), lambda: data.skew
    )
    return (
        prepared.with_segments(model, data.settings.strategy, skew),
        prepared.customers,
    )
