"""End-to-end pipeline from raw purchases or order lines to fitted segments, a saved model, a star schema and reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from buyerscope.functions.demand import total_spend
from buyerscope.functions.sql import named_columns
from buyerscope.model import MODEL_FEATURES, SegmentModel
from buyerscope.operators.adapters import with_surrogate_ids, with_line_numbers
from buyerscope.operators.clustering.selection import sweep_cluster_counts
from buyerscope.operators.features import customer_features
from buyerscope.operators.journeys import (
    JOURNEY_COLUMNS,
    LINE_COLUMNS,
    find_journey_skew,
)
from buyerscope.operators.profiles import summarize_clusters
from buyerscope.operators.quality import enforce_purchase_checks, purchase_checks
from buyerscope.operators.scoring import with_segment
from buyerscope.operators.star import StarSchema, prepare_star
from buyerscope.plans import publishing
from buyerscope.plans.ingestion import write_accepted, write_priced_transactions
from buyerscope.plans.training import sweep_table
from buyerscope.session import run_concurrently
from buyerscope.settings import DEFAULTS, Settings
from buyerscope.sources.files import join_path
from buyerscope.sources.models import save_model
from buyerscope.sources.schemas import BUSINESS_COLUMNS, SCHEMAS
from buyerscope.sources.scratch import resolve_output_folder, pin
from buyerscope.sources.sinks import write_table
from buyerscope.sources.tables import (
    read_parquet,
    read_table,
    require_columns,
    scan_transactions,
    table_path,
)


class Segmentation(NamedTuple):
    """Result of a segmentation run. The star schema is read back from the output folder."""

    model: SegmentModel
    model_location: str
    star: StarSchema
    summary: DataFrame
    features: DataFrame


def run_segmentation(
    deliveries: DataFrame,
    region_metadata: DataFrame | Mapping,
    output: str,
    settings: Settings = DEFAULTS,
) -> Segmentation:
    """Validate raw purchases, select the cluster count, fit the model, and write all outputs to one folder.

    Invalid rows are quarantined; in strict mode they fail the run before anything is written. Every output is
    overwritten, so an interrupted run can be recovered by rerunning it.
    """
    deliveries = with_line_numbers(deliveries)
    if settings.strict:
        enforce_purchase_checks(deliveries, settings.rules)
    checks = purchase_checks(settings.rules)
    accepted, write_rejected = write_accepted(
        deliveries, checks, "purchase_id", output, "purchases"
    )
    accepted = accepted.select("purchase_id", *BUSINESS_COLUMNS)
    return _fit_and_publish(
        accepted, "purchase_id", region_metadata, output, settings, write_rejected
    )


def run_order_lines(
    lines: DataFrame,
    bands: DataFrame | Mapping,
    region_metadata: DataFrame | Mapping,
    output: str,
    settings: Settings = DEFAULTS,
) -> Segmentation:
    """Price, adjust and validate unpriced order lines, then fit and publish as in :func:`run_segmentation`.

    The transaction and quarantine tables are written under ``prepared``, so that ``transactions`` does not collide
    with the report table ``Transactions`` on a case-insensitive file system.
    """
    transactions = write_priced_transactions(
        lines, bands, join_path(output, "prepared"), settings
    )
    return run_prepared(transactions, region_metadata, output, settings)


def run_prepared(
    transactions: DataFrame,
    region_metadata: DataFrame | Mapping,
    output: str,
    settings: Settings = DEFAULTS,
) -> Segmentation:
    """Fit and publish from a transaction table of order lines. Assumes rows are already validated and numbered."""
    columns = ("line_id", *LINE_COLUMNS, *JOURNEY_COLUMNS)
    require_columns(transactions, columns)
    return _fit_and_publish(
        transactions.select(*columns), "line_id", region_metadata, output, settings
    )


def _fit_and_publish(
    accepted: DataFrame,
    key: str,
    region_metadata: DataFrame | Mapping,
    output: str,
    settings: Settings,
    *concurrent_actions: Callable[[], object],
) -> Segmentation:
    """Fit and publish from validated, stored rows keyed by ``key``. Runs ``concurrent_actions`` during the fit."""
    spark = accepted.sparkSession
    accepted = accepted.withColumnRenamed(key, "purchase_id")
    features = customer_features(
        accepted.withColumn("total_spend", total_spend()), settings.as_of
    )
    prepared = prepare_star(accepted, features, region_metadata)
    sweep, skew, *_ = run_concurrently(
        spark,
        lambda: sweep_cluster_counts(prepared.customers, settings.fit),
        lambda: find_journey_skew(accepted, unique=True),
        *concurrent_actions,
    )
    model = sweep.model
    summary = pin(
        summarize_clusters(
            with_segment(prepared.customers, model), model, settings.strategy
        )
    )

    def write_tables() -> StarSchema:
        star_schema = prepared.with_segments(model, settings.strategy, skew)
        star_schema = star_schema._replace(
            fact=star_schema.fact.withColumnRenamed("purchase_id", key)
        )
        written = publishing.write_star_schema(
            star_schema, output, settings.fact_by_month
        )
        publishing.write_report_tables(written, summary, output, settings.report_format)
        return written

    star, model_location, *_ = run_concurrently(
        spark,
        write_tables,
        lambda: save_model(spark, model, output, settings.as_of),
        lambda: write_table(
            sweep_table(spark, sweep).coalesce(1), output, "cluster_count_sweep"
        ),
        lambda: publishing.write_radar(summary, output),
        lambda: publishing.write_report_text(summary, output),
    )
    return Segmentation(
        model,
        model_location,
        star,
        summary,
        prepared.customers.select("customer_id", *MODEL_FEATURES),
    )


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    column_map: Mapping[str, str] | None = None,
    purchases: str | None = None,
) -> DataFrame:
    """Run the pipeline on a data folder and return the written customer dimension joined with customer features.

    ``purchases`` overrides the input location, for example to read prepared transactions. ``column_map`` maps the
    columns of a table that does not follow the declared schema. With either option, only identical rows count as
    duplicates.
    """
    location = (
        purchases or settings.accepted_location or table_path(data_dir, "purchases")
    )
    source = read_parquet(spark, location)
    if column_map is None and purchases is None:
        # Under the declared schema a missing column reads as nulls, and the run would publish empty tables.
        require_columns(source, ("purchase_id", *BUSINESS_COLUMNS))
        raw_purchases = read_parquet(spark, location, SCHEMAS["purchases"])
    else:
        raw_purchases = with_surrogate_ids(
            scan_transactions(spark, source, column_map, keep_unreadable=True)
        )
    metadata = read_table(spark, data_dir, "region_metadata")
    result = run_segmentation(
        raw_purchases, metadata, resolve_output_folder(spark, output), settings
    )
    return result.star.customers.join(result.features, "customer_id")


def segment_order_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    transactions: str | None = None,
) -> DataFrame:
    """Run the pipeline on unpriced order lines and return each customer's features, segment and fact table totals.

    ``fact_rows`` and ``fact_spend`` are aggregated from the written fact table, and are 0 for a customer who bought
    only in regions without metadata. ``transactions`` is the location of a prepared table to use as input instead.
    """
    metadata = read_table(spark, data_dir, "region_metadata")
    folder = resolve_output_folder(spark, output)
    if transactions:
        result = run_prepared(
            read_parquet(spark, transactions), metadata, folder, settings
        )
    else:
        lines, bands = (
            read_table(spark, data_dir, name)
            for name in ("demand_lines", "price_bands")
        )
        require_columns(
            read_parquet(spark, table_path(data_dir, "demand_lines")), lines.columns
        )
        result = run_order_lines(lines, bands, metadata, folder, settings)
    segments = result.star.customers.select(
        "customer_id", "cluster", "targeting_strategy"
    )
    sales = result.star.fact.groupBy("customer_id").agg(
        *named_columns(fact_rows="count(*)", fact_spend="sum(total_spend)")
    )
    customers = result.features.join(segments, "customer_id").join(
        sales, "customer_id", "left"
    )
    return customers.fillna(0, ["fact_rows", "fact_spend"])
