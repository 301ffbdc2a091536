"""Ingestion pipelines: data quality checks, quarantine, pricing, and the transaction table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from buyerscope.functions.calendar import transaction_month
from buyerscope.functions.sql import literal, named_columns
from buyerscope.operators import quality
from buyerscope.operators.adapters import POS_COLUMN_MAP, parse_text_export
from buyerscope.operators.features import split_by_time
from buyerscope.operators.journeys import (
    JOURNEY_ORDER,
    find_journey_skew,
    transaction_table,
)
from buyerscope.operators.pricing import with_adjusted_units, with_catalog_price
from buyerscope.operators.ranking import with_position
from buyerscope.plans.dataset import Dataset
from buyerscope.session import run_concurrently
from buyerscope.settings import DEFAULTS, Settings
from buyerscope.sources.scratch import resolve_output_folder
from buyerscope.sources.sinks import write_table
from buyerscope.sources.tables import read_table


def write_accepted(
    rows: DataFrame, checks: quality.Checks, key: str, folder: str, table_suffix: str
) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Write valid, deduplicated rows to ``accepted_<table_suffix>``.

    Returns the accepted rows and a callable that writes the remaining rows to ``rejected_<table_suffix>``.
    Nothing depends on the rejected rows, so the caller can write them concurrently with its next step.
    """
    accepted = write_table(
        quality.deduplicate_valid_rows(rows, checks, key),
        folder,
        f"accepted_{table_suffix}",
    )

    def write_rejected() -> DataFrame:
        return write_table(
            quality.rejected_rows(rows, checks, key, accepted),
            folder,
            f"rejected_{table_suffix}",
        )

    return accepted.drop("deliveries"), write_rejected


def validate_purchases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count violations of the four data quality rules and flag the first rule that would fail in strict mode."""
    raw_purchases = Dataset(spark, data_dir, settings).deliveries
    return quality.violation_report(
        raw_purchases, quality.range_checks(settings.rules), ["purchase_id"]
    )


def quarantine_purchases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split raw purchases into accepted and rejected tables, and return rejection counts by purchase and reason."""
    raw_purchases = Dataset(
        spark, data_dir, replace(settings, accepted_location=None)
    ).deliveries
    checks = quality.purchase_checks(settings.rules)
    _, write_rejected = write_accepted(
        raw_purchases,
        checks,
        "purchase_id",
        resolve_output_folder(spark, output),
        "purchases",
    )
    count_exprs = named_columns(
        deliveries="count(*) + int(reason = 'duplicate')", rejected_rows="count(*)"
    )
    return write_rejected().groupBy("purchase_id", "reason").agg(*count_exprs)


def duplicate_purchases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find purchases with identical business columns, counting redeliveries and distinct purchase IDs separately."""
    return quality.duplicate_groups(
        Dataset(spark, data_dir, settings).deliveries
    ).selectExpr(
        "first_purchase_id",
        "customer_id",
        "txn_date",
        "row_count",
        "purchase_count",
        "redeliveries",
    )


def unlisted_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report products and regions missing from the reference tables, with the affected purchase count and spend.

    ``listed_as`` is a reference name that differs only in case, surrounding spaces or Unicode form, if one exists.
    """
    data = Dataset(spark, data_dir, settings)
    match_key_expr = "collate(trim(name), 'UNICODE_CI') AS spelling"
    products = data.table("price_bands").selectExpr(
        "'product' AS kind", "product AS name"
    )
    known_names = products.union(
        data.table("region_metadata").selectExpr("'region'", "region")
    )
    name_lookup = (
        known_names.selectExpr("*", match_key_expr)
        .groupBy("kind", "spelling")
        .agg(*named_columns(listed_as="min(name)"))
    )
    return (
        data.purchases_with("product", "region")
        .unpivot("total_spend", ["product", "region"], "kind", "name")
        .groupBy("kind", "name")
        .agg(*named_columns(purchase_count="count(*)", total_spend="sum(total_spend)"))
        .join(known_names, ["kind", "name"], "left_anti")
        .selectExpr("*", match_key_expr)
        .join(name_lookup, ["kind", "spelling"], "left")
        .selectExpr("kind", "name", "listed_as", "purchase_count", "total_spend")
    )


def enrich_purchases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the transaction table: valid purchases with calendar, spend and journey columns."""
    data = Dataset(spark, data_dir, settings)
    transactions = transaction_table(data.sound_deliveries, skew=data.skew)
    return write_table(
        transactions, resolve_output_folder(spark, output), "transactions"
    )


def price_from_catalog(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    bands: DataFrame | Mapping | None = None,
) -> DataFrame:
    """Price order lines from their product's price band, with a ``status`` explaining any unpriced lines.

    ``bands`` overrides the ``price_bands`` table. In strict mode, an unknown product raises an error.
    """
    order_lines = read_table(spark, data_dir, "demand_lines").dropDuplicates(
        ["line_id", "product"]
    )
    bands = read_table(spark, data_dir, "price_bands") if bands is None else bands
    return with_catalog_price(order_lines, bands, settings.strict).selectExpr(
        "line_id", "product", "unit_price", "status"
    )


def adjust_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply holiday, weekend and seasonal factors to each order line's units, keeping the intermediate columns."""
    order_lines = (
        read_table(spark, data_dir, "demand_lines")
        .selectExpr("line_id", "txn_date", "base_units")
        .distinct()
    )
    return with_adjusted_units(order_lines, settings.demand, settings.rules).drop(
        "txn_date", "base_units"
    )


def prepare_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the transaction table from unpriced order lines: price, adjust demand, validate and add journey columns.

    Invalid lines are written to ``rejected_lines``. In strict mode, the run fails instead, before anything is written.
    """
    order_lines, bands = (
        read_table(spark, data_dir, name) for name in ("demand_lines", "price_bands")
    )
    return write_priced_transactions(
        order_lines, bands, resolve_output_folder(spark, output), settings
    )


def write_priced_transactions(
    order_lines: DataFrame,
    bands: DataFrame | Mapping,
    folder: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the :func:`prepare_transactions` pipeline on ``order_lines`` and return the written transaction table."""
    priced = with_catalog_price(order_lines, bands, settings.strict)
    with_adjustments = with_adjusted_units(priced, settings.demand, settings.rules)
    adjusted = with_adjustments.selectExpr(*priced.columns, "units_purchased")

    null_check = quality.completeness_check(order_lines.columns)
    range_checks = quality.range_checks(settings.rules)
    if settings.strict:
        quality.enforce_checks(adjusted, {**range_checks, **null_check}, ["line_id"])
    checks = {
        **null_check,
        "unknown_product": "status <> 'unknown_product'",
        **range_checks,
    }
    accepted, write_rejected = write_accepted(
        adjusted, checks, "line_id", folder, "lines"
    )

    def write_transactions() -> DataFrame:
        skew = find_journey_skew(accepted, "line_id", unique=True)
        return write_table(
            transaction_table(accepted, "line_id", skew), folder, "transactions"
        )

    return run_concurrently(
        order_lines.sparkSession, write_transactions, write_rejected
    )[0]


def ingest_till_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    column_map: Mapping[str, str] = POS_COLUMN_MAP,
) -> DataFrame:
    """Parse a legacy point-of-sale (POS) text export into typed transactions and return every row with its status.

    Valid rows are written to ``till_transactions``, invalid rows with their raw text to ``rejected_till_exports``.
    """
    exports = parse_text_export(
        read_table(spark, data_dir, "till_exports"),
        "export_id",
        column_map,
        settings.rules,
    )
    folder = resolve_output_folder(spark, output)
    accepted, rejected = run_concurrently(
        spark,
        lambda: write_table(
            exports.filter("status = 'ok'").drop("original", "status"),
            folder,
            "till_transactions",
        ),
        lambda: write_table(
            exports.filter("status <> 'ok'"), folder, "rejected_till_exports"
        ),
    )
    return accepted.selectExpr("*", "'ok' AS status").unionByName(
        rejected.drop("original")
    )


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    cutoff: date | None = None,
) -> DataFrame:
    """Write valid purchases before the cutoff month to the ``train`` table and the rest to the ``test`` table."""
    data = Dataset(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output)

    def write_split(raw_purchases: DataFrame, split_name: str) -> DataFrame:
        purchases = data.valid(raw_purchases, "product", "region")
        purchases = purchases.withColumn(
            "transaction_month", transaction_month("txn_date")
        )
        return write_table(purchases, folder, split_name).selectExpr(
            "purchase_id",
            "customer_id",
            "txn_date",
            "transaction_month",
            f"{literal(split_name)} AS split",
        )

    raw_train, raw_test = split_by_time(
        data.deliveries, (cutoff or settings.cutoff).replace(day=1)
    )
    train, test = run_concurrently(
        spark,
        lambda: write_split(raw_train, "train"),
        lambda: write_split(raw_test, "test"),
    )
    return train.unionByName(test)


def ordered_journeys(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export valid purchases globally sorted by customer, date and purchase ID. File names follow the sort order."""
    purchases = Dataset(spark, data_dir, settings).purchases.selectExpr(
        "purchase_id", "customer_id", "txn_date"
    )
    numbered = with_position(purchases, JOURNEY_ORDER, "sort_position")
    return write_table(
        numbered, resolve_output_folder(spark, output), "ordered_journeys"
    )
