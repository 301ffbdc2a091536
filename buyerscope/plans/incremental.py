"""Incremental load jobs. Rerunning a job against the same output upserts any new data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from buyerscope.functions.sql import literal
from buyerscope.operators.features import (
    customer_features,
    purchase_totals,
    with_features,
)
from buyerscope.operators.journeys import (
    JOURNEY_COLUMNS,
    JOURNEY_ORDER,
    LINE_COLUMNS,
    transaction_table,
    with_line_columns,
)
from buyerscope.operators.merges import (
    merge_customers,
    merge_journeys,
    merge_totals,
    build_customer_inserts,
)
from buyerscope.operators.scoring import with_segment
from buyerscope.plans.dataset import Dataset
from buyerscope.settings import DEFAULTS, Settings
from buyerscope.sources.arrivals import ingest_new_rows
from buyerscope.sources.files import join_path, partition_values
from buyerscope.sources.scratch import resolve_output_folder, pin
from buyerscope.sources.upserts import UpsertTable

_TOTALS_SCHEMA = (
    "customer_id string, first_purchase date, last_purchase date, frequency bigint, monetary double, "
    "quarters array<date>"
)
_DIMENSION_SCHEMA = "customer_id string, customer_dim_id bigint, cluster int, previous_cluster int, change_type string"


def customer_totals_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of per-customer purchase totals, used to derive features as of any later date."""
    return UpsertTable(
        spark,
        join_path(folder, "customer_totals"),
        ["customer_id"],
        StructType.fromDDL(_TOTALS_SCHEMA),
    )


def incremental_rfm_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update customer features incrementally by upserting purchase totals one booking quarter at a time.

    Each run ingests only new purchases and splits them into one load per quarter. Each load is merged separately and
    exactly once, so later bookings for the same quarter produce an additional load. ``load_count`` is the customer's
    number of distinct booking quarters.
    """
    dataset = Dataset(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output)
    table = customer_totals_table(spark, folder)
    applied_load_ids = set(table.applied_loads())

    def prepare_purchases(raw_purchases: DataFrame) -> DataFrame:
        quarter = "trunc(booked_at, 'quarter') AS quarter"
        return dataset.valid(raw_purchases).selectExpr(
            "purchase_id", "customer_id", "txn_date", "total_spend", quarter
        )

    for batch_id, purchases in ingest_new_rows(
        dataset.deliveries, prepare_purchases, "purchase_id", folder, "quarter"
    ).items():
        for quarter_start in partition_values(purchases, "quarter"):
            if (load_id := f"{batch_id}.{quarter_start}") not in applied_load_ids:
                totals = purchase_totals(
                    purchases.filter(f"quarter = {literal(quarter_start)}"),
                    ("customer_id", "quarter"),
                )
                table.upsert(load_id, merge_totals(table.read(totals), totals))
    features = with_features(table.read(), settings.as_of)
    return features.selectExpr("* EXCEPT (quarters)", "size(quarters) AS load_count")


def customer_dimension_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the customer dimension as of the cutoff, then refresh it while preserving surrogate keys.

    Every run refreshes the dimension from all purchases. ``change_type`` reflects the last committed refresh.
    """
    dataset = Dataset(spark, data_dir, settings)
    table = _tracked_table(
        spark,
        output,
        "customer_keys",
        ["customer_id"],
        StructType.fromDDL(_DIMENSION_SCHEMA),
    )
    if not table.recent_loads():
        cutoff = literal(settings.cutoff)
        pre_cutoff = dataset.valid(
            dataset.deliveries.filter(f"txn_date < {cutoff} AND booked_at < {cutoff}")
        )
        _apply_changes(
            table,
            build_customer_inserts(
                with_segment(
                    customer_features(pre_cutoff, settings.last_training_day),
                    dataset.model,
                )
            ),
        )
    _apply_changes(table, merge_customers(table.read(), dataset.customers))
    return _with_last_changes(table).selectExpr(
        "customer_id",
        "customer_dim_id",
        "cluster",
        "IF(change_type = 'unchanged', cluster, previous_cluster) AS previous_cluster",
        "change_type",
    )


def late_rows_journey_repair(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load transactions booked before the cutoff, then merge late-arriving rows and recompute affected journeys.

    Every run merges the purchases that are not stored yet. ``journeys`` holds the full transaction table. The result
    contains its journey columns and a ``change_type`` that reflects the last committed merge.
    """
    dataset = Dataset(spark, data_dir, settings)
    is_before_cutoff = f"booked_at < {literal(settings.cutoff)}"
    initial_load = transaction_table(
        dataset.sound_deliveries.filter(is_before_cutoff), skew=dataset.skew
    )
    initial_load = initial_load.selectExpr("*", "'inserted' AS change_type")

    table = _tracked_table(
        spark, output, "journeys", JOURNEY_ORDER, initial_load.schema
    )
    if table.recent_loads():
        new_purchases = dataset.sound_deliveries.join(
            table.read(), "purchase_id", "left_anti"
        )
    else:
        _apply_changes(table, initial_load)
        new_purchases = dataset.sound_deliveries.filter(f"NOT {is_before_cutoff}")
    incremental_load = with_line_columns(new_purchases).select(
        "purchase_id", *LINE_COLUMNS
    )
    _apply_changes(
        table,
        merge_journeys(
            table.read().drop("change_type", "load"), incremental_load, dataset.skew
        ),
    )
    return _with_last_changes(table).select(
        "purchase_id", "customer_id", "txn_date", *JOURNEY_COLUMNS, "change_type"
    )


def _tracked_table(
    spark: SparkSession,
    output: str | None,
    name: str,
    key: Sequence[str],
    schema: StructType,
) -> UpsertTable:
    """Return an upsert table whose ``load`` column holds the zero-based ID of the load that last wrote each row."""
    path = join_path(resolve_output_folder(spark, output), name)
    return UpsertTable(spark, path, key, StructType(list(schema)).add("load", "long"))


def _get_last_load_id(table: UpsertTable) -> int:
    return max(map(int, table.recent_loads()), default=-1)


def _apply_changes(table: UpsertTable, changes: DataFrame) -> None:
    """Upsert ``changes`` as the next load. Empty loads are skipped, except for the initial load and first merge."""
    load_id = _get_last_load_id(table) + 1
    if load_id < 2 or not (changes := pin(changes)).isEmpty():
        table.upsert(str(load_id), changes.selectExpr("*", f"{load_id} AS load"))


def _with_last_changes(table: UpsertTable) -> DataFrame:
    change_type = f"IF(load = {_get_last_load_id(table)}, change_type, 'unchanged') AS change_type"
    return table.read().selectExpr("* EXCEPT (change_type, load)", change_type)
