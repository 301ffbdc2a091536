"""Tests for data quality checks, quarantine, pricing and ingestion output tables."""

from collections import Counter
from datetime import date
from math import nan

import pyarrow.parquet as pq
import pytest

from buyerscope import Settings
from buyerscope.errors import DataQualityError, MissingColumnsError
from buyerscope.operators import quality, skew
from buyerscope.operators.adapters import POS_COLUMN_MAP, parse_text_export
from buyerscope.plans import ingestion
from buyerscope.plans.segmentation import segment_customers
from buyerscope.sources.tables import read_table, scan_transactions, create_small_table
from tests.compare import sorted_rows
from tests.datasets import FOUR_CUSTOMERS, Purchase, arrow_table, write_tables

STRICT = Settings(strict=True)
BANDS = [("Kettle", 20.0, 60.0), ("Cable", 2.0, 14.0)]


def purchases(spark, rows):
    return spark.createDataFrame(arrow_table("purchases", rows))


def line(line_id, product="Kettle", day=date(2024, 3, 6), position=0.25):
    return line_id, "A", day, product, "North", 2, position


def test_report_counts_violations_per_rule_and_flags_first_failure(spark):
    rows = [
        Purchase(n, unit_price=price)
        for n, price in enumerate([9.99, 10.0, 5000.0, 5000.01, None, nan])
    ]
    rows += [Purchase(10 + units, units_purchased=units) for units in (0, 1, 50, 51)]
    report_df = quality.violation_report(purchases(spark, rows), quality.range_checks())
    assert report_df.collect() == [
        ("duplicates", 1, 0, 10, False),
        ("price_range", 2, 4, 10, True),
        ("units_range", 3, 2, 10, False),
        ("date_range", 4, 0, 10, False),
    ]


def test_report_lists_all_rules_for_empty_input(spark):
    report_df = quality.violation_report(purchases(spark, []), quality.range_checks())
    assert [row[2:] for row in report_df.collect()] == [(0, 0, False)] * 4


@pytest.mark.parametrize(
    ("extra", "rule", "violations"),
    [
        ([FOUR_CUSTOMERS[0]] * 2 + [Purchase(9, unit_price=1.0)], "duplicates", 2),
        ([Purchase(9, unit_price=1.0, units_purchased=0)], "price_range", 1),
        ([Purchase(9, txn_date=date(2025, 1, 1))], "date_range", 1),
        ([Purchase(9, region=None)], "missing_field", 1),
    ],
)
def test_strict_mode_raises_on_first_failed_rule(
    spark, tmp_path, extra, rule, violations
):
    with pytest.raises(DataQualityError, match=rule) as exc_info:
        ingestion.validate_purchases(
            spark, write_tables(tmp_path, purchases=FOUR_CUSTOMERS + extra), STRICT
        )
    assert exc_info.value.violations == violations


def test_strict_mode_accepts_valid_purchases(spark):
    quality.enforce_purchase_checks(purchases(spark, FOUR_CUSTOMERS))


def test_quarantine_contains_all_rejected_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "_COPIES_PER_TASK", 4)
    invalid_purchase = Purchase(4, unit_price=-0.0)
    rows = (
        [Purchase(1)] + [Purchase(2)] * 5 + [Purchase(3)] * 11 + [invalid_purchase] * 2
    )
    ingestion.quarantine_purchases(
        spark, write_tables(tmp_path, purchases=rows), tmp_path / "out"
    )

    accepted, rejected = (
        pq.read_table(tmp_path / "out" / f"{status}_purchases")
        for status in ("accepted", "rejected")
    )
    assert sorted_rows(accepted) == [
        (*Purchase(1), 1),
        (*Purchase(2), 5),
        (*Purchase(3), 11),
    ]
    assert Counter(sorted_rows(rejected)) == {
        (*Purchase(2), "duplicate"): 4,
        (*Purchase(3), "duplicate"): 10,
        (*invalid_purchase, "price_range"): 2,
    }


def test_pricing_accepts_price_bands_as_mapping(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        demand_lines=[
            line(1),
            line(2, "Lamp"),
            line(3, "kettle"),
            line(4, position=nan),
        ],
    )
    bands = {"Kettle": (20, 60), "Lamp": {"price_high": 200.0, "price_low": 100.0}}
    assert sorted_rows(ingestion.price_from_catalog(spark, data_dir, bands=bands)) == [
        (1, "Kettle", 30.0, "priced"),
        (2, "Lamp", 125.0, "priced"),
        (3, "kettle", None, "unknown_product"),
        (4, "Kettle", None, "no_position"),
    ]
    with pytest.raises(DataQualityError, match="unknown_product"):
        ingestion.price_from_catalog(spark, data_dir, STRICT, bands)


def test_rejected_order_lines_have_reason_and_are_excluded_from_journey(
    spark, tmp_path
):
    lines = [
        line(1, None),
        line(2, "Lamp"),
        line(3, "Cable"),
        line(4, day=date(2022, 1, 1)),
        line(5),
        line(5),
    ]
    data_dir = write_tables(tmp_path, demand_lines=lines, price_bands=BANDS)
    transactions_df = ingestion.prepare_transactions(spark, data_dir, tmp_path / "out")

    assert transactions_df.select(
        "line_id", "purchase_number", "total_spend"
    ).collect() == [(5, 1, 60.0)]
    reasons = sorted_rows(
        pq.read_table(
            tmp_path / "out" / "rejected_lines", columns=["line_id", "reason"]
        )
    )
    assert reasons == list(
        enumerate(
            [
                "missing_field",
                "unknown_product",
                "price_range",
                "date_range",
                "duplicate",
            ],
            1,
        )
    )


@pytest.mark.parametrize(
    ("bad", "rule"),
    [(line(2, "Lamp"), "unknown_product"), (line(2, "Cable"), "price_range")],
)
def test_strict_preparation_writes_no_output_on_failure(spark, tmp_path, bad, rule):
    data_dir = write_tables(tmp_path, demand_lines=[line(1), bad], price_bands=BANDS)
    with pytest.raises(DataQualityError, match=rule):
        ingestion.prepare_transactions(spark, data_dir, tmp_path / "out", STRICT)
    assert not (tmp_path / "out").exists()


def test_pos_rows_are_parsed_or_quarantined_with_raw_values(spark, tmp_path):
    exports = [
        (1, "7", "2024-03-06", "North", "Kettle", "3", "19.90"),
        (2, " 7", "2024-03-06", "North", "Kettle", "two ", "19.90"),
        (3, "7", "2024-03-06", "North", "Kettle", "51", "19.90"),
    ]
    swapped_map = POS_COLUMN_MAP | {"product": "area", "region": "article"}
    ingestion.ingest_till_exports(
        spark,
        write_tables(tmp_path, till_exports=exports),
        tmp_path,
        column_map=swapped_map,
    )

    assert sorted_rows(pq.read_table(tmp_path / "till_transactions")) == [
        (1, "CUST-00007", date(2024, 3, 6), "Kettle", "North", 3, 19.9)
    ]
    assert sorted_rows(
        pq.read_table(
            tmp_path / "rejected_till_exports", columns=["original", "status"]
        ).flatten()
    ) == [
        (*exports[1], "unreadable"),
        (*exports[2], "out_of_range"),
    ]


def test_column_map_raises_on_missing_source_column(spark, odd_dir):
    exports_df = read_table(spark, odd_dir, "till_exports")
    with pytest.raises(MissingColumnsError, match="amount"):
        parse_text_export(
            exports_df, "export_id", POS_COLUMN_MAP | {"unit_price": "amount"}
        )


def test_custom_source_is_mapped_to_transaction_schema(spark):
    source_df = create_small_table(
        spark,
        [(5, 17, "2024-03-06 23:00:00", "Kettle", "North", 2, "19.90")],
        "line bigint, `buyer.no` int, at string, product string, region string, qty int, price string",
    )
    column_map = {
        "customer_id": "buyer.no",
        "txn_date": "at",
        "units_purchased": "qty",
        "unit_price": "price",
    }
    transactions_df = scan_transactions(
        spark, source_df, column_map | {"purchase_id": "line"}
    )
    (purchase,) = quality.valid_purchases(transactions_df).collect()
    assert purchase == ("17", date(2024, 3, 6), "Kettle", "North", 2, 19.9, 5, 39.8)


def test_every_mapped_source_row_is_accepted_or_rejected(spark, tmp_path):
    day = "2024-03-01"
    rows = [
        (1, "A", day),
        (1, "A", day),
        (1, "B", day),
        (None, "A", day),
        (2, "A", "2024-02-30"),
    ]
    source_df = create_small_table(
        spark, rows, "purchase_id int, customer_id string, day string"
    )
    constant_columns = (
        "'Kettle' AS product",
        "'North' AS region",
        "1 AS units_purchased",
        "20 AS unit_price",
    )
    source_df.selectExpr("*", *constant_columns).write.parquet(
        source_path := str(tmp_path / "source")
    )
    data_dir = write_tables(tmp_path, region_metadata=[("North", 1, 1)])
    segment_customers(
        spark, data_dir, tmp_path, column_map={"txn_date": "day"}, purchases=source_path
    )

    accepted = pq.read_table(
        tmp_path / "accepted_purchases", columns=["source_id", "customer_id"]
    )
    rejected = pq.read_table(
        tmp_path / "rejected_purchases", columns=["source_id", "reason", "unreadable"]
    )
    assert sorted_rows(accepted) == [(1, "A"), (1, "B"), (None, "A")]
    assert sorted_rows(rejected) == [
        (1, "duplicate", None),
        (2, "missing_field", '{"txn_date":"2024-02-30"}'),
    ]
    assert pq.read_table(tmp_path / "customer_segmentation_fact").num_rows == 3


def test_temporal_split_uses_cutoff_month(spark, tmp_path):
    data_dir = write_tables(tmp_path, purchases=FOUR_CUSTOMERS)
    ingestion.temporal_split(spark, data_dir, tmp_path, cutoff=date(2024, 1, 20))
    train_ids, test_ids = (
        sorted(pq.read_table(tmp_path / name)["purchase_id"].to_pylist())
        for name in ("train", "test")
    )
    assert (train_ids, test_ids) == ([4, 7], [1, 2, 3, 5, 6, 8])


def test_journey_export_is_globally_sorted_across_files(cluster, odd_dir, tmp_path):
    ingestion.ordered_journeys(cluster, odd_dir, tmp_path)
    files = sorted((tmp_path / "ordered_journeys").glob("*.parquet"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["sort_position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, len(positions) + 1))
