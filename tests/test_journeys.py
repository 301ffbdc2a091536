"""Tests for purchase sequencing, with and without hot keys, and for the skew handling utilities."""

import random
from datetime import date, timedelta

import pytest

from buyerscope.operators.journeys import (
    JOURNEY_COLUMNS,
    JourneySkew,
    first_purchases,
    transaction_table,
    with_journeys,
)
from buyerscope.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_values,
    salted_join,
)
from buyerscope.sources.tables import create_small_table
from tests.compare import sorted_rows
from tests.datasets import FOUR_CUSTOMERS, Purchase, arrow_table

NO_HOT_KEYS = HotKeys(())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        Purchase(
            purchase_id,
            rng.choice(["walk-in", "walk-in", "", f"regular {rng.randrange(60)}"]),
            date(2024, 1, 1)
            + timedelta(rng.choice([0, 0, 0, 1, 5, rng.randrange(300)])),
            f"product {purchase_id}",
        )
        for purchase_id in rng.sample(range(-200_000, 400_000), 600)
    ]


@pytest.fixture(scope="module")
def purchases(cluster, rows):
    rows_with_duplicates = rows + rows[::3] + rows[:1] * 40
    return cluster.createDataFrame(
        arrow_table("purchases", rows_with_duplicates)
    ).repartition(3)


@pytest.fixture(scope="module")
def hot(purchases):
    return find_hot_keys(purchases, "customer_id", min_rows=100, fraction=1.0)


def brute_force_journeys(rows, key):
    """Compute the expected journeys in plain Python with a single pass over the sorted rows."""
    result, previous, number = [], None, 0
    for row in sorted(
        rows, key=lambda row: (row.customer_id, row.txn_date, getattr(row, key))
    ):
        if previous and previous.customer_id == row.customer_id:
            number += 1
            result.append(
                (
                    row.purchase_id,
                    number,
                    (row.txn_date - previous.txn_date).days,
                    previous.product,
                )
            )
        else:
            number = 1
            result.append((row.purchase_id, number, None, None))
        previous = row
    return sorted(result)


def journey_rows(journeys_df):
    return sorted_rows(
        journeys_df.select("purchase_id", *JOURNEY_COLUMNS, "previous_product")
    )


def test_transaction_table_matches_expected_rows(spark):
    df = transaction_table(
        spark.createDataFrame(arrow_table("purchases", FOUR_CUSTOMERS[::-1]))
    )
    columns = [
        "purchase_id",
        "day_of_week",
        "is_holiday",
        "total_spend",
        "purchase_number",
        "days_since_last_purchase",
    ]
    assert sorted_rows(df.select(columns)) == [
        (1, 5, 1, 4000, 1, None),
        (2, 6, 0, 400, 2, 176),
        (3, 5, 1, 900, 3, 160),
        (4, 6, 1, 250, 1, None),
        (5, 0, 0, 600, 1, None),
        (6, 0, 0, 400, 2, 0),
        (7, 6, 1, 300, 1, None),
        (8, 1, 1, 500, 2, 366),
    ]


@pytest.mark.parametrize(("count", "expected"), [(2, [1, 2]), (9, [1, 2, 3])])
def test_first_purchases_ignores_duplicates(spark, count, expected):
    raw_df = spark.createDataFrame(
        arrow_table("purchases", [Purchase(3), Purchase(2)] + [Purchase(1)] * 100)
    )
    assert [row.purchase_id for row in first_purchases(raw_df, count)] == expected


def test_find_hot_keys_flags_only_high_volume_customers(purchases, hot):
    assert sorted_rows(
        purchases.filter(hot.condition).select("customer_id").distinct()
    ) == [("",), ("walk-in",)]


def test_find_hot_values_matches_per_column_detection(purchases):
    options = {"min_rows": 30, "fraction": 1.0}
    per_column = [
        find_hot_keys(purchases, column, **options)
        for column in ("customer_id", "purchase_id")
    ]
    with_nulls_df = purchases.selectExpr("*", "string(NULL) AS unknown")
    single_scan = find_hot_values(
        with_nulls_df, "customer_id", "purchase_id", "unknown", **options
    )
    assert single_scan == [*per_column, HotKeys(("unknown",))]
    # The third customer is a hot key because one of their purchases has 40 extra copies.
    assert [len(hot_keys.hashes) for hot_keys in single_scan] == [3, 1, 0]


@pytest.mark.parametrize("key", ["purchase_id", "product"])
@pytest.mark.parametrize("spread", ["nothing", "customers", "customers and lines"])
def test_skew_handling_does_not_change_journeys(purchases, rows, hot, spread, key):
    hot_lines = (
        find_hot_keys(purchases, key, min_rows=30, fraction=1.0)
        if "lines" in spread
        else NO_HOT_KEYS
    )
    skew = JourneySkew(hot if "customers" in spread else NO_HOT_KEYS, hot_lines)
    assert len(hot_lines.hashes) == ("lines" in spread)
    assert journey_rows(
        with_journeys(purchases, key, skew, previous=["product"])
    ) == brute_force_journeys(rows, key)


def test_with_journeys_inner_joins_customers(cluster, purchases, rows, hot):
    customers_df = create_small_table(
        cluster,
        [("walk-in", 1), ("regular 7", 2), ("absent", 3)],
        "customer_id string, tier int",
    )
    journeys_df = with_journeys(
        purchases,
        skew=JourneySkew(hot, NO_HOT_KEYS),
        previous=["product"],
        customers=customers_df,
    )
    matching_rows = [row for row in rows if row.customer_id in ("walk-in", "regular 7")]
    assert journey_rows(journeys_df) == brute_force_journeys(
        matching_rows, "purchase_id"
    )
    assert sorted_rows(journeys_df.select("customer_id", "tier").distinct()) == [
        ("regular 7", 2),
        ("walk-in", 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_equals_plain_join(cluster, purchases, hot, how):
    lookup_df = create_small_table(
        cluster,
        [("walk-in", 1), ("regular 7", 2), ("absent", 3)],
        "customer_id string, tier int",
    )
    salted_df = salted_join(purchases, lookup_df, hot, "purchase_id", how)
    assert sorted_rows(salted_df) == sorted_rows(
        purchases.join(lookup_df, "customer_id", how)
    )
