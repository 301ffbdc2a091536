"""Tests for calendar, demand and text expressions."""

from datetime import date
from math import inf, nan

import pytest
from pyspark.sql.functions import col, expr

from buyerscope.functions import calendar, text
from buyerscope.functions.money import round_to_cents
from buyerscope.functions.sql import is_finite, literal
from buyerscope.operators.pricing import with_adjusted_units
from buyerscope.settings import DemandFactors
from buyerscope.sources.tables import create_small_table


def evaluate(spark, column_fn, values, data_type):
    df = create_small_table(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_weeks_start_on_monday(spark):
    days = [date(2024, 7, 1), date(2024, 7, 6), date(2024, 7, 7), None]
    assert evaluate(spark, calendar.day_of_week, days, "date") == [0, 5, 6, None]
    assert evaluate(spark, calendar.week_start, days, "date") == [
        date(2024, 7, 1)
    ] * 3 + [None]


def test_holiday_flag_covers_december_and_january(spark):
    days = [
        date(2023, 11, 30),
        date(2023, 12, 1),
        date(2024, 1, 31),
        date(2024, 2, 1),
        None,
    ]
    assert evaluate(spark, calendar.is_holiday, days, "date") == [0, 1, 1, 0, None]


def test_demand_adjustment_uses_double_precision_and_rounds_half_to_even(spark):
    cases = [
        (date(2024, 3, 6), 10, 10.0, 10),
        (date(2024, 3, 9), 10, 12.0, 12),
        (date(2024, 1, 3), 10, 13.0, 13),
        (date(2024, 1, 6), 3, 4.5, 4),
        (date(2024, 7, 3), 1, 0.8, 1),
        (date(2024, 7, 6), 10, 9.600000000000001, 10),
        (date(2024, 10, 2), 10, 14.0, 14),
        (date(2024, 12, 7), 15, 31.499999999999996, 31),
        (date(2024, 12, 7), 19, 39.9, 40),
        (date(2024, 3, 6), 2**40, 2.0**40, 50),
        (date(2024, 3, 6), None, None, None),
        (None, 10, None, None),
    ]
    df = create_small_table(
        spark, [case[:2] for case in cases], "txn_date date, base_units bigint"
    )
    assert (
        with_adjusted_units(df)
        .select(*df.columns, "seasonal_units", "units_purchased")
        .collect()
        == cases
    )


def test_demand_factors_are_configurable(spark):
    df = create_small_table(
        spark, [(date(2024, 12, 7), 4)], "txn_date date, base_units bigint"
    )
    factors = DemandFactors(holiday_uplift=1, weekend_uplift=0.5, q4_factor=2)
    assert with_adjusted_units(df, factors).first().units_purchased == 20


def test_customer_labels_are_zero_padded_without_truncation(spark):
    assert evaluate(spark, text.customer_label, [7, 123456, None], "bigint") == [
        "CUST-00007",
        "CUST-123456",
        None,
    ]


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            text.read_customer,
            {" 0000000007 ": "CUST-00007"},
            ["-7", "7\n", "７", "9" * 19],
        ),
        (text.read_integer, {"-1": -1, "007": 7}, ["+1", "3.0", "1e1", "\t3"]),
        (
            text.read_decimal,
            {"80": 80.0, "-35.25": -35.25},
            ["1e3", "NaN", ".5", "5.", "149,90"],
        ),
        (
            text.read_day,
            {"2024-02-29 23:59:59": date(2024, 2, 29)},
            ["2023-02-29", "2024-02-29 24:00:00", "2024-2-9"],
        ),
        (text.read_name, {" a b\t ": "a b\t"}, ["   "]),
    ],
)
def test_text_parsers_accept_only_expected_format(spark, reader, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert evaluate(spark, reader, expected, "string") == list(expected.values())


def test_round_to_cents_rounds_half_up_despite_floating_point_error(spark):
    amounts = [101.02499999999999, 101.025, 101.02500000000002, 101.0249]
    assert evaluate(
        spark, lambda _: expr(round_to_cents("value")), amounts, "double"
    ) == [101.03] * 3 + [101.02]


def test_sql_literals_round_trip(spark):
    values = [
        0.1 + 0.2,
        -1e-300,
        inf,
        -(2**63),
        date(2024, 2, 29),
        "it's \\ here",
        [1.5, -2.0],
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_is_finite_is_false_for_nan_infinity_and_null(spark):
    actual = evaluate(
        spark,
        lambda _: expr(is_finite("value")),
        [-1.7e308, 0.0, nan, inf, -inf, None],
        "double",
    )
    assert actual == [True, True, False, False, False, False]
