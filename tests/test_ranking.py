"""Tests for row numbering, running totals, top-N per group, exact quantiles and deciles."""

from fractions import Fraction
from itertools import accumulate
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from buyerscope.operators.deciles import with_deciles
from buyerscope.operators.quantiles import exact_quantiles
from buyerscope.operators.ranking import (
    top_per_group,
    with_position,
    with_running_total,
)
from buyerscope.sources.tables import create_small_table
from tests.compare import sorted_rows
from tests.datasets import EDGE_CASE_STRINGS


def test_row_numbers_are_consecutive_in_code_point_order(cluster):
    names = EDGE_CASE_STRINGS + [f"CUST-{number}" for number in range(99_900, 100_100)]
    df = create_small_table(
        cluster, [(name,) for name in names], "name string"
    ).repartition(5)
    numbered_df = with_position(df, ["name"], "id", 3000)
    assert numbered_df.collect() == [
        (name, n) for n, name in enumerate(sorted(names), 3000)
    ]


@pytest.mark.parametrize("count", [0, 1, 500])
def test_running_totals_accumulate_across_range_partitions(cluster, count):
    values = list(range(count))[::-1]
    totals_df = with_running_total(cluster.range(count), [desc("id")], "id")
    expected = zip(
        values,
        range(1, count + 1),
        accumulate(values),
        [count] * count,
        [sum(values)] * count,
    )
    assert sorted_rows(totals_df) == sorted(expected)


def test_top_per_group_breaks_ties_by_key_and_keeps_all_rows_of_small_groups(cluster):
    df = cluster.range(2000).selectExpr(
        "id", "IF(id < 2, 'small', 'large') AS size", "id % 500 AS points"
    )
    top_df = top_per_group(df, "size", "id", "points", 5, "place").select(
        "size", "place", "id"
    )
    assert [row[2] for row in sorted_rows(top_df)] == [499, 999, 1499, 1999, 498, 1, 0]


def test_exact_quantiles_match_sorted_reference(cluster):
    rng = np.random.default_rng(5)
    columns = {
        "long_tail": rng.lognormal(8, 3, 5001),
        "both_signs": rng.normal(0, 1e-3, 5001),
        "ties": rng.integers(1, 4, 5001).astype(float),
        "constant": np.full(5001, 7.0),
        "neighbors": 1.0 + rng.integers(0, 3000, 5001) * np.finfo(float).eps,
        "nested": 1000 + 10.0 ** rng.uniform(-12, 0, 5001),
    }
    probabilities = [
        Fraction(0),
        Fraction(1, 10),
        Fraction(1, 3),
        Fraction(3, 4),
        Fraction(99, 100),
        Fraction(1),
    ]
    actual = exact_quantiles(
        cluster.createDataFrame(pa.table(columns)), list(columns), probabilities
    )
    for quantiles, values in zip(actual, columns.values(), strict=True):
        ordered = np.sort(values)
        interpolated = ordered[1666] + (ordered[1667] - ordered[1666]) * (2 / 3)
        assert quantiles == [
            ordered[0],
            ordered[500],
            interpolated,
            ordered[3750],
            ordered[4950],
            ordered[5000],
        ]


def test_exact_quantiles_ignore_null_and_non_finite_values(spark):
    df = create_small_table(
        spark,
        [(value, None) for value in (1.0, 4.0, None, nan, inf)],
        "a double, b double",
    )
    assert exact_quantiles(df, ["a", "b"], [Fraction(1, 2)]) == [[2.5], []]


def test_deciles_drop_duplicate_edges_and_use_right_inclusive_bins(spark):
    tied = [1, 1, 1, 1, 2, 2, 3, 4, 5, 5, 5]
    df = create_small_table(
        spark,
        zip(range(1, 12), tied, [7.0] * 11),
        "recency int, frequency bigint, monetary double",
    )
    recency, frequency, monetary = zip(
        *(row[3:] for row in sorted_rows(with_deciles(df)))
    )
    assert recency == (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9)
    assert frequency == (0, 0, 0, 0, 0, 0, 1, 2, 3, 3, 3)
    assert set(monetary) == {None}


def test_monetary_deciles_tolerate_floating_point_error(spark):
    rows = [(0, 0, 0.1 + 0.2), (0, 0, 0.3), (0, 0, 9.0)]
    deciles_df = with_deciles(
        create_small_table(
            spark, rows, "recency int, frequency bigint, monetary double"
        )
    )
    assert [row.monetary_decile for row in deciles_df.collect()] == [0, 0, 4]
