"""Tests for customer features, snapshots and standardization."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pytest import approx

from buyerscope import MODEL_FEATURES
from buyerscope.operators import features
from buyerscope.operators.correlation import mid_ranks, pearson
from buyerscope.operators.quality import valid_purchases
from buyerscope.operators.scaling import fit_scaler, standardize
from buyerscope.plans import customers
from buyerscope.sources.tables import create_small_table
from tests.compare import sorted_rows
from tests.datasets import FOUR_CUSTOMERS, Purchase, arrow_table, write_tables

YEAR_END = date(2024, 12, 31)


def transactions(spark, rows=FOUR_CUSTOMERS):
    return valid_purchases(spark.createDataFrame(arrow_table("purchases", rows)))


def test_feature_table_matches_hand_computed_values(spark):
    stddev = approx(149.812105)
    assert sorted_rows(features.feature_table(transactions(spark), YEAR_END)) == [
        ("1", 5300, 3, 24, 168, 336, stddev),
        ("2", 250, 1, 730, 0, 0, stddev),
        ("3", 1000, 2, 183, 0, 0, stddev),
        ("4", 800, 2, 0, 366, 366, stddev),
    ]


@pytest.mark.parametrize("count", [0, 1, 2])
def test_stddev_is_zero_with_fewer_than_two_purchase_intervals(spark, count):
    features_df = features.feature_table(
        transactions(spark, FOUR_CUSTOMERS[:count]), YEAR_END
    )
    assert [row.purchase_std_days for row in features_df.collect()] == [0.0] * min(
        count, 1
    )


def test_recency_is_negative_when_as_of_precedes_last_purchase(spark):
    assert (
        features.customer_features(
            transactions(spark, FOUR_CUSTOMERS[:1]), date(2024, 1, 1)
        )
        .first()
        .recency
        == -5
    )


def test_pre_cutoff_features_exclude_later_purchases(spark):
    features_df = features.features_around_cutoff(
        transactions(spark), date(2024, 7, 1), YEAR_END
    )
    rows = {row.customer_id: row[1:] for row in features_df.collect()}
    assert rows["1"] == ((0, 2, 4400, 176, 176), (24, 3, 5300, 336, 168), 1, 900)
    assert rows["3"] == (None, (183, 2, 1000, 0, 0), 2, 1000)


def test_snapshot_rerun_overwrites_only_requested_month_partition(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, purchases=[Purchase(1, txn_date=date(2024, 10, 31))]
    )
    customers.monthly_rfm_snapshots(spark, data_dir, tmp_path)
    write_tables(tmp_path, purchases=[Purchase(2, txn_date=date(2024, 10, 1))])
    snapshots_df = customers.monthly_rfm_snapshots(
        spark, data_dir, tmp_path, month=date(2024, 11, 1)
    )

    assert sorted_rows(snapshots_df.select("as_of", "recency", "frequency")) == [
        (date(2024, 10, 31), 0, 1),
        (date(2024, 11, 30), 30, 2),
        (date(2024, 12, 31), 61, 1),
    ]
    assert pq.read_table(tmp_path / "rfm_snapshots" / "as_of=2024-11-30").num_rows == 1


def test_z_scores_use_population_stddev_and_are_zero_for_constant_columns(spark):
    df = create_small_table(
        spark,
        [(1, 7, 0.1 + 0.2), (2, 7, 0.3), (3, 7, 0.3)],
        "a int, b int, noisy double",
    )
    scaler = fit_scaler(df, df.columns)
    assert scaler.scales == (approx(0.816497), 1, 1)
    assert [list(row[3:]) for row in standardize(df, scaler).collect()] == [
        approx([-1.224745, 0, 0]),
        approx([0, 0, 0]),
        approx([1.224745, 0, 0]),
    ]


def test_standardize_features_writes_scaler_statistics(spark, tmp_path):
    customers.standardize_features(
        spark, write_tables(tmp_path, purchases=FOUR_CUSTOMERS), tmp_path
    )
    statistics = sorted_rows(pq.read_table(tmp_path / "scaler"))
    assert [row[:2] for row in statistics] == list(enumerate(MODEL_FEATURES))
    assert statistics[1][2:] == approx((2, 0.5**0.5))


def test_ties_get_average_rank(cluster):
    df = create_small_table(
        cluster,
        [(1, 5, 4.0), (2, 5, 3.0), (3, 1, 2.0), (4, 9, 2.0)],
        "id int, a int, b double",
    )
    ranks_df = mid_ranks(df, "id", {"a": "a", "b": "b"})
    assert sorted_rows(ranks_df) == [(1, 2.5, 4), (2, 2.5, 3), (3, 1, 1.5), (4, 4, 1.5)]


def test_correlation_is_null_for_constant_column(spark):
    df = create_small_table(
        spark, [(1, 6, 7), (2, 4, 7), (3, 2, 7)], "a int, b int, c int"
    )
    assert pearson(df, df.columns, "r").collect() == [
        ("a", "b", approx(-1)),
        ("a", "c", None),
        ("b", "c", None),
    ]
