"""End-to-end tests for the segmentation job, starting from unpriced order lines."""

from datetime import date, datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pytest import approx

from buyerscope import Settings
from buyerscope.errors import BuyerscopeError, MissingColumnsError
from buyerscope.plans.segmentation import segment_order_lines
from buyerscope.sources.models import load_model
from buyerscope.sources.schemas import BUSINESS_COLUMNS
from tests import brute_force
from tests.compare import assert_same_table, query, sorted_rows, get_reference_sql
from tests.datasets import make_edge_case_tables, stored, write_tables


@pytest.fixture(scope="module")
def run(spark, odd_dir, tmp_path_factory):
    """Run the job over stale output from an interrupted run and return the output directory and result."""
    output_dir = tmp_path_factory.mktemp("order_lines")
    for table in (
        "prepared/transactions",
        "customer_segmentation_fact",
        "segment_model",
    ):
        spark.range(1, numPartitions=1).write.parquet(str(output_dir / table))
    return output_dir, segment_order_lines(spark, odd_dir, output_dir).toArrow()


@pytest.fixture(scope="module")
def as_purchases(spark, run, odd_dir, tmp_path_factory):
    """Build a data directory with the job's saved model and the reference SQL's prepared lines as purchases."""
    lines = query(odd_dir, get_reference_sql("prepare_transactions")).select(
        ["line_id", *BUSINESS_COLUMNS]
    )
    tables = {
        "purchases": [(*line, datetime(2025, 1, 1)) for line in sorted_rows(lines)],
        "stored_models": [
            stored(date.max, load_model(spark, str(run[0] / "segment_model")))
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("as_purchases"), **make_edge_case_tables() | tables
    )


def test_segments_are_fitted_on_prepared_lines(run, as_purchases):
    customers = run[1].to_pandas().set_index("customer_id").sort_index()
    features = brute_force.customer_features(as_purchases)
    assert customers[brute_force.FEATURES].to_numpy() == approx(features.to_numpy())
    (chosen_k,) = set(pd.read_parquet(run[0] / "cluster_count_sweep").query("chosen").k)
    brute_force.assert_good_clustering(
        brute_force.scale(features, features), customers.cluster, chosen_k
    )


def test_every_line_is_prepared_or_quarantined(spark, run, odd_dir):
    prepared_df = spark.read.parquet(f"{run[0]}/prepared/transactions")
    rejected_df = spark.read.parquet(f"{run[0]}/prepared/rejected_lines")
    assert_same_table(
        prepared_df, query(odd_dir, get_reference_sql("prepare_transactions"))
    )
    assert prepared_df.count() + rejected_df.where("reason IS NOT NULL").count() == len(
        make_edge_case_tables()["demand_lines"]
    )


@pytest.mark.parametrize(
    ("table", "job"),
    [
        ("customer_segmentation_fact", "publish_star_schema"),
        ("product_dimension", "product_dimension"),
        ("region_dimension", "region_dimension"),
        ("customer_dimension", "customer_dimension"),
        ("radar_chart_data", "publish_radar"),
        ("Transactions", "publish_star_schema"),
        ("Cluster_Summary", "cluster_summary"),
        ("Customer_Segments", "customer_dimension"),
    ],
)
def test_output_tables_are_consistent_with_saved_model(
    spark, run, as_purchases, table, job
):
    expected = query(as_purchases, get_reference_sql(job))
    expected = expected.rename_columns(
        [name.replace("purchase_id", "line_id") for name in expected.column_names]
    )
    assert_same_table(spark.read.parquet(str(run[0] / table)), expected)


def test_job_can_start_from_prepared_table(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path, region_metadata=make_edge_case_tables()["region_metadata"]
    )
    rerun_df = segment_order_lines(
        spark,
        data_dir,
        tmp_path / "out",
        transactions=f"{run[0]}/prepared/transactions",
    )
    assert_same_table(rerun_df, run[1])


def test_region_without_metadata_is_included_in_features_but_not_fact_table(
    spark, tmp_path
):
    lines = [
        (1, "A", date(2024, 10, 2), "Kettle", "North", 2, 0.5),
        (1, "A", date(2024, 10, 2), "Kettle", "North", 2, 0.5),
        (2, "A", date(2024, 10, 9), "Kettle", "South", 1, 0.0),
        (3, "B", date(2024, 10, 9), "Kettle", "South", 1, 0.0),
        (4, "C", date(2024, 10, 9), "Unlisted", "North", 1, 0.0),
    ]
    lookup_tables = {
        "price_bands": [("Kettle", 20.0, 60.0)],
        "region_metadata": [("North", 1, 1)],
    }
    result = segment_order_lines(
        spark, write_tables(tmp_path, demand_lines=lines, **lookup_tables)
    )
    # After rounding, the Q4 seasonal factor of 1.4 scales 2 units to 3 and leaves 1 unit unchanged.
    assert sorted_rows(result.drop("cluster", "targeting_strategy")) == [
        ("A", 83, 2, 140, 7, 7, 1, 120),
        ("B", 83, 1, 20, 0, 0, 0, 0),
    ]


def test_strict_mode_fails_before_writing(spark, odd_dir, tmp_path):
    with pytest.raises(BuyerscopeError):
        segment_order_lines(spark, odd_dir, tmp_path / "out", Settings(strict=True))
    assert not (tmp_path / "out").exists()


def test_missing_required_column_raises(spark, odd_dir, tmp_path):
    lines = pq.read_table(f"{odd_dir}/demand_lines.parquet").drop_columns("base_units")
    pq.write_table(lines, tmp_path / "demand_lines.parquet")
    with pytest.raises(MissingColumnsError, match="base_units"):
        segment_order_lines(
            spark, write_tables(tmp_path, price_bands=[], region_metadata=[])
        )
