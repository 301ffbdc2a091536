"""Tests for the physical plan properties that determine whether a job scales."""

import contextlib
import io
import re

import pytest

from buyerscope import Settings
from buyerscope.operators.journeys import with_journeys
from buyerscope.operators.quality import deduplicate_valid_rows, purchase_checks
from buyerscope.operators.scoring import classify
from buyerscope.operators.skew import broadcast_if_small
from buyerscope.plans import dashboards, ingestion, scoring
from buyerscope.plans.dataset import Dataset


def plan(rows):
    """Return the physical plan as text. If the DataFrame has been executed, this is the final adaptive plan."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


def shuffle_keys(rows):
    """Return the hash partitioning keys of each shuffle, in reverse execution order."""
    shuffles = re.findall(r"- Exchange hashpartitioning\((.*), \d+\),", plan(rows))
    return [re.sub(r"#\d+L?", "", keys) for keys in shuffles]


@pytest.fixture(scope="module")
def data(cluster, odd_dir):
    return Dataset(cluster, odd_dir)


def test_quality_filters_are_pushed_down_and_unused_columns_pruned(data):
    (scan,) = re.findall(r"PushedFilters: .*", plan(data.features))
    assert "LessThanOrEqual(unit_price,5000.0)" in scan
    assert "GreaterThanOrEqual(txn_date,2023-01-01)" in scan
    assert "booked_at" not in scan


def test_feature_plan_has_no_sort_or_window(data):
    assert shuffle_keys(data.features) == [
        "customer_id",
        "purchase_id, customer_id, txn_date",
    ]
    assert not re.search("Sort|Window", plan(data.features))


def test_deduplication_uses_hash_aggregation_with_string_columns(
    cluster, odd_dir, data
):
    assert "Sort" not in plan(
        deduplicate_valid_rows(data.deliveries, purchase_checks(), "purchase_id")
    )
    assert "Sort" not in plan(data.purchases_with("product", "region"))
    assert "Sort" not in plan(ingestion.price_from_catalog(cluster, odd_dir))


def test_product_cluster_join_salts_hot_customers(data):
    by_product_df = dashboards._with_clusters(
        data, data.purchases_with("product"), "product"
    )
    assert "Window" not in plan(by_product_df)
    assert shuffle_keys(by_product_df)[0] == "customer_id, _salt"


def test_till_export_ingestion_has_no_cache_or_shuffle(cluster, odd_dir, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(
        ingestion, "write_table", lambda rows, *_: written_dfs.append(rows) or rows
    )
    ingestion.ingest_till_exports(cluster, odd_dir)
    assert len(written_dfs) == 2
    assert not re.search("InMemoryRelation|Exchange", "".join(map(plan, written_dfs)))


def test_accepted_purchases_skip_deduplication_shuffle(cluster, odd_dir):
    data = Dataset(
        cluster, odd_dir, Settings(accepted_location=f"{odd_dir}/purchases.parquet")
    )
    assert shuffle_keys(data.features) == ["customer_id"]


@pytest.mark.parametrize(
    ("rows", "join"), [(5, "BroadcastHashJoin"), (6, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(cluster, rows, join):
    assert join in plan(
        cluster.range(100).join(
            broadcast_if_small(cluster.range(rows), max_rows=5), "id"
        )
    )


def test_scoring_has_no_shuffle_join_or_udf(data):
    assert not re.search(
        "Exchange|Join|Python|Arrow",
        plan(classify(data.table("score_requests"), data.model)),
    )


@pytest.mark.parametrize(
    "job", [scoring.segment_history, dashboards.segment_spend_cube]
)
def test_successive_windows_share_one_shuffle_by_customer(cluster, odd_dir, job):
    keys = shuffle_keys(job(cluster, odd_dir))
    downstream_keys = keys[: keys.index("customer_id")]
    assert keys.count("customer_id") == 1
    assert not any("customer_id" in key for key in downstream_keys)


def test_journey_window_and_customer_join_share_one_skew_aware_shuffle(data):
    customers_df = data.deliveries.select("customer_id").distinct()
    journeys_df = with_journeys(
        data.sound_deliveries, skew=data.skew, customers=customers_df
    )
    journeys_df = journeys_df.selectExpr("*", "spark_partition_id() AS task")
    partition_ids = journeys_df.toPandas().query("customer_id == 'walk-in'").task

    assert partition_ids.value_counts(normalize=True).max() < 0.5
    plan_above_scan = plan(journeys_df).split("FileScan")[0]
    assert re.findall("SortMergeJoin|Window|Exchange", plan_above_scan) == [
        "SortMergeJoin",
        "Window",
        "Exchange",
    ]
    assert "ReusedExchange" in plan(journeys_df)
