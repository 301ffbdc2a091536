"""Tests that sketch-based estimates match exact results within their documented error bounds."""

import random
from datetime import date, timedelta

import pytest

from buyerscope.plans import estimates
from buyerscope.plans.dataset_sql import CUSTOMERS, VALID
from tests.compare import query, sorted_rows
from tests.datasets import Purchase, make_edge_case_tables, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the edge-case rows plus enough random customers to exceed the capacity of the sketches."""
    tables = make_edge_case_tables()
    rng = random.Random(9)
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    random_purchases = [
        Purchase(
            2**50 + n,
            f"c{rng.randrange(30_000)}",
            rng.choice(days),
            unit_price=rng.uniform(10, 5000),
        )
        for n in range(60_000)
    ]
    input_dir = tmp_path_factory.mktemp("crowd")
    return write_tables(
        input_dir,
        purchases=tables["purchases"] + random_purchases,
        stored_models=tables["stored_models"],
    )


@pytest.fixture(scope="module")
def customers(data_dir):
    return query(data_dir, f"WITH {CUSTOMERS} SELECT * FROM customers").to_pandas()


def assert_near_rank(values, estimate, probability, rank_error=0.002):
    assert (values < estimate - 1e-6).sum() <= (probability + rank_error) * len(
        values
    ) + 1
    assert (values <= estimate + 1e-6).sum() >= (probability - rank_error) * len(
        values
    ) - 1


def test_decile_edges(cluster, data_dir, customers):
    result = (
        estimates.approx_decile_edges(cluster, data_dir)
        .toPandas()
        .sort_values("edge_no")
    )
    assert set(result.customer_count) == {len(customers)}
    for metric in ("recency", "frequency", "monetary"):
        edges = result.edge[result.metric == metric].tolist()
        values = customers[metric]
        assert len(edges) == 11 and edges == sorted(edges)
        assert (edges[0], edges[10]) == pytest.approx((values.min(), values.max()))
        for decile, edge in enumerate(edges):
            assert_near_rank(values, edge, decile / 10)


def test_cluster_quartiles(cluster, data_dir, customers):
    result = estimates.approx_cluster_quartiles(cluster, data_dir).collect()
    assert len(result) == 5 * customers.cluster.nunique()
    for row in result:
        values = customers[row.feature][customers.cluster == row.cluster]
        assert row.customer_count == len(values)
        assert row.p25 <= row.p50 <= row.p75
        for probability, estimate in zip((0.25, 0.5, 0.75), row[3:]):
            assert_near_rank(values, estimate, probability)


def test_active_customers(cluster, data_dir):
    cube_sql = "region, transaction_month, count(*), count(DISTINCT customer_id) FROM valid GROUP BY CUBE (1, 2)"
    exact_rows = sorted_rows(query(data_dir, f"WITH {VALID} SELECT {cube_sql}"))
    expected = [(*row[:3], pytest.approx(row[3], rel=0.03)) for row in exact_rows]
    assert sorted_rows(estimates.approx_active_customers(cluster, data_dir)) == expected
