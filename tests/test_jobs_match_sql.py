"""Tests that every job with an exact result matches its reference SQL query in DuckDB."""

import pytest

from buyerscope.catalog import JOBS
from buyerscope.plans.dataset import Dataset
from tests.background import start_in_background
from tests.compare import assert_same_table, query, get_reference_sql

EXACT_JOBS = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def odd_results(request, cluster, odd_dir):
    yield from start_in_background(
        request, lambda name: JOBS[name](cluster, odd_dir).toArrow()
    )


@pytest.fixture(scope="module")
def retail_results(request, spark, retail_dir):
    yield from start_in_background(
        request, lambda name: JOBS[name](spark, retail_dir).toArrow()
    )


def test_edge_case_data_has_one_skewed_customer_key(spark, odd_dir):
    assert len(Dataset(spark, odd_dir).skew.customers.hashes) == 1


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_edge_case_data(odd_results, odd_dir, name):
    expected = query(odd_dir, get_reference_sql(name))
    assert expected.num_rows
    assert_same_table(odd_results[name].result(), expected)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_retail_data(retail_results, retail_dir, name):
    assert_same_table(
        retail_results[name].result(), query(retail_dir, get_reference_sql(name))
    )
