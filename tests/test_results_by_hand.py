"""Tests for jobs on a small dataset, using hand-computed expected rows instead of the reference SQL."""

from datetime import date, datetime

import pytest
from pytest import approx

from buyerscope.catalog import JOBS
from tests.background import start_in_background
from tests.compare import sorted_rows
from tests.datasets import Purchase, Request, recency_model, stored, write_tables

OCTOBER = date(2024, 10, 1)
DECEMBER = date(2024, 12, 1)

# Recency up to 25 days maps to cluster 0, otherwise cluster 1. Only North has metadata; only Kettle has a price band.
MODELS = [stored(date(2024, 1, 1), recency_model(0, 50))]
PURCHASES = [
    Purchase(1, "A", date(2024, 10, 30)),
    Purchase(1, "A", date(2024, 10, 30)),
    Purchase(2, "A", date(2024, 12, 31), units_purchased=2),
    Purchase(3, "B", date(2024, 10, 2), product="kettle ", region="South"),
    Purchase(4, "A", date(2024, 12, 31), region="South", unit_price=50.0),
    Purchase(5, "C", date(2024, 11, 5), unit_price=9.99),
]
REQUESTS = [
    Request(1, requested_at=datetime(2024, 10, 6, 23, 59)),
    Request(1, requested_at=datetime(2024, 10, 6, 23, 59)),
    Request(2, recency=40, requested_at=datetime(2024, 10, 7)),
    Request(3, recency=None),
]

# Order 4 has a null customer and order 5 does not exist. Part 2 is below the minimum price and part 3 does not exist.
ORDERS = [
    (1, 7, datetime(2001, 7, 1, 23, 59)),
    (2, 7, datetime(2001, 8, 2)),
    (3, 8, datetime(2001, 8, 1)),
    (4, None, datetime(2001, 8, 1)),
]
PARTS = [(1, 10.0), (2, 9.99)]
ORDER_LINES = [(1, 1, 2.9), (1, 1, 2.9), (2, 1, 1), (3, 1, 50)]
ORDER_LINES += [(3, 1, 50.5), (3, 2, 1), (3, 3, 1), (4, 1, 1), (5, 1, 1)]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("by_hand"),
        purchases=PURCHASES,
        score_requests=REQUESTS,
        stored_models=MODELS,
        orders=ORDERS,
        part=PARTS,
        lineitem=ORDER_LINES,
        region_metadata=[("North", 1, 1)],
        price_bands=[("Kettle", 1.0, 2.0)],
    )
    yield from start_in_background(
        request, lambda job_name: sorted_rows(JOBS[job_name](spark, data_dir))
    )


def test_model_roundtrip_excludes_models_from_previous_runs(spark, odd_dir, tmp_path):
    JOBS["model_roundtrip"](spark, odd_dir, tmp_path)
    rerun_df = JOBS["model_roundtrip"](
        spark, write_tables(tmp_path, stored_models=MODELS), tmp_path
    )
    assert rerun_df.groupBy("saved_on").count().collect() == [(date(2024, 1, 1), 10)]
