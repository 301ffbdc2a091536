"""Tests for cross-sell offers against hand-computed expected rows."""

from datetime import date

from buyerscope.operators.offers import recommend_top_offers
from buyerscope.plans.dashboards import cross_sell_offers
from tests.compare import assert_same_table, sorted_rows
from tests.datasets import Purchase, recency_model, stored, write_tables

RECENT, OLD = date(2024, 12, 30), date(2023, 1, 1)
LOOKUP_TABLES = {
    "stored_models": [stored(date(2024, 1, 1), recency_model(0, 700))],
    "price_bands": [
        (product, 10.0, 20.0)
        for product in ("Kettle", "Lamp", "Sofa", "cable", "Drone", "Unsold")
    ],
}


def test_offers_rank_unpurchased_catalog_products_by_segment_popularity(
    spark, tmp_path
):
    baskets = {
        "all": ["Kettle", "Lamp", "Sofa", "cable"],
        "one": ["Lamp", "Lamp"],
        "two": ["Lamp", "Sofa"],
    }
    lines = [
        (customer, RECENT, product)
        for customer, products in baskets.items()
        for product in products
    ]
    lines += [
        ("unlisted", RECENT, "Unlisted"),
        ("alone", OLD, "Drone"),
        ("one", RECENT, "Sofa", "North", 0),
    ]
    data_dir = write_tables(
        tmp_path,
        purchases=[Purchase(i, *line) for i, line in enumerate(lines)],
        **LOOKUP_TABLES,
    )
    assert sorted_rows(cross_sell_offers(spark, data_dir)) == [
        ("one", 1, 0, "Sofa", 2, 0.5),
        ("one", 2, 0, "Kettle", 1, 0.25),
        ("one", 3, 0, "cable", 1, 0.25),
        ("two", 1, 0, "Kettle", 1, 0.25),
        ("two", 2, 0, "cable", 1, 0.25),
        ("unlisted", 1, 0, "Lamp", 3, 0.75),
        ("unlisted", 2, 0, "Sofa", 2, 0.5),
        ("unlisted", 3, 0, "Kettle", 1, 0.25),
    ]


def test_empty_purchases_produce_no_offers(spark, tmp_path):
    assert cross_sell_offers(
        spark, write_tables(tmp_path, purchases=[], **LOOKUP_TABLES)
    ).isEmpty()


def test_offers_match_with_and_without_broadcast(cluster):
    baskets_df = cluster.range(6_000, numPartitions=2).selectExpr(
        "string(id) AS customer_id",
        "int(id % 10 = 0) AS cluster",
        "array_distinct(array(string(id % 7), string(id % 3))) AS bought",
    )
    assert_same_table(
        recommend_top_offers(baskets_df, max_broadcast_rows=0),
        recommend_top_offers(baskets_df),
    )
