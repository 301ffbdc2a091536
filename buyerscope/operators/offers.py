"""Cross-sell recommendations: products popular in a customer's segment that the customer has not purchased.

Avoids a cross join of customers and the catalog. For a customer who bought ``n`` catalog products, the ``top``
recommendations are within the first ``n + top`` entries of the segment ranking, so cost scales with basket size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from buyerscope.functions.sql import named_columns
from buyerscope.model import SegmentModel
from buyerscope.operators.features import purchase_totals, with_features
from buyerscope.operators.scoring import with_segment
from buyerscope.operators.skew import broadcast_if_small, find_hot_keys, salted_join
from buyerscope.sources.scratch import pin


def customer_baskets(
    purchases: DataFrame, catalog: DataFrame, model: SegmentModel, as_of: date
) -> DataFrame:
    """Return each customer's ``cluster`` and distinct purchased ``catalog`` products (``bought``).

    Cluster assignment uses all purchases, but baskets contain only catalog products, which bounds their size.
    """
    catalog_products = broadcast_if_small(
        catalog.selectExpr("product", "product AS listed_product")
    )
    totals = purchase_totals(
        purchases.join(catalog_products, "product", "left"),
        bought="collect_set(listed_product)",
    )
    return with_segment(with_features(totals, as_of), model).select(
        "customer_id", "cluster", "bought"
    )


def product_reach(baskets: DataFrame) -> DataFrame:
    """Compute ``buyer_count`` and ``buyer_share`` (fraction of the cluster's customers) per cluster and product."""
    cluster_sizes = baskets.groupBy("cluster").agg(
        *named_columns(customer_count="count(*)")
    )
    return (
        baskets.selectExpr("cluster", "explode(bought) AS product")
        .groupBy("cluster", "product")
        .agg(*named_columns(buyer_count="count(*)"))
        .join(broadcast(cluster_sizes), "cluster")
        .selectExpr(
            "cluster",
            "product",
            "buyer_count",
            "buyer_count / customer_count AS buyer_share",
        )
    )


def recommend_top_offers(
    baskets: DataFrame, top: int = 3, max_broadcast_rows: int = 50_000
) -> DataFrame:
    """Recommend up to ``top`` unpurchased products per customer, ranked from 1 by segment buyer count, then name.

    ``baskets`` is read more than once and should be persisted. The rankings are broadcast if they have at most
    ``max_broadcast_rows`` entries in total; otherwise a salted join spreads each segment's customers across tasks.
    """
    reach = pin(product_reach(baskets))
    can_broadcast = reach.count() <= max_broadcast_rows

    def join_lookup(df: DataFrame, lookup: DataFrame, *join_keys: str) -> DataFrame:
        if can_broadcast:
            return df.join(broadcast(lookup), list(join_keys))
        return salted_join(df, lookup, find_hot_keys(df, *join_keys), "customer_id")

    ranking_sql = (
        "sort_array(collect_list(struct(-buyer_count AS rarity, product))).product"
    )
    offers_sql = f"slice(array_except(slice(ranking, 1, size(bought) + {top}), bought), 1, {top})"
    ranked = join_lookup(
        baskets,
        reach.groupBy("cluster").agg(*named_columns(ranking=ranking_sql)),
        "cluster",
    )
    offers = ranked.selectExpr(
        "customer_id", "cluster", f"posexplode({offers_sql}) AS (place, product)"
    )
    return join_lookup(offers, reach, "cluster", "product").selectExpr(
        "customer_id",
        "place + 1 AS offer_rank",
        "cluster",
        "product",
        "buyer_count",
        "buyer_share",
    )
