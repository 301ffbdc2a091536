"""Build the star schema: three dimensions with dense surrogate keys and a fact table that references them."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from buyerscope.functions.sql import named_columns
from buyerscope.model import SegmentModel
from buyerscope.operators.deciles import DECILE_COLUMNS, with_deciles
from buyerscope.operators.journeys import (
    JOURNEY_COLUMNS,
    JOURNEY_ORDER,
    LINE_COLUMNS,
    JourneySkew,
    with_journeys,
    with_line_columns,
)
from buyerscope.operators.ranking import with_position
from buyerscope.operators.scoring import with_segment
from buyerscope.operators.skew import broadcast_if_small, find_hot_keys, salted_join
from buyerscope.operators.strategies import with_cluster_strategy
from buyerscope.session import run_concurrently
from buyerscope.settings import DEFAULTS, StrategyRules
from buyerscope.sources.scratch import pin
from buyerscope.sources.tables import lookup_table

# The first surrogate key of each dimension.
FIRST_PRODUCT_ID = 1000
FIRST_REGION_ID = 2000
FIRST_CUSTOMER_ID = 3000

CUSTOMER_ATTRIBUTES = (
    "cluster",
    "targeting_strategy",
    "customer_dim_id",
    *DECILE_COLUMNS,
)
REGION_ATTRIBUTES = ("region_id", "population", "gdp_per_capita")
FACT_COLUMNS = (
    "purchase_id",
    *(column for column in LINE_COLUMNS if column not in ("product", "region")),
    *JOURNEY_COLUMNS,
    *CUSTOMER_ATTRIBUTES,
    "product_id",
    *REGION_ATTRIBUTES,
)


class StarSchema(NamedTuple):
    """The fact table and its three dimension tables."""

    fact: DataFrame
    products: DataFrame
    regions: DataFrame
    customers: DataFrame


class PreparedStar(NamedTuple):
    """Model-independent parts of the star schema. Surrogate keys are checkpointed for consistency across tables."""

    deliveries: DataFrame
    customers: DataFrame
    products: DataFrame
    regions: DataFrame

    def with_segments(
        self,
        model: SegmentModel,
        rules: StrategyRules = DEFAULTS.strategy,
        skew: JourneySkew | None = None,
    ) -> StarSchema:
        """Apply the segment model and return the complete star schema."""
        customers = build_customer_dimension(self.customers, model, rules)
        fact = build_fact_table(
            self.deliveries, customers, self.products, self.regions, skew
        )
        return StarSchema(fact, self.products, self.regions, customers)


def prepare_star(
    purchases: DataFrame, features: DataFrame, metadata: DataFrame | Mapping
) -> PreparedStar:
    """Assign surrogate keys and deciles from valid purchases (duplicates allowed) and customer features."""

    def build_product_and_region_dimensions() -> tuple[DataFrame, DataFrame]:
        # Both sets of keys derive from the first purchase per product and region, so one scan is enough.
        first_purchases = pin(first_appearances(purchases, "product", "region"))
        return build_product_dimension(first_purchases), pin(
            build_region_dimension(first_purchases, metadata)
        )

    customers, (products, regions) = run_concurrently(
        purchases.sparkSession,
        lambda: rank_customers(features),
        build_product_and_region_dimensions,
    )
    return PreparedStar(purchases, customers, products, regions)


def first_appearances(purchases: DataFrame, *columns: str) -> DataFrame:
    """Return the customer, date and id of the first purchase in journey order for each distinct value of ``columns``.

    Uses a ``min`` aggregate, which avoids a global sort and is unaffected by duplicates.
    """
    first_purchases = purchases.groupBy(*columns).agg(
        *named_columns(first_seen=f"min(struct({', '.join(JOURNEY_ORDER)}))")
    )
    return first_purchases.selectExpr(*columns, "first_seen.*")


def assign_surrogate_keys(purchases: DataFrame, column: str, start: int) -> DataFrame:
    """Assign a sequential ``<column>_id`` from ``start`` to each distinct value, in order of first appearance."""
    members = first_appearances(purchases, column)
    return with_position(members, JOURNEY_ORDER, f"{column}_id", start).drop(
        *JOURNEY_ORDER
    )


def build_product_dimension(purchases: DataFrame) -> DataFrame:
    """Return one row per purchased product with its ``product_id``."""
    return assign_surrogate_keys(purchases, "product", FIRST_PRODUCT_ID)


def build_region_dimension(
    purchases: DataFrame, metadata: DataFrame | Mapping
) -> DataFrame:
    """Return one row per region that has both purchases and metadata.

    Keys are assigned before the join, so a region without metadata leaves a gap in the sequence.
    """
    regions = assign_surrogate_keys(purchases, "region", FIRST_REGION_ID)
    return regions.join(
        lookup_table(purchases.sparkSession, metadata, "region_metadata"), "region"
    )


def rank_customers(features: DataFrame) -> DataFrame:
    """Add the model-independent customer dimension columns: ``customer_dim_id`` and the deciles."""
    return with_deciles(
        with_position(features, ["customer_id"], "customer_dim_id", FIRST_CUSTOMER_ID)
    )


def build_customer_dimension(
    ranked: DataFrame, model: SegmentModel, rules: StrategyRules = DEFAULTS.strategy
) -> DataFrame:
    """Build the customer dimension by adding cluster and strategy to the output of :func:`rank_customers`."""
    return with_cluster_strategy(with_segment(ranked, model), model, rules).selectExpr(
        "customer_id", *CUSTOMER_ATTRIBUTES
    )


def build_fact_table(
    purchases: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    regions: DataFrame,
    skew: JourneySkew | None = None,
) -> DataFrame:
    """Return one row per valid purchase, replacing product and region names with dimension keys and attributes.

    Purchases with no match in the region dimension are dropped last, so they still count in the journey columns.
    If the input is a transaction table that already has those columns, they are not recomputed.
    """
    if set(purchases.columns) >= {*LINE_COLUMNS, *JOURNEY_COLUMNS}:
        hot_keys = skew.customers if skew else find_hot_keys(purchases, "customer_id")
        transactions = salted_join(purchases, customers, hot_keys, "purchase_id")
    else:
        transactions = with_line_columns(
            with_journeys(purchases, skew=skew, customers=customers)
        )
    return (
        transactions.join(broadcast_if_small(products), "product")
        .join(broadcast_if_small(regions), "region")
        .selectExpr(*FACT_COLUMNS)
    )


def with_listed_region(purchases: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add ``listed_region``: the region if it has metadata, otherwise null."""
    return purchases.join(
        metadata.selectExpr("region", "region AS listed_region"), "region", "left"
    )
