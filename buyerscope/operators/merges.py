"""Compute upserts for incremental loads. Each function returns only the rows to insert or update in the target."""

from __future__ import annotations

from pyspark.sql import DataFrame

from buyerscope.functions.sql import named_columns
from buyerscope.operators.journeys import (
    JOURNEY_COLUMNS,
    JourneySkew,
    find_journey_skew,
    with_journeys,
)
from buyerscope.operators.ranking import with_position
from buyerscope.operators.skew import salted_join
from buyerscope.operators.star import FIRST_CUSTOMER_ID
from buyerscope.sources.scratch import pin, stage


def merge_totals(target: DataFrame, source: DataFrame) -> DataFrame:
    """Add each customer's incoming purchase totals to their existing totals, and record the quarter in ``quarters``."""
    return (
        source.alias("new")
        .join(target.alias("old"), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "least(old.first_purchase, new.first_purchase) AS first_purchase",
            "greatest(old.last_purchase, new.last_purchase) AS last_purchase",
            "coalesce(old.frequency, 0) + new.frequency AS frequency",
            "coalesce(old.monetary, 0D) + new.monetary AS monetary",
            "array_union(coalesce(old.quarters, array()), array(new.quarter)) AS quarters",
        )
    )


def build_customer_inserts(
    scored: DataFrame, first_id: int = FIRST_CUSTOMER_ID
) -> DataFrame:
    """Build customer dimension inserts, assigning the surrogate key ``customer_dim_id`` in ``customer_id`` order."""
    numbered = with_position(
        scored.select("customer_id", "cluster"),
        ["customer_id"],
        "customer_dim_id",
        first_id,
    )
    return numbered.selectExpr(
        "*", "int(NULL) AS previous_cluster", "'inserted' AS change_type"
    )


def merge_customers(target: DataFrame, scored: DataFrame) -> DataFrame:
    """Return customers who are new or have changed cluster, with ``previous_cluster`` and ``change_type``.

    Existing customers keep their ``customer_dim_id``. New customers continue the sequence in ``customer_id`` order,
    so surrogate keys are deterministic for a given load and target table.
    """
    next_id = target.selectExpr(
        f"coalesce(max(customer_dim_id) + 1, {FIRST_CUSTOMER_ID})"
    ).first()[0]
    existing = target.selectExpr(
        "customer_id", "customer_dim_id", "cluster AS previous_cluster"
    )
    joined = scored.select("customer_id", "cluster").join(
        existing, "customer_id", "left"
    )
    changes = pin(joined.filter("cluster IS DISTINCT FROM previous_cluster"))
    updates = changes.filter("customer_dim_id IS NOT NULL").selectExpr(
        "*", "'updated' AS change_type"
    )
    return updates.unionByName(
        build_customer_inserts(changes.filter("customer_dim_id IS NULL"), next_id)
    )


def merge_journeys(
    target: DataFrame, source: DataFrame, skew: JourneySkew | None = None
) -> DataFrame:
    """Return new purchases and existing purchases whose journey columns change, with ``change_type``.

    Only customers present in ``source`` are renumbered. Purchases are deduplicated within ``source`` and against
    ``target``. ``target`` must have the columns of ``source`` plus the journey columns.
    """
    skew = skew or find_journey_skew(
        target.unionByName(source, allowMissingColumns=True)
    )
    affected = salted_join(
        target,
        source.select("customer_id").distinct(),
        skew.customers,
        "purchase_id",
        "left_semi",
    )
    stored_aggs = {f"stored_{column}": f"max({column})" for column in JOURNEY_COLUMNS}
    combined = affected.unionByName(source, allowMissingColumns=True)
    history = combined.groupBy(*source.columns).agg(*named_columns(**stored_aggs))
    change_type = (
        "IF(stored_purchase_number IS NULL, 'inserted', 'updated') AS change_type"
    )
    return (
        with_journeys(stage(history, "affected_history"), skew=skew)
        .filter(
            " OR ".join(
                f"{column} IS DISTINCT FROM stored_{column}"
                for column in JOURNEY_COLUMNS
            )
        )
        .selectExpr(*source.columns, *JOURNEY_COLUMNS, change_type)
    )
