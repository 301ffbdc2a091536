"""Distributed connected components using hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.sources.scratch import Materializer


def connected_components(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each node to its component's root (smallest node), given edges from a ``node`` to a smaller ``parent``.

    Each iteration hooks a node's other parents to its minimum parent, then points the node at that parent's parent.
    The edge count never grows, and path lengths halve. Roots have no output row. Both sides of each join are
    materialized, so adaptive query execution can split the skewed root key of a giant component across tasks.
    """
    while True:
        min_parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("parent").alias("least"))
        )
        hooked_df = edges_df.join(min_parents_df, "node").filter("parent != least")
        grandparents_df = min_parents_df.selectExpr(
            "node AS least", "least AS grandparent"
        )
        jumped_df = min_parents_df.join(grandparents_df, "least", "left")
        edges_df = materialize(
            hooked_df.selectExpr(
                "parent AS node", "least AS parent", "true AS moved"
            ).unionByName(
                jumped_df.selectExpr(
                    "node",
                    "coalesce(grandparent, least) AS parent",
                    "grandparent IS NOT NULL AS moved",
                )
            )
        )
        if edges_df.filter("moved").isEmpty():
            return edges_df.drop("moved")
