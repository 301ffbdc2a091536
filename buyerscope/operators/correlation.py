"""Pearson and Spearman correlations between columns of a large table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from buyerscope.functions.sql import literal, named_columns
from buyerscope.operators.ranking import with_running_total
from buyerscope.operators.scaling import spread
from buyerscope.operators.skew import find_hot_keys, salted_join


def pearson(df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
    """Return the correlation of each ``feature_a, feature_b`` pair in ``output_col``; null if either is constant."""
    pairs = list(combinations(columns, 2))
    moments = df.selectExpr(
        *(f"{spread(column)} AS {column}" for column in columns),
        *(f"covar_pop({a}, {b}) AS {a}_{b}" for a, b in pairs),
    )
    stack_args = ", ".join(
        f"{literal(a)}, {literal(b)}, {a}_{b} / ({a} * {b})" for a, b in pairs
    )
    return moments.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (feature_a, feature_b, {output_col})"
    )


def mid_ranks(df: DataFrame, key: str, columns: Mapping[str, str]) -> DataFrame:
    """Return each row's 1-based rank for each named SQL expression. Ties get their average rank.

    Only distinct values are sorted. Skewed values are salted when the ranks are joined back.
    ``df`` must not contain nulls. It is read several times and should be checkpointed.
    """
    casts_sql = ", ".join(f"double({expr})" for expr in columns.values())
    values = df.selectExpr(key, f"posexplode(array({casts_sql})) AS (col, value)")
    value_counts = values.groupBy("col", "value").agg(*named_columns(ties="count(*)"))
    column_offset = f"col * grand_total / {len(columns)}"
    ranks = with_running_total(value_counts, ["col", "value"], "ties").selectExpr(
        "col", "value", f"running_total - {column_offset} - (ties - 1) / 2 AS rank"
    )
    ranked = salted_join(values, ranks, find_hot_keys(values, "col", "value"), key)
    pivot_exprs = {
        name: f"max(rank) FILTER (WHERE col = {index})"
        for index, name in enumerate(columns)
    }
    return ranked.groupBy(key).agg(*named_columns(**pivot_exprs))
