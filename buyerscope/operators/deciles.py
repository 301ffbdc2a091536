"""Rank customers into deciles of recency, frequency and spend."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from buyerscope.functions.money import round_for_comparison
from buyerscope.functions.sql import first_match, literal
from buyerscope.operators.quantiles import exact_quantiles

RFM_METRICS = {
    "recency": "recency",
    "frequency": "frequency",
    "monetary": round_for_comparison("monetary"),
}
DECILE_COLUMNS = tuple(f"{metric}_decile" for metric in RFM_METRICS)


def with_deciles(
    features: DataFrame, metrics: Mapping[str, str] = RFM_METRICS, bins: int = 10
) -> DataFrame:
    """Add ``<metric>_decile`` for each named SQL expression in ``metrics``, starting at 0 for the lowest values.

    Bins are bounded by exact quantiles and include their upper edge. Duplicate edges are dropped, so ties share a bin
    and there may be fewer than ``bins``; a constant metric gets null. ``features`` should be checkpointed.
    """
    edges = exact_quantiles(
        features,
        list(metrics.values()),
        [Fraction(step, bins) for step in range(bins + 1)],
    )
    return features.selectExpr(
        "*", *(f"double({expr}) AS _{name}" for name, expr in metrics.items())
    ).selectExpr(
        *features.columns,
        *(
            f"{_bin_index_sql(f'_{name}', sorted(set(cuts)))} AS {name}_decile"
            for name, cuts in zip(metrics, edges)
        ),
    )


def above_quantile(
    features: DataFrame, metrics: Sequence[str], probability: Fraction
) -> str:
    """Build a SQL predicate matching customers strictly above the exact quantile in any of the metrics."""
    exprs = [RFM_METRICS[metric] for metric in metrics]
    quantiles = exact_quantiles(features, exprs, [probability])
    predicates = [
        f"{expr} > {literal(quantile[0])}"
        for expr, quantile in zip(exprs, quantiles)
        if quantile
    ]
    return f"({' OR '.join(predicates) or 'false'})"


def _bin_index_sql(expr: str, edges: Sequence[float]) -> str:
    bin_index = first_match(
        (f"{expr} <= {literal(upper_edge)}", index)
        for index, upper_edge in enumerate(edges[1:])
    )
    return f"int({bin_index})"
