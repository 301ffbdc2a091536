"""Exact quantiles for columns of any cardinality.

Spark's ``percentile`` collects every distinct value in one task. Here each pass builds a histogram with a map-side
aggregate and finds the buckets containing the target ranks; the next pass refines only those. Each pass narrows a
bucket about 1000x, so billions of values take three or four passes, and raw values are never sorted or shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from buyerscope.functions.sql import first_match, is_finite, literal, named_columns

# Bounds are unknown on the first pass, so it uses log-scale buckets.
_LOG_BUCKET = "bigint(signum(value) * log1p(abs(value)) * 64)"
_SPLITS = 1_024


class _Bucket(NamedTuple):
    """Histogram bucket of ``size`` consecutive sorted values of one column, starting with ``low`` at ``first_rank``."""

    column: int
    first_rank: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bucket's bounds determine it, otherwise None."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> list[list[float]]:
    """Compute linearly interpolated quantiles over the finite values of each column or SQL expression.

    A column with no finite values yields an empty list. Probabilities are fractions to avoid rounding error when a
    position falls exactly on a rank. ``df`` is read several times and should be checkpointed.
    """
    casts_sql = ", ".join(f"double({column})" for column in columns)
    values = df.selectExpr(f"posexplode(array({casts_sql})) AS (col, value)").filter(
        is_finite("value")
    )

    root_buckets = [
        _Bucket(column, 0, 0, -math.inf, math.inf) for column in range(len(columns))
    ]
    histograms = _build_histograms(
        values.selectExpr("col AS parent", f"{_LOG_BUCKET} AS bucket", "value"),
        root_buckets,
    )
    positions, rank_buckets = [], {}
    for root, buckets in histograms.items():
        last_rank = sum(bucket.size for bucket in buckets) - 1
        positions.append(
            [last_rank * Fraction(probability) for probability in probabilities]
            if buckets
            else []
        )
        for rank in {
            round_fn(position)
            for position in positions[-1]
            for round_fn in (math.floor, math.ceil)
        }:
            rank_buckets[root.column, rank] = _find_bucket(buckets, rank)

    while unresolved := {
        key: bucket
        for key, bucket in rank_buckets.items()
        if bucket.value_at(key[1]) is None
    }:
        histograms = _split_buckets(values, sorted(set(unresolved.values())))
        rank_buckets.update(
            {
                key: _find_bucket(histograms[bucket], key[1])
                for key, bucket in unresolved.items()
            }
        )

    def interpolate(column: int, position: Fraction) -> float:
        low, high = (
            rank_buckets[column, rank].value_at(rank)
            for rank in (math.floor(position), math.ceil(position))
        )
        return low + (high - low) * float(position % 1)

    return [
        [interpolate(column, position) for position in targets]
        for column, targets in enumerate(positions)
    ]


def _find_bucket(buckets: Sequence[_Bucket], rank: int) -> _Bucket:
    return buckets[
        bisect_right(buckets, rank, key=lambda bucket: bucket.first_rank) - 1
    ]


def _split_buckets(
    values: DataFrame, parents: Sequence[_Bucket]
) -> dict[_Bucket, list[_Bucket]]:
    """Split buckets into equal-width sub-buckets.

    A bucket's min and max always fall in different sub-buckets, which guarantees that refinement terminates.
    """
    parent_index_sql = first_match(
        (
            f"col = {parent.column} AND value >= {literal(parent.low)} AND value <= {literal(parent.high)}",
            index,
        )
        for index, parent in enumerate(parents)
    )
    low = f"get({literal([parent.low for parent in parents])}, parent)"
    width = f"get({literal([parent.high - parent.low for parent in parents])}, parent)"
    assigned = values.selectExpr(f"{parent_index_sql} AS parent", "value")
    return _build_histograms(
        assigned.selectExpr(
            "*", f"bigint((value - {low}) / {width} * {_SPLITS}) AS bucket"
        ),
        parents,
    )


def _build_histograms(
    bucketed: DataFrame, parents: Sequence[_Bucket]
) -> dict[_Bucket, list[_Bucket]]:
    bucket_stats = bucketed.groupBy("parent", "bucket").agg(
        *named_columns(size="count(*)", low="min(value)", high="max(value)")
    )
    histograms = {parent: [] for parent in parents}
    for index, _, size, low, high in sorted(
        row for row in bucket_stats.collect() if row[0] is not None
    ):
        parent = parents[index]
        children = histograms[parent]
        first_rank = (
            children[-1].first_rank + children[-1].size
            if children
            else parent.first_rank
        )
        children.append(_Bucket(parent.column, first_rank, size, low, high))
    return histograms
