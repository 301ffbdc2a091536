"""Global row numbers and running totals, and top-N rankings within large groups.

An unpartitioned window would move the whole table into one task. Instead, the table is range-partitioned and sorted,
and each partition is offset by the totals of the preceding partitions. Only those totals, one row per partition, are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.types import DoubleType, StructType

from buyerscope.functions.sql import literal, named_columns
from buyerscope.session import shuffle_partitions
from buyerscope.sources.scratch import pin

# Spark pads part file numbers to five digits, so file names sort in partition order up to this many partitions.
_MAX_RANGES = 100_000

_SALT_BUCKETS = 256


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by ``order_by``, which must have no ties.

    The result is checkpointed, and its partitions preserve the sort order.
    """
    sorted_df, partition_stats = _sort_into_ranges(df, order_by)
    return sorted_df.selectExpr(
        *df.columns, f"{_position_sql(partition_stats, start)} AS {output_col}"
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add a 1-based ``position``, the inclusive ``running_total`` of ``value_col``, ``row_count`` and ``grand_total``.

    ``value_col`` must be a long or double column. Nulls count as zero, and the totals have the same type as the input.
    """
    value_type = df.schema[value_col].dataType
    sorted_df, partition_stats = _sort_into_ranges(
        df, order_by, total=f"sum(coalesce({value_col}, 0))"
    )
    offsets = list(
        accumulate(
            (part.total for part in partition_stats),
            initial=0.0 if value_type == DoubleType() else 0,
        )
    )

    # Each task reads one sorted partition, so the cumulative sum needs no additional shuffle.
    def add_partition_cumsum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            totals = pc.cumulative_sum(
                batch[value_col].fill_null(0), start=running_total
            )
            running_total = totals[-1]
            yield batch.append_column("_within", totals)

    return sorted_df.mapInArrow(
        add_partition_cumsum,
        StructType(list(sorted_df.schema)).add("_within", value_type),
    ).selectExpr(
        *df.columns,
        f"{_position_sql(partition_stats, 1)} AS position",
        f"{_range_lookup_sql(partition_stats, offsets)} + _within AS running_total",
        f"{literal(sum(part.size for part in partition_stats))} AS row_count",
        f"{literal(offsets[-1])} AS grand_total",
    )


def top_per_group(
    df: DataFrame,
    group_col: str,
    key_col: str,
    score_expr: str,
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the ``count`` rows with the highest ``score_expr`` in each group, ranked from 1.

    Ties are broken by ascending ``key_col``. To limit skew, groups are salted by partition ID into a fixed number of
    buckets, and only the top rows of each bucket are ranked across the whole group.
    """
    order_clause = f"ORDER BY _score DESC, {key_col}"
    return (
        df.selectExpr(
            "*",
            f"{score_expr} AS _score",
            f"spark_partition_id() % {_SALT_BUCKETS} AS _heat",
        )
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {group_col}, _heat {order_clause}) AS _place",
        )
        .filter(f"_place <= {count}")
        .selectExpr(
            *df.columns,
            f"row_number() OVER (PARTITION BY {group_col} {order_clause}) AS {rank_col}",
        )
        .filter(f"{rank_col} <= {count}")
    )


def _sort_into_ranges(
    df: DataFrame, order_by: Sequence[Column | str], **agg_exprs: str
) -> tuple[DataFrame, list[Row]]:
    if shuffle_partitions(df.sparkSession) > _MAX_RANGES:
        sorted_df = df.repartitionByRange(_MAX_RANGES, *order_by).sortWithinPartitions(
            *order_by
        )
    else:
        sorted_df = df.orderBy(*order_by)
    # Range boundaries are sampled, so checkpoint to keep them stable before computing partition statistics.
    checkpointed_df = pin(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _row",
        )
    )
    stats_df = checkpointed_df.groupBy("_range").agg(
        *named_columns(size="count(*)", first_row="min(_row)", **agg_exprs)
    )
    return checkpointed_df, sorted(stats_df.collect())


def _position_sql(partition_stats: Sequence[Row], start: int) -> str:
    offsets = accumulate((part.size for part in partition_stats), initial=start)
    return "_row + " + _range_lookup_sql(
        partition_stats,
        [offset - part.first_row for offset, part in zip(offsets, partition_stats)],
    )


def _range_lookup_sql(partition_stats: Sequence[Row], values: Sequence[float]) -> str:
    """Build a SQL expression that looks up a value by the row's range partition ID. Empty partitions map to zero."""
    by_partition = {
        part["_range"]: value for part, value in zip(partition_stats, values)
    }
    return f"{literal([by_partition.get(index, 0) for index in range(max(by_partition, default=0) + 1)])}[_range]"
