"""Data skew handling: detect hot keys, such as a walk-in account, and join on them with salting or broadcasting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from buyerscope.functions.sql import literal
from buyerscope.session import shuffle_partitions

# The number of hot keys is capped at this value or the shuffle partition count, whichever is larger.
_HOT_KEYS = 1_000

_SALTS = 1_024
_COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys whose rows are distributed across tasks. They affect only the query plan, never the result.

    Keys are stored as hashes, so the list stays small regardless of key type and length.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()

    @property
    def condition(self) -> str:
        """SQL predicate that matches rows with a hot key."""
        if not self.hashes:
            return "false"
        return f"xxhash64({', '.join(self.columns)}) IN ({', '.join(map(literal, self.hashes))})"


def find_hot_keys(
    rows: DataFrame, *columns: str, min_rows: int = 2_000, fraction: float = 0.01
) -> HotKeys:
    """Return the most frequent keys with an estimated row count of at least ``min_rows``.

    Any frequent key excluded by the cap has fewer rows than an average shuffle partition. Like Spark's range
    partitioner, this estimates counts by sampling a ``fraction`` of the rows.
    """
    keys = rows.selectExpr(f"xxhash64({', '.join(columns)}) AS key").sample(
        fraction, seed=0
    )
    return HotKeys(
        columns, tuple(row.key for row in _most_frequent(keys, min_rows * fraction))
    )


def find_hot_values(
    rows: DataFrame, *columns: str, min_rows: int = 2_000, fraction: float = 0.01
) -> list[HotKeys]:
    """Like :func:`find_hot_keys`, but per column and in one scan. Nulls never match in a join and are excluded."""
    hashes = ", ".join(
        f"nvl2({column}, xxhash64({column}), NULL)" for column in columns
    )
    keys = (
        rows.select(*columns)
        .sample(fraction, seed=0)
        .selectExpr(f"posexplode(array({hashes})) AS (place, key)")
    )
    frequent_keys = _most_frequent(
        keys.filter("key IS NOT NULL"), min_rows * fraction, lists=len(columns)
    )
    return [
        HotKeys(
            (column,), tuple(row.key for row in frequent_keys if row.place == index)
        )
        for index, column in enumerate(columns)
    ]


def _most_frequent(keys: DataFrame, min_count: float, lists: int = 1) -> list[Row]:
    frequent_keys = (
        keys.groupBy(*keys.columns).count().filter(f"count >= {literal(min_count)}")
    )
    max_keys = lists * max(_HOT_KEYS, shuffle_partitions(keys.sparkSession))
    return sorted(frequent_keys.orderBy("count", ascending=False).take(max_keys))


def broadcast_if_small(lookup: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """Add a broadcast hint if the lookup has at most ``max_rows`` rows, to avoid shuffling a skewed product or region.

    Larger tables are returned unchanged and use a shuffle join, relying on adaptive query execution to handle skew.
    """
    return (
        broadcast(lookup)
        if len(lookup.select().take(max_rows + 1)) <= max_rows
        else lookup
    )


def replicate_rows(rows: DataFrame, count_sql: str, key: str) -> DataFrame:
    """Replicate each row ``count_sql`` times, in chunks, so a heavily replicated row is spread across tasks.

    The partition count is explicit because adaptive query execution would coalesce the small, unexploded chunks.
    """
    return (
        rows.filter(f"{count_sql} > 0")
        .selectExpr(
            "*", f"explode(sequence(0, {count_sql} - 1, {_COPIES_PER_TASK})) AS _before"
        )
        .repartition(shuffle_partitions(rows.sparkSession), key, "_before")
        .selectExpr(
            "*",
            f"explode(array_repeat(0, int(least({count_sql} - _before, {_COPIES_PER_TASK})))) AS _copy",
        )
        .drop("_before", "_copy")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join on ``hot_keys.columns``, salting hot keys by ``salt_by`` and replicating their lookup rows for each salt.

    Salts are hash-based, so partitioning is deterministic across task retries.
    """
    if not hot_keys.hashes:
        return rows.join(lookup, list(hot_keys.columns), how)
    salted = rows.selectExpr(
        "*", f"IF({hot_keys.condition}, pmod(hash({salt_by}), {_SALTS}), 0) AS _salt"
    )
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, IF({hot_keys.condition}, {_SALTS - 1}, 0))) AS _salt"
    )
    return salted.join(replicated, [*hot_keys.columns, "_salt"], how).drop("_salt")
