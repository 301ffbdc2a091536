"""Each purchase's place in its customer's history.

A window by customer would sort a walk-in account in a single task. The history of such a hot customer is therefore
cut into slices, by day and by range of line numbers. Every slice is numbered on its own and then shifted by what
came before it. All other customers are one slice each. Redeliveries end up next to each other in a slice and are
dropped there, so the wide rows are shuffled just once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import IntegralType

from buyerscope.functions.calendar import calendar_columns
from buyerscope.functions.demand import total_spend
from buyerscope.functions.sql import named_columns
from buyerscope.operators.skew import HotKeys, find_hot_values
from buyerscope.sources.schemas import BUSINESS_COLUMNS

JOURNEY_ORDER = ("customer_id", "txn_date", "purchase_id")
JOURNEY_COLUMNS = ("purchase_number", "days_since_last_purchase")
LINE_COLUMNS = (
    *BUSINESS_COLUMNS,
    "day_of_week",
    "is_holiday",
    "transaction_month",
    "total_spend",
)

_LINES_PER_SLICE = 65_536
_SLICE = ["customer_id", "_day", "_block"]

# The window leaves the transactions partitioned and sorted by the join keys, so a merge join does not move them.
_COLOCATED_JOIN_HINT = "merge"


class JourneySkew(NamedTuple):
    """The customers with too many rows for one task, and the lines that were delivered too often for one."""

    customers: HotKeys
    lines: HotKeys


def find_journey_skew(
    deliveries: DataFrame, key: str = "purchase_id", *, unique: bool = False
) -> JourneySkew:
    """Look for both kinds of skew, or only for hot customers if the lines are known to be ``unique``.

    It takes one scan of two columns, so unchecked rows are the cheapest input.
    """
    if unique:
        return JourneySkew(*find_hot_values(deliveries, "customer_id"), HotKeys((key,)))
    return JourneySkew(*find_hot_values(deliveries, "customer_id", key))


def with_line_columns(purchases: DataFrame) -> DataFrame:
    """Add the columns of the transaction table that depend on one row alone: calendar and spend."""
    return purchases.withColumns(
        {**calendar_columns("txn_date"), "total_spend": total_spend()}
    )


def transaction_table(
    deliveries: DataFrame, key: str = "purchase_id", skew: JourneySkew | None = None
) -> DataFrame:
    """Each valid purchase once, with its calendar, spend and journey columns."""
    return with_line_columns(with_journeys(deliveries, key, skew)).selectExpr(
        key, *LINE_COLUMNS, *JOURNEY_COLUMNS
    )


def first_purchases(deliveries: DataFrame, count: int) -> list[Row]:
    """The first few distinct purchases in journey order, without a shuffle.

    Each scan takes some rows to spare. Only if redeliveries use all of those up does it take another scan.
    """
    found: dict[int, Row] = {}
    while len(found) < count:
        more = (
            deliveries.filter(~col("purchase_id").isin(list(found)))
            .orderBy(*JOURNEY_ORDER)
            .take(4 * count)
        )
        if not more:
            break
        found |= {row.purchase_id: row for row in more}
    return list(found.values())[:count]


def with_journeys(
    deliveries: DataFrame,
    key: str = "purchase_id",
    skew: JourneySkew | None = None,
    *,
    previous: Sequence[str] = (),
    customers: DataFrame | None = None,
) -> DataFrame:
    """Each line once, with ``purchase_number`` from 1 and ``days_since_last_purchase``, which is null on the first.

    Args:
        deliveries: Rows whose customer, date and key are never null. Rows with the same key are copies.
        key: Identifies a line, and orders a customer's lines within a day. Only an integer lets a day be sliced.
        skew: What to spread over several tasks. It is looked for in ``deliveries`` if not given.
        previous: Columns to copy from the customer's preceding line, as ``previous_<column>``.
        customers: A table with one row per customer to inner-join on the way, which needs no further shuffle of
            the lines.
    """
    hot, hot_lines = skew or find_journey_skew(deliveries, key)
    rows = deliveries
    if hot_lines.hashes:
        thinned = _deduplicate(deliveries.filter(hot_lines.condition), key)
        rows = deliveries.filter(f"NOT ({hot_lines.condition})").unionByName(thinned)
    carried = ("txn_date", *previous)

    if hot.hashes:
        numbered = _number(_with_slices(rows, key, hot), _SLICE, key, carried)
        hot_slices = _with_slices(
            _deduplicate(deliveries.filter(hot.condition), key), key, hot
        )
        numbered = _join_offsets(
            numbered, _slice_offsets(hot_slices, key, previous), hot, customers
        )
        number = "_number + coalesce(_rows_before, 0)"
        prior = {
            column: f"IF(_number > 1, _prior_{column}, _row_before.{column})"
            for column in carried
        }
    else:
        numbered = _number(rows, ["customer_id"], key, carried)
        numbered = (
            numbered
            if customers is None
            else numbered.join(customers.hint(_COLOCATED_JOIN_HINT), "customer_id")
        )
        number = "_number"
        prior = {column: f"_prior_{column}" for column in carried}

    return numbered.selectExpr(
        *deliveries.columns,
        f"{number} AS purchase_number",
        f"datediff(txn_date, {prior['txn_date']}) AS days_since_last_purchase",
        *(f"{prior[column]} AS previous_{column}" for column in previous),
        *([] if customers is None else customers.drop("customer_id").columns),
    )


def _deduplicate(deliveries: DataFrame, key: str) -> DataFrame:
    """Drop copies in a shuffle of their own, which combines them on the map side."""
    return deliveries.dropDuplicates([key, "customer_id", "txn_date"])


def _number(
    rows: DataFrame, within: Sequence[str], key: str, carried: Sequence[str]
) -> DataFrame:
    """The first copy of each line, with its number in its partition and some values of the line before it."""
    window = f"OVER (PARTITION BY {', '.join(within)} ORDER BY txn_date, {key})"
    priors = (f"lag({column}) {window} AS _prior_{column}" for column in carried)
    is_copy = f"lag({key}) {window} <=> {key} AS _is_copy"
    return rows.selectExpr(
        "*", f"bigint(dense_rank() {window}) AS _number", is_copy, *priors
    ).filter("NOT _is_copy")


def _with_slices(rows: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    block = (
        f"{key} div {_LINES_PER_SLICE}"
        if isinstance(rows.schema[key].dataType, IntegralType)
        else "0L"
    )
    # Keys that cannot be null attract no inferred filters, so both uses of the slice counts can share one shuffle.
    return rows.selectExpr(
        "*",
        f"coalesce(IF({hot.condition}, unix_date(txn_date), NULL), 0) AS _day",
        f"coalesce(IF({hot.condition}, {block}, NULL), 0L) AS _block",
    )


def _slice_offsets(lines: DataFrame, key: str, previous: Sequence[str]) -> DataFrame:
    """For each slice, how many of its customer's lines precede it and which is the last of them.

    This is found within each day and then across days, so that no task sees all of a customer's slices either.
    """

    def look_back(parts: DataFrame, within: str, order: str, level: str) -> DataFrame:
        window = f"OVER (PARTITION BY {within} ORDER BY {order})"
        return parts.selectExpr(
            "* EXCEPT (size, tail)",
            f"sum(size) {window} - size AS {level}_rows",
            f"lag(tail) {window} AS {level}_tail",
        )

    last_line = ", ".join(
        (
            "max(txn_date) AS txn_date",
            *(f"max_by({name}, {key}) AS {name}" for name in previous),
        )
    )
    counted = lines.groupBy(*_SLICE).agg(
        *named_columns(size="count(*)", tail=f"struct({last_line})")
    )
    slices = counted.repartition("customer_id", "_day")
    days = slices.groupBy("customer_id", "_day").agg(
        *named_columns(size="sum(size)", tail="max_by(tail, _block)")
    )
    return (
        look_back(slices, "customer_id, _day", "_block", "same_day")
        .join(
            look_back(days, "customer_id", "_day", "earlier"), ["customer_id", "_day"]
        )
        .selectExpr(
            *_SLICE,
            "earlier_rows + same_day_rows AS _rows_before",
            "coalesce(same_day_tail, earlier_tail) AS _row_before",
        )
    )


def _join_offsets(
    numbered: DataFrame, offsets: DataFrame, hot: HotKeys, customers: DataFrame | None
) -> DataFrame:
    if customers is None:
        return numbered.join(offsets.hint(_COLOCATED_JOIN_HINT), _SLICE, "left")
    # The broadcast holds one row per hot key.
    sliced = offsets.join(broadcast(customers.filter(hot.condition)), "customer_id")
    whole = customers.filter(f"NOT ({hot.condition})").selectExpr(
        "*", "0 AS _day", "0L AS _block"
    )
    return numbered.join(
        sliced.unionByName(whole, allowMissingColumns=True).hint(_COLOCATED_JOIN_HINT),
        _SLICE,
    )
