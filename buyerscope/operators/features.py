"""Customer features: recency, frequency, spend, lifetime and purchase intervals.

A customer's purchase intervals sum to their lifetime, so the mean interval needs no sorting. All five model features
therefore derive from four aggregates (first date, last date, row count, spend) that can be merged in any order: on
the map side of a shuffle, across months, across loads or in streaming state.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from buyerscope.functions.calendar import transaction_month
from buyerscope.functions.sql import literal, named_columns
from buyerscope.model import MODEL_FEATURES
from buyerscope.sources.scratch import pin

_TOTAL_AGGREGATES = {
    "first_purchase": "min(txn_date)",
    "last_purchase": "max(txn_date)",
    "frequency": "count(*)",
    "monetary": "sum(total_spend)",
}
_COMBINE_AGGREGATES = {
    "first_purchase": "min(first_purchase)",
    "last_purchase": "max(last_purchase)",
    "frequency": "sum(frequency)",
    "monetary": "sum(monetary)",
}


def _feature_expressions(as_of: str, prefix: str = "") -> dict[str, str]:
    """Build SQL for the model features on date ``as_of``, using the totals whose names start with ``prefix``."""
    lifetime = f"datediff({prefix}last_purchase, {prefix}first_purchase)"
    return {
        "recency": f"datediff({as_of}, {prefix}last_purchase)",
        "frequency": f"{prefix}frequency",
        "monetary": f"coalesce({prefix}monetary, 0D)",
        "customer_lifetime": lifetime,
        "avg_purchase_interval": f"{lifetime} / greatest({prefix}frequency - 1, 1)",
    }


def purchase_totals(
    transactions: DataFrame, group_cols: Sequence[str] = ("customer_id",), **extra: str
) -> DataFrame:
    """Aggregate ``first_purchase``, ``last_purchase``, ``frequency`` (row count), ``monetary`` and any ``extra``."""
    return transactions.groupBy(*group_cols).agg(
        *named_columns(**_TOTAL_AGGREGATES, **extra)
    )


def totals_over(totals: DataFrame, window: str) -> DataFrame:
    """Replace partial totals with their aggregates over a SQL window."""
    window_exprs = (
        f"{agg} OVER ({window}) AS {name}" for name, agg in _COMBINE_AGGREGATES.items()
    )
    return totals.selectExpr(
        f"* EXCEPT ({', '.join(_TOTAL_AGGREGATES)})", *window_exprs
    )


def with_features(totals: DataFrame, as_of: date | str) -> DataFrame:
    """Add the model features as of a date or date column. Recency is negative if the last purchase is later."""
    features = _feature_expressions(
        literal(as_of) if isinstance(as_of, date) else as_of
    )
    return totals.selectExpr(
        "* EXCEPT (frequency, monetary)",
        *(f"{sql} AS {name}" for name, sql in features.items()),
    )


def customer_features(
    transactions: DataFrame, as_of: date, group_cols: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Compute the five model features in a single aggregation."""
    return with_features(purchase_totals(transactions, group_cols), as_of).selectExpr(
        *group_cols, *MODEL_FEATURES
    )


def _gap_totals(transactions: DataFrame) -> DataFrame:
    """Compute purchase totals with ``gap_count``, ``longest_gap`` and the sum of squared gaps.

    Same-day purchases have a gap of zero, so only distinct dates are collected. This bounds the array at one element
    per calendar day, regardless of the customer's purchase volume.
    """
    return (
        purchase_totals(
            transactions, days="sort_array(collect_set(unix_date(txn_date)))"
        )
        .selectExpr(
            "* EXCEPT (days)",
            "transform(days, (day, i) -> day - days[greatest(i - 1, 0)]) AS gaps",
        )
        .selectExpr(
            "* EXCEPT (gaps)",
            "frequency - 1 AS gap_count",
            "array_max(gaps) AS longest_gap",
            "aggregate(gaps, 0L, (total, gap) -> total + bigint(gap) * gap) AS gap_squares",
        )
    )


def purchase_interval_features(transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute totals, model features and each customer's interval count, maximum and sample standard deviation."""
    variance = "(double(gap_count) * gap_squares - pow(customer_lifetime, 2)) / gap_count / (gap_count - 1)"
    return with_features(_gap_totals(transactions), as_of).selectExpr(
        "* EXCEPT (gap_squares)",
        f"IF(gap_count < 2, 0D, sqrt({variance})) AS purchase_std_days",
    )


def feature_table(transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute model features and ``purchase_std_days``, the sample standard deviation over all customers' intervals."""
    with_gaps = with_features(_gap_totals(transactions), as_of)
    customers = pin(with_gaps.selectExpr("customer_id", *MODEL_FEATURES, "gap_squares"))
    count, total, sum_squares = customers.selectExpr(
        "coalesce(sum(frequency - 1), 0)", "sum(customer_lifetime)", "sum(gap_squares)"
    ).first()
    stddev = (
        math.sqrt((count * sum_squares - total**2) / (count * (count - 1)))
        if count > 1
        else 0.0
    )
    return customers.selectExpr(
        "customer_id",
        "monetary",
        "frequency",
        "recency",
        "avg_purchase_interval",
        "customer_lifetime",
        f"{literal(stddev)} AS purchase_std_days",
    )


def split_by_time(transactions: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split transactions into those before the cutoff and those on or after it."""
    return transactions.filter(f"txn_date < {literal(cutoff)}"), transactions.filter(
        f"txn_date >= {literal(cutoff)}"
    )


def features_around_cutoff(
    transactions: DataFrame, cutoff: date, as_of: date
) -> DataFrame:
    """Compute each customer's features on the day before ``cutoff`` and on ``as_of``, in a single aggregation.

    The ``train`` and ``final`` structs hold the model features on those dates; ``train`` is null for a customer with
    no purchases before the cutoff. ``test_purchases`` and ``test_spend`` cover purchases on or after the cutoff.
    """
    train = f"FILTER (WHERE txn_date < {literal(cutoff)})"
    test = f"FILTER (WHERE txn_date >= {literal(cutoff)})"
    totals = purchase_totals(
        transactions,
        **{
            f"train_{name}": f"{agg} {train}" for name, agg in _TOTAL_AGGREGATES.items()
        },
        test_purchases=f"count(*) {test}",
        test_spend=f"coalesce(sum(total_spend) {test}, 0D)",
    )

    def build_feature_struct(day: date, prefix: str = "") -> str:
        return f"struct({', '.join(f'{sql} AS {name}' for name, sql in _feature_expressions(literal(day), prefix).items())})"

    return totals.selectExpr(
        "customer_id",
        f"IF(train_frequency > 0, {build_feature_struct(cutoff - timedelta(days=1), 'train_')}, NULL) AS train",
        f"{build_feature_struct(as_of)} AS final",
        "test_purchases",
        "test_spend",
    )


def month_end_features(transactions: DataFrame, until: date) -> DataFrame:
    """Compute model features at each month end ``as_of``, from a customer's first month through the month of ``until``.

    Purchases are pre-aggregated by month, so the window processes one row per month regardless of purchase volume.
    Each row is then forward-filled up to the customer's next purchase month. The result is partitioned by customer.
    """
    window = "PARTITION BY customer_id ORDER BY month"
    end = f"add_months({literal(until.replace(day=1))}, 1)"
    with_month = transactions.filter(f"txn_date < {end}").withColumn(
        "month", transaction_month("txn_date")
    )
    month_ends = (
        totals_over(purchase_totals(with_month, ("customer_id", "month")), window)
        .selectExpr(
            "*",
            f"int(months_between(lead(month, 1, {end}) OVER ({window}), month)) AS months",
        )
        .selectExpr("*", "explode(sequence(0, months - 1)) AS idle_months")
        .selectExpr("*", "last_day(add_months(month, idle_months)) AS as_of")
    )
    return with_features(month_ends, "as_of").selectExpr(
        "customer_id", "as_of", *MODEL_FEATURES
    )
