"""Gap filling for monthly time series."""

from __future__ import annotations

from pyspark.sql import DataFrame

from buyerscope.functions.sql import named_columns


def fill_months(
    series: DataFrame, key: str, start_date: str, end_date: str
) -> DataFrame:
    """Return one row per ``key`` and month from ``start_date`` through ``end_date``, zero-filling missing months.

    ``series`` must have one row per key and ``transaction_month``, and its other columns must be numeric. The dates
    are SQL expressions and may reference the key.
    """
    measures = [
        column for column in series.columns if column not in (key, "transaction_month")
    ]
    first_month = f"trunc({start_date}, 'month')"
    month_span = f"int(months_between(trunc({end_date}, 'month'), {first_month}))"
    return (
        series.groupBy(key)
        .agg(
            *named_columns(
                known=f"map_from_entries(collect_list(struct(transaction_month, struct({', '.join(measures)}))))"
            )
        )
        .selectExpr(
            "*",
            f"explode(transform(sequence(0, {month_span}), n -> add_months({first_month}, n))) AS month",
        )
        .selectExpr(
            key,
            "month AS transaction_month",
            *(f"coalesce(known[month].{name}, 0) AS {name}" for name in measures),
        )
    )
