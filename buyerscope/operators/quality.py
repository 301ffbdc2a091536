"""Data quality checks: count violations, fail strict runs, and separate valid from invalid rows.

Rows that share an id are redeliveries of the same record and are assumed to be identical in all columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from buyerscope.errors import DataQualityError
from buyerscope.functions.demand import total_spend
from buyerscope.functions.sql import all_of, first_match, literal, named_columns
from buyerscope.operators.skew import replicate_rows
from buyerscope.settings import DEFAULTS, QualityRules
from buyerscope.sources.schemas import BUSINESS_COLUMNS

# Maps each rule name to the SQL predicate a valid row must satisfy, in evaluation order.
Checks = Mapping[str, str]


def range_checks(rules: QualityRules = DEFAULTS.rules) -> Checks:
    """Build range checks for price, units and date. Bounds are inclusive; null and NaN fail."""
    return {
        "price_range": f"unit_price BETWEEN {literal(rules.min_price)} AND {literal(rules.max_price)}",
        "units_range": f"units_purchased BETWEEN {literal(rules.min_units)} AND {literal(rules.max_units)}",
        "date_range": f"txn_date BETWEEN {literal(rules.first_day)} AND {literal(rules.last_day)}",
    }


def completeness_check(columns: Iterable[str] = BUSINESS_COLUMNS) -> Checks:
    """Build a not-null check for the given columns. Empty strings pass."""
    return {
        "missing_field": " AND ".join(f"{column} IS NOT NULL" for column in columns)
    }


def purchase_checks(rules: QualityRules = DEFAULTS.rules) -> Checks:
    """Return all row-level checks for purchases."""
    return {**completeness_check(), **range_checks(rules)}


def filter_valid_rows(df: DataFrame, checks: Checks) -> DataFrame:
    """Return the rows that pass every check. The predicate is pushed down to the file scan."""
    return df.filter(all_of(checks.values()))


def filter_invalid_rows(df: DataFrame, checks: Checks) -> DataFrame:
    """Return the rows that fail any check, adding the first failed check as ``reason``."""
    reason = first_match(
        (f"({condition}) IS NOT TRUE", literal(rule))
        for rule, condition in checks.items()
    )
    return df.filter(f"({all_of(checks.values())}) IS NOT TRUE").selectExpr(
        "*", f"{reason} AS reason"
    )


def sound_deliveries(
    purchases: DataFrame, rules: QualityRules = DEFAULTS.rules
) -> DataFrame:
    """Return valid purchases, including duplicates, with ``total_spend`` added."""
    return filter_valid_rows(purchases, purchase_checks(rules)).withColumn(
        "total_spend", total_spend()
    )


def valid_purchases(
    purchases: DataFrame,
    rules: QualityRules = DEFAULTS.rules,
    string_columns: Sequence[str] = (),
) -> DataFrame:
    """Return valid, deduplicated purchases with ``total_spend`` added.

    If product or region is read downstream, list it in ``string_columns`` so Spark can use a hash aggregate
    instead of a sort aggregate.
    """
    # The id alone identifies duplicates. Including customer and date lets filters on them be pushed below the shuffle.
    return sound_deliveries(purchases, rules).dropDuplicates(
        ["purchase_id", "customer_id", "txn_date", *string_columns]
    )


def deduplicate_valid_rows(df: DataFrame, checks: Checks, key: str) -> DataFrame:
    """Return distinct valid rows, with ``key`` as the first column and the occurrence count as ``deliveries``."""
    return (
        filter_valid_rows(df, checks)
        .groupBy(key, *df.drop(key).columns)
        .agg(*named_columns(deliveries="count(*)"))
    )


def rejected_rows(
    df: DataFrame, checks: Checks, key: str, accepted: DataFrame
) -> DataFrame:
    """Return the invalid rows and duplicates dropped by :func:`deduplicate_valid_rows`, each with a ``reason``."""
    duplicates = replicate_rows(accepted, "deliveries - 1", key).selectExpr(
        *df.columns, "'duplicate' AS reason"
    )
    return filter_invalid_rows(df, checks).unionByName(duplicates)


def violation_report(
    df: DataFrame, checks: Checks, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Count violations in a single pass, returning one row for ``duplicates`` and one per check.

    A row may violate several rules. Duplicates are rows after the first with the same ``key_columns`` (all columns
    by default). ``stops_run`` marks the first rule with a violation.
    """
    failures = {
        rule: f"count_if(({condition}) IS NOT TRUE)"
        for rule, condition in checks.items()
    }
    counts = {"duplicates": "count(*) - 1", **failures}
    stack_args = ", ".join(
        f"{literal(rule)}, {order}, {rule}"
        for order, rule in enumerate(counts, start=1)
    )
    first_failed_rule = first_match((f"{rule} > 0", literal(rule)) for rule in counts)
    return (
        df.groupBy(*(key_columns or df.columns))
        .agg(*named_columns(**counts, rows_checked="count(*)"))
        .selectExpr(
            *(
                f"coalesce(sum({name}), 0) AS {name}"
                for name in (*counts, "rows_checked")
            )
        )
        .selectExpr(
            "*", f"stack({len(counts)}, {stack_args}) AS (rule, rule_order, violations)"
        )
        .selectExpr(
            "rule",
            "rule_order",
            "violations",
            "rows_checked",
            f"rule <=> {first_failed_rule} AS stops_run",
        )
    )


def enforce_checks(
    df: DataFrame, checks: Checks, key_columns: Sequence[str] | None = None
) -> None:
    """Raise :class:`DataQualityError` for the first violated rule in :func:`violation_report`."""
    violation = violation_report(df, checks, key_columns).filter("stops_run").first()
    if violation:
        raise DataQualityError(violation.rule, violation.violations)


def enforce_purchase_checks(
    purchases: DataFrame, rules: QualityRules = DEFAULTS.rules
) -> None:
    """Enforce the purchase checks in order: duplicates, price, units, date, then any other missing field."""
    enforce_checks(
        purchases, {**range_checks(rules), **completeness_check()}, ["purchase_id"]
    )


def duplicate_groups(purchases: DataFrame) -> DataFrame:
    """Find groups of rows with identical business columns, counting redeliveries and distinct purchases separately."""
    return (
        purchases.groupBy("purchase_id", *BUSINESS_COLUMNS)
        .agg(*named_columns(deliveries="count(*)"))
        .groupBy(*BUSINESS_COLUMNS)
        .agg(
            *named_columns(
                first_purchase_id="min(purchase_id)",
                row_count="sum(deliveries)",
                purchase_count="count(*)",
            )
        )
        .filter("row_count > 1")
        .selectExpr("*", "row_count - purchase_count AS redeliveries")
    )
