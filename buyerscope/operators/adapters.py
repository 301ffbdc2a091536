"""Adapters that convert data from external systems to the transaction schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, struct

from buyerscope.functions import text
from buyerscope.functions.demand import total_spend
from buyerscope.functions.sql import all_of, literal
from buyerscope.operators.quality import completeness_check, range_checks
from buyerscope.operators.ranking import with_position
from buyerscope.operators.skew import find_hot_values, replicate_rows, salted_join
from buyerscope.settings import DEFAULTS, QualityRules
from buyerscope.sources.schemas import BUSINESS_COLUMNS
from buyerscope.sources.tables import require_columns

# Maps each business column to its source column in the point-of-sale (POS) export.
POS_COLUMN_MAP = {
    "customer_id": "cust_no",
    "txn_date": "sold_on",
    "product": "article",
    "region": "area",
    "units_purchased": "qty",
    "unit_price": "price",
}

_FIELD_PARSERS = {
    "customer_id": text.read_customer,
    "txn_date": text.read_day,
    "product": text.read_name,
    "region": text.read_name,
    "units_purchased": text.read_integer,
    "unit_price": text.read_decimal,
}


def with_line_numbers(transactions: DataFrame) -> DataFrame:
    """Add ``purchase_id`` if missing, so each row is a distinct purchase and same-day ordering is deterministic."""
    if "purchase_id" in transactions.columns:
        return transactions
    # Duplicate rows are interchangeable; the tiebreaker only avoids skew by spreading them across tasks.
    with_tiebreaker = transactions.selectExpr(
        "*", "monotonically_increasing_id() AS _copy"
    )
    return with_position(
        with_tiebreaker, [*BUSINESS_COLUMNS, "_copy"], "purchase_id"
    ).drop("_copy")


def with_surrogate_ids(transactions: DataFrame) -> DataFrame:
    """Replace source IDs, which may be null or reused, with surrogate keys shared only by exact duplicate rows.

    The new ``purchase_id`` follows the order of the original, which is preserved as ``source_id``.
    """
    if "purchase_id" not in transactions.columns:
        return transactions
    df = transactions.withColumnRenamed("purchase_id", "source_id")
    sort_cols = ["source_id", *df.drop("source_id").columns]
    distinct_rows = with_position(
        df.groupBy(*sort_cols).agg(count("*").alias("_copies")),
        sort_cols,
        "purchase_id",
    )
    return replicate_rows(distinct_rows, "_copies", "purchase_id").drop("_copies")


def parse_text_export(
    exports: DataFrame,
    key: str,
    column_map: Mapping[str, str] = POS_COLUMN_MAP,
    rules: QualityRules = DEFAULTS.rules,
) -> DataFrame:
    """Parse text fields into typed business columns, returning one row per input row.

    ``status`` is ``unreadable`` if a field is missing or malformed, ``out_of_range`` if a quality rule fails, and
    otherwise ``ok``. The ``original`` struct preserves the raw row.
    """
    source_cols = {name: column_map.get(name, name) for name in _FIELD_PARSERS}
    require_columns(exports, (key, *source_cols.values()))
    parsed_cols = [
        parse(f"`{source_cols[name]}`").alias(name)
        for name, parse in _FIELD_PARSERS.items()
    ]
    return exports.select(key, *parsed_cols, struct("*").alias("original")).selectExpr(
        "*",
        f"""CASE WHEN NOT ({all_of(completeness_check().values())}) THEN 'unreadable'
                 WHEN {all_of(range_checks(rules).values())} THEN 'ok'
                 ELSE 'out_of_range' END AS status""",
    )


def order_transactions(
    lineitem: DataFrame,
    orders: DataFrame,
    part: DataFrame,
    rules: QualityRules = DEFAULTS.rules,
) -> DataFrame:
    """Return one transaction per order line with a customer, a date, and an in-range quantity and list price.

    Quantities are truncated to integers. Skewed part and order join keys are salted.
    """
    lines = lineitem.filter(
        f"l_quantity BETWEEN {literal(rules.min_units)} AND {literal(rules.max_units)}"
    ).selectExpr(
        "l_orderkey AS order_id",
        "l_partkey AS product",
        "bigint(l_quantity) AS units_purchased",
    )
    prices = part.selectExpr("p_partkey AS product", "p_retailprice AS unit_price")
    headers = orders.filter(
        "o_custkey IS NOT NULL AND o_orderdate IS NOT NULL"
    ).selectExpr(
        "o_orderkey AS order_id",
        "o_custkey AS customer_id",
        "date(o_orderdate) AS txn_date",
    )
    hot_parts, hot_orders = find_hot_values(lines, "product", "order_id")
    # Order lines have no ID and may be duplicated, so derive the salt from their scan position.
    indexed_lines = lines.selectExpr("*", "monotonically_increasing_id() AS _place")
    priced = salted_join(
        indexed_lines,
        prices.filter(range_checks(rules)["price_range"]),
        hot_parts,
        "_place",
    )
    return salted_join(
        priced.withColumn("total_spend", total_spend()), headers, hot_orders, "_place"
    ).drop("_place")
