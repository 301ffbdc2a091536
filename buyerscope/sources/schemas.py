"""Declared schemas of the input tables."""

# Columns common to all transactions, regardless of source.
BUSINESS_COLUMNS = {
    "customer_id": "string",
    "txn_date": "date",
    "product": "string",
    "region": "string",
    "units_purchased": "bigint",
    "unit_price": "double",
}

SCHEMAS = {
    "purchases": (
        "purchase_id bigint, customer_id string, txn_date date, product string, region string, "
        "units_purchased bigint, unit_price double, booked_at timestamp_ntz"
    ),
    "demand_lines": (
        "line_id bigint, customer_id string, txn_date date, product string, region string, "
        "base_units bigint, price_position double"
    ),
    "till_exports": (
        "export_id bigint, cust_no string, sold_on string, article string, area string, qty string, price string"
    ),
    "score_requests": (
        "request_id bigint, customer_id string, monetary double, frequency bigint, recency int, "
        "avg_purchase_interval double, customer_lifetime int, purchase_std_days double, remark string, "
        "requested_at timestamp_ntz"
    ),
    "price_bands": "product string, price_low double, price_high double",
    "region_metadata": "region string, population bigint, gdp_per_capita bigint",
    "stored_models": (
        "saved_on date, features array<string>, means array<double>, scales array<double>, "
        "centers array<array<double>>"
    ),
    # For the normalized order tables, declare only the columns needed to build a transaction.
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "part": "p_partkey bigint, p_retailprice double",
}
