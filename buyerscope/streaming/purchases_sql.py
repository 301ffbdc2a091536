"""DuckDB reference queries that compute the final tables of :mod:`buyerscope.streaming.purchases` in one batch."""

from buyerscope.plans.dataset_sql import CUSTOMERS, VALID

STREAM_INGEST_PURCHASES = f"WITH {VALID} SELECT * EXCLUDE (booked_at) FROM valid"

STREAM_QUALITY_MONITOR = """
SELECT booked_at::DATE AS booking_date, count(*) AS row_count, count(*) - count(DISTINCT purchases) AS duplicates,
    count(*) - count(*) FILTER (unit_price BETWEEN 10 AND 5000) AS price_violations,
    count(*) - count(*) FILTER (units_purchased BETWEEN 1 AND 50) AS units_violations,
    count(*) - count(*) FILTER (year(txn_date) IN (2023, 2024)) AS date_violations,
    greatest(duplicates, price_violations, units_violations, date_violations) = 0 AS passed
FROM purchases GROUP BY booking_date
"""

STREAM_CUSTOMER_SEGMENTS = (
    f"WITH {CUSTOMERS} SELECT * EXCLUDE (distance) FROM customers"
)

STREAM_WEEKLY_REGION_SPEND = f"""
WITH {VALID}, weeks AS (SELECT *, date_trunc('week', txn_date)::DATE AS week_start FROM valid)
SELECT region, week_start, count(*) AS purchase_count, sum(total_spend) AS total_spend,
    IF(population > 0, sum(total_spend) / population, NULL) AS spend_per_capita,
    count(*) FILTER (booked_at::DATE > week_start + 6) AS late_purchases
FROM weeks JOIN region_metadata USING (region) GROUP BY region, week_start, population
"""

STREAM_REACTIVATIONS = f"""
WITH {VALID}
SELECT customer_id, txn_date AS return_date, lag(txn_date) OVER history AS previous_date,
    (txn_date - lag(txn_date) OVER history)::INT AS gap_days
FROM valid WINDOW history AS (PARTITION BY customer_id ORDER BY txn_date) QUALIFY gap_days > 180
"""
