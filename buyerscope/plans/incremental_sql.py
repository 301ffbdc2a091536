"""DuckDB reference queries for :mod:`buyerscope.plans.incremental`, computed over all loads in a single batch."""

from buyerscope.plans.dataset_sql import CUSTOMERS, VALID, features, journeys, scored

_FIRST_LOAD = (
    "first_load AS (SELECT * FROM valid WHERE booked_at < TIMESTAMP '2024-07-01')"
)

INCREMENTAL_RFM_UPSERT = f"""
WITH {VALID}, {features()}
SELECT customer_id, min(txn_date) AS first_purchase, max(txn_date) AS last_purchase, recency, frequency, monetary,
    customer_lifetime, avg_purchase_interval, count(DISTINCT date_trunc('quarter', booked_at))::INT AS load_count
FROM features JOIN valid USING (customer_id) GROUP BY ALL
"""

CUSTOMER_DIMENSION_UPSERT = f"""
WITH {CUSTOMERS}, {_FIRST_LOAD}, {features("early", "2024-06-30", "first_load")}, {scored("published", "early")}
SELECT customer_id, 2999 + row_number() OVER (ORDER BY p.cluster IS NULL, customer_id) AS customer_dim_id, c.cluster,
    p.cluster AS previous_cluster,
    CASE WHEN p.cluster IS NULL THEN 'inserted'
         WHEN p.cluster <> c.cluster THEN 'updated' ELSE 'unchanged' END AS change_type
FROM customers c LEFT JOIN published p USING (customer_id)
"""

LATE_ROWS_JOURNEY_REPAIR = f"""
WITH {VALID}, {_FIRST_LOAD}, {journeys()}, {journeys("stored", "first_load")}
SELECT purchase_id, j.customer_id, j.txn_date, j.purchase_number, j.days_since_last_purchase,
    CASE WHEN s.purchase_number IS NULL THEN 'inserted'
         WHEN s.purchase_number <> j.purchase_number
             OR s.days_since_last_purchase IS DISTINCT FROM j.days_since_last_purchase THEN 'updated'
         ELSE 'unchanged' END AS change_type
FROM journeys j LEFT JOIN stored s USING (purchase_id)
"""
