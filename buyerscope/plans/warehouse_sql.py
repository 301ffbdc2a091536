"""DuckDB SQL equivalents of the jobs in :mod:`buyerscope.plans.warehouse`."""

from buyerscope.plans.dataset_sql import CUSTOMERS, DECILES, STRATEGIES, VALID, journeys

_ORDERED = f"""{VALID},
ordered AS (SELECT *, row_number() OVER (ORDER BY customer_id, txn_date, purchase_id) AS place FROM valid)"""

CLUSTER_SUMMARY = f"""
WITH {CUSTOMERS}, {STRATEGIES}
SELECT cluster, avg(recency) AS recency, avg(frequency) AS frequency, avg(monetary) AS monetary,
    avg(customer_lifetime) AS customer_lifetime, avg(avg_purchase_interval) AS avg_purchase_interval,
    count(*) AS customer_count, targeting_strategy
FROM customers JOIN labels USING (cluster) GROUP BY cluster, targeting_strategy
"""

PRODUCT_DIMENSION = f"""
WITH {_ORDERED}
SELECT product, 999 + row_number() OVER (ORDER BY min(place)) AS product_id FROM ordered GROUP BY product
"""

REGION_DIMENSION = f"""
WITH {_ORDERED}
SELECT * FROM (SELECT region, 1999 + row_number() OVER (ORDER BY min(place)) AS region_id FROM ordered GROUP BY region)
JOIN region_metadata USING (region)
"""

CUSTOMER_DIMENSION = f"""
WITH {CUSTOMERS}, {STRATEGIES}, {DECILES}
SELECT customer_id, cluster, targeting_strategy, 2999 + row_number() OVER (ORDER BY customer_id) AS customer_dim_id,
    recency_decile, frequency_decile, monetary_decile
FROM customers JOIN labels USING (cluster) JOIN deciles USING (customer_id)
"""

FACT_PREVIEW = f"""
WITH {CUSTOMERS}, {journeys()}
SELECT (row_number() OVER (ORDER BY customer_id, txn_date, purchase_id))::INT AS row_no, purchase_id, customer_id,
    txn_date, total_spend, purchase_number, cluster
FROM journeys JOIN customers USING (customer_id) JOIN region_metadata USING (region)
QUALIFY row_no <= 5
"""

FACT_ROW_LOSS = f"""
WITH {VALID}, in_fact AS (SELECT customer_id FROM valid JOIN region_metadata USING (region))
SELECT region, count(*) AS lost_purchases, sum(total_spend) AS lost_spend,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT customer_id) FILTER (customer_id NOT IN (SELECT * FROM in_fact)) AS vanished_customers
FROM valid ANTI JOIN region_metadata USING (region) GROUP BY region
"""

PUBLISH_STAR_SCHEMA = f"""
WITH {VALID}, {journeys()}
SELECT * EXCLUDE (product, region, booked_at)
FROM journeys
JOIN ({CUSTOMER_DIMENSION}) USING (customer_id)
JOIN ({PRODUCT_DIMENSION}) USING (product)
JOIN ({REGION_DIMENSION}) USING (region)
"""

PUBLISH_REPORT_TABLES = f"""
WITH {CUSTOMERS}, {STRATEGIES}, in_fact AS (SELECT * FROM valid JOIN region_metadata USING (region))
SELECT cluster, targeting_strategy, count(DISTINCT customer_id) AS customer_count, customer_count AS segment_rows,
    count(purchase_id) AS transaction_rows, coalesce(sum(total_spend), 0) AS total_spend
FROM customers JOIN labels USING (cluster) LEFT JOIN in_fact USING (customer_id) GROUP BY cluster, targeting_strategy
"""

_METRIC = "COLUMNS(* EXCLUDE (cluster, customer_count, targeting_strategy))"

PUBLISH_RADAR = f"""
SELECT cluster,
    coalesce(({_METRIC} - min({_METRIC}) OVER ()) / nullif(max({_METRIC}) OVER () - min({_METRIC}) OVER (), 0), 0)
FROM ({CLUSTER_SUMMARY})
"""

SEGMENT_REPORT_LINES = f"""
SELECT cluster,
    concat('Cluster ', cluster, ': ', customer_count, ' customers, Strategy: ', targeting_strategy) AS report_line
FROM ({CLUSTER_SUMMARY})
"""
