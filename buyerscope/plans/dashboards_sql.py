"""DuckDB reference queries for :mod:`buyerscope.plans.dashboards`."""

from buyerscope.plans.dataset_sql import CUSTOMERS, MONTHS

_SALES = f"{CUSTOMERS}, sales AS (SELECT valid.*, cluster FROM valid JOIN customers USING (customer_id))"

REGION_CLUSTER_HEATMAP = f"""
WITH {_SALES}
SELECT region, cluster, count(*) AS purchase_count, count(DISTINCT customer_id) AS customer_count,
    sum(total_spend) AS total_spend, sum(total_spend) / sum(sum(total_spend)) OVER (PARTITION BY region) AS region_share
FROM sales JOIN region_metadata USING (region) GROUP BY region, cluster
"""

SEGMENT_MONTHLY_SPEND = f"""
WITH {_SALES}, {MONTHS},
grid AS (SELECT DISTINCT cluster, month AS transaction_month FROM customers, months),
monthly AS (
    SELECT cluster, transaction_month, count(DISTINCT customer_id) AS active_customers,
        coalesce(sum(total_spend), 0) AS total_spend
    FROM grid LEFT JOIN sales USING (cluster, transaction_month) GROUP BY cluster, transaction_month
)
SELECT *, total_spend / nullif(sum(total_spend) OVER (PARTITION BY transaction_month), 0) AS month_share,
    total_spend + lag(total_spend, 1, 0) OVER earlier + lag(total_spend, 2, 0) OVER earlier AS trailing_spend
FROM monthly WINDOW earlier AS (PARTITION BY cluster ORDER BY transaction_month)
"""

SEGMENT_SPEND_CUBE = f"""
WITH {_SALES}
SELECT cluster, region, transaction_month, count(*) AS purchase_count, sum(units_purchased)::BIGINT AS units,
    sum(total_spend) AS total_spend, count(DISTINCT customer_id) AS customer_count
FROM sales JOIN region_metadata USING (region) GROUP BY CUBE (cluster, region, transaction_month) HAVING count(*) > 0
"""

RECENCY_MONETARY_GRID = f"""
WITH {CUSTOMERS}
SELECT cluster, recency // 30 * 30 AS recency_from,
    pow(2, floor(log2(round(monetary::DECIMAL(38, 8), 2))))::BIGINT AS monetary_from,
    count(*) AS customer_count, avg(recency) AS mean_recency, avg(monetary) AS mean_monetary
FROM customers GROUP BY ALL
"""

SEGMENT_TOP_PRODUCTS = f"""
WITH {_SALES},
products AS (
    SELECT cluster, product, sum(total_spend) AS total_spend, count(DISTINCT customer_id) AS buyer_count
    FROM sales GROUP BY cluster, product
)
SELECT cluster,
    (row_number() OVER (PARTITION BY cluster ORDER BY round(total_spend::DECIMAL(38, 8), 2) DESC, product))::INT
        AS product_rank,
    product, total_spend, buyer_count,
    (total_spend / sum(total_spend) OVER (PARTITION BY cluster))
        / (sum(total_spend) OVER (PARTITION BY product) / sum(total_spend) OVER ()) AS lift
FROM products QUALIFY product_rank <= 5
"""

TOP_CUSTOMERS_PER_SEGMENT = f"""
WITH {CUSTOMERS}
SELECT cluster,
    (row_number() OVER (PARTITION BY cluster ORDER BY round(monetary::DECIMAL(38, 8), 2) DESC, customer_id))::INT
        AS spend_rank,
    customer_id, recency, frequency, monetary
FROM customers QUALIFY spend_rank <= 100
"""

CROSS_SELL_OFFERS = f"""
WITH {_SALES},
sizes AS (SELECT cluster, count(*) AS customer_count FROM customers GROUP BY cluster),
reach AS (
    SELECT cluster, product, count(DISTINCT customer_id) AS buyer_count
    FROM sales JOIN price_bands USING (product) GROUP BY cluster, product
)
SELECT customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY buyer_count DESC, product))::INT AS offer_rank,
    cluster, product, buyer_count, buyer_count / customer_count AS buyer_share
FROM customers JOIN sizes USING (cluster) JOIN reach USING (cluster) ANTI JOIN valid USING (customer_id, product)
QUALIFY offer_rank <= 3
"""
