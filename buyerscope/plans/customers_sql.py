"""DuckDB reference queries for :mod:`buyerscope.plans.customers`."""

from buyerscope.plans.dataset_sql import (
    DECILES,
    MONTHS,
    SNAPSHOTS,
    VALID,
    features,
    journeys,
)

RFM_FEATURES = f"""
WITH {VALID}, {journeys()}
SELECT customer_id, sum(total_spend) AS monetary, count(*) AS frequency,
    (DATE '2024-12-31' - max(txn_date))::INT AS recency,
    coalesce(avg(days_since_last_purchase), 0) AS avg_purchase_interval,
    (max(txn_date) - min(txn_date))::INT AS customer_lifetime,
    (SELECT coalesce(stddev_samp(days_since_last_purchase), 0) FROM journeys) AS purchase_std_days
FROM journeys GROUP BY customer_id
"""

RFM_FROM_ORDERS = """
SELECT o_custkey AS customer_id, (DATE '2001-08-01' - max(o_orderdate::DATE))::INT AS recency, count(*) AS frequency,
    sum(floor(l_quantity) * p_retailprice) AS monetary,
    (max(o_orderdate::DATE) - min(o_orderdate::DATE))::INT AS customer_lifetime,
    coalesce(customer_lifetime / nullif(frequency - 1, 0), 0) AS avg_purchase_interval
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    AND l_quantity BETWEEN 1 AND 50 AND p_retailprice BETWEEN 10 AND 5000
GROUP BY o_custkey
"""

PURCHASE_RHYTHM = f"""
WITH {VALID}, {journeys()}
SELECT customer_id, min(txn_date) AS first_purchase, max(txn_date) AS last_purchase,
    count(days_since_last_purchase) AS gap_count, coalesce(avg(days_since_last_purchase), 0) AS avg_purchase_interval,
    coalesce(max(days_since_last_purchase), 0) AS longest_gap,
    coalesce(stddev_samp(days_since_last_purchase), 0) AS purchase_std_days
FROM journeys GROUP BY customer_id
"""

STANDARDIZE_FEATURES = rf"""
WITH {VALID}, {features()}
SELECT customer_id,
    (COLUMNS(* EXCLUDE (customer_id)) - avg(COLUMNS(* EXCLUDE (customer_id))) OVER ())
        / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (customer_id))) OVER (), 0), 1) AS "z_\0"
FROM features
"""

RFM_DECILES = f"""
WITH {VALID}, {features()}, {DECILES}
SELECT * EXCLUDE (customer_lifetime, avg_purchase_interval) FROM features JOIN deciles USING (customer_id)
"""

RFM_DECILE_CELLS = f"""
SELECT recency_decile, frequency_decile, monetary_decile, count(*) AS customer_count, sum(monetary) AS total_spend,
    sum(monetary) / sum(sum(monetary)) OVER () AS spend_share
FROM ({RFM_DECILES}) GROUP BY recency_decile, frequency_decile, monetary_decile
"""

SPEND_CONCENTRATION = f"""
WITH {VALID}, {features()}
SELECT customer_id, monetary, row_number() OVER ranking AS spend_rank,
    row_number() OVER ranking / count(*) OVER () AS customer_share,
    sum(monetary) OVER ranking / sum(monetary) OVER () AS cumulative_share
FROM features WINDOW ranking AS (ORDER BY round(monetary::DECIMAL(38, 8), 2) DESC, customer_id)
"""

WINBACK_CANDIDATES = f"""
WITH {VALID}, {features()}
SELECT customer_id, recency, frequency, monetary, txn_date AS last_purchase, product AS last_product,
    region AS last_region
FROM features JOIN valid USING (customer_id)
WHERE recency > 180 AND round(monetary, 6) > (SELECT quantile_cont(round(monetary, 6), 0.75) FROM features)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY txn_date DESC, purchase_id DESC) = 1
"""

MONTHLY_RFM_SNAPSHOTS = f"WITH {VALID}, {MONTHS}, {SNAPSHOTS} SELECT * FROM snapshots"

FEATURE_CORRELATIONS = f"""
WITH {VALID}, {features()},
names(place, feature) AS (
    VALUES (1, 'recency'), (2, 'frequency'), (3, 'monetary'), (4, 'customer_lifetime'), (5, 'avg_purchase_interval')
), amounts AS (
    SELECT *, IF(feature = 'monetary', round(amount::DECIMAL(38, 8), 2), amount) AS level
    FROM (UNPIVOT features ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME feature VALUE amount)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY level)
        + (count(*) OVER (PARTITION BY feature, level) - 1) / 2 AS mid_rank
    FROM amounts
), correlations AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(corr(a.amount, b.amount), 'NaN') AS pearson,
        nullif(corr(a.mid_rank, b.mid_rank), 'NaN') AS spearman
    FROM ranked a JOIN ranked b USING (customer_id) GROUP BY ALL
)
SELECT * FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM names a JOIN names b ON a.place < b.place)
LEFT JOIN correlations USING (feature_a, feature_b)
"""
