"""DuckDB SQL equivalents of the queries in :mod:`buyerscope.plans.purchasing`."""

from buyerscope.plans.dataset_sql import MONTHS, VALID, journeys

CALENDAR_DEMAND_PROFILE = f"""
WITH {VALID},
kinds AS (
    SELECT product,
        CASE WHEN quarter(txn_date) = 4 THEN 'q4'
             WHEN month(txn_date) IN (6, 7, 8) THEN 'summer' ELSE 'other' END AS season,
        is_holiday, (day_of_week > 4)::INT AS is_weekend, count(*) AS purchase_count, avg(units_purchased) AS mean_units
    FROM valid GROUP BY ALL
), plain AS (
    SELECT product, mean_units AS plain_units FROM kinds WHERE season = 'other' AND is_holiday = 0 AND is_weekend = 0
)
SELECT kinds.*, mean_units / plain_units AS observed_factor,
    ((1 + is_holiday * 0.3 + is_weekend * 0.2)
        * CASE season WHEN 'q4' THEN 1.4 WHEN 'summer' THEN 0.8 ELSE 1 END)::DOUBLE AS configured_factor
FROM kinds LEFT JOIN plain USING (product)
"""

COHORT_RETENTION = f"""
WITH {VALID}, {MONTHS},
members AS (SELECT customer_id, min(transaction_month) AS cohort_month FROM valid GROUP BY customer_id),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month),
activity AS (
    SELECT cohort_month, transaction_month AS month, count(DISTINCT customer_id) AS buyers, sum(total_spend) AS spend
    FROM valid JOIN members USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
    coalesce(buyers, 0) AS active_customers, coalesce(spend, 0) AS total_spend,
    active_customers / cohort_size AS retention
FROM cohorts JOIN months ON month >= cohort_month LEFT JOIN activity USING (cohort_month, month)
"""

REPEAT_PURCHASE_FUNNEL = f"""
WITH {VALID}, {journeys()}
SELECT least(purchase_number, 10)::INT AS journey_step, count(DISTINCT customer_id) AS customer_count,
    count(*) AS purchase_count, customer_count / (SELECT count(DISTINCT customer_id) FROM valid) AS reach,
    avg(total_spend) AS mean_spend, avg(days_since_last_purchase) AS mean_gap_days
FROM journeys GROUP BY journey_step
"""

NEXT_PRODUCT_TRANSITIONS = f"""
WITH {VALID}, {journeys()}
SELECT a.product AS from_product, b.product AS to_product, count(*) AS transition_count,
    count(DISTINCT a.customer_id) AS customer_count, avg(b.txn_date - a.txn_date) AS mean_gap_days,
    count(*) / sum(count(*)) OVER (PARTITION BY a.product) AS share
FROM journeys a JOIN journeys b ON a.customer_id = b.customer_id AND a.purchase_number + 1 = b.purchase_number
GROUP BY a.product, b.product
"""

PRICE_BAND_AUDIT = f"""
WITH {VALID}
SELECT product, price_low IS NOT NULL AS has_band, count(purchase_id) AS purchase_count,
    IF(has_band, count(*) FILTER (unit_price < price_low), NULL) AS below_band,
    IF(has_band, count(*) FILTER (unit_price > price_high), NULL) AS above_band,
    sum(total_spend) / sum(units_purchased) AS mean_price
FROM valid FULL JOIN price_bands USING (product) GROUP BY product, has_band
"""

REGION_SPEND_PER_CAPITA = f"""
WITH {VALID},
regions AS (
    SELECT region, population, gdp_per_capita, count(DISTINCT customer_id) AS customer_count,
        coalesce(sum(total_spend), 0) AS total_spend
    FROM region_metadata LEFT JOIN valid USING (region) GROUP BY ALL
)
SELECT region, customer_count, total_spend,
    IF(population > 0, 1e6 * customer_count / population, NULL) AS customers_per_million,
    IF(population > 0, total_spend / population, NULL) AS spend_per_capita,
    IF(gdp_per_capita > 0, spend_per_capita / gdp_per_capita, NULL) AS spend_to_gdp
FROM regions
"""
