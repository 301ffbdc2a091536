"""DuckDB SQL equivalents of the queries in :mod:`buyerscope.plans.ingestion`."""

from buyerscope.plans.dataset_sql import IN_RANGE, LINE_COLUMNS, VALID, journeys

VALIDATE_PURCHASES = """
WITH counts(rule, rule_order, passed) AS (
    SELECT 'duplicates', 1, count(*) FROM (SELECT DISTINCT * FROM purchases)
    UNION ALL SELECT 'price_range', 2, count(*) FROM purchases WHERE unit_price BETWEEN 10 AND 5000
    UNION ALL SELECT 'units_range', 3, count(*) FROM purchases WHERE units_purchased BETWEEN 1 AND 50
    UNION ALL SELECT 'date_range', 4, count(*) FROM purchases WHERE year(txn_date) IN (2023, 2024)
)
SELECT rule, rule_order, rows_checked - passed AS violations, rows_checked,
    rule_order IS NOT DISTINCT FROM min(rule_order) FILTER (passed < rows_checked) OVER () AS stops_run
FROM counts, (SELECT count(*) AS rows_checked FROM purchases)
"""

QUARANTINE_PURCHASES = """
SELECT purchase_id, reason, count(*) AS deliveries, count(*) - (reason = 'duplicate')::INT AS rejected_rows
FROM (
    SELECT purchase_id, CASE
        WHEN customer_id IS NULL OR txn_date IS NULL OR product IS NULL OR region IS NULL
            OR units_purchased IS NULL OR unit_price IS NULL THEN 'missing_field'
        WHEN unit_price NOT BETWEEN 10 AND 5000 THEN 'price_range'
        WHEN units_purchased NOT BETWEEN 1 AND 50 THEN 'units_range'
        WHEN year(txn_date) NOT IN (2023, 2024) THEN 'date_range'
        ELSE 'duplicate' END AS reason
    FROM purchases
)
GROUP BY purchase_id, reason HAVING rejected_rows > 0
"""

DUPLICATE_PURCHASES = """
SELECT min(purchase_id) AS first_purchase_id, customer_id, txn_date, count(*) AS row_count,
    count(DISTINCT purchase_id) AS purchase_count, row_count - purchase_count AS redeliveries
FROM purchases GROUP BY customer_id, txn_date, product, region, units_purchased, unit_price HAVING count(*) > 1
"""

UNLISTED_NAMES = f"""
WITH {VALID},
listed(kind, name) AS (SELECT 'product', product FROM price_bands UNION SELECT 'region', region FROM region_metadata),
unlisted AS (
    SELECT kind, name, count(*) AS purchase_count, sum(total_spend) AS total_spend
    FROM (UNPIVOT valid ON product, region INTO NAME kind VALUE name) ANTI JOIN listed USING (kind, name) GROUP BY ALL
)
SELECT u.kind, u.name, min(l.name) AS listed_as, purchase_count, total_spend
FROM unlisted u LEFT JOIN listed l
    ON u.kind = l.kind AND lower(nfc_normalize(trim(u.name, ' '))) = lower(nfc_normalize(trim(l.name, ' ')))
GROUP BY ALL
"""

ENRICH_PURCHASES = (
    f"WITH {VALID}, {journeys()} SELECT * EXCLUDE (booked_at) FROM journeys"
)

PRICE_FROM_CATALOG = """
SELECT DISTINCT line_id, product,
    IF(isfinite(price_position), price_low + price_position * (price_high - price_low), NULL) AS unit_price,
    CASE WHEN price_low IS NULL THEN 'unknown_product'
         WHEN isfinite(price_position) THEN 'priced' ELSE 'no_position' END AS status
FROM demand_lines LEFT JOIN price_bands USING (product)
"""

ADJUST_DEMAND = """
SELECT DISTINCT line_id, (month(txn_date) IN (12, 1))::INT AS is_holiday, (isodow(txn_date) >= 6)::INT AS is_weekend,
    (quarter(txn_date) = 4)::INT AS is_q4, (month(txn_date) BETWEEN 6 AND 8)::INT AS is_summer,
    base_units * (1 + is_holiday * 0.3::DOUBLE + is_weekend * 0.2::DOUBLE) AS uplifted_units,
    uplifted_units * (CASE WHEN is_q4 = 1 THEN 1.4 WHEN is_summer = 1 THEN 0.8 ELSE 1 END)::DOUBLE AS seasonal_units,
    IF(seasonal_units IS NULL, NULL, round_even(least(greatest(seasonal_units, 1), 50), 0))::BIGINT AS units_purchased
FROM demand_lines
"""

PREPARE_TRANSACTIONS = f"""
WITH lines AS (
    SELECT DISTINCT line_id, {LINE_COLUMNS}
    FROM demand_lines
    JOIN (SELECT line_id, unit_price FROM ({PRICE_FROM_CATALOG})) USING (line_id)
    JOIN (SELECT line_id, units_purchased FROM ({ADJUST_DEMAND})) USING (line_id)
    WHERE customer_id IS NOT NULL AND region IS NOT NULL AND {IN_RANGE}
), {journeys(source="lines", key="line_id")}
SELECT * FROM journeys
"""

INGEST_TILL_EXPORTS = rf"""
WITH stripped AS (SELECT export_id, trim(COLUMNS(* EXCLUDE (export_id)), ' ') FROM till_exports),
typed AS (
    SELECT export_id,
        IF(regexp_full_match(cust_no, '[0-9]{{1,18}}'),
           printf('CUST-%05d', TRY_CAST(cust_no AS BIGINT)), NULL) AS customer_id,
        IF(regexp_full_match(sold_on, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( ([01][0-9]|2[0-3])(:[0-5][0-9]){{2}})?')
           AND sold_on >= '0001', TRY_CAST(sold_on[:10] AS DATE), NULL) AS txn_date,
        nullif(article, '') AS product, nullif(area, '') AS region,
        IF(regexp_full_match(qty, '-?[0-9]{{1,18}}'), TRY_CAST(qty AS BIGINT), NULL) AS units_purchased,
        IF(regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?'), TRY_CAST(price AS DOUBLE), NULL) AS unit_price
    FROM stripped
)
SELECT *, CASE
    WHEN customer_id IS NULL OR txn_date IS NULL OR product IS NULL OR region IS NULL
        OR units_purchased IS NULL OR unit_price IS NULL THEN 'unreadable'
    WHEN {IN_RANGE} THEN 'ok' ELSE 'out_of_range' END AS status
FROM typed
"""

TEMPORAL_SPLIT = f"""
WITH {VALID}
SELECT purchase_id, customer_id, txn_date, transaction_month, IF(txn_date < DATE '2024-07-01', 'train', 'test') AS split
FROM valid
"""

ORDERED_JOURNEYS = f"""
WITH {VALID}
SELECT purchase_id, customer_id, txn_date,
    row_number() OVER (ORDER BY customer_id, txn_date, purchase_id) AS sort_position
FROM valid
"""
