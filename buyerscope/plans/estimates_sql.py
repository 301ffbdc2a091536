"""DuckDB reference query for the only job in :mod:`buyerscope.plans.estimates` with an exact result."""

from buyerscope.plans.dataset_sql import VALID

APPROX_HEAVY_CUSTOMERS = f"""
WITH {VALID}
SELECT customer_id, count(*) AS estimated_frequency, (SELECT count(*) FROM valid) AS total_purchases
FROM valid GROUP BY customer_id HAVING 1000 * count(*) >= (SELECT count(*) FROM valid)
"""
