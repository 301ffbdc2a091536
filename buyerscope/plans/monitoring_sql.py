"""DuckDB SQL equivalents of the queries in :mod:`buyerscope.plans.monitoring`."""

from buyerscope.plans.dataset_sql import (
    CENTERS,
    CUSTOMERS,
    LATEST_MODEL_DATE,
    STRATEGIES,
    VALID,
    features,
    scored,
    strategy_label_sql,
)


def _distance_sql(left: str, right: str) -> str:
    """Build SQL for the scaled Euclidean distance between the features of tables ``left`` and ``right``."""
    return f"""sqrt(pow(({left}.recency - {right}.recency) / scale_recency, 2)
        + pow(({left}.frequency - {right}.frequency) / scale_frequency, 2)
        + pow(({left}.monetary - {right}.monetary) / scale_monetary, 2)
        + pow(({left}.customer_lifetime - {right}.customer_lifetime) / scale_customer_lifetime, 2)
        + pow(({left}.avg_purchase_interval - {right}.avg_purchase_interval) / scale_avg_purchase_interval, 2))"""


SILHOUETTE_EXACT = f"""
WITH {CUSTOMERS},
mean_distances AS (
    SELECT x.customer_id, x.cluster = y.cluster AS own, avg({_distance_sql("x", "y")}) AS mean_distance
    FROM customers x JOIN centers c ON c.saved_on = {LATEST_MODEL_DATE} AND c.cluster = x.cluster
    JOIN customers y ON x.customer_id <> y.customer_id
    GROUP BY x.customer_id, x.cluster, y.cluster
), scores AS (
    SELECT cluster, min(mean_distance) FILTER (own) AS a, min(mean_distance) FILTER (NOT own) AS b,
        IF(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS score
    FROM customers LEFT JOIN mean_distances USING (customer_id) GROUP BY customer_id, cluster
)
SELECT cluster, count(*) AS customer_count, avg(score) AS silhouette,
    (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores GROUP BY cluster
"""

CLUSTER_COMPACTNESS = f"""
WITH {CUSTOMERS},
members AS (
    SELECT cluster, count(*) AS size, sum(distance ** 2) AS squares, max(distance) AS max_distance,
        avg(COLUMNS(* EXCLUDE (customer_id, cluster)))
    FROM customers GROUP BY cluster
)
SELECT cluster, coalesce(size, 0) AS customer_count, coalesce(squares, 0) AS wcss, distance AS mean_distance,
    max_distance, {_distance_sql("members", "centers")} AS center_shift
FROM centers LEFT JOIN members USING (cluster) WHERE saved_on = {LATEST_MODEL_DATE}
"""

SEGMENT_SEPARATION = f"""
WITH {CUSTOMERS},
amounts AS (
    SELECT *, avg(amount) OVER (PARTITION BY feature, cluster) AS cluster_mean
    FROM (UNPIVOT customers ON COLUMNS(* EXCLUDE (customer_id, cluster, distance)) INTO NAME feature VALUE amount)
)
SELECT feature, var_pop(cluster_mean) AS between_variance, avg((amount - cluster_mean) ** 2) AS within_variance,
    var_pop(cluster_mean) / nullif(var_pop(amount), 0) AS explained_share
FROM amounts GROUP BY feature
"""

FEATURE_DRIFT = f"""
WITH scaler AS (
    SELECT unnest(features) AS feature, unnest(means) AS mean, unnest(scales) AS scale
    FROM stored_models WHERE saved_on = {LATEST_MODEL_DATE}
), scores AS (
    SELECT date_trunc('month', requested_at)::DATE AS request_month, feature,
        CASE feature WHEN 'recency' THEN recency WHEN 'frequency' THEN frequency WHEN 'monetary' THEN monetary
            WHEN 'customer_lifetime' THEN customer_lifetime ELSE avg_purchase_interval END AS amount,
        IF(isfinite(amount), (amount - mean) / scale, NULL) AS z
    FROM (SELECT DISTINCT * FROM score_requests), scaler
)
SELECT request_month, feature, count(z) AS usable_count, count(*) - count(z) AS unusable_count, avg(z) AS mean_z,
    stddev_pop(z) AS std_z, count(*) FILTER (z > 3 OR z < -3) AS outlier_count
FROM scores GROUP BY request_month, feature
"""

MODEL_AGREEMENT = f"""
WITH {CUSTOMERS},
{scored("earlier", "features", model=f"(SELECT max(saved_on) FROM stored_models WHERE saved_on < {LATEST_MODEL_DATE})")}
SELECT a.cluster AS old_cluster, b.cluster AS new_cluster, count(*) AS customer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.cluster) AS old_share,
    row_number() OVER (PARTITION BY a.cluster ORDER BY count(*) DESC, b.cluster) = 1 AS best_match
FROM earlier a JOIN customers b USING (customer_id) GROUP BY a.cluster, b.cluster
"""

HOLDOUT_BY_SEGMENT = f"""
WITH {VALID}, {features("early", "2024-06-30")}, {CENTERS},
{scored("at_cutoff", "early", model="(SELECT max(saved_on) FROM stored_models WHERE saved_on < DATE '2024-07-01')")}
SELECT cluster, count(DISTINCT c.customer_id) AS customer_count, count(DISTINCT v.customer_id) AS returning_customers,
    count(purchase_id) AS test_purchases, coalesce(sum(total_spend), 0) AS test_spend,
    returning_customers / customer_count AS return_rate
FROM at_cutoff c LEFT JOIN valid v ON v.customer_id = c.customer_id AND txn_date >= DATE '2024-07-01'
GROUP BY cluster
"""

STRATEGY_FIT = f"""
WITH {CUSTOMERS}, {STRATEGIES},
judged AS (
    SELECT cluster, split_part({strategy_label_sql("customers")}, ':', 1) AS own_strategy,
        split_part(targeting_strategy, ':', 1) AS cluster_strategy
    FROM customers JOIN strategies USING (cluster) WHERE saved_on = {LATEST_MODEL_DATE}
)
SELECT *, count(*) AS customer_count, count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS cluster_share
FROM judged GROUP BY cluster, own_strategy, cluster_strategy
"""
