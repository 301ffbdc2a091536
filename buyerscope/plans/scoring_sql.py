"""DuckDB SQL equivalents of the queries in :mod:`buyerscope.plans.scoring`."""

from buyerscope.plans.dataset_sql import (
    CENTERS,
    CUSTOMERS,
    MONTHS,
    SNAPSHOTS,
    STRATEGIES,
    HAS_VALID_FEATURES,
    VALID,
    features,
    scored,
)

PREDICT_SEGMENT = f"""
WITH {CENTERS}, usable AS (SELECT DISTINCT * FROM score_requests WHERE {HAS_VALID_FEATURES}),
{scored("answers", "usable", "request_id")}
SELECT DISTINCT request_id, r.customer_id, cluster, IF(cluster IS NULL, 'rejected', 'scored') AS status
FROM score_requests r LEFT JOIN answers USING (request_id)
"""

PREDICT_WITH_MODEL_IN_FORCE = f"""
WITH {CENTERS},
usable AS (
    SELECT DISTINCT *, (SELECT max(saved_on) FROM stored_models WHERE saved_on <= requested_at::DATE) AS in_force
    FROM score_requests WHERE {HAS_VALID_FEATURES}
), {scored("answers", "usable", "request_id", "in_force")}
SELECT request_id, usable.in_force AS saved_on, cluster FROM usable LEFT JOIN answers USING (request_id)
"""

SCORE_CUSTOMERS = f"""
WITH {CUSTOMERS}, {STRATEGIES} SELECT * EXCLUDE (distance) FROM customers JOIN labels USING (cluster)
"""

ASSIGN_STRATEGIES = f"WITH {CENTERS}, {STRATEGIES} SELECT * FROM strategies"

MODEL_ROUNDTRIP = """
SELECT saved_on, c::INT AS cluster, features[f + 1] AS feature, f::INT AS feature_position,
    means[f + 1] AS feature_mean, scales[f + 1] AS feature_scale, centers[c + 1][f + 1] AS center,
    center * feature_scale + feature_mean AS centroid
FROM stored_models, range(len(centers)) AS clusters(c), range(len(features)) AS positions(f)
"""

ASSIGNMENT_MARGINS = f"""
WITH {CUSTOMERS}, {scored("runners_up", "features", place=2)}
SELECT customer_id, a.cluster, a.distance, b.cluster AS second_cluster, b.distance AS second_distance,
    IF(b.distance = 0, 1, a.distance / b.distance) AS distance_ratio
FROM customers a JOIN runners_up b USING (customer_id)
"""

SEGMENT_HISTORY = f"""
WITH {VALID}, {MONTHS}, {SNAPSHOTS}, {CENTERS}, {scored("history", "snapshots", "customer_id, as_of")},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY as_of)
        - row_number() OVER (PARTITION BY customer_id, cluster ORDER BY as_of) AS run
    FROM history
)
SELECT customer_id, min(as_of) AS valid_from,
    lead(min(as_of)) OVER (PARTITION BY customer_id ORDER BY min(as_of)) AS valid_to,
    cluster, count(*)::INT AS month_count
FROM runs GROUP BY customer_id, cluster, run
"""

SEGMENT_TRANSITIONS = f"""
WITH {VALID}, {MONTHS}, {SNAPSHOTS}, {CENTERS}, {scored("history", "snapshots", "customer_id, as_of")}
SELECT a.cluster AS from_cluster, b.cluster AS to_cluster, count(*) AS customer_months,
    count(*) / sum(count(*)) OVER (PARTITION BY a.cluster) AS probability
FROM history a JOIN history b ON a.customer_id = b.customer_id AND b.as_of = last_day(a.as_of + 1)
GROUP BY a.cluster, b.cluster
"""

SEGMENT_MIGRATION = f"""
WITH {CUSTOMERS}, {features("early", "2024-06-30")}, {scored("at_cutoff", "early")}
SELECT coalesce(a.cluster, -1) AS from_cluster, b.cluster AS to_cluster, count(*) AS customer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.cluster) AS from_share
FROM at_cutoff a RIGHT JOIN customers b USING (customer_id) GROUP BY a.cluster, b.cluster
"""
