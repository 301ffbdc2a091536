"""DuckDB reference queries that compute the final tables of :mod:`buyerscope.streaming.requests` in one batch."""

from buyerscope.plans.dataset_sql import CENTERS, HAS_VALID_FEATURES, scored

_PREDICTIONS = f"""{CENTERS}, usable AS (SELECT DISTINCT * FROM score_requests WHERE {HAS_VALID_FEATURES}),
{scored("answers", "usable", "request_id")}"""

STREAM_PREDICT_SEGMENT = f"WITH {_PREDICTIONS} SELECT request_id, customer_id, cluster, distance FROM answers"

STREAM_LATEST_SEGMENT = f"""
WITH {_PREDICTIONS}
SELECT customer_id, request_id, requested_at, cluster FROM answers WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1
"""

STREAM_SEGMENT_MIX = f"""
WITH {_PREDICTIONS}
SELECT date_trunc('week', requested_at)::DATE - 7 * weeks::INT AS window_start, cluster, count(*) AS request_count,
    count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS window_share
FROM answers, range(4) AS back(weeks) GROUP BY window_start, cluster
"""
