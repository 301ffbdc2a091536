"""DuckDB common table expressions (CTEs) shared by the reference queries in the ``*_sql`` modules.

The reference queries assume the default settings. They favor clarity over performance and share no logic with the
Spark code, so tests can compare the two implementations.
"""

_FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "customer_lifetime",
    "avg_purchase_interval",
)

IN_RANGE = """unit_price BETWEEN 10 AND 5000 AND units_purchased BETWEEN 1 AND 50
    AND txn_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'"""

LINE_COLUMNS = """customer_id, txn_date, product, region, units_purchased, unit_price,
    (isodow(txn_date) - 1)::INT AS day_of_week, (month(txn_date) IN (12, 1))::INT AS is_holiday,
    date_trunc('month', txn_date)::DATE AS transaction_month, units_purchased * unit_price AS total_spend"""

VALID = f"""valid AS (
    SELECT DISTINCT purchase_id, {LINE_COLUMNS}, booked_at
    FROM purchases
    WHERE customer_id IS NOT NULL AND product IS NOT NULL AND region IS NOT NULL AND {IN_RANGE}
)"""

HAS_VALID_FEATURES = " AND ".join(
    f"isfinite({feature}::DOUBLE)" for feature in _FEATURES
)

LATEST_MODEL_DATE = "(SELECT max(saved_on) FROM stored_models)"

_BY_FEATURE_NAME = ", ".join(
    f"""means[list_position(features, '{feature}')] AS mean_{feature},
    scales[list_position(features, '{feature}')] AS scale_{feature},
    center[list_position(features, '{feature}')] AS z_{feature},
    z_{feature} * scale_{feature} + mean_{feature} AS {feature}"""
    for feature in _FEATURES
)

CENTERS = f"""centers AS (
    SELECT saved_on, cluster::INT AS cluster, {_BY_FEATURE_NAME}
    FROM (SELECT *, unnest(centers) AS center, unnest(range(len(centers))) AS cluster FROM stored_models)
)"""


def strategy_label_sql(table_alias: str) -> str:
    """Build a CASE expression that maps the features in ``table_alias`` to a targeting strategy."""
    return f"""CASE
        WHEN {table_alias}.recency < 60 AND {table_alias}.monetary > monetary_p75
            THEN 'High-Value Loyal: VIP treatment, exclusive offers'
        WHEN {table_alias}.frequency > frequency_median THEN 'Frequent Buyer: Subscription models, volume discounts'
        WHEN {table_alias}.recency > 180 THEN 'Inactive: Re-engagement campaigns, discounts'
        ELSE 'Moderate Buyer: Cross-sell promotions, loyalty programs' END"""


STRATEGIES = f"""strategies AS (
    SELECT saved_on, cluster, recency, frequency, monetary, monetary_p75, frequency_median,
        {strategy_label_sql("centers")} AS targeting_strategy
    FROM centers JOIN (
        SELECT saved_on, quantile_cont(monetary, 0.75) AS monetary_p75,
            quantile_cont(frequency, 0.5) AS frequency_median
        FROM centers GROUP BY saved_on
    ) USING (saved_on)
), labels AS (SELECT cluster, targeting_strategy FROM strategies WHERE saved_on = {LATEST_MODEL_DATE})"""


def journeys(
    name: str = "journeys", source: str = "valid", key: str = "purchase_id"
) -> str:
    """Build a CTE that adds ``purchase_number`` and ``days_since_last_purchase`` to ``source``."""
    return f"""{name} AS (
    SELECT *, row_number() OVER history AS purchase_number,
        (txn_date - lag(txn_date) OVER history)::INT AS days_since_last_purchase
    FROM {source} WINDOW history AS (PARTITION BY customer_id ORDER BY txn_date, {key})
)"""


def features(
    name: str = "features", day: str = "2024-12-31", source: str = "valid"
) -> str:
    """Build a CTE that computes the model features from purchases on or before ``day``."""
    return f"""{name} AS (
    SELECT customer_id, (DATE '{day}' - max(txn_date))::INT AS recency, count(*) AS frequency,
        sum(total_spend) AS monetary, (max(txn_date) - min(txn_date))::INT AS customer_lifetime,
        coalesce(customer_lifetime / nullif(frequency - 1, 0), 0) AS avg_purchase_interval
    FROM {source} WHERE txn_date <= DATE '{day}' GROUP BY customer_id
)"""


def scored(
    name: str,
    source: str,
    key: str = "customer_id",
    model: str = LATEST_MODEL_DATE,
    place: int = 1,
) -> str:
    """Build a CTE that assigns ``source`` rows to the ``place``-th nearest centroid of the model saved on ``model``."""
    squared_distance = " + ".join(
        f"pow((s.{f} - c.mean_{f}) / c.scale_{f} - c.z_{f}, 2)" for f in _FEATURES
    )
    return f"""{name} AS (
    SELECT s.*, c.cluster, sqrt({squared_distance}) AS distance
    FROM {source} s JOIN centers c ON c.saved_on = {model}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {squared_distance}, c.cluster) = {place}
)"""


CUSTOMERS = f"{VALID}, {features()}, {CENTERS}, {scored('customers', 'features')}"

DECILES = """metrics AS (
    UNPIVOT (SELECT customer_id, recency::DOUBLE AS r, frequency::DOUBLE AS f, round(monetary, 6) AS m FROM features)
    ON r, f, m INTO NAME metric VALUE amount
), edges AS (
    SELECT metric, list(DISTINCT low + (coalesce(high, low) - low) * (tenths % 10 / 10)) AS edges
    FROM (
        SELECT metric, (len(sorted) - 1) * step AS tenths,
            sorted[tenths // 10 + 1] AS low, sorted[tenths // 10 + 2] AS high
        FROM (SELECT metric, list(amount ORDER BY amount) AS sorted FROM metrics GROUP BY metric), range(11) AS t(step)
    ) GROUP BY metric
), deciles AS (
    SELECT customer_id, max(bin) FILTER (metric = 'r') AS recency_decile,
        max(bin) FILTER (metric = 'f') AS frequency_decile, max(bin) FILTER (metric = 'm') AS monetary_decile
    FROM (
        SELECT customer_id, metric,
            IF(len(edges) > 1, greatest(len(list_filter(edges, lambda edge: edge < amount)) - 1, 0), NULL)::INT AS bin
        FROM metrics JOIN edges USING (metric)
    ) GROUP BY customer_id
)"""

MONTHS = """months AS (
    SELECT month::DATE AS month FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS t(month)
)"""

SNAPSHOTS = """snapshots AS (
    SELECT customer_id, last_day(month) AS as_of, (last_day(month) - max(txn_date))::INT AS recency,
        count(*) AS frequency, sum(total_spend) AS monetary, (max(txn_date) - min(txn_date))::INT AS customer_lifetime,
        coalesce(customer_lifetime / nullif(frequency - 1, 0), 0) AS avg_purchase_interval
    FROM valid JOIN months ON transaction_month <= month GROUP BY customer_id, month
)"""
