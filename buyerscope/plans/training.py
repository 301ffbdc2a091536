"""Model training jobs. Each job fits on all customers in scope, and reruns produce the same clusters."""

from __future__ import annotations

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from buyerscope.functions.sql import named_columns, share_of
from buyerscope.model import MODEL_FEATURES, SegmentModel
from buyerscope.operators.clustering.kmeans import (
    fit_each_start,
    fit_model,
    refit,
    with_group_segments,
)
from buyerscope.operators.clustering.selection import Sweep, sweep_cluster_counts
from buyerscope.operators.deciles import above_quantile
from buyerscope.operators.features import customer_features, features_around_cutoff
from buyerscope.operators.scoring import scorable_predicate, with_segment
from buyerscope.operators.strategies import cluster_centroids
from buyerscope.plans.dataset import Dataset
from buyerscope.settings import DEFAULTS, Settings
from buyerscope.sources.models import (
    latest_model,
    load_model,
    save_model,
    save_successor,
)
from buyerscope.sources.scratch import resolve_output_folder, pin
from buyerscope.sources.sinks import write_table
from buyerscope.sources.tables import create_small_table

_CENTER_FIELDS = ", ".join(f"center_{feature} double" for feature in MODEL_FEATURES)
_MAX_BROADCAST_COMBINATIONS = 100_000


def sweep_table(spark: SparkSession, sweep: Sweep) -> DataFrame:
    """Return one row per (k, cluster) with the cluster's center and size, and the WCSS and silhouette score for k."""
    rows = [
        (
            k,
            cluster,
            *sweep.scaler.unscale(center),
            int(size),
            fit.wcss,
            sweep.silhouettes.get(k),
            k == sweep.chosen,
        )
        for k, fit in sweep.fits.items()
        for cluster, (center, size) in enumerate(zip(fit.centers, fit.sizes))
    ]
    metric_fields = (
        "customer_count bigint, wcss double, silhouette double, chosen boolean"
    )
    return create_small_table(
        spark, rows, f"k int, cluster int, {_CENTER_FIELDS}, {metric_fields}"
    )


def kmeans_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit K-means with the configured k and return each customer's cluster and scaled distance to its center."""
    features = pin(Dataset(spark, data_dir, settings).features)
    return with_segment(
        features, fit_model(features, settings.fit), distance="distance"
    )


def choose_cluster_count(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the WCSS, silhouette score and centers for each candidate k, and flag the selected k."""
    features = pin(Dataset(spark, data_dir, settings).features.drop("customer_id"))
    return sweep_table(spark, sweep_cluster_counts(features, settings.fit))


def elbow_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the elbow curve: for each k, the WCSS, the explained variance ratio and its gain over k - 1."""
    features = pin(Dataset(spark, data_dir, settings).features.drop("customer_id"))
    wcss = sweep_cluster_counts(
        features, replace(settings.fit, silhouette_clusters=1)
    ).elbow_curve
    explained = {k: 1 - cost / wcss[1] if k > 1 else 0.0 for k, cost in wcss.items()}
    rows = [
        (k, wcss[k], ratio, ratio - explained[k - 1] if k > 1 else None)
        for k, ratio in explained.items()
    ]
    return create_small_table(
        spark, rows, "k int, wcss double, explained_share double, gain double"
    )


def train_save_predict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit, save and reload a model, then use it to score the training customers and the scorable requests."""
    data = Dataset(spark, data_dir, settings)
    features = pin(data.features)
    location = save_model(
        spark,
        fit_model(features, settings.fit),
        resolve_output_folder(spark, output),
        settings.as_of,
    )

    model = load_model(spark, location)
    training = features.selectExpr(
        "'training' AS origin", "customer_id AS row_key", *MODEL_FEATURES
    )
    requests = data.requests.filter(scorable_predicate()).selectExpr(
        "'request'", "string(request_id)", *MODEL_FEATURES
    )
    centers = broadcast(cluster_centroids(spark, model, "center_"))
    scored = with_segment(training.union(requests), model).join(
        centers, "cluster", "left"
    )
    return scored.selectExpr("origin", "row_key", *centers.columns)


def refit_from_stored_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Warm-start a fit from the latest saved model's centers to preserve cluster IDs, and save it as a new version."""
    data = Dataset(spark, data_dir, settings)
    saved_on, stored_model = latest_model(data.models)
    fit = refit(
        pin(data.features.drop("customer_id")),
        stored_model,
        settings.fit.max_iterations,
    )
    model = SegmentModel.of(stored_model.scaler, fit.centers)
    save_successor(
        spark, model, resolve_output_folder(spark, output), saved_on, settings.as_of
    )
    rows = [
        (cluster, int(size), *centroid, float(cost))
        for cluster, (size, centroid, cost) in enumerate(
            zip(fit.sizes, model.reordered().centroids, fit.costs)
        )
    ]
    return create_small_table(
        spark,
        rows,
        f"cluster int, customer_count bigint, {_CENTER_FIELDS}, wcss double",
    )


def temporal_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit on the months before the cutoff and validate against the same customers' activity in the holdout period.

    Writes ``validation_report`` with each training cluster's repurchase rate and the fraction of its customers whose
    cluster did not change.
    """
    purchases = Dataset(spark, data_dir, settings).purchases
    customers = pin(
        features_around_cutoff(purchases, settings.cutoff, settings.as_of).filter(
            "train IS NOT NULL"
        )
    )
    model = fit_model(customers.select("train.*"), settings.fit)
    outcomes = (
        customers.transform(with_segment, model, "train_cluster", within="train")
        .transform(with_segment, model, "test_cluster", within="final")
        .selectExpr(
            "customer_id",
            "train_cluster",
            "test_cluster",
            "test_purchases",
            "test_spend",
        )
    )
    report = outcomes.groupBy("train_cluster").agg(
        *named_columns(
            customer_count="count(*)",
            bought_again_share="avg(int(test_purchases > 0))",
            kept_cluster_share="avg(int(test_cluster = train_cluster))",
        )
    )
    write_table(report, resolve_output_folder(spark, output), "validation_report")
    return outcomes


def segments_per_region(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a separate scaler and K-means model for each region with metadata, using only that region's purchases."""
    data = Dataset(spark, data_dir, settings)
    purchases = data.purchases_with("region").join(
        data.lookup("region_metadata"), "region", "left_semi"
    )
    features = pin(
        customer_features(purchases, settings.as_of, ("region", "customer_id"))
    )
    return with_group_segments(features, "region", settings.fit)


def segments_without_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit without outliers (the top 1% by frequency or spend, such as resellers), then score all customers."""
    features = pin(Dataset(spark, data_dir, settings).features)
    is_outlier = above_quantile(features, ["frequency", "monetary"], Fraction(99, 100))
    customers = features.selectExpr("*", f"{is_outlier} AS is_outlier")
    return with_segment(
        customers, fit_model(customers.filter("NOT is_outlier"), settings.fit)
    )


def segment_stability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, fits: int = 5
) -> DataFrame:
    """Measure cluster assignment stability across several fits, each from a single random initialization.

    ``stability`` is the fraction of a customer's cluster in the first fit that shares their cluster in every other fit.
    """
    customers = pin(Dataset(spark, data_dir, settings).features)
    label_cols = [f"cluster_{i}" for i in range(1, fits + 1)]
    for label_col, model in zip(
        label_cols, fit_each_start(customers, replace(settings.fit, starts=fits))
    ):
        customers = with_segment(customers, model, label_col)
    labeled = pin(customers.selectExpr("customer_id", *label_cols))
    stability = (
        labeled.groupBy(*label_cols)
        .count()
        .selectExpr(*label_cols, f"{share_of('count', label_cols[0])} AS stability")
    )
    if settings.fit.clusters**fits <= _MAX_BROADCAST_COMBINATIONS:
        stability = broadcast(stability)
    return labeled.join(stability, label_cols).selectExpr(
        "customer_id", *label_cols, "stability"
    )
