"""Tests for training jobs. Results cannot be expressed in SQL, so they are compared with a brute-force reference."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from buyerscope.plans import training
from buyerscope.plans.dataset_sql import HAS_VALID_FEATURES, VALID
from buyerscope.sources.models import latest_model, model_batches, read_models
from buyerscope.sources.tables import read_table
from tests import brute_force
from tests.brute_force import (
    CENTER_COLUMNS,
    FEATURES,
    assert_good_clustering,
    assign_clusters,
    scale,
)
from tests.compare import query, sorted_rows


@pytest.fixture(scope="module")
def features(odd_dir):
    return brute_force.customer_features(odd_dir)


def index_by_customer(result, features):
    result_pdf = result.toPandas().set_index("customer_id").sort_index()
    assert list(result_pdf.index) == list(features.index)
    return result_pdf


def under(model, features):
    return (
        features[list(model.features)].to_numpy() - model.scaler.means
    ) / model.scaler.scales


def test_kmeans_segments(spark, odd_dir, features):
    result = index_by_customer(training.kmeans_segments(spark, odd_dir), features)
    points = scale(features, features)
    labels = result.cluster.to_numpy()
    assert result[FEATURES].to_numpy() == approx(features.to_numpy())
    assert_good_clustering(points, labels, 4)
    expected_distances = np.linalg.norm(
        points - brute_force.means(points, labels)[labels], axis=1
    )
    assert result.distance.to_numpy() == approx(expected_distances, abs=0.01)


def test_choose_cluster_count(spark, odd_dir, features):
    result = training.choose_cluster_count(spark, odd_dir).toPandas()
    points = scale(features, features)
    assert sorted(set(result.k)) == list(range(1, 11))
    for k, group in result.sort_values("cluster").groupby("k"):
        labels = assign_clusters(points, scale(group[CENTER_COLUMNS], features))
        assert_good_clustering(points, labels, k)
        assert group.customer_count.tolist() == np.bincount(labels).tolist()
        assert group.wcss.to_numpy() == approx(
            brute_force.wcss(points, labels), rel=1e-3
        )
        if 2 <= k <= 7:
            assert group.silhouette.to_numpy() == approx(
                brute_force.silhouettes(points, labels).mean(), abs=0.02
            )
        else:
            assert group.silhouette.isna().all()
    assert set(result.k[result.chosen]) == {
        max(result.k[result.silhouette.idxmax()], 4)
    }


def test_elbow_curve(spark, odd_dir, features):
    curve = training.elbow_curve(spark, odd_dir).toPandas().set_index("k")
    points = scale(features, features)
    assert curve.wcss.tolist() == approx(
        [brute_force.best_wcss(points, k) for k in range(1, 11)], rel=0.05
    )
    assert curve.explained_share.tolist() == approx(
        (1 - curve.wcss / points.size).tolist()
    )
    assert curve.gain.tolist() == approx(
        curve.explained_share.diff().tolist(), nan_ok=True
    )


def test_train_save_predict(spark, odd_dir, features):
    result = (
        training.train_save_predict(spark, odd_dir)
        .toPandas()
        .set_index(["origin", "row_key"])
    )
    requests = query(
        odd_dir, f"SELECT DISTINCT * FROM score_requests WHERE {HAS_VALID_FEATURES}"
    ).to_pandas()
    centers = scale(result.groupby("cluster")[CENTER_COLUMNS].first(), features)

    assert len(result) == len(features) + len(requests)
    train_labels = result.cluster["training"][features.index]
    assert_good_clustering(scale(features, features), train_labels, 4)
    assert (
        train_labels.tolist()
        == assign_clusters(scale(features, features), centers).tolist()
    )
    predictions = result.cluster["request"][requests.request_id.astype(str)]
    assert (
        predictions.tolist()
        == assign_clusters(scale(requests[FEATURES], features), centers).tolist()
    )


def test_refit_from_stored_model(spark, odd_dir, features, tmp_path):
    result = training.refit_from_stored_model(spark, odd_dir, tmp_path).toPandas()
    initial_date, initial_model = latest_model(
        read_table(spark, odd_dir, "stored_models")
    )
    points = under(initial_model.reordered(), features)
    centers, labels = brute_force.lloyd(points, initial_model.reordered().centers)

    assert (
        result.customer_count.tolist()
        == np.bincount(labels, minlength=len(centers)).tolist()
    )
    scaler = initial_model.reordered().scaler
    assert result[CENTER_COLUMNS].to_numpy() == approx(
        centers * scaler.scales + scaler.means
    )
    assert result.wcss.sum() == approx(brute_force.wcss(points, labels))

    refit_date, refit_model = latest_model(
        read_models(spark, str(tmp_path / "segment_model"))
    )
    assert refit_date > initial_date and refit_model.scaler == initial_model.scaler
    assert np.array(refit_model.reordered().centers) == approx(centers)


def test_temporal_validation(spark, odd_dir, features, tmp_path):
    train = brute_force.customer_features(odd_dir, "2024-06-30")
    full_period = features.loc[train.index]
    result = index_by_customer(
        training.temporal_validation(spark, odd_dir, tmp_path), train
    )

    assert_good_clustering(scale(train, train), result.train_cluster, 4)
    centers = brute_force.means(scale(train, train), result.train_cluster.to_numpy())
    assert (
        result.test_cluster.tolist()
        == assign_clusters(scale(full_period, train), centers).tolist()
    )
    assert (
        result.test_purchases.tolist()
        == (full_period.frequency - train.frequency).tolist()
    )
    assert result.test_spend.to_numpy() == approx(
        (full_period.monetary - train.monetary).to_numpy(), abs=1e-4
    )

    report = (
        pd.read_parquet(tmp_path / "validation_report")
        .set_index("train_cluster")
        .sort_index()
    )
    same_cluster_rate = (
        (result.train_cluster == result.test_cluster)
        .groupby(result.train_cluster)
        .mean()
    )
    repurchase_rate = (result.test_purchases > 0).groupby(result.train_cluster).mean()
    assert report.kept_cluster_share.tolist() == approx(same_cluster_rate.tolist())
    assert report.bought_again_share.tolist() == approx(repurchase_rate.tolist())


def test_segments_per_region(cluster, odd_dir):
    result = training.segments_per_region(cluster, odd_dir).toPandas()
    counts_sql = "SELECT region, customer_id, count(*) FROM valid JOIN region_metadata USING (region) GROUP BY ALL"
    expected = sorted_rows(query(odd_dir, f"WITH {VALID} {counts_sql}"))
    assert sorted(zip(result.region, result.customer_id, result.frequency)) == expected
    for _, group in result.groupby("region"):
        assert_good_clustering(
            scale(group[FEATURES], group[FEATURES]), group.cluster, 4
        )


def test_segments_without_outliers(spark, odd_dir, features):
    result = index_by_customer(
        training.segments_without_outliers(spark, odd_dir), features
    )
    is_outlier = (features > features.quantile(0.99))[["frequency", "monetary"]].any(
        axis=1
    )
    assert (
        result.is_outlier.tolist() == is_outlier.tolist()
        and result.is_outlier["walk-in"]
    )

    inliers = features[~is_outlier]
    labels = result.cluster[~is_outlier].to_numpy()
    assert_good_clustering(scale(inliers, inliers), labels, 4)
    centers = brute_force.means(scale(inliers, inliers), labels)
    assert (
        result.cluster.tolist()
        == assign_clusters(scale(features, inliers), centers).tolist()
    )


def test_segment_stability(spark, odd_dir, features):
    result = index_by_customer(training.segment_stability(spark, odd_dir), features)
    points = scale(features, features)
    label_cols = [f"cluster_{number}" for number in range(1, 6)]
    for col in label_cols:
        assert set(result[col]) == {0, 1, 2, 3}
        assert (
            result[col].tolist()
            == assign_clusters(
                points, brute_force.means(points, result[col].to_numpy())
            ).tolist()
        )
    expected = result.groupby(label_cols).transform("size") / result.groupby(
        "cluster_1"
    ).transform("size")
    assert result.stability.tolist() == approx(expected.tolist())
