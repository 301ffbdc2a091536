"""Tests for k-means, silhouette scores and k selection on synthetic data."""

import subprocess
import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pytest import approx

from buyerscope import MODEL_FEATURES
from buyerscope.operators.clustering import kmeans, points
from buyerscope.operators.clustering.online import TrackedCenter, update_centers
from buyerscope.operators.clustering.points import EVERYONE, PointCloud
from buyerscope.operators.clustering.selection import choose_k, sweep_cluster_counts
from buyerscope.settings import FitSettings, StreamSettings
from tests import brute_force
from tests.compare import sorted_rows
from tests.datasets import IDENTITY_SCALER, recency_model


def make_df(spark, rows, **extra_columns):
    rows = np.asarray(rows, dtype=float).reshape(-1, 5)
    columns = {
        "customer_id": np.arange(len(rows)),
        **dict(zip(MODEL_FEATURES, rows.T)),
        **extra_columns,
    }
    return spark.createDataFrame(pa.table(columns))


def make_collinear_points(*values):
    return np.array([(value, 0, 0, 0, 0) for value in values], dtype=float)


@pytest.fixture(scope="module")
def blobs():
    """Return five overlapping Gaussian blobs of unequal size, a heavily duplicated point and an extreme outlier."""
    rng = np.random.default_rng(1)
    samples = [
        rng.normal(rng.normal(0, 2, 5), 1, (size, 5))
        for size in (700, 400, 200, 100, 50)
    ]
    return np.vstack([*samples, np.ones((300, 5)), [[0, 900, 900, 0, 0]]])


def test_fit_matches_brute_force_optimum(spark):
    rows = np.random.default_rng(2).normal(size=(8, 5))
    scaled = brute_force.scale(rows, rows)
    model = kmeans.fit_model(make_df(spark, rows), FitSettings(clusters=3))
    optimum = min(
        brute_force.wcss(scaled, np.array([0, *labels]))
        for labels in product(range(3), repeat=7)
    )
    assert brute_force.wcss(
        scaled, brute_force.assign_clusters(scaled, np.array(model.centers))
    ) == approx(optimum)


def test_fit_converges_and_does_not_depend_on_row_order_or_task_count(
    spark, cluster, blobs, monkeypatch
):
    centers = np.array(
        kmeans.fit_model(make_df(spark, blobs), FitSettings(clusters=6)).centers
    )
    scaled = brute_force.scale(blobs, blobs)
    labels = brute_force.assign_clusters(scaled, centers)
    brute_force.assert_good_clustering(scaled, labels, 6)
    assert (
        np.linalg.norm(brute_force.means(scaled, labels) - centers, axis=1).max()
        <= 0.01
    )

    monkeypatch.setattr(points, "_MAX_POINTS_PER_TASK", 300)
    monkeypatch.setattr(points, "_MERGING_TASKS", 2)
    reordered_model = kmeans.fit_model(
        make_df(cluster, blobs[::-1]), FitSettings(clusters=6)
    )
    assert np.array(reordered_model.centers) == approx(centers)


@pytest.mark.parametrize("groups_at_a_time", [1, 2, 1000])
def test_groups_are_fitted_independently_and_k_is_capped_by_distinct_points(
    spark, monkeypatch, groups_at_a_time
):
    monkeypatch.setattr(kmeans, "MAX_MODELS", groups_at_a_time)
    rows = make_collinear_points(
        *[0, 1, 10, 11, 20, 21, 30, 31], *[5] * 400, 6, 7, 7, 7
    )
    regions = ["wide"] * 8 + ["two points"] * 401 + [""] * 3
    labeled_df = kmeans.with_group_segments(
        make_df(spark, rows, region=regions), "region"
    )
    clusters = [
        cluster
        for _, cluster in sorted_rows(labeled_df.select("customer_id", "cluster"))
    ]
    assert clusters == [0, 0, 1, 1, 2, 2, 3, 3] + [0] * 400 + [1] + [0] * 3


def test_empty_cluster_is_reinitialized_at_farthest_candidate():
    fit = kmeans.KMeansFit(
        make_collinear_points(0, 99),
        np.array([3, 0]),
        np.zeros(2),
        make_collinear_points(1, 0),
    )
    assert kmeans._next_centers(fit, make_collinear_points(0, -4, 7)) == approx(
        make_collinear_points(1, 7)
    )


def test_refit_rejects_missing_features(spark):
    with pytest.raises(PythonException, match="present and finite"):
        kmeans.refit(
            make_df(spark, make_collinear_points(0, np.nan)), recency_model(0, 1)
        )


def test_refit_preserves_cluster_ids_and_empty_cluster_center(spark):
    fit = kmeans.refit(
        make_df(spark, make_collinear_points(0, 1, 4, 6)), recency_model(1, 100, 0)
    )
    assert fit.centers == approx(make_collinear_points(5, 100, 0.5))
    assert fit.sizes.tolist() == [2, 0, 2]
    assert fit.costs == approx([2, 0, 0.5])


def test_refit_reports_last_assignment_at_max_iterations(spark):
    fit = kmeans.refit(
        make_df(spark, make_collinear_points(0, 1, 4, 7)),
        recency_model(1, 0),
        max_iterations=1,
    )
    assert (fit.centers[:, 0].tolist(), fit.sizes.tolist(), fit.costs.tolist()) == (
        [4, 0],
        [3, 1],
        [18, 0],
    )


@pytest.mark.parametrize(
    ("scores", "chosen"),
    [([0.9, 0.2, 0.1, 0.8, 0.3, 0.3], 4), ([0.1, 0.2, 0.3, 0.8, 0.8, 0.3], 5), ([], 4)],
)
def test_choose_k_selects_best_silhouette_then_clamps_to_minimum_k(scores, chosen):
    assert choose_k(dict(enumerate(scores, start=2))) == chosen


def test_sweep_finds_well_separated_clusters(spark):
    centers = np.vstack([np.eye(5), np.ones(5)]) * 100
    sweep = sweep_cluster_counts(
        make_df(spark, np.random.default_rng(4).normal(centers.repeat(30, axis=0)))
    )
    assert sweep.chosen == 6
    assert sweep.fits[6].sizes.tolist() == [30] * 6
    assert list(sweep.elbow_curve) == list(range(1, 11))
    assert sweep.elbow_curve[1] == approx(180 * 5)


@pytest.mark.parametrize(
    ("values", "chosen"), [((), 0), ((3, 3), 1), ((0, 0, 1, 5), 3)]
)
def test_sweep_caps_k_at_distinct_point_count(spark, values, chosen):
    sweep = sweep_cluster_counts(make_df(spark, make_collinear_points(*values)))
    assert sweep.chosen == len(sweep.model.centers) == len(sweep.fits) == chosen


def test_center_updates_are_weighted_and_robust_to_outliers(spark):
    initial = [
        TrackedCenter(n, center, 4.0, 10)
        for n, center in enumerate(recency_model(0, 20, -50).centers)
    ]
    updated = update_centers(
        initial,
        make_df(spark, make_collinear_points(2, 6, 1e9)),
        IDENTITY_SCALER,
        StreamSettings(decay=0.5, max_pull=9),
    )
    assert [state.center[0] for state in updated] == approx([2.4, 23, -50])
    assert [(state.weight, state.request_count) for state in updated] == [
        (2.5, 12),
        (3, 11),
        (4, 10),
    ]


def test_center_decay_is_independent_of_batching(spark):
    settings = StreamSettings(decay=0.9)
    initial = [TrackedCenter(0, (0.0,) * 5, 4.0, 0)]
    (single_batch,) = update_centers(
        initial,
        make_df(spark, make_collinear_points(50, 50, 50)),
        IDENTITY_SCALER,
        settings,
    )
    intermediate = update_centers(
        initial, make_df(spark, make_collinear_points(50)), IDENTITY_SCALER, settings
    )
    (multi_batch,) = update_centers(
        intermediate,
        make_df(spark, make_collinear_points(50, 50)),
        IDENTITY_SCALER,
        settings,
    )
    assert (multi_batch.center[0], multi_batch.weight) == approx(
        (single_batch.center[0], single_batch.weight)
    )


def test_all_starts_converge_and_best_fit_has_lowest_wcss(spark, blobs):
    with PointCloud(make_df(spark, blobs), {EVERYONE: IDENTITY_SCALER}) as point_cloud:
        fits = kmeans.fit_starts(point_cloud, [8], FitSettings())[EVERYONE, 8]
        best_fit = kmeans.fit_best(point_cloud, [8], FitSettings())[EVERYONE, 8]
    assert len(fits) == 10 and all(fit.has_settled(0.01) for fit in fits)
    assert best_fit.wcss == approx(min(fit.wcss for fit in fits))
    assert len({round(fit.wcss) for fit in fits}) > 1


def test_starts_are_initialized_independently(spark, monkeypatch):
    """A square's corners split equally well horizontally and vertically, so independent starts can differ."""
    corners = np.repeat(
        [(x, y, 0, 0, 0) for x in (-1.0, 1.0) for y in (-1.0, 1.0)], 100, axis=0
    )
    corners[:, :2] += np.random.default_rng(0).normal(0, 0.05, (400, 2))
    seeds, original_in_order = [], kmeans._in_order
    monkeypatch.setattr(
        kmeans,
        "_in_order",
        lambda centers: seeds.append(centers.tobytes()) or original_in_order(centers),
    )
    fits = kmeans.fit_each_start(
        make_df(spark, corners), FitSettings(clusters=2, starts=5)
    )
    assert len(set(seeds)) == 5
    assert (
        len(
            {
                tuple(brute_force.assign_clusters(corners, np.array(fit.centers)))
                for fit in fits
            }
        )
        > 1
    )
