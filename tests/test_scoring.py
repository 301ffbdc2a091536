"""Tests for model scoring, model persistence, targeting strategies and segment profiles."""

from datetime import date
from math import inf, nan

import pytest
from pytest import approx

from buyerscope import MODEL_FEATURES, Scaler, SegmentModel
from buyerscope.errors import MissingColumnsError, ModelNotFoundError
from buyerscope.operators import strategies
from buyerscope.operators.profiles import radar_profile
from buyerscope.operators.scoring import (
    classify,
    with_margins,
    with_segment,
    with_segment_by,
)
from buyerscope.plans import scoring
from buyerscope.sources import models
from tests.compare import assert_same_table, sorted_rows
from tests.datasets import (
    IDENTITY_SCALER,
    Request,
    arrow_table,
    recency_model,
    stored,
    write_tables,
)

SAVED_ON = date(2024, 9, 2)

# Six cluster centers as (recency, frequency, monetary). The monetary p75 is 775 and the median frequency is 3.
CENTERS_AND_STRATEGIES = {
    (59, 5, 1000): strategies.HIGH_VALUE,
    (60, 2, 900): strategies.MODERATE,
    (400, 4, 400): strategies.FREQUENT,
    (181, 3, 300): strategies.INACTIVE,
    (180, 1, 200): strategies.MODERATE,
    (10, 3, 100): strategies.MODERATE,
}
SIX_SEGMENTS = SegmentModel.of(
    IDENTITY_SCALER, [(*center, 7, 0) for center in CENTERS_AND_STRATEGIES]
)


def requests(spark, *rows):
    return spark.createDataFrame(arrow_table("score_requests", rows))


def test_assigns_nearest_center_and_breaks_ties_by_lowest_cluster_id(spark):
    df = requests(spark, *(Request(n, recency=n) for n in (2, 3, 4)))
    scored_df = with_segment(df, recency_model(5, 1), distance="distance")
    assert scored_df.select("cluster", "distance").collect() == [(1, 1), (0, 2), (0, 1)]


def test_features_are_matched_by_name(spark):
    model = SegmentModel.of(
        Scaler(("monetary", "recency"), (100.0, 0.0), (10.0, 1.0)), [(0, 3), (3, 0)]
    )
    assert (
        with_segment(requests(spark, Request(1, monetary=130.0)), model).first().cluster
        == 1
    )


def test_classify_rejects_invalid_features_and_scores_extreme_values(spark):
    df = requests(
        spark, *(Request(1, monetary=value) for value in (None, nan, inf, -5.0, 1e300))
    )
    predictions = (
        classify(df, recency_model(0, 9)).select("cluster", "status").collect()
    )
    assert predictions == [(None, "rejected")] * 3 + [(0, "scored")] * 2


def test_margins_with_duplicate_centers(spark):
    margins_df = with_margins(
        requests(spark, Request(1, recency=4), Request(2, recency=1)),
        recency_model(0, 4, 4),
    )
    assert [row[-5:] for row in margins_df.collect()] == [
        (1, 0, 2, 0, 1),
        (0, 1, 1, 3, approx(1 / 3)),
    ]


def test_with_segment_by_selects_model_per_row(spark):
    customer_models = {
        "A": recency_model(0, 10),
        "B": recency_model(20, 30, 9).reordered(MODEL_FEATURES[::-1]),
    }
    df = requests(
        spark,
        *(
            Request(n, customer, recency=8)
            for n, customer in enumerate(["A", "B", "C", None])
        )
    )
    scored_df = with_segment_by(df, customer_models, "customer_id").select(
        "request_id", "cluster"
    )
    assert sorted_rows(scored_df) == [(0, 1), (1, 2), (2, None), (3, None)]


def test_model_save_and_load_is_lossless(spark, tmp_path):
    scaler = Scaler(
        MODEL_FEATURES[::-1],
        (0.1, 1 / 3, 1e-300, -7.0, 2e22),
        (1.0, 0.7, 3.0, 1e9, 1 / 7),
    )
    model = SegmentModel.of(
        scaler, [[n / 11 - axis for axis in range(5)] for n in range(12)]
    )
    assert (
        models.load_model(spark, models.save_model(spark, model, tmp_path, SAVED_ON))
        == model
    )


def test_save_successor_preserves_previous_model(spark, tmp_path):
    old_model = recency_model(0, 10)
    new_model = recency_model(1, 11)
    model_path = models.save_model(spark, old_model, tmp_path, SAVED_ON)
    models.save_successor(spark, new_model, tmp_path, SAVED_ON, as_of=SAVED_ON)
    (saved_models,) = models.model_batches(models.read_models(spark, model_path))
    assert saved_models == {date(2024, 9, 3): new_model, SAVED_ON: old_model}


def test_predict_requires_model_and_all_feature_columns(spark, tmp_path):
    df = requests(spark, Request(1, recency=8))
    with pytest.raises(ModelNotFoundError, match="nowhere"):
        scoring.predict(str(tmp_path / "nowhere"), df)
    with pytest.raises(ModelNotFoundError):
        scoring.predict_segment(
            spark, write_tables(tmp_path, score_requests=[Request(1)], stored_models=[])
        )

    model_path = models.save_model(spark, recency_model(0, 10), tmp_path, SAVED_ON)
    assert scoring.predict(model_path, df).first().cluster == 1
    with pytest.raises(MissingColumnsError, match="frequency, monetary"):
        scoring.predict(model_path, df.drop("monetary", "frequency"))


@pytest.mark.parametrize("job", [scoring.predict_with_model_in_force])
def test_model_batch_size_does_not_change_predictions(spark, odd_dir, monkeypatch, job):
    expected = job(spark, odd_dir).toArrow()
    monkeypatch.setattr(models, "MAX_MODELS", 2)
    assert_same_table(job(spark, odd_dir), expected)


def test_strategy_uses_first_matching_rule_with_strict_comparisons(spark):
    expected = list(enumerate(CENTERS_AND_STRATEGIES.values()))
    assert strategies.strategy_thresholds(SIX_SEGMENTS) == {
        "monetary_p75": 775,
        "frequency_median": 3,
    }
    assert (
        sorted_rows(
            strategies.with_cluster_strategy(
                spark.range(6).toDF("cluster"), SIX_SEGMENTS
            )
        )
        == expected
    )

    models_df = spark.createDataFrame(
        arrow_table("stored_models", [stored(SAVED_ON, SIX_SEGMENTS)])
    )
    strategies_df = strategies.saved_strategies(models.flatten_models(models_df))
    assert (
        sorted_rows(strategies_df.select("cluster", "targeting_strategy")) == expected
    )


def test_radar_profile_is_min_max_scaled_and_zero_for_constant_features(spark):
    radar = (
        radar_profile(strategies.cluster_centroids(spark, SIX_SEGMENTS))
        .orderBy("cluster")
        .collect()
    )
    assert [row.monetary for row in radar] == approx([1, 8 / 9, 3 / 9, 2 / 9, 1 / 9, 0])
    assert {row.customer_lifetime for row in radar} == {0}
