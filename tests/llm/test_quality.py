"""Tests for quality scoring. The low-quality text is intentionally corrupted."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from buyerscope.llm.quality import (
    FourierFeatures,
    fit_quality,
    fit_isotonic,
    text_statistics_column,
)
from buyerscope.llm.queries import quality_scores
from buyerscope.llm.text_statistics import STATISTICS, text_statistics
from buyerscope.sources.scratch import pin
from tests.llm.corpus import make_df_with_extra_columns, random_text, read_rows

LABELS_SCHEMA = "doc_id long, quality int"


def measured(spark, rows):
    return pin(
        make_df_with_extra_columns(spark, rows).withColumn(
            "statistics", text_statistics_column()
        )
    )


def test_statistics_for_known_null_and_empty_text():
    known_stats, null_stats, empty_stats = text_statistics(
        pa.array(["A b c.\n\nA b c.\n#1 x", None, ""])
    )
    stats_by_name = dict(zip(STATISTICS, known_stats))
    share_names = (
        "upper",
        "distinct_word",
        "top_word",
        "repeated_phrase",
        "repeated_line",
        "symbol_word",
        "finished_line",
    )
    expected = [2 / 20, 5 / 8, 1 / 8, 1 / 8, 1 / 3, 1 / 8, 2 / 3]
    assert [stats_by_name[f"{name}_share"] for name in share_names] == pytest.approx(
        expected
    )
    assert (
        not null_stats.any()
        and not empty_stats.any()
        and not text_statistics(pa.array([""])).any()
    )


def test_features_approximate_gaussian_kernel():
    features = FourierFeatures(
        np.zeros(2), np.ones(2), np.random.default_rng(0).normal(size=(2, 20_000))
    )
    left, right = features(pa.array([[0.0, 1.0], [1.0, 0.5]]))
    assert left @ right - 1 == pytest.approx(np.exp(-1.25 / 2), abs=0.02)


def test_isotonic_calibration_pools_bins_with_decreasing_rates():
    counts = np.array([10.0, 0, 10, 30, 10])
    knots, rates = fit_isotonic(
        counts, counts * np.arange(5), np.array([1.0, 0, 8, 12, 9])
    )
    assert knots.tolist() == [0, 2, 3, 4] and rates == pytest.approx(
        [0.1, 0.5, 0.5, 0.9]
    )


def test_model_learns_nonlinear_boundary_and_is_calibrated(cluster):
    rng = np.random.default_rng(0)
    lengths = rng.choice([3, 40, 600], 1_500)
    is_high_quality = rng.random(1_500) < np.where(lengths == 40, 0.9, 0.1)
    rows = [(i, random_text(i, length)) for i, length in enumerate(lengths.tolist())]
    stats_df = measured(
        cluster,
        [*rows, rows[0], (-1, None), (-2, ""), (-3, "!!! " * 300_000), (None, "x")],
    )
    labels = [
        *enumerate(is_high_quality[:1_200].astype(int).tolist()),
        (0, None),
        (1, 0),
        (1, 1),
        (None, 1),
        (-1, 0),
    ]
    model = fit_quality(
        stats_df, make_df_with_extra_columns(cluster, labels, LABELS_SCHEMA)
    )
    scores = dict(stats_df.select("doc_id", model.score("statistics")).collect())
    held_out_scores = np.array([scores[i] for i in range(1_200, 1_500)])
    is_medium_length = lengths[1_200:] == 40
    assert ((held_out_scores > 0.5) == is_medium_length).mean() > 0.97
    assert (
        held_out_scores[is_medium_length].mean(),
        held_out_scores[~is_medium_length].mean(),
    ) == pytest.approx((0.9, 0.1), abs=0.04)
    assert scores[-1] == scores[-2] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_score_defaults_to_one_half_without_training_data(spark):
    model = fit_quality(
        measured(spark, []), make_df_with_extra_columns(spark, [], LABELS_SCHEMA)
    )
    assert (
        make_df_with_extra_columns(spark, [(1, "text")])
        .select(model.score(text_statistics_column()))
        .first()[0]
        == 0.5
    )


def test_predicts_quality_for_held_out_documents(spark, retail_dir):
    rows = quality_scores(spark, retail_dir).collect()
    labels = {row["doc_id"]: row["quality"] for row in read_rows(retail_dir, "labels")}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.9
    )
