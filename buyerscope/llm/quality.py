"""Document quality scoring using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing the fit to a fixed-size linear
system aggregated across partitions. Isotonic regression on out-of-fold scores calibrates scores to probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from buyerscope.functions.sql import named_columns
from buyerscope.llm.frames import get_consistent_labels, sanitize_text
from buyerscope.llm.text_statistics import STATISTICS, text_statistics
from buyerscope.llm.words import chunk_texts
from buyerscope.sources.scratch import pin

_FOLDS = 5
_MAX_DEVIATIONS = 5.0
_EXAMPLES_PER_TASK = 20_000

# Bin count and score range of the calibration histogram. Out-of-range scores are clipped to the edge bins.
_BINS, _LOWEST, _HIGHEST = 1_000, -0.5, 1.5


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose dot products approximate a Gaussian kernel on standardized statistics, plus a constant."""

    means: np.ndarray
    scales: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        values = statistics.flatten().to_numpy().reshape(-1, len(self.means))
        angles = (
            np.clip(
                (values - self.means) / self.scales, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
            )
            @ self.frequencies
        )
        features = np.hstack((np.cos(angles), np.sin(angles))) / math.sqrt(
            angles.shape[1]
        )
        return np.column_stack((features, np.ones(len(features))))

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1] + 1


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a calibration curve that maps ascending ridge scores (``knots``) to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of good quality, given a column from :func:`text_statistics_column`."""

        def predict_proba(values: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(values) @ self.weights, self.knots, self.probabilities
                )
            )

        return arrow_udf(predict_proba, "double")(statistics)


def text_statistics_column(column: str = "text") -> Column:
    """Compute statistics over each full text. Null or empty texts produce all zeros and are scored as usual."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        values = np.vstack(
            [text_statistics(chunk) for chunk in chunk_texts(texts)]
        ).astype(np.float32)
        return pa.FixedSizeListArray.from_arrays(values.ravel(), len(STATISTICS)).cast(
            pa.list_(pa.float32())
        )

    return arrow_udf(compute_statistics, "array<float>")(sanitize_text(column))


def fit_quality(
    statistics_df: DataFrame,
    labels: DataFrame,
    *,
    frequencies: int = 128,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all (``doc_id``, ``statistics``) rows that have a ``quality`` of 0 or 1 in ``labels``.

    Null and conflicting labels are ignored, and rows are deduplicated. With no training examples every score is 0.5;
    with a single class every score is close to that class. Other columns are ignored.

    Args:
        bandwidth: Kernel bandwidth, in standard deviations of the statistics over all of ``statistics_df``.
    """
    statistics_df = statistics_df.select("doc_id", "statistics")
    features = _sample_fourier_features(statistics_df, frequencies, bandwidth, seed)
    labelled_df = statistics_df.distinct().join(
        get_consistent_labels(labels, "quality"), "doc_id"
    )
    # Assign duplicate texts to the same fold to prevent leakage into the out-of-fold scores.
    examples = pin(
        labelled_df.selectExpr(
            "statistics", "label", f"pmod(xxhash64(statistics), {_FOLDS}) AS fold"
        )
    )
    examples = examples.coalesce(examples.count() // _EXAMPLES_PER_TASK + 1)

    def build_normal_equations(
        design: np.ndarray, targets: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        augmented = np.column_stack((design, targets))
        return np.array(
            [
                design[folds == fold].T @ augmented[folds == fold]
                for fold in range(_FOLDS)
            ]
        )

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + ridge * np.eye(len(features)), equations[:, -1]
        )

    fold_equations = _aggregate_batches(
        examples,
        features,
        build_normal_equations,
        (_FOLDS, len(features), len(features) + 1),
    )
    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [solve_ridge(total_equations - equations) for equations in fold_equations]
    )

    def build_histogram(
        design: np.ndarray, targets: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        scores = (design * out_of_fold_weights[folds]).sum(axis=1)
        bins = np.clip(
            (scores - _LOWEST) / (_HIGHEST - _LOWEST) * _BINS, 0, _BINS - 1
        ).astype(int)
        return np.array(
            [np.bincount(bins, weights, _BINS) for weights in (None, scores, targets)],
            float,
        )

    return QualityModel(
        features,
        solve_ridge(total_equations),
        *fit_isotonic(
            *_aggregate_batches(examples, features, build_histogram, (3, _BINS))
        ),
    )


def fit_isotonic(
    counts: np.ndarray, score_sums: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean score of each non-empty bin and the best non-decreasing fit to the positive rates.

    Uses the pool adjacent violators algorithm. Rates are clipped away from 0 and 1 by a margin based on sample size.
    """
    nonempty_bins = np.flatnonzero(counts)
    if not len(nonempty_bins):
        return np.zeros(1), np.full(1, 0.5)
    pools = []
    for count, n_positive in zip(counts[nonempty_bins], positives[nonempty_bins]):
        n_bins = 1
        while pools and pools[-1][1] * count >= n_positive * pools[-1][0]:
            count, n_positive, n_bins = np.add(pools.pop(), (count, n_positive, n_bins))
        pools.append((count, n_positive, n_bins))
    count, n_positive, n_bins = np.array(pools).T
    margin = 1 / (counts.sum() + 2)
    return score_sums[nonempty_bins] / counts[nonempty_bins], np.repeat(
        np.clip(n_positive / count, margin, 1 - margin), n_bins.astype(int)
    )


def _sample_fourier_features(
    statistics_df: DataFrame, frequencies: int, bandwidth: float, seed: int
) -> FourierFeatures:
    def build_agg_expr(function: str) -> str:
        return f"array({', '.join(f'coalesce({function}(statistics[{i}]), 0)' for i in range(len(STATISTICS)))})"

    means, stddevs = np.round(
        statistics_df.select(
            *named_columns(
                means=build_agg_expr("avg"), deviations=build_agg_expr("stddev_pop")
            )
        ).first(),
        6,
    )
    sampled_frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(STATISTICS), frequencies)
    )
    return FourierFeatures(
        means, np.where(stddevs > 0, stddevs, 1), sampled_frequencies
    )


def _aggregate_batches(
    examples: DataFrame,
    features: FourierFeatures,
    batch_fn: Callable,
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_fn`` results within and then across partitions, so only one array is collected to the driver."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(
                features(batch["statistics"]),
                batch["label"].to_numpy(),
                batch["fold"].to_numpy(),
            )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": total.ravel()[nonzero_indices]}
        )

    partial_sums = examples.mapInArrow(aggregate_partition, "cell long, amount double")
    sums = (
        partial_sums.groupBy("cell").agg(*named_columns(amount="sum(amount)")).toArrow()
    )
    return np.bincount(
        sums["cell"].to_numpy(), sums["amount"].to_numpy(), math.prod(shape)
    ).reshape(shape)
