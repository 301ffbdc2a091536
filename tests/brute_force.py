"""Brute-force reference implementations used to verify the distributed clustering results."""

from __future__ import annotations

import numpy as np
import pandas as pd

from buyerscope import MODEL_FEATURES
from buyerscope.plans.dataset_sql import VALID, features
from tests.compare import query

FEATURES = list(MODEL_FEATURES)
CENTER_COLUMNS = [f"center_{feature}" for feature in MODEL_FEATURES]


def customer_features(data_dir: str, as_of: str = "2024-12-31") -> pd.DataFrame:
    """Compute the model features in DuckDB as of the given date, indexed by customer."""
    table = query(
        data_dir, f"WITH {VALID}, {features(day=as_of)} SELECT * FROM features"
    )
    return table.to_pandas().set_index("customer_id").sort_index().astype(float)


def scale(
    rows: pd.DataFrame | np.ndarray, population: pd.DataFrame | np.ndarray
) -> np.ndarray:
    """Standardize ``rows`` using the mean and standard deviation of ``population``."""
    population = np.asarray(population, dtype=float)
    std = np.where(np.ptp(population, axis=0) > 0, population.std(axis=0), 1)
    return (np.asarray(rows, dtype=float) - population.mean(axis=0)) / std


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def assign_clusters(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return pairwise_distances(points, centers).argmin(axis=1)


def means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def wcss(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def lloyd(
    points: np.ndarray, centers: np.ndarray, max_iterations: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final centers and labels. An empty cluster keeps its previous center."""
    centers = np.array(centers, dtype=float)
    labels = None
    for _ in range(max_iterations):
        labels, previous_labels = assign_clusters(points, centers), labels
        centers[np.unique(labels)] = means(points, labels)
        if np.array_equal(labels, previous_labels):
            break
    return centers, labels


def best_wcss(points: np.ndarray, k: int, n_init: int = 30) -> float:
    """Return the lowest within-cluster sum of squares (WCSS) over ``n_init`` k-means++ runs."""
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(n_init):
        centers = rng.choice(points, 1)
        while len(centers) < k:
            squared_distances = pairwise_distances(points, centers).min(axis=1) ** 2
            centers = np.vstack(
                [
                    centers,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        costs.append(wcss(points, lloyd(points, centers)[1]))
    return min(costs)


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from all pairwise distances."""
    scores = np.zeros(len(points))
    for index, (distances, label) in enumerate(
        zip(pairwise_distances(points, points), labels)
    ):
        if (labels == label).sum() > 1:
            a = distances[labels == label].sum() / ((labels == label).sum() - 1)
            b = min(
                distances[labels == other].mean()
                for other in np.unique(labels)
                if other != label
            )
            scores[index] = (b - a) / max(a, b)
    return scores


def assert_good_clustering(
    points: np.ndarray, labels: pd.Series | np.ndarray, k: int, max_ratio: float = 1.05
) -> None:
    """Assert that all ``k`` clusters are non-empty and the WCSS is within ``max_ratio`` of the best restart's."""
    labels = np.asarray(labels)
    assert sorted(set(labels)) == list(range(k))
    assert wcss(points, labels) <= max_ratio * best_wcss(points, k) + 1e-9
