"""A second-order factorization machine (Rendle, 2010) for binary classification on sparse features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from buyerscope.llm.arrays import RaggedArray, sizes_to_offsets

_ENTRY_DTYPE = np.dtype([("feature", np.int32), ("value", np.float32)])


@dataclass(frozen=True)
class SparseRows:
    """The indices and values of each row's nonzero features."""

    features: RaggedArray
    values: np.ndarray

    def write(self, file: BinaryIO) -> np.ndarray:
        """Append the rows to a file in single precision and return the byte offset of each row."""
        entries = np.empty(len(self.values), _ENTRY_DTYPE)
        entries["feature"], entries["value"] = self.features.values, self.values
        byte_offsets = file.tell() + self.features.offsets[:-1] * _ENTRY_DTYPE.itemsize
        file.write(entries)
        return byte_offsets


@dataclass(frozen=True)
class FileBackedRows:
    """Rows written by :meth:`SparseRows.write`, read on demand so training holds only one batch in memory."""

    file: BinaryIO
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        offsets = sizes_to_offsets(self.sizes[rows])
        entries = RaggedArray(np.empty(offsets[-1], _ENTRY_DTYPE), offsets)
        for row, byte_offset in enumerate(self.starts[rows].tolist()):
            self.file.seek(byte_offset)
            self.file.readinto(entries[row].view(np.uint8))
        return SparseRows(
            RaggedArray(entries.values["feature"].astype(np.intp), offsets),
            entries.values["value"].copy(),
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """Models the log-odds as a bias, a linear term and pairwise interactions weighted by factor dot products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of class 1 for each row."""
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        probabilities, factor_terms, factor_sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        row_ids = rows.features.rows
        features = rows.features.values
        width = len(self.weights)
        entry_grads = errors[row_ids] * rows.values
        factor_grads = [
            np.bincount(features, entry_grads * rest, width)
            for rest in factor_sums[:, row_ids] - factor_terms
        ]
        return (
            errors.sum(keepdims=True),
            np.bincount(features, entry_grads, width),
            np.array(factor_grads),
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass in linear time, computing interactions as (squared sum - sum of squares) / 2."""
        row_ids = rows.features.rows
        features = rows.features.values
        n_rows = len(rows.features)
        factor_terms = self.factors.take(features, axis=1) * rows.values
        factor_sums = np.array(
            [np.bincount(row_ids, terms, n_rows) for terms in factor_terms]
        )
        unary_terms = (
            self.weights[features] * rows.values - (factor_terms**2).sum(axis=0) / 2
        )
        log_odds = (
            self.bias
            + np.bincount(row_ids, unary_terms, n_rows)
            + (factor_sums**2).sum(axis=0) / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2, factor_terms, factor_sums


def fit_factorization_machine(
    rows: FileBackedRows,
    labels: np.ndarray,
    width: int,
    *,
    rank: int = 4,
    steps: int = 600,
    batch_size: int = 512,
    learning_rate: float = 0.1,
    weight_variance: np.ndarray | float = 10.0,
    factor_variance: float = 0.5,
    expected_weights: np.ndarray | float = 0.0,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a model of ``width`` features with Adam.

    Gaussian priors are centered on ``expected_weights`` for the weights and on zero for the factors.
    """
    rng = np.random.default_rng(seed)
    prevalence = (labels.sum() + 0.5) / (len(labels) + 2)
    model = FactorizationMachine(
        bias=np.log([prevalence / (1 - prevalence)]),
        weights=np.zeros(width) + expected_weights,
        factors=rng.normal(0, 0.05, (rank, width)),
    )
    parameters = (model.bias, model.weights, model.factors)
    priors = (
        (0.0, np.inf),
        (expected_weights, weight_variance),
        (0.0, factor_variance),
    )
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, steps + 1 if len(labels) else 0):
        batch = rng.choice(len(labels), min(batch_size, len(labels)), replace=False)
        gradients = model.gradients(rows.take(batch), labels[batch])
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (prior_mean, prior_variance), (m, v) in zip(
            parameters, gradients, priors, moments
        ):
            gradient = gradient + (param - prior_mean) / (prior_variance * len(labels))
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return model
