"""SetSketch (Ertl, 2021): a compact sketch, mergeable like a cardinality sketch and locality-sensitive like MinHash.

Each set element draws an exponentially distributed value per register. Each register stores the minimum, quantized on
a logarithmic scale. The sketch of a union is the element-wise maximum of the sketches, and the probability that two
sets collide in a register is at least their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from buyerscope.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64

# With this base and rate, 16-bit registers support sets of up to 10^19 elements.
_BASE = 1.001
_RATE = 20.0
_TOP = 65_535

# Five standard deviations: the false negative rate for a pair exactly at the threshold is about 3e-7.
_MAX_LOG_LIKELIHOOD_RATIO = 5.0**2 / 2


def sketch(sets: RaggedArray, n_registers: int) -> np.ndarray:
    """Return one row of 16-bit registers per set of 64-bit hashes. Empty sets yield all zeros.

    Each element assigns ascending, exponentially spaced points to random registers, so its first point in each
    register is exponentially distributed. An element stops early once a point exceeds all register minima of its set,
    which for large sets happens on the first point.
    """
    minima = np.full((len(sets), n_registers), np.inf)
    elements = sets.values
    rows = sets.rows
    last_points = np.zeros(len(sets.values))
    n_drawn = 0
    while len(elements):
        steps = np.arange(n_drawn + 1, n_drawn + 2 + n_drawn // 2, dtype=np.uint64)
        bits = mix64(elements + steps[:, None] * GOLDEN_GAMMA)
        uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2.0**40
        points = last_points - np.cumsum(np.log(uniform), axis=0) / (
            _RATE * n_registers
        )
        register_indices = (
            (bits.view(np.int64) & 0xFFFFFF) * n_registers >> 24
        ) + rows * n_registers
        np.minimum.at(minima.reshape(-1), register_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[rows])
        elements = elements[active]
        rows = rows[active]
        last_points = points[-1][active]
        n_drawn += len(steps)
    return np.clip(np.floor(1 - np.log(minima) / np.log(_BASE)), 0, _TOP).astype("<u2")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointEstimate:
    """Jaccard similarity estimator for pairs of sketches with known set sizes. All sets must be non-empty."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._above = np.count_nonzero(left > right, axis=1)
        self._below = np.count_nonzero(left < right, axis=1)
        self._equal = left.shape[1] - self._above - self._below
        self._left_share = left_sizes / (left_sizes + right_sizes)

    def similarity(self) -> np.ndarray:
        """Return the maximum likelihood estimate of the similarity. The closed form assumes a base close to 1."""
        left = self._left_share
        right = 1 - self._left_share
        left_term = left**2 * (self._equal + self._below)
        right_term = right**2 * (self._equal + self._above)
        root = np.sqrt(
            (left_term - right_term) ** 2
            + 4 * self._above * self._below * (left * right) ** 2
        )
        return (left_term + right_term - root) / (
            2 * (self._equal + self._above + self._below) * left * right
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the greater, smaller and equal register counts given ``similarity``."""
        left = self._left_share
        right = 1 - self._left_share
        p_above, p_below = (
            -np.log1p(-exclusive_share * (_BASE - 1) / _BASE) / np.log(_BASE)
            for exclusive_share in (
                left - right * similarity,
                right - left * similarity,
            )
        )
        outcomes = (
            (self._above, p_above),
            (self._below, p_below),
            (self._equal, 1 - p_above - p_below),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rejects a similarity of at least ``threshold``."""
        estimate = self.similarity()
        log_likelihood_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            threshold
        )
        return (estimate >= threshold) | (
            log_likelihood_ratio <= _MAX_LOG_LIKELIHOOD_RATIO
        )
