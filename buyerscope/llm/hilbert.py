"""Hilbert curve sort keys for randomly projected and shifted vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 60
_MAX_AXES = 12
_KNOTS = np.linspace(0, 1, 257)
_MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell using the method of Skilling (2004).

    ``cells`` has one row per axis, with integer coordinates below ``2 ** bits``.
    """
    axes = cells.astype(np.int64)
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_set = axis & mask != 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
            axis ^= swap_bits
    gray = np.zeros(axes.shape[1], np.int64)
    for mask in [*bit_masks, 1]:
        for axis in axes:
            gray = gray << 1 | (axis & mask != 0)
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


@dataclass(frozen=True)
class HilbertCurve:
    """Projects vectors onto a few orthogonal axes and bins each axis by quantile, with a random shift.

    The shifts give each curve different cell boundaries, so nearby vectors that are separated on one curve stay close
    on another.
    """

    projection: np.ndarray
    quantiles: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> HilbertCurve:
        dimensions = sample.shape[1]
        projection = np.linalg.qr(
            rng.normal(size=(dimensions, min(dimensions, _MAX_AXES)))
        ).Q
        quantiles = np.quantile(sample @ projection, _KNOTS, axis=0).T
        return cls(projection, quantiles, rng.uniform(0, _MAX_SHIFT, len(quantiles)))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        bits = min(_KEY_BITS // len(self.shifts), 30)
        projected = (vectors @ self.projection).T
        cdf_values = np.array(
            [
                np.interp(values, knots, _KNOTS)
                for values, knots in zip(projected, self.quantiles)
            ]
        )
        return hilbert_keys(
            np.nan_to_num(cdf_values + self.shifts[:, None])
            / (1 + _MAX_SHIFT)
            * 2**bits,
            bits,
        )
