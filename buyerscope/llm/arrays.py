"""NumPy and Arrow utilities for executor-side code."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

# The SplitMix64 increment: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with pseudorandom output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def binomial_lower_bound(trials: int, p: float, max_miss: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) <= max_miss`` for ``X ~ Binomial(trials, p)``."""
    pmf = (math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials))
    return sum(cdf <= max_miss for cdf in accumulate(pmf))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into one or more contiguous slices. Any excess over ``budget`` is smaller than a slice's last row."""
    boundaries = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // budget)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def find_in_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_values``, and their positions in that array."""
    positions = np.searchsorted(sorted_values, values)
    match_indices = np.flatnonzero(positions < len(sorted_values))
    match_indices = match_indices[
        sorted_values[positions[match_indices]] == values[match_indices]
    ]
    return match_indices, positions[match_indices]


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored as a flat array of values with row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> RaggedArray:
        """Create a view of an Arrow list column, which must not contain nulls."""
        return cls(
            lists.flatten().to_numpy(),
            sizes_to_offsets(lists.value_lengths().to_numpy()),
        )

    @classmethod
    def from_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Create a byte view of an Arrow string or binary column. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sum(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one integer or boolean weight per element of ``values``."""
        prefix_sums = np.cumsum(weights)
        return np.diff(
            np.concatenate((np.zeros(1, prefix_sums.dtype), prefix_sums))[self.offsets]
        )

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within that row."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return RaggedArray(
            values[run_starts[:-1]], np.searchsorted(run_starts, self.offsets)
        ), np.diff(run_starts)

    def to_lists(self, values: np.ndarray | pa.Array) -> pa.Array:
        """Build an Arrow list column from ``values`` using this array's row offsets."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)


def binary_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow binary column containing the raw bytes of each row."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever ``keys`` change. Keys must be non-null, and a group may span consecutive slices."""
    for batch in batches:
        columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        boundaries = (
            np.flatnonzero(
                np.any([column[1:] != column[:-1] for column in columns], axis=0)
            )
            + 1
        )
        for start, stop in pairwise([0, *boundaries.tolist(), batch.num_rows]):
            if stop > start:
                yield tuple(column[start] for column in columns), batch.slice(
                    start, stop - start
                )
