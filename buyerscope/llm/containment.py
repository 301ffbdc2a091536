"""Size-partitioned MinHash containment search for short items in long texts (based on Zhu et al., 2016).

MinHash estimates Jaccard similarity, which is very low between a short item and a long text even at full containment.
Items are therefore partitioned by size, and for each partition texts are sketched in blocks no longer than its items.
The containment threshold then gives each partition a lower bound on the probability, per hash function, that some block
matches the item, wherever its shingles occur in the text. This bound sets the number of matches a candidate needs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from buyerscope.llm.arrays import (
    RaggedArray,
    find_in_sorted,
    sizes_to_offsets,
    concat_ranges,
    binomial_lower_bound,
)

_MAX_BLOCK = 64
_MAX_MISS = 1e-6


@dataclass(frozen=True)
class _Partition:
    """Inverted index for one size class: MinHash ``values`` in ascending order and their corresponding ``items``."""

    block: int
    votes: int
    values: np.ndarray
    items: np.ndarray
    maybe: np.ndarray

    @classmethod
    def of(
        cls,
        block_size: int,
        min_matches: int,
        signatures: np.ndarray,
        items: np.ndarray,
    ) -> _Partition:
        order = np.argsort(signatures.ravel())
        prefilter = np.zeros(16 << signatures.size.bit_length(), bool)
        prefilter[signatures & (len(prefilter) - 1)] = True
        return cls(
            block_size,
            min_matches,
            signatures.ravel()[order],
            np.tile(items, len(signatures))[order],
            prefilter,
        )

    def candidates(self, text_ids: np.ndarray, minhashes: np.ndarray) -> np.ndarray:
        """Return pairs with enough matches, packed as text index (high 32 bits) and item index (low 32 bits)."""
        match_indices, _ = find_in_sorted(minhashes, self.values)
        hits = np.unique(text_ids[match_indices] << 32 | minhashes[match_indices])
        starts, stops = (
            np.searchsorted(self.values, hits.astype(np.uint32), side)
            for side in ("left", "right")
        )
        pairs = (
            np.repeat(hits >> 32 << 32, stops - starts)
            | self.items[concat_ranges(starts, stops - starts)]
        )
        pairs, match_counts = np.unique(pairs, return_counts=True)
        return pairs[match_counts >= self.votes]


def _multipliers(threshold: float) -> np.ndarray:
    """Generate one odd multiplier per hash function."""
    return (
        np.random.default_rng(0).integers(
            0, 1 << 32, math.ceil(32 / threshold), np.uint32
        )
        | 1
    )


def minhash_signatures(shingle_sets: RaggedArray, threshold: float) -> RaggedArray:
    """Compute each set's MinHash signature: the low 32 bits of the shingle that minimizes each hash function.

    Empty sets have empty signatures.
    """
    multipliers = _multipliers(threshold)
    is_nonempty = shingle_sets.sizes > 0
    hashes = shingle_sets.values.astype(np.uint32)
    starts = shingle_sets.offsets[:-1][is_nonempty]
    minhashes = np.array(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )
    inverses = np.array(
        [pow(multiplier, -1, 1 << 32) for multiplier in multipliers.tolist()], np.uint32
    )
    return RaggedArray(
        (minhashes.T * inverses).ravel(),
        sizes_to_offsets(is_nonempty * len(multipliers)),
    )


def min_signature_matches(threshold: float) -> int:
    """Return how many of an item's signature values a text must match to be a candidate, for a block size of one."""
    return binomial_lower_bound(len(_multipliers(threshold)), threshold, _MAX_MISS)


class ContainmentIndex:
    """Index for finding items with containment of at least ``threshold`` in a text (false negative rate below 1e-6)."""

    def __init__(
        self, shingle_sets: RaggedArray, item_signatures: RaggedArray, threshold: float
    ):
        """Index items by their distinct shingles and their :func:`minhash_signatures`."""
        self._sets = shingle_sets
        self._threshold = threshold
        self._multipliers = _multipliers(threshold)
        num_hashes = len(self._multipliers)

        nonempty_items = np.flatnonzero(self._sets.sizes).astype(np.int32)
        sizes = self._sets.sizes[nonempty_items]
        signatures = (
            item_signatures.values.reshape(-1, num_hashes) * self._multipliers
        ).T
        block_sizes = np.minimum(1 << (np.frexp(sizes)[1] - 1), _MAX_BLOCK)
        self._partitions = []
        for block_size in np.unique(block_sizes).tolist():
            mask = block_sizes == block_size
            min_size = int(sizes[mask].min())
            min_matches = binomial_lower_bound(
                num_hashes,
                threshold * min_size / (min_size + block_size - 1),
                _MAX_MISS,
            )
            self._partitions.append(
                _Partition.of(
                    block_size, min_matches, signatures[:, mask], nonempty_items[mask]
                )
            )

    def search(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the matching item indices for each text in ascending order, and their exact containment scores."""
        pairs = np.sort(self._candidates(texts))
        text_ids, items = pairs >> 32, pairs & 0xFFFFFFFF
        sizes = self._sets.sizes[items]
        overlaps = np.zeros(len(pairs))
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(text_ids, prepend=-1)), len(pairs)]
        ):
            item_shingles = self._sets.values[
                concat_ranges(self._sets.offsets[items[start:stop]], sizes[start:stop])
            ]
            match_indices, _ = find_in_sorted(
                item_shingles, np.sort(texts[text_ids[start]])
            )
            overlaps[start:stop] = np.diff(
                np.searchsorted(match_indices, sizes_to_offsets(sizes[start:stop]))
            )
        containment = overlaps / sizes
        mask = containment >= self._threshold
        return (
            RaggedArray(
                items[mask], np.searchsorted(text_ids[mask], np.arange(len(texts) + 1))
            ),
            containment[mask],
        )

    def _candidates(self, texts: RaggedArray) -> np.ndarray:
        if not self._partitions or not len(texts.values):
            return np.zeros(0, np.int64)
        # One column per largest block. Padding a text's last column with its last shingle does not affect the minima.
        max_block_size = self._partitions[-1].block
        block_counts = -(-texts.sizes // max_block_size)
        text_ids = np.repeat(np.arange(len(texts)), block_counts)
        starts = (
            texts.offsets[text_ids]
            + concat_ranges(np.zeros_like(block_counts), block_counts) * max_block_size
        )
        last_indices = texts.offsets[text_ids + 1] - 1
        blocks = texts.values.astype(np.uint32)[
            np.minimum(starts + np.arange(max_block_size)[:, None], last_indices)
        ]

        partition_hits = [[] for _ in self._partitions]
        for multiplier in self._multipliers:
            minhashes = blocks * multiplier
            for partition, hits in zip(self._partitions, partition_hits):
                minhashes = minhashes.reshape(
                    max_block_size // partition.block, -1, len(text_ids)
                ).min(axis=1)
                positions = np.flatnonzero(
                    partition.maybe.take(minhashes & (len(partition.maybe) - 1))
                )
                hits.append(
                    (text_ids[positions % len(text_ids)], minhashes.ravel()[positions])
                )
        return np.concatenate(
            [
                partition.candidates(*map(np.concatenate, zip(*hits)))
                for partition, hits in zip(self._partitions, partition_hits)
            ]
        )
