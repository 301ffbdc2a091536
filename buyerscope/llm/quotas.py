"""Per-source quotas and block-to-shard assignment for data mixing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from buyerscope.llm.arrays import GOLDEN_GAMMA, concat_ranges, mix64


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    caps, weights = [size * Fraction(max_epochs) for size in sizes], [
        Fraction(weight) for weight in weights
    ]
    targets = [Fraction(0)] * len(sizes)
    remaining_budget = Fraction(total)
    remaining_weight = sum(weights)
    saturation_order = sorted(
        (caps[source] / weight, source)
        for source, weight in enumerate(weights)
        if weight
    )
    for _, source in saturation_order:
        targets[source] = min(
            caps[source], remaining_budget * weights[source] / remaining_weight
        )
        remaining_budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def multivariate_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    NumPy's implementation is limited to 10^9 items. This one draws every item with equal probability, then randomly
    removes or adds items to reach the exact sample size.
    """
    sampled_counts = rng.binomial(counts, sample_size / counts.sum())
    excess = int(sampled_counts.sum()) - sample_size
    pool = sampled_counts if excess > 0 else counts - sampled_counts
    categories = np.searchsorted(
        np.cumsum(pool),
        rng.choice(pool.sum(), abs(excess), replace=False),
        side="right",
    )
    return sampled_counts - np.sign(excess) * np.bincount(
        categories, minlength=len(counts)
    )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` using a Feistel network.

    The network's domain is up to four times larger, so it is reapplied until the result is in range (cycle walking).
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(4):
            key = key + GOLDEN_GAMMA
            left, right = right, left ^ (mix64(right ^ key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class SplittingTree:
    """Assigns blocks from all sources to equal-sized shards, equivalent to a global random shuffle.

    The root holds each source's quota. Each node assigns a multivariate hypergeometric sample of its blocks to the left
    half of its shards and the remainder to the right half. Sampling is seeded by the node's position in the tree, so
    any task can compute any shard independently.
    """

    sizes: np.ndarray
    words: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def _blocks_per_epoch(self) -> np.ndarray:
        return -(-self.sizes // self.block_words)

    @property
    def quotas(self) -> np.ndarray:
        """Number of blocks each source needs to reach its target in ``words``."""
        epochs, remainder = np.divmod(self.words, np.maximum(self.sizes, 1))
        return epochs * self._blocks_per_epoch - (-remainder // self.block_words)

    @property
    def shards(self) -> int:
        return -(-int(self.quotas.sum()) // self.shard_blocks)

    def draws(self, requested_shards: range) -> Iterator[dict[str, np.ndarray]]:
        """Yield ``source_number``, ``block``, ``words`` and shuffled ``slot`` for the blocks of each requested shard."""
        return self._descend(
            range(self.shards), np.zeros_like(self.sizes), self.quotas, requested_shards
        )

    def _descend(
        self,
        shards: range,
        offsets: np.ndarray,
        counts: np.ndarray,
        requested_shards: range,
    ) -> Iterator[dict]:
        if (
            shards.stop <= requested_shards.start
            or requested_shards.stop <= shards.start
        ):
            return
        rng = np.random.default_rng([self.seed, shards.start, shards.stop])
        if len(shards) == 1:
            yield self._blocks(shards.start, offsets, counts, rng)
            return
        mid = len(shards) // 2
        left_counts = multivariate_hypergeometric(counts, mid * self.shard_blocks, rng)
        yield from self._descend(shards[:mid], offsets, left_counts, requested_shards)
        yield from self._descend(
            shards[mid:], offsets + left_counts, counts - left_counts, requested_shards
        )

    def _blocks(
        self,
        shard: int,
        offsets: np.ndarray,
        counts: np.ndarray,
        rng: np.random.Generator,
    ) -> dict:
        """Return the block assignments for one shard.

        Full blocks are permuted per epoch and followed by the partial block. Each source's last sampled block is
        truncated to meet its word target.
        """
        sources = np.repeat(np.arange(len(counts)), counts)
        sizes = self.sizes[sources]
        epochs, blocks = np.divmod(
            concat_ranges(offsets, counts), self._blocks_per_epoch[sources]
        )
        remaining_words = (
            np.minimum(sizes, self.words[sources] - epochs * sizes)
            - blocks * self.block_words
        )
        keys = mix64(
            mix64((sources + (self.seed << 32)).astype(np.uint64))
            + epochs.astype(np.uint64)
        )
        is_full = blocks < sizes // self.block_words
        blocks[is_full] = permute(
            blocks[is_full], sizes[is_full] // self.block_words, keys[is_full]
        )
        return {
            "source_number": sources,
            "block": blocks,
            "words": np.minimum(remaining_words, self.block_words),
            "shard": np.full(len(sources), shard),
            "slot": rng.permutation(len(sources)),
        }
