"""Link near-duplicate documents within a tile.

Candidates are filtered by sketch similarity and verified on their shingle sets. Already connected pairs are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa

from buyerscope.llm.arrays import (
    RaggedArray,
    find_in_sorted,
    sizes_to_offsets,
    concat_ranges,
    split_batches_by_key,
)
from buyerscope.llm.setsketch import JointEstimate


@dataclass(frozen=True)
class _Documents:
    """Each document's component label (smallest known connected node), sketch registers and sorted shingles."""

    labels: np.ndarray
    registers: np.ndarray
    sets: RaggedArray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _Documents:
        registers = RaggedArray.from_bytes(batch["registers"])
        sets = RaggedArray.from_lists(batch["shingles"])
        return cls(
            batch["label"].to_numpy().copy(),
            registers.values.view("<u2").reshape(batch.num_rows, -1),
            sets,
        )


def link_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, among_residents: bool
) -> Iterator[pa.RecordBatch]:
    """Yield (``node``, ``parent``) links between labels. Rows must be sorted by ``pivot``, ``tile`` and ``visiting``.

    A tile's resident rows (the build side) are held in memory, and its ``visiting`` rows (the probe side) are streamed
    against them. Only links that merge two components are emitted, so a tile yields fewer links than it has rows.
    """
    links: list[tuple[int, int]] = []
    for _, tile_chunks in groupby(
        split_batches_by_key(batches, "pivot", "tile", "visiting"),
        lambda item: item[0][:2],
    ):
        build, parents = None, {}
        for is_probe, side_chunks in groupby(tile_chunks, lambda item: item[0][2]):
            if not is_probe:
                build = _Documents.of(
                    pa.concat_batches([chunk for _, chunk in side_chunks])
                )
                for row in range(1, len(build.labels) if among_residents else 0):
                    _link_near_duplicates(build, row, build, row, threshold, parents)
            elif build:
                for probe in (_Documents.of(chunk) for _, chunk in side_chunks):
                    for row in range(len(probe.labels)):
                        _link_near_duplicates(
                            probe, row, build, len(build.labels), threshold, parents
                        )
        links += parents.items()
        if len(links) >= 10_000:
            yield _links_to_batch(links)
            links = []
    yield _links_to_batch(links)


def _link_near_duplicates(
    probe: _Documents,
    row: int,
    build: _Documents,
    count: int,
    threshold: Fraction,
    parents: dict[int, int],
) -> None:
    """Merge one probe row with every component that has a near duplicate of it in the first ``count`` build rows."""
    label = int(probe.labels[row])
    shingles = probe.sets[row]
    sizes = build.sets.sizes[:count]
    while label in parents:
        label = parents[label]
    has_similar_size = _meets_threshold(
        np.minimum(sizes, len(shingles)), np.maximum(sizes, len(shingles)), threshold
    )
    candidates = np.flatnonzero(has_similar_size & (build.labels[:count] != label))
    if not len(candidates):
        return
    estimate = JointEstimate(
        build.registers[candidates],
        probe.registers[row],
        sizes[candidates],
        len(shingles),
    )
    similarity_order = np.argsort(-estimate.similarity(), kind="stable")
    candidates = candidates[
        similarity_order[estimate.may_reach(float(threshold))[similarity_order]]
    ]

    # Verify the top candidate alone first: it nearly always matches, so the rest of its component can be skipped.
    batch_size = 1
    while len(candidates):
        batch = candidates[:batch_size]
        candidates = candidates[batch_size:]
        hits, _ = find_in_sorted(
            build.sets.values[concat_ranges(build.sets.offsets[batch], sizes[batch])],
            shingles,
        )
        overlaps = np.diff(np.searchsorted(hits, sizes_to_offsets(sizes[batch])))
        duplicates = batch[
            _meets_threshold(
                overlaps, sizes[batch] + len(shingles) - overlaps, threshold
            )
        ]
        label, *merged_labels = sorted({label, *build.labels[duplicates].tolist()})
        for old_label in merged_labels:
            parents[old_label] = label
            build.labels[build.labels == old_label] = label
        candidates = candidates[build.labels[candidates] != label]
        batch_size *= 16


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _links_to_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "parent"]
    )
