"""Cache scaled feature rows in blocks on the executors and aggregate over those blocks."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from buyerscope.model import Scaler

# Aggregates one block of points into a matrix whose size is independent of the block size.
Measure = Callable[[np.ndarray], np.ndarray]
Merge = Callable[[int, np.ndarray, np.ndarray], np.ndarray]

# Group key for all rows when there is no grouping column.
EVERYONE = None

_MATRICES = "slot int, width int, numbers binary"
_MIN_POINTS_PER_TASK = 4_000
_MAX_POINTS_PER_TASK = 2_000_000
_MERGING_TASKS = 16


class PointCloud:
    """Feature vectors in one or more groups, each with its own scaler. Use as a context manager to cache them.

    Each block of points is transferred from the JVM as one binary value, so there is no per-row work outside NumPy.
    ``features`` should be checkpointed so that cached blocks are cheap to recompute after an executor is lost.
    """

    def __init__(
        self,
        features: DataFrame,
        scalers: Mapping[Hashable, Scaler],
        group_col: str | None = None,
    ):
        self.groups = list(scalers)
        columns = dict.fromkeys(
            feature for scaler in scalers.values() for feature in scaler.features
        )
        self._tasks = _task_count(
            features.count(), features.sparkSession.sparkContext.defaultParallelism
        )
        df = features.selectExpr(
            *(f"double({name}) AS {name}" for name in columns),
            f"{group_col or 0} AS _group",
        )
        df = df.repartition(self._tasks)
        pack = partial(
            _pack_points,
            scalings=[(s.features, s.means, s.scales) for s in scalers.values()],
        )
        self._blocks = (
            df.sortWithinPartitions("_group").mapInArrow(
                partial(pack, groups=self.groups), _MATRICES
            )
            if group_col
            else df.mapInArrow(partial(pack, groups=[0]), _MATRICES)
        )

    def __enter__(self) -> PointCloud:
        self._blocks.persist()
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def aggregate(
        self, measures: Mapping[tuple, Measure], reapply: bool = False
    ) -> dict[tuple, np.ndarray]:
        """Compute all measures in a single pass. The first element of each key is the group to aggregate.

        Partial results are summed or, with ``reapply``, stacked and passed through the measure again.
        """
        keys = list(measures)
        if not keys:
            return {}
        group_indexes = {group: index for index, group in enumerate(self.groups)}
        measures_by_group = defaultdict(list)
        for slot, key in enumerate(keys):
            measures_by_group[group_indexes[key[0]]].append((slot, measures[key]))

        merge = (
            partial(_merge_by_remeasuring, list(measures.values())) if reapply else _add
        )
        results = self._blocks.mapInArrow(
            partial(_measure_blocks, work=measures_by_group, merge=merge), _MATRICES
        )
        if self._tasks > _MERGING_TASKS:
            salted = results.selectExpr(
                "*", f"spark_partition_id() % {_MERGING_TASKS} AS lane"
            )
            results = salted.repartition("slot", "lane").mapInArrow(
                partial(_merge_results, merge=merge), _MATRICES
            )
        return {
            keys[slot]: matrix
            for slot, matrix in _merged(
                _decode(results.toArrow().to_batches()), merge
            ).items()
        }


def _task_count(count: int, cores: int) -> int:
    return max(
        min(cores, math.ceil(count / _MIN_POINTS_PER_TASK)),
        math.ceil(count / _MAX_POINTS_PER_TASK),
        1,
    )


def _pack_points(
    batches: Iterable[pa.RecordBatch], groups: list, scalings: list
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_indexes = pc.index_in(
            batch["_group"], pa.array(groups, batch["_group"].type)
        ).to_numpy()
        blocks = {}
        for index in np.unique(group_indexes):
            features, means, scales = scalings[index]
            values = np.column_stack(
                [batch[feature].to_numpy(zero_copy_only=False) for feature in features]
            )
            blocks[index] = (values[group_indexes == index] - means) / scales
            if not np.isfinite(blocks[index]).all():
                raise ValueError(
                    "clustering needs features that are present and finite"
                )
        yield _encode(blocks)


def _measure_blocks(
    batches: Iterable[pa.RecordBatch], work: Mapping, merge: Merge
) -> Iterator[pa.RecordBatch]:
    results = (
        (slot, measure(points))
        for group, points in _decode(batches)
        for slot, measure in work[group]
    )
    yield _encode(_merged(results, merge))


def _merge_results(
    batches: Iterable[pa.RecordBatch], merge: Merge
) -> Iterator[pa.RecordBatch]:
    yield _encode(_merged(_decode(batches), merge))


def _add(slot: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left + right


def _merge_by_remeasuring(
    measures: list[Measure], slot: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return measures[slot](np.vstack([left, right]))


def _merged(
    matrices: Iterable[tuple[int, np.ndarray]], merge: Merge
) -> dict[int, np.ndarray]:
    totals = {}
    for slot, matrix in matrices:
        totals[slot] = merge(slot, totals[slot], matrix) if slot in totals else matrix
    return totals


def _encode(matrices: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "slot": pa.array(list(matrices), pa.int32()),
            "width": pa.array(
                [matrix.shape[1] for matrix in matrices.values()], pa.int32()
            ),
            "numbers": pa.array(
                [matrix.tobytes(order="F") for matrix in matrices.values()], pa.binary()
            ),
        }
    )


def _decode(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["slot"], np.frombuffer(row["numbers"]).reshape(
                (-1, row["width"]), order="F"
            )
