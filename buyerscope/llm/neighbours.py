"""Approximate nearest neighbour search using shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

Vector and query ids are range-partitioned and sorted along several curves. A query's candidates are the vectors within
a window around it on any curve. Candidates are ranked by exact distance within each block, and the per-block results
are merged into the top k.

The window size is tuned empirically: a sample of queries is answered by brute force, and the smallest window that
reaches the target recall is used. Data with low intrinsic dimensionality needs only a small window. For unstructured
vectors the window covers much of the table, and the search is no cheaper than a full scan.

Each searched curve requires a shuffle of all vectors, so curves beyond the first three are used only if they shrink
the window enough to substantially reduce the total number of candidates per query.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, lit, size, xxhash64

from buyerscope.functions.sql import is_finite
from buyerscope.llm.arrays import split_batches_by_key
from buyerscope.llm.hilbert import HilbertCurve
from buyerscope.operators.ranking import with_running_total
from buyerscope.sources.scratch import pin
from buyerscope.sources.tables import create_small_table

log = logging.getLogger(__name__)

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MIN_BLOCK, _MAX_BLOCK = 32, 2_048
_QUERY_BATCH_SIZE = 256
_MIN_CURVES = 3

# Allow up to this multiple of the minimum candidate count per query in exchange for fewer shuffles.
_CANDIDATE_SLACK = 1.5


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    curves: int = 8,
    target_recall: float = 0.97,
    fit_rows: int = 4_096,
    probe_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and Euclidean ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and ties
    are broken by ascending id. Rows are dropped if the id is null, or if the vector is null, is all zeros, contains a
    null or non-finite value, or does not have the most common dimension in ``vectors``. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. The result is empty if there are no vectors or no queries.

    Args:
        curves: Number of curves to sort the vectors along, and the maximum number searched.
        target_recall: Fraction of the probe queries' true neighbours that the windows must contain.
        fit_rows: Number of vectors, sampled by hash, used to fit the curve grids. All vectors are indexed.
        probe_queries: Number of queries, sampled by hash, compared with all vectors to measure recall.
    """
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    lengths = (
        vectors.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .take(1)
    )
    if not lengths:
        return create_small_table(spark, [], _RESULT_SCHEMA)
    combined_df = vectors.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True))
    )
    by_id = combined_df.filter(size("vector") == lengths[0].length).groupBy(
        "id", "is_query"
    )
    points = pin(by_id.agg(F.min("vector").alias("vector")))

    rng = np.random.default_rng(seed)
    sample = _to_matrix(
        _sample_points(points.filter("NOT is_query"), fit_rows, seed)["vector"]
    )
    positions = _curve_positions(
        points, [HilbertCurve.fit(sample, rng) for _ in range(curves)]
    )
    probes = _sample_points(points.filter("is_query"), probe_queries, seed)
    gaps = np.reshape(_measure_gaps(points, positions, probes, k), (-1, curves))
    n_search_curves, window = choose_windows(gaps, target_recall, 2 * k)
    log.info("searching %d places to either side on %d curves", window, n_search_curves)
    return _top_k_per_query(
        _search_windows(
            points, positions.filter(f"curve < {n_search_curves}"), window, k
        ),
        k,
    )


def choose_windows(
    gaps: np.ndarray, target_recall: float, min_window: int
) -> tuple[int, int]:
    """Return the fewest leading curves, and their window size, that reach the recall within the candidate budget.

    ``gaps`` has one row per (query, true neighbour) pair, giving their difference in position on each curve.
    """
    sorted_min_gaps = np.sort(np.minimum.accumulate(gaps, axis=1), axis=0)
    windows = sorted_min_gaps[: math.ceil(target_recall * len(gaps))].max(
        axis=0, initial=min_window
    )
    choices = list(enumerate(map(int, windows), 1))[
        min(_MIN_CURVES, len(windows)) - 1 :
    ]
    candidate_budget = _CANDIDATE_SLACK * min(
        n_curves * window for n_curves, window in choices
    )
    return next(
        (n_curves, window)
        for n_curves, window in choices
        if n_curves * window <= candidate_budget
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_condition = f"forall(vector, value -> {is_finite('value')}) AND exists(vector, value -> value != 0)"
    return df.selectExpr("bigint(vec_id) AS id", "embedding AS vector").filter(
        f"id IS NOT NULL AND {valid_condition}"
    )


def _sample_points(points: DataFrame, count: int, seed: int) -> pa.Table:
    return points.orderBy(xxhash64("id", lit(seed)), "id").limit(count).toArrow()


def _curve_positions(points: DataFrame, curves: list[HilbertCurve]) -> DataFrame:
    """Compute each point's ``place`` per ``curve``: the number of indexed vectors before it, including earlier curves.

    A query sorts before vectors with the same key, so it is adjacent to the smallest ids among its duplicates.
    """

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"])
            for curve_index, curve in enumerate(curves):
                columns = {
                    "curve": np.full(len(matrix), curve_index, np.int32),
                    "key": curve.keys(matrix),
                }
                yield pa.record_batch(
                    {**columns, "id": batch["id"], "is_query": batch["is_query"]}
                )

    keyed_df = points.mapInArrow(
        compute_keys, "curve int, key long, id long, is_query boolean"
    )
    flagged_df = keyed_df.selectExpr("*", "IF(is_query, 0L, 1L) AS indexed")
    ranked_df = with_running_total(
        flagged_df, ["curve", "key", "indexed", "id"], "indexed"
    )
    return ranked_df.selectExpr(
        "curve", "id", "is_query", "running_total - indexed AS place"
    )


def _measure_gaps(
    points: DataFrame, positions: DataFrame, probes: pa.Table, k: int
) -> list[np.ndarray]:
    """Return the absolute difference in position on each curve for every (probe query, true neighbour) pair."""
    if not probes.num_rows:
        return []
    probes = probes.combine_chunks().to_batches()[0]

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _nearest_in_block(probes, batch, k)

    true_pairs = (
        _top_k_per_query(
            points.filter("NOT is_query").mapInArrow(brute_force_search, _PAIRS_SCHEMA),
            k,
        )
        .select("query_id", "vec_id")
        .collect()
    )
    if not true_pairs:
        return []
    point_keys = {
        key
        for query_id, vec_id in true_pairs
        for key in ((query_id, True), (vec_id, False))
    }
    keys_df = create_small_table(
        points.sparkSession, point_keys, "id long, is_query boolean"
    )
    position_rows = (
        positions.join(broadcast(keys_df), ["id", "is_query"])
        .select("id", "is_query", "place")
        .collect()
    )
    by_point = groupby(sorted(position_rows), lambda row: row[:2])
    point_positions = {
        point: np.array([row.place for row in rows]) for point, rows in by_point
    }
    return [
        np.abs(point_positions[query_id, True] - point_positions[vec_id, False])
        for query_id, vec_id in true_pairs
    ]


def _search_windows(
    points: DataFrame, positions: DataFrame, window: int, k: int
) -> DataFrame:
    """Split curves into equal-sized blocks, replicate each query to the blocks in its window, and rank per block."""
    block_size = min(max(window // 2, _MIN_BLOCK), _MAX_BLOCK)

    def rank_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block_batches in groupby(
            split_batches_by_key(batches, "curve", "block", "is_query"),
            lambda run: run[0][:2],
        ):
            vector_batches = []
            for (*_, is_query), batch in block_batches:
                if not is_query:
                    vector_batches.append(batch)
                elif vector_batches:
                    yield from _nearest_in_block(
                        batch, pa.concat_batches(vector_batches), k
                    )

    radius_expr = f"IF(is_query, {window}, 0)"
    block_expr = f"explode(sequence(greatest(place - {radius_expr}, 0) DIV {block_size}, (place + {radius_expr}) DIV {block_size})) AS block"
    blocks_df = positions.join(points, ["id", "is_query"]).selectExpr(
        "curve", block_expr, "is_query", "id", "vector"
    )
    sorted_df = blocks_df.repartition("curve", "block").sortWithinPartitions(
        "curve", "block", "is_query"
    )
    return sorted_df.mapInArrow(rank_blocks, _PAIRS_SCHEMA)


def _nearest_in_block(
    queries: pa.RecordBatch, block: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Shortlist each query's top ``k`` by matrix product, allowing for rounding error, then rerank by exact distance."""
    ids = block["id"].to_numpy()
    vectors = _to_matrix(block["vector"])
    squared_norms = (vectors**2).sum(axis=1)
    tolerance = 4 * (vectors.shape[1] + 2) * np.finfo(float).eps
    # Take k + 1 candidates, since the query itself may be among them.
    kth = min(k, len(ids) - 1)
    for offset in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
        query_batch = queries.slice(offset, _QUERY_BATCH_SIZE)
        query_vectors = _to_matrix(query_batch["vector"])
        approx_scores = squared_norms - 2 * query_vectors @ vectors.T
        cutoffs = np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance * (
            squared_norms.max() + (query_vectors**2).sum(axis=1)
        )
        results = []
        for query_id, query_vector, exceeds_cutoff in zip(
            query_batch["id"].to_numpy(),
            query_vectors,
            approx_scores > cutoffs[:, None],
        ):
            candidates = np.flatnonzero(~exceeds_cutoff & (ids != query_id))
            distances = np.sqrt(((vectors[candidates] - query_vector) ** 2).sum(axis=1))
            top_k = np.lexsort((ids[candidates], distances))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    distances[top_k],
                )
            )
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct neighbours per query. Duplicate pairs from different curves share a dense rank."""
    rank_expr = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return (
        pairs.selectExpr("query_id", rank_expr, "vec_id", "score")
        .filter(f"rank <= {k}")
        .distinct()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
