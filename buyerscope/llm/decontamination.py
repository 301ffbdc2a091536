"""Benchmark decontamination: detect and remove documents that contain benchmark items.

Candidates come from a MinHash containment search and are verified against their exact shingles. Item shingles and
signatures are computed on the executors. If they fit in one index, it is broadcast to avoid shuffling the documents.
Larger benchmarks are never collected to the driver; their signatures are joined to the document shingles instead.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
)

from buyerscope.llm.arrays import RaggedArray
from buyerscope.llm.containment import (
    ContainmentIndex,
    minhash_signatures,
    min_signature_matches,
)
from buyerscope.llm.frames import sanitize_text
from buyerscope.llm.words import Words, chunk_texts, shingles
from buyerscope.sources.scratch import pin, workspace

_LEAKS_SCHEMA = "array<struct<item_id: long, containment: double>>"
_SKETCH_SCHEMA = "struct<shingles: array<long>, least: array<int>>"

# Estimated index overhead per item, excluding its shingles.
_SIGNATURE_BYTES = 2_048


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    threshold: float = 0.5,
    width: int = 5,
    index_bytes: int = 64 << 20,
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for every input row, including rows with null or duplicate IDs.

    ``leaks`` lists the items with a ``containment`` of at least ``threshold``, sorted by ``item_id``. Containment is
    the fraction of an item's distinct ``width``-word shingles found in the document, ignoring case and punctuation.
    Items and documents with null text or fewer than ``width`` words never match. Items are deduplicated, and
    ``item_id`` may be null. Other columns are ignored.

    Args:
        benchmark_df: Benchmark items with ``item_id`` and ``text`` columns.
        index_bytes: Approximate memory limit for the index. Larger benchmarks fall back to a join.
    """
    df = docs_df.select("doc_id", "text")
    return _with_leaks(df, benchmark_df, threshold, width, index_bytes).select(
        "doc_id", "leaks"
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    threshold: float = 0.5,
    width: int = 5,
    index_bytes: int = 64 << 20,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination` and return the remaining rows unchanged."""
    df = docs_df.select(struct("*").alias("document"), "text")
    return (
        _with_leaks(df, benchmark_df, threshold, width, index_bytes)
        .filter("size(leaks) = 0")
        .select("document.*")
    )


def _with_leaks(
    df: DataFrame,
    benchmark_df: DataFrame,
    threshold: float,
    width: int,
    index_bytes: int,
) -> DataFrame:
    if not 0.05 <= threshold <= 1:
        raise ValueError(f"the threshold must be from 0.05 to 1, not {threshold}")
    items_df = benchmark_df.select(
        col("item_id").cast("long"), sanitize_text()
    ).distinct()
    estimated_bytes = items_df.selectExpr(
        f"coalesce(sum(2L * octet_length(text) + {_SIGNATURE_BYTES}), 1)"
    ).first()[0]
    items_df = items_df.select(
        "item_id", _sketch(threshold, width).alias("sketch")
    ).select("item_id", "sketch.*")
    if estimated_bytes <= index_bytes:
        leaks = _find_leaks_by_index(items_df.toArrow(), threshold, width)
    else:
        df = df.withColumn("text_key", sha2(sanitize_text(), 256))
        df = df.join(
            _find_leaks_by_join(
                df.select("text_key", "text"), items_df, threshold, width
            ),
            "text_key",
            "left",
        )
        leaks = coalesce("found", array())
    return df.withColumn("leaks", sort_array(array_distinct(leaks)))


def _sketch(threshold: float, width: int) -> Column:
    """Return a struct column of each item's distinct ``shingles`` and MinHash signature (``least``)."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets, _ = _shingles(texts, width).counted()
        columns = [
            _to_signed(shingle_sets),
            _to_signed(minhash_signatures(shingle_sets, threshold)),
        ]
        return pa.StructArray.from_arrays(columns, ["shingles", "least"])

    return _apply_chunked_udf(compute_sketches, _SKETCH_SCHEMA)


def _find_leaks_by_index(items: pa.Table, threshold: float, width: int) -> Column:
    item_ids = items["item_id"].combine_chunks()
    index = ContainmentIndex(
        _to_unsigned(items["shingles"]), _to_unsigned(items["least"]), threshold
    )

    def find_leaks(texts: pa.Array) -> pa.Array:
        matches, containment = index.search(_shingles(texts, width))
        leaks = pa.StructArray.from_arrays(
            [item_ids.take(matches.values), containment], ["item_id", "containment"]
        )
        return matches.to_lists(leaks)

    return _apply_chunked_udf(find_leaks, _LEAKS_SCHEMA)


def _find_leaks_by_join(
    texts_df: DataFrame, items_df: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return one row per contaminated ``text_key``, with its leaks in the ``found`` column.

    A block size of one works for items of any size and produces fewer rows than one MinHash value per larger block
    and hash function.
    """
    doc_shingles = _apply_chunked_udf(
        lambda chunk: _to_signed(_shingles(chunk, width).counted()[0]), "array<long>"
    ).alias("own")
    low_bits = "array_distinct(transform(own, shingle -> int(shiftright(shiftleft(shingle, 32), 32))))"
    with workspace(texts_df.sparkSession) as materialize:
        items_df = materialize(
            items_df.withColumn("item", monotonically_increasing_id())
        )
        texts_df = materialize(
            texts_df.distinct().withColumn("owner", monotonically_increasing_id())
        )
        signatures_df = (
            items_df.selectExpr("item", "explode(least) AS value")
            .groupBy("item", "value")
            .count()
        )
        shingles_df = texts_df.select("owner", doc_shingles).selectExpr(
            "owner", f"explode({low_bits}) AS value"
        )
        match_counts_df = (
            shingles_df.join(signatures_df, "value")
            .groupBy("owner", "item")
            .agg(F.sum("count").alias("votes"))
        )
        candidates_df = materialize(
            match_counts_df.filter(col("votes") >= min_signature_matches(threshold))
        )
        candidate_texts_df = texts_df.join(candidates_df, "owner", "left_semi").select(
            "owner", "text_key", doc_shingles
        )
        pairs_df = candidates_df.join(items_df, "item").join(
            candidate_texts_df, "owner"
        )
        scored_df = pairs_df.withColumn(
            "containment", expr("size(array_intersect(own, shingles)) / size(shingles)")
        )
        leaks_by_text = scored_df.filter(col("containment") >= threshold).groupBy(
            "text_key"
        )
        return pin(
            leaks_by_text.agg(
                collect_set(struct("item_id", "containment")).alias("found")
            )
        )


def _apply_chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunk_texts(texts)])

    return arrow_udf(apply, return_type)(sanitize_text())


def _shingles(texts: pa.Array, width: int) -> RaggedArray:
    return shingles(Words.normalized(texts).hashes(), width, keep_short=False)


def _to_signed(hashes: RaggedArray) -> pa.Array:
    """Reinterpret hashes as signed integers with the same bits, because Spark has no unsigned types."""
    return hashes.to_lists(hashes.values.view(f"i{hashes.values.itemsize}"))


def _to_unsigned(lists: pa.ChunkedArray) -> RaggedArray:
    hashes = RaggedArray.from_lists(lists.combine_chunks())
    return RaggedArray(hashes.values.view(f"u{hashes.values.itemsize}"), hashes.offsets)
