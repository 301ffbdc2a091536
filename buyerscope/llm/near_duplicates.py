"""Near-duplicate document clustering using locality-sensitive hashing (LSH) on SetSketch registers.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no further cost.
2. Bucket nodes by LSH band, using the smallest node in each bucket as its pivot. Group nodes by pivot and split each
   group into tiles of bounded size. The pivot is replicated to every tile in its group.
3. Within each tile, filter pairs by a likelihood estimate, then verify them on their full sets. Emit only edges that
   merge two components. The shared pivot connects a near-duplicate group of any size in linear time.
4. For multi-tile groups, replicate nodes outside the largest component to every tile. This resolves every pair within
   a group without materializing candidate pairs as rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    struct,
    xxhash64,
)

from buyerscope.functions.sql import named_columns
from buyerscope.llm.arrays import binary_column, binomial_lower_bound
from buyerscope.llm.components import connected_components
from buyerscope.llm.frames import with_join_hint, coalesce_for_corpus, sanitize_text
from buyerscope.llm.linking import link_tiles
from buyerscope.llm.setsketch import sketch
from buyerscope.llm.words import Words, chunk_texts, shingles
from buyerscope.sources.scratch import Materializer, pin, workspace

_REGISTERS = 192

# Candidate pairs must share at least this many bands. Each node can therefore skip its two largest buckets, which
# avoids the skew caused by boilerplate shared across many unrelated documents.
_SHARED_BANDS = 3
_MAX_MISS = 1e-5

# Target number of documents per tile. Tiles with long documents hold fewer.
_TILE_ROWS = 256
_SHINGLES_PER_ROW = 8_192


def group_near_duplicates(
    documents: DataFrame,
    *,
    threshold: float = 0.75,
    width: int = 5,
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` for each document.

    Text is ASCII-lowercased and split on ASCII whitespace. Each document is represented by the 64-bit hashes of its
    distinct ``width``-word shingles; shorter documents produce a single shingle. Two documents are linked if the
    Jaccard similarity of their full sets is at least ``threshold``. The false negative rate is below 1 in 100,000 at
    the threshold and far lower for more similar pairs. ``component_id`` is the smallest id in the connected component,
    and that document is marked ``kept``.

    Null or blank texts have no shingles and are never linked. The ``n_rows`` rows that share an id are treated as one
    document, using their largest shingle set. Rows with a null id are never linked, have a null component and are
    kept. Other columns are ignored.
    """
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    band_width = _band_width(threshold)
    texts = documents.select(col("doc_id").cast("long"), sanitize_text())
    n_documents = documents.count()
    with workspace(documents.sparkSession) as write:

        def materialize(df: DataFrame) -> DataFrame:
            return write(coalesce_for_corpus(df, n_documents))

        sketches = materialize(
            _deduplicate_by_id(
                _sketch_documents(texts.filter("doc_id IS NOT NULL"), width)
            )
        )
        nodes = materialize(
            sketches.groupBy("fingerprint", "n_shingles", "registers").agg(
                F.min("doc_id").alias("node")
            )
        )
        shingle_sets = materialize(
            _load_shingle_sets(
                texts,
                materialize(_find_candidates(nodes, band_width, materialize)),
                width,
            )
        )
        labels = nodes.selectExpr("fingerprint", "node AS label")
        for roots in _find_components(
            shingle_sets, exact_threshold, tile_rows, materialize
        ):
            labels = _relabel(labels, roots)
        component_expr = "IF(n_shingles = 0, doc_id, label)"
        with_id_df = sketches.join(labels, "fingerprint").select(
            "doc_id",
            "n_shingles",
            *named_columns(
                component_id=component_expr, kept=f"doc_id = {component_expr}"
            ),
            "n_rows",
        )
        null_id_df = _sketch_documents(texts.filter("doc_id IS NULL"), width).select(
            "doc_id",
            "set.n_shingles",
            *named_columns(component_id="doc_id", kept="true", n_rows="1L"),
        )
        return pin(coalesce_for_corpus(with_id_df.unionByName(null_id_df), n_documents))


def drop_near_duplicates(
    documents: DataFrame, *, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return one document per near-duplicate group, with columns unchanged. For duplicate ids, keep the longest text."""
    groups = group_near_duplicates(documents, threshold=threshold, width=width)
    records = documents.select("doc_id", struct("*").alias("document"))
    unique_id_df = records.join(
        with_join_hint(groups.filter("NOT kept OR n_rows > 1").select("doc_id")),
        "doc_id",
        "left_anti",
    )
    duplicate_id_df = records.join(
        with_join_hint(groups.filter("kept AND n_rows > 1").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    longest_expr = "max_by(document, struct(length(document.text), to_json(document)))"
    return unique_id_df.unionByName(
        duplicate_id_df.groupBy("doc_id").agg(*named_columns(document=longest_expr))
    ).select("document.*")


def _band_width(threshold: float) -> int:
    """Return the largest band width, in registers, that keeps the miss rate at the threshold within ``_MAX_MISS``."""
    for band_width in range(_REGISTERS // _SHARED_BANDS, 0, -1):
        min_shared_bands = binomial_lower_bound(
            _REGISTERS // band_width, threshold**band_width, _MAX_MISS
        )
        if 0 < threshold <= 1 and min_shared_bands >= _SHARED_BANDS:
            return band_width
    raise ValueError(f"the threshold must be from 0.1 to 1, not {threshold}")


def _sketch_documents(df: DataFrame, width: int, with_sets: bool = False) -> DataFrame:
    """Map ``text`` to a ``set`` struct of ``n_shingles``, ``fingerprint``, ``registers`` and optionally ``shingles``."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        parts = []
        for chunk in chunk_texts(texts):
            shingle_sets, _ = shingles(
                Words.between_blanks(pc.ascii_lower(chunk)).hashes(),
                width,
                keep_short=True,
            ).counted()
            digests = [
                hashlib.blake2b(shingle_sets[row], digest_size=16).digest()
                for row in range(len(shingle_sets))
            ]
            columns = {
                "n_shingles": shingle_sets.sizes,
                "fingerprint": pa.array(digests, pa.binary()),
                "registers": binary_column(sketch(shingle_sets, _REGISTERS)),
            }
            if with_sets:
                columns["shingles"] = shingle_sets.to_lists(
                    (shingle_sets.values ^ np.uint64(1 << 63)).view(np.int64)
                )
            parts.append(pa.StructArray.from_arrays(columns.values(), list(columns)))
        return pa.concat_arrays(parts)

    fields = (
        "n_shingles: long, fingerprint: binary, registers: binary"
        + ", shingles: array<long>" * with_sets
    )
    return df.select(
        "doc_id", arrow_udf(sketch_batch, f"struct<{fields}>")("text").alias("set")
    )


def _deduplicate_by_id(sketches: DataFrame) -> DataFrame:
    by_id = sketches.groupBy("doc_id").agg(
        F.max("set").alias("set"), count("*").alias("n_rows")
    )
    return by_id.select("doc_id", "n_rows", "set.*")


def _find_candidates(
    nodes: DataFrame, band_width: int, materialize: Materializer
) -> DataFrame:
    """Return the ``doc_id`` and distinct bucket ``pivots`` of each node with enough LSH bucket collisions."""
    band_bytes = 2 * band_width
    band_exprs = [
        f"xxhash64({band}, substring(registers, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(_REGISTERS // band_width)
    ]
    node_buckets = nodes.filter("n_shingles > 0").selectExpr(
        "node", f"explode(array({', '.join(band_exprs)})) AS bucket"
    )
    shared_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(*named_columns(size="count(*)", pivot="min(node)"))
        .filter("size > 1")
    )
    pivots_expr = f"array_distinct(slice(fullest_first.pivot, {_SHARED_BANDS}, {len(band_exprs)}))"
    return (
        node_buckets.join(with_join_hint(shared_buckets), "bucket")
        .groupBy("node")
        .agg(
            *named_columns(
                fullest_first="sort_array(collect_list(struct(size, bucket, pivot)), false)"
            )
        )
        .filter(f"size(fullest_first) >= {_SHARED_BANDS}")
        .select(*named_columns(doc_id="node", pivots=pivots_expr))
    )


def _load_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Recompute shingle sets for the candidates, which is cheaper than storing them for every document."""
    candidate_texts = texts.join(with_join_hint(candidates.select("doc_id")), "doc_id")
    shingle_sets = _deduplicate_by_id(
        _sketch_documents(candidate_texts, width, with_sets=True)
    ).join(candidates, "doc_id")
    return shingle_sets.selectExpr(
        "doc_id AS node",
        "doc_id AS label",
        "pivots",
        "n_shingles",
        "registers",
        "shingles",
    )


def _find_components(
    shingle_sets: DataFrame,
    threshold: Fraction,
    tile_rows: int,
    materialize: Materializer,
) -> Iterator[DataFrame]:
    """Yield mappings that, applied in order, map each node to the smallest node in its connected component."""

    def explode_pivots(df: DataFrame) -> DataFrame:
        return df.withColumn("pivot", explode("pivots"))

    def find_edges(
        members: DataFrame, replicate_condition: str, among_residents: bool
    ) -> DataFrame:
        tile_expr = f"explode(IF({replicate_condition}, sequence(0L, tiles - 1), array(home))) AS tile"
        tiled_df = members.selectExpr(
            "*", "pmod(xxhash64(node), tiles) AS home"
        ).selectExpr("*", tile_expr)
        tiled_df = tiled_df.selectExpr(
            "pivot",
            "tile",
            "tile != home AS visiting",
            "label",
            "registers",
            "shingles",
        )
        # Tile sizes vary, so range partitioning balances rows better than hash partitioning alone.
        partitioned_df = tiled_df.repartitionByRange(xxhash64("pivot", "tile"))
        sorted_df = partitioned_df.sortWithinPartitions(
            "pivot", "tile", "visiting", "label"
        )
        link_partition = partial(
            link_tiles, threshold=threshold, among_residents=among_residents
        )
        return materialize(
            sorted_df.mapInArrow(link_partition, "node long, parent long")
        )

    tile_count_expr = (
        f"ceil(greatest(count(*), sum(n_shingles) / {_SHINGLES_PER_ROW}) / {tile_rows})"
    )
    large_groups = materialize(
        explode_pivots(shingle_sets)
        .groupBy("pivot")
        .agg(*named_columns(tiles=tile_count_expr))
        .filter("tiles > 1")
    )
    members = (
        explode_pivots(shingle_sets)
        .join(with_join_hint(large_groups), "pivot", "left")
        .fillna(1, "tiles")
    )
    roots = connected_components(find_edges(members, "node = pivot", True), materialize)
    yield roots
    if large_groups.isEmpty():
        return

    labelled_df = explode_pivots(_relabel(shingle_sets, roots))
    component_sizes = (
        labelled_df.join(with_join_hint(large_groups), "pivot")
        .groupBy("pivot", "tiles", "label")
        .count()
    )
    group_stats = component_sizes.groupBy("pivot", "tiles").agg(
        *named_columns(labels="count(*)", main="max_by(label, count)")
    )
    cross_tile_edges = find_edges(
        labelled_df.join(
            with_join_hint(materialize(group_stats.filter("labels > 1"))), "pivot"
        ),
        "label != main",
        False,
    )
    if not cross_tile_edges.isEmpty():
        yield connected_components(cross_tile_edges, materialize)


def _relabel(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined_df = df.join(
        with_join_hint(roots.withColumnRenamed("node", "label")), "label", "left"
    )
    return joined_df.withColumn("label", coalesce("parent", "label")).drop("parent")
