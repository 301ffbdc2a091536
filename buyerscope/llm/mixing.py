"""Mix sources by target weight into a sequence of shuffled shards, with exact word counts.

Each source's documents are concatenated in hash order and split into blocks of words. A splitting tree allocates each
source's block quota across the shards. Shards draw from a permutation of the source's blocks, so no block repeats until
all have been used. Planning uses only document sizes; text is shuffled only when it is requested.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, expr

from buyerscope.errors import ConfigurationError
from buyerscope.functions.sql import literal, named_columns
from buyerscope.llm.arrays import sizes_to_offsets
from buyerscope.llm.frames import evaluate_once
from buyerscope.llm.quotas import SplittingTree, capped_targets
from buyerscope.operators.ranking import with_running_total
from buyerscope.session import shuffle_partitions
from buyerscope.sources.scratch import pin
from buyerscope.sources.tables import create_small_table

# A mapping from source to weight, or a function from all sources (in code point order, null last) to their weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# Source names and weights are defined by hand, so a higher cardinality means the column holds something else.
MAX_SOURCES = 1_000_000

_WORD = r"[^\x20\x09-\x0D]+"
_BLANKS = r"[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. Its outputs are deterministic and independent of input partitioning."""

    _texts: DataFrame
    _pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, source ``target`` and words ``taken``."""
        by_row = self._pieces.groupBy(
            "position", "doc_id", "size", "source_size", "target"
        )
        return by_row.agg(*named_columns(taken="sum(n_words)")).drop("position")

    def passages(self) -> DataFrame:
        """Return the sampled passages: ``doc_id``, ``source`` and ``n_words`` words of ``text`` from ``first_word``.

        Each row is a document, or the part of one that falls within a block. Each ``shard`` is in a single partition,
        sorted in reading order: by the block's ``slot``, then by ``block_word``, the row's offset within the block.
        """
        span_sql = "struct(shard, slot, block_word, first_word, n_words)"
        by_row = self._pieces.filter("n_words > 0").groupBy(
            "position", "lot", "tag", "size"
        )
        spans_df = by_row.agg(*named_columns(pieces=f"collect_list({span_sql})"))
        texts_df = self._texts.filter("text IS NOT NULL").dropDuplicates(["lot", "tag"])
        words_sql = f"regexp_extract_all(text, {literal(_WORD + _BLANKS)}, 0)"
        text_sql = "IF(piece.n_words = size, text, array_join(slice(words, piece.first_word + 1, piece.n_words), ''))"
        passages_df = evaluate_once(
            spans_df.join(texts_df, ["lot", "tag"]),
            words=f"IF(exists(pieces, piece -> piece.n_words < size), {words_sql}, NULL)",
        ).selectExpr(
            "doc_id",
            "source",
            f"inline(transform(pieces, piece -> struct(piece AS piece, {text_sql} AS text)))",
        )
        sort_keys = ["shard", "slot", "block_word"]
        flat_df = passages_df.select("*", "piece.*").select(
            *sort_keys, "doc_id", "source", "first_word", "n_words", "text"
        )
        return flat_df.repartition("shard").sortWithinPartitions(*sort_keys)


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    scale: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 1_024,
    shard_blocks: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with ``scale`` times the word count of ``documents`` (columns ``doc_id``, ``source`` and ``text``).

    Words are delimited by ASCII whitespace. Each source contributes in proportion to its weight, capped at
    ``max_epochs`` times its size; any shortfall is redistributed to the others. Targets are rounded down to whole words.

    A null source is treated as a separate source, and sources missing from a ``weights`` mapping get zero weight. Null
    or blank text has size 0 and contributes nothing. Every row counts as a document regardless of its id, including
    duplicates. Other columns are ignored. Empty input produces an empty mix.
    """
    texts_df = documents.selectExpr(
        "doc_id",
        "make_valid_utf8(source) AS source",
        "text",
        f"xxhash64({seed}, doc_id, source, text) AS lot",
        "hash(doc_id, source, text) AS tag",
    )
    sizes_df = pin(
        texts_df.withColumn(
            "size", expr(f"coalesce(regexp_count(text, {literal(_WORD)}), 0L)")
        ).drop("text")
    )
    sizes = _source_sizes(sizes_df)
    names = list(sizes)
    mix_weights = (
        [weights.get(name, 0) for name in names]
        if isinstance(weights, Mapping)
        else weights(names)
    )
    if len(mix_weights) != len(names) or not all(
        0 <= value < math.inf for value in (*mix_weights, scale, max_epochs)
    ):
        raise ConfigurationError(
            "each source's weight, the scale and max_epochs must be finite and not negative"
        )
    counts = np.array(list(sizes.values()), np.int64)
    targets = capped_targets(
        counts.tolist(), mix_weights, scale * int(counts.sum()), max_epochs
    )
    word_quotas = np.array([math.floor(target) for target in targets], np.int64)
    tree = SplittingTree(counts, word_quotas, block_words, shard_blocks, seed)

    source_rows = zip(
        names,
        range(len(names)),
        sizes.values(),
        sizes_to_offsets(counts).tolist(),
        map(float, targets),
    )
    schema = (
        "name string, source_number long, source_size long, origin long, target double"
    )
    sources_df = broadcast(
        create_small_table(documents.sparkSession, source_rows, schema)
    )
    joined_df = sizes_df.join(sources_df, expr("source <=> name")).drop(
        "source", "name"
    )
    offsets_df = with_running_total(joined_df, ["source_number", "lot", "tag"], "size")
    return MixPlan(
        texts_df,
        _pieces(
            offsets_df.selectExpr("*", "running_total - size - origin AS start"), tree
        ),
    )


def _source_sizes(sizes_df: DataFrame) -> dict[str | None, int]:
    totals = (
        sizes_df.groupBy("source")
        .sum("size")
        .orderBy(asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ConfigurationError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(totals)


def _pieces(offsets_df: DataFrame, tree: SplittingTree) -> DataFrame:
    """Return a row for each sampled block that a document overlaps. Unsampled blocks get a row with ``n_words`` 0."""

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = batch["id"].to_pylist()
            yield from map(
                pa.record_batch, tree.draws(range(shard_ids[0], shard_ids[-1] + 1))
            )

    spark = offsets_df.sparkSession
    block_size = tree.block_words
    shards_df = spark.range(
        tree.shards, numPartitions=max(min(tree.shards, shuffle_partitions(spark)), 1)
    )
    samples_df = shards_df.mapInArrow(
        sample_blocks,
        "source_number long, block long, words long, shard long, slot long",
    )
    blocks_sql = f"explode(sequence(start DIV {block_size}, (start + greatest(size - 1, 0)) DIV {block_size})) AS block"
    first = f"greatest(start, block * {block_size})"
    end = f"least(start + size, block * {block_size} + coalesce(words, 0))"
    # Force a sort-merge join: Spark would estimate the samples' size from the few input shard ids and broadcast them.
    joined_df = offsets_df.selectExpr("*", blocks_sql).join(
        samples_df.hint("merge"), ["source_number", "block"], "left"
    )
    n_words = f"greatest({end} - {first}, 0)"
    return joined_df.select(
        "*",
        *named_columns(
            block_word=f"{first} % {block_size}",
            first_word=f"{first} - start",
            n_words=n_words,
        ),
    )
