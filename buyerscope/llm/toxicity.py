"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a few latent factors that model pairwise interactions. This lets the model learn that
an insult and a group name are toxic together even when each is harmless alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from tempfile import TemporaryFile
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, desc, expr, lit, xxhash64

from buyerscope.functions.sql import literal, named_columns
from buyerscope.llm.arrays import (
    RaggedArray,
    find_in_sorted,
    sizes_to_offsets,
    slice_by_budget,
    concat_ranges,
)
from buyerscope.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    FileBackedRows,
    fit_factorization_machine,
)
from buyerscope.llm.frames import (
    get_consistent_labels,
    coalesce_for_corpus,
    sanitize_text,
)
from buyerscope.llm.words import Words, chunk_texts
from buyerscope.sources.scratch import workspace

_TERM_BITS = 32

# Number of hash buckets shared by out-of-vocabulary terms.
_BUCKETS = 1 << 16

# Bucketed terms are not individually predictive of toxicity. A weak prior would let their weights overfit.
_TERM_VARIANCE, _BUCKET_VARIANCE = 10.0, 0.1

# Minimum G statistic for a term to count as predictive of toxicity. About 1 in 10,000 terms reaches it by chance.
_MIN_EVIDENCE = 15.0
_NEUTRAL_STRENGTH = 0.3

# Beyond about this many words, length normalization increasingly down-weights each term.
_SHORT_TEXT_WORDS = 100

# Longer texts are scored in sliding windows with 50% overlap, so any passage up to half this length fits in one window.
_WINDOW_WORDS = 400
_BATCH_WORDS = 1 << 17

# Approximate number of terms collected to the driver per fetch. Capped because collecting makes several copies.
_FETCH_ENTRIES = 2_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Term hashes with a dedicated feature, sorted ascending, and each feature's value before length normalization.

    The hash bucket features for out-of-vocabulary terms come last.
    """

    terms: np.ndarray
    strengths: np.ndarray

    def encode(self, terms: RaggedArray, counts: np.ndarray) -> SparseRows:
        """Encode term counts as length-normalized sparse feature rows.

        In examples longer than a window, a term's value depends on its density, capped at its single-window value.
        """
        found, vocab_indices = find_in_sorted(terms.values, self.terms)
        features = len(self.terms) + terms.values % _BUCKETS
        features[found] = vocab_indices
        n_words = terms.sum(counts)[terms.rows]
        context_length = np.maximum(
            n_words / counts, np.minimum(n_words, _WINDOW_WORDS)
        )
        damping = np.sqrt(_SHORT_TEXT_WORDS / (_SHORT_TEXT_WORDS + context_length))
        return SparseRows(
            RaggedArray(features, terms.offsets), self.strengths[features] * damping
        )


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    machine: FactorizationMachine

    def score(self, column: str = "text") -> Column:
        """Return the toxicity probability, taken as the maximum over sliding windows covering the full text.

        Null or empty text is scored as a text with no terms.
        """

        def max_window_scores(texts: pa.Array) -> np.ndarray:
            scores = np.zeros(len(texts))
            for row_ids, windows in _iter_window_batches(_hash_terms(texts)):
                np.maximum.at(
                    scores,
                    row_ids,
                    self.machine.probabilities(
                        self.vocabulary.encode(*windows.counted())
                    ),
                )
            return scores

        def probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [max_window_scores(chunk) for chunk in chunk_texts(texts)]
                )
            )

        return arrow_udf(probabilities, "double")(sanitize_text(column))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    max_entries: int = 21_000_000,
    predictive_terms: int = 20_000,
    common_terms: int = 300,
    rank: int = 4,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the ``text`` of ``documents``, joined on ``doc_id`` to the ``toxic`` column of ``labels``.

    Null and conflicting labels are ignored, duplicate rows count once, and null text is treated as empty. With no
    training examples, every score is 0.25. Other columns are ignored.

    Args:
        max_examples: Maximum number of labelled documents to train on, sampled by a hash of their ID.
        max_entries: Maximum number of term occurrences to train on, subject to sampling error. Examples are
            downsampled by hash to meet this limit, which bounds the temporary training file (8 bytes per entry).
        predictive_terms: Maximum number of terms given a dedicated feature for being individually predictive.
        common_terms: Number of the most frequent terms in toxic texts that also get a dedicated feature. All other
            terms are hashed into buckets, which have their own weights and factors.
        rank: Number of latent factors per term.
    """
    valid_labels = get_consistent_labels(labels, "toxic").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = (
        valid_labels.withColumn("lot", xxhash64("doc_id", lit(seed)))
        .orderBy("lot")
        .limit(max_examples)
    )
    labelled = documents.select("doc_id", sanitize_text()).join(
        broadcast(sampled), "doc_id"
    )
    hashed = arrow_udf(_term_column, "struct<terms: array<int>, counts: array<int>>")(
        "text"
    ).alias("hashed")
    with workspace(documents.sparkSession) as materialize, TemporaryFile() as file:
        examples = (
            labelled.select("lot", "label", hashed)
            .select("lot", "label", "hashed.*")
            .distinct()
        )
        examples = materialize(coalesce_for_corpus(examples, max_examples))
        totals = examples.selectExpr(
            "coalesce(sum(size(terms)), 0)", "coalesce(sum(label * size(terms)), 0)"
        )
        n_entries, n_toxic_entries = totals.first()
        selected = _select_terms(
            examples,
            (n_toxic_entries + 0.5) / (n_entries + 1),
            predictive_terms,
            common_terms,
        )
        log_ratios = np.pad(selected["log_ratio"].to_numpy(), (0, _BUCKETS))
        vocabulary = Vocabulary(
            selected["term"].to_numpy(), np.maximum(log_ratios, _NEUTRAL_STRENGTH)
        )
        fraction = max_entries / max(n_entries, 1)
        rows, targets = _collect_examples(
            examples.filter(f"pmod(lot, 1000000) < {literal(fraction * 1e6)}"),
            vocabulary,
            file,
        )
        variances = np.repeat(
            [_TERM_VARIANCE, _BUCKET_VARIANCE], [len(selected), _BUCKETS]
        )
        priors = {"expected_weights": np.sign(log_ratios), "weight_variance": variances}
        machine = fit_factorization_machine(
            rows, targets, len(log_ratios), rank=rank, seed=seed, **priors
        )
    return ToxicityModel(vocabulary, machine)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, unchanged. Rows are scored independently."""
    return documents.filter(model.score() < threshold)


def _hash_terms(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text, in text order."""
    words = Words.normalized(texts).hashes()
    return RaggedArray(
        (words.values >> np.uint64(64 - _TERM_BITS)).astype(np.int32), words.offsets
    )


def _iter_window_batches(
    terms: RaggedArray,
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Yield batches of sliding windows, with the source row index of each window.

    Every text has at least one window, and its last window is aligned with the end of the text.
    """
    stride = _WINDOW_WORDS // 2
    widths = np.minimum(terms.sizes, _WINDOW_WORDS)
    last_starts = terms.sizes - widths
    counts = -(-last_starts // stride) + 1
    row_ids = np.repeat(np.arange(len(terms)), counts)
    starts = terms.offsets[row_ids] + np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * stride, last_starts[row_ids]
    )
    sizes = widths[row_ids]
    for batch in slice_by_budget(sizes, _BATCH_WORDS):
        yield row_ids[batch], RaggedArray(
            terms.values[concat_ranges(starts[batch], sizes[batch])],
            sizes_to_offsets(sizes[batch]),
        )


def _term_column(texts: pa.Array) -> pa.Array:
    term_counts = (_hash_terms(chunk).counted() for chunk in chunk_texts(texts))
    parts = [
        (terms.to_lists(terms.values), terms.to_lists(counts.astype(np.int32)))
        for terms, counts in term_counts
    ]
    return pa.concat_arrays(
        [pa.StructArray.from_arrays(part, ["terms", "counts"]) for part in parts]
    )


def _select_terms(
    examples: DataFrame, base_rate: float, predictive_terms: int, common_terms: int
) -> pa.Table:
    """Select the vocabulary terms, with a log-odds ratio for the predictive ones.

    The ratio is relative to ``base_rate``, the fraction of all term occurrences that come from toxic texts.
    """
    p_toxic = literal(base_rate)
    p_clean = literal(1 - base_rate)
    counts = (
        examples.selectExpr("explode(terms) AS term", "label")
        .groupBy("term")
        .agg(
            *named_columns(
                texts="count(*)", toxic="sum(label)", clean="count(*) - sum(label)"
            )
        )
        .filter("toxic > 0")
    )
    g_statistic = f"2 * (toxic * ln(toxic / texts / {p_toxic}) + coalesce(clean * ln(clean / texts / {p_clean}), 0))"
    smoothed_log_ratio = f"ln((toxic + 2 * {p_toxic}) / {p_toxic}) - ln((clean + 2 * {p_clean}) / {p_clean})"
    log_ratio = (
        f"IF({g_statistic} >= {_MIN_EVIDENCE}, greatest({smoothed_log_ratio}, 0), 0)"
    )
    scored = counts.select(
        "*", *named_columns(evidence=g_statistic, log_ratio=log_ratio)
    )
    # Derive both rankings from the same DataFrame so Spark computes the term counts only once.
    predictive = scored.orderBy(
        expr("IF(log_ratio > 0, evidence, 0)").desc(), "term"
    ).limit(predictive_terms)
    common = scored.orderBy(desc("toxic"), desc("evidence"), "term").limit(common_terms)
    columns = ["term", "log_ratio"]
    selected = (
        predictive.filter("log_ratio > 0")
        .unionByName(common)
        .select(*columns)
        .toArrow()
    )
    return selected.group_by(columns).aggregate([]).sort_by("term")


def _collect_examples(
    examples: DataFrame, vocabulary: Vocabulary, file: BinaryIO
) -> tuple[FileBackedRows, np.ndarray]:
    """Encode the examples into ``file`` and return the rows and labels, in an order independent of partitioning."""

    def encode(terms: pa.Array, counts: pa.Array) -> pa.Array:
        rows = vocabulary.encode(
            RaggedArray.from_lists(terms), RaggedArray.from_lists(counts).values
        )
        columns = (
            rows.features.values.astype(np.int32),
            rows.values.astype(np.float32),
        )
        return pa.StructArray.from_arrays(
            list(map(rows.features.to_lists, columns)), ["features", "values"]
        )

    encoded = arrow_udf(encode, "struct<features: array<int>, values: array<float>>")(
        "terms", "counts"
    )
    columns = [
        "lot",
        xxhash64("terms", "counts").alias("tie"),
        "label",
        encoded.alias("encoded"),
    ]
    n_entries = examples.selectExpr("coalesce(sum(size(terms)), 0)").first()[0]
    n_batches = n_entries // _FETCH_ENTRIES + 1
    batches = (
        examples.filter(f"pmod(lot, {n_batches}) = {i}").select(*columns)
        for i in range(n_batches)
    )
    starts, sizes, labels = np.hstack(
        [_write_examples(batch.toArrow(), file) for batch in batches]
    )
    return FileBackedRows(file, starts, sizes), labels


def _write_examples(examples: pa.Table, file: BinaryIO) -> np.ndarray:
    """Write encoded examples in input order. Return their starts, sizes and labels, sorted by ``lot`` and ``tie``.

    Sorting the table itself would copy all its terms into memory that Arrow retains long after training.
    """
    metadata = [np.empty((3, 0), np.int64)]
    for batch in examples.to_batches():
        features, values = map(RaggedArray.from_lists, batch["encoded"].flatten())
        metadata.append(
            [
                SparseRows(features, values.values).write(file),
                features.sizes,
                batch["label"].to_numpy(),
            ]
        )
    return np.hstack(metadata)[
        :, np.lexsort([examples["tie"].to_numpy(), examples["lot"].to_numpy()])
    ]
