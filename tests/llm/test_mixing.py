"""Tests for weighted source mixing."""

import math
from collections import Counter

import numpy as np
import pytest

from buyerscope.llm.mixing import mix_sources
from buyerscope.llm.queries import alternating_weights, source_mix
from buyerscope.llm.queries_sql import SOURCE_SIZES
from buyerscope.llm.quotas import (
    SplittingTree,
    capped_targets,
    multivariate_hypergeometric,
    permute,
)
from tests.compare import assert_same_table, query
from tests.llm.corpus import make_df_with_extra_columns, random_text

SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_from_capped_sources():
    assert capped_targets([10, 60, 930, 0], [5, 2, 1, 5], 1_000, 3) == [30, 180, 790, 0]
    assert capped_targets([400, 400, 200], [3, 1, 0], 1_000, 3) == [750, 250, 0]


def test_hypergeometric_sampler_has_expected_moments_and_handles_large_populations():
    rng = np.random.default_rng(0)
    samples = np.array(
        [
            multivariate_hypergeometric(np.array([10, 0, 30]), 30, rng)
            for _ in range(4_000)
        ]
    )
    assert (samples.sum(axis=1) == 30).all() and samples.max(axis=0).tolist()[:2] == [
        10,
        0,
    ]
    assert (samples[:, 0].mean(), samples[:, 0].var()) == pytest.approx(
        (7.5, 30 * 0.25 * 0.75 * 10 / 39), abs=0.1
    )
    assert (
        multivariate_hypergeometric(np.array([10**10, 3 * 10**10]), 10**10, rng).sum()
        == 10**10
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_permutations_are_one_to_one(size):
    assert sorted(
        permute(np.arange(size), np.full(size, size), np.full(size, 7, np.uint64))
    ) == list(range(size))


def test_shards_are_equal_sized_disjoint_and_independent_of_batching():
    tree = SplittingTree(
        np.array([1_005, 0, 7, 40_000]), np.array([3_015, 0, 9, 20_003]), 10, 50, seed=0
    )
    batched_shards = list(tree.draws(range(tree.shards)))
    individual_shards = [
        shard
        for shard_id in range(tree.shards)
        for shard in tree.draws(range(shard_id, shard_id + 1))
    ]
    np.testing.assert_equal(batched_shards, individual_shards)
    assert all(
        sorted(shard["slot"]) == list(range(50)) for shard in batched_shards[:-1]
    )
    sources, blocks, word_counts, *_ = np.hstack(
        [list(shard.values()) for shard in batched_shards]
    )
    assert np.bincount(sources, word_counts).tolist() == tree.words.tolist()
    assert (
        set(np.bincount(blocks[sources == 0])) == {3}
        and np.bincount(blocks[sources == 3]).max() == 1
    )
    assert blocks[sources == 3].max() > 3_900


def test_sources_meet_targets_and_passages_match_usage(cluster, spark):
    rows = [
        (
            i,
            "hot" if i % 3 else [None, "Z", "é"][i // 3 % 3],
            random_text(i, 1 + i % 50),
        )
        for i in range(300)
    ]
    rows += [
        (300, "hot", random_text(0, 9_000).replace(" ", " \n")),
        (301, "a", None),
        (302, "a", " \t"),
    ]
    rows += [(None, "b", "x y"), rows[1]]
    options = {"block_words": 16, "shard_blocks": 40}
    mix = mix_sources(
        make_df_with_extra_columns(cluster, rows, SCHEMA),
        alternating_weights,
        **options,
    )
    usage = mix.usage().collect()
    passages = mix.passages().collect()
    source_by_id = {row[0]: row[1] for row in rows}
    words_by_id = {row[0]: (row[2] or "").split() for row in rows}

    sources = ["Z", "a", "b", "hot", "é", None]
    sizes = [
        sum(len(words_by_id[row[0]]) for row in rows if row[1] == source)
        for source in sources
    ]
    assert len(usage) == len(rows) and all(
        row.taken <= 3 * row.size == 3 * len(words_by_id[row.doc_id]) for row in usage
    )
    for source, size, target in zip(
        sources, sizes, capped_targets(sizes, [5, 2, 1, 5, 2, 1], sum(sizes), 3)
    ):
        source_usage = [row for row in usage if source_by_id[row.doc_id] == source]
        assert {(row.source_size, row.target) for row in source_usage} == {
            (size, float(target))
        }
        assert sum(row.taken for row in source_usage) == math.floor(target)

    word_count_diffs = Counter()
    for row in passages:
        assert (
            row.text.split()
            == words_by_id[row.doc_id][row.first_word : row.first_word + row.n_words]
        )
        word_count_diffs[row.doc_id] += row.n_words
    for row in usage:
        word_count_diffs[row.doc_id] -= row.taken
    assert not any(word_count_diffs.values())
    assert len({row[:3] for row in passages}) == len(passages)

    reversed_input_mix = mix_sources(
        make_df_with_extra_columns(spark, rows[::-1], SCHEMA),
        alternating_weights,
        **options,
    )
    assert Counter(reversed_input_mix.usage().collect()) == Counter(usage)


def test_source_without_weight_is_not_sampled(spark):
    mix = mix_sources(
        make_df_with_extra_columns(spark, [(1, "a", "x y"), (2, "b", "z")], SCHEMA),
        {"a": 1},
        scale=5,
    )
    assert sorted(map(tuple, mix.usage().collect())) == [
        (1, 2, 2, 6.0, 6),
        (2, 1, 1, 0.0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(
        make_df_with_extra_columns(spark, [], SCHEMA), alternating_weights
    )
    assert mix.usage().collect() == mix.passages().collect() == []


def test_source_sizes_match_reference_sql(spark, retail_dir):
    assert_same_table(
        source_mix(spark, retail_dir).drop("target", "taken"),
        query(retail_dir, SOURCE_SIZES),
    )
