"""Tests for near-duplicate grouping against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from buyerscope.llm.arrays import RaggedArray, sizes_to_offsets
from buyerscope.llm.components import connected_components
from buyerscope.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from buyerscope.llm.queries import near_duplicate_groups
from buyerscope.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from buyerscope.llm.setsketch import JointEstimate, merge, sketch
from buyerscope.sources.scratch import workspace
from buyerscope.sources.tables import create_small_table
from tests.compare import assert_same_table, query
from tests.llm.corpus import make_df_with_extra_columns, random_text


def brute_force_groups(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap
            and labels[left] != labels[right]
            and 4 * overlap
            >= 3 * (len(shingles[left]) + len(shingles[right]) - overlap)
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, doc_id == label, 1)
        for doc_id, label in labels.items()
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"e{rng.random()}"
    return " ".join(words)


def build_sketches(sets, num_registers):
    return sketch(
        RaggedArray(
            np.concatenate(sets), sizes_to_offsets([len(values) for values in sets])
        ),
        num_registers,
    )


def test_groups_spanning_multiple_tiles_match_brute_force(cluster):
    rng = random.Random(0)
    base = random_text(1, 150)
    chain = random_text(2, 400).split()
    passage = random_text(3, 60)
    texts = [apply_random_edits(base, rng.randrange(7), rng) for _ in range(150)]
    outliers = [apply_random_edits(base, 6, rng) for _ in range(15)]
    texts += outliers + [apply_random_edits(outlier, 4, rng) for outlier in outliers]
    texts += [" ".join(chain[i : i + 74]) for i in range(0, 300, 10)]
    texts += [" ".join(random_text(4, 90).split()[i : i + 73]) for i in (0, 10)]
    texts += [f"{passage} {random_text(100 + i, 5 + i)}" for i in range(60)]
    texts += [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "b a",
        "a b c",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    texts += [
        random_text(5, 40_000),
        random_text(5, 40_000) + " end",
        random_text(5, 20_000),
    ]
    rng.shuffle(texts)
    texts_by_id = dict(enumerate(texts, -20))
    groups_df = group_near_duplicates(
        make_df_with_extra_columns(cluster, texts_by_id.items()), tile_rows=4
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_groups(texts_by_id)


def test_stored_document_groups_match_reference_sql(spark, retail_dir):
    expected = query(retail_dir, NEAR_DUPLICATE_GROUPS)
    assert not all(expected["kept"].to_pylist())
    assert_same_table(near_duplicate_groups(spark, retail_dir), expected)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text = random_text(0, 100)
    other_text = random_text(1, 100)
    rows = [
        (5, text),
        (7, text + " more"),
        (2, other_text),
        (2, other_text),
        (2, "shorter"),
        (3, other_text),
        (None, text),
        (9, None),
    ]
    documents_df = make_df_with_extra_columns(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == [
        (2, other_text),
        (5, text),
        (9, None),
        (None, text),
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_df_with_extra_columns(spark, [])).collect() == []


def test_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (31, 30),
        (31, 30),
    ]
    with workspace(spark) as materialize:
        roots = connected_components(
            create_small_table(spark, edges, "node long, parent long"), materialize
        ).collect()
    assert sorted(map(tuple, roots)) == [
        *((node, 0) for node in range(1, 24)),
        (31, 30),
    ]


def test_merged_sketches_equal_sketch_of_union():
    values = np.random.default_rng(0).integers(0, 2**63, 3_000).astype(np.uint64)
    singleton, remainder, union, empty = build_sketches(
        [values[:1], values[1:], values, values[:0]], 64
    )
    assert np.array_equal(merge(singleton, remainder), union)
    assert singleton.all() and not empty.any()


def test_joint_estimate_is_unbiased_and_prunes_only_dissimilar_pairs():
    values = np.random.default_rng(1).integers(0, 2**63, (300, 400)).astype(np.uint64)
    left, similar, dissimilar = (
        build_sketches(list(subsets), 192)
        for subsets in (values[:, :330], values[:, 30:], values[:, 200:])
    )
    estimate = JointEstimate(left, similar, np.full(300, 330), np.full(300, 370))
    jaccard = estimate.similarity()
    assert (
        jaccard.mean() == pytest.approx(0.75, abs=0.01)
        and estimate.may_reach(0.75).all()
    )
    assert all(
        (
            estimate.log_likelihood(jaccard) >= estimate.log_likelihood(jaccard + step)
        ).all()
        for step in (-0.01, 0.01)
    )
    assert (
        not JointEstimate(left, dissimilar, np.full(300, 330), np.full(300, 200))
        .may_reach(0.6)
        .any()
    )
