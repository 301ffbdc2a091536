"""Tests for benchmark decontamination against a brute-force comparison of all document-item pairs."""

import random
import re

import pytest

from buyerscope.llm.decontamination import drop_contaminated, find_contamination
from buyerscope.llm.queries import contamination_report
from tests.llm.corpus import make_df_with_extra_columns, random_text, read_rows

ITEMS_SCHEMA = "item_id long, text string"


def shingle_set(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_leaks(text, shingled_items):
    doc_shingles = shingle_set(text)
    containments = {
        (item_id, len(shingles & doc_shingles) / len(shingles))
        for item_id, shingles in shingled_items
        if shingles
    }
    return sorted(leak for leak in containments if leak[1] >= 0.5)


@pytest.mark.parametrize("index_bytes", [64 << 20, 100_000], ids=["indexed", "joined"])
def test_leaks_match_brute_force(cluster, index_bytes):
    rng = random.Random(0)
    items = [
        (i, "Which of the following is " + random_text(i, size))
        for i, size in enumerate([*range(70), 300, 2_000])
    ]
    texts = [
        None,
        "",
        "which of",
        f"{random_text(900, 100_000)} {items[9][1].upper().replace(' ', ', ')} {random_text(901, 500)}",
    ]
    for i, (_, item_text) in enumerate(items * 3):
        words = item_text.split()
        start, end = sorted(rng.randrange(len(words) + 1) for _ in range(2))
        prefix = random_text(1_000 + i, rng.randrange(99))
        filler = random_text(2_000 + i, 80)
        texts.append(" ".join([prefix, *words[:start], filler, *words[end:]]))
    items += [items[9], (100, None), (101, ""), (102, "which of")]
    rows = [*enumerate(texts), (5, texts[5]), (None, items[20][1])]
    leaks_df = find_contamination(
        make_df_with_extra_columns(cluster, rows),
        make_df_with_extra_columns(cluster, items, ITEMS_SCHEMA),
        index_bytes=index_bytes,
    )
    shingled_items = [(item_id, shingle_set(text)) for item_id, text in items]
    actual = [
        (row.doc_id, [tuple(leak) for leak in row.leaks]) for row in leaks_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, brute_force_leaks(text, shingled_items)) for doc_id, text in rows),
        key=repr,
    )


def test_benchmark_over_index_limit_is_not_collected_to_driver(spark, monkeypatch):
    documents_df = make_df_with_extra_columns(
        spark, [(1, random_text(0, 50)), (2, random_text(99, 50)), (3, None)]
    )
    items_df = make_df_with_extra_columns(
        spark,
        [(None, random_text(0, 20)), *((i, random_text(i, 20)) for i in range(1, 5))],
        ITEMS_SCHEMA,
    )
    monkeypatch.setattr(
        type(items_df), "toArrow", lambda _: pytest.fail("the benchmark was gathered")
    )
    clean_df = drop_contaminated(documents_df, items_df, index_bytes=5_000)
    assert sorted(clean_df.collect()) == sorted(documents_df.collect())[1:]


def test_only_contaminated_rows_are_dropped(spark):
    documents_df = make_df_with_extra_columns(
        spark, [(1, random_text(0, 50)), (2, random_text(1, 50)), (3, None)]
    )
    clean_df = drop_contaminated(
        documents_df,
        make_df_with_extra_columns(spark, [(None, random_text(0, 20))], ITEMS_SCHEMA),
    )
    assert sorted(clean_df.collect()) == sorted(documents_df.collect())[1:]


def test_empty_tables(spark):
    rows = [(1, random_text(0, 50))]
    assert find_contamination(
        make_df_with_extra_columns(spark, rows),
        make_df_with_extra_columns(spark, [], ITEMS_SCHEMA),
    ).collect() == [(1, [])]
    assert (
        find_contamination(
            make_df_with_extra_columns(spark, []),
            make_df_with_extra_columns(spark, rows, ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_report_lists_leaked_items(spark, retail_dir):
    shingled_items = [
        (item["item_id"], shingle_set(item["text"]))
        for item in read_rows(retail_dir, "benchmark")
    ]
    leaks = {
        row["doc_id"]: brute_force_leaks(row["text"], shingled_items)
        for row in read_rows(retail_dir, "documents")
    }
    expected = {
        doc_id: (bool(doc_leaks), ",".join(str(item_id) for item_id, _ in doc_leaks))
        for doc_id, doc_leaks in leaks.items()
    }
    report = contamination_report(spark, retail_dir).collect()
    assert {row.doc_id: (row.contaminated, row.items) for row in report} == expected
