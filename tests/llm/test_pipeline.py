"""Tests for the corpus pipeline on documents with injected defects. The toxic words and secret token are fake."""

import zlib

import pytest

import corpus_pipeline
from buyerscope.llm.queries import toxicity_scores
from tests.llm.corpus import make_df_with_extra_columns, random_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = random_text(9_000, 30)


def write_input_tables(spark, input_dir, texts, toxicity_labels):
    rows = [
        (doc_id, text, None, [None, "a", "b"][len(text or "") % 3], len(text or ""))
        for doc_id, text in texts
    ]
    tables = {
        "documents": (rows, DOCUMENTS_SCHEMA),
        "labels": (toxicity_labels.items(), "doc_id long, toxic int"),
        "benchmark": (
            [(0, BENCHMARK_ITEM)] if texts else [],
            "item_id long, text string",
        ),
    }
    for name, table in tables.items():
        make_df_with_extra_columns(spark, *table).write.parquet(
            f"{input_dir}/{name}.parquet"
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = [
        (i, random_text(i, 80) + " grawlix nittle" * (i % 10 == 0)) for i in range(400)
    ]
    texts += [
        (400, texts[1][1]),
        (401, texts[2][1] + " more"),
        (402, f"{random_text(402, 90)} {BENCHMARK_ITEM}"),
        texts[3],
    ]
    texts += [
        (403, 'a token = "made-up-for-the-test"'),
        (404, None),
        (405, ""),
        (406, random_text(406, 30_000)),
        (None, "x"),
    ]
    return write_input_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        texts,
        {i: int(i % 10 == 0) for i in range(300)},
    )


def test_each_stage_removes_only_expected_content(spark, data_dir, tmp_path):
    mix = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )

    ids_by_stage = [
        {*range(407), None},
        *({row.doc_id for row in df.collect()} for df in stage_dfs),
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [set(range(0, 400, 10)), {400, 401}, {402}, set()]
    clean_rows = stage_dfs[-1].collect()
    assert len(clean_rows) == len(ids_by_stage[-1])
    assert [(row.text, row.n_chars) for row in clean_rows if row.doc_id == 403] == [
        ('a token = "[REDACTED]"', 22)
    ]
    total_words = sum(len((row.text or "").split()) for row in clean_rows)
    assert total_words - 3 < sum(len(row.text.split()) for row in mix) <= total_words
    assert {row.doc_id for row in mix} <= ids_by_stage[-1]


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], {})
        ).collect()
        == []
    )


def test_predicts_toxicity_for_held_out_and_unlabeled_documents(spark, data_dir):
    for row in toxicity_scores(spark, data_dir).filter("doc_id < 400").collect():
        assert (row.held_out, row.predicted) == (
            zlib.crc32(b"%d" % row.doc_id) % 5 == 0,
            row.doc_id % 10 == 0,
        )
