"""Tests for license scanning."""

import pytest

from buyerscope.llm.license_templates import Template
from buyerscope.llm.licenses import scan_licenses, compute_idf
from buyerscope.llm.queries import license_report
from buyerscope.llm.queries_sql import LICENSE_NAME_POSITIONS
from tests.compare import assert_same_table, query
from tests.llm.corpus import make_df_with_extra_columns, random_text

TEXTS = {
    1: "Released under the MIT-License; see mit_license.",
    2: "Licensed under the Apache License, Version 2.0.",
    3: "under the GNU General Public License, either version 3 or later",
    4: "the license of MIT, a general license, a public license, émit license, mit licenses",
    5: "Permission is hereby granted, for a fee, to any person obtaining a copy of this software",
    6: None,
    7: "",
    8: random_text(0, 100_000) + " mit license" * 5_000,
}


@pytest.fixture(scope="module")
def scanned(cluster):
    result_df = scan_licenses(
        make_df_with_extra_columns(
            cluster, [*TEXTS.items(), (1, TEXTS[1]), (None, "CC BY-NC 4.0")]
        )
    )
    return result_df, result_df.collect()


def found(scanned, doc_id):
    return next(
        [(match.start, match.label) for match in row.matches]
        for row in scanned[1]
        if row.doc_id == doc_id
    )


def test_detects_license_names_and_notices_at_correct_offsets(scanned):
    assert found(scanned, 1) == [(3, "mit"), (6, "mit")]
    assert {label for _, label in found(scanned, 2)} == {"apache", "apache-2.0"}
    assert found(scanned, None) == [(0, "cc-by-nc")]


def test_key_phrases_may_shift_but_must_match_exactly(scanned):
    assert {label for _, label in found(scanned, 3)} == {"gpl", "gpl-3.0"}
    assert found(scanned, 4) == found(scanned, 5) == []


def test_scans_full_text_of_every_row(scanned):
    assert len(scanned[1]) == len(TEXTS) + 2
    assert [
        (row.n_words, row.matches) for row in scanned[1] if row.doc_id in (6, 7)
    ] == [(0, [])] * 2
    assert found(scanned, 8) == [(start, "mit") for start in range(100_000, 110_000, 2)]


def test_physical_plan_has_no_python_udfs_or_joins(scanned):
    plan = scanned[0]._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Join", "from_json"))


def test_scores_are_idf_weighted(spark):
    documents_df = make_df_with_extra_columns(
        spark,
        [(1, "odd terms the"), (2, "odd terms zebra"), (3, "the"), (4, "the the")],
    )
    idf = compute_idf(documents_df, ["odd", "terms", "the", "zebra"])
    assert idf["zebra"] > idf["odd"] > idf["the"] > 1
    rows = (
        scan_licenses(documents_df, [Template("odd", "[odd terms] the zebra")])
        .orderBy("doc_id")
        .take(2)
    )
    expected = [
        1 - idf[missing_word] / sum(idf.values()) for missing_word in ("zebra", "the")
    ]
    assert [row.matches[0].score for row in rows] == pytest.approx(expected)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df_with_extra_columns(spark, [])).collect() == []


def test_template_requires_key_phrase():
    with pytest.raises(ValueError):
        Template("none", "no brackets []")


def test_report_matches_reference_sql(spark, retail_dir):
    report = license_report(spark, retail_dir).toArrow()
    expected = query(retail_dir, LICENSE_NAME_POSITIONS)
    assert_same_table(report.select(expected.schema.names), expected)
    for row in report.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0.5 <= row["score"] <= 1 if row["labels"] else row["score"] == 0
