"""Tests for secret scanning and redaction. All credentials in this module are fake."""

import hashlib
import random
import re

import pytest

from buyerscope.llm.queries import secret_report
from buyerscope.llm.secret_scan import RULES, Rule, redact_secrets, scan_secrets
from buyerscope.llm.trigrams import build_index, search_index, trigram_query
from tests.llm.corpus import make_df_with_extra_columns, random_text, read_rows

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "EXAMPLE0" * 2
TEXT_FRAGMENTS = [
    HEX,
    HEX[1:],
    ACCESS,
    ACCESS[:17],
    "TOKEN",
    "to\u212aen",
    "secret",
    "Api_Key",
    "passwd",
    *'=:" é😀İ',
]


def brute_force_spans(text, rules=RULES):
    """Return the sorted reference spans found by running every rule over the full text."""
    matches_by_rule = [
        re.finditer(rule.pattern, text or "", re.ASCII) for rule in rules
    ]
    return sorted(
        (match.start(), rule_index, rule.kind, *match.span(rule.group))
        for rule_index, rule in enumerate(rules)
        for match in matches_by_rule[rule_index]
        if len(match[rule.group]) >= rule.min_length
    )


def test_scan_matches_brute_force(cluster):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(300)
    ]
    texts += [
        None,
        "",
        f'token=secret = "{"x" * 20}"',
        f"ghp_{'x' * 36} https://me:made-up@example.com",
    ]
    texts += [" " * offset + ACCESS for offset in range(4_092, 4_098)] + [
        random_text(0, 50_000) + f" {HEX}" * 5_000
    ]
    rows = [*enumerate(texts), (0, ACCESS), (0, ACCESS), (None, ACCESS)]
    scanned_df = scan_secrets(make_df_with_extra_columns(cluster, rows))
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans])
        for row in scanned_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, brute_force_spans(text)) for doc_id, text in rows), key=repr
    )
    assert {span[2] for _, spans in actual for span in spans} >= {
        "assign",
        "access",
        "hex",
        "url_password",
    }
    assert not re.search(
        "Python|Arrow", scanned_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("pattern", "clauses"),
    [
        ("AKIA[A-Z0-9]+", ["aki", "kia"]),
        ("(abcd|xyz)+.*end?", ["abc xyz", "bcd xyz"]),
        ("a[bc]d", ["abd acd"]),
        ("(abc)?x", []),
        ("abc|x+", []),
        ("a[^b]c", []),
        ("[0-9a-f]{16,}", []),
        ("[a[b]]cde", []),
        (r"\p{L}abc", []),
    ],
)
def test_trigram_queries(pattern, clauses):
    assert trigram_query(pattern) == [frozenset(clause.split()) for clause in clauses]


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)
    atoms = [
        "a",
        "b",
        "ab",
        "Bca",
        "[ab]",
        "[^a]",
        ".",
        "(ab|c)",
        "(abc|cab+)",
        "(?:bc)",
        "(?=ab)",
        "(?!b)",
    ]
    quantifiers = ["", "", "", "?", "*", "+", "{2}", "{1,4}"]
    texts = ["".join(rng.choices("abcB", k=9)) for _ in range(200)]
    for _ in range(500):
        pattern = "".join(rng.choice(atoms) + rng.choice(quantifiers) for _ in range(3))
        clauses = trigram_query(pattern)
        for text in filter(re.compile(pattern).search, texts):
            assert all(
                any(trigram in text.lower() for trigram in clause) for clause in clauses
            ), (pattern, text)


def test_full_index_prunes_candidates_and_supports_custom_rules(spark):
    documents_df = make_df_with_extra_columns(
        spark, [(1, "a PIN-12"), (2, "pin and in-"), (3, "spin")]
    )
    index = build_index(documents_df)
    rule = Rule("pin", r"PIN-\d+")
    assert search_index(index, [trigram_query(rule.pattern)]).count() == 2
    assert [
        row.doc_id
        for row in scan_secrets(documents_df, [rule], index).collect()
        if row.spans
    ] == [1]


def test_redaction_masks_only_secrets(spark):
    cases = {
        f'\ufeff😀 token = "{HEX}xyz" and {ACCESS}': '\ufeff😀 token = "#" and #',
        f"{HEX}{ACCESS} {HEX}\ufeff.": "# #\ufeff.",
        f"secret={HEX}-{HEX}-tail end": "secret=# end",
        "clean": "clean",
        "": "",
        None: None,
    }
    documents_df = make_df_with_extra_columns(spark, enumerate(cases))
    redacted_df = redact_secrets(documents_df, mask="#")
    rows = sorted(redacted_df.collect())
    assert redacted_df.columns == documents_df.columns
    assert [row.text for row in rows] == list(cases.values())
    assert {value for row in rows for value in row[2:]} == {"clutter"}


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_df_with_extra_columns(spark, [])).collect() == []


def test_report_contains_span_counts_digest_and_list(spark, retail_dir):
    report = {row.doc_id: row[1:] for row in secret_report(spark, retail_dir).collect()}
    for document in read_rows(retail_dir, "documents"):
        spans = brute_force_spans(document["text"])
        serialized = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, _, end in spans
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        assert report[document["doc_id"]] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
