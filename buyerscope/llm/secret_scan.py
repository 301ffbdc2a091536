"""Detect and redact credentials using only Spark SQL.

A trigram index prefilters the documents, so each rule's regex runs only on its candidates. Rules with no required
trigrams run on all documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buyerscope.functions.sql import literal
from buyerscope.llm.frames import evaluate_once, with_join_hint, unique_column_name
from buyerscope.llm.trigrams import (
    DOCUMENT_KEY,
    build_index,
    search_index,
    trigram_query,
)
from buyerscope.sources.scratch import pin


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by a Java regex that must not match the empty string.

    ``group`` is the capture group holding the secret and must end where the match ends. Matches whose secret is
    shorter than ``min_length`` characters are discarded, and scanning resumes after them.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Password assignments, cloud access key IDs and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("url_password", r"://[^\s:/@]{1,64}:([^\s:/@]{3,128})(?=@)", 1),
    Rule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"[sr]k_live_[A-Za-z0-9]{24,}"),
)

RULES = (*GENERIC_RULES, *FORMAT_RULES)


def scan_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for every row, including rows with null or duplicate IDs.

    Each rule yields its leftmost non-overlapping matches; matches from different rules may overlap. A span holds the
    match's ``start`` and ``end`` and the ``secret_start`` (zero-based code point offsets, end exclusive), plus the
    ``rule`` index and ``kind``. Spans are sorted by start, then by rule. Null or empty text has no spans. Other columns
    are ignored.

    Args:
        index: Precomputed output of :func:`~buyerscope.llm.trigrams.build_index` for these documents. If omitted, the
            trigrams required by the rules are indexed on the fly.
    """
    df, spans_sql = _with_candidates(documents.select("doc_id", "text"), rules, index)
    return evaluate_once(df, spans=spans_sql).select("doc_id", "spans")


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping or adjacent secrets share one mask. Null text and text without secrets are unchanged.
    """
    df, spans_sql = _with_candidates(documents, rules, None)
    # Fixed-width UTF-32 allows slicing without scanning from the start. Prepend a BOM to preserve a slice's own BOM.
    prev_end = "coalesce(get(reach, at - 1), 0)"
    segment = f"decode(X'0000FEFF' || substring(wide, 4 * {prev_end} + 1, 4 * (start - {prev_end})), 'UTF-32')"
    segments = f"transform(starts, (start, at) -> IF(at IN (0, size(cuts)) OR start > {prev_end}, {segment}, NULL))"
    masked_sql = _let(
        f"array_join({segments}, {literal(mask)})",
        cuts="sort_array(transform(spans, span -> named_struct('start', span.secret_start, 'end', span.end)))",
        reach=_prefix_scan_sql("transform(cuts, cut -> cut.end)", "greatest({}, {})"),
        starts="array_append(transform(cuts, cut -> cut.start), length(text))",
        wide="encode(text, 'UTF-32')",
    )
    redacted = df.withColumn(
        "text", expr(_let(f"IF(size(spans) > 0, {masked_sql}, text)", spans=spans_sql))
    )
    return redacted.drop(*df.columns[len(documents.columns) :])


def _with_candidates(
    df: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> tuple[DataFrame, str]:
    """Return ``df`` joined with the index's candidate flags, and the SQL expression that computes its spans."""
    if not rules:
        raise ValueError("there must be at least one rule")
    queries = {
        rule_id: query
        for rule_id, rule in enumerate(rules)
        if (query := trigram_query(rule.pattern))
    }
    key_col = unique_column_name(df, "doc_key")
    flags_col = unique_column_name(df, "fulfils")
    if queries:
        if index is None:
            index = build_index(
                df,
                {
                    trigram
                    for query in queries.values()
                    for clause in query
                    for trigram in clause
                },
            )
        candidates = pin(search_index(index, list(queries.values()))).toDF(
            key_col, flags_col
        )
        df = df.join(
            with_join_hint(candidates), expr(f"{DOCUMENT_KEY} = {key_col}"), "left"
        )
    is_candidate = {
        rule_id: f"{flags_col}[{position}]" for position, rule_id in enumerate(queries)
    }
    rule_exprs = [
        f"IF(text IS NOT NULL AND {is_candidate.get(rule_id, 'true')}, {_rule_spans_sql(rule, rule_id)}, array())"
        for rule_id, rule in enumerate(rules)
    ]
    return df, f"sort_array(concat({', '.join(rule_exprs)}))"


def _rule_spans_sql(rule: Rule, rule_id: int) -> str:
    """Build the SQL expression for one rule's spans.

    Spark does not return match offsets, so they are derived from a prefix sum of match and gap lengths.
    """
    pattern = literal(rule.pattern)
    matches = f"regexp_extract_all(text, {pattern}, 0)"
    secrets = (
        f"regexp_extract_all(text, {pattern}, {rule.group})"
        if rule.group
        else "matches"
    )
    offset_deltas = f"zip_with(matches, split(text, {pattern}), (matched, gap) -> length(gap) + length(matched))"
    span = f"""named_struct(
        'start', ends[nth] - length(matches[nth]), 'rule', {rule_id}, 'kind', {literal(rule.kind)},
        'secret_start', ends[nth] - length(secret), 'end', ends[nth])"""
    length_filter = f"span.end - span.secret_start >= {rule.min_length}"
    spans = f"filter(transform({secrets}, (secret, nth) -> {span}), span -> {length_filter})"
    spans_with_offsets = _let(spans, ends=_prefix_scan_sql(offset_deltas, "{} + {}"))
    return _let(
        f"IF(size(matches) = 0, array(), {spans_with_offsets})", matches=matches
    )


def _prefix_scan_sql(array_sql: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan. Uses stride doubling, since appending element by element is quadratic."""
    combined = combine_template.format("total", "coalesce(get(totals, at - stride), 0)")
    strides = f"from_json('{[1 << power for power in range(31)]}', 'array<int>')"
    step = f"IF(stride < size(totals), transform(totals, (total, at) -> {combined}), totals)"
    return f"aggregate({strides}, CAST({array_sql} AS array<int>), (totals, stride) -> {step})"


def _let(body: str, **bindings: str) -> str:
    """Wrap the SQL ``body`` in let bindings, each evaluated once. A binding may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
