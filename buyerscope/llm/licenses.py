"""Detect license names and notices in pure Spark SQL, using a positional index of their rarest words.

One pass over the corpus computes the inverse document frequency (IDF) of each template word. Each template is then
indexed by the two highest-IDF words of its rarest key phrase, with their positions. Occurrences of those words in a
document are looked up in the index, and each posting votes for a start position for its template. Key phrases are
verified wherever all of a template's postings agree. The index is embedded in the query plan, so no text is shuffled.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from buyerscope.functions.sql import literal
from buyerscope.llm.frames import evaluate_once
from buyerscope.llm.license_templates import TEMPLATES, WORD_PATTERN, Template

# Replace the Kelvin sign first: it is the only non-ASCII character that lower() maps to a plain ASCII letter.
_WORDS_SQL = f"regexp_extract_all(lower(replace(coalesce(text, ''), '\u212a', '\ufffd')), {literal(WORD_PATTERN)}, 0)"

_POSTINGS_PER_TEMPLATE = 2
_INDEX_SCHEMA = "map<string, array<struct<template: int, shift: int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string,
    postings: int,
    parts: array<struct<shift: int, word: string, weight: double>>,
    keys: array<struct<shift: int, phrase: array<string>>>>>"""


def compute_idf(documents: DataFrame, vocabulary: Iterable[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each word in ``vocabulary``. A word that appears in every document has IDF 1."""
    vocabulary = sorted(set(vocabulary))
    # The empty string is never a word, so use it as a sentinel to count documents in the same pass.
    terms_sql = f"array_append(array_distinct(filter({_WORDS_SQL}, word -> {_sql_in('word', vocabulary)})), '')"
    doc_freqs = dict(
        documents.selectExpr(f"explode({terms_sql}) AS word")
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_score: float = 0.5,
    slop: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` for every row, without validating ids or deduplicating.

    Matches are in text order and may overlap. Each has a ``start`` (the zero-based word offset of its rarest key
    phrase), a ``template`` index, a ``label`` and a ``score``: the IDF-weighted fraction of the template's words found
    within ``slop`` words of their expected position. Every key phrase must also appear contiguously within that
    distance. Matching ignores case and ASCII punctuation. Null or empty text has no words and no matches. Other columns
    are ignored.
    """
    if not templates:
        raise ValueError("there must be at least one template")
    idf = compute_idf(
        documents, (word for template in templates for word in template.words)
    )
    postings, metadata = defaultdict(list), []
    for template_id, template in enumerate(templates):
        anchor, indexed_positions = _select_index_terms(template, idf)
        for position in indexed_positions:
            postings[template.words[position]].append(
                {"template": template_id, "shift": position - anchor.start}
            )
        metadata.append(
            _template_metadata(template, idf, anchor.start, len(indexed_positions))
        )
    postings_sql = f"{_nested_literal(postings, _INDEX_SCHEMA)}[words[hit]]"
    template_sql = f"{_nested_literal(metadata, _TEMPLATES_SCHEMA)}[place.template]"

    def has_phrase(phrase: str, shift: str) -> str:
        offset_sql = f"place.start + {shift} + drift"
        predicate = f"{offset_sql} >= 0 AND slice(words, {offset_sql} + 1, size({phrase})) = {phrase}"
        return f"exists(sequence({-slop}, {slop}), drift -> {predicate})"

    add_weight_sql = (
        f"total + IF({has_phrase('array(part.word)', 'part.shift')}, part.weight, 0D)"
    )
    score_sql = f"aggregate({template_sql}.parts, 0D, (total, part) -> {add_weight_sql}, total -> least(round(total, 9), 1D))"
    match_sql = f"struct(place.start AS start, place.template AS template, {template_sql}.label AS label, {score_sql} AS score)"
    vote_sql = "struct(hit - posting.shift AS start, posting.template AS template)"
    return evaluate_once(
        documents.select("doc_id", "text"),
        words=_WORDS_SQL,
        hits=f"filter(transform(words, (word, at) -> IF({_sql_in('word', postings)}, at, -1)), at -> at >= 0)",
        votes=f"sort_array(flatten(transform(hits, hit -> transform({postings_sql}, posting -> {vote_sql}))))",
        agreed=f"filter(votes, (place, at) -> place <=> get(votes, at + {template_sql}.postings - 1))",
        verified=f"filter(agreed, place -> forall({template_sql}.keys, key -> {has_phrase('key.phrase', 'key.shift')}))",
        matches=f"filter(transform(verified, place -> {match_sql}), found -> found.score >= {literal(float(min_score))})",
    ).selectExpr("doc_id", "bigint(size(words)) AS n_words", "matches")


def _select_index_terms(
    template: Template, idf: Mapping[str, float]
) -> tuple[range, list[int]]:
    """Return the rarest key phrase and the word positions to index. Every match has these words, so none is missed."""

    def get_idf(position: int) -> float:
        return idf[template.words[position]]

    candidates = [
        (span, sorted(span, key=get_idf, reverse=True)[:_POSTINGS_PER_TEMPLATE])
        for span in template.key_phrases
    ]
    return max(candidates, key=lambda candidate: sum(map(get_idf, candidate[1])))


def _template_metadata(
    template: Template, idf: Mapping[str, float], origin: int, n_postings: int
) -> dict:
    """Build the metadata used to verify and score a template, with positions relative to ``origin``."""
    words = template.words
    total_idf = sum(idf[word] for word in template.words)
    return {
        "label": template.label,
        "postings": n_postings,
        "parts": [
            dict(shift=i, word=word, weight=idf[word] / total_idf)
            for i, word in enumerate(words, -origin)
        ],
        "keys": [
            dict(shift=span.start - origin, phrase=words[span.start : span.stop])
            for span in template.key_phrases
        ],
    }


def _nested_literal(value: list | dict, schema: str) -> str:
    """Render a nested value as SQL. Catalyst constant-folds ``from_json`` far faster than nested constructors."""
    return f"from_json({literal(json.dumps(value))}, {literal(schema)})"


def _sql_in(expression: str, words: Iterable[str]) -> str:
    return f"{expression} IN ({', '.join(map(literal, words))})"
