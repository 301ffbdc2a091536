"""A trigram inverted index that prefilters candidate documents for regex search (Cox, 2012)."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from re import _parser

from pyspark.sql import DataFrame

from buyerscope.functions.sql import all_of, literal, named_columns

# Conjunctive normal form (CNF): a text must contain a trigram from every clause. An empty query matches all texts.
Query = list[frozenset[str]]

# Rows with colliding keys share postings, which can only add false positives.
DOCUMENT_KEY = "xxhash64(doc_id, text)"

# Larger character classes are treated as wildcards, since their trigrams occur in most texts.
_MAX_CLASS = 8
_MAX_EXPANSIONS = 64
_WINDOW_BYTES = 4_096


def trigram_query(pattern: str) -> Query:
    """Return clauses that every lowercased match of ``pattern`` satisfies. Java-only syntax yields no clauses."""
    # Python and Java parse nested character classes, class intersections and \v differently.
    if re.search(r"\[(?:\\.|[^\]\\])*\[|&&|\\v", pattern):
        return []
    try:
        return list(dict.fromkeys(_sequence_clauses(_parser.parse(pattern))))
    except re.error:
        return []


def build_index(
    documents: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Build (``trigram``, ``doc_key``) postings from the full lowercased texts, optionally limited to ``trigrams``.

    A trigram is three bytes. A full index can be persisted and reused with any future rules.
    """
    stop_and_step = f"greatest(length(bytes) - 2, 1), {_WINDOW_BYTES}"
    windows = f"transform(sequence(1, {stop_and_step}), at -> substring(bytes, at, {_WINDOW_BYTES + 2}))"
    postings = (
        documents.selectExpr(
            f"{DOCUMENT_KEY} AS doc_key", "explode(array(binary(lower(text)))) AS bytes"
        )
        .selectExpr("doc_key", f"explode({windows}) AS bytes")
        .selectExpr(
            "doc_key",
            "bytes",
            "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS at",
        )
        .selectExpr("substring(bytes, at, 3) AS trigram", "doc_key")
    )
    return (
        postings.filter("length(trigram) = 3").distinct()
        if trigrams is None
        else _filter_postings(postings, trigrams)
    )


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``doc_key`` and ``fulfils`` (one boolean per query) for each document matching at least one query.

    Postings are intersected as bitmasks with one bit per clause, allowing partial aggregation before the shuffle.
    """
    clauses = list(dict.fromkeys(clause for query in queries for clause in query))
    bits = [
        f"IF({_trigram_predicate(clause)}, {1 << i % 63}L, 0L)"
        for i, clause in enumerate(clauses)
    ]
    masks = {
        f"bits_{i // 63}": f"bit_or({' | '.join(bits[i : i + 63])})"
        for i in range(0, len(bits), 63)
    }
    clause_predicates = {
        clause: f"bits_{i // 63} & {1 << i % 63}L != 0"
        for i, clause in enumerate(clauses)
    }
    predicates = [
        all_of(clause_predicates[clause] for clause in query) for query in queries
    ]
    doc_masks = (
        _filter_postings(index, frozenset().union(*clauses))
        .groupBy("doc_key")
        .agg(*named_columns(**masks))
    )
    return doc_masks.filter(" OR ".join(predicates)).selectExpr(
        "doc_key", f"array({', '.join(predicates)}) AS fulfils"
    )


def _filter_postings(postings: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    return postings.filter(_trigram_predicate(trigrams))


def _trigram_predicate(trigrams: Iterable[str]) -> str:
    """Build an IN predicate. Casts to string because Spark uses a hash set for strings but a tree for binary."""
    return f"string(trigram) IN ({', '.join(map(literal, sorted(trigrams)))})"


def _sequence_clauses(nodes: Iterable) -> Query:
    """Build clauses by expanding regex nodes into literals, restarting wherever expansion fails or grows too large."""
    clauses, literals = [], {""}
    for node in nodes:
        expansions = _expand_literals(node)
        if (
            expansions is not None
            and len(literals) * len(expansions) <= _MAX_EXPANSIONS
        ):
            literals = {prefix + suffix for prefix in literals for suffix in expansions}
        else:
            clauses += _any_of([_trigram_clauses(text) for text in literals]) + (
                [] if expansions else _inner_clauses(node)
            )
            literals = expansions or {""}
    return clauses + _any_of([_trigram_clauses(text) for text in literals])


def _inner_clauses(node: tuple) -> Query:
    opcode, value = node
    if opcode is _parser.SUBPATTERN:
        return _sequence_clauses(value[-1])
    if opcode is _parser.BRANCH:
        return _any_of([_sequence_clauses(branch) for branch in value[1]])
    if opcode in (_parser.MAX_REPEAT, _parser.MIN_REPEAT, _parser.POSSESSIVE_REPEAT):
        return _sequence_clauses(list(value[2]) * min(value[0], 3))
    return []


def _expand_literals(*nodes: tuple) -> set[str] | None:
    """Return all lowercase ASCII strings the node sequence can match, or None if they are unknown or too many."""
    expansions = {""}
    for opcode, value in nodes:
        if opcode is _parser.LITERAL and value < 128:
            branches = [{chr(value).lower()}]
        elif opcode is _parser.IN and len(value) <= _MAX_CLASS:
            branches = [_expand_literals(member) for member in value]
        elif opcode is _parser.SUBPATTERN:
            branches = [_expand_literals(*value[-1])]
        elif opcode is _parser.BRANCH:
            branches = [_expand_literals(*branch) for branch in value[1]]
        elif opcode in (_parser.MAX_REPEAT, _parser.MIN_REPEAT) and value[1] <= 3:
            branches = [
                _expand_literals(*list(value[2]) * repeats)
                for repeats in range(value[0], value[1] + 1)
            ]
        else:
            return None
        if (
            None in branches
            or len(expansions) * sum(map(len, branches)) > _MAX_EXPANSIONS
        ):
            return None
        expansions = {
            prefix + suffix
            for prefix in expansions
            for branch in branches
            for suffix in branch
        }
    return expansions


def _trigram_clauses(text: str) -> Query:
    return [frozenset([text[i : i + 3]]) for i in range(len(text) - 2)]


def _any_of(queries: Sequence[Query]) -> Query:
    """Return a query that matches whenever any of ``queries`` does.

    Each output clause is the union of one clause from each query, and every input clause is used at least once.
    """
    if not all(queries):
        return []
    max_clauses = max(map(len, queries))
    return [
        frozenset().union(*(query[i % len(query)] for query in queries))
        for i in range(max_clauses)
    ]
