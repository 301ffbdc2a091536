"""Helpers for building Spark SQL expression strings.

Large expressions, such as distances to cluster centers, are built as strings because Spark parses a string in a single
call, whereas every ``Column`` operator requires a separate round trip from Python to the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: float | int | str | date | Iterable) -> str:
    """Format a Python value as a SQL literal. Floats become bit-exact doubles, and sequences become arrays."""
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"array({', '.join(map(literal, value))})"


def named_columns(**expressions: str) -> list[Column]:
    """Build columns from SQL expressions, using each keyword as the alias."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def all_of(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with ``AND``."""
    return " AND ".join(f"({condition})" for condition in conditions)


def first_match(branches: Iterable[tuple[str, str | int]]) -> str:
    """Build a ``CASE`` expression that returns the value for the first true condition, or null if none match."""
    cases = " ".join(f"WHEN {condition} THEN {value}" for condition, value in branches)
    return f"CASE {cases} END" if cases else "NULL"


def is_finite(value: str) -> str:
    """Build a predicate that is false for null, NaN and +/-infinity. Spark orders NaN above infinity."""
    return f"coalesce(abs(double({value})) < double('inf'), false)"


def share_of(value: str, *within: str) -> str:
    """Return SQL that divides ``value`` by its window sum, partitioned by ``within``. Use on aggregated tables."""
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    return f"try_divide({value}, sum({value}) OVER ({partition_clause}))"
