"""Helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


def columns(
    expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> list[Column]:
    """Build aliased columns from ``name=expression`` pairs, for ``select`` and ``agg``."""
    return [
        expr(f"{sql} AS `{name}`")
        for name, sql in {**(expressions or {}), **named_exprs}.items()
    ]


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Datetimes use ``TIMESTAMP_NTZ``, as everywhere in this library."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int():
            return f"{value}L"
        case float():
            return f"double('{value!r}')"
        case str():
            return (
                "'"
                + value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("$", "\\u0024")
                + "'"
            )
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case timedelta():
            return f"INTERVAL '{value.total_seconds():.6f}' SECOND"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def sql_literals(values: Iterable[object]) -> str:
    """Format values as comma-separated literals, for ``IN`` lists and function arguments."""
    return ", ".join(map(literal, values))


def literal_at_index(values: Iterable[object], index: str) -> str:
    """Look up an element in a short list of Python values by a zero-based ``index`` expression."""
    return f"get(array({sql_literals(values)}), {index})"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression from ``(condition, result)`` pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END"


def stack(rows: Iterable[Iterable[str]], *column_names: str) -> str:
    """Build a ``stack`` generator that expands each input row into ``rows``, aliased as ``column_names``."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(column_names)})"


def posexplode_columns(column_names: Iterable[str]) -> str:
    """Build a generator that unpivots numeric columns into rows of ``place`` (zero-based index) and ``value``."""
    return f"posexplode(array({', '.join(f'double(`{name}`)' for name in column_names)})) AS (place, value)"
