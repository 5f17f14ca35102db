"""Render Python values as Spark SQL literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date


def literal(value: object) -> str:
    """Render a typed SQL literal. Integers map to bigint, mappings to structs, and lists and tuples to arrays."""
    match value:
        case None:
            return "NULL"
        case bool():
            return "TRUE" if value else "FALSE"
        case int():
            return f"{value}L"
        case float():
            return f"{float(value)!r}D"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            # The brace is escaped because Spark would otherwise expand ${...} as a variable.
            return (
                "'"
                + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
                + "'"
            )
        case Mapping():
            return (
                "named_struct("
                + ", ".join(f"{literal(k)}, {literal(v)}" for k, v in value.items())
                + ")"
            )
        case list() | tuple():
            return "array(" + ", ".join(map(literal, value)) + ")"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def matrix_literal(rows: list[list[float]]) -> str:
    """Render fitted parameters as one JSON constant. Unlike one literal per element, it parses quickly at any size."""
    return f"from_json('{json.dumps(rows)}', 'array<array<double>>')"


def is_one_of(column: str, values: Iterable[object]) -> str:
    """Build an IN predicate, or FALSE if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({column} IN ({in_list}))" if in_list else "FALSE"


def is_between(column: str, lower: object, upper: object) -> str:
    return f"({column} BETWEEN {literal(lower)} AND {literal(upper)})"


def columns_equal(values: Mapping[str, object]) -> str:
    """Build a predicate that checks each column equals its given value."""
    return (
        "("
        + " AND ".join(
            f"{column} = {literal(value)}" for column, value in values.items()
        )
        + ")"
    )


def translate(column: str, mapping: Mapping[object, object]) -> str:
    """Look up the column's value in `mapping`, returning null if the key is missing."""
    entries = ", ".join(
        f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
    )
    return f"try_element_at(map({entries}), {column})"


def quote_identifier(name: str) -> str:
    """Quote an arbitrary string for use as a column name."""
    return "`" + name.replace("`", "``") + "`"
