"""Literals, identifiers and local bindings for SQL expressions."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit

_NEEDS_ESCAPE = re.compile(r"[\\'$\x00-\x1f]")


def literal(value: str | int | float | Mapping | Iterable) -> str:
    """Format a Python value as a SQL literal. Strings are escaped, so they may come from data."""
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, Mapping):
        return f"map({', '.join(literal(part) for entry in value.items() for part in entry)})"
    return f"array({', '.join(literal(item) for item in value)})"


def constant(value: list | dict, data_type: str) -> Column:
    """Return a nested value as a single constant, which is cheap to plan regardless of size."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, evaluating `value` only once.

    A separate column is not enough: Catalyst inlines a column that is referenced once, and inside
    a lambda it is then re-evaluated for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
