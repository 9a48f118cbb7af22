"""Reference SQL for each query, used to validate results with DuckDB.

Each `.sql` file contains one SELECT over the input tables. A `-- uses: a, b` directive declares the
other files it reads as tables. A `-- replaces: a with b` directive substitutes `b` for `a` in all
dependencies, so the same logic can be applied to different notes or chunks.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def is_specified(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return name in _SQL_FILES


def read_statement(name: str) -> str:
    """Return the contents of the named SQL file."""
    return _SQL_FILES[name].read_text(encoding="utf-8")


def resolve_dependencies(sql: str) -> dict[str, str]:
    """Map each direct or transitive dependency of `sql` to its statement, in topological order."""
    replacements = dict(
        re.findall(r"^-- replaces: (\w+) with (\w+)$", sql, re.MULTILINE)
    )
    resolved: dict[str, str] = {}

    def add_dependencies(statement: str) -> None:
        for name in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses: (.*)", statement, re.MULTILINE))
        ):
            if name not in resolved:
                dependency_sql = read_statement(replacements.get(name, name))
                add_dependencies(dependency_sql)
                resolved[name] = dependency_sql

    add_dependencies(sql)
    return resolved


def inline_dependencies(sql: str) -> str:
    """Inline the dependencies of `sql` as CTEs so that it reads only the input tables."""
    ctes = [
        f"{name} AS (\n{body})"
        for name, body in {**resolve_dependencies(sql), "result": sql}.items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"


def get_query_sql(name: str) -> str:
    """Return the standalone SQL statement for the named query."""
    return inline_dependencies(read_statement(name))
