"""Helpers for running each query's reference SQL in DuckDB and comparing result tables."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa

from notevigil.queries import specification
from notevigil.sources.schemas import SCHEMAS


class Database:
    """DuckDB database over a data directory. Each statement is materialized once as a table."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect(config={"threads": 4, "temp_directory": ""})
        for table in SCHEMAS:
            self.connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        self._kept: set[str] = set()

    def result(self, name: str) -> pa.Table:
        """Return the result of the named query's reference SQL."""
        if "-- replaces:" in specification.read_statement(name):
            return self.select(specification.get_query_sql(name))
        return self.select(f"FROM {name}", name)

    def select(self, sql: str, *dependencies: str) -> pa.Table:
        """Run SQL against the input tables and the statements named in `dependencies`."""
        for name, statement in specification.resolve_dependencies(
            f"-- uses: {', '.join(dependencies)}"
        ).items():
            if name not in self._kept:
                self.connection.execute(f"CREATE TABLE {name} AS\n{statement}")
                self._kept.add(name)
        return self.connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = [
        f.name
        for f in table.schema
        if not (pa.types.is_nested(f.type) or f.type == "double")
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, in any row order. Doubles may differ in the ninth decimal."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for i, values in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            if values[0] != values[1] and not _is_close(*values):
                assert (
                    actual.slice(i, 1).to_pylist() == expected.slice(i, 1).to_pylist()
                ), name
