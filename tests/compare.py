"""Helpers for comparing results against SQL specs and brute-force reference implementations, ignoring row order."""

from __future__ import annotations

import math
from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.sql_specs import load_sql_spec


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the snapshot."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    return connect_duckdb(data_dir).sql(statement).to_arrow_table()


def collect_sorted_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples. Float columns come last in the sort key because they may differ slightly."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    sort_indices = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in sort_indices])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        df.toArrow() if isinstance(df, DataFrame) else df for df in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_matches_spec(
    result: DataFrame | pa.Table, job_name: str, data_dir: str
) -> None:
    assert_same_rows(result, run_sql(data_dir, load_sql_spec(job_name)))


def reference_connected_components(edges) -> dict:
    """Map each non-root node to its root, the smallest node in its connected component, using depth-first search."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return {node: root for node, root in roots.items() if node != root}


def _sort_key(value) -> tuple:
    return (0,) if value is None else (2,) if value != value else (1, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
