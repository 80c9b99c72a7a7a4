"""Reference implementations of the jobs in DuckDB SQL, used by tests to verify results.

Each ``<job>.sql`` file is located next to the job's code and reads the snapshot tables by name. Two macros keep
the queries short: ``@name`` references ``name.sql`` as a CTE, and ``@name(column)`` inlines the expression
in ``functions/name.sql`` with the column substituted for ``$1``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_MACRO_PATTERN = re.compile(r"@(\w+)(?:\(([\w.]+)\))?")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(name: str) -> bool:
    return name in _files()


def load_sql_spec(name: str) -> str:
    """Return the job's reference query as a self-contained statement with all macros expanded."""
    ctes: dict[str, str] = {}
    body = _expand_macros(_read_sql(name), ctes)
    if not ctes:
        return body
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{body}\n)"


def _read_sql(name: str) -> str:
    return "\n".join(
        line
        for line in _files()[name].read_text().splitlines()
        if not line.startswith("--")
    )


def _expand_macros(sql: str, ctes: dict[str, str]) -> str:
    def expand_match(match: re.Match) -> str:
        name, column = match.groups()
        if column:
            return (
                "(" + _expand_macros(_read_sql(name).replace("$1", column), ctes) + ")"
            )
        if name not in ctes:
            ctes[name] = _expand_macros(_read_sql(name), ctes)
        return name

    return _MACRO_PATTERN.sub(expand_match, sql)
