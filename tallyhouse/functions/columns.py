"""Helpers for accepting a ``Column`` or a column name, as Spark's built-in functions do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def backticked(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks.

    Transformations that touch every column of a table use SQL strings, because each ``Column`` operation
    costs several round trips to the JVM.
    """
    return "`" + name.replace("`", "``") + "`"
