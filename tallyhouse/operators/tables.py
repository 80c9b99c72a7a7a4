"""Table definitions (columns, constraints, keys and defaults) and helpers to conform DataFrames to them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, inline, struct
from pyspark.sql.types import DataType, StructField, StructType

from tallyhouse.functions import cut_padding
from tallyhouse.functions.columns import ColumnOrName, backticked
from tallyhouse.operators.ordering import number_rows


class ColumnMismatch(ValueError):
    """Raised when a DataFrame is missing a required column or has one that is not in the table schema."""


@dataclass(frozen=True)
class Field:
    """A column definition. Nulls satisfy every constraint, and foreign keys cascade on delete."""

    name: str
    type: DataType
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    unique: bool = False
    references: Table | None = None
    defaults_to_load_time: bool = False


@dataclass(frozen=True, repr=False)
class Table:
    """A table definition. The first field is the primary key; a serial key is generated if a batch omits it."""

    name: str
    fields: tuple[Field, ...]
    serial_key: bool = False

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.references]

    @property
    def ancestors(self) -> set[Table]:
        """The tables this table references, directly or transitively."""
        parents = {field.references for field in self.foreign_keys}
        return parents.union(*[parent.ancestors for parent in parents])

    @property
    def depth(self) -> int:
        return 1 + max(
            (field.references.depth for field in self.foreign_keys), default=-1
        )

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]


def group_by_dependency_level(tables: Iterable[Table]) -> list[list[Table]]:
    """Group tables by dependency level, parents first. Tables in the same level are independent of each other."""
    tables = list(tables)
    return [
        [table for table in tables if table.depth == depth]
        for depth in sorted({t.depth for t in tables})
    ]


def with_dependents(
    selected: Iterable[Table], all_tables: Iterable[Table]
) -> list[Table]:
    """Return the selected tables and their transitive dependents, parents first."""
    selected = set(selected)
    affected = [
        table for table in all_tables if table in selected or table.ancestors & selected
    ]
    return sorted(affected, key=lambda table: table.depth)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> None:
    if missing := [name for name in required_columns if name not in df.columns]:
        raise ColumnMismatch(f"{source} lacks the columns {missing}")


def apply_mapping(df: DataFrame, mapping: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select, rename and derive columns from a mapping of target name to source column name or expression."""
    return df.select(
        [
            (
                F.expr(f"{backticked(source)} AS {backticked(target)}")
                if isinstance(source, str)
                else source.alias(target)
            )
            for target, source in mapping.items()
        ]
    )


def with_non_null_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add computed columns and drop rows where any of them is null.

    Spark would push a plain filter below the projection and evaluate every expression twice. Wrapping the
    expressions in a single-row generator prevents that predicate pushdown.
    """
    computed = inline(
        array(struct(*[expr.alias(name) for name, expr in columns.items()]))
    )
    return df.select("*", computed).dropna(subset=list(columns))


def trim_excess_padding(df: DataFrame, table: Table) -> DataFrame:
    """Trim trailing spaces beyond each column's max length. Other overflow is left for validation to catch."""
    limited_fields = [
        field for field in table.fields if field.max_length and field.name in df.columns
    ]
    return df.withColumns(
        {
            field.name: cut_padding(field.name, field.max_length)
            for field in limited_fields
        }
    )


def with_serial_key(df: DataFrame, table: Table, after: int = 0) -> DataFrame:
    """Add the table's serial key if it is missing, numbering rows from ``after + 1`` ordered by all columns."""
    if not table.serial_key or table.key in df.columns:
        return df
    return number_rows(
        df, [asc_nulls_last(name) for name in df.columns], table.key, start=after + 1
    )


def conform_to_schema(df: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Match columns by name, then reorder and cast them to the table schema.

    Missing columns are filled with their default, or null; explicit nulls are preserved. Columns that are
    not in the schema raise ``ColumnMismatch``.
    """
    if unknown := [name for name in df.columns if name not in table.columns]:
        raise ColumnMismatch(f"{table.name} has no columns {unknown}")

    def get_value_sql(field: Field) -> str:
        if field.name in df.columns:
            return backticked(field.name)
        return f"'{load_time.isoformat()}'" if field.defaults_to_load_time else "NULL"

    return df.selectExpr(
        [
            f"CAST({get_value_sql(f)} AS {f.type.simpleString()}) AS {backticked(f.name)}"
            for f in table.fields
        ]
    )
