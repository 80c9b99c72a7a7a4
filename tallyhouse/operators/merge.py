"""Diff and upsert operations for tables that have one row per key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, nullif, struct, when

from tallyhouse.functions import names_where, timestamp_literal

ColumnNormalizers = Mapping[str, Callable[[Column], Column]]


def diff_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    columns: Sequence[str],
    normalizers: ColumnNormalizers | None = None,
) -> DataFrame:
    """Full outer join on ``key``, returning the ``old`` and ``new`` rows as structs along with ``changed_columns``.

    Comparisons are null-safe. Columns in ``normalizers`` are normalized before comparison, for example to compare
    doubles as money. ``changed_columns`` is null unless the key exists on both sides and its values differ.
    """
    normalizers = normalizers or {}
    joined_df = _as_struct(old_df, key, "old").join(
        _as_struct(new_df, key, "new"), key, "full"
    )

    def has_changed(name: str) -> Column:
        before = col("old")[name]
        after = col("new")[name]
        differs = ~before.eqNullSafe(after)
        return (
            differs & ~normalizers[name](before).eqNullSafe(normalizers[name](after))
            if name in normalizers
            else differs
        )

    changed_columns = nullif(
        names_where({name: has_changed(name) for name in columns}), lit("")
    )
    return joined_df.withColumn(
        "changed_columns", when(isnotnull("old") & isnotnull("new"), changed_columns)
    )


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    key: str,
    load_time: datetime,
    normalizers: ColumnNormalizers | None = None,
) -> DataFrame:
    """Upsert a batch into the target and add an ``action`` column: inserted, updated or kept.

    ``created_at`` is set on insert and ``updated_at`` only on insert or an actual change, so merging
    the same batch again is idempotent.
    """
    value_columns = [name for name in batch_df.columns if name != key]
    is_insert = isnull("old")
    should_write = is_insert | isnotnull("changed_columns")
    load_timestamp = timestamp_literal(load_time)

    def merge_column(name: str) -> Column:
        if name == key:
            return col(key)
        update_rules = {
            "created_at": (is_insert, load_timestamp),
            "updated_at": (should_write, load_timestamp),
        }
        if name in value_columns:
            update_rules[name] = should_write, col("new")[name].cast(
                target_df.schema[name].dataType
            )
        old_value = col("old")[name]
        return (
            when(*update_rules[name]).otherwise(old_value)
            if name in update_rules
            else old_value
        ).alias(name)

    action = when(is_insert, "inserted").when(should_write, "updated").otherwise("kept")
    return diff_by_key(target_df, batch_df, key, value_columns, normalizers).select(
        *map(merge_column, target_df.columns), action.alias("action")
    )


def _as_struct(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.select(
        key, struct(*[column for column in df.columns if column != key]).alias(alias)
    )
