"""Validate key, domain, length and foreign key constraints, which file storage does not enforce.

Each check reduces a table to its violating values before joining them back, so the input rows
are shuffled only if the violations are too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when, xxhash64

from tallyhouse.functions import exceeds, names_where
from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.operators.groups import GroupOperations, apply_per_group
from tallyhouse.operators.skew import lookup_join, measured
from tallyhouse.operators.tables import Table, group_by_dependency_level
from tallyhouse.parallel import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import fits_broadcast

REASONS_COLUMN = "reasons"


def find_duplicate_values(df: DataFrame, column: str, *aggregates: Column) -> DataFrame:
    """Return the non-null values that occur more than once, with ``row_count`` and any extra aggregates."""
    counts_df = (
        df.filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("row_count"), *aggregates)
    )
    return counts_df.filter(col("row_count") > 1)


def deduplicate_and_flag_conflicts(
    df: DataFrame, key: str, count_col: str, conflict_col: str
) -> DataFrame:
    """Remove exact duplicates and flag distinct rows that share a non-null key.

    ``count_col`` holds each row's occurrence count and ``conflict_col`` the flag. One shuffle by key computes
    both. Rows with a null key are salted with a hash of their content, and hot keys are processed separately.
    """

    def flag_conflicts(subset_df: DataFrame, ops: GroupOperations) -> DataFrame:
        deduped_df = ops.with_aggregates(
            deduplicate_with_counts(ops.gathered(subset_df), count_col),
            {conflict_col: count(key)},
        )
        return deduped_df.withColumn(conflict_col, col(conflict_col) > 1)

    salted_df = df.withColumn("_spread", when(isnull(key), xxhash64(*df.columns)))
    return apply_per_group(salted_df, [key, "_spread"], flag_conflicts).drop("_spread")


def find_disallowed_values(
    df: DataFrame, column: str, allowed: Sequence[str]
) -> DataFrame:
    """Return the non-null values that are not in ``allowed``, with ``row_count``."""
    return (
        df.filter(~col(column).isin(*allowed))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )


def find_missing_references(
    child_df: DataFrame, column: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the non-null values of ``column`` with no matching key in ``parent_df``, with ``row_count``."""
    counts_df = (
        child_df.filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    return counts_df.join(parent_df.select(col(key).alias(column)), column, "left_anti")


@dataclass(frozen=True)
class _ConstraintCheck:
    """A row-level check. ``fails`` may use columns from ``offenders``, whose first column is the join key."""

    reason: str
    fails: Column
    offenders: DataFrame | None = None

    @classmethod
    def among(cls, reason: str, values_df: DataFrame) -> _ConstraintCheck:
        """Build a check that fails rows matching any value in the first column of ``values_df``."""
        return cls(
            reason,
            col(f"_{reason}"),
            values_df.select(values_df.columns[0], lit(True).alias(f"_{reason}")),
        )


def with_rejection_reasons(
    df: DataFrame,
    table: Table,
    parent_dfs: Mapping[Table, DataFrame],
    *,
    first_value_wins: bool = True,
    key_is_repeated: Column | None = None,
) -> DataFrame:
    """Add a ``reasons`` column listing the constraints each row violates, or an empty string for a valid row.

    All rows with a duplicate primary key are rejected. Among duplicates in a unique column, the row with
    the smallest key passes if ``first_value_wins``. If the input was just grouped by key, pass a
    ``key_is_repeated`` condition to skip the search for duplicate keys.
    """
    checks = [_ConstraintCheck(f"null_{table.key}", isnull(table.key))]
    if key_is_repeated is None:
        checks.append(
            _ConstraintCheck.among(
                f"repeated_{table.key}", find_duplicate_values(df, table.key)
            )
        )
    else:
        checks.append(_ConstraintCheck(f"repeated_{table.key}", key_is_repeated))
    for field in table.fields:
        name = field.name
        if field.max_length:
            checks.append(
                _ConstraintCheck(f"long_{name}", exceeds(name, field.max_length))
            )
        if field.allowed:
            checks.append(
                _ConstraintCheck(f"invalid_{name}", ~col(name).isin(*field.allowed))
            )
        if field.unique and first_value_wins:
            min_keys_df = find_duplicate_values(
                df, name, F.min(table.key).alias(f"_owner_{name}")
            ).drop("row_count")
            checks.append(
                _ConstraintCheck(
                    f"repeated_{name}",
                    col(f"_owner_{name}") != col(table.key),
                    min_keys_df,
                )
            )
        elif field.unique:
            checks.append(
                _ConstraintCheck.among(
                    f"repeated_{name}", find_duplicate_values(df, name)
                )
            )
        if field.references:
            missing_refs_df = find_missing_references(
                df, name, parent_dfs[field.references], field.references.key
            )
            checks.append(_ConstraintCheck.among(f"unknown_{name}", missing_refs_df))

    violation_dfs = run_concurrently(
        df.sparkSession,
        measured,
        [c.offenders for c in checks if c.offenders is not None],
    )
    joined_df = df
    for violation_df in violation_dfs:
        joined_df = lookup_join(
            joined_df, violation_df, violation_df.columns[0], keys_from=df
        )
    checked_df = joined_df.select(
        *df.columns,
        names_where({c.reason: c.fails for c in checks}).alias(REASONS_COLUMN),
    )
    # Callers read valid and invalid rows separately, so materialize to avoid running a shuffle join twice.
    return (
        checked_df
        if all(map(fits_broadcast, violation_dfs))
        else materialize(checked_df)
    )


def filter_valid_rows(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(f"{REASONS_COLUMN} = ''").drop(REASONS_COLUMN)


def faulty_rows(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(f"{REASONS_COLUMN} <> ''")


def cascade_delete(
    tables: Mapping[Table, DataFrame], keys_to_delete: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Return the remaining rows of each affected table after a cascading delete of ``keys_to_delete``.

    Deletes cascade only from existing rows, so foreign keys that were already null or dangling delete nothing.
    """
    referenced_tables = {
        field.references for table in tables for field in table.foreign_keys
    }
    deleted_keys: dict[Table, DataFrame] = {}
    remaining_dfs: dict[Table, DataFrame] = {}
    for table in (
        table for level in group_by_dependency_level(tables) for table in level
    ):
        df = tables[table]
        delete_filters = [
            (field.name, deleted_keys[field.references])
            for field in table.foreign_keys
            if field.references in deleted_keys
        ]
        if table in keys_to_delete:
            delete_filters.append(
                (
                    table.key,
                    measured(keys_to_delete[table].select(table.key).distinct()),
                )
            )
        if not delete_filters:
            continue
        remaining_df, deleted_keys_df = df, None
        for column, keys_df in delete_filters:
            keys_df = keys_df.toDF(column)
            remaining_df = lookup_join(
                remaining_df, keys_df, column, "left_anti", keys_from=df
            )
            if table in referenced_tables:
                matched_df = lookup_join(df, keys_df, column, "left_semi").select(
                    table.key
                )
                deleted_keys_df = (
                    matched_df
                    if deleted_keys_df is None
                    else deleted_keys_df.union(matched_df).distinct()
                )
        remaining_dfs[table] = remaining_df.select(*df.columns)
        if deleted_keys_df is not None:
            deleted_keys[table] = measured(deleted_keys_df)
    return remaining_dfs
