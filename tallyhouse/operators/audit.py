"""Data profiling: counts, ranges and frequencies. Each profile scans its table once, regardless of column count."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions import MONEY
from tallyhouse.functions.columns import ColumnOrName, as_column


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_metrics(reports: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Combine partial metric reports into one row per key. Missing metrics default to 0."""
    unioned_df = union_by_name(reports)
    metric_columns = [name for name in unioned_df.columns if name not in keys]
    return unioned_df.groupBy(*keys).agg(
        *[coalesce(F.max(name), lit(0)).alias(name) for name in metric_columns]
    )


def aggregate_measures(
    df: DataFrame, label: str, measures: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per entry of ``measures``, with its name in the ``label`` column and one column per aggregate."""
    entries = [
        struct(
            lit(name).alias(label),
            *[value.alias(column) for column, value in aggregates.items()],
        )
        for name, aggregates in measures.items()
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def count_table_rows(
    tables: Mapping[str, DataFrame], label: str = "table_name", name: str = "row_count"
) -> DataFrame:
    return union_by_name(
        df.agg(lit(table).alias(label), count("*").alias(name))
        for table, df in tables.items()
    )


def value_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``row_count`` per ``column_name`` and ``value``, including nulls. The columns must share a type."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count")
    )


def pad_value_counts(counts_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a placeholder row per column so that per-column summaries cover every column, even for empty input."""
    names_df = counts_df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return counts_df.unionByName(names_df, allowMissingColumns=True)


def most_frequent_value(value: ColumnOrName, condition: Column) -> Column:
    """Aggregate value counts to the most frequent value matching ``condition``. Ties go to the first in byte order."""
    sort_key = struct(
        (-col("row_count")).alias("rank"), as_column(value).alias("value")
    )
    return F.min(when(condition, sort_key))["value"]


def count_rows_where(condition: Column) -> Column:
    """Aggregate value counts to the number of rows whose value matches ``condition``."""
    return coalesce(F.sum(when(condition, col("row_count"))), lit(0))


def compute_column_ranges(
    df: DataFrame, numbers: Iterable[str] = (), dates: Iterable[str] = ()
) -> DataFrame:
    """Return non-null and null counts and the minimum and maximum number or date per ``column_name``."""

    def build_measures(name: str, kind: str) -> dict[str, Column]:
        def build_bound(agg_func, expected_kind: str, type_name: str) -> Column:
            return (agg_func(name) if kind == expected_kind else lit(None)).cast(
                type_name
            )

        return {
            "filled_rows": count(name),
            "null_rows": count("*") - count(name),
            "min_number": build_bound(F.min, "number", MONEY),
            "max_number": build_bound(F.max, "number", MONEY),
            "min_date": build_bound(F.min, "date", "date"),
            "max_date": build_bound(F.max, "date", "date"),
        }

    kinds = dict.fromkeys(numbers, "number") | dict.fromkeys(dates, "date")
    return aggregate_measures(
        df,
        "column_name",
        {name: build_measures(name, kind) for name, kind in kinds.items()},
    )


def count_rule_outcomes(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count passed, failed and skipped rows per ``rule_name``. A row is skipped if the rule evaluates to null."""
    outcomes = {
        name: {
            "passed_rows": count_if(rule),
            "failed_rows": count_if(~rule),
            "skipped_rows": count_if(rule.isNull()),
        }
        for name, rule in rules.items()
    }
    return aggregate_measures(df, "rule_name", outcomes)
