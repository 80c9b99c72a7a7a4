"""Deterministic deduplication to one row per key.

These functions use aggregations, so each task reduces a key to one row before the shuffle. They also support streaming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tallyhouse.functions.columns import backticked


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` with nulls last. The remaining columns break ties.

    If ``count_as`` is set, add a column of that name with the number of input rows for the key.
    """
    return _select_row_per_key(
        df, keys, order_by, "min(struct({}))", "isnull({0}), {0}", count_as
    )


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key, sorted by ``order_by`` with nulls first. The remaining columns break ties."""
    return _select_row_per_key(df, keys, order_by, "max(struct({}))", "{0}")


def deduplicate_with_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return the distinct rows with their occurrence counts. Nulls compare as equal."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_template: str,
    sort_template: str,
    count_as: str | None = None,
) -> DataFrame:
    """Select one row per key by applying ``agg_template`` to a struct of the row.

    The struct starts with the ``order_by`` columns, each formatted with ``sort_template``, followed by the rest.
    """
    fields = [sort_template.format(backticked(name)) for name in order_by]
    fields += [
        backticked(name)
        for name in df.columns
        if name not in keys and name not in order_by
    ]
    row_expr = agg_template.format(", ".join(fields))
    aggregated_df = df.groupBy(*keys).agg(
        expr(f"{row_expr} AS _row"), expr("count(*) AS _rows")
    )
    columns = [
        ("" if name in keys else "_row.") + backticked(name) for name in df.columns
    ]
    return aggregated_df.selectExpr(
        columns + ([f"_rows AS {backticked(count_as)}"] if count_as else [])
    )
