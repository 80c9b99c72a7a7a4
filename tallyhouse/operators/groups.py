"""Window-style per-group calculations for tables with heavily skewed groups.

``apply_per_group`` runs the same calculation on regular and hot groups separately. Regular groups use
``GroupOperations``, whose window functions need a single shuffle however many steps are chained. The few hot
groups use ``HotGroupOperations``, which computes the same results from pre-aggregated rows and ordered slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.ordering import ScanSpec, scan_in_slices
from tallyhouse.operators.skew import build_hot_key_condition, lookup_join
from tallyhouse.sources.scratch import materialize, materialize_split


class GroupOperations:
    """Window-based operations for groups that each fit in a single task."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition by the group keys so that a finer-grained aggregation and later steps share one shuffle."""
        return df.repartition(*self.keys)

    def with_aggregates(
        self, df: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add aggregates computed over each row's entire group."""
        group_window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {
                name: aggregate.over(group_window)
                for name, aggregate in aggregates.items()
            }
        )

    def with_scan(
        self, df: DataFrame, order_by: Sequence[ColumnOrName], scan: ScanSpec
    ) -> DataFrame:
        """Add the lag, lead, forward-fill and sum columns defined by ``scan``. ``order_by`` must have no ties."""
        ordered_window = Window.partitionBy(*self.keys).orderBy(*order_by)
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                name: lag(value).over(ordered_window)
                for name, value in scan.previous.items()
            }
            | {
                name: lead(value).over(ordered_window)
                for name, value in scan.following.items()
            }
            | {
                name: last(value, ignorenulls=True).over(running_window)
                for name, value in scan.last_seen.items()
            }
            | {
                name: F.sum(value).over(running_window)
                for name, value in scan.running.items()
            }
            | {
                name: F.sum(value).over(full_window)
                for name, value in scan.totals.items()
            }
        )

    def with_sums_up_to(
        self, df: DataFrame, order_by: str, sums: Mapping[str, Column]
    ) -> DataFrame:
        """Add cumulative sums per group, ordered by ``order_by`` and including rows tied with the current row."""
        range_window = Window.partitionBy(*self.keys).orderBy(order_by)
        return df.withColumns(
            {name: F.sum(value).over(range_window) for name, value in sums.items()}
        )

    def with_median(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the exact median of a non-null column. Uses a sort, which can spill, unlike Spark's ``median``."""
        ranked_df = self.with_scan(
            df,
            [value_col],
            ScanSpec(running={"_rank": lit(1)}, totals={"_size": lit(1)}),
        )
        middle_value = when(
            F.abs(2 * col("_rank") - col("_size") - 1) <= 1, col(value_col)
        )
        return self.with_aggregates(ranked_df, {output_col: avg(middle_value)}).drop(
            "_rank", "_size"
        )


class HotGroupOperations(GroupOperations):
    """Equivalent operations for a bounded number of hot groups, each distributed across many tasks."""

    def gathered(self, df: DataFrame) -> DataFrame:
        return df

    def with_aggregates(
        self, df: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        results_df = df.groupBy(*self.keys).agg(
            *[value.alias(name) for name, value in aggregates.items()]
        )
        return self._with_group_results(df, results_df)

    def with_scan(
        self, df: DataFrame, order_by: Sequence[ColumnOrName], scan: ScanSpec
    ) -> DataFrame:
        return scan_in_slices(df, self.keys, order_by, scan)

    def with_sums_up_to(
        self, df: DataFrame, order_by: str, sums: Mapping[str, Column]
    ) -> DataFrame:
        sums_df = df.groupBy(*self.keys, order_by).agg(
            *[F.sum(value).alias(f"_{name}") for name, value in sums.items()]
        )
        running_df = self.with_scan(
            sums_df,
            [order_by],
            ScanSpec(running={name: col(f"_{name}") for name in sums}),
        )
        join_key = struct(*self.keys, order_by).alias("_step")
        return lookup_join(
            df.select("*", join_key), running_df.select(join_key, *sums), "_step"
        ).drop("_step")

    def with_median(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        medians_df = materialize(
            compute_exact_medians(df, self.keys, value_col).withColumnRenamed(
                "median", output_col
            )
        )
        return self._with_group_results(df, medians_df)

    def _with_group_results(self, df: DataFrame, results_df: DataFrame) -> DataFrame:
        """Broadcast join one result row per hot group. The struct join key makes the join null-safe."""
        join_key = struct(*self.keys).alias("_group")
        broadcast_df = broadcast(results_df.select("*", join_key).drop(*self.keys))
        return df.select("*", join_key).join(broadcast_df, "_group").drop("_group")


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupOperations], DataFrame],
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` separately to the regular and hot groups of ``keys``, and union the results.

    ``keys_from`` is a cheaper DataFrame with the same key columns, used to detect hot keys. If any are found,
    ``df`` is materialized once to shared storage and both branches read it from there.
    """
    is_hot = build_hot_key_condition(df if keys_from is None else keys_from, keys)
    if is_hot is None:
        return transform(df, GroupOperations(keys))
    regular_df, hot_df = materialize_split(df, ~is_hot)
    return transform(regular_df, GroupOperations(keys)).unionByName(
        transform(hot_df, HotGroupOperations(keys))
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group with the exact ``median`` of a non-null column, for groups of any size.

    Equal values are counted before the shuffle, and cumulative counts then locate the middle values.
    """
    counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    ranked_df = scan_in_slices(
        counts_df,
        keys,
        [value_col],
        ScanSpec(running={"_last": col("_rows")}, totals={"_size": col("_rows")}),
    )
    rows_before = col("_last") - col("_rows")
    is_middle_value = (2 * col("_last") >= col("_size")) & (
        2 * rows_before <= col("_size")
    )
    return (
        ranked_df.filter(is_middle_value)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
