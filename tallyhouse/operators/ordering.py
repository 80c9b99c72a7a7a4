"""Distributed row numbering, lag/lead and running sums for sequences too large for a single task.

A window function needs an entire group in one task. This module range-partitions the rows into ordered slices
instead. Each slice is processed independently, and values carried over from other slices come from a summary
with one row per slice. The summaries are scanned recursively, so the final task sees at most one row per partition.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    get,
    getbit,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
)

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.sources.scratch import materialize

# Scans use slices of 2^14 rows: small enough to distribute evenly, and large enough to keep the summary small.
SLICE_BITS = 14
# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID above them.
PARTITION_BITS = 33


@dataclass(frozen=True)
class ScanSpec:
    """Columns to compute over an ordered group. Each field maps output column names to input expressions.

    ``previous`` is a lag, ``following`` a lead, ``last_seen`` the last non-null value up to the current row,
    ``running`` a cumulative sum, and ``totals`` the sum over the entire group.
    """

    previous: Mapping[str, Column] = field(default_factory=dict)
    following: Mapping[str, Column] = field(default_factory=dict)
    last_seen: Mapping[str, Column] = field(default_factory=dict)
    running: Mapping[str, Column] = field(default_factory=dict)
    totals: Mapping[str, Column] = field(default_factory=dict)


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from ``start``. Ties in ``order_by`` are broken arbitrarily."""
    positioned_df = _with_positions(df, order_by)
    partition_id = shiftright("_position", PARTITION_BITS)
    # Collects only one count per shuffle partition.
    partition_sizes = dict(positioned_df.groupBy(partition_id).count().collect())
    offsets = itertools.accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    offset_array = F.expr(
        "array(" + ", ".join(f"{offset}L" for offset in offsets) + ")"
    )
    row_index = col("_position").bitwiseAND((1 << PARTITION_BITS) - 1)
    return positioned_df.withColumn(
        name, get(offset_array, partition_id.cast("int")) + row_index
    ).drop("_position")


def scan_in_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], scan: ScanSpec
) -> DataFrame:
    """Add the columns defined by ``scan`` per group of ``keys``, or over all rows if ``keys`` is empty.

    Rows that tie on ``order_by`` land in one task in arbitrary order, so the ordering should have few or no ties.
    """
    group_key = struct(*keys) if keys else lit(0)
    positioned_df = _with_positions(
        df.withColumn("_group", group_key), [*keys, *order_by]
    )
    return _scan_groups(
        positioned_df,
        scan,
        [SLICE_BITS, PARTITION_BITS - SLICE_BITS],
        df.columns,
        with_own_row=True,
    )


def _scan_groups(
    df: DataFrame,
    scan: ScanSpec,
    level_bits: Sequence[int],
    keep_columns: Sequence[str],
    with_own_row: bool,
) -> DataFrame:
    """Scan each ``_group`` in ``_position`` order. Positions in a slice differ only in the low ``level_bits[0]`` bits."""
    sliced_df = df.withColumn(
        "_slice", shiftright("_position", level_bits[0]) if level_bits else lit(0)
    )
    slice_window = Window.partitionBy("_group", "_slice").orderBy("_position")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if with_own_row else -1
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_carry(name: str) -> Column:
        return col(f"_inherited_{name}") if level_bits else lit(None)

    # For each column, build a per-slice summary and a result that includes the value carried from other slices.
    summaries, results = {}, {}
    for name, value in scan.previous.items():
        summaries[name] = max_by(value, "_position")
        results[name] = _get_neighbour_value(
            lag(struct(value.alias("value"))).over(slice_window), get_carry(name)
        )
    for name, value in scan.following.items():
        summaries[name] = min_by(value, "_position")
        results[name] = _get_neighbour_value(
            lead(struct(value.alias("value"))).over(slice_window), get_carry(name)
        )
    for name, value in scan.last_seen.items():
        summaries[name] = max_by(value, when(value.isNotNull(), col("_position")))
        results[name] = coalesce(
            last(value, ignorenulls=True).over(running_window), get_carry(name)
        )
    for name, value in scan.running.items():
        summaries[name], local_sum = F.sum(value), F.sum(value).over(running_window)
        results[name] = (
            coalesce(local_sum + get_carry(name), local_sum, get_carry(name))
            if level_bits
            else local_sum
        )
    for name, value in scan.totals.items():
        summaries[name] = F.sum(value)
        results[name] = (
            get_carry(name) if level_bits else F.sum(value).over(full_window)
        )

    if level_bits:
        summary_df = sliced_df.groupBy("_group", "_slice").agg(
            *[expr.alias(name) for name, expr in summaries.items()]
        )
        summary_scan = ScanSpec(
            **{
                kind: {name: col(name) for name in names}
                for kind, names in vars(scan).items()
            }
        )
        keys = ["_group", "_position"]
        carry_df = _scan_groups(
            summary_df.toDF(*keys, *summaries),
            summary_scan,
            level_bits[1:],
            keys,
            with_own_row=False,
        )
        carry_df = carry_df.toDF(
            "_group", "_slice", *[f"_inherited_{name}" for name in results]
        )
        sliced_df = sliced_df.join(carry_df, ["_group", "_slice"])
    return sliced_df.select(
        *keep_columns, *[value.alias(name) for name, value in results.items()]
    )


def find_gaps(df: DataFrame, column: str) -> DataFrame:
    """Return the ranges of integers missing between a column's values, from ``gap_start`` to ``gap_end`` inclusive.

    Values are packed into 64-bit bitmaps before the shuffle, which shrinks a dense sequence by a factor
    of 64. A gap can then only end just before a set bit whose next lower bit is unset.
    """
    one, bits = lit(1).cast("long"), col("bits")
    bitmaps_df = (
        df.filter(isnotnull(column))
        .groupBy(shiftright(column, 6).cast("long").alias("word"))
        .agg(
            bit_or(
                call_function("shiftleft", one, col(column).bitwiseAND(63).cast("int"))
            ).alias("bits")
        )
    )

    def decode_bitmap(bitmap: Column) -> Column:
        positions = F.filter(
            sequence(lit(0), lit(63)), lambda i: getbit(bitmap, i) == 1
        )
        return transform(positions, lambda i: shiftleft("word", 6) + i)

    run_starts = decode_bitmap(bits.bitwiseAND(bitwise_not(shiftleft(bits, 1))))
    run_ends = decode_bitmap(bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1))))
    runs_df = bitmaps_df.select(
        inline(arrays_zip(run_starts.alias("first"), run_ends.alias("last")))
    )
    lagged_df = scan_in_slices(
        runs_df, [], ["first"], ScanSpec(previous={"last_before": col("last")})
    )
    gaps_df = lagged_df.filter(col("first") - 1 > col("last_before"))
    return gaps_df.select(
        (col("last_before") + 1).alias("gap_start"), (col("first") - 1).alias("gap_end")
    )


def _get_neighbour_value(neighbour_struct: Column, carried_value: Column) -> Column:
    """Return the adjacent row's value, or ``carried_value`` at a slice boundary.

    The value is wrapped in a struct to distinguish a null value from a boundary.
    """
    return when(neighbour_struct.isNull(), carried_value).otherwise(
        neighbour_struct["value"]
    )


def _with_positions(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``_position``, which increases with ``order_by`` and is consecutive within each range partition.

    Spark resamples the range boundaries for every job, so the result is materialized to keep positions stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumn("_position", monotonically_increasing_id()))
