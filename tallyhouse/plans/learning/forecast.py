"""Forecast daily transaction volume by location."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize

CUTOFF_DATE = date(2024, 6, 17)
HORIZON_DAYS = 14
BASELINE_DAYS = 28
# The full history is used, with exponentially decaying weights that halve every eight weeks.
HALF_LIFE_DAYS = 56
# Longer gaps with no transactions in any location are treated as missing data rather than zero-volume days.
MAX_GAP_DAYS = 28


def forecast_locations(
    customers_df: DataFrame,
    transactions_df: DataFrame,
    cut_off: date,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return the forecast, baseline (recent daily mean) and actual count per location and day from ``cut_off``.

    The forecast is the location's level times a weekday seasonality factor. The factors are pooled across
    locations, since most have too few transactions to estimate their own. The level is an exponentially
    weighted average of the location's daily counts. Both use only data from before ``cut_off``.
    """
    day_offset = datediff("transaction_date", lit(cut_off)).alias("day")
    offsets_df = transactions_df.select("customer_id", day_offset).filter(
        col("day") < horizon
    )
    joined_df = lookup_join(
        offsets_df,
        customers_df.select("customer_id", "location").dropna(),
        "customer_id",
        "inner",
    )
    daily_df = materialize(joined_df.groupBy("location", "day").count())

    day, count = col("day"), col("count")
    in_history = day < 0
    daily_totals = dict(
        daily_df.filter(in_history).groupBy("day").sum("count").collect()
    )
    history_days = get_covered_days(sorted(daily_totals))
    weekday_factors = compute_weekday_factors(daily_totals, history_days)
    exposure = (
        sum(
            _decay_weight(past_day) * weekday_factors[past_day % 7]
            for past_day in history_days
        )
        or 1.0
    )

    def sum_if(value: Column, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, value)), lit(0))

    def build_forecast_day(days_ahead: int) -> Column:
        return struct(
            lit(cut_off + timedelta(days_ahead)).alias("forecast_date"),
            sum_if(count, day == days_ahead).alias("actual"),
            lit(weekday_factors[days_ahead % 7]).alias("factor"),
        )

    locations_df = daily_df.groupBy("location").agg(
        F.min(day).alias("first_day"),
        (sum_if(count, day.between(-BASELINE_DAYS, -1)) / BASELINE_DAYS).alias(
            "baseline"
        ),
        (
            sum_if(count * F.pow(0.5, -day / HALF_LIFE_DAYS), in_history) / exposure
        ).alias("level"),
        array(*map(build_forecast_day, range(horizon))).alias("days"),
    )
    forecast_days_df = locations_df.filter(col("first_day") < 0).select(
        "*", inline("days")
    )
    return forecast_days_df.select(
        "location",
        "forecast_date",
        "actual",
        "baseline",
        (col("level") * col("factor")).alias("forecast"),
    )


def get_covered_days(active_days: Sequence[int]) -> list[int]:
    """Return the day offsets covered before the cut-off, skipping long gaps so an outlier date adds only one day."""
    spans = itertools.pairwise([*active_days, 0])
    return [
        day
        for start, end in spans
        for day in range(start, end if end - start <= MAX_GAP_DAYS else start + 1)
    ]


def compute_weekday_factors(
    daily_totals: Mapping[int, int], history_days: Sequence[int]
) -> list[float]:
    """Return weekday seasonality factors, indexed by day offset modulo 7.

    Each is the weekday's exponentially weighted mean over the overall mean, smoothed with one average day.
    """
    weighted_counts, weights = [0.0] * 7, [0.0] * 7
    for day in history_days:
        weighted_counts[day % 7] += _decay_weight(day) * daily_totals.get(day, 0)
        weights[day % 7] += _decay_weight(day)
    if not sum(weighted_counts):
        return [1.0] * 7
    mean = sum(weighted_counts) / sum(weights)
    return [
        (count + mean) / (weight + 1) / mean
        for count, weight in zip(weighted_counts, weights)
    ]


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Forecast each location's daily transaction count two weeks ahead, alongside the actuals."""
    snapshot = Snapshot(spark, data_dir)
    return forecast_locations(snapshot.customers, snapshot.transactions, cut_off)


def _decay_weight(day_offset: int) -> float:
    return 0.5 ** (-day_offset / HALF_LIFE_DAYS)
