"""Denormalized table and conversion reports for the term deposit campaign."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    nullif,
)

from tallyhouse.functions import floor_divide, read_dollars, share
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.ordering import ScanSpec, scan_in_slices
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.tables import with_non_null_columns
from tallyhouse.sources.scratch import get_output_dir
from tallyhouse.sources.store import TableStore

# Sentinel value of ``pdays`` for a person who was not contacted in a previous campaign.
NEVER_CONTACTED = -1


def with_lookup_labels(
    df: DataFrame, education: DataFrame, marital: DataFrame
) -> DataFrame:
    """Add the ``education`` and ``marital`` labels, and a ``broken_reference`` flag for ids with no lookup row."""
    has_broken_reference = lit(False)
    for name, lookup_df in (("education", education), ("marital", marital)):
        labels_df = lookup_df.select(
            f"{name}_id",
            col("status_value").alias(name),
            lit(True).alias(f"_{name}_found"),
        )
        df = lookup_join(df, labels_df, f"{name}_id")
        has_broken_reference |= isnotnull(f"{name}_id") & isnull(f"_{name}_found")
    return df.withColumn("broken_reference", has_broken_reference).drop(
        "_education_found", "_marital_found"
    )


def build_conversion_cube(
    campaign: DataFrame, education: DataFrame, marital: DataFrame
) -> DataFrame:
    """Compute subscription metrics for every combination of job, education and marital status, with subtotals.

    Rows are pre-aggregated by job and lookup ids, so the label joins and the cube only process the aggregates.
    """
    balance = read_dollars("balance")
    totals_df = campaign.groupBy("job", "education_id", "marital_id").agg(
        *outcome_aggregates(),
        F.sum(balance.cast("decimal(19,0)")).alias("balance_sum"),
        count(balance).alias("balances"),
    )
    dimensions = ["job", "education", "marital"]
    labelled_df = with_lookup_labels(totals_df, education, marital)
    cube_df = labelled_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rollup_level"),
        *[F.sum(name).alias(name) for name in ("contacts", "decided", "subscribed")],
        share(F.sum("subscribed"), F.sum("decided")).alias("conversion_rate"),
        share(F.sum("balance_sum"), F.sum("balances")).alias("mean_balance"),
    )
    return cube_df.select(
        "rollup_level", *[name for name in cube_df.columns if name != "rollup_level"]
    )


def compute_contact_fatigue(campaign: DataFrame) -> DataFrame:
    """Compute the conversion rate and cumulative share of subscriptions by call count, per previous outcome."""
    decided_df = campaign.dropna(subset=["campaign", "subscribed_deposit"])
    grouped = decided_df.groupBy(
        col("poutcome").alias("previous_outcome"), col("campaign").alias("calls")
    )
    counts_df = grouped.agg(*outcome_aggregates())
    outcome_window = Window.partitionBy("previous_outcome")
    cumulative_share = share(
        F.sum("subscribed").over(outcome_window.orderBy("calls")),
        F.sum("subscribed").over(outcome_window),
    )
    return counts_df.drop("decided").withColumns(
        {
            "conversion_rate": share("subscribed", "contacts"),
            "captured_share": cumulative_share,
        }
    )


def summarize_balance_bands(campaign: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute subscription and default rates per exact balance quantile band. Tied balances share a band."""
    per_balance_df = (
        with_non_null_columns(campaign, dollars=read_dollars("balance"))
        .groupBy(col("dollars").alias("balance"))
        .agg(
            *outcome_aggregates(),
            count("credit_default").alias("rated"),
            count_if("credit_default").alias("defaulted"),
        )
    )
    contacts = col("contacts")
    cumulative_df = scan_in_slices(
        per_balance_df,
        [],
        ["balance"],
        ScanSpec(running={"up_to": contacts}, totals={"all": contacts}),
    )
    band = 1 + floor_divide(num_bands * (col("up_to") - contacts), col("all"))
    return cumulative_df.groupBy(band.cast("int").alias("decile")).agg(
        F.sum(contacts).alias("contacts"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
        share(F.sum("subscribed"), F.sum("decided")).alias("conversion_rate"),
        share(F.sum("defaulted"), F.sum("rated")).alias("default_rate"),
    )


def outcome_aggregates() -> list[Column]:
    """Return aggregate expressions that count contacts, contacts with a known outcome, and subscriptions."""
    return [
        count("*").alias("contacts"),
        count("subscribed_deposit").alias("decided"),
        count_if("subscribed_deposit").alias("subscribed"),
    ]


def campaign_wide_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a denormalized campaign table for analysts, with labels in place of lookup ids."""
    snapshot = Snapshot(spark, data_dir)
    wide_df = with_lookup_labels(
        snapshot.campaign, snapshot.education, snapshot.marital
    ).select(
        "loan_data_id",
        "age",
        "job",
        "education",
        "marital",
        read_dollars("balance").alias("balance"),
        nullif("pdays", lit(NEVER_CONTACTED)).alias("days_since_last_campaign"),
        "subscribed_deposit",
        "broken_reference",
    )
    return TableStore(spark, get_output_dir(spark, target)).save(
        "campaign_wide", wide_df
    )


def campaign_conversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscription rates by job, education and marital status; ``rollup_level`` marks the subtotals."""
    snapshot = Snapshot(spark, data_dir)
    return build_conversion_cube(
        snapshot.campaign, snapshot.education, snapshot.marital
    )


def campaign_contact_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the subscription rate changes with the number of calls, per previous campaign outcome."""
    return compute_contact_fatigue(Snapshot(spark, data_dir).campaign)


def campaign_balance_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split campaign contacts into exact balance deciles and compare their subscription and default rates."""
    return summarize_balance_bands(Snapshot(spark, data_dir).campaign)
