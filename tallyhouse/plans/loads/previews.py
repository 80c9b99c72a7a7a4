"""Dry runs that preview how a refresh would transform the sources, without writing to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit, split

from tallyhouse.model.mappings import (
    SOURCE_ROWS_COLUMN,
    map_campaign,
    map_customers,
    map_transactions,
)
from tallyhouse.model.schema import TABLES
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.audit import union_by_name
from tallyhouse.operators.constraints import REASONS_COLUMN
from tallyhouse.plans.loads.refresh import map_and_validate


def preview_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every campaign row to the 21-column warehouse schema, before constraint validation."""
    return map_campaign(Snapshot(spark, data_dir).campaign)


def preview_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the feed to one cleaned row per customer id, before constraint validation."""
    return map_customers(Snapshot(spark, data_dir).feed).drop(SOURCE_ROWS_COLUMN)


def preview_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every feed row to a cleaned transaction, including duplicates, before constraint validation."""
    return map_transactions(Snapshot(spark, data_dir).feed)


def preview_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a refresh would reject, per table and violated constraint. A row may violate several."""
    loads = map_and_validate(Snapshot(spark, data_dir).sources(*TABLES))
    reasons_df = union_by_name(
        load.rejected.select(
            lit(table.name).alias("table_name"),
            explode(split(REASONS_COLUMN, ",")).alias("reason"),
        )
        for table, load in loads.items()
    )
    return reasons_df.groupBy("table_name", "reason").agg(
        count("*").alias("rejected_rows")
    )
