"""Publish the warehouse as one plain Parquet directory per table, for tools that cannot read its table store."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from tallyhouse.functions.columns import backticked
from tallyhouse.model.schema import CUSTOMERS, TABLES, TRANSACTIONS
from tallyhouse.model.snapshot import SNAPSHOT_LOAD_TIME, Snapshot
from tallyhouse.operators.audit import union_by_name
from tallyhouse.operators.tables import Table, conform_to_schema
from tallyhouse.plans.loads.refresh import map_and_validate
from tallyhouse.sources.plain import PlainTableStore
from tallyhouse.sources.scratch import get_output_dir


def publish_tables(
    table_dfs: Mapping[Table, DataFrame],
    store: PlainTableStore,
    database: str | None = None,
) -> None:
    """Overwrite the published tables and register each by name in the session or in ``database``."""
    store.replace(
        {
            table.name: df.select(*map(backticked, table.columns))
            for table, df in table_dfs.items()
        }
    )
    for table in table_dfs:
        store.register(table.name, database)


def count_non_nulls_by_column(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per column with its 1-based position, the table's row count and its non-null count."""
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            lit(position).alias("column_position"),
            count("*").alias("row_count"),
            count(backticked(column)).alias("filled_rows"),
        )
        for position, column in enumerate(df.columns, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(
        lit(table_name).alias("table_name"), inline("columns")
    )


def publish_warehouse_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = SNAPSHOT_LOAD_TIME,
) -> DataFrame:
    """Publish the stored tables, overwrite them with refreshed data, and profile them with a plain Parquet read."""
    snapshot = Snapshot(spark, data_dir)
    store = PlainTableStore(spark, get_output_dir(spark, target))
    publish_tables(
        {table: snapshot.stored(table) for table in (CUSTOMERS, TRANSACTIONS)}, store
    )
    loads = map_and_validate(snapshot.sources(*TABLES))
    publish_tables(
        {
            table: conform_to_schema(load.accepted, table, load_time)
            for table, load in loads.items()
        },
        store,
    )
    return union_by_name(
        count_non_nulls_by_column(
            table.name, spark.read.parquet(store.location(table.name))
        )
        for table in TABLES
    )
