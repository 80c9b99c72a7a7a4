"""Input snapshots: directories with a Parquet copy of each input, ``<name>.parquet``. Every named job reads one."""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.feed import read_feed, nullify_empty_strings, write_feed
from tallyhouse.model.mappings import FEED_SOURCE, SOURCE_BY_TABLE
from tallyhouse.model.schema import (
    CAMPAIGN,
    CUSTOMERS,
    EDUCATION,
    MARITAL,
    TRANSACTIONS,
)
from tallyhouse.operators.tables import Table
from tallyhouse.sources.csv import LOSSLESS_CSV_OPTIONS
from tallyhouse.sources.scratch import new_temp_path

# Default load timestamp for snapshot jobs, fixed so that reruns are reproducible.
SNAPSHOT_LOAD_TIME = datetime(2024, 10, 16, 2, 0, 0)

# The snapshot tables that hold the warehouse state as of the last load.
STORED_TABLE_NAMES = {
    EDUCATION: EDUCATION.name,
    MARITAL: MARITAL.name,
    CAMPAIGN: CAMPAIGN.name,
    CUSTOMERS: "dw_customers",
    TRANSACTIONS: "dw_transactions",
}


class Snapshot:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stored(self, table: Table) -> DataFrame:
        return self.table(STORED_TABLE_NAMES[table])

    def stored_paths(self, *tables: Table) -> dict[str, str]:
        return {table.name: self.path(STORED_TABLE_NAMES[table]) for table in tables}

    def sources(self, *tables: Table) -> dict[str, DataFrame]:
        """Return the source DataFrames for the given warehouse tables, keyed by source name."""
        return {
            name: self.feed if name == FEED_SOURCE else self.table(name)
            for name in {SOURCE_BY_TABLE[t] for t in tables}
        }

    def feed_as_files(self, last_delivery: date | None = None) -> str:
        """Write the feed, optionally up to ``last_delivery``, as CSV in a temporary directory and return its path."""
        output_dir = new_temp_path(self.spark)
        write_feed(
            (
                self.feed.filter(self.feed["delivery_date"] <= last_delivery)
                if last_delivery
                else self.feed
            ),
            output_dir,
        )
        return output_dir

    def feed_from_files(self) -> DataFrame:
        return read_feed(self.spark, self.feed_as_files(), **LOSSLESS_CSV_OPTIONS)

    @cached_property
    def feed(self) -> DataFrame:
        """The transaction feed as string columns, with each row's ``delivery_date``."""
        return nullify_empty_strings(self.table(FEED_SOURCE))

    @cached_property
    def feed_lines(self) -> DataFrame:
        """Unparsed feed files, one row per line."""
        return self.table("feed_lines")

    @cached_property
    def education(self) -> DataFrame:
        return self.table(EDUCATION.name)

    @cached_property
    def marital(self) -> DataFrame:
        return self.table(MARITAL.name)

    @cached_property
    def campaign(self) -> DataFrame:
        return self.table(CAMPAIGN.name)

    @cached_property
    def campaign_changes(self) -> DataFrame:
        """The campaign table's change log, with at-least-once delivery and no ordering guarantee."""
        return self.table("campaign_changes")

    @cached_property
    def customers(self) -> DataFrame:
        return self.stored(CUSTOMERS)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.stored(TRANSACTIONS)

    @cached_property
    def deletion_requests(self) -> DataFrame:
        return self.table("customer_deletions")

    @cached_property
    def counter_slips(self) -> DataFrame:
        """Customer details entered manually at branch counters, using the feed's column names."""
        return nullify_empty_strings(self.table("counter_slips"))
