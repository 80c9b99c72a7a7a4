"""CSV jobs: audit and load the delivered files, and export transactions to CSV."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    substring_index,
    when,
)

from tallyhouse.functions import stored_money
from tallyhouse.model.feed import FIELDS, HEADER_LINE, read_feed_by_position
from tallyhouse.model.mappings import FEED_SOURCE
from tallyhouse.model.schema import CUSTOMERS, TRANSACTIONS
from tallyhouse.model.snapshot import SNAPSHOT_LOAD_TIME, Snapshot
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.loads.refresh import refresh
from tallyhouse.plans.loads.warehouse import open_target
from tallyhouse.sources import csv
from tallyhouse.sources.plain import PlainTableStore
from tallyhouse.sources.scratch import materialize, get_output_dir, new_temp_path
from tallyhouse.sources.store import TableLayout

EXTRACT_TABLE = "transaction_extract"
MONTHLY_CSV_LAYOUT = TableLayout(
    "csv", csv.LOSSLESS_CSV_OPTIONS, partition_by="export_month"
)


def audit_lines(
    lines_df: DataFrame, header: str = HEADER_LINE, num_fields: int = len(FIELDS)
) -> DataFrame:
    """Validate each file's header and count its blank, short, long and duplicate lines.

    The header is the first non-blank line. It is aggregated with the data lines and subtracted
    afterwards, which avoids a second pass to find it.
    """
    line_counts = lines_df.groupBy("file_name", "line_text").agg(
        count("*").alias("lines"), F.min("line_no").alias("line_no")
    )
    line_counts = line_counts.withColumns(
        {
            "blank": csv.is_blank(col("line_text")),
            "fields": csv.count_fields(col("line_text")),
        }
    )
    non_blank = ~col("blank")
    header_candidate = struct(
        "line_no", "lines", "fields", (col("line_text") == header).alias("ok")
    )

    def count_lines_if(condition):
        return F.sum(when(condition, col("lines")).otherwise(0))

    file_stats = line_counts.groupBy("file_name").agg(
        F.min(when(non_blank, header_candidate)).alias("header"),
        count_lines_if(~non_blank).alias("blank_lines"),
        count_lines_if(non_blank).alias("filled_lines"),
        count_lines_if(non_blank & (col("fields") < num_fields)).alias("short_lines"),
        count_lines_if(non_blank & (col("fields") > num_fields)).alias("long_lines"),
        count_if(non_blank).alias("texts"),
    )

    def subtract_header(count_column: str, includes_header):
        return col(count_column) - when(includes_header, 1).otherwise(0)

    data_lines = subtract_header("filled_lines", isnotnull("header"))
    return file_stats.select(
        "file_name",
        coalesce("header.ok", lit(False)).alias("header_ok"),
        "blank_lines",
        data_lines.alias("data_lines"),
        subtract_header("short_lines", col("header.fields") < num_fields).alias(
            "short_lines"
        ),
        subtract_header("long_lines", col("header.fields") > num_fields).alias(
            "long_lines"
        ),
        (data_lines - subtract_header("texts", col("header.lines") == 1)).alias(
            "repeated_lines"
        ),
    )


def transaction_extract(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich each transaction with the customer's gender and location and the ``export_month`` partition column."""
    year_month = substring_index(col("transaction_date").cast("string"), "-", 2)
    return lookup_join(
        transactions,
        customers.select("customer_id", "gender", "location"),
        "customer_id",
    ).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        stored_money("transaction_amount").alias("amount"),
        "gender",
        "location",
        coalesce(year_month, lit("unknown")).alias("export_month"),
    )


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file's header and field counts to detect misaligned or truncated lines."""
    return audit_lines(Snapshot(spark, data_dir).feed_lines)


def scan_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files as nine string columns by position, tolerating blank, short and long lines."""
    temp_dir = new_temp_path(spark)
    csv.restore_csv_files(Snapshot(spark, data_dir).feed_lines, temp_dir)
    return read_feed_by_position(spark, temp_dir, lineSep="\n")


def load_csv_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = SNAPSHOT_LOAD_TIME,
) -> DataFrame:
    """Load the delivered files into the customers and transactions tables, and return the two tables joined."""
    warehouse, rejects = open_target(spark, target)
    feed_df = materialize(scan_csv_feed(spark, data_dir))
    refresh(
        {FEED_SOURCE: feed_df},
        warehouse,
        rejects,
        [CUSTOMERS, TRANSACTIONS],
        load_time=load_time,
    )
    transactions, customers = (
        warehouse.read(table).drop("created_at", "updated_at")
        for table in (TRANSACTIONS, CUSTOMERS)
    )
    return lookup_join(transactions, customers, "customer_id").select(
        *transactions.columns, *customers.columns[1:]
    )


def export_transaction_extract(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the stored transactions with customer details as CSV partitioned by month, and read the export back.

    Files are written to ``<target>/transaction_extract/export_month=...``, overwriting any previous export.
    """
    snapshot = Snapshot(spark, data_dir)
    export_store = PlainTableStore(
        spark, get_output_dir(spark, target), MONTHLY_CSV_LAYOUT
    )
    extract_df = transaction_extract(snapshot.transactions, snapshot.customers)
    export_store.replace({EXTRACT_TABLE: extract_df})
    return export_store.read(EXTRACT_TABLE, extract_df.schema)
