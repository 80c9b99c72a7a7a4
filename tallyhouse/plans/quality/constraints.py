"""Pre-load checks that list the values that would violate the warehouse's constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, length, lit

from tallyhouse.functions import exceeds
from tallyhouse.model.feed import FIELDS, GENDER_LABELS
from tallyhouse.model.mappings import CAMPAIGN_RENAMES, FEED_SOURCE, map_lookup
from tallyhouse.model.schema import CAMPAIGN, CUSTOMERS, EDUCATION, GENDERS, MARITAL
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.audit import aggregate_measures, union_by_name
from tallyhouse.operators.constraints import (
    find_missing_references,
    find_duplicate_values,
    find_disallowed_values,
)
from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.operators.tables import Table

MONTH_CODES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def find_key_violations(df: DataFrame, candidate_keys: Sequence[str]) -> DataFrame:
    """Check each candidate as a single-column primary key and return its null and duplicate values.

    ``variants`` is the number of distinct rows with that value, so 1 means the rows are exact duplicates.
    """
    unpivoted_df = deduplicate_with_counts(df).unpivot(
        "copies", list(candidate_keys), "column_name", "key_value"
    )
    counts_df = unpivoted_df.groupBy("column_name", "key_value").agg(
        F.sum("copies").alias("row_count"), count("*").alias("variants")
    )
    return counts_df.filter(isnull("key_value") | (col("row_count") > 1))


def build_length_report(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Report per column the over-length rows, the rows that only lose trailing spaces, and the longest length."""

    def build_measures(name: str, limit: int) -> dict[str, Column]:
        return {
            "max_chars": lit(limit),
            "too_long_rows": count_if(exceeds(name, limit)),
            "cut_rows": count_if((length(name) > limit) & ~exceeds(name, limit)),
            "longest": coalesce(F.max(length(name)), lit(0)),
        }

    return aggregate_measures(
        df,
        "column_name",
        {name: build_measures(name, limit) for name, limit in max_lengths.items()},
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null or duplicate transaction and customer ids in the feed."""
    return find_key_violations(
        Snapshot(spark, data_dir).feed.select(*FIELDS), ["transactionid", "customerid"]
    )


def check_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate labels in each lookup table, with the minimum and maximum id for each label."""
    snapshot = Snapshot(spark, data_dir)

    def find_duplicate_labels(table: Table) -> DataFrame:
        id_bounds = F.min(table.key).alias("first_id"), F.max(table.key).alias(
            "last_id"
        )
        duplicates_df = find_duplicate_values(
            map_lookup(snapshot.table(table.name), table), "value", *id_bounds
        )
        return duplicates_df.select(lit(table.name).alias("table_name"), "*")

    return union_by_name(map(find_duplicate_labels, (EDUCATION, MARITAL)))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gender and month codes outside their allowed values, including those that the load maps to Other."""
    snapshot = Snapshot(spark, data_dir)
    domains = [
        (snapshot.feed, "custgender", list(GENDER_LABELS)),
        (snapshot.customers, "gender", GENDERS),
        (snapshot.campaign, "contact_month", MONTH_CODES),
    ]
    return union_by_name(
        find_disallowed_values(df, column, allowed_values).select(
            lit(column).alias("column_name"),
            col(column).alias("bad_value"),
            "row_count",
        )
        for df, column, allowed_values in domains
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check source string lengths against the limits of their target warehouse columns."""
    snapshot = Snapshot(spark, data_dir)

    def get_max_lengths(
        table: Table, source_names: Mapping[str, str]
    ) -> dict[str, int]:
        enum_columns = {field.name for field in table.fields if field.allowed}
        return {
            source_names.get(f.name, f.name): f.max_length
            for f in table.fields
            if f.max_length and f.name not in enum_columns
        }

    sources = {
        EDUCATION.name: (
            snapshot.education,
            get_max_lengths(EDUCATION, {"value": "status_value"}),
        ),
        MARITAL.name: (
            snapshot.marital,
            get_max_lengths(MARITAL, {"value": "status_value"}),
        ),
        CAMPAIGN.name: (snapshot.campaign, get_max_lengths(CAMPAIGN, CAMPAIGN_RENAMES)),
        FEED_SOURCE: (
            snapshot.feed,
            get_max_lengths(
                CUSTOMERS, {"customer_id": "customerid", "location": "custlocation"}
            ),
        ),
    }
    return union_by_name(
        build_length_report(*source).select(lit(name).alias("table_name"), "*")
        for name, source in sources.items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys in the campaign table, the stored transactions and the feed."""
    snapshot = Snapshot(spark, data_dir)
    relations = {
        "campaign_education": (
            snapshot.campaign,
            "education_id",
            snapshot.education,
            EDUCATION.key,
        ),
        "campaign_marital": (
            snapshot.campaign,
            "marital_id",
            snapshot.marital,
            MARITAL.key,
        ),
        "stored_customer": (
            snapshot.transactions,
            "customer_id",
            snapshot.customers,
            CUSTOMERS.key,
        ),
        "feed_customer": (
            snapshot.feed,
            "customerid",
            snapshot.customers,
            CUSTOMERS.key,
        ),
    }
    return union_by_name(
        find_missing_references(child_df, foreign_key, parent_df, parent_key).select(
            lit(name).alias("relation"),
            col(foreign_key).cast("string").alias("missing_key"),
            "row_count",
        )
        for name, (child_df, foreign_key, parent_df, parent_key) in relations.items()
    )
