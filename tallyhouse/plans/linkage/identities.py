"""Deterministic linkage of customer ids with identical attributes and of locations within edit distance 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    overlay,
    sequence,
    sha2,
    unhex,
)

from tallyhouse.functions import standard_spelling
from tallyhouse.model.feed import customer_columns
from tallyhouse.model.schema import UNKNOWN_BIRTH_DATE
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.graph import connected_components, build_edges_by_shared_key
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.tables import apply_mapping
from tallyhouse.sources.scratch import materialize

IDENTITY_COLUMNS = ["birth_date", "location", "account_balance"]
# Shorter names differ by one character too often for that to indicate a typo.
MIN_SPELLING_LENGTH = 6


def resolve_identities(feed: DataFrame) -> DataFrame:
    """Return every customer id with its ``person_id`` and that person's ``id_count``.

    Ids are linked, transitively, if each has a row with the same known birth date, location and balance.
    The smallest id in a connected component becomes the ``person_id``.
    """
    raw = feed.filter(isnotnull("customerid")).select(
        "customerid", "customerdob", "custlocation", "custaccountbalance"
    )
    mapping = customer_columns()
    records = materialize(
        apply_mapping(
            raw.distinct(),
            {name: mapping[name] for name in ["customer_id", *IDENTITY_COLUMNS]},
        )
    )
    complete_records = records.dropna().filter(col("birth_date") != UNKNOWN_BIRTH_DATE)
    members = _get_component_members(
        build_edges_by_shared_key(complete_records, "customer_id", IDENTITY_COLUMNS)
    ).toDF("customer_id", "person_id", "id_count")
    return (
        records.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("person_id", "customer_id").alias("person_id"),
            coalesce("id_count", lit(1)).alias("id_count"),
        )
    )


def cluster_spellings(
    df: DataFrame, column: str, min_length: int = MIN_SPELLING_LENGTH
) -> DataFrame:
    """Return every spelling with its row count, its cluster's most frequent spelling and the cluster size.

    Spellings are linked if they differ by one insertion, deletion or substitution. Node ids are assigned by
    descending frequency, so the smallest node in a cluster is its standard spelling.
    """
    raw_counts = df.groupBy(column).agg(count("*").alias("row_count"))
    spelling_counts = (
        raw_counts.groupBy(standard_spelling(column).alias("spelling"))
        .agg(F.sum("row_count").alias("row_count"))
        .dropna()
    )
    spellings = materialize(
        number_rows(spelling_counts, [desc("row_count"), "spelling"], "node")
    )

    members = _get_component_members(build_one_edit_edges(spellings, min_length))
    root_spellings = spellings.select(
        col("node").alias("root"), col("spelling").alias("standard")
    )
    return spellings.join(
        lookup_join(members, root_spellings, "root"), "node", "left"
    ).select(
        "spelling",
        "row_count",
        coalesce("standard", "spelling").alias("standard_spelling"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def build_one_edit_edges(spellings: DataFrame, min_length: int) -> DataFrame:
    """Build edges connecting spellings at edit distance 1, using equi-joins instead of pairwise comparisons.

    Two spellings differ by a substitution if deleting the same position makes them equal, and by an
    insertion if deleting some position from one gives the other. The join keys are SHA-256 digests,
    so that a long address is not shuffled in full once for each of its characters.
    """
    eligible = spellings.filter(length("spelling") >= min_length)
    deletion_variants = eligible.withColumn(
        "at", explode(sequence(lit(1), length("spelling")))
    ).select(
        "node", "at", _digest(remove_char_at("spelling", col("at"))).alias("digest")
    )
    deletion_variants = materialize(deletion_variants)
    originals = eligible.select(
        col("node").alias("other"), _digest(col("spelling")).alias("digest")
    )
    insertion_edges = deletion_variants.join(originals, "digest").select(
        "node", "other"
    )
    return build_edges_by_shared_key(
        deletion_variants, "node", ["digest", "at"]
    ).unionByName(insertion_edges)


def remove_char_at(text: Column | str, position: Column) -> Column:
    return overlay(text, lit(""), position, lit(1))


def link_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the people who appear in the feed under several customer ids."""
    return resolve_identities(Snapshot(spark, data_dir).feed)


def cluster_location_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each location spelling in the feed to the most frequent spelling in its cluster of typo variants."""
    return cluster_spellings(Snapshot(spark, data_dir).feed, "custlocation")


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _get_component_members(edges: DataFrame) -> DataFrame:
    """Return each linked ``node``, including roots, with its component's ``root`` and ``size``."""
    non_roots = connected_components(edges)
    sizes = non_roots.groupBy("root").agg((count("*") + 1).alias("size"))
    roots = sizes.select(col("root").alias("node"), "root", "size")
    return roots.unionByName(lookup_join(non_roots, sizes, "root"))
