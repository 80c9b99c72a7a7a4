"""Helpers for document DataFrames that do not interfere with the caller's other columns."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tallyhouse.llm.bloom import split_by_bloom_filter
from tallyhouse.llm.cluster import materialize_and_clean_shuffle
from tallyhouse.sources.scratch import materialize


def get_unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for name in (f"_work{i}" for i in itertools.count())
        if name not in existing_names
    )


def select_id_and_text(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    return docs.select(
        docs[id_column].cast("long").alias("id"), docs[text].alias("text")
    )


def exclude_ids(docs: DataFrame, id_column: str, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_ids``, a materialized single-column DataFrame. Rows with a null id are kept.

    Only rows that match a Bloom filter of the excluded ids are shuffled.
    """
    join_key = get_unused_column_name(docs)
    keyed_df = docs.withColumn(
        join_key, docs[id_column].cast(excluded_ids.schema[0].dataType)
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        keyed_df, join_key, excluded_ids
    )
    return unmatched_df.drop(join_key).union(
        candidates_df.join(excluded_ids.toDF(join_key), join_key, "left_anti").drop(
            join_key
        )
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Return the equivalent of ``df.distinct()``, shuffling only candidate duplicates at the cost of two extra scans."""
    hash_column = get_unused_column_name(df)
    hashed_df = df.withColumn(hash_column, xxhash64(*df.columns))
    duplicate_hashes = materialize(
        hashed_df.groupBy(hash_column)
        .count()
        .filter(col("count") > 1)
        .select(hash_column)
    )
    candidates_df, unique_df = split_by_bloom_filter(
        hashed_df, hash_column, duplicate_hashes
    )
    return unique_df.drop(hash_column).union(
        materialize_and_clean_shuffle(candidates_df.drop(hash_column).distinct())
    )


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Inner-join ``df`` on ``id`` with a hash-based sample of at most ``max_labels`` labels, adding ``label``.

    ``labels`` has an id column followed by a label column. Nulls are dropped, and the maximum label per id is used.
    """
    labels_by_id = (
        labels.toDF("id", "label")
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    return df.join(
        broadcast(labels_by_id.orderBy(xxhash64("id"), "id").limit(max_labels)), "id"
    )
