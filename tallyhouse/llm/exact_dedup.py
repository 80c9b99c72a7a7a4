"""Find exact duplicates with a tree merge of sorted digest runs, using only built-in Spark functions.

Each input partition becomes a sorted run of distinct digests, each with its minimum id and row count. Every round
merges ``fan_in`` adjacent runs into one, as in a binomial tree. Runs are partitioned by digest, so task size stays
constant as the runs grow. This also bounds skew: even a text with a billion duplicates merges entries from at most
``fan_in`` runs in one task per round.

The merge runs twice. The first pass uses only digests to identify candidate duplicates, which a Bloom filter then
selects from the input. The second pass includes the candidates' texts and merges entries only if the texts are also
equal. Each run's minimum id is thus verified at every level, and non-candidate texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from tallyhouse.llm.bloom import split_by_bloom_filter
from tallyhouse.llm.cluster import materialize_and_clean_shuffle
from tallyhouse.llm.rows import select_id_and_text, exclude_ids
from tallyhouse.llm.texts import normalize_whitespace
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize, release_materialized

FAN_IN = 8


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    fan_in: int = FAN_IN,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return each row's id, its duplicate group's ``keep_id`` and ``group_size``, a ``kept`` flag and its ``digest``.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space; null is
    treated as empty. Texts are hashed and compared in full. Ids must be integers, and the smallest in each group is
    kept. Repeated rows are counted and returned individually, as are rows that share an id but differ in text. A row
    with a null id is never compared: it is kept as a group of one with a null ``keep_id``. Other columns are not
    read, and empty input produces an empty result.
    """
    if fan_in < 2:
        raise ValueError("a round merges at least two runs")

    def build_run_entries(df: DataFrame) -> DataFrame:
        normalized = df.withColumn("text", normalize_whitespace(col("text")))
        return normalized.select(
            "id",
            digest(col("text")).alias("digest"),
            "text",
            spark_partition_id().alias("run"),
        )

    texts = select_id_and_text(docs, id_column, text)
    entries = materialize(build_run_entries(texts).drop("text"))
    entries_with_id = entries.filter(isnotnull("id"))
    *_, by_digest = merged_levels(entries_with_id, fan_in)
    duplicate_digests = materialize_and_clean_shuffle(
        by_digest.filter(col("group_size") > 1).select("digest")
    )
    candidate_ids = materialize_and_clean_shuffle(
        lookup_join(
            entries_with_id.drop("run"), duplicate_digests, "digest", "left_semi"
        ).select("id")
    )

    candidates = materialize_and_clean_shuffle(
        build_run_entries(
            split_by_bloom_filter(texts.filter(isnotnull("id")), "id", candidate_ids)[0]
        )
    )
    *_, by_text = merged_levels(candidates, fan_in)
    groups = materialize_and_clean_shuffle(by_text)
    members = materialize_and_clean_shuffle(
        _join_duplicate_groups(
            entries_with_id.drop("run"), candidates.drop("run"), groups
        )
    )
    release_materialized(duplicate_digests, candidate_ids, candidates, groups)

    entries_without_id = entries.filter(isnull("id")).drop("run")
    return members.unionByName(entries_without_id, allowMissingColumns=True).select(
        col("id").alias(id_column),
        coalesce("keep_id", "id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce(col("id") == col("keep_id"), lit(True)).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deduplicate with ``find_exact_duplicates``, preserving all columns. An id is kept if any of its rows is."""
    dedup_results = find_exact_duplicates(docs, id_column=id_column, text=text).toDF(
        "id", "keep_id", "size", "kept", "digest"
    )
    duplicate_ids = (
        dedup_results.groupBy("id")
        .agg(bool_or("kept").alias("kept"))
        .filter(~col("kept"))
        .select("id")
    )
    return exclude_ids(docs, id_column, materialize(duplicate_ids))


def merged_levels(entries: DataFrame, fan_in: int) -> Iterator[DataFrame]:
    """Yield the merged runs after each round, with each entry's ``keep_id`` and ``group_size``, until one run remains.

    ``entries`` must have ``id`` and ``run`` columns. All other columns form the grouping key, with the digest first.
    """
    group_keys = [name for name in entries.columns if name not in ("id", "run")]
    run_count = (entries.agg(F.max("run")).first()[0] or 0) + 1
    runs = entries.select(
        "run",
        *group_keys,
        struct("id").alias("smallest"),
        lit(1).cast("long").alias("group_size"),
    )
    while True:
        # Taking the min of a struct forces a sort-based aggregation: each map task emits its part of a run sorted
        # and deduplicated, and the reducer merges adjacent rows with equal keys.
        runs = runs.groupBy(*group_keys, expr(f"run div {fan_in}").alias("run")).agg(
            F.min("smallest").alias("smallest"), F.sum("group_size").alias("group_size")
        )
        yield runs.select(
            *group_keys, col("smallest.id").alias("keep_id"), "group_size"
        )
        if (run_count := -(-run_count // fan_in)) == 1:
            return


def _join_duplicate_groups(
    entries: DataFrame, candidates: DataFrame, groups: DataFrame
) -> DataFrame:
    """Join rows to their duplicate group on digest, or on digest and text where there is a hash collision."""
    aggregations = [F.min(name).alias(name) for name in ("keep_id", "group_size")]
    digests = groups.groupBy("digest").agg(
        *aggregations, (count("*") > 1).alias("collided")
    )
    joined_by_digest = (
        lookup_join(entries, digests, "digest")
        .filter(~col("collided").eqNullSafe(True))
        .drop("collided")
    )
    collisions = digests.filter("collided").select("digest")
    if collisions.isEmpty():
        return joined_by_digest
    joined_by_text = lookup_join(
        lookup_join(candidates, collisions, "digest", "left_semi"),
        groups,
        ["digest", "text"],
    )
    return joined_by_digest.unionByName(joined_by_text.drop("text"))
