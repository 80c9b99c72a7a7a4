"""Rank frequent phrases by the strength of association between their parts.

Splitting a phrase that occurs ``a`` times gives two parts that occur ``l`` and ``r`` times. The split's score is the
symmetric conditional probability ``a^2 / (l * r)``, in millionths. A phrase's score is the minimum over its splits.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.llm.phrases.routing import BUCKET_SUFFIXES, count_phrases
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.sizes import get_shuffle_partitions

MAX_WORDS = 3
MIN_COUNT = 10
DEFAULT_GROUP = "und"
SCORE_SCALE = 1_000_000
# Each ranking stage merges the top rows from this many partitions of a group.
RANKING_FAN_IN = 32


def find_collocations(
    docs: DataFrame,
    *,
    text: str = "text",
    group: str = "lang",
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    subsumption_threshold: float = 0.5,
    top: int | None = None,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Find and score the phrases of 2 to ``max_words`` words that occur at least ``min_count`` times per ``group``.

    Each row has the ``group``, the ``phrase``, its ``count``, the ``left_count`` and ``right_count`` of its weakest
    split (the earliest on ties), the group's total ``words``, and the ``score``, computed exactly and rounded down.
    A phrase is dropped if a longer frequent phrase contains it and accounts for at least ``subsumption_threshold``
    of its count. If ``top`` is set, only that many phrases are returned per group, with a ``rank`` ordered by score,
    then count, then the phrase's bytes. See ``count_phrases`` for how phrases are counted.

    A null group becomes ``und``, and null or empty texts have no words. Texts are never truncated: a task holds the
    whole text in memory and processes it a few megabytes at a time. Duplicate rows are counted each time. Other
    columns are ignored, and empty input gives an empty result.
    """
    if max_words < 2 or min(min_count, bucket_suffixes) < 1:
        raise ValueError("a phrase has at least two words and occurs at least once")
    group_key = coalesce(docs[group].cast("string"), lit(DEFAULT_GROUP))
    texts_df = docs.select(group_key.alias("group"), docs[text].alias("text"))
    counts = count_phrases(texts_df, max_words, min_count, bucket_suffixes)
    candidates_df = _drop_subsumed_phrases(
        counts.phrases.filter(col("length") > 1), Fraction(str(subsumption_threshold))
    )
    scored_df = _select_weakest_split(candidates_df, counts.phrases)
    result_df = lookup_join(
        scored_df if top is None else _rank_top_phrases(scored_df, top),
        counts.totals,
        "group",
        "inner",
    )
    rank_columns = [] if top is None else ["rank"]
    return result_df.select(
        "group",
        *rank_columns,
        "phrase",
        "count",
        "left_count",
        "right_count",
        "words",
        "score",
    )


def _drop_subsumed_phrases(candidates_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop phrases contained in a longer phrase that accounts for at least ``threshold`` of their count.

    A phrase is never more frequent than its subphrases, so only phrases one word longer need to be checked.
    """
    subphrases = F.expr(
        "array(substring_index(phrase, ' ', length - 1), substring_index(phrase, ' ', 1 - length))"
    )
    subphrases_df = candidates_df.filter(col("length") > 2).select(
        "group", explode(subphrases).alias("phrase"), "count"
    )
    longer_counts_df = subphrases_df.groupBy("group", "phrase").agg(
        F.max("count").cast("decimal(19,0)").alias("longer")
    )
    below_threshold = (
        col("longer") * threshold.denominator
        < col("count").cast("decimal(19,0)") * threshold.numerator
    )
    return (
        candidates_df.join(longer_counts_df, ["group", "phrase"], "left")
        .filter(isnull("longer") | below_threshold)
        .drop("longer")
    )


def _select_weakest_split(candidates_df: DataFrame, phrases_df: DataFrame) -> DataFrame:
    def explode_splits(df: DataFrame) -> DataFrame:
        splits_df = df.filter(col("length") > 1).withColumn(
            "cut", explode(sequence(lit(1), col("length") - 1))
        )
        side_exprs = {
            "left": "substring_index(phrase, ' ', cut)",
            "right": "substring_index(phrase, ' ', cut - length)",
        }
        return splits_df.withColumns(
            {side: F.expr(expr) for side, expr in side_exprs.items()}
        )

    splits_df = explode_splits(candidates_df)
    for side in ("left", "right"):
        side_counts_df = phrases_df.select(
            "group", col("phrase").alias(side), col("count").alias(f"{side}_count")
        )
        splits_df = lookup_join(
            splits_df,
            side_counts_df,
            ["group", side],
            "inner",
            keys_from=explode_splits(phrases_df),
        ).drop(side)
    phrase_count, left_count, right_count = (
        f"cast({name} as decimal(19,0))"
        for name in ("count", "left_count", "right_count")
    )
    score = F.expr(
        f"({SCORE_SCALE} * {phrase_count} * {phrase_count}) div ({left_count} * {right_count})"
    ).alias("score")
    weakest_split = F.min(struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    return (
        splits_df.groupBy("group", "phrase", "count")
        .agg(weakest_split)
        .select("group", "phrase", "count", "weakest.*")
    )


def _rank_top_phrases(scored_df: DataFrame, top: int) -> DataFrame:
    """Rank the ``top`` phrases per group with a multi-stage top-k.

    Each group starts out hash-partitioned, so later stages only sort the top rows of a few partitions per task.
    """
    sort_keys = [desc("score"), desc("count"), "phrase"]
    num_partitions = get_shuffle_partitions(scored_df.sparkSession)
    while True:
        window_spec = Window.partitionBy(
            "group", pmod(xxhash64("phrase"), lit(num_partitions))
        ).orderBy(*sort_keys)
        scored_df = scored_df.withColumn("rank", row_number().over(window_spec)).filter(
            col("rank") <= top
        )
        if num_partitions == 1:
            return scored_df.withColumn("rank", col("rank").cast("long"))
        num_partitions = -(-num_partitions // RANKING_FAN_IN)
