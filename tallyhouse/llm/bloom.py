"""Filter wide rows by key without shuffling them, using a Bloom filter built from Spark built-in functions.

Each key sets a few bits in a single 64-bit word of the filter. The filter is sent to tasks as a scalar subquery result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

# These settings give a false positive rate of about 0.5%.
KEYS_PER_WORD, BITS_PER_KEY = 4, 4
MAX_FILTER_BYTES = 64 << 20
# Number of words per filter page. Each page is built by a single task.
PAGE_WORDS = 4096


def split_by_bloom_filter(
    df: DataFrame, key: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is in the single-column ``keys_df`` (plus false positives) and the rest.

    ``keys_df`` is counted first, so it should be materialized. If the filter would exceed ``MAX_FILTER_BYTES``,
    this falls back to semi and anti joins and relies on Spark to split skewed partitions.
    """
    keys_df, num_words = keys_df.toDF(key), keys_df.count() // KEYS_PER_WORD + 1
    if 8 * num_words > MAX_FILTER_BYTES:
        lookup_df = keys_df.select(col(key).alias("wanted"))
        return tuple(
            df.join(lookup_df, df[key] == lookup_df["wanted"], how)
            for how in ("left_semi", "left_anti")
        )
    key_hash = xxhash64(key)
    slot = pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(num_words))
    shifts = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts),
    )

    masks_df = (
        keys_df.select(slot, mask)
        .union(df.sparkSession.range(num_words).select("id", lit(0)))
        .toDF("slot", "mask")
    )
    words_df = masks_df.groupBy("slot").agg(bit_or("mask").alias("word"))
    pages_df = words_df.groupBy(expr(f"slot div {PAGE_WORDS}").alias("page")).agg(
        _collect_ordered("slot", "word").alias("words")
    )
    bloom_filter = pages_df.agg(_collect_ordered("page", "words")).scalar()
    word = bloom_filter[(slot / PAGE_WORDS).cast("int")][
        (slot % PAGE_WORDS).cast("int")
    ]
    might_contain = bitwise_not(word).bitwiseAND(mask) == 0
    return df.filter(might_contain), df.filter(~might_contain)


def _collect_ordered(position: str, value: str) -> Column:
    return sort_array(collect_list(struct(position, value)))[value]
