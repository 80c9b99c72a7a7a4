"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)

# Keys with fewer rows than this are not worth splitting, regardless of their share of the table.
MIN_HOT_ROWS_CONFIG_KEY = "spark.tallyhouse.skew.minHotRows"
MIN_HOT_ROWS = 20_000
# The sample fraction is chosen to include about this many rows of the smallest hot key.
SAMPLES_PER_HOT_KEY = 200
# Sampling is skipped if, at this row size, the table is too small to contain a hot key.
MIN_BYTES_PER_ROW = 8
# Salts hash to arbitrary partitions, so use many salts per partition's worth of rows to balance the load.
SALTS_PER_PARTITION = 16


def measured(rows: DataFrame) -> DataFrame:
    """Return the same rows with a reliable size estimate, materializing them unless they already fit a broadcast.

    The planner overestimates small results of filtering or aggregating a large table. Materializing them
    exposes their actual size, which often avoids shuffling the other side of a join.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def estimate_hot_key_shares(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the ``xxhash64`` of each hot key to its estimated share of the rows.

    A key is hot if it alone would fill half a shuffle partition, so there are at most twice as many hot keys
    as partitions. Sampling only affects how rows are partitioned; it never changes a result.
    """
    spark = rows.sparkSession
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_CONFIG_KEY, str(MIN_HOT_ROWS)))
    if estimate_size_bytes(rows) < min_rows * MIN_BYTES_PER_ROW:
        return {}
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / min_rows)
    max_keys = 2 * get_shuffle_partitions(spark)

    # The rollup's grand total (null fingerprint) is collected together with the top counts.
    counts_df = (
        rows.select(xxhash64(*keys).alias("fingerprint"))
        .sample(fraction, seed=0)
        .rollup("fingerprint")
        .count()
    )
    top_counts = dict(
        counts_df.filter(col("count") >= min_rows * fraction)
        .orderBy(desc("count"))
        .take(max_keys + 1)
    )
    sample_size = top_counts.pop(None, 0)
    return {
        key_hash: count / sample_size
        for key_hash, count in top_counts.items()
        if count * max_keys >= sample_size
    }


def build_hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a condition that matches rows with a hot key, or None if there are no hot keys."""
    hot_key_shares = estimate_hot_key_shares(rows, keys)
    return xxhash64(*keys).isin(list(hot_key_shares)) if hot_key_shares else None


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    keys_from: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join a large, possibly skewed table to a lookup table with few rows per key.

    A lookup that passes the size check is left to Spark's broadcast join. Otherwise hot keys are salted, and
    only their lookup rows are replicated for each salt. Salts are hashed from the row values, so ``fact_df``
    should contain only the required columns. ``keys_from`` is a cheaper DataFrame with the same key columns,
    used to detect hot keys. Disable ``may_broadcast`` when the planner badly underestimates the in-memory
    size of either side, as it does for exploded rows and highly compressed columns.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup join keeps or drops rows of its left side; it cannot be {how!r}"
        )
    keys = [on] if isinstance(on, str) else list(on)
    use_broadcast = may_broadcast and fits_broadcast(lookup_df)
    lookup_df = lookup_df if may_broadcast else lookup_df.hint("merge")
    hot_key_shares = (
        {}
        if use_broadcast
        else estimate_hot_key_shares(fact_df if keys_from is None else keys_from, keys)
    )
    if not hot_key_shares:
        return fact_df.join(lookup_df, keys, how)

    num_salts = _salt_counts(
        hot_key_shares, xxhash64(*keys), get_shuffle_partitions(fact_df.sparkSession)
    )
    # Hashing keeps salts deterministic across task retries. The partition ID spreads out identical rows.
    row_hash = xxhash64(spark_partition_id(), "*")
    salted_df = fact_df.withColumn(
        "_salt", when(num_salts > 1, pmod(row_hash, num_salts).cast("int")).otherwise(0)
    )
    # Equal values of different types hash differently, so cast the join keys for both sides to agree on hot keys.
    lookup_df = lookup_df.withColumns(
        {key: col(key).try_cast(fact_df.schema[key].dataType) for key in keys}
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _salt_counts(
    hot_key_shares: Mapping[int, float], key_hash: Column, num_partitions: int
) -> Column:
    """Return the number of salts per key: 1 for regular keys, or a power of two proportional to a hot key's share.

    The total replication of lookup rows is therefore bounded by a function of the partition count alone.
    """
    hashes_by_count = defaultdict(list)
    for hot_key_hash, share in hot_key_shares.items():
        hashes_by_count[
            2 ** math.ceil(math.log2(SALTS_PER_PARTITION * num_partitions * share))
        ].append(hot_key_hash)
    return coalesce(
        *[
            when(key_hash.isin(hashes), count)
            for count, hashes in hashes_by_count.items()
        ],
        lit(1),
    )
