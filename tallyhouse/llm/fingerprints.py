"""Compute the corpus-wide count of every fingerprint in each text.

There is roughly one fingerprint per word, which is too many to shuffle as rows. Texts are therefore grouped into
shards of a few megabytes. Each shard pre-aggregates its fingerprint counts and emits one packed message per
bucket. Each bucket sums the counts and returns totals only for fingerprints that occur more than once. This
limits skew: even a very frequent fingerprint adds at most one entry per shard to its bucket.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    mark_run_starts,
    lengths_to_parent_indices,
    pack_binary,
    unpack,
)
from tallyhouse.llm.cluster import ship_library
from tallyhouse.llm.texts import mix64
from tallyhouse.sources.sizes import get_shuffle_partitions

# A task needs about 20x a shard's text size in memory. Above a few hundred GB, shard size grows with the square root
# of the corpus size, so each message still covers about ``MESSAGE_TEXT_BYTES`` of text rather than a single word.
SHARD_BYTES, MAX_SHARD_BYTES = 4 << 20, 64 << 20
MESSAGE_TEXT_BYTES = 48
# Small corpora use smaller shards, a few per partition, to balance the load. Shard size has a lower bound because
# every shard emits a message for every bucket.
SHARDS_PER_PARTITION = 2
MIN_SHARD_BYTES = 512 << 10

_MESSAGE_SCHEMA = "shard int, bucket int, keys binary, counts binary"
_HALF_HASH_BITS = np.uint64(32)

CountLookup = Callable[[np.ndarray], np.ndarray]


def estimate_shard_count(df: DataFrame) -> int:
    """Estimate the number of shards needed for each shard's ``text``, plus per-row overhead, to fit in task memory."""
    total_bytes = (
        df.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 32)).first()[0] or 0
    )
    min_shards = min(
        SHARDS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        total_bytes // MIN_SHARD_BYTES,
    )
    shard_bytes = min(
        max(SHARD_BYTES, math.isqrt(MESSAGE_TEXT_BYTES * total_bytes)), MAX_SHARD_BYTES
    )
    return max(total_bytes // shard_bytes + 1, min_shards)


def assign_shards(
    df: DataFrame, num_shards: int, shard_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Add a ``shard`` column. By default, co-locate rows by ``id`` and distribute rows with a null id by ``text``."""
    shard_by = shard_by or ["id", when(isnull("id"), col("text"))]
    return df.withColumn(
        "shard", pmod(xxhash64(*shard_by), lit(num_shards)).cast("int")
    )


def deduplicate_by_id(shard: pa.Table) -> pa.Table:
    """Keep the row with the lexicographically smallest ``text`` for each ``id``. Rows with a null id are all kept."""
    if pc.count_distinct(shard["id"]).as_py() == len(shard) - shard["id"].null_count:
        return shard
    sorted_shard = shard.sort_by([("id", "ascending"), ("text", "ascending")])
    ids = sorted_shard["id"].to_pylist()
    return sorted_shard.filter(
        [
            row_id is None or row_id != prev_id
            for prev_id, row_id in itertools.pairwise([None, *ids])
        ]
    )


def with_corpus_counts(
    sharded_df: DataFrame,
    num_shards: int,
    fingerprint_fn: Callable[[pa.Table], np.ndarray],
    finalize_fn: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
    *,
    full_keys: bool,
    tie_bits: int = 0,
) -> DataFrame:
    """Count 64-bit fingerprints across all shards, then call ``finalize_fn`` on each shard with a count lookup.

    If ``full_keys`` is false, only half of each fingerprint's bytes are shuffled. About 1 in 5,000 fingerprints then
    collides with another, so counts may be overestimated but never underestimated, and are consistent across shards.

    If ``tie_bits`` is set, counts above 1 are extended with that many low-order tie-breaking bits, hashed from the
    fingerprint's distribution across shards. These bits match for fingerprints that always co-occur, and usually
    differ for other fingerprints with the same count.
    """
    ship_library(sharded_df.sparkSession)
    partitioner = _KeyPartitioner(num_shards, np.uint64 if full_keys else np.uint32)

    def count_shard(shard: pa.Table) -> pa.Table:
        distinct_keys, counts = np.unique(
            partitioner.shortened(fingerprint_fn(shard)), return_counts=True
        )
        shard_ids = np.full(len(distinct_keys), shard["shard"][0].as_py())
        return _build_messages(
            shard_ids,
            partitioner.buckets(distinct_keys),
            distinct_keys.astype(partitioner.sent),
            counts,
        )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        (keys, offsets), (counts, _) = unpack(bucket["keys"], partitioner.sent), unpack(
            bucket["counts"], np.uint32
        )
        order = np.argsort(keys)
        run_starts = np.flatnonzero(mark_run_starts(keys[order]))
        totals = np.empty(len(keys), np.int64)
        run_lengths = np.diff(run_starts, append=len(keys))
        totals[order] = np.repeat(
            np.add.reduceat(counts[order], run_starts, dtype=np.int64), run_lengths
        )
        is_repeated = totals > 1
        shard_ids = bucket["shard"].to_numpy()[
            lengths_to_parent_indices(np.diff(offsets))
        ]
        if tie_bits:
            tie_hashes = np.add.reduceat(
                (mix64(shard_ids.astype(np.uint64) + np.uint64(1)) * counts)[order],
                run_starts,
            )
            totals = np.minimum(totals, (1 << 32 - tie_bits) - 1) << tie_bits
            totals[order] |= np.repeat(
                (tie_hashes >> np.uint64(64 - tie_bits)).astype(np.int64), run_lengths
            )
        shard_ids = shard_ids[is_repeated]
        return _build_messages(
            shard_ids,
            np.full(len(shard_ids), bucket["bucket"][0].as_py()),
            keys[is_repeated],
            totals[is_repeated],
        )

    def finalize_shard(shard: pa.Table, messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("bucket")
        (keys, offsets), (counts, _) = unpack(
            messages["keys"], partitioner.sent
        ), unpack(messages["counts"], np.uint32)
        repeated_keys = partitioner.restored(
            keys, np.repeat(messages["bucket"].to_numpy(), np.diff(offsets))
        )

        def lookup_counts(fingerprints: np.ndarray) -> np.ndarray:
            if not len(repeated_keys):
                return np.ones(len(fingerprints), np.uint32)
            lookup_keys = partitioner.shortened(fingerprints)
            indices = np.minimum(
                np.searchsorted(repeated_keys, lookup_keys), len(repeated_keys) - 1
            )
            return np.where(
                repeated_keys[indices] == lookup_keys, counts[indices], np.uint32(1)
            )

        return finalize_fn(shard, lookup_counts)

    totals_df = (
        sharded_df.groupBy("shard")
        .applyInArrow(count_shard, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket, _MESSAGE_SCHEMA)
    )
    return (
        sharded_df.groupBy("shard")
        .cogroup(totals_df.groupBy("shard"))
        .applyInArrow(finalize_shard, schema)
    )


@dataclass(frozen=True)
class _KeyPartitioner:
    """Range-partition fingerprints by their high 32 bits, so that sorted keys are grouped by bucket."""

    bucket_count: int
    sent: type

    def shortened(self, fingerprints: np.ndarray) -> np.ndarray:
        if self.sent is np.uint64:
            return fingerprints
        return self.restored(fingerprints.astype(np.uint32), self._scaled(fingerprints))

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        return self._scaled(keys) if self.sent is np.uint64 else keys >> _HALF_HASH_BITS

    def restored(self, message_keys: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return (
            message_keys
            if self.sent is np.uint64
            else buckets.astype(np.uint64) << _HALF_HASH_BITS | message_keys
        )

    def _scaled(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> _HALF_HASH_BITS) * np.uint64(
            self.bucket_count
        ) >> _HALF_HASH_BITS


def _build_messages(
    shard_ids: np.ndarray, buckets: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    run_starts = np.flatnonzero(mark_run_starts(shard_ids, buckets))
    offsets = np.append(run_starts, len(keys))
    return pa.table(
        {
            "shard": shard_ids[run_starts].astype(np.int32),
            "bucket": buckets[run_starts].astype(np.int32),
            "keys": pack_binary(keys, offsets),
            "counts": pack_binary(
                np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32), offsets
            ),
        }
    )
