"""Compute exact counts of all frequent phrases in a corpus with a single shuffle of its suffixes.

Every word starts a suffix, truncated at the maximum phrase length or at the end of its text segment. Suffixes are
partitioned by their first word, so all occurrences of a phrase land in one bucket, where ``quicksort`` counts them.

A hot key such as "the" would skew its bucket, so its suffixes are partitioned by their first two words instead,
and the prefix keeps growing for as long as it is hot. Each hot prefix is itself pre-aggregated and emitted once per
text shard, weighted by its count. Hot prefixes are estimated from a sample; the estimate never affects the counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_binary,
    concat_ranges,
    unpack,
)
from tallyhouse.llm.cluster import materialize_and_clean_shuffle, ship_library
from tallyhouse.llm.phrases.quicksort import find_frequent_prefixes
from tallyhouse.llm.texts import WHITE_SPACE, WordIndex, chunks, mix64
from tallyhouse.sources.sizes import get_shuffle_partitions

# Phrases never span these delimiters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
SHARD_BYTES = 4 << 20
# Sorting a bucket takes about 200 bytes per suffix. Small corpora use smaller buckets to preserve parallelism.
BUCKET_SUFFIXES = 400_000
MIN_BUCKET_SUFFIXES = 10_000
BUCKETS_PER_PARTITION, BYTES_PER_WORD = 2, 6
# A prefix is hot if it would fill this fraction of a bucket; such a prefix is sampled about this many times.
COMMON_SHARE, SIGHTINGS = 0.25, 30
# Hot prefixes are flagged in a fixed-size hash table. A collision only causes partitioning by a longer prefix.
COMMON_SLOTS = 1 << 22

_MESSAGE_SCHEMA = (
    "bucket long, group string, routed_by int, words binary, weights binary"
)
_PHRASE_SCHEMA = "group string, phrase binary, length int, count long"
_SPACE = ord(" ")
_SEPARATOR, _WORD = (
    re.compile(pattern % re.escape(WHITE_SPACE + PHRASE_DELIMITERS))
    for pattern in (b"[%s]", b"[^%s]+")
)
_IS_DELIMITER = bytes(byte in PHRASE_DELIMITERS for byte in range(256))


@dataclass(frozen=True)
class PhraseCounts:
    """Phrase counts and per-group word totals.

    ``phrases`` has columns ``group``, ``phrase``, ``length`` (in words) and ``count``.
    ``totals`` has columns ``group`` and ``words``.
    """

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> PhraseCounts:
    """Count the phrases of 1 to ``max_words`` words that occur at least ``min_count`` times per ``group``.

    Each ``text`` is split into segments on ``PHRASE_DELIMITERS``, then into words on spaces and tabs, with A-Z
    lowercased. Occurrences may overlap. Words are compared bytewise; hashes are used only for partitioning.
    """
    spark = texts.sparkSession
    ship_library(spark)
    texts = texts.select("group", xxhash64("group").alias("seed"), "text")
    min_bucket_size = min(MIN_BUCKET_SUFFIXES, bucket_suffixes)
    target_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    estimated_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // BYTES_PER_WORD
    bucket_size = min(
        max(estimated_words // target_buckets, min_bucket_size), bucket_suffixes
    )
    stride = max(int(bucket_size * COMMON_SHARE / SIGHTINGS), 1)

    stats_df = texts.mapInArrow(
        lambda batches: _sample_prefixes(batches, max_words, stride),
        "group string, key long, words long",
    )
    stats_df = stats_df.groupBy("group", "key").agg(F.sum("words").alias("words"))
    stats_df = materialize_and_clean_shuffle(
        stats_df.filter(isnull("key") | (col("words") >= bucket_size * COMMON_SHARE))
    )
    totals_df = stats_df.filter(isnull("key")).select("group", "words")
    buckets = (totals_df.agg(F.sum("words")).first()[0] or 0) // bucket_size + 1
    hot_slots_df = (
        stats_df.filter(isnotnull("key"))
        .select(pmod("key", lit(COMMON_SLOTS)))
        .distinct()
    )
    hot_flags = np.zeros(COMMON_SLOTS, bool)
    hot_flags[hot_slots_df.toArrow().column(0).to_numpy()] = True
    hot_flags_broadcast = spark.sparkContext.broadcast(hot_flags)

    def route_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            shard.messages(hot_flags_broadcast.value, buckets)
            for shard in _iter_shards(batches, max_words)
        )

    by_bucket = texts.mapInArrow(route_suffixes, _MESSAGE_SCHEMA).groupBy("bucket")
    counts_df = by_bucket.applyInArrow(
        lambda bucket: _count_bucket(bucket, max_words, min_count), _PHRASE_SCHEMA
    )
    phrases_df = materialize_and_clean_shuffle(
        counts_df.withColumn("phrase", col("phrase").cast("string"))
    )
    hot_flags_broadcast.destroy()
    return PhraseCounts(phrases_df, totals_df)


class _SuffixShard:
    """The suffixes of a few megabytes of text. The suffix starting at word ``i`` is ``reach[i]`` words long.

    The last ``overlap_words`` words only complete earlier suffixes; suffixes starting there belong to the next shard.
    """

    def __init__(self, batch: pa.RecordBatch, max_words: int, overlap_words: int = 0):
        self.max_words = max_words
        self.words = words = WordIndex(
            batch["text"], WHITE_SPACE + PHRASE_DELIMITERS, lower=True
        )
        self.groups = batch["group"].dictionary_encode(null_encoding="encode")
        non_overlap = slice(len(words.starts) - overlap_words)
        self.group_of = np.repeat(self.groups.indices.to_numpy(), words.counts)[
            non_overlap
        ]
        self.seeds = np.zeros(len(self.groups.dictionary), np.uint64)
        self.seeds[self.groups.indices.to_numpy()] = (
            batch["seed"].to_numpy().view(np.uint64)
        )
        segment_ends = np.searchsorted(
            words.starts,
            np.flatnonzero(np.frombuffer(words.data.translate(_IS_DELIMITER), bool)),
        )
        remaining_words = np.repeat(
            segment_ends, np.diff(segment_ends, prepend=0)
        ) - np.arange(len(words.starts))
        self.reach = np.minimum(remaining_words[non_overlap], max_words).astype(
            np.int32
        )

    def keys(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the group and the first ``length`` words of each suffix into a partition key."""
        keys = self.seeds[self.group_of[starts]]
        for depth in range(length):
            keys = mix64(keys + self.words.hashes[starts + depth])
        return keys

    def messages(self, hot_flags: np.ndarray, buckets: int) -> pa.RecordBatch:
        """Serialize the suffixes and their weights into one row per bucket, group and routing prefix length."""
        word_ids, vocabulary = _dictionary_encode_words(self.words)
        starts, lengths, weights, routed_by, keys = map(
            np.concatenate, zip(*self._routes(word_ids, hot_flags))
        )
        bucket_ids = (mix64(keys) % np.uint64(buckets)).astype(np.int64)
        group_ids = self.group_of[starts]
        message_keys = (
            (bucket_ids * len(self.seeds) + group_ids) * self.max_words + routed_by - 1
        )
        # Sort suffixes with the same first word together to improve shuffle compression.
        order = np.argsort(message_keys * len(vocabulary) + word_ids[starts])
        starts = starts[order]
        lengths = lengths[order]
        depths = np.arange(self.max_words, dtype=np.int32)
        suffix_matrix = word_ids.take(starts[:, None] + depths, mode="clip")
        suffix_matrix[depths >= lengths[:, None]] = len(vocabulary) - 1
        suffix_bytes, offsets = unpack(vocabulary.take(suffix_matrix.ravel()))
        message_offsets = np.append(
            np.flatnonzero(mark_run_starts(message_keys[order])), len(order)
        )
        first_indices = order[message_offsets[:-1]]
        return pa.record_batch(
            {
                "bucket": bucket_ids[first_indices],
                "group": self.groups.dictionary.take(group_ids[first_indices]),
                "routed_by": routed_by[first_indices],
                "words": pack_binary(
                    suffix_bytes, offsets[message_offsets * self.max_words]
                ),
                "weights": pack_binary(
                    weights[order].astype(np.uint32), message_offsets
                ),
            }
        )

    def _routes(
        self, numbers: np.ndarray, hot_flags: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (start indices, lengths, weights, routing prefix lengths, partition keys), level by level."""
        starts = np.arange(len(self.reach), dtype=np.int32)
        prefix_ids = self.group_of.astype(np.int64)
        for length in range(1, self.max_words + 1):
            keys = self.keys(starts, length)
            is_hot = hot_flags[keys % np.uint64(COMMON_SLOTS)] | (
                length == self.max_words
            )
            cold_starts = starts[~is_hot]
            prefix_lengths = np.full(len(starts), length, np.int32)
            yield cold_starts, self.reach[cold_starts], np.ones_like(
                cold_starts
            ), prefix_lengths[~is_hot], keys[~is_hot]

            starts, keys = starts[is_hot], keys[is_hot]
            extended_ids = (
                prefix_ids[is_hot] * len(numbers) + numbers[starts + length - 1]
            )
            _, prefix_ids, counts = np.unique(
                extended_ids, return_inverse=True, return_counts=True
            )
            unique_idx = np.empty(len(counts), np.int64)
            unique_idx[prefix_ids] = np.arange(len(prefix_ids))
            yield starts[unique_idx], prefix_lengths[
                unique_idx
            ], counts, prefix_lengths[unique_idx], keys[unique_idx]
            has_next_word = self.reach[starts] > length
            starts = starts[has_next_word]
            prefix_ids = prefix_ids[has_next_word]


def _dictionary_encode_words(words: WordIndex) -> tuple[np.ndarray, pa.Array]:
    """Return word ids and a vocabulary of space-terminated words. The last entry, a single space, is padding."""
    data = np.frombuffer(words.data, np.uint8).copy()
    mask_deltas = np.zeros(len(words.data) + 1, np.int8)
    data[words.ends] = _SPACE
    mask_deltas[words.starts] = 1
    mask_deltas[words.ends + 1] -= 1
    word_bytes = data[np.cumsum(mask_deltas[:-1], dtype=np.int8).view(bool)]
    encoded = pack_binary(
        word_bytes, lengths_to_offsets(words.ends - words.starts + 1)
    ).dictionary_encode()
    return encoded.indices.to_numpy(), pa.concat_arrays(
        [encoded.dictionary, pa.array([b" "])]
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[_SuffixShard]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunks(batch["text"], SHARD_BYTES)
    ):
        if len(chunk) > 1:
            yield _SuffixShard(chunk, max_words)
            continue
        for shard_text, overlap_words in _split_with_overlap(
            chunk["text"].cast(pa.binary())[0].as_py() or b"", max_words - 1
        ):
            yield _SuffixShard(
                chunk.drop_columns("text").append_column(
                    "text", pa.array([shard_text])
                ),
                max_words,
                overlap_words,
            )


def _split_with_overlap(text: bytes, overlap: int) -> Iterator[tuple[bytes, int]]:
    """Split a text on word boundaries, yielding each shard and its overlap with the next (up to ``overlap`` words)."""
    start = 0
    while separator := _SEPARATOR.search(text, start + SHARD_BYTES):
        word_ends = [
            word.end()
            for word in islice(_WORD.finditer(text, separator.end()), overlap)
        ]
        yield text[start : max(word_ends, default=separator.end())], len(word_ends)
        start = separator.end()
    yield text[start:], 0


def _sample_prefixes(
    batches: Iterator[pa.RecordBatch], max_words: int, stride: int
) -> Iterator[pa.RecordBatch]:
    """Yield exact word counts per group (null key) and prefix counts estimated from 1 in ``stride`` suffixes."""
    for shard in _iter_shards(batches, max_words):
        group_names = shard.groups.dictionary
        num_suffixes = len(shard.reach)
        totals = np.bincount(shard.group_of, minlength=len(group_names))
        yield pa.record_batch(
            {
                "group": group_names,
                "key": pa.nulls(len(group_names), pa.int64()),
                "words": totals,
            }
        )
        rng = np.random.default_rng(num_suffixes)
        starts = rng.integers(
            max(num_suffixes, 1), size=rng.binomial(num_suffixes, 1 / stride)
        )
        keys = [
            shard.keys(starts[shard.reach[starts] >= length], length)
            for length in range(1, max_words + 1)
        ]
        keys, counts = np.unique(
            np.concatenate(keys).view(np.int64), return_counts=True
        )
        yield pa.record_batch(
            {
                "group": pa.nulls(len(keys), pa.string()),
                "key": keys,
                "words": counts * stride,
            }
        )


def _count_bucket(messages: pa.Table, max_words: int, min_count: int) -> pa.Table:
    (data, _), (weights, offsets) = unpack(messages["words"]), unpack(
        messages["weights"], np.uint32
    )
    words = pack_binary(
        data, np.append(0, np.flatnonzero(data == _SPACE) + 1)
    ).dictionary_encode()
    word_ids = words.indices.to_numpy().reshape(-1, max_words)
    message_indices = lengths_to_parent_indices(np.diff(offsets))
    group_ids = (
        messages["group"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    routed_by = messages["routed_by"].to_numpy()
    # The leading sort key separates suffixes by group and routing prefix length.
    leading_keys = (group_ids * max_words + routed_by + len(words.dictionary))[
        message_indices
    ]
    padding_id = pc.index(words.dictionary, b" ").as_py()
    frequent = find_frequent_prefixes(
        np.column_stack([leading_keys, word_ids]), weights, min_count, padding_id
    )

    # A bucket's counts are complete only for phrases that include the whole routing prefix.
    is_complete = frequent.lengths > routed_by[message_indices[frequent.suffixes]]
    suffixes = frequent.suffixes[is_complete]
    lengths = frequent.lengths[is_complete] - 1
    phrase_bytes, word_offsets = unpack(
        words.dictionary.take(
            word_ids.ravel()[concat_ranges(suffixes * max_words, lengths)]
        )
    )
    return pa.table(
        {
            "group": messages["group"].take(message_indices[suffixes]),
            "phrase": pc.binary_slice(
                pack_binary(phrase_bytes, word_offsets[lengths_to_offsets(lengths)]),
                0,
                -1,
            ),
            "length": lengths.astype(np.int32),
            "count": frequent.counts[is_complete],
        }
    )
