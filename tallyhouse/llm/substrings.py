"""Deduplicate repeated passages across a corpus using prefix-partitioned, word-level suffix trees.

An internal node of a suffix tree is a repeat, which is maximal if its occurrences are not all preceded by the
same word. The full tree does not fit on one machine, so suffixes are partitioned by variable-length prefixes,
each just long enough to keep its group small, as in ERA (Mansour et al., 2011). Each task sorts its groups and
traverses their subtrees bottom-up. At every sufficiently deep node, all branches but the earliest are duplicates.

Shuffling every suffix would multiply the data size by the passage length, so two counting passes first filter
out suffixes that cannot be under a deep, maximal node. These passes only select candidates: the trees compare
the actual words, so a hash collision never causes text to be removed.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    octet_length,
    substring_index,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    iter_record_batches,
    mark_run_starts,
    to_list_array,
    lengths_to_offsets,
    iter_rows,
    to_struct_array,
    segment_sums,
)
from tallyhouse.llm.cluster import materialize_and_clean_shuffle
from tallyhouse.llm.fingerprints import (
    CountLookup,
    assign_shards,
    deduplicate_by_id,
    estimate_shard_count,
    with_corpus_counts,
)
from tallyhouse.llm.rows import select_id_and_text
from tallyhouse.llm.texts import WordIndex, hash_windows
from tallyhouse.sources.scratch import release_materialized
from tallyhouse.sources.sizes import get_shuffle_partitions

MIN_WORDS = 20
# Maximum size of a suffix group as a fraction of a shuffle partition, unless its prefix is already a full window.
MAX_GROUP_FRACTION = 0.25
# After a window more frequent than this, suffixes are truncated where the window count changes. All suffixes
# that start with that window are then identical, so each shard shuffles only one of them.
COMMON_WINDOW_THRESHOLD = 1000

Position = tuple[int, int]

_REPEAT_SCHEMA = pa.schema(
    {"id": pa.int64(), "start": pa.int64(), "length": pa.int64()}
)
_RESULT_SCHEMA = "id long, n_words long, n_removed long, removed array<struct<start: long, length: long>>, kept_text binary"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove repeated passages, returning ``n_words``, ``n_removed``, ``removed`` word spans and ``kept_text`` per id.

    Words are split on ASCII whitespace. A word is removed if it is part of a sequence of ``min_words`` words that
    also starts earlier, either in a document with a smaller id or in the same document. Matching uses the original
    input, not the deduplicated text. A removed word's trailing whitespace is removed too; the rest is unchanged.

    Null text is treated as empty. Ids must be integers; rows with the same id are deduplicated, keeping the minimum
    text. Rows with a null id are excluded from matching and keep their full text. Texts are never truncated or split,
    so a shard is at least as large as its longest text. Other columns are not read. Empty input gives an empty result.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    texts = select_id_and_text(docs, id_column, text)
    num_shards = estimate_shard_count(texts)
    repeats = _find_repeated_spans(texts.filter(isnotnull("id")), num_shards, min_words)
    cogrouped = (
        assign_shards(texts, num_shards)
        .groupBy("shard")
        .cogroup(assign_shards(repeats, num_shards, ["id"]).groupBy("shard"))
    )
    result = cogrouped.applyInArrow(_remove_spans, _RESULT_SCHEMA)
    return result.withColumn(
        "kept_text", col("kept_text").cast("string")
    ).withColumnRenamed("id", id_column)


def find_repeats_in_subtrees(
    suffixes: Iterable[tuple[Position, bytes]], min_words: int
) -> Iterator[tuple[Position, int]]:
    """Yield each suffix's position and longest match with an earlier suffix, if at least ``min_words`` long.

    Suffixes must be sorted, and every word must end with a space. Adjacent suffixes branch at the depth of their
    longest common prefix, so the traversal only keeps a stack of open nodes in memory. Each node tracks the earliest
    position in its subtree; when a completed branch is merged into it, the later of the two positions is a repeat.
    """
    open_nodes: list[tuple[int, Position]] = []
    for (earliest, suffix), (_, next_suffix) in itertools.pairwise(
        itertools.chain(suffixes, [(None, b"")])
    ):
        branch_depth = _count_common_prefix_words(suffix, next_suffix)
        while open_nodes and open_nodes[-1][0] >= branch_depth:
            depth, position = open_nodes.pop()
            yield max(position, earliest), depth
            earliest = min(position, earliest)
        if branch_depth >= min_words:
            open_nodes.append((branch_depth, earliest))


def _find_repeated_spans(
    texts: DataFrame, num_shards: int, min_words: int
) -> DataFrame:
    """Return word spans (``id``, ``start``, ``length``) that together cover all the words to remove."""
    segments = materialize_and_clean_shuffle(
        _find_candidate_segments(texts, num_shards, min_words)
    )
    suffixes = materialize_and_clean_shuffle(
        _find_branching_suffixes(segments, min_words)
    )
    release_materialized(segments)

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matches = find_repeats_in_subtrees(
            (((doc_id, start), suffix) for doc_id, start, suffix in iter_rows(batches)),
            min_words,
        )
        return iter_record_batches(
            ((*position, depth) for position, depth in matches), _REPEAT_SCHEMA
        )

    leaves = suffixes.filter(isnotnull("suffix")).select("id", "start", "suffix")
    partitioned = leaves.repartition(
        _choose_partition_prefix(leaves, min_words)
    ).sortWithinPartitions("suffix")
    tree_repeats = partitioned.mapInArrow(
        find_partition_repeats, "id long, start long, length long"
    )
    repeats = materialize_and_clean_shuffle(
        tree_repeats.union(suffixes.filter(isnull("suffix")).drop("suffix"))
    )
    release_materialized(suffixes)
    return repeats


def _find_candidate_segments(
    texts: DataFrame, num_shards: int, min_words: int
) -> DataFrame:
    """Return text segments in which every window may be a duplicate. Other suffixes cannot be under a deep node."""

    def hash_shard_windows(shard: pa.Table) -> np.ndarray:
        words = WordIndex(deduplicate_by_id(shard)["text"])
        return hash_windows(words.hashes, min_words)[words.windows(min_words)[0]]

    def extract_segments(shard: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        shard = deduplicate_by_id(shard)
        words = WordIndex(shard["text"])
        word_indices = words.windows(min_words)[0]
        word_indices = word_indices[
            lookup_counts(hash_windows(words.hashes, min_words)[word_indices]) > 1
        ]
        row_indices = words.text_of(word_indices)
        run_starts = np.flatnonzero(
            mark_run_starts(word_indices - np.arange(len(word_indices)), row_indices)
        )
        lengths = np.diff(run_starts, append=len(word_indices)) + min_words - 1
        word_indices, row_indices = word_indices[run_starts], row_indices[run_starts]
        segment_texts = [
            b" ".join(words.span(*span).split())
            for span in zip(word_indices.tolist(), lengths.tolist())
        ]
        starts = word_indices - words.firsts[row_indices]
        return pa.table(
            {
                "id": shard["id"].take(row_indices),
                "start": starts,
                "text": pa.array(segment_texts, pa.binary()),
            }
        )

    schema = "id long, start long, text binary"
    return with_corpus_counts(
        assign_shards(texts, num_shards),
        num_shards,
        hash_shard_windows,
        extract_segments,
        schema,
        full_keys=False,
    )


def _find_branching_suffixes(segments: DataFrame, min_words: int) -> DataFrame:
    """Return the suffixes that can start a maximal repeat, each truncated to the windows before the next one.

    A window cannot start a maximal repeat if all its occurrences are preceded by the same word, i.e. if its count
    equals that of the window extended one word to the left. Among identical suffixes in a shard, only the earliest
    has a non-null ``suffix``.
    """

    def hash_shard_windows(shard: pa.Table) -> np.ndarray:
        words = WordIndex(shard["text"])
        window_sizes = min_words, min_words + 1
        return np.concatenate(
            [
                hash_windows(words.hashes, size)[words.windows(size)[0]]
                for size in window_sizes
            ]
        )

    def extract_suffixes(shard: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        shard = shard.sort_by([("id", "ascending"), ("start", "ascending")])
        words = WordIndex(shard["text"])
        word_indices, offsets = words.windows(min_words)
        counts = lookup_counts(hash_windows(words.hashes, min_words)[word_indices])
        is_continuation = np.ones(len(word_indices), bool)
        is_continuation[offsets[:-1]] = False
        current_counts = counts[is_continuation]
        prev_counts = counts[np.flatnonzero(is_continuation) - 1]
        extended_counts = lookup_counts(
            hash_windows(words.hashes, min_words + 1)[word_indices[is_continuation] - 1]
        )
        is_continuation[is_continuation.copy()] = (
            extended_counts == current_counts
        ) & ((prev_counts == current_counts) | (prev_counts <= COMMON_WINDOW_THRESHOLD))

        run_starts = np.flatnonzero(~is_continuation)
        lengths = np.diff(run_starts, append=len(word_indices)) + min_words - 1
        is_repeated = counts[run_starts] > 1
        word_indices = word_indices[run_starts][is_repeated]
        lengths = lengths[is_repeated]
        row_indices = words.text_of(word_indices)
        seen = set()
        suffix_texts = []
        for span in zip(word_indices.tolist(), lengths.tolist()):
            suffix = words.span(*span) + b" "
            suffix_texts.append(None if suffix in seen else suffix)
            seen.add(suffix)
        return pa.table(
            {
                "id": shard["id"].take(row_indices),
                "start": shard["start"].to_numpy()[row_indices]
                + word_indices
                - words.firsts[row_indices],
                "length": lengths,
                "suffix": pa.array(suffix_texts, pa.binary()),
            }
        )

    num_shards = estimate_shard_count(segments)
    schema = "id long, start long, length long, suffix binary"
    sharded = assign_shards(segments, num_shards, ["id", "start"])
    return with_corpus_counts(
        sharded,
        num_shards,
        hash_shard_windows,
        extract_suffixes,
        schema,
        full_keys=True,
    )


def _choose_partition_prefix(leaves: DataFrame, min_words: int) -> Column:
    """Build a partition key from each suffix's shortest prefix (1, 2, 4, ... words) whose group is small enough.

    Falls back to the suffix's first window. Groups with the same prefix length are disjoint, so at most a few
    oversized prefixes per shuffle partition are collected to the driver.
    """
    depths = [
        1 << power for power in range(min_words.bit_length()) if 1 << power < min_words
    ]
    *prefix_hashes, window_hash = [
        xxhash64(substring_index("suffix", " ", depth))
        for depth in (*depths, min_words)
    ]
    total_bytes = F.sum(octet_length("suffix"))
    max_group_bytes = (
        (leaves.agg(total_bytes).first()[0] or 0)
        * MAX_GROUP_FRACTION
        / get_shuffle_partitions(leaves.sparkSession)
    )
    if not prefix_hashes or not max_group_bytes:
        return window_hash
    group_sizes = (
        leaves.withColumn("prefix", explode(array(*prefix_hashes)))
        .groupBy("prefix")
        .agg(total_bytes.alias("size"))
    )
    oversized = (
        group_sizes.filter(col("size") > max_group_bytes)
        .toArrow()["prefix"]
        .to_pylist()
    )
    return coalesce(
        *[when(~prefix.isin(oversized), prefix) for prefix in prefix_hashes],
        window_hash,
    )


def _count_common_prefix_words(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    xor_bit_length = (
        int.from_bytes(left[:min_length]) ^ int.from_bytes(right[:min_length])
    ).bit_length()
    return left.count(b" ", 0, min_length - (xor_bit_length + 7) // 8)


def _remove_spans(shard: pa.Table, repeats: pa.Table) -> pa.Table:
    shard = deduplicate_by_id(shard)
    words = WordIndex(shard["text"])
    repeat_rows = pc.index_in(repeats["id"], shard["id"].combine_chunks()).to_numpy()
    starts = words.firsts[repeat_rows] + repeats["start"].to_numpy()
    num_bins = len(words.starts) + 1
    deltas = np.bincount(starts, minlength=num_bins) - np.bincount(
        starts + repeats["length"].to_numpy(), minlength=num_bins
    )
    is_removed = np.cumsum(deltas[:-1]) > 0

    removed_indices = np.flatnonzero(is_removed)
    row_indices = words.text_of(removed_indices)
    run_starts = np.flatnonzero(
        mark_run_starts(removed_indices - np.arange(len(removed_indices)), row_indices)
    )
    span_starts = removed_indices[run_starts]
    lengths = np.diff(run_starts, append=len(removed_indices))
    row_indices = row_indices[run_starts]
    text_ends = words.text_offsets[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_starts + lengths],
        text_ends[row_indices],
    )
    removed_bounds_by_row = defaultdict(list)
    for row_index, *byte_range in zip(
        row_indices.tolist(), words.starts[span_starts].tolist(), byte_ends.tolist()
    ):
        removed_bounds_by_row[row_index] += byte_range
    kept_texts = []
    for row, (start, end) in enumerate(
        zip(words.text_offsets.tolist(), text_ends.tolist())
    ):
        bounds = [start, *removed_bounds_by_row.get(row, ()), end]
        kept_texts.append(
            b"".join(
                words.data[low:high] for low, high in zip(bounds[::2], bounds[1::2])
            )
        )
    spans = to_struct_array(
        start=span_starts - words.firsts[row_indices], length=lengths
    )
    return pa.table(
        {
            "id": shard["id"],
            "n_words": words.counts,
            "n_removed": segment_sums(is_removed, words.firsts),
            "removed": to_list_array(
                spans,
                lengths_to_offsets(np.bincount(row_indices, minlength=len(shard))),
            ),
            "kept_text": pa.array(kept_texts, pa.binary()),
        }
    )
