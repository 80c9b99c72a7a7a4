"""Detect benchmark contamination in documents using word-level Wu-Manber multi-pattern search.

The patterns are the word n-grams (windows) of the benchmark items. The search inspects only the last few words
of its window, called a block. A shift table gives the distance the window can safely advance. When the shift is
zero, the block's hash selects a bucket of candidate patterns, which are verified by comparing the words.
See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).

The benchmark is split into size-limited batches. Each batch's tables are broadcast, and the corpus is scanned once
per batch. A single batch needs no shuffle or materialization. With multiple batches, the passes materialize only
their hits, keyed by the SHA-256 of the text, and a Bloom filter limits the join to rows that may have hits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    isnotnull,
    lit,
    sha2,
    size,
    struct,
    unhex,
)

from tallyhouse.llm.arrays import to_list_array, concat_ranges, to_struct_array
from tallyhouse.llm.bloom import split_by_bloom_filter
from tallyhouse.llm.rows import get_unused_column_name
from tallyhouse.llm.texts import NOT_ALPHANUMERIC, WordIndex, hash_windows_at, text_udf
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize, release_materialized

WINDOW_WORDS = 10
# Maximum bytes of benchmark text per pass. The lookup tables use about eight times as much memory.
MAX_PASS_BYTES = 8 << 20
# The search is vectorized over lanes of this many words, which all advance in lockstep.
LANE_WORDS = 256

_CONTAMINATION_SCHEMA = (
    "struct<n_words: long, hit_words: array<long>, item_ids: array<string>>"
)
_ARRAY_FIELDS = "hit_words", "item_ids"
_NON_ALPHANUMERIC_TO_SPACE = bytes.maketrans(
    NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC)
)
_HALF_HASH_BITS = np.uint64(32)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    output: str = "contamination",
    window: int = WINDOW_WORDS,
    max_pass_bytes: int = MAX_PASS_BYTES,
) -> DataFrame:
    """Add a struct column with each text's ``n_words``, ``hit_words`` (0-based positions) and matched ``item_ids``.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are runs of ASCII letters, ASCII digits and
    non-ASCII characters, with A-Z lowercased. An item's patterns are all its n-grams of ``window`` words, or
    the whole item if it is shorter. A word is a hit if it falls within any occurrence of any pattern.

    Null and empty texts have no words, and null and empty items have no patterns. An item with a null id produces
    hits but is omitted from ``item_ids``, which is deduplicated and sorted as strings. Each row is evaluated
    independently, including duplicates, and texts are never truncated. Other columns are preserved, but an
    existing ``output`` column is overwritten.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark, pass_hits, matcher_broadcast, search_udf = docs.sparkSession, [], None, None
    for item_ids, texts in _split_benchmark(benchmark, max_pass_bytes):
        if matcher_broadcast is not None:
            pass_hits.append(
                materialize(_find_hits_by_digest(docs, docs[text], search_udf))
            )
            matcher_broadcast.destroy()
        matcher_broadcast = spark.sparkContext.broadcast(
            BenchmarkMatcher(item_ids, texts, window)
        )
        search_udf = text_udf(
            spark,
            lambda chunk, matcher_broadcast=matcher_broadcast: matcher_broadcast.value.search(
                chunk
            ),
            _CONTAMINATION_SCHEMA,
        )
    if not pass_hits:
        return docs.withColumn(output, search_udf(docs[text]))
    joined, hits_column = _with_previous_hits(docs, text, pass_hits)
    merged = joined.withColumn(
        hits_column, _merge_hits(search_udf(joined[text]), joined[hits_column])
    )
    return (
        merged
        if hits_column == output
        else merged.withColumn(output, merged[hits_column]).drop(hits_column)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window: int = WINDOW_WORDS,
    max_pass_bytes: int = MAX_PASS_BYTES,
) -> DataFrame:
    """Return the rows for which ``with_contamination`` finds no hits, preserving all columns."""
    hits_column = get_unused_column_name(docs)
    annotated = with_contamination(
        docs,
        benchmark,
        text=text,
        output=hits_column,
        window=window,
        max_pass_bytes=max_pass_bytes,
    )
    return annotated.filter(size(annotated[hits_column]["hit_words"]) == 0).drop(
        hits_column
    )


class PatternTable:
    """Wu-Manber tables for patterns of one length, each identified by its starting word index in the benchmark."""

    def __init__(self, hashes: np.ndarray, starts: np.ndarray, length: int):
        self.length = length
        self.block = min(3, (length + 1) // 2)
        max_shift = length - self.block + 1
        self.shifts = np.full(
            1 << (8 * len(starts) + 1024).bit_length(), min(max_shift, 255), np.uint8
        )
        for shift in reversed(range(min(max_shift, 255))):
            self.shifts[self._slots(hashes, starts - shift)] = shift
        keys = self._keys(hashes, starts)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.firsts = starts[order]

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the start positions of the candidate windows that the shift table cannot skip."""
        num_windows = len(hashes) - self.length + 1
        positions = np.arange(0, max(num_windows, 0), LANE_WORDS)
        lane_ends = np.minimum(positions + LANE_WORDS, num_windows)
        candidates = [positions[:0]]
        while len(positions):
            shifts = self.shifts[self._slots(hashes, positions)]
            candidates.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            positions, lane_ends = (
                positions[positions < lane_ends],
                lane_ends[positions < lane_ends],
            )
        return np.concatenate(candidates)

    def buckets(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """For each window with a non-empty bucket, return its start and the range of ``firsts`` to compare against."""
        keys = self._keys(hashes, starts)
        lows = np.searchsorted(self.keys, keys, "left")
        highs = np.searchsorted(self.keys, keys, "right")
        return zip(*[column[lows < highs].tolist() for column in (starts, lows, highs)])

    def _suffixes(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return hash_windows_at(hashes, starts + self.length - self.block, self.block)

    def _slots(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (
            self._suffixes(hashes, starts) & np.uint64(len(self.shifts) - 1)
        ).astype(np.int64)

    def _keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine the suffix hash, which selects the bucket, with the prefix hash, which sorts and narrows it."""
        prefixes = hash_windows_at(hashes, starts, self.length - self.block)
        return (
            self._suffixes(hashes, starts) << _HALF_HASH_BITS
            | prefixes >> _HALF_HASH_BITS
        )


class BenchmarkMatcher:
    """Matches texts against a batch of benchmark items.

    Each pattern length gets its own tables, because the shortest pattern in a table limits its maximum shift.
    """

    def __init__(self, item_ids: list[str | None], texts: list[bytes], window: int):
        self.item_ids = item_ids
        self.words = words = WordIndex(
            pa.array(texts, pa.binary()), NOT_ALPHANUMERIC, lower=True
        )
        starts_by_length = {
            length: words.firsts[:-1][words.counts == length]
            for length in range(1, window)
        }
        starts_by_length[window] = words.windows(window)[0]
        self.tables = [
            PatternTable(words.hashes, starts, length)
            for length, starts in starts_by_length.items()
            if len(starts)
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        words = WordIndex(texts, NOT_ALPHANUMERIC, lower=True)
        hit_mask = np.zeros(len(words.starts), bool)
        item_ids_by_text = defaultdict(set)
        for table in self.tables:
            matches = list(self._occurrences(table, words))
            starts = np.array([start for start, _ in matches], np.int64)
            hit_mask[concat_ranges(starts, np.full(len(starts), table.length))] = True
            for text_index, (_, item_ids) in zip(
                words.text_of(starts).tolist(), matches
            ):
                item_ids_by_text[text_index] |= item_ids
        hit_positions = np.flatnonzero(hit_mask)
        return to_struct_array(
            n_words=words.counts,
            hit_words=to_list_array(
                hit_positions - words.firsts[words.text_of(hit_positions)],
                np.searchsorted(hit_positions, words.firsts),
            ),
            item_ids=pa.array(
                [sorted(item_ids_by_text[i] - {None}) for i in range(len(texts))],
                pa.list_(pa.string()),
            ),
        )

    def _occurrences(
        self, table: PatternTable, words: WordIndex
    ) -> Iterator[tuple[int, set[str | None]]]:
        candidates = table.stops(words.hashes)
        candidates = candidates[
            words.text_of(candidates) == words.text_of(candidates + table.length - 1)
        ]
        bucket_cache: dict[int, dict[bytes, set[str | None]]] = {}
        for start, low, high in table.buckets(words.hashes, candidates):
            if low not in bucket_cache:
                bucket_cache[low] = bucket = defaultdict(set)
                pattern_starts = table.firsts[low:high]
                for pattern_start, item_index in zip(
                    pattern_starts.tolist(), self.words.text_of(pattern_starts).tolist()
                ):
                    bucket[
                        _normalize_span(self.words, pattern_start, table.length)
                    ].add(self.item_ids[item_index])
            if item_ids := bucket_cache[low].get(
                _normalize_span(words, start, table.length)
            ):
                yield start, item_ids


def _normalize_span(words: WordIndex, first: int, length: int) -> bytes:
    return b" ".join(
        words.span(first, length).translate(_NON_ALPHANUMERIC_TO_SPACE).split()
    )


def _hash_text(text: Column) -> Column:
    return unhex(sha2(coalesce(text, lit("")), 256))


def _find_hits_by_digest(
    docs: DataFrame, text: Column, search_udf: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per distinct text with hits. Duplicates are combined map-side, before the shuffle."""
    # A row filter on the UDF result would make Spark evaluate the UDF twice.
    non_empty_result = explode(
        F.filter(array(search_udf(text)), lambda result: size(result["hit_words"]) > 0)
    )
    hits = docs.select(text.alias("text"), non_empty_result.alias("found"))
    return hits.select(
        _hash_text(col("text")).alias("digest"),
        *[f"found.{name}" for name in _ARRAY_FIELDS],
    ).distinct()


def _with_previous_hits(
    docs: DataFrame, text: str, pass_hits: list[DataFrame]
) -> tuple[DataFrame, str]:
    """Add a column of each text's hits from earlier passes (null if none). Return the DataFrame and column name."""
    merged_hits = struct(
        *[
            array_distinct(flatten(collect_list(name))).alias(name)
            for name in _ARRAY_FIELDS
        ]
    )
    hits = materialize(
        reduce(DataFrame.union, pass_hits)
        .groupBy("digest")
        .agg(merged_hits.alias("found"))
    )
    release_materialized(*pass_hits)
    join_key = get_unused_column_name(docs)
    keyed = docs.withColumn(join_key, _hash_text(docs[text]))
    hits_column = get_unused_column_name(keyed)
    candidates, unmatched = split_by_bloom_filter(
        keyed, join_key, hits.select("digest")
    )
    joined = lookup_join(candidates, hits.toDF(join_key, hits_column), join_key).drop(
        join_key
    )
    return (
        joined.union(unmatched.drop(join_key).withColumn(hits_column, lit(None))),
        hits_column,
    )


def _split_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[tuple[list[str | None], list[bytes]]]:
    """Yield batches of up to ``max_bytes``, or a single oversized item. An empty benchmark yields one empty batch."""
    items = benchmark.filter(isnotnull("text")).select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    item_ids, texts, batch_bytes = [], [], 0
    for item_id, text in items.toLocalIterator():
        if texts and batch_bytes + len(text) + 1 > max_bytes:
            yield item_ids, texts
            item_ids, texts, batch_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(bytes(text))
        batch_bytes += len(text) + 1
    yield item_ids, texts


def _merge_hits(current: Column, previous: Column) -> Column:
    merged = [
        array_sort(array_union(current[name], coalesce(previous[name], array())))
        for name in _ARRAY_FIELDS
    ]
    return struct(
        current["n_words"].alias("n_words"),
        *[column.alias(name) for column, name in zip(merged, _ARRAY_FIELDS)],
    )
