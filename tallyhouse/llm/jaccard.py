"""Cluster documents by the exact Jaccard similarity of their word shingles, using signature trees.

A single tree over the whole corpus would have every bit set near its root and prune nothing there. The corpus is
therefore first split into overlapping neighbourhoods, such that every similar pair shares at least one:

1. Shingles are counted across all documents and sorted by ascending frequency. Two similar sets must share a
   shingle in their prefixes (prefix filtering), and a set with too many unique shingles cannot match any other.
2. Sets that share a prefix shingle are grouped under their minimum id, the leader. Near-duplicates usually have
   the same leader, so a set belongs to few neighbourhoods regardless of how many shingles it has.
3. A signature tree is built for each neighbourhood, and a dual-tree traversal finds its matching pairs.

A neighbourhood too large for one task is first joined in random tiles, which connects its large near-duplicate
clusters. If several clusters remain, ``crowds`` splits it on additional shared tokens. Any cell that is still too
large gets a tree whose upper levels are tables (``signature_tiles``), and only tiles that could match are joined.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sha2,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    iter_record_batches,
    mark_run_starts,
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    iter_rows,
    sort_segments,
    segment_sums,
    unpack,
)
from tallyhouse.llm.cluster import materialize_and_clean_shuffle
from tallyhouse.llm.crowds import LAST_BAND, OversizedCellSplitter
from tallyhouse.llm.fingerprints import (
    CountLookup,
    assign_shards,
    deduplicate_by_id,
    estimate_shard_count,
    with_corpus_counts,
)
from tallyhouse.llm.rows import select_id_and_text, exclude_ids
from tallyhouse.llm.signature_tiles import build_tile_pairs
from tallyhouse.llm.signature_tree import SignatureJoin
from tallyhouse.llm.texts import WordIndex, hash_windows_at, hash_windows
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize, release_materialized

SHINGLE_WORDS = 5
THRESHOLD = 0.75
# Approximate shingles per tile. Each set adds a fixed overhead, which also bounds the number of sets per tile.
TILE_SHINGLES = 250_000
SET_OVERHEAD = 128
# Tie-breaking bits that distinguish passages with the same frequency.
TIE_BITS = 8

_LINK_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})
_SHINGLE_SET_SCHEMA = (
    "id long, size long, tokens binary, weight long, prefix array<long>, short_prefix long, short_band long,"
    " least_token long, bands array<struct<band: long, start: long>>"
)


def find_jaccard_components(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id``, the minimum id in the connected component, for each id.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set is its distinct n-grams of
    ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two documents match if their
    Jaccard similarity is greater than or equal to ``threshold``. Shingles are compared by 64-bit hashes.

    Null or blank text has an empty set and matches nothing. Ids must be integers; rows with the same id are
    deduplicated, keeping the minimum text. A row with a null id matches nothing and has a null ``component_id``.
    Each text is loaded in full, regardless of length, and uses about twenty times its size in task memory.
    Other columns are not read, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold lies above 0 and up to 1, and a shingle has at least one word"
        )
    exact_threshold = Fraction(str(threshold))
    sets = materialize_and_clean_shuffle(
        _build_shingle_sets(
            select_id_and_text(docs, id_column, text), shingle_words, exact_threshold
        )
    )
    candidates = sets.filter(isnotnull("weight"))
    duplicates = _find_duplicate_sets(candidates)
    members = _build_neighbourhoods(candidates.join(duplicates, "id", "left_anti"))
    components = _find_connected_components(
        members, candidates, exact_threshold, tile_shingles
    )

    doc_nodes = (
        sets.select("id", "size")
        .join(duplicates, "id", "left")
        .withColumn("node", coalesce("original", "id"))
    )
    result = materialize_and_clean_shuffle(
        lookup_join(doc_nodes, components, "node").select(
            col("id").alias(id_column),
            col("size").alias("n_shingles"),
            coalesce("root", "node").alias("component_id"),
        )
    )
    release_materialized(sets, duplicates, members)
    return result


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", **settings
) -> DataFrame:
    """Keep the rows with the minimum id in each ``find_jaccard_components`` component, preserving all columns."""
    components = find_jaccard_components(docs, id_column=id_column, **settings).toDF(
        "id", "size", "smallest"
    )
    return exclude_ids(
        docs,
        id_column,
        materialize(components.filter(col("id") != col("smallest")).select("id")),
    )


def compute_shingle_hashes(
    texts: pa.Array | pa.ChunkedArray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with per-text offsets."""
    words = WordIndex(texts, lower=True)
    window_starts, offsets = words.windows(size)
    hashes = hash_windows(words.hashes, size)[window_starts]
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short_rows):
        short_hashes = np.empty(len(short_rows), np.uint64)
        for count in range(1, size):
            count_mask = words.counts[short_rows] == count
            short_hashes[count_mask] = hash_windows_at(
                words.hashes, words.firsts[short_rows[count_mask]], count
            )
        hashes = np.insert(hashes, offsets[short_rows], short_hashes)
        offsets = offsets + np.searchsorted(short_rows, np.arange(len(offsets)))
    distinct_mask = sort_segments(hashes, offsets)
    return hashes[distinct_mask], lengths_to_offsets(
        segment_sums(distinct_mask, offsets)
    )


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each document's set ``size`` and, for match candidates, the ``tokens`` shared with other documents.

    Any matching set shares a token in ``prefix``. A match of equal or greater size shares one of the first
    ``short_prefix`` tokens, which end in ``short_band``. Both prefixes exclude shingles unique to the document.
    ``bands`` are the runs of tokens with the same count.
    """
    min_overlap_ratio = 2 * threshold / (1 + threshold)

    def extract_shingles(shard: pa.Table) -> np.ndarray:
        return compute_shingle_hashes(
            deduplicate_by_id(shard.filter(shard["id"].is_valid()))["text"],
            shingle_words,
        )[0]

    def build_shard_sets(shard: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        shard = deduplicate_by_id(shard)
        hashes, offsets = compute_shingle_hashes(shard["text"], shingle_words)
        counts = lookup_counts(hashes)
        sizes = np.diff(offsets)
        n_shared = segment_sums(counts > 1, offsets)
        has_id = shard["id"].is_valid().to_numpy()
        is_candidate = (
            has_id
            & (sizes > 0)
            & (n_shared * threshold.denominator >= sizes * threshold.numerator)
        )
        tokens = [hashes[:0]]
        prefixes = [hashes[:0]]
        bands = [np.zeros((2, 0), np.int64)]
        prefix_sizes, short_sizes, short_bands, min_tokens, band_counts = np.zeros(
            (5, len(sizes)), np.int64
        )
        for row in np.flatnonzero(is_candidate).tolist():
            row_slice = slice(offsets[row], offsets[row + 1])
            size = int(sizes[row])
            order = np.argsort(counts[row_slice], kind="stable")[size - n_shared[row] :]
            sorted_tokens = hashes[row_slice][order]
            sorted_counts = np.append(counts[row_slice][order], LAST_BAND)
            prefix_sizes[row] = n_shared[row] - math.ceil(threshold * size) + 1
            short_sizes[row] = n_shared[row] - math.ceil(min_overlap_ratio * size) + 1
            tokens.append(sorted_tokens)
            prefixes.append(sorted_tokens[: prefix_sizes[row]])
            starts = np.flatnonzero(mark_run_starts(sorted_counts))
            bands.append([sorted_counts[starts], starts + size - n_shared[row]])
            short_bands[row], band_counts[row] = sorted_counts[
                max(short_sizes[row] - 1, 0)
            ], len(starts)
            # Extend the short prefix to the end of its band so that all tokens of a passage get the same leader.
            short_sizes[row] = np.searchsorted(
                sorted_counts, short_bands[row], "right"
            ) * (short_sizes[row] > 0)
            min_tokens[row] = sorted_tokens.view(np.int64).min()
        band_structs = pa.StructArray.from_arrays(
            list(np.hstack(bands)), ["band", "start"]
        )
        return pa.table(
            {
                "id": shard["id"],
                "size": sizes,
                "tokens": pack_binary(
                    np.concatenate(tokens), lengths_to_offsets(n_shared * is_candidate)
                ),
                "weight": pa.array(n_shared + SET_OVERHEAD, mask=~is_candidate),
                "prefix": to_list_array(
                    np.concatenate(prefixes).view(np.int64),
                    lengths_to_offsets(prefix_sizes),
                ),
                "short_prefix": short_sizes,
                "short_band": short_bands,
                "least_token": min_tokens,
                "bands": to_list_array(band_structs, lengths_to_offsets(band_counts)),
            }
        )

    n_shards = estimate_shard_count(texts)
    sharded = assign_shards(texts, n_shards)
    return with_corpus_counts(
        sharded,
        n_shards,
        extract_shingles,
        build_shard_sets,
        _SHINGLE_SET_SCHEMA,
        full_keys=False,
        tie_bits=TIE_BITS,
    )


def _find_duplicate_sets(candidates: DataFrame) -> DataFrame:
    """Map each duplicate ``id`` to its ``original``, the minimum id with an identical shingle set."""
    fully_shared = candidates.filter(col("weight") == col("size") + SET_OVERHEAD)
    digests = materialize(
        fully_shared.select("id", unhex(sha2("tokens", 256)).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(F.min("id").alias("original"))
    duplicates = lookup_join(digests, originals, "digest", "inner").filter(
        col("id") != col("original")
    )
    result = materialize_and_clean_shuffle(duplicates.select("id", "original"))
    release_materialized(digests)
    return result


def _build_neighbourhoods(sets: DataFrame) -> DataFrame:
    """Return each set's ``id`` and ``weight`` per prefix-token ``leader``, with the first and last token position."""
    entries = sets.select(
        "id", "weight", "short_prefix", posexplode("prefix").alias("place", "token")
    )
    entries = materialize_and_clean_shuffle(
        entries.withColumn("leads", col("place") < col("short_prefix")).drop(
            "short_prefix"
        )
    )
    leaders = entries.groupBy("token").agg(
        F.min(when(col("leads"), col("id"))).alias("leader"),
        F.count("*").alias("holders"),
    )
    leaders = materialize_and_clean_shuffle(
        leaders.filter(isnotnull("leader") & (col("holders") > 1)).drop("holders")
    )
    entries_with_leader = lookup_join(entries, leaders, "token", "inner")
    position_aggs = F.min("place").alias("first"), F.max("place").alias("last")
    members = materialize_and_clean_shuffle(
        entries_with_leader.groupBy("leader", "id", "weight").agg(*position_aggs)
    )
    release_materialized(entries, leaders)
    return members


def _find_connected_components(
    members: DataFrame, sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the minimum id in its connected component."""
    # A task can hold two tiles, so it can also hold a cell of that size.
    fits_in_task = col("total") <= 2 * tile_shingles
    splitter = OversizedCellSplitter(sets, threshold, tile_shingles)
    oversized_leaders = materialize_and_clean_shuffle(
        members.groupBy("leader")
        .agg(F.sum("weight").alias("total"))
        .filter(~fits_in_task)
        .select("leader")
    )
    small_cells = lookup_join(
        members, oversized_leaders, "leader", "left_anti"
    ).selectExpr("leader AS cell", "id", "id AS label")
    if oversized_leaders.isEmpty():
        return connected_components(
            materialize_and_clean_shuffle(_links(small_cells, sets, threshold))
        )

    cells = splitter.separated(
        materialize_and_clean_shuffle(
            _neighbourhoods_to_cells(members, oversized_leaders, sets)
        )
    )
    # Assign each set in an oversized cell to two tiles so that clusters are connected across tiles.
    n_tiles = when(fits_in_task, 1).otherwise(ceil(col("total") / tile_shingles))
    tile_keys = [
        xxhash64("cell", pmod(xxhash64("id", lit(salt)), n_tiles)) for salt in range(2)
    ]
    tiled_cells = cells.select(
        explode(array_distinct(array(*tile_keys))), "id", "label"
    )
    components = connected_components(
        materialize_and_clean_shuffle(
            _links(small_cells.union(tiled_cells), sets, threshold)
        )
    )

    cells_with_root = cells.filter(~fits_in_task).join(
        components.toDF("id", "root"), "id", "left"
    )
    cells = splitter.split(
        materialize_and_clean_shuffle(
            cells_with_root.withColumn("label", coalesce("root", "id")).drop(
                "root", "total"
            )
        )
    )
    if cells.isEmpty():
        return components
    cells_to_join = cells.filter(fits_in_task).select("cell", "id", "label")
    if not cells.filter(~fits_in_task).isEmpty():
        cells_to_join = cells_to_join.union(
            build_tile_pairs(
                cells.filter(~fits_in_task), sets, threshold, tile_shingles
            )
        )
    links = materialize_and_clean_shuffle(_links(cells_to_join, sets, threshold))
    return (
        components if links.isEmpty() else connected_components(components.union(links))
    )


def _neighbourhoods_to_cells(
    members: DataFrame, leaders: DataFrame, sets: DataFrame
) -> DataFrame:
    """Convert the neighbourhoods of the given ``leaders`` to the cell schema used by ``crowds``.

    A pair only needs to be found in the neighbourhood of its first common token, so tokens before a member's
    first token there count as ``missed``. All tokens of a neighbourhood are in its leader's short prefix.
    """
    leader_bands = leaders.join(
        sets.selectExpr("id AS leader", "short_band AS past"), "leader"
    )
    enriched_members = lookup_join(members, leader_bands, "leader", "inner").join(
        sets.select("id", "size"), "id"
    )
    n_unshared = col("size") - (col("weight") - SET_OVERHEAD)
    position_cols = (n_unshared + col("first")).alias("missed"), (
        n_unshared + col("last")
    ).alias("reach")
    key_cols = col("leader").alias("cell"), "id", col("id").alias("label")
    return enriched_members.select(*key_cols, "weight", "size", "past", *position_cols)


def _links(cells: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join each cell with a signature tree and link each label to the minimum label in its component."""

    def join_cell(members: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int]]:
        labels, sizes, tokens = map(list, zip(*sorted(members)))
        join = SignatureJoin(
            *unpack(pa.array(tokens, pa.binary()), np.uint64), sizes, labels, threshold
        )
        min_label_by_root: dict[int, int] = {}
        targets = {
            label: min_label_by_root.setdefault(join.root(member), label)
            for member, label in enumerate(labels)
        }
        return ((label, target) for label, target in targets.items() if label != target)

    def join_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_cell = itertools.groupby(iter_rows(batches), lambda row: row[0])
        return iter_record_batches(
            (
                link
                for _, rows in by_cell
                for link in join_cell([row[1:] for row in rows])
            ),
            _LINK_SCHEMA,
        )

    # Most cells have only two or three sets, so iterate over each partition to avoid per-group UDF call overhead.
    cells_with_tokens = cells.join(sets.select("id", "size", "tokens"), "id").select(
        "cell", "label", "size", "tokens"
    )
    sorted_cells = cells_with_tokens.repartition("cell").sortWithinPartitions("cell")
    return sorted_cells.mapInArrow(join_cells, "node long, root long")
