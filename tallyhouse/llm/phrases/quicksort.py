"""Count frequent prefixes by multikey three-way quicksort of suffix pointers (Bentley and Sedgewick, 1997).

A partition holds pointers to suffixes that share a prefix up to some depth. It is split around a pivot word into
the suffixes whose next word is less than, equal to and greater than the pivot. The equal partition contains all
occurrences of one phrase, so its size is that phrase's count, and only it advances to the next word. Partitions
with too few occurrences cannot contain a frequent phrase and are pruned without sorting. Each step is vectorized
across all active partitions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets


class FrequentPrefixes(NamedTuple):
    """For each frequent prefix: the index of a suffix that starts with it, its length in words, and its count."""

    suffixes: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def find_frequent_prefixes(
    suffixes: np.ndarray, weights: np.ndarray, min_count: int, end: int
) -> FrequentPrefixes:
    """Return the prefixes of the rows of ``suffixes`` whose ``weights`` sum to at least ``min_count``.

    Each row holds word ids up to the maximum depth. Shorter rows are padded with ``end``.
    """
    words, width = suffixes.ravel(), suffixes.shape[1]
    # Each pointer advances along its suffix, so it always points at the next word to compare.
    pointers = np.arange(
        0, len(words), width, dtype=np.min_scalar_type(-len(words) - 1)
    )
    sizes = np.array([len(pointers)])
    results = [(pointers[:0], sizes[:0])]
    rng = np.random.default_rng(0)
    while len(pointers):
        keys = words.take(pointers)
        starts = lengths_to_offsets(sizes)[:-1]
        pivots = np.sort(
            keys[starts + rng.integers(sizes, size=(3, len(sizes)))], axis=0
        )[1]
        pivot_per_key = np.repeat(pivots, sizes)
        partitions = []
        for compare in (np.less, np.equal, np.greater):
            indices = np.flatnonzero(compare(keys, pivot_per_key))
            child_starts = np.searchsorted(indices, starts)
            child_sizes = np.diff(child_starts, append=len(indices))
            cumulative_weights = lengths_to_offsets(weights.take(indices))
            counts = (
                cumulative_weights[child_starts + child_sizes]
                - cumulative_weights[child_starts]
            )
            is_active = counts >= min_count
            if compare is np.equal:
                is_active &= pivots != end
                last_word_pointers = pointers[indices[child_starts[is_active]]]
                results.append((last_word_pointers, counts[is_active]))
                is_active[
                    np.flatnonzero(is_active)[last_word_pointers % width == width - 1]
                ] = False
            if child_sizes[~is_active].any():
                indices = indices[np.repeat(is_active, child_sizes)]
            partitions.append(
                (
                    pointers.take(indices) + (compare is np.equal),
                    weights.take(indices),
                    child_sizes[is_active],
                )
            )
        pointers, weights, sizes = map(np.concatenate, zip(*partitions))
    last_word_pointers, counts = map(np.concatenate, zip(*results))
    rows, depths = np.divmod(last_word_pointers.astype(np.int64), width)
    return FrequentPrefixes(rows, depths + 1, counts)
