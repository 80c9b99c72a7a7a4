"""Split text into words and hash words and sliding windows, a few megabytes at a time within a task."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_replace

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    iter_bounded_slices,
    unpack,
)
from tallyhouse.llm.cluster import ship_library

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096

# Word separators: either ASCII whitespace or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Matches whitespace that is not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# The SplitMix64 finaliser multipliers and the 64-bit golden ratio constant.
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB
_GOLDEN = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words longer than this are too rare to benefit from vectorized hashing.
_LONG_WORD_BYTES = 64


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null is treated as empty."""
    return regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices that bound a task's working memory by the chunk size or the longest text."""
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes, CHUNK_ROWS
    )


def text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each chunk of texts and the matching rows of any other columns."""
    ship_library(spark)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = list(chunks(columns[0], chunk_bytes)) or [slice(0, 0)]
        return pa.concat_arrays(
            [func(*[column[row_slice] for column in columns]) for row_slice in slices]
        )

    return arrow_udf(apply_in_chunks, return_type)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Null is treated as empty, and invalid UTF-8 is replaced with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
    ]


def concat_with_newlines(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return one buffer of newline-terminated texts and their offsets in it. Null is treated as empty."""
    data, offsets = unpack(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b"\n")
    )
    return data.tobytes(), offsets


class WordIndex:
    """Flat index of the words in a batch of texts: text ``i`` covers word indices ``firsts[i]:firsts[i + 1]``."""

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = WHITE_SPACE,
        lower: bool = False,
    ):
        data, self.text_offsets = concat_with_newlines(texts)
        self.data = data.lower() if lower else data
        is_word_byte = np.frombuffer(
            b"\0" + self.data.translate(bytes(b not in separators for b in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.firsts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def span(self, start: int, count: int) -> bytes:
        """Return ``count`` words from word index ``start``, including the separators between them."""
        return self.data[self.starts[start] : self.ends[start + count - 1]]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``size``-word window within a text, and per-text offsets into them."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.firsts[:-1], counts), lengths_to_offsets(counts)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, vectorized across spans in 8-byte blocks."""
    blocks = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            blocks[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] * np.uint64(_GOLDEN) ^ block)
        pending = pending[remaining_bytes > 8]
    for index in pending.tolist():
        hashes[index] = int.from_bytes(
            hashlib.blake2b(data[starts[index] : ends[index]], digest_size=8).digest()
        )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(_MIX_FIRST)
    values ^= values >> np.uint64(27)
    values *= np.uint64(_MIX_SECOND)
    values ^= values >> np.uint64(31)
    return values


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` words."""
    return (
        mix64(_compute_polynomial_hashes(hashes, size))
        if len(hashes) >= size
        else hashes[:0]
    )


def hash_windows_at(
    hashes: np.ndarray, window_starts: np.ndarray, size: int
) -> np.ndarray:
    """Compute ``hash_windows`` for only the windows that begin at ``window_starts``."""
    combined = np.zeros(len(window_starts), np.uint64)
    for offset in range(size):
        combined = combined * np.uint64(_GOLDEN) + hashes[window_starts + offset]
    return mix64(combined)


def _compute_polynomial_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    if size == 1:
        return hashes
    half_size = size // 2
    half_hashes = _compute_polynomial_hashes(hashes, half_size)
    combined = (
        half_hashes[:-half_size] * np.uint64(pow(_GOLDEN, half_size, 1 << 64))
        + half_hashes[half_size:]
    )
    return (
        combined[:-1] * np.uint64(_GOLDEN) + hashes[size - 1 :]
        if size % 2
        else combined
    )
