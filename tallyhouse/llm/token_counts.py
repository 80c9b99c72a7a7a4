"""Count tokens per field or section of a text, tokenizing the full text once.

Tokenizing sections separately gives counts that differ from what a model sees, because tokens can cross section
boundaries. Instead, each token's character span is joined to the sections it overlaps, and an attribution rule
assigns each boundary-crossing token to exactly one section. A text's counts always sum to its total token count.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, concat_ws, length, lit, struct

from tallyhouse.llm.arrays import (
    mark_run_starts,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_struct_array,
    segment_sums,
)
from tallyhouse.llm.encoding import ENCODING_CHUNK_BYTES, broadcast_encoder
from tallyhouse.llm.texts import decode_texts, text_udf

# A boundary-crossing token is assigned to the first or last section it overlaps, or to the one with the largest
# character overlap (ties go to the earlier section).
ATTRIBUTION_RULES = ("first", "last", "largest")

SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
_TOKEN_COUNTS_SCHEMA = (
    "struct<n_tokens: long, n_outside: long,"
    " sections: array<struct<name: string, start: long, end: long, n_tokens: long, n_crossing: long>>>"
)
_PARAGRAPH = re.compile(r"\S[^\n]*\s*")


def paragraph_sections(texts: pa.Array) -> pa.Array:
    """Return one section per non-blank line, from its first non-whitespace character to the next section's start."""
    spans = [
        [match.span() for match in _PARAGRAPH.finditer(text)]
        for text in decode_texts(texts)
    ]
    starts, ends = (
        np.array([span for text_spans in spans for span in text_spans], np.int64)
        .reshape(-1, 2)
        .T.copy()
    )
    sections = to_struct_array(
        name=pa.repeat("paragraph", len(starts)), start=starts, end=ends
    )
    return to_list_array(
        sections, lengths_to_offsets(np.array(list(map(len, spans)), np.int64))
    )


def concat_fields(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field. Null fields are empty; sections exclude separators."""
    values = {
        name: coalesce(value.cast("string"), lit("")) for name, value in fields.items()
    }
    sections, start = [], lit(0)
    for name, value in values.items():
        sections.append(struct(lit(name), start, start + length(value)))
        start = start + length(value) + len(separator)
    return concat_ws(separator, *values.values()), array(*sections).cast(
        SECTIONS_SCHEMA
    )


def with_token_counts(
    df: DataFrame,
    tokenizer: str,
    text: Column,
    sections: Column | Callable[[pa.Array], pa.Array] = paragraph_sections,
    *,
    rule: str = "largest",
    output: str = "tokens",
) -> DataFrame:
    """Add a struct column with the text's ``n_tokens``, ``n_outside`` (tokens in no section) and ``sections``.

    ``tokenizer`` is the path to a ``tokenizers`` file. ``sections`` is either a ``SECTIONS_SCHEMA`` column of
    zero-based, end-exclusive character offsets, or a function that computes them for a chunk of texts. Each output
    section includes its ``n_tokens``, of which ``n_crossing`` extend beyond its boundaries. Sections are sorted by
    start and clipped to the text and to the end of the previous section, so they never overlap.

    Null text, a null section list, and a section with a null start or end are all treated as empty. Each row is
    counted independently, including duplicates, and text is never truncated. An existing ``output`` column is
    replaced; all other columns are preserved.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule is one of {ATTRIBUTION_RULES}")
    get_encoder, _ = broadcast_encoder(df.sparkSession, tokenizer, with_spans=True)
    find_sections, section_columns = (
        (None, [sections.cast(SECTIONS_SCHEMA)])
        if isinstance(sections, Column)
        else (sections, [])
    )

    def count_tokens(
        texts: pa.Array, input_sections: pa.Array | None = None
    ) -> pa.Array:
        token_offsets, _, token_starts, token_ends = get_encoder().encode(texts)
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
        names, starts, ends, offsets = _flatten_sections(
            find_sections(texts) if input_sections is None else input_sections,
            text_offsets,
        )
        n_contained, n_crossing = assign_tokens_to_sections(
            token_starts, token_ends, starts, ends, rule
        )
        text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
        section_counts = to_struct_array(
            name=names,
            start=starts - text_starts,
            end=ends - text_starts,
            n_tokens=n_contained + n_crossing,
            n_crossing=n_crossing,
        )
        totals = np.diff(token_offsets)
        n_outside = totals - segment_sums(n_contained + n_crossing, offsets)
        return to_struct_array(
            n_tokens=totals,
            n_outside=n_outside,
            sections=to_list_array(section_counts, offsets),
        )

    count_tokens_udf = text_udf(
        df.sparkSession, count_tokens, _TOKEN_COUNTS_SCHEMA, ENCODING_CHUNK_BYTES
    )
    return df.withColumn(output, count_tokens_udf(text, *section_columns))


def assign_tokens_to_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join sorted tokens to sorted sections; count each section's contained and assigned crossing tokens."""
    starts = starts.astype(token_starts.dtype)
    ends = ends.astype(token_starts.dtype)
    overlap_start = np.searchsorted(token_ends, starts, "right")
    overlap_end = np.where(
        starts < ends, np.searchsorted(token_starts, ends, "left"), overlap_start
    )
    contained_start = np.clip(
        np.searchsorted(token_starts, starts, "left"), overlap_start, overlap_end
    )
    contained_end = np.clip(
        np.searchsorted(token_ends, ends, "right"), contained_start, overlap_end
    )

    crossing_ranges = (overlap_start, contained_start - overlap_start), (
        contained_end,
        overlap_end - contained_end,
    )
    token_indices = np.concatenate(
        [
            concat_ranges(range_starts, counts)
            for range_starts, counts in crossing_ranges
        ]
    )
    section_indices = np.concatenate(
        [lengths_to_parent_indices(counts) for _, counts in crossing_ranges]
    )
    overlap_chars = np.minimum(
        token_ends[token_indices], ends[section_indices]
    ) - np.maximum(token_starts[token_indices], starts[section_indices])
    sort_key = {
        "first": section_indices,
        "last": -section_indices,
        "largest": -overlap_chars,
    }[rule]
    order = np.lexsort((section_indices, sort_key, token_indices))
    assigned_sections = section_indices[order][mark_run_starts(token_indices[order])]
    return contained_end - contained_start, np.bincount(
        assigned_sections, minlength=len(starts)
    )


def _flatten_sections(
    sections: pa.Array, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return section names, their starts and ends in the concatenated texts, and per-text offsets into these arrays."""
    counts = pc.list_value_length(sections).fill_null(0).to_numpy()
    names, *bounds = sections.flatten().flatten()
    row_indices = lengths_to_parent_indices(counts)
    text_starts = text_offsets[row_indices]
    text_lengths = np.diff(text_offsets)[row_indices]
    starts, ends = (
        text_starts + np.clip(bound.fill_null(0).to_numpy(), 0, text_lengths)
        for bound in bounds
    )
    ends = np.where(
        bounds[0].is_valid().to_numpy(zero_copy_only=False),
        np.maximum(starts, ends),
        starts,
    )
    order = np.lexsort((starts, row_indices))
    ends = np.maximum.accumulate(ends[order])
    return (
        names.take(order),
        np.maximum(starts[order], np.append(0, ends)[:-1]),
        ends,
        lengths_to_offsets(counts),
    )
