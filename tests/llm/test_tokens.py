"""Tests for encoding, token attribution and packing against whole-text tokenization and a reference scheduler."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from tokenizers import Tokenizer

from tallyhouse.llm import encoding
from tallyhouse.llm.encoding import Encoder
from tallyhouse.llm.packing import assemble_sequences, pack_mixture
from tallyhouse.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from tallyhouse.llm.round_robin import DeficitRoundRobin, TokenRuns
from tallyhouse.llm.token_counts import (
    ATTRIBUTION_RULES,
    SECTIONS_SCHEMA,
    concat_fields,
    paragraph_sections,
    with_token_counts,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    join_with_random_whitespace,
    with_conflicting_columns,
)
from tests.snapshots import make_df

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
FRAGMENTS = [
    *"aBs1 \n\t.,'!|<>-é ̌JΣ🙂",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "The",
]


def load_reference_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_str(
        json.dumps(json.loads(Path(path).read_text()) | {"post_processor": None})
    )


@pytest.fixture(scope="module")
def packing_tokenizer(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/{PACKING_TOKENIZER}"


@pytest.fixture(scope="module")
def counting_tokenizer(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/{COUNTING_TOKENIZER}"


@pytest.mark.parametrize("with_spans", [False, True])
@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_cached_encoding_matches_whole_text_encoding(
    tokenizer_dir, monkeypatch, name, with_spans
):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_BYTES", 20_000)
    path = f"{tokenizer_dir}/{name}"
    encoder = Encoder(Path(path).read_text(), with_spans)
    reference_tokenizer = load_reference_tokenizer(path)
    assert encoder.cuts_freely

    def assert_matches_reference(texts: list[str | None]) -> None:
        offsets, ids, *spans = encoder.encode(pa.array(texts, pa.string()))
        char_offset = 0
        for i, text in enumerate(texts):
            expected, token_slice = reference_tokenizer.encode(
                text or "", add_special_tokens=False
            ), slice(offsets[i], offsets[i + 1])
            assert ids[token_slice].tolist() == expected.ids
            assert (
                not spans
                or list(
                    zip(
                        *[
                            (bounds[token_slice] - char_offset).tolist()
                            for bounds in spans
                        ]
                    )
                )
                == expected.offsets
            )
            char_offset += len(text or "")

    for texts in (EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[:9], [], [None]):
        assert_matches_reference(texts)
    texts_strategy = st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=3
    )
    settings(max_examples=400, deadline=None, database=None)(
        given(texts_strategy)(assert_matches_reference)
    )()


def test_unrecognized_tokenizer_falls_back_to_whole_text_encoding(counting_tokenizer):
    config = json.loads(Path(counting_tokenizer).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(config), False)
    assert not encoder.cuts_freely
    assert (
        encoder.encode(pa.array(["a,b\nc"]))[1].tolist()
        == encoder.tokenizer.encode("a,b\nc").ids
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_rule_assigns_each_token_to_at_most_one_section(
    spark, counting_tokenizer, rule
):
    rng = random.Random(1)
    reference_tokenizer = load_reference_tokenizer(counting_tokenizer)
    texts = [
        *EDGE_CASE_TEXTS,
        *["Tokens straddle internationalisation boundaries 🙂 霧沢"] * 40,
    ]
    rows, expected = [], []
    for doc_id, text in enumerate(texts):
        boundaries = sorted(
            rng.choices(range(len(text or "") + 1), k=rng.randint(0, 25))
        )
        spans = [span for span in zip(boundaries, boundaries[1:]) if rng.random() < 0.8]
        rows.append(
            (
                doc_id,
                text,
                [{"name": "s", "start": start, "end": end} for start, end in spans],
            )
        )
        counts, crossing_counts, token_spans = (
            Counter(),
            Counter(),
            reference_tokenizer.encode(text or "").offsets,
        )
        for token_start, token_end in token_spans:
            overlaps = {
                i: min(token_end, end) - max(token_start, start)
                for i, (start, end) in enumerate(spans)
            }
            if overlapping := [i for i, overlap in overlaps.items() if overlap > 0]:
                section_idx = {
                    "first": overlapping[0],
                    "last": overlapping[-1],
                    "largest": max(overlapping, key=overlaps.get),
                }[rule]
                counts[section_idx] += 1
                crossing_counts[section_idx] += (
                    overlaps[section_idx] < token_end - token_start
                )
        sections = [
            section | {"n_tokens": counts[i], "n_crossing": crossing_counts[i]}
            for i, section in enumerate(rows[-1][2])
        ]
        totals = {
            "n_tokens": len(token_spans),
            "n_outside": len(token_spans) - counts.total(),
        }
        expected.append((doc_id, totals | {"sections": sections}))
    input_df = make_df(
        spark, f"doc_id long, text string, sections {SECTIONS_SCHEMA}", rows
    )
    counts_df = with_token_counts(
        input_df, counting_tokenizer, col("text"), col("sections"), rule=rule
    )
    assert collect_sorted_rows(counts_df.select("doc_id", "tokens")) == expected


def test_counts_tokens_for_fields_paragraphs_and_malformed_sections(
    spark, counting_tokenizer
):
    def count_sections(df, text, sections) -> list[tuple]:
        counts_df = with_token_counts(df, counting_tokenizer, text, sections)
        assert [name for name in counts_df.columns if name != "tokens"] == [
            name for name in df.columns if name != "tokens"
        ]
        return [
            tuple(row)
            for row in counts_df.selectExpr("inline(tokens.sections)")
            .drop("n_crossing")
            .collect()
        ]

    docs = with_conflicting_columns(documents(spark, [(None, "Hello world\n\nBye")], 1))
    fields = concat_fields(
        {"none": lit(None), "title": lit("Hi"), "body": col("text")}, " "
    )
    assert count_sections(docs, *fields) == [
        ("none", 0, 0, 0),
        ("title", 1, 3, 1),
        ("body", 4, 20, 6),
    ]
    assert count_sections(docs, col("text"), paragraph_sections) == [
        ("paragraph", 0, 13, 4),
        ("paragraph", 13, 16, 2),
    ]
    malformed = expr(
        "array(struct('late', 3, 99), struct('open', 0, int(null)), struct('early', -4, 5))"
    )
    assert [row[:3] for row in count_sections(docs, col("text"), malformed)] == [
        ("open", 0, 0),
        ("early", 0, 5),
        ("late", 5, 16),
    ]
    assert (
        count_sections(docs, col("text"), lit(None))
        == count_sections(docs.limit(0), *fields)
        == []
    )


def reference_interleave(
    queues: list[list], tokens_per_round: list[float], chunk_size: int
) -> list:
    pending = [list(queue) for queue in queues]
    deficits = [0.0] * len(queues)
    stream = []
    while any(pending):
        for i, (queue, quantum) in enumerate(zip(pending, tokens_per_round)):
            deficits[i] += quantum
            while queue and deficits[i] >= chunk_size:
                deficits[i] -= chunk_size
                stream += queue[:chunk_size]
                del queue[:chunk_size]
    return stream


@pytest.mark.parametrize("grain", [1, 8])
@pytest.mark.parametrize(
    "quanta",
    [(46.875, 16.375, 0.71875, 0), (6.375, 38.5, 19.125, 1), (8, 1, 0.0625, 0)],
)
def test_schedule_matches_reference_deficit_round_robin(grain, quanta):
    sizes = [2_000, 700, 31, 0]
    expected = reference_interleave(
        [[(queue, i) for i in range(size)] for queue, size in enumerate(sizes)],
        quanta,
        grain,
    )

    # Split each queue into two runs to simulate two partitions.
    queues, starts, lengths = np.array(
        [(q, *part) for q in range(3) for part in [(0, 13), (13, sizes[q] - 13)]]
    ).T
    schedule = DeficitRoundRobin.sending(
        queues, np.array(sizes), np.array(quanta), grain
    )
    actual = [None] * len(expected)
    for run_idx, position, length in zip(
        *schedule.merge(TokenRuns(np.arange(6), starts.copy(), lengths))
    ):
        actual[position : position + length] = [
            (queues[run_idx], starts[run_idx] + i) for i in range(length)
        ]
        starts[run_idx] += length
    assert actual == expected


def test_mixture_error_is_bounded_after_every_window_with_1000_sources(
    spark, packing_tokenizer
):
    rng = random.Random(5)
    window = 512
    grain = 2
    fan_out = 10
    levels = 3
    sources = [f"s{n}" for n in range(1, 1_000) for _ in range(2)] + ["s0"] * 1_000
    rows = [
        (doc_id, "a " * rng.choice([60, 150, 400]), source)
        for doc_id, source in enumerate(sources)
    ]
    options = {"window": window, "grain": grain, "fan_out": fan_out}
    segments_df = pack_mixture(
        make_df(spark, SOURCE_DOCUMENT_SCHEMA, rows),
        packing_tokenizer,
        end_token=1,
        **options,
    )
    table = segments_df.selectExpr(
        "sequence_id", "offset", "length", "int(substring(source, 2))"
    ).toArrow()
    sequence_ids, offsets, lengths, source_ids = (
        column.to_numpy() for column in table.columns
    )
    order = np.argsort(sequence_ids * window + offsets)
    assert (
        (sequence_ids * window + offsets + lengths)[order] == np.cumsum(lengths[order])
    ).all()

    token_counts = np.zeros((sequence_ids.max() + 1, 1_000))
    np.add.at(token_counts, (sequence_ids, source_ids), lengths)
    cumulative_counts = token_counts.cumsum(axis=0)
    shares = cumulative_counts[-1] / cumulative_counts[-1].sum()
    errors = np.abs(
        cumulative_counts - cumulative_counts.sum(axis=1, keepdims=True) * shares
    ).max(axis=0)
    assert (errors <= levels * (window * shares + (fan_out + 1) * grain)).all()
    assert errors[1:].max() <= 3 * grain


def test_multi_megabyte_text_is_counted_and_packed_without_truncation(
    spark, counting_tokenizer, packing_tokenizer
):
    docs = make_df(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(1, "one two three four\n\n" * 160_000 + "five", "long"), (2, "six", "short")],
    )
    counts_df = with_token_counts(
        docs.filter("doc_id = 1"), counting_tokenizer, col("text")
    )
    assert collect_sorted_rows(
        counts_df.selectExpr("tokens.n_tokens", "size(tokens.sections)")
    ) == [(960_001, 160_001)]
    segments_df = pack_mixture(docs, packing_tokenizer, end_token=1).filter(
        "doc_id = 1"
    )
    assert collect_sorted_rows(
        segments_df.agg(F.sum("length"), F.max(expr("start + length")))
    ) == [(640_002, 640_002)]


@pytest.fixture(scope="module")
def sourced_rows() -> list[tuple]:
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            join_with_random_whitespace(
                rng, random_words(rng, rng.choice([3, 40, 400]))
            )
            for _ in range(150)
        ],
    ]
    return [
        (doc_id, text, rng.choice(["hot", "hot", "a", "b", "c", None]))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "options", [{}, {"shares": {"a": 0.5, "absent": 0.1}, "fan_out": 2, "grain": 1}]
)
def test_segments_cover_documents_and_sequences_contiguously(
    spark, spark_at_scale, packing_tokenizer, sourced_rows, options
):
    def pack_docs(session, num_partitions: int):
        docs = make_df(session, SOURCE_DOCUMENT_SCHEMA, sourced_rows).repartition(
            num_partitions
        )
        return pack_mixture(docs, packing_tokenizer, end_token=1, window=256, **options)

    segments_df = pack_docs(spark_at_scale, 5)
    reference_tokenizer = load_reference_tokenizer(packing_tokenizer)
    rows = collect_sorted_rows(segments_df)
    tokens_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for doc_id, _, start, length, doc_tokens, _, _, token_ids in rows:
        assert (
            start == len(tokens_by_doc[doc_id])
            and 0 < length == len(token_ids) // 4 <= doc_tokens - start
        )
        tokens_by_doc[doc_id] += np.frombuffer(token_ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*reference_tokenizer.encode(text or "").ids, 1]
        for doc_id, text, _ in sourced_rows
    }
    for _, source, _, length, _, sequence_id, offset, _ in sorted(
        rows, key=lambda row: row[5:7]
    ):
        assert offset == len(sequences[sequence_id])
        sequences[sequence_id] += [source] * length
    assert list(sequences) == list(range(len(sequences)))
    assert {len(sequence) for sequence in list(sequences.values())[:-1]} == {256}

    source_totals = Counter(
        source for sequence in sequences.values() for source in sequence
    )
    target_shares = (
        {"a": 0.5}
        if options
        else {
            source: count / source_totals.total()
            for source, count in source_totals.items()
        }
    )
    for sequence in list(sequences.values())[
        1 : source_totals["a"] // 128 - 1 if options else -2
    ]:
        assert all(
            abs(sequence.count(source) - 256 * share) <= 24
            for source, share in target_shares.items()
        )
    assert collect_sorted_rows(pack_docs(spark, 1)) == rows
    assembled = collect_sorted_rows(assemble_sequences(segments_df))
    assert [len(row[1]) // 4 for row in assembled] == list(map(len, sequences.values()))


def test_packing_handles_duplicate_rows_null_ids_and_empty_input(
    spark, packing_tokenizer
):
    docs = with_conflicting_columns(
        make_df(
            spark,
            SOURCE_DOCUMENT_SCHEMA,
            [(1, "a", None), (1, "a", None), (None, None, None)],
        )
    )
    segments_df = pack_mixture(docs, packing_tokenizer, end_token=70_000)
    assert collect_sorted_rows(segments_df.select("doc_id", "length")) == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    assert collect_sorted_rows(
        segments_df.filter("doc_id IS NULL").select("token_ids")
    ) == [((70_000).to_bytes(4, "little"),)]
    assert pack_mixture(docs.limit(0), packing_tokenizer, end_token=1).collect() == []
