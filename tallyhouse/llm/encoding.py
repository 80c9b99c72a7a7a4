"""Encode full texts with a public tokenizer, caching the tokens of previously seen words.

Tokenizing costs far more than a cache lookup, and most words in a corpus are repeats. If a tokenizer never lets a
token cross certain boundaries, such as from a letter to a space, splitting there and concatenating the pieces'
tokens gives exactly the same result as encoding the full text. For other tokenizers, texts are not split.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tallyhouse.llm.arrays import lengths_to_offsets, pack_binary, concat_ranges, unpack
from tallyhouse.llm.texts import WHITE_SPACE, chunks, decode_texts, hash_spans

# Chunk size for encoding. Each distinct piece is looked up once per chunk.
ENCODING_CHUNK_BYTES = 2 << 20
# Maximum bytes of pieces and tokens cached per worker.
MAX_REMEMBERED_BYTES = 40 << 20
# Bytes of text per tokenizer call, kept small because the output takes hundreds of bytes per token.
TOKENIZER_CALL_BYTES = 64 << 10

# The GPT-2 and CLIP pre-tokenizers, which separate letters, punctuation and whitespace.
_GPT2_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_CLIP_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _CLIP_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_CLIP_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPECIAL_TOKEN = re.compile(r"<\|[a-z]+\|>")
# Text is split between a visible ASCII character and whitespace, and between a letter and one of these characters.
_SPLIT_PUNCTUATION = string.punctuation.replace("|", "").encode()


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, with_spans: bool
) -> tuple[Callable[[], Encoder], int]:
    """Broadcast a ``tokenizers`` file and return a getter for the per-worker encoder, plus the vocabulary size.

    The file is read on the driver; its size is proportional to the vocabulary.
    """
    settings = Path(path).read_text(encoding="utf-8")
    settings_broadcast = spark.sparkContext.broadcast(settings)
    return (
        lambda: _get_encoder(settings_broadcast.value, with_spans),
        _load_tokenizer(settings).get_vocab_size(),
    )


class Encoder:
    """Encodes texts to ids without adding special tokens. Optional character spans include a word's leading space."""

    def __init__(self, settings: str, with_spans: bool):
        config = json.loads(settings) | {
            "post_processor": None,
            "truncation": None,
            "padding": None,
        }
        self.tokenizer = _load_tokenizer(json.dumps(config))
        self.with_spans = with_spans
        family = _detect_tokenizer_family(config)
        self.cuts_freely = family is not None
        self.folds_case = family == "clip" and not with_spans
        self._memory = _PieceCache(MAX_REMEMBERED_BYTES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return per-text token offsets, token ids and, if spans are enabled, each token's start and end.

        Spans are character offsets into the concatenated texts. Null texts are treated as empty.
        """
        data, text_offsets = unpack(texts)
        data = _normalize_ascii(data) if self.folds_case else data
        split_points = (
            _find_split_points(data, text_offsets)
            if self.cuts_freely
            else np.unique(text_offsets)
        )
        pieces = pack_binary(data, split_points)
        dict_encoded = pieces.dictionary_encode()
        values_per_token = 3 if self.with_spans else 1
        tokens, offsets = unpack(
            self._memory.look_up(dict_encoded.dictionary, self._tokenized), np.int32
        )
        indices = dict_encoded.indices.to_numpy()
        offsets = offsets // values_per_token
        token_counts = np.diff(offsets)[indices]
        ids, *spans = (
            tokens.reshape(-1, values_per_token)
            .take(concat_ranges(offsets[indices], token_counts), axis=0)
            .T
        )
        if spans:
            piece_starts = lengths_to_offsets(
                pc.utf8_length(pieces.view(pa.string())).to_numpy()
            )[:-1]
            base_offsets = np.repeat(piece_starts.astype(np.int32), token_counts)
            spans = [relative_offsets + base_offsets for relative_offsets in spans]
        return (
            lengths_to_offsets(token_counts)[
                np.searchsorted(split_points, text_offsets)
            ],
            ids,
            *spans,
        )

    def _tokenized(self, pieces: pa.Array) -> pa.Array:
        """Tokenize each piece into packed int32 values: each token's id and, if spans are enabled, start and end."""
        encode_batch = (
            self.tokenizer.encode_batch
            if self.with_spans
            else self.tokenizer.encode_batch_fast
        )
        values, lengths = array("i"), []
        for chunk in chunks(pieces, TOKENIZER_CALL_BYTES):
            for encoding in encode_batch(
                decode_texts(pieces[chunk]), add_special_tokens=False
            ):
                piece_values = encoding.ids
                if self.with_spans:
                    piece_values = [
                        value
                        for token_id, span in zip(piece_values, encoding.offsets)
                        for value in (token_id, *span)
                    ]
                values.extend(piece_values)
                lengths.append(len(piece_values))
        return pack_binary(
            np.array(values, np.int32), lengths_to_offsets(np.array(lengths, np.int64))
        )


class _PieceCache:
    """Caches pieces and their tokens in two growable buffers. Lookups are by hash, verified by byte comparison.

    A Python dict would use three times the memory. When the buffers are full, the newer half of the entries is
    evicted, because pieces seen earlier tend to be more frequent.
    """

    def __init__(self, max_bytes: int):
        self.max_bytes = max_bytes
        self._buffers = [(bytearray(), array("i", [0])) for _ in ("pieces", "tokens")]
        self._hashes = np.zeros(0, np.uint64)
        self._entries = np.zeros(0, np.int32)

    def look_up(
        self, pieces: pa.Array, tokenize: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the tokens for the given distinct pieces, calling ``tokenize`` on cache misses."""
        data, offsets = unpack(pieces)
        hashes = hash_spans(data.tobytes(), offsets[:-1], offsets[1:])
        hash_order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[hash_order])
        is_cached = positions < len(self._hashes)
        cached_pieces, cached_tokens = self._taken(self._entries[positions[is_cached]])
        is_match = pc.equal(cached_pieces, pieces.take(hash_order[is_cached]))
        is_cached[is_cached.copy()] = is_match.to_numpy(zero_copy_only=False)

        new_pieces = pieces.take(hash_order[~is_cached])
        new_tokens = tokenize(new_pieces)
        self._add(
            new_pieces,
            new_tokens,
            hashes[hash_order[~is_cached]],
            positions[~is_cached],
        )
        input_order = np.empty(len(pieces), np.int64)
        input_order[np.concatenate([hash_order[is_cached], hash_order[~is_cached]])] = (
            np.arange(len(pieces))
        )
        return pa.concat_arrays([cached_tokens.filter(is_match), new_tokens]).take(
            input_order
        )

    def _taken(self, indices: np.ndarray) -> list[pa.Array]:
        arrow_buffers = [
            [None, pa.py_buffer(offsets), pa.py_buffer(data)]
            for data, offsets in self._buffers
        ]
        return [
            pa.Array.from_buffers(pa.binary(), len(self._entries), buffers).take(
                indices
            )
            for buffers in arrow_buffers
        ]

    def _add(
        self,
        pieces: pa.Array,
        tokens: pa.Array,
        hashes: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._entries = np.insert(
            self._entries, positions, np.arange(len(pieces)) + len(self._entries)
        )
        for (data, offsets), (new_data, new_offsets) in zip(
            self._buffers, map(unpack, (pieces, tokens))
        ):
            offsets.frombytes((new_offsets[1:] + len(data)).astype(np.int32).tobytes())
            data += new_data.tobytes()
        while sum(len(data) for data, _ in self._buffers) > self.max_bytes:
            num_retained = len(self._entries) // 2
            self._hashes, self._entries = (
                self._hashes[self._entries < num_retained],
                self._entries[self._entries < num_retained],
            )
            for data, offsets in self._buffers:
                del data[offsets[num_retained] :], offsets[num_retained + 1 :]


def _load_tokenizer(settings: str):
    """Load a tokenizer from JSON. ``tokenizers`` is an optional dependency, so it is imported lazily."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(settings)


@lru_cache(maxsize=1)
def _get_encoder(settings: str, with_spans: bool) -> Encoder:
    # Avoid oversubscription: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(settings, with_spans)


def _detect_tokenizer_family(settings: dict) -> str | None:
    """Return the tokenizer family if it is one known to respect word boundaries, otherwise None."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    normalizer = settings["normalizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    added_tokens_supported = all(
        _SPECIAL_TOKEN.fullmatch(token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in settings["added_tokens"]
    )
    if not added_tokens_supported or settings["model"].get("dropout"):
        return None
    if not normalizer and steps == [_GPT2_PRE_TOKENIZER]:
        return "gpt2"
    return (
        "clip"
        if normalizer.get("normalizers") == _CLIP_NORMALIZERS
        and steps[:1] == [_CLIP_PRE_TOKENIZER]
        else None
    )


def _normalize_ascii(data: np.ndarray) -> np.ndarray:
    """Normalize ASCII case and whitespace ahead of the tokenizer to reduce the number of distinct pieces.

    Letters that may precede a combining mark, and text that may contain a special token, are left unchanged.
    """
    content = data.tobytes()
    if b"<|" in content:
        return data
    normalized = np.frombuffer(
        content.translate(_ASCII_NORMALIZATION_TABLE), np.uint8
    ).copy()
    before_non_ascii = np.flatnonzero(data[1:] >= 0x80)
    normalized[before_non_ascii] = data[before_non_ascii]
    return normalized


def _build_byte_flags(*classes: bytes) -> bytes:
    return bytes(
        sum(1 << bit for bit, byte_class in enumerate(classes) if byte in byte_class)
        for byte in range(256)
    )


_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    WHITE_SPACE, b" " * len(WHITE_SPACE)
).lower()
_BEFORE_SPLIT_FLAGS = _build_byte_flags(
    bytes(range(0x21, 0x7F)), string.ascii_letters.encode()
)
_AFTER_SPLIT_FLAGS = _build_byte_flags(WHITE_SPACE, _SPLIT_PUNCTUATION)


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    content = data.tobytes()
    before_flags, after_flags = (
        np.frombuffer(content.translate(table), np.uint8)
        for table in (_BEFORE_SPLIT_FLAGS, _AFTER_SPLIT_FLAGS)
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = before_flags[:-1] & after_flags[1:]
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)
