"""Pack documents into training windows with a target mixture of sources, using deficit round-robin.

Each source has its own token queue and deficit counter. The queues are the leaves of a tree: each node merges its
children's streams with ``round_robin``, using quanta proportional to their shares of a window, and the root's
stream is split into windows. To place a document, a task needs only the sibling sizes along its path to the root.
The tree can therefore be stored as a regular DataFrame, and the number of sources is unbounded.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    isnull,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_binary,
    concat_ranges,
    unpack,
)
from tallyhouse.llm.cluster import materialize_and_clean_shuffle
from tallyhouse.llm.encoding import ENCODING_CHUNK_BYTES, broadcast_encoder
from tallyhouse.llm.round_robin import DeficitRoundRobin, TokenRuns
from tallyhouse.llm.texts import chunks, text_udf
from tallyhouse.operators.ordering import number_rows
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import get_shuffle_partitions

WINDOW_TOKENS = 2048
GRAIN_TOKENS = 8
FAN_OUT = 32
# Stripes per shuffle partition. Each queue's running sum is computed by stripe, so no task holds a whole large source.
STRIPES_PER_PARTITION = 4

_PIECE_SCHEMA = "id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


def pack_mixture(
    docs: DataFrame,
    tokenizer: str,
    *,
    end_token: int,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    shares: Mapping[str, float] | None = None,
    window: int = WINDOW_TOKENS,
    grain: int = GRAIN_TOKENS,
    fan_out: int = FAN_OUT,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces and assign each piece a ``sequence_id`` and an ``offset`` in that sequence.

    Each document is encoded with the ``tokenizer`` file and terminated with ``end_token``. Each output row has the
    document id, ``source``, the piece's ``start`` and ``length`` in the document, ``doc_tokens``, and ``token_ids``
    as little-endian 32-bit integers. Every token belongs to exactly one piece, and all but the last sequence are full.

    ``shares`` maps sources to their fraction of each window. The remainder is divided among the other sources by
    token count, so by default every window matches the corpus distribution. No data is dropped or repeated to
    maintain the mixture: when a queue is exhausted, the others continue proportionally. Until then, after any number
    of windows, a source deviates from its target by at most its share of one window plus ``fan_out + 1`` grains per
    tree level. Merging the named sources with the rest adds one level. Queues are ordered by a hash of id and ``seed``.

    A null text is treated as empty and yields one token. Texts are never truncated and span as many windows as
    needed. Null is treated as a regular source, and sources of equal size are ordered by name. Duplicate rows and
    rows with a null id are packed like any others. The result is independent of the input partitioning. Other
    columns are ignored, and empty input gives an empty result.
    """
    shares = dict(shares or {})
    if (
        min(window, grain, fan_out - 1) < 1
        or min(shares.values(), default=1) <= 0
        or sum(shares.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "sizes and shares are positive, fan_out is at least 2, and shares add up to 1 at most"
        )
    spark = docs.sparkSession
    get_encoder, vocab_size = broadcast_encoder(spark, tokenizer, with_spans=False)
    token_dtype = np.dtype(
        "<u2" if max(vocab_size, end_token + 1) <= 1 << 16 else "<u4"
    )

    def encode(texts: pa.Array) -> pa.Array:
        offsets, token_ids = get_encoder().encode(texts)
        return pack_binary(
            np.insert(token_ids, offsets[1:], end_token).astype(token_dtype),
            offsets + np.arange(len(offsets)),
        )

    tokens = text_udf(spark, encode, "binary", ENCODING_CHUNK_BYTES)(docs[text])
    encoded_df = docs.select(
        docs[id_column].cast("long"), docs[source].cast("string"), tokens
    )
    token_count = expr(f"length(tokens) div {token_dtype.itemsize}")
    striped_df = _assign_stripes(
        materialize_and_clean_shuffle(
            encoded_df.toDF("id", "source", "tokens").withColumn("size", token_count)
        ),
        seed,
    )
    stripe_sizes_df = materialize(
        striped_df.groupBy("queue", "source", "stripe").agg(F.sum("size").alias("size"))
    )

    is_named = coalesce(col("source").isin(list(shares)), lit(False))
    top_level_sizes = dict(
        stripe_sizes_df.groupBy(when(is_named, col("source"))).sum("size").collect()
    )
    scheduler = MixtureScheduler.of(top_level_sizes, shares, window, grain, fan_out)
    stripe_offsets_df = stripe_sizes_df.select(
        "queue",
        "stripe",
        _exclusive_running_sum(Window.partitionBy("queue").orderBy("stripe")).alias(
            "base"
        ),
    )
    stripe_offsets_df = stripe_offsets_df.join(
        _build_queue_tree(stripe_sizes_df.filter(~is_named), fan_out), "queue", "left"
    )
    offset_in_stripe = _exclusive_running_sum(
        Window.partitionBy("queue", "stripe").orderBy("rank", "id", "tokens")
    )
    doc_offsets_df = striped_df.withColumn("within", offset_in_stripe).join(
        stripe_offsets_df, ["queue", "stripe"]
    )
    queued_df = doc_offsets_df.select(
        "id", "source", "tokens", "node", "siblings", expr("base + within AS ahead")
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(batch[chunk], token_dtype, scheduler)
            for batch in batches
            for chunk in chunks(batch["tokens"])
        )

    return queued_df.mapInArrow(split_batches, _PIECE_SCHEMA).withColumnRenamed(
        "id", id_column
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``token_ids`` and the ``piece_offsets`` where attention resets.

    A model that resets attention at these offsets sees one piece at a time. A piece is about as long as its source's
    share of a window or ``grain``, whichever is larger, so ``grain`` trades context length against an even mixture
    in every window. Measured on twenty equal-sized sources with documents averaging 900 tokens:

    =====  ================  ===============================  ==================
    grain  tokens per piece  fitting documents in one piece   sources per window
    =====  ================  ===============================  ==================
    8      88                2%                               20
    512    328               21%                              4
    2048   627               70%                              1
    =====  ================  ===============================  ==================
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "token_ids"))).alias(
        "pieces"
    )
    token_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["token_ids"])
    )
    sequences_df = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.offset").alias("piece_offsets"),
    )


@dataclass(frozen=True)
class MixtureScheduler:
    """The root of the queue tree. Its children are the ``named`` sources, followed by a subtree of all other sources."""

    named: list[str]
    sizes: np.ndarray
    tokens_per_window: np.ndarray
    window: int
    grain: int
    fan_out: int

    @classmethod
    def of(
        cls,
        sizes: Mapping[str | None, int],
        shares: Mapping[str, float],
        window: int,
        grain: int,
        fan_out: int,
    ):
        """Build a scheduler from token counts.

        ``sizes`` maps each named source present in the data to its token count, and None to the total for all others.
        """
        named = sorted(name for name in sizes if name is not None)
        named_shares = [shares[name] for name in named]
        token_counts = np.array(
            [sizes.get(name, 0) for name in [*named, None]], np.int64
        )
        return cls(
            named,
            token_counts,
            window * np.array([*named_shares, 1.0 - sum(named_shares)]),
            window,
            grain,
            fan_out,
        )

    def place(self, docs: pa.RecordBatch, doc_tokens: np.ndarray) -> TokenRuns:
        """Map documents from their queue offsets to token runs in the root's stream."""
        root_queues = (
            pc.index_in(docs["source"], pa.array(self.named, pa.string()))
            .fill_null(len(self.named))
            .to_numpy()
        )
        runs = TokenRuns(np.arange(len(docs)), docs["ahead"].to_numpy(), doc_tokens)
        if (in_subtree := root_queues == len(self.named)).any():
            subtree_sizes = (
                docs["siblings"]
                .flatten()
                .to_numpy()
                .reshape(in_subtree.sum(), -1, self.fan_out)
            )
            # Named sources pass through the lower levels as nodes with no siblings.
            sibling_sizes = np.zeros((len(docs), *subtree_sizes.shape[1:]), np.int64)
            sibling_sizes[:, :, 0], sibling_sizes[in_subtree] = (
                self.sizes[root_queues, None],
                subtree_sizes,
            )
            nodes = docs["node"].fill_null(0).to_numpy()
            rates = self.tokens_per_window[root_queues] / self.sizes[root_queues]
            for sizes in sibling_sizes.swapaxes(0, 1):
                # A node's round spans one window, or longer if it needs more to accumulate ``grain`` tokens.
                quanta = (
                    sizes * np.maximum(rates, self.grain / sizes.sum(axis=1))[:, None]
                )
                nodes, queues = np.divmod(nodes, self.fan_out)
                runs = DeficitRoundRobin.sending(
                    queues, sizes, quanta, self.grain
                ).merge(runs)
        return DeficitRoundRobin.sending(
            root_queues, self.sizes, self.tokens_per_window, self.grain
        ).merge(runs)


def _assign_stripes(encoded_df: DataFrame, seed: int) -> DataFrame:
    """Add each document's non-null ``queue`` key, its hash ``rank`` in that queue, and its ``stripe`` (rank range)."""
    stripe_bits = (
        STRIPES_PER_PARTITION * get_shuffle_partitions(encoded_df.sparkSession)
    ).bit_length()
    rank = xxhash64(lit(seed), "id", when(isnull("id"), col("size")))
    queue = coalesce(concat(lit("+"), "source"), lit(""))
    return encoded_df.withColumns(
        {"queue": queue, "rank": rank, "stripe": shiftright(rank, 64 - stripe_bits)}
    )


def _exclusive_running_sum(window_spec: Window) -> Column:
    return F.sum("size").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("size")


def _build_queue_tree(stripe_sizes_df: DataFrame, fan_out: int) -> DataFrame:
    """Assign each ``queue`` a leaf ``node``, numbered by descending size so that siblings have similar sizes."""
    queue_sizes_df = stripe_sizes_df.groupBy("queue").agg(F.sum("size").alias("size"))
    leaves_df = number_rows(queue_sizes_df, [desc("size"), "queue"], "node", start=0)
    return _with_sibling_sizes(leaves_df, leaves_df.count(), fan_out).drop("size")


def _with_sibling_sizes(nodes_df: DataFrame, num_nodes: int, fan_out: int) -> DataFrame:
    """Add ``siblings``: the ``fan_out`` child sizes of each of the node's ancestors, from its parent upward."""
    nodes_df = nodes_df.withColumn("parent", expr(f"node div {fan_out}"))
    child_sizes = array_sort(collect_list(struct("node", "size")))["size"]
    padded_sizes = F.slice(
        concat(child_sizes, array_repeat(lit(0).cast("long"), fan_out)), 1, fan_out
    )
    parents_df = nodes_df.groupBy(col("parent").alias("node")).agg(
        F.sum("size").alias("size"), padded_sizes.alias("below")
    )
    if num_nodes > fan_out:
        parents_df = _with_sibling_sizes(parents_df, -(-num_nodes // fan_out), fan_out)
        parents_df = parents_df.withColumn("below", concat("below", "siblings"))
    return nodes_df.join(
        parents_df.selectExpr("node AS parent", "below AS siblings"), "parent"
    ).drop("parent")


def _split_into_pieces(
    docs: pa.RecordBatch, token_dtype: np.dtype, scheduler: MixtureScheduler
) -> pa.RecordBatch:
    (token_ids, doc_offsets), window = (
        unpack(docs["tokens"], token_dtype),
        scheduler.window,
    )
    doc_tokens = np.diff(doc_offsets)
    doc_indices, run_starts, lengths = scheduler.place(docs, doc_tokens)
    windows_per_run = (run_starts + lengths - 1) // window - run_starts // window + 1
    sequence_ids = concat_ranges(run_starts // window, windows_per_run)
    run_indices = lengths_to_parent_indices(windows_per_run)
    piece_starts = np.maximum(run_starts[run_indices], sequence_ids * window)
    lengths = (
        np.minimum((run_starts + lengths)[run_indices], (sequence_ids + 1) * window)
        - piece_starts
    )
    doc_indices = doc_indices[run_indices]
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "id": docs["id"].take(doc_indices),
            "source": docs["source"].take(doc_indices),
            "start": offsets[:-1] - doc_offsets[doc_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % window,
            "token_ids": pack_binary(token_ids.astype("<u4"), offsets),
        }
    )
