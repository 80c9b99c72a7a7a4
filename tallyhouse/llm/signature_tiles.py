"""Upper signature tree levels, stored as DataFrames, for cells that are too large for a single task.

A cell's sets are sorted by content and split into tiles that each fit in one task. A tile is a node holding the
bitwise OR of its sets' token bitmaps and their size range; each parent node merges ``FAN_OUT`` children. A dual-tree
traversal descends level by level using joins, pruning node pairs whose overlap upper bound is too small or whose
sets are already in the same connected component. Tokens are then shuffled only to the remaining tile pairs.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import sort_segments, segment_sums, unpack
from tallyhouse.llm.cluster import materialize_and_clean_shuffle
from tallyhouse.operators.ordering import ScanSpec, scan_in_slices
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import release_materialized

FAN_OUT = 16
# Tokens are hashed into a bitmap of this many bits, 1/64 the size of a full tile's tokens.
BITMAP_BITS = 1 << 18

# ``hidden`` is the most tokens that any set under the node loses to bitmap collisions.
# ``label`` is null unless all of the node's sets have the same label.
_NODE_SCHEMA = "cell long, node long, bitmap binary, smallest long, largest long, hidden long, label long"


def build_tile_pairs(
    members: DataFrame, sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Return each member's ``id`` and ``label``, with a new ``cell`` for every candidate tile pair it belongs to."""
    tiled_df = materialize_and_clean_shuffle(
        _assign_tiles(
            members.select("cell", "id", "label", "weight"), sets, tile_shingles
        )
    )
    tokens_df = tiled_df.join(sets.select("id", "size", "tokens"), "id")
    levels = [
        materialize_and_clean_shuffle(
            tokens_df.groupBy("cell", "node").applyInArrow(
                _compute_tile_signature, _NODE_SCHEMA
            )
        )
    ]
    max_tile_id = levels[0].agg(F.max("node")).first()[0] or 0
    while max_tile_id >= FAN_OUT ** len(levels):
        children = levels[-1].withColumn("node", expr(f"node div {FAN_OUT}"))
        levels.append(
            materialize_and_clean_shuffle(
                children.groupBy("cell", "node").applyInArrow(
                    _merge_signatures, _NODE_SCHEMA
                )
            )
        )

    pairs = levels[-1].selectExpr("cell", "0L AS one", "0L AS other").distinct()
    for nodes in reversed(levels):
        pairs = materialize_and_clean_shuffle(
            _expand_child_pairs(pairs, nodes, threshold)
        )
    release_materialized(*levels)
    node_col = explode(array_distinct(array("one", "other"))).alias("node")
    replicated_df = tiled_df.join(
        pairs.select("cell", node_col, xxhash64("cell", "one", "other").alias("pair")),
        ["cell", "node"],
    )
    return replicated_df.select(col("pair").alias("cell"), "id", "label")


def _assign_tiles(members: DataFrame, sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign sets to tiles, keeping large components contiguous and otherwise sorting by minimum token hash and size."""
    components = members.groupBy("cell", "label").agg(F.sum("weight").alias("weight"))
    large_components = components.filter(2 * col("weight") > tile_shingles).select(
        "cell", "label", col("label").alias("group")
    )
    keyed_df = lookup_join(members, large_components, ["cell", "label"]).join(
        sets.select("id", "size", "least_token"), "id"
    )
    sort_keys = ["group", "least_token", "size", "id"]
    scan_spec = ScanSpec(running={"through": col("weight")})
    tile_id = expr(f"(through - 1) div {tile_shingles}").alias("node")
    return scan_in_slices(keyed_df, ["cell"], sort_keys, scan_spec).select(
        "cell", tile_id, "id", "label"
    )


def _expand_child_pairs(
    pairs: DataFrame, nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Expand node pairs into child pairs, keeping those that could contain a match between different components."""
    for side in ("one", "other"):
        pairs = pairs.withColumn(
            side, explode(sequence(col(side) * FAN_OUT, (col(side) + 1) * FAN_OUT - 1))
        )
    pairs = pairs.filter(col("one") <= col("other"))
    for side, alias in (("one", "a"), ("other", "b")):
        pairs = pairs.join(
            nodes.select("cell", col("node").alias(side), struct("*").alias(alias)),
            ["cell", side],
        )
    common_bits = arrow_udf(_count_common_bits, "long")("a.bitmap", "b.bitmap")
    unconnected_pairs = pairs.filter(
        coalesce(col("a.label") != col("b.label"), lit(True))
    )
    max_overlap = least(
        common_bits + least("a.hidden", "b.hidden"), "a.largest", "b.largest"
    )
    return unconnected_pairs.filter(_meets_threshold(max_overlap, threshold)).select(
        "cell", "one", "other"
    )


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    min_union = (
        greatest("a.smallest", overlap) + greatest("b.smallest", overlap) - overlap
    )
    return overlap * threshold.denominator >= min_union * threshold.numerator


def _count_common_bits(one: pa.Array, other: pa.Array) -> pa.Array:
    bitmasks = (
        (int.from_bytes(bitmap.as_py()) for bitmap in side) for side in (one, other)
    )
    return pa.array(
        [(left & right).bit_count() for left, right in zip(*bitmasks)], pa.int64()
    )


def _compute_tile_signature(sets: pa.Table) -> pa.Table:
    tokens, offsets = unpack(sets["tokens"], np.uint64)
    bit_indices = tokens % np.uint64(BITMAP_BITS)
    flags = np.zeros(BITMAP_BITS, bool)
    flags[bit_indices] = True
    return _build_node(
        sets,
        np.packbits(flags),
        sets["size"],
        sets["size"],
        segment_sums(~sort_segments(bit_indices, offsets), offsets),
    )


def _merge_signatures(children: pa.Table) -> pa.Table:
    bitmap = np.bitwise_or.reduce(
        unpack(children["bitmap"])[0].reshape(len(children), -1)
    )
    return _build_node(
        children, bitmap, children["smallest"], children["largest"], children["hidden"]
    )


def _build_node(
    children: pa.Table, bitmap: np.ndarray, smallest, largest, hidden
) -> pa.Table:
    labels = children["label"].unique()
    return pa.table(
        {
            "cell": children["cell"][:1],
            "node": children["node"][:1],
            "bitmap": [bitmap.tobytes()],
            "smallest": [np.min(np.asarray(smallest))],
            "largest": [np.max(np.asarray(largest))],
            "hidden": [np.max(np.asarray(hidden))],
            "label": labels if len(labels) == 1 else pa.nulls(1, pa.int64()),
        }
    )
