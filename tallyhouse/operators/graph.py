"""Find the connected components of a graph without enumerating all pairs of nodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from tallyhouse.operators.groups import GroupOperations, apply_per_group
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize, release_materialized


def build_edges_by_shared_key(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return edges (``node``, ``other``) from each node to the smallest node that shares its key.

    A key shared by n nodes produces n - 1 edges, with the same connectivity as the full set of pairs.
    """

    def link_to_min_node(subset_df: DataFrame, ops: GroupOperations) -> DataFrame:
        edges_df = ops.with_aggregates(subset_df, {"other": F.min(node_col)})
        return edges_df.filter(col(node_col) != col("other")).select(
            col(node_col).alias("node"), "other"
        )

    return apply_per_group(df.select(node_col, *keys), keys, link_to_min_node)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to its ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted. Edges point from the larger node to the smaller. Each iteration has
    two steps, based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): redirect each edge
    to its target's smallest target (pointer jumping), then attach each node's other targets to its smallest one.
    The edge count never grows, and a chain converges in a number of iterations logarithmic in its length. Each
    iteration is materialized to shared storage, so losing an executor reruns one task rather than the full
    lineage. Its output is removed once the next iteration completes.
    """
    endpoints = [col(name) for name in edges_df.columns]
    directed_df = edges_df.filter(endpoints[0] != endpoints[1]).select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    checkpoint_df = materialize(directed_df.distinct())
    while True:
        current_df = checkpoint_df.select("node", "root")
        previous_df = checkpoint_df
        checkpoint_df = materialize(
            _attach_to_min_root(_jump_pointers(current_df), current_df)
        )
        release_materialized(previous_df)
        if checkpoint_df.filter("moved").isEmpty():
            return checkpoint_df.drop("moved")


def _get_min_targets(edges_df: DataFrame, key: str) -> DataFrame:
    return edges_df.groupBy(col("node").alias(key)).agg(F.min("root").alias("smallest"))


def _jump_pointers(edges_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(edges_df, _get_min_targets(edges_df, "root"), "root")
    return joined_df.select(
        "node",
        coalesce("smallest", "root").alias("root"),
        isnotnull("smallest").alias("moved"),
    )


def _attach_to_min_root(edges_df: DataFrame, keys_from: DataFrame) -> DataFrame:
    def reattach_targets(subset_df: DataFrame, ops: GroupOperations) -> DataFrame:
        is_min_root = col("root") == col("smallest")
        return ops.with_aggregates(subset_df, {"smallest": F.min("root")}).select(
            when(is_min_root, col("node")).otherwise(col("root")).alias("node"),
            col("smallest").alias("root"),
            (col("moved") | ~is_min_root).alias("moved"),
        )

    reattached_df = apply_per_group(
        edges_df, ["node"], reattach_targets, keys_from=keys_from
    )
    return reattached_df.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
