"""Split oversized neighbourhoods of token sets into small cells without losing any pair that could match.

Boilerplate pages have no rare tokens, so their neighbourhoods grow with the corpus. However, two matching sets
must also share additional tokens. Tokens are ordered into bands of equal corpus frequency, so the tokens of one
passage form one band. Each pair is routed to the cell of the next band that both sets contain. Tokens before that
band cannot contribute to their overlap, so a set is assigned only to the few cells where its overlap upper bound
still meets the threshold against the smallest set. Each step shrinks the cells by a factor, and is applied only
where it reduces the cost.

Only ids and bands are shuffled. Each member row has ``cell``, ``id``, ``label``, ``weight`` and ``size``, plus
``past`` (the last band processed for the cell) and ``missed`` (the number of unmatched tokens up to that band).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, greatest, inline, lit, xxhash64

from tallyhouse.llm.cluster import materialize_and_clean_shuffle
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import release_materialized

# Empty sentinel band that ends every set, so pairs with no other remaining band in common still share a cell.
LAST_BAND = 1 << 40
# A cell is split if its sets would be replicated to more than MAX_PARTNER_TILES tiles, and splitting reduces its
# cost to at most MAX_COST_SHARE of the original.
MAX_PARTNER_TILES, MAX_COST_SHARE = 2, 0.9

_MEMBER_COLUMNS = ["cell", "id", "label", "weight", "size", "past", "missed"]


@dataclass(frozen=True)
class OversizedCellSplitter:
    """Splits cells that are too expensive to compare pairwise.

    ``sets`` maps each id to its ``bands``, an array of ``band`` and ``start`` (the number of tokens before the band).

    Both public methods return members with their cell's ``total`` weight. Cells whose members all share one label
    are dropped, since those members are already connected.
    """

    sets: DataFrame
    threshold: Fraction
    tile_shingles: int

    def separated(self, members: DataFrame) -> DataFrame:
        """Split neighbourhoods that are oversized only because one leader has several unrelated bands.

        A member's tokens in its neighbourhood span positions ``missed`` to ``reach`` of its token list.
        """

        def overlaps_neighbourhood(band: Column, index: Column) -> Column:
            return (band["start"] <= col("reach")) & (
                get("bands", index + 1)["start"] > col("missed")
            )

        cells = materialize_and_clean_shuffle(self._open_cells(members))
        unsplit_cells, child_members, child_cells = self._step(
            members, cells, F.filter("bands", overlaps_neighbourhood)
        )
        result = materialize_and_clean_shuffle(
            _join_cell_totals(members, unsplit_cells).union(
                _join_cell_totals(child_members, child_cells)
            )
        )
        release_materialized(cells, child_members)
        return result

    def split(self, members: DataFrame) -> DataFrame:
        """Repeatedly split cells by their remaining bands while doing so reduces the cost."""
        remaining_bands = F.filter(
            "bands",
            lambda band: (band["band"] > col("past")) | (band["band"] == LAST_BAND),
        )
        cells = materialize_and_clean_shuffle(self._open_cells(members))
        final_dfs = []
        materialized_dfs = []
        while not cells.filter("costly").isEmpty():
            unsplit_cells, child_members, cells = self._step(
                members, cells, remaining_bands
            )
            final_dfs.append(_join_cell_totals(members, unsplit_cells))
            materialized_dfs.append(members := child_members)
        result = materialize_and_clean_shuffle(
            reduce(DataFrame.union, final_dfs, _join_cell_totals(members, cells))
        )
        release_materialized(*materialized_dfs)
        return result

    def _step(
        self, members: DataFrame, cells: DataFrame, bands: Column
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Try to split the costly cells by ``bands``. Return the unsplit cells, child members and child cells."""
        costly_cells = cells.filter("costly")
        child_members = self._children(
            lookup_join(members, costly_cells["cell", "smallest"], "cell", "inner"),
            bands,
        )
        child_cells = materialize_and_clean_shuffle(
            self._open_cells(child_members, "parent")
        )
        split_costs = child_cells.groupBy(col("parent").alias("cell")).agg(
            F.sum("cost").alias("after")
        )
        reduces_cost = coalesce("after", lit(0.0)) <= MAX_COST_SHARE * col("cost")
        split_cells = materialize_and_clean_shuffle(
            costly_cells.join(split_costs, "cell", "left")
            .filter(reduces_cost)
            .select("cell")
        )
        return (
            cells.join(split_cells, "cell", "left_anti"),
            child_members,
            child_cells.join(split_cells.toDF("parent"), "parent", "left_semi"),
        )

    def _open_cells(self, members: DataFrame, *extra_keys: str) -> DataFrame:
        """Return stats for cells with multiple labels. ``cost`` is the weight shuffled to compare tiles pairwise."""
        by_label = members.groupBy(*extra_keys, "cell", "label")
        label_stats = by_label.agg(
            F.sum("weight").alias("weight"), F.min("size").alias("size")
        )
        total_weight = F.sum("weight")
        max_weight = F.max("weight")
        cost = greatest(
            total_weight.cast("double"),
            (total_weight - max_weight)
            / self.tile_shingles
            * (total_weight + max_weight),
        )
        aggregations = (
            total_weight.alias("total"),
            max_weight.alias("main"),
            cost.alias("cost"),
            F.min("size").alias("smallest"),
        )
        cells = label_stats.groupBy(*extra_keys, "cell").agg(
            *aggregations, (cost > MAX_PARTNER_TILES * total_weight).alias("costly")
        )
        return cells.filter(col("total") > col("main"))

    def _children(self, members: DataFrame, candidate_bands: Column) -> DataFrame:
        """Assign members to child cells, recording each one's ``parent`` cell."""
        with_bands = members.join(self.sets.select("id", "bands"), "id").withColumn(
            "bands", candidate_bands
        )
        with_bands = with_bands.withColumn(
            "granted", greatest(col("bands")[0]["start"] - col("missed"), lit(0))
        )
        entries = with_bands.select(
            "cell",
            "id",
            "label",
            "weight",
            "size",
            "smallest",
            "granted",
            inline("bands"),
        )
        entries = entries.withColumn("missed", col("start") - col("granted"))
        max_overlap = col("size") - col("missed")
        min_union = col("missed") + greatest("smallest", max_overlap)
        can_meet_threshold = (
            max_overlap * self.threshold.denominator
            >= min_union * self.threshold.numerator
        )
        entries = materialize_and_clean_shuffle(
            entries.filter(can_meet_threshold).drop("smallest", "granted", "start")
        )

        # Bands with nearly the same members tend to share their min and max id hash, which merges them into one cell.
        child_key = xxhash64(
            "cell", F.min(xxhash64("id")), F.max(xxhash64("id"))
        ).alias("child")
        band_to_child = entries.groupBy("cell", "band").agg(child_key)
        band_to_child = materialize_and_clean_shuffle(
            band_to_child.withColumn(
                "past", F.max("band").over(Window.partitionBy("child"))
            )
        )
        assigned = lookup_join(
            entries, band_to_child, ["cell", "band"], "inner"
        ).withColumnRenamed("cell", "parent")
        group_keys = (
            "parent",
            col("child").alias("cell"),
            "id",
            "label",
            "weight",
            "size",
            "past",
        )
        child_members = materialize_and_clean_shuffle(
            assigned.groupBy(*group_keys).agg(F.min("missed").alias("missed"))
        )
        release_materialized(entries, band_to_child)
        return child_members


def _join_cell_totals(members: DataFrame, cells: DataFrame) -> DataFrame:
    return lookup_join(
        members.select(_MEMBER_COLUMNS), cells["cell", "total"], "cell", "inner"
    )
