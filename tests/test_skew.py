"""Tests that skew-aware operators match plain joins, window functions and Python reference results."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
)

from tallyhouse.operators import ordering
from tallyhouse.operators.graph import connected_components, build_edges_by_shared_key
from tallyhouse.operators.groups import (
    GroupOperations,
    HotGroupOperations,
    compute_exact_medians,
    apply_per_group,
)
from tallyhouse.operators.ordering import ScanSpec, find_gaps, number_rows
from tallyhouse.operators.skew import build_hot_key_condition, lookup_join
from tests.compare import (
    assert_same_rows,
    reference_connected_components,
    collect_sorted_rows,
)
from tests.conftest import AT_SCALE_CONFIG, create_session
from tests.snapshots import make_df


@pytest.fixture(scope="module")
def skewed(spark_at_scale):
    """Return a DataFrame where about a third of the rows share one hot key and a quarter have a null key."""
    rng = random.Random(3)
    keys = rng.choices(["hot", None, *"abcdefghij"], [8, 6, *[1] * 10], k=600)
    rows = [
        (key, row_id, rng.randint(0, 20), rng.choice([None, None, -2, 1, 5]))
        for row_id, key in enumerate(keys)
    ]
    return make_df(
        spark_at_scale, "key string, id int, step int, value int", rows
    ).repartition(3, "id")


def test_detects_hot_keys(skewed):
    assert {
        row.key
        for row in skewed.filter(build_hot_key_condition(skewed, ["key"])).collect()
    } == {"hot", None}
    assert build_hot_key_condition(skewed, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, how):
    lookup_df = make_df(
        skewed.sparkSession,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("a", 3), ("z", 4), (None, 5)],
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_handles_special_characters_in_column_names(skewed):
    fact_df = skewed.toDF("key", "a.b", "left right", "back`tick")
    lookup_df = make_df(skewed.sparkSession, "key string, label int", [("hot", 1)])
    assert collect_sorted_rows(
        lookup_join(fact_df, lookup_df, "key")
    ) == collect_sorted_rows(fact_df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("identical_rows", [False, True])
def test_salted_join_distributes_hot_key_evenly_across_partitions(
    spark, identical_rows
):
    session = create_session(
        spark, AT_SCALE_CONFIG | {"spark.sql.shuffle.partitions": "8"}
    )
    # Distinct rows get different salts even within one input partition; identical rows need multiple partitions.
    range_df = session.range(0, 8000, 1, 100 if identical_rows else 1)
    fact_df = range_df.select(lit(7).alias("key"), lit(0) if identical_rows else "id")
    joined_df = lookup_join(fact_df, session.range(10).toDF("key"), "key", "inner")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 8000
        and len(partition_sizes) == 8
        and max(partition_sizes) < 2 * 1000
    )


def make_scan_with_all_kinds(value) -> ScanSpec:
    return ScanSpec(
        **{
            kind: {kind: value}
            for kind in ("previous", "following", "last_seen", "running", "totals")
        }
    )


CALCULATIONS = {
    "aggregates": lambda df, group_ops: group_ops.with_aggregates(
        df, {"least": F.min("value"), "size": count("*")}
    ),
    "scan": lambda df, group_ops: group_ops.with_scan(
        df, [desc("step"), "id"], make_scan_with_all_kinds(col("value"))
    ),
    "sums with ties": lambda df, group_ops: group_ops.with_sums_up_to(
        df, "step", {"sum": col("value")}
    ),
    "median": lambda df, group_ops: group_ops.with_median(df, "step", "median"),
}


@pytest.mark.parametrize("name", CALCULATIONS)
def test_hot_group_operations_match_window_functions(skewed, monkeypatch, name):
    monkeypatch.setattr(ordering, "SLICE_BITS", 2)
    calculate = CALCULATIONS[name]
    expected = calculate(skewed, GroupOperations(["key"])).toArrow()
    assert_same_rows(calculate(skewed, HotGroupOperations(["key"])), expected)
    assert_same_rows(apply_per_group(skewed, ["key"], calculate), expected)


def test_medians_are_exact(skewed):
    steps_by_key = defaultdict(list)
    for row in skewed.collect():
        steps_by_key[row.key].append(row.step)
    assert dict(compute_exact_medians(skewed, ["key"], "step").collect()) == {
        key: statistics.median(steps) for key, steps in steps_by_key.items()
    }


def test_rows_are_numbered_in_order_without_gaps(skewed):
    numbered_rows = number_rows(
        skewed, [asc_nulls_last("value"), "id"], "number", start=10
    ).collect()
    sorted_rows = sorted(
        numbered_rows, key=lambda row: (row.value is None, row.value or 0, row.id)
    )
    assert [row.number for row in sorted_rows] == list(range(10, 610))


def test_find_gaps_returns_missing_ranges(either_spark):
    rng = random.Random(5)
    numbers = [
        *rng.choices(range(-200, 200), k=500),
        *range(256, 448),
        449,
        511,
        512,
        2**62,
        2**63 - 1,
    ]
    distinct_numbers = sorted(set(numbers))
    expected = [
        (low + 1, high - 1)
        for low, high in zip(distinct_numbers, distinct_numbers[1:])
        if high - low > 1
    ]
    df = make_df(
        either_spark, "number long", [(number,) for number in [*numbers, None]]
    )
    assert collect_sorted_rows(find_gaps(df, "number")) == expected


def test_connected_components_handles_chains_stars_and_cycles(either_spark):
    rng = random.Random(11)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(range(60), range(1, 61)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(2999, leaf) for leaf in range(2000, 2200)],
        *[(rng.randrange(3000, 3150), rng.randrange(3000, 3150)) for _ in range(130)],
        *[(4000, 4001), (4001, 4002), (4002, 4000), (4001, 4000), (5000, 5000)],
    ]
    components_df = connected_components(
        make_df(either_spark, "one int, other int", [*edges, (None, 1)])
    )
    assert collect_sorted_rows(components_df) == sorted(
        reference_connected_components(edges).items()
    )


def test_shared_key_yields_one_edge_per_additional_node(skewed):
    assert (
        build_edges_by_shared_key(skewed, "id", ["key"]).count()
        == skewed.count() - skewed.select("key").distinct().count()
    )
