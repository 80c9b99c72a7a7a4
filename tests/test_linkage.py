"""Test record linkage against brute-force all-pairs results and known matches. All customer data is synthetic."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.plans.linkage import agreement, matching
from tallyhouse.plans.linkage.identities import cluster_spellings, resolve_identities
from tallyhouse.plans.linkage.matching import match_customers
from tallyhouse.plans.linkage.slips import (
    match_slips,
    evaluate_matching_accuracy,
    slip_matching_accuracy,
)
from tests import snapshots
from tests.compare import (
    assert_same_rows,
    reference_connected_components,
    collect_sorted_rows,
)
from tests.snapshots import make_feed_row, make_df

CUSTOMER_SCHEMA = "customer_id string, birth_date date, gender string, location string, account_balance double"


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_spelling_clusters_match_brute_force(either_spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("aAB𠮷é ", k=rng.randint(4, 9))) for _ in range(1200)]
    texts += [
        "ABCDEFG",
        "BACDEFG",
        "X" * 600 + "A",
        "X" * 600 + "B",
        "X" * 600,
        "   ",
        "",
    ]
    counts = Counter(
        re.sub(" +", " ", text.strip(" ")).replace("a", "A") for text in texts
    )
    del counts[""]

    edges = [
        pair
        for pair in itertools.combinations([s for s in counts if len(s) >= 6], 2)
        if is_one_edit_apart(*pair)
    ]
    roots = {
        spelling: spelling for spelling in counts
    } | reference_connected_components(edges)
    expected = []
    for spelling, row_count in counts.items():
        cluster = [other for other in counts if roots[other] == roots[spelling]]
        expected.append(
            (
                spelling,
                row_count,
                min(cluster, key=lambda other: (-counts[other], other)),
                len(cluster),
            )
        )

    assert max(size for *_, size in expected) > 10
    actual_df = cluster_spellings(
        make_df(either_spark, "town string", [(text,) for text in [*texts, None]]),
        "town",
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_ids_link_transitively_but_not_through_placeholders(spark):
    chained_rows = [
        make_feed_row("T", f"C{n}", custaccountbalance=f"{n + step}.0")
        for n in range(10, 30)
        for step in (0, 1)
    ]
    placeholder_rows = [
        make_feed_row("T", customer_id, customerdob="1/1/1800")
        for customer_id in ("U1", "U2")
    ]
    identities_df = resolve_identities(
        snapshots.make_table_df(spark, "bank_feed", [*chained_rows, *placeholder_rows])
    )
    assert collect_sorted_rows(identities_df) == [
        *[(f"C{n}", "C10", 20) for n in range(10, 30)],
        ("U1", "U1", 1),
        ("U2", "U2", 1),
    ]


def test_matches_returning_customers_but_not_new_customers(spark):
    rng = random.Random(9)
    towns = ["".join(rng.choices("ABCDEFGHIKLMNOPRSTUVW", k=10)) for _ in range(150)]

    def make_customer(key: str) -> tuple:
        birth_date = date(1950, 1, 1) + timedelta(rng.randrange(18_000))
        town = towns[0] if rng.random() < 0.3 else rng.choice(towns)
        return (
            key,
            birth_date,
            rng.choice(["Male", "Female"]),
            town,
            round(rng.lognormvariate(9, 1.8), 2),
        )

    def make_noisy_copy(key: str, original: tuple) -> tuple:
        _, birth_date, gender, town, balance = original
        noise_draw = rng.random()
        if noise_draw < 0.25:
            pos = rng.randrange(len(town))
            town = town[:pos] + rng.choice(["", "X", "X" + town[pos]]) + town[pos + 1 :]
        elif noise_draw < 0.4:
            birth_date = birth_date.replace(day=birth_date.day % 28 + 1)
        return (
            key,
            birth_date,
            gender,
            town.title() if noise_draw > 0.9 else town,
            round(balance * rng.uniform(0.85, 1.15), 2),
        )

    stored = [make_customer(f"C{n}") for n in range(3000)]
    same_id_rows = [make_noisy_copy(row[0], row) for row in stored[:1500]]
    returning_rows = [
        make_noisy_copy(f"NEW-{row[0]}", row) for row in stored[1500:2000]
    ]
    new_rows = [make_customer(f"S{n}") for n in range(700)]
    edge_cases = [
        ("c2500 ", None, None, None, None),
        ("BLANK", date(1800, 1, 1), "Other", "nan", float("nan")),
    ]

    incoming_df = make_df(
        spark, CUSTOMER_SCHEMA, same_id_rows + returning_rows + new_rows + edge_cases
    )
    result = {
        row.customer_id: row
        for row in match_customers(
            incoming_df, make_df(spark, CUSTOMER_SCHEMA, stored)
        ).collect()
    }
    assert len(result) == incoming_df.count() and all(
        0 <= row.match_probability <= 1 for row in result.values()
    )
    assert all(result[key].matched_by == "same_id" for key, *_ in same_id_rows)

    matched = {
        key: row.stored_customer_id
        for key, row in result.items()
        if row.matched_by == "details"
    }
    true_positives = sum(
        key == f"NEW-{stored_id}" for key, stored_id in matched.items()
    )
    assert true_positives >= 0.95 * len(
        returning_rows
    ) and true_positives >= 0.95 * len(matched)
    assert matched["c2500 "] == "C2500" and "BLANK" not in matched


def test_agreement_on_all_fields_outranks_closer_balance(spark):
    birth_date = date(1980, 5, 17)
    attributes = [("Female", 1100.0), ("Male", 1050.0), ("Male", 950.0)]
    stored = [
        (f"C{n}", birth_date, gender, "NORTHWICK", balance)
        for n, (gender, balance) in enumerate(attributes)
    ]
    incoming_df = make_df(
        spark, CUSTOMER_SCHEMA, [("NEW", birth_date, "Female", "NORTHWICK", 1000.0)]
    )
    assert (
        match_customers(incoming_df, make_df(spark, CUSTOMER_SCHEMA, stored))
        .first()
        .stored_customer_id
        == "C0"
    )


def build_scoring_inputs(spark, incoming: list[tuple], stored: list[tuple]):
    new_df, old_df = agreement.build_profiles(
        make_df(spark, CUSTOMER_SCHEMA, incoming),
        make_df(spark, CUSTOMER_SCHEMA, stored),
    )
    rates = [
        {
            (name, level): rate_pair[i]
            for name, levels in agreement.PRIOR_RATES.items()
            for level, rate_pair in levels.items()
        }
        for i in range(2)
    ]
    return new_df, old_df, agreement.LikelihoodRatios(*rates, old_df)


@pytest.mark.parametrize("population", [20, 400])
def test_best_match_equals_brute_force_in_large_blocks(spark, population):
    rng = random.Random(2)

    def make_customer(key: str) -> tuple:
        birth_date = rng.choice(
            [
                None,
                date(1980, rng.randint(1, 4), rng.randint(1, 4)),
                date(rng.randint(1950, 1990), 1, 2),
            ]
        )
        town = rng.choice(
            [
                None,
                "NORTHWICK",
                "NORTHWICK",
                "NORTHWIK",
                "NROTHWICK",
                f"TOWN{rng.randrange(40) ** 4}",
            ]
        )
        town = f"NEAR {town}" if town and rng.random() < 0.15 else town
        balance = rng.choice(
            [
                None,
                500.0,
                round(rng.lognormvariate(7, 1), -1),
                round(rng.lognormvariate(7, 1), 2),
            ]
        )
        return key, birth_date, rng.choice(["Male", "Female", "Other"]), town, balance

    incoming = [make_customer(f"N{n}") for n in range(150)]
    stored = [make_customer(f"C{n}") for n in range(population)]
    new_df, old_df, ratios = build_scoring_inputs(spark, incoming, stored)
    all_pairs_df = agreement.side(new_df, "new").crossJoin(
        agreement.side(old_df, "old")
    )
    all_pairs_df = all_pairs_df.withColumns(agreement.agreement_levels())
    likely_pairs_df = all_pairs_df.select(
        "new.customer_id", ratios.odds().alias("odds")
    ).filter("odds >= 0.1")
    expected_df = likely_pairs_df.groupBy("customer_id").agg(
        F.max("odds").alias("odds"), F.sum("odds").alias("all_odds")
    )
    assert expected_df.count() > 75
    actual_df = matching._find_best_matches(new_df, old_df, ratios, 0.1)
    assert_same_rows(
        actual_df.select("customer_id", "best.odds", "all_odds"), expected_df
    )


def test_skewed_town_does_not_cause_quadratic_join(spark):
    rng = random.Random(3)

    def make_customers(prefix: str, count: int) -> list[tuple]:
        birth_dates = [
            date(1950, 1, 1) + timedelta(rng.randrange(18_000)) for _ in range(count)
        ]
        towns = [
            "NORTHWICK" if n % 10 == 0 else "".join(rng.choices("ABCDEFGH", k=9))
            for n in range(count)
        ]
        return [
            (
                f"{prefix}{n}",
                birth_dates[n],
                "Male",
                towns[n],
                rng.lognormvariate(9, 1.8),
            )
            for n in range(count)
        ]

    new_df, old_df, ratios = build_scoring_inputs(
        spark, make_customers("N", 2_000), make_customers("C", 10_000)
    )
    town_pairs_df = matching._generate_candidate_pairs(
        new_df, old_df, ratios, 0.1
    ).filter("new.town = 'NORTHWICK' AND old.town = 'NORTHWICK'")
    assert town_pairs_df.count() < 0.02 * 200 * 1_000
    probe_df, _ = matching._build_block_entries(
        new_df, matching._with_blocking_rule_mask(old_df, ratios, 0.1)
    )
    assert (
        probe_df.count() < 25 * 2_000
        and probe_df.groupBy("block").count().agg(F.max("count")).first()[0] <= 200
    )


def test_blocking_keeps_likely_pairs_and_prunes_unlikely_ones(spark):
    rng = random.Random(5)
    birth_dates = [
        None,
        *[
            date(year, month, day)
            for year in (1912, 1921)
            for month in (1, 2, 10)
            for day in range(1, 22)
        ],
    ]
    towns = [None, "NORTHWICK", "NORTHWIK", *[f"TOWN{n**5}" for n in range(10, 25)]]
    # Some pairs of these balances fall exactly on an agreement level's threshold.
    balances = [
        None,
        -100.0,
        -125.0,
        0.25,
        -0.25,
        100.0,
        100.5,
        125.0,
        160.0,
        220.0,
        400.0,
    ]

    def make_customer(key: str) -> tuple:
        balance = rng.choice([rng.choice(balances), round(rng.lognormvariate(7, 2), 2)])
        return (
            key,
            rng.choice(birth_dates),
            rng.choice(["Male", "Female", "Other"]),
            rng.choice(towns),
            balance,
        )

    new_df, old_df, ratios = build_scoring_inputs(
        spark,
        [make_customer(f"N{n}") for n in range(150)],
        [make_customer(f"C{n}") for n in range(400)],
    )
    all_pairs_df = agreement.side(new_df, "new").crossJoin(
        agreement.side(old_df, "old")
    )
    levels_df = all_pairs_df.withColumns(agreement.agreement_levels())
    scored_pairs = levels_df.select(
        "new.customer_id", "old.customer_id", ratios.odds()
    ).collect()
    odds = {(new_id, old_id): value for new_id, old_id, value in scored_pairs}
    likely_pairs = {pair for pair in odds if odds[pair] >= 0.1}
    candidate_pairs = set(
        collect_sorted_rows(
            matching._generate_candidate_pairs(new_df, old_df, ratios, 0.1).select(
                "new.customer_id", "old.customer_id"
            )
        )
    )
    assert (
        len(likely_pairs) > 75
        and likely_pairs <= candidate_pairs
        and len(candidate_pairs) <= 1.05 * len(likely_pairs)
    )

    probe_df = new_df.withColumns(
        {"new_id": col("customer_id"), **agreement.build_sketch("new")}
    )
    sketch_pairs_df = probe_df.select(
        "new_id", *agreement.build_sketch("new")
    ).crossJoin(old_df.withColumns(agreement.build_sketch("old")))
    upper_bounds = sketch_pairs_df.select(
        "new_id", "customer_id", ratios.odds_at_most()
    ).collect()
    assert len(upper_bounds) == len(odds) and all(
        bound >= odds[new_id, old_id] for new_id, old_id, bound in upper_bounds
    )


def test_data_entry_errors_map_to_expected_agreement_levels(spark):
    expected_levels = {
        ("17/5/62", "NORTHWICK", 1000.75): ("equal", "equal", "equal"),
        ("47/05/1962", "near Northwick", 1000.0): ("mistyped", "misspelt", "whole"),
        ("5/17/62", "NROTHWICK", 1200.0): ("swapped", "misspelt", "close"),
        ("17/5/26", "NROTHWIK", 700.0): ("swapped", "misspelt", "near"),
        ("28/5/62", "SOUTHWICK", -1000.75): ("akin", "different", "different"),
        ("soon", "nan", None): ("unknown", "unknown", "unknown"),
    }
    slips_df = make_df(
        spark,
        "customer_id string, location string, account_balance double",
        list(expected_levels),
    )
    stored_df = make_df(
        spark,
        CUSTOMER_SCHEMA,
        [("C1", date(1962, 5, 17), "Male", "NORTHWICK", 1000.75)],
    )
    incoming_df = slips_df.withColumn(
        "birth_digits", agreement.parse_birth_digits("customer_id")
    )
    new_df, old_df = agreement.build_profiles(
        incoming_df.unionByName(stored_df.limit(0), allowMissingColumns=True), stored_df
    )
    levels_df = (
        agreement.side(new_df, "new")
        .crossJoin(agreement.side(old_df, "old"))
        .withColumns(agreement.agreement_levels())
    )
    actual = collect_sorted_rows(
        levels_df.select("new.customer_id", "birth_date", "town", "balance")
    )
    assert actual == sorted(
        (slip[0], *levels) for slip, levels in expected_levels.items()
    )


def test_slips_match_by_card_and_fall_back_to_customer_details(spark):
    stored = [
        (f"C{n}", date(1960 + n, 5, 17), "Male", f"{n * 7919}WICK", 1000.75 * n)
        for n in range(1, 31)
    ]
    slip_fields = dict(
        customerdob="17/5/62",
        custgender="M",
        custlocation="near 15838wick",
        custaccountbalance="2001",
    )
    card_ids = {1: "C1", 2: None, 3: None, 4: "NEW", 5: "C3"}
    rows = [
        {"slip_id": slip_id, "customerid": card_id, **slip_fields}
        for slip_id, card_id in card_ids.items()
    ] + [{"slip_id": 6}]
    slips_df = snapshots.make_table_df(spark, "counter_slips", rows)
    stored = make_df(spark, CUSTOMER_SCHEMA, stored)
    matches_df = match_slips(slips_df, stored, covered=col("card_id") == "C3")
    assert collect_sorted_rows(
        matches_df.select("slip_id", "card_id", "stored_customer_id", "matched_by")
    ) == [
        (1, "C1", "C1", "card"),
        (2, None, "C2", "details"),
        (3, None, "C2", "details"),
        (4, "NEW", None, None),
        (5, "C3", "C2", "details"),
        (6, None, None, None),
    ]
    evidence = matches_df.filter("slip_id = 2").first().evidence
    assert evidence == "birth_date equal, town misspelt, gender equal, balance whole"


def test_only_bounded_size_tables_are_broadcast(spark, tmp_path, monkeypatch):
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        captured_dfs.append(writer._df)
        original_write(writer, path)

    data_dir = snapshots.write(
        tmp_path,
        dw_customers=[
            {"customer_id": f"C{n}", "location": f"{n}WICK", "account_balance": 9.5 * n}
            for n in range(30)
        ],
        counter_slips=[
            {"slip_id": n, "customerid": f"C{n}", "custlocation": f"{n}WIK"}
            for n in range(40)
        ],
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    captured_dfs.append(slip_matching_accuracy(spark, data_dir))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert set(re.findall(r"Broadcast\w+Join \[?(\w+)", plans)) == {
        "birth_date",
        "balance_band",
    }


def test_accuracy_counts_each_card_holder_once(spark):
    predictions = [
        ("C1", "C1", 0.95),
        ("C1", "C2", 0.99),
        ("C2", "C1", 0.6),
        ("C3", None, 0.0),
        ("NEW", "C3", 0.5),
    ]
    schema = "slip_id long, card_id string, stored_customer_id string, match_probability double"
    predictions_df = make_df(
        spark,
        schema,
        [
            (slip_id, *prediction)
            for slip_id, prediction in enumerate([*predictions, (None, "C1", 1.0)])
        ],
    )
    stored_df = make_df(spark, "customer_id string", [("C1",), ("C2",), ("C3",)])
    assert sorted(
        collect_sorted_rows(
            evaluate_matching_accuracy(predictions_df, stored_df, [0.5, 0.9, 0.99])
        )
    ) == [
        (0.5, 4, 3, 3, 1, 1, 1 / 3, 1 / 3),
        (0.9, 4, 3, 1, 1, 0, 1.0, 1 / 3),
        (0.99, 4, 3, 0, 0, 0, None, 0.0),
    ]


def test_sample_slips_meet_precision_and_recall_without_card_ids(spark, medium_dir):
    (metrics,) = slip_matching_accuracy(spark, medium_dir, [0.5]).collect()
    assert metrics.precision >= 0.95 and metrics.recall >= 0.9
