"""Match customers who return under a new id to stored customers, despite typos and changed attributes.

``agreement`` provides the match odds of a pair. The prior, the fraction of new ids that belong to a stored customer,
is also estimated from the data, so the result is a probability.

Every pair whose odds could reach the threshold is scored. A stored customer is assigned to a block, such as "same
town and birth month", only if that much agreement could reach the threshold and no broader block already covers
them. Large blocks are exactly those with weak evidence, so the remaining blocks are small without a size cap.
Incoming customers are looked up only under the blocking rules that apply to at least one stored customer.

Blocks still grow with the population, and nearly all of their pairs are non-matches. Both sides therefore carry a
compact sketch of their attributes, which filters out those pairs in the block join before they are shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    log,
    struct,
    trim,
    upper,
    when,
    xxhash64,
)

from tallyhouse.model.snapshot import Snapshot
from tallyhouse.parallel import run_steps
from tallyhouse.plans.linkage.agreement import (
    FREQUENCY_COLUMNS,
    PRIOR_RATES,
    LikelihoodRatios,
    agreement_levels,
    build_profiles,
    side,
    build_sketch,
)
from tallyhouse.plans.loads.verification import get_valid_customers
from tallyhouse.sources.scratch import materialize, materialize_split
from tallyhouse.sources.sizes import get_shuffle_partitions

# Prior odds that ids differing only in case or surrounding spaces belong to the same person.
SAME_ID_ODDS = 10_000.0
# Upper limit on the estimated fraction of new ids that are returning customers.
MAX_RETURNING_SHARE = 0.9
# Per attribute, maps agreement levels to blocking key expressions. Pairs at those levels share at least one key.
BLOCKING_KEYS = {
    "birth_date": {
        ("equal",): ["birth_date"],
        ("mistyped", "akin"): [
            f"overlay(birth_date, '??', {pos})" for pos in (1, 3, 5)
        ],
        ("swapped",): ["sort_array(split(birth_date, ''))"],
    },
    "town": {("equal",): ["town"], ("misspelt",): ["place"]},
    "balance": {("equal", "whole"): ["whole_balance"]},
}
# A rule lists the levels it requires of some attributes. For the rest, it covers the levels without a blocking key.
BLOCKING_RULES = [
    {
        attribute: levels
        for attribute, levels in zip(BLOCKING_KEYS, combination)
        if levels
    }
    for combination in itertools.product(
        *[[None, *keys_by_levels] for keys_by_levels in BLOCKING_KEYS.values()]
    )
]


def match_customers(
    incoming: DataFrame, stored: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return one row per incoming customer with the most likely matching stored customer.

    ``matched_by`` is ``same_id``, ``details`` if ``match_probability`` reaches ``threshold``, or null.
    ``evidence`` lists each attribute's agreement level for manual review. A new id with no candidate
    similar enough to ever reach the threshold gets a null ``stored_customer_id`` and probability 0.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold lies between 0 and 1")
    incoming_profiles, stored_profiles = build_profiles(incoming, stored)
    joined_by_id = (
        side(incoming_profiles, "new")
        .join(side(stored_profiles, "old"), "customer_id", "left")
        .select("new", "old")
    )
    same_id_pairs, unmatched_rows = materialize_split(joined_by_id, isnotnull("old"))
    unmatched = unmatched_rows.select("new.*")

    ratios = LikelihoodRatios.learned(same_id_pairs, incoming_profiles, stored_profiles)
    min_odds = (
        threshold / (1 - threshold) * (1 - MAX_RETURNING_SHARE) / MAX_RETURNING_SHARE
    )
    best_matches, miss_rate = run_steps(
        incoming.sparkSession,
        lambda: materialize(
            _find_best_matches(unmatched, stored_profiles, ratios, min_odds)
        ),
        lambda: _estimate_miss_rate(same_id_pairs, ratios, min_odds),
    )

    # In expectation, the odds of all pruned pairs sum to the fraction of true matches that were pruned.
    prior = _estimate_returning_share(best_matches, miss_rate, unmatched.count())
    probability = (
        prior * col("best.odds") / (1 - prior + prior * (col("all_odds") + miss_rate))
    )
    fuzzy_matches = unmatched.join(
        best_matches.hint("merge"), "customer_id", "left"
    ).select(
        "customer_id",
        "best.stored_customer_id",
        coalesce(probability, lit(0.0)).alias("match_probability"),
        when(probability >= threshold, "details").alias("matched_by"),
        "best.evidence",
    )
    exact_matches = incoming_profiles.join(
        stored_profiles.hint("merge"), "customer_id", "left_semi"
    ).select(
        "customer_id",
        col("customer_id").alias("stored_customer_id"),
        lit(1.0).alias("match_probability"),
        lit("same_id").alias("matched_by"),
    )
    return fuzzy_matches.unionByName(exact_matches, allowMissingColumns=True)


def match_customers_fuzzy(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Match the feed's customers to the stored ones despite new ids, misspelt towns and mistyped birth dates."""
    snapshot = Snapshot(spark, data_dir)
    return match_customers(
        get_valid_customers(snapshot.feed), snapshot.customers, threshold
    )


def _with_blocking_rule_mask(
    stored: DataFrame, ratios: LikelihoodRatios, min_odds: float
) -> DataFrame:
    """Add ``kinds``, a bitmask of the ``BLOCKING_RULES`` that apply to each stored profile."""
    upper_bounds = {}
    for attribute, all_levels in PRIOR_RATES.items():
        keyed_levels = BLOCKING_KEYS.get(attribute, {})
        other_levels = [
            level
            for level in [*all_levels, "unknown"]
            if not any(level in levels for levels in keyed_levels)
        ]
        upper_bounds |= {
            f"{attribute}_{levels[-1]}": ratios.highest(attribute, levels)
            for levels in [*keyed_levels, other_levels]
        }

    def build_min_odds_predicate(rule: Mapping[str, tuple[str, ...]]) -> str:
        product = " * ".join(
            f"{attribute}_{rule.get(attribute, ['unknown'])[-1]}"
            for attribute in PRIOR_RATES
        )
        return f"{product} >= {min_odds * ratios.population * (1 - 1e-9)}D"

    def build_rule_predicate(rule: Mapping[str, tuple[str, ...]]) -> str:
        no_broader_rule = [
            f"NOT {build_min_odds_predicate(other)}"
            for other in BLOCKING_RULES
            if other.items() < rule.items()
        ]
        return " AND ".join(
            [
                build_min_odds_predicate(rule),
                *no_broader_rule,
                *[f"{attribute} IS NOT NULL" for attribute in rule],
            ]
        )

    mask_expr = " + ".join(
        f"if({build_rule_predicate(rule)}, {1 << rule_index}L, 0L)"
        for rule_index, rule in enumerate(BLOCKING_RULES)
    )
    return (
        stored.withColumns(upper_bounds)
        .withColumn("kinds", expr(mask_expr))
        .drop(*upper_bounds)
    )


def _build_block_entries(unmatched: DataFrame, stored: DataFrame) -> list[DataFrame]:
    """Explode both sides' sketches to one row per ``block``, skipping blocks whose key contains a null."""
    active_rule_mask = stored.agg(bit_or("kinds")).first()[0] or 0
    num_salts = get_shuffle_partitions(stored.sparkSession)

    def explode_blocks(
        profiles: DataFrame, prefix: str, salt_expr: str, *extra_cols: str
    ) -> DataFrame:
        block_exprs = ["CAST(array() AS array<long>)"]
        for rule_index, rule in enumerate(BLOCKING_RULES):
            if active_rule_mask >> rule_index & 1:
                keys = itertools.product(
                    *[
                        BLOCKING_KEYS[attribute][levels]
                        for attribute, levels in rule.items()
                    ]
                )
                hashes = ", ".join(
                    f"xxhash64({rule_index}, {', '.join(parts)})" for parts in keys
                )
                predicate = " AND ".join(
                    [
                        f"getbit(kinds, {rule_index}) = 1",
                        *[f"{attribute} IS NOT NULL" for attribute in rule],
                    ]
                )
                block_exprs.append(
                    f"if({predicate}, {f'array({hashes})' if rule else salt_expr}, array())"
                )
        sketch_cols = {f"{prefix}_id": _hash_id("customer_id"), **build_sketch(prefix)}
        return profiles.withColumns(sketch_cols).selectExpr(
            *sketch_cols,
            *extra_cols,
            f"explode(concat({', '.join(block_exprs)})) AS block",
        )

    # In a tiny population, a stored customer could match anyone. That catch-all block is salted to avoid skew.
    probes = unmatched.withColumn("kinds", lit(active_rule_mask).cast("long"))
    return [
        explode_blocks(
            probes, "new", f"array(pmod(xxhash64(customer_id), {num_salts}))"
        ),
        explode_blocks(
            stored,
            "old",
            f"sequence(0L, {num_salts - 1}L)",
            *[f"{column}_holders" for column in FREQUENCY_COLUMNS],
        ),
    ]


def _hash_id(column: str) -> Column:
    """Hash an id to a compact join key. Collisions only produce extra candidates."""
    return when(isnotnull(column), xxhash64(column))


def _generate_candidate_pairs(
    unmatched: DataFrame, stored: DataFrame, ratios: LikelihoodRatios, min_odds: float
) -> DataFrame:
    """Return ``new``/``old`` candidate pairs: all with odds of at least ``min_odds``, and very few others.

    Stored profiles with identical attributes are deduplicated to their smallest id, with the group size in ``twins``.
    """
    grouped = stored.groupBy(*stored.drop("customer_id", "number").columns)
    deduplicated = grouped.agg(
        F.min("customer_id").alias("customer_id"), count("*").alias("twins")
    )
    deduplicated = materialize(_with_blocking_rule_mask(deduplicated, ratios, min_odds))
    incoming_entries, stored_entries = _build_block_entries(unmatched, deduplicated)
    candidates = incoming_entries.join(stored_entries.hint("merge"), "block").filter(
        ratios.odds_at_most() >= min_odds
    )
    pairs = candidates.select("new_id", "old_id").distinct()
    for alias, profiles in {"old": deduplicated, "new": unmatched}.items():
        pairs = pairs.join(
            side(profiles, alias),
            col(f"{alias}_id") == _hash_id(f"{alias}.customer_id"),
        )
    return pairs.select("new", "old")


def _find_best_matches(
    unmatched: DataFrame, stored: DataFrame, ratios: LikelihoodRatios, min_odds: float
) -> DataFrame:
    """Return the ``best`` candidate and the total odds per unmatched customer, among candidates reaching ``min_odds``."""
    levels, odds = agreement_levels(), ratios.odds()

    def score_pairs(
        pairs: DataFrame, prior_factor: float, duplicate_count: Column
    ) -> DataFrame:
        return pairs.withColumns(levels).select(
            "new.customer_id",
            (odds * prior_factor).alias("odds"),
            col("old.customer_id").alias("stored_customer_id"),
            concat_ws(
                ", ", *[concat(lit(f"{attribute} "), attribute) for attribute in levels]
            ).alias("evidence"),
            duplicate_count.alias("twins"),
        )

    scored_candidates = score_pairs(
        _generate_candidate_pairs(unmatched, stored, ratios, min_odds),
        1,
        col("old.twins"),
    )
    normalized_ids_match = upper(trim("new.customer_id")) == upper(
        trim("old.customer_id")
    )
    same_id_pairs = side(unmatched, "new").join(
        side(stored, "old"), normalized_ids_match
    )
    pairs = scored_candidates.union(
        score_pairs(same_id_pairs, SAME_ID_ODDS * ratios.population, lit(1))
    )
    # As a filter, this predicate would be pushed down into the join, duplicating every level expression for each ratio.
    meets_min_odds = col("odds") >= min_odds
    best_match = F.min(
        when(
            meets_min_odds,
            struct(
                (-col("odds")).alias("rank"), "stored_customer_id", "odds", "evidence"
            ),
        )
    )
    total_odds = F.sum(when(meets_min_odds, col("odds") * col("twins")))
    return (
        pairs.groupBy("customer_id")
        .agg(best_match.alias("best"), total_odds.alias("all_odds"))
        .filter(isnotnull("best"))
    )


def _estimate_miss_rate(
    same_id_pairs: DataFrame, ratios: LikelihoodRatios, min_odds: float
) -> float:
    """Estimate the fraction of true matches that would not become candidates on their attributes alone."""
    compared = same_id_pairs.withColumns(agreement_levels())
    missed_count, pair_count = compared.agg(
        count_if(ratios.odds() < min_odds), count("*")
    ).first()
    return missed_count / (pair_count + 1)


def _estimate_returning_share(
    best_matches: DataFrame,
    miss_rate: float,
    unmatched_count: int,
    iterations: int = 100,
) -> float:
    """Estimate the fraction of new ids that are stored customers, by expectation-maximisation on an odds histogram."""
    histogram = best_matches.groupBy(F.round(log("all_odds"), 1)).count().collect()
    odds = np.append(np.exp([row[0] for row in histogram]), 0) + miss_rate
    bin_counts = np.array([row[1] for row in histogram])
    bin_counts = np.append(bin_counts, unmatched_count - bin_counts.sum())
    prior = 0.5
    for _ in range(iterations):
        expected_returning = bin_counts @ (prior * odds / (1 - prior + prior * odds))
        prior = min(
            float(expected_returning + 0.5) / (unmatched_count + 1), MAX_RETURNING_SHARE
        )
    return prior
