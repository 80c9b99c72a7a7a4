"""Compare customer attributes and compute a likelihood ratio for each agreement level.

Implements the Fellegi-Sunter model. The m-probabilities (level rates among true matches) are estimated from ids
present on both sides, and the u-probabilities (rates among non-matches) from stored value frequencies or random
pairs. Their ratio weights the evidence, so agreement on a rare value counts more than agreement on a common one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    concat,
    conv,
    day,
    exp,
    explode,
    expr,
    floor,
    greatest,
    instr,
    isnotnull,
    least,
    length,
    lit,
    log,
    lpad,
    month,
    nullif,
    pmod,
    regexp_extract,
    sequence,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    year,
)

from tallyhouse.functions import standard_spelling, stored_money
from tallyhouse.model.feed import OTHER_GENDER
from tallyhouse.model.schema import UNKNOWN_BIRTH_DATE
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.skew import lookup_join
from tallyhouse.parallel import run_steps
from tallyhouse.plans.linkage.identities import remove_char_at
from tallyhouse.sources.scratch import materialize

# Prior (m, u) probabilities per attribute and agreement level. They act as ``PRIOR_PAIRS`` pseudo-observations,
# so a level that was never observed cannot force or rule out a match.
PRIOR_RATES = {
    "birth_date": {
        "equal": (0.88, 0.001),
        "mistyped": (0.08, 0.004),
        "swapped": (0.02, 0.001),
        "akin": (0.01, 0.006),
        "different": (0.01, 0.988),
    },
    "town": {"equal": (0.8, 0.05), "misspelt": (0.1, 0.005), "different": (0.1, 0.945)},
    "gender": {"equal": (0.97, 0.5), "different": (0.03, 0.5)},
    "balance": {
        "equal": (0.1, 0.0001),
        "whole": (0.02, 0.0009),
        "close": (0.33, 0.08),
        "near": (0.25, 0.08),
        "similar": (0.15, 0.1),
        "comparable": (0.1, 0.18),
        "different": (0.05, 0.559),
    },
}
PRIOR_PAIRS = 5
# Maximum ratio between two balances at each level.
BALANCE_FACTORS = {"close": 1.25, "near": 1.6, "similar": 2.2, "comparable": 4}
# Permutations of the ddmmyy digits caused by transposition errors.
DIGIT_TRANSPOSITIONS = ("213456", "124356", "123465", "341256")
# Levels that imply an exact match on a column. Their u-probability is the value's frequency among stored customers.
FREQUENCY_COLUMN_BY_LEVEL = {
    ("birth_date", "equal"): "birth_date",
    ("town", "equal"): "town",
    ("town", "misspelt"): "place",
    ("balance", "equal"): "balance",
    ("balance", "whole"): "whole_balance",
}
# Near matches weigh more in sparse value ranges, by up to this factor. Density is measured on these bucket columns.
SURROUNDINGS = {"birth_date": "birth_year", "balance": "balance_band"}
MAX_RARITY = 8
# The u-probabilities use one random pair per incoming customer, or more if needed to reach this sample size.
MIN_RANDOM_PAIRS = 200_000

FREQUENCY_COLUMNS = (*FREQUENCY_COLUMN_BY_LEVEL.values(), *SURROUNDINGS.values())
# Maps (attribute, agreement level) to the fraction of pairs at that level.
AgreementRates = Mapping[tuple[str, str], float]


def parse_birth_digits(column: str) -> Column:
    """Parse a day/month/year string into ddmmyy digits, even if a typo has made the date invalid."""
    parts = [
        regexp_extract(column, r"^ *(\d\d?)/(\d\d?)/(?:\d\d)?(\d\d) *\z", group)
        for group in (1, 2, 3)
    ]
    return when(parts[0] != "", concat(*[lpad(part, 2, "0") for part in parts]))


def build_profiles(incoming: DataFrame, stored: DataFrame) -> list[DataFrame]:
    """Build comparison profiles for both sides. An incoming customer without a birth date may have ``birth_digits``.

    Stored profiles also get a pseudo-random row ``number`` and a ``<column>_holders`` frequency count for each
    of the ``FREQUENCY_COLUMNS``.
    """
    spark = incoming.sparkSession
    hash_order = [xxhash64("customer_id"), "customer_id"]
    incoming_profiles, stored_profiles = run_steps(
        spark,
        lambda: materialize(_normalize_attributes(incoming)),
        lambda: number_rows(
            _normalize_attributes(stored), hash_order, "number", start=0
        ),
    )

    def count_values(column: str, *bucket_cols: str) -> DataFrame:
        return (
            stored_profiles.groupBy(column, *bucket_cols)
            .agg(F.count("*").alias(f"{column}_holders"))
            .dropna(subset=column)
        )

    def with_bucket_totals(
        counts: DataFrame, column: str, bucket_col: str
    ) -> DataFrame:
        total = F.sum(f"{column}_holders").over(Window.partitionBy(bucket_col))
        return materialize(counts.withColumn(f"{bucket_col}_holders", total))

    town_counts, balance_counts, birth_date_counts, band_counts = run_steps(
        spark,
        lambda: with_bucket_totals(
            _places(incoming_profiles, stored_profiles), "town", "place"
        ),
        lambda: with_bucket_totals(
            count_values("balance", "whole_balance"), "balance", "whole_balance"
        ).drop("whole_balance"),
        lambda: with_bucket_totals(
            count_values("birth_date", "birth_year"), "birth_date", "birth_year"
        ).drop("birth_year"),
        lambda: materialize(count_values("balance_band")),
    )

    # Town and balance cardinality grows with the customer count. Birth dates and bands are bounded, so may be broadcast.
    def join_frequencies() -> DataFrame:
        df = lookup_join(stored_profiles, town_counts, "town", may_broadcast=False)
        df = lookup_join(
            df,
            balance_counts,
            "balance",
            keys_from=stored_profiles,
            may_broadcast=False,
        )
        df = lookup_join(df, birth_date_counts, "birth_date", keys_from=stored_profiles)
        return materialize(
            lookup_join(df, band_counts, "balance_band", keys_from=stored_profiles)
        )

    place_lookup = town_counts.select("town", "place")
    return run_steps(
        spark,
        lambda: materialize(
            lookup_join(incoming_profiles, place_lookup, "town", may_broadcast=False)
        ),
        join_frequencies,
    )


def side(profiles: DataFrame, alias: str, key: str = "customer_id") -> DataFrame:
    """Prepare one side of a pairwise join: the join key and the full profile as a struct.

    The merge hint prevents a broadcast. The planner estimates size from the files, which are far smaller than the
    data in memory.
    """
    return profiles.select(
        col("customer_id").alias(key), struct("*").alias(alias)
    ).hint("merge")


def build_sketch(prefix: str) -> dict[str, Column]:
    """Encode a profile as compact numeric columns for ``LikelihoodRatios.odds_at_most``. Nulls become 0.

    The birth date is packed as four bits per digit, below a leading 1. Strings become short hashes, which may collide.
    """
    hashes = {
        column: when(isnotnull(column), pmod(F.hash(column), 0xFFFF) + 1)
        for column in ("town", "place", "gender")
    }
    packed_digits = conv(concat(lit("1"), "birth_date"), 16, 10).cast("int")
    encoded = {"birth_date": packed_digits, **hashes, "balance": col("balance")}
    return {
        f"{prefix}_{attribute}": coalesce(value, lit(0))
        for attribute, value in encoded.items()
    }


def agreement_levels() -> dict[str, Column]:
    """Return each attribute's agreement level for a pair of ``new`` and ``old`` profile structs."""

    def is_equal(attribute: str) -> Column:
        return col("new")[attribute] == col("old")[attribute]

    def classify(attribute: str, **fuzzy_conditions: Column) -> Column:
        level = when(is_equal(attribute).isNull(), "unknown").when(
            is_equal(attribute), "equal"
        )
        for label, condition in fuzzy_conditions.items():
            level = level.when(condition, label)
        return level.otherwise("different")

    def count_equal_groups(width: int) -> Column:
        groups = (
            [substring(f"{alias}.birth_date", pos, width) for alias in ("new", "old")]
            for pos in range(1, 7, width)
        )
        return sum(
            (new_digits == old_digits).cast("int") for new_digits, old_digits in groups
        )

    transpositions = [
        concat(*[substring("old.birth_date", int(pos), 1) for pos in order])
        for order in DIGIT_TRANSPOSITIONS
    ]
    is_transposed = col("new.birth_date").isin(*transpositions)
    balance_factor = exp(F.abs(log(try_divide("new.balance", "old.balance"))))
    balance_conditions = {
        label: balance_factor <= max_factor
        for label, max_factor in BALANCE_FACTORS.items()
    }
    return {
        "birth_date": classify(
            "birth_date",
            mistyped=count_equal_groups(1) == 5,
            swapped=is_transposed,
            akin=count_equal_groups(2) == 2,
        ),
        "town": classify("town", misspelt=is_equal("place")),
        "gender": classify("gender"),
        "balance": classify(
            "balance", whole=is_equal("whole_balance"), **balance_conditions
        ),
    }


class LikelihoodRatios:
    """The match to non-match likelihood ratio (m/u) of each agreement level."""

    def __init__(
        self,
        m_probabilities: AgreementRates,
        u_probabilities: AgreementRates,
        stored: DataFrame,
    ):
        self.same_person = m_probabilities
        self.strangers = u_probabilities
        population, *mean_frequencies = stored.agg(
            F.count("*"), *[avg(f"{column}_holders") for column in FREQUENCY_COLUMNS]
        ).first()
        self.population = max(population, 1)
        self._usual_holders = dict(zip(FREQUENCY_COLUMNS, mean_frequencies))

    @classmethod
    def learned(
        cls, same_id_pairs: DataFrame, incoming: DataFrame, stored: DataFrame
    ) -> LikelihoodRatios:
        """Estimate m-probabilities from same-id pairs and u-probabilities from random incoming/stored pairs."""
        population = max(stored.count(), 1)
        draws = sequence(
            lit(1),
            lit(min(MIN_RANDOM_PAIRS // max(incoming.count(), 1) + 1, population)),
        )
        sampled = side(incoming, "new").withColumn("draw", explode(draws))
        sampled = sampled.select(
            "new",
            pmod(xxhash64("draw", "customer_id"), lit(population)).alias("number"),
        )
        sampled = sampled.join(
            side(stored, "old").select("old", "old.number"), "number"
        ).drop("number")
        non_matches = sampled.filter(col("new.customer_id") != col("old.customer_id"))
        pairs = same_id_pairs.withColumn("kind", lit(0)).unionByName(
            non_matches.withColumn("kind", lit(1))
        )
        patterns = (
            pairs.withColumns(agreement_levels())
            .groupBy("kind", *PRIOR_RATES)
            .count()
            .collect()
        )

        def estimate_rates(pair_type: int) -> AgreementRates:
            rates = {}
            for attribute, levels in PRIOR_RATES.items():
                counts = {
                    level: PRIOR_PAIRS * prior[pair_type]
                    for level, prior in levels.items()
                }
                for pattern in patterns:
                    if pattern["kind"] == pair_type and pattern[attribute] in counts:
                        counts[pattern[attribute]] += pattern["count"]
                rates |= {
                    (attribute, level): count / sum(counts.values())
                    for level, count in counts.items()
                }
            return rates

        return cls(estimate_rates(0), estimate_rates(1), stored)

    def odds(self) -> Column:
        """Return the odds that a returning customer is the paired stored one.

        Requires the ``agreement_levels`` columns. Unknown attributes are ignored.
        """
        ratios = [
            coalesce(
                *[
                    when(col(attribute) == level, self._of(attribute, level, "old."))
                    for level in levels
                ],
                lit(1.0),
            )
            for attribute, levels in PRIOR_RATES.items()
        ]
        return math.prod(ratios, start=lit(1 / self.population))

    def odds_at_most(self) -> Column:
        """Return a cheap, tight upper bound on ``odds`` from both sketches and the stored side's frequency counts."""

        def is_equal(attribute: str) -> Column:
            return col(f"new_{attribute}") == col(f"old_{attribute}")

        def differs_in_one_group(width: int) -> Column:
            """Check whether the birth dates differ only within one group of ``width`` digits."""
            masks = [~((16**width - 1) << 4 * offset) for offset in range(0, 6, width)]
            return (
                least(
                    *[
                        expr(f"(new_birth_date ^ old_birth_date) & {mask}")
                        for mask in masks
                    ]
                )
                == 0
            )

        birth_ratio = when(is_equal("birth_date"), self._of("birth_date", "equal"))
        birth_ratio = birth_ratio.when(
            differs_in_one_group(1), self._of("birth_date", "mistyped")
        )
        birth_ratio = birth_ratio.when(
            col("new_birth_date").isin(
                *map(_permute_birth_digits, DIGIT_TRANSPOSITIONS)
            ),
            self._of("birth_date", "swapped"),
        )
        birth_ratio = birth_ratio.when(
            differs_in_one_group(2), self._of("birth_date", "akin")
        )

        town_ratio = when(is_equal("town"), self.highest("town", ["equal", "misspelt"]))
        town_ratio = town_ratio.when(is_equal("place"), self._of("town", "misspelt"))

        # Rounding may put a balance on either side of a limit, so use the highest ratio of this and all looser levels.
        near_ratios = []
        quotient = col("new_balance") / col("old_balance")
        levels = list(BALANCE_FACTORS)
        for i, max_factor in enumerate(
            factor * (1 + 1e-9) for factor in BALANCE_FACTORS.values()
        ):
            max_ratio = max(
                self.same_person["balance", level] / self.strangers["balance", level]
                for level in levels[i:]
            )
            near_ratios.append(
                when((quotient >= 1 / max_factor) & (quotient <= max_factor), max_ratio)
            )
        balance_ratio = when(is_equal("balance"), self._of("balance", "equal"))
        balance_ratio = balance_ratio.when(
            expr("bigint(new_balance) = bigint(old_balance)"),
            self._of("balance", "whole"),
        )
        balance_ratio = balance_ratio.otherwise(
            coalesce(*near_ratios) * self._rarity("balance")
        )

        gender_ratio = when(is_equal("gender"), self._of("gender", "equal"))
        upper_bound = lit((1 + 1e-9) / self.population)
        for attribute, ratio in {
            "birth_date": birth_ratio,
            "town": town_ratio,
            "gender": gender_ratio,
            "balance": balance_ratio,
        }.items():
            is_unknown = (col(f"new_{attribute}") == 0) | (col(f"old_{attribute}") == 0)
            upper_bound *= when(is_unknown, 1.0).otherwise(
                greatest(ratio, self._of(attribute, "different"))
            )
        return upper_bound

    def highest(self, attribute: str, levels: Collection[str]) -> Column:
        """Return a stored profile's maximum likelihood ratio for ``attribute`` across ``levels``."""
        return greatest(lit(0.0), *[self._of(attribute, level) for level in levels])

    def _of(self, attribute: str, level: str, stored: str = "") -> Column:
        if level == "unknown":
            return lit(1.0)
        m_probability = self.same_person[attribute, level]
        if level == "misspelt":
            # Non-matches from the same place misspell it just as often, so only agreement on the place is evidence.
            m_probability += self.same_person[attribute, "equal"]
        if frequency_col := FREQUENCY_COLUMN_BY_LEVEL.get((attribute, level)):
            return (
                m_probability
                * self.population
                / col(f"{stored}{frequency_col}_holders")
            )
        ratio = lit(m_probability / self.strangers[attribute, level])
        return (
            ratio * self._rarity(attribute, stored)
            if level != "different" and attribute in SURROUNDINGS
            else ratio
        )

    def _rarity(self, attribute: str, stored: str = "") -> Column:
        bucket_col = SURROUNDINGS[attribute]
        return least(
            lit(self._usual_holders[bucket_col]) / col(f"{stored}{bucket_col}_holders"),
            lit(MAX_RARITY),
        )


def _permute_birth_digits(order: str) -> Column:
    """Permute the birth date digits of the stored sketch. Digits with the same shift share one bit mask."""
    masks = Counter({0: 1 << 24})
    for target_pos, source_pos in enumerate(map(int, order), 1):
        masks[4 * (source_pos - target_pos)] += 0xF << 4 * (6 - source_pos)
    shift_exprs = [
        f"((old_birth_date & {mask}) {'<<' if shift >= 0 else '>>'} {abs(shift)})"
        for shift, mask in masks.items()
    ]
    return expr(" | ".join(shift_exprs))


def _normalize_attributes(customers: DataFrame) -> DataFrame:
    """Replace placeholder values with nulls, format birth dates as ddmmyy and add the bucket columns."""
    birth_date = col("birth_date")
    balance = nullif(stored_money("account_balance").cast("double"), lit(0.0))
    digits = lpad(
        (
            day(birth_date) * 10_000
            + month(birth_date) * 100
            + pmod(year(birth_date), 100)
        ).cast("string"),
        6,
        "0",
    )
    fallback_digits = (
        col("birth_digits") if "birth_digits" in customers.columns else lit(None)
    )
    normalized = customers.select(
        "customer_id",
        when(birth_date.isNull(), fallback_digits)
        .when(birth_date != lit(UNKNOWN_BIRTH_DATE), digits)
        .alias("birth_date"),
        nullif(standard_spelling("location"), lit("NAN")).alias("town"),
        nullif("gender", lit(OTHER_GENDER)).alias("gender"),
        balance.alias("balance"),
    )
    bucket_cols = {
        "whole_balance": col("balance").cast("long"),
        "balance_band": floor(log(F.abs("balance"))),
    }
    return normalized.withColumns(
        {"birth_year": substring("birth_date", 5, 2), **bucket_cols}
    )


def _places(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each ``town`` with its stored frequency and ``place``, the most frequent stored spelling within two typos.

    Uses symmetric deletion: spellings one typo apart are equal after deleting a character from either or both.
    A leading word, such as "near", also counts as one typo.
    """
    occurrences = (
        stored.select("town", lit(1).alias("stored"))
        .union(incoming.select("town", lit(0)))
        .dropna()
    )
    towns = occurrences.groupBy("town").agg(F.sum("stored").alias("town_holders"))
    towns = towns.withColumn("best", struct("town_holders", "town"))
    town = col("town")
    deletion_keys = transform(
        sequence(lit(1), length(town) + 1),
        lambda pos: xxhash64(remove_char_at(town, pos)),
    )
    probe_keys = array_append(
        deletion_keys, xxhash64(substr(town, instr(town, " ") + 1))
    )
    for _ in range(2):
        towns = materialize(towns)
        best_by_key = (
            towns.select(explode(deletion_keys).alias("key"), "best")
            .groupBy("key")
            .agg(F.max("best").alias("best"))
        )
        probes = towns.select("town", "town_holders", explode(probe_keys).alias("key"))
        candidates = lookup_join(
            probes, best_by_key, "key", "inner", may_broadcast=False
        )
        towns = candidates.groupBy("town", "town_holders").agg(
            F.max("best").alias("best")
        )
    return towns.select("town", "town_holders", col("best.town").alias("place"))
