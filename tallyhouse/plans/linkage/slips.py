"""Match counter slips to stored customers by their manually entered attributes, and evaluate the accuracy.

Most slips carry the id from the customer's bank card, which is never mistyped. These serve as labelled examples of
data entry errors. With the id masked, they also form a holdout set with ground truth, which the feed cannot provide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    crc32,
    explode,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    try_divide,
    when,
)

from tallyhouse.model.feed import customer_columns
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.dedup import keep_first
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.tables import apply_mapping
from tallyhouse.plans.linkage.agreement import parse_birth_digits
from tallyhouse.plans.linkage.matching import match_customers
from tallyhouse.sources.scratch import materialize

SLIP_ATTRIBUTES = [
    "birth_date",
    "birth_digits",
    "gender",
    "location",
    "account_balance",
]
THRESHOLDS = (0.2, 0.5, 0.7, 0.9, 0.99)
# One in this many card holders is held out: the matcher sees their attributes but not their id.
HOLDOUT_MODULUS = 2


def match_slips(
    slips: DataFrame,
    stored: DataFrame,
    threshold: float = 0.5,
    covered: Column | None = None,
) -> DataFrame:
    """Return one row per slip with its ``card_id`` and the most likely matching stored customer.

    ``matched_by`` is ``card`` for a stored id, ``details`` for a slip without an id whose ``match_probability``
    reaches ``threshold``, or null. An unknown card id is treated as a new customer, with probability 0.
    ``covered`` is a predicate on ``card_id`` that selects slips to match as if they had no id.
    """
    mapping = {
        "slip_id": "slip_id",
        "card_id": "customerid",
        "birth_digits": parse_birth_digits("customerdob"),
    }
    is_anonymous = isnull("card_id") if covered is None else isnull("card_id") | covered
    # Slips with identical attributes are matched once, keyed by a digest too long to collide with a customer id.
    digest = sha2(to_json(struct(*SLIP_ATTRIBUTES)), 256)
    key_cols = {
        "customer_id": when(is_anonymous, digest).otherwise(col("card_id")),
        "unnamed": is_anonymous,
    }
    parsed_slips = materialize(
        apply_mapping(slips, mapping | customer_columns()).withColumns(key_cols)
    )

    # Train on each card's first slip only, so that the most active customers do not bias the error rates.
    deduplicated = materialize(
        keep_first(parsed_slips.drop("card_id"), ["customer_id"], ["slip_id"])
    )
    known_customers = deduplicated.filter(~col("unnamed")).join(
        stored.hint("merge"), "customer_id", "left_semi"
    )
    matches = materialize(
        match_customers(
            deduplicated.filter("unnamed").unionByName(known_customers),
            stored,
            threshold,
        )
    )
    slip_keys = parsed_slips.select("slip_id", "card_id", "customer_id")
    return lookup_join(slip_keys, matches, "customer_id", may_broadcast=False).select(
        "slip_id",
        "card_id",
        "stored_customer_id",
        coalesce("match_probability", lit(0.0)).alias("match_probability"),
        when(col("matched_by") == "same_id", "card")
        .otherwise(col("matched_by"))
        .alias("matched_by"),
        "evidence",
    )


def evaluate_matching_accuracy(
    predictions: DataFrame, stored: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute the precision and recall of ``match_slips`` per threshold, on slips whose card ids were masked.

    Only each card holder's first slip counts. A metric with a zero denominator is null, and empty input gives no rows.
    """
    first_slips = keep_first(
        predictions.filter(isnotnull("card_id")).drop("evidence"),
        ["card_id"],
        ["slip_id"],
    )
    stored_cards = stored.select(
        col("customer_id").alias("card_id"), lit(True).alias("is_stored")
    ).hint("merge")
    labelled = first_slips.join(stored_cards, "card_id", "left").withColumn(
        "threshold", explode(lit(list(thresholds)))
    )
    is_matched = col("match_probability") >= col("threshold")
    counts = labelled.groupBy("threshold").agg(
        count("*").alias("people"),
        count("is_stored").alias("stored_people"),
        count_if(is_matched).alias("matched"),
        count_if(is_matched & (col("stored_customer_id") == col("card_id"))).alias(
            "matched_right"
        ),
        count_if(is_matched & isnull("is_stored")).alias("new_people_matched"),
    )
    denominators = {"precision": "matched", "recall": "stored_people"}
    return counts.withColumns(
        {
            metric: try_divide("matched_right", denominator)
            for metric, denominator in denominators.items()
        }
    )


def identify_counter_slips(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Match each counter slip to a stored customer by card id, or by its attributes if it has no card id."""
    snapshot = Snapshot(spark, data_dir)
    return match_slips(snapshot.counter_slips, snapshot.customers, threshold)


def slip_matching_accuracy(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Mask half of the card ids, match those slips by attributes, and report precision and recall per threshold."""
    snapshot = Snapshot(spark, data_dir)
    is_holdout = crc32("card_id") % HOLDOUT_MODULUS == 0
    predictions = match_slips(
        snapshot.counter_slips, snapshot.customers, min(thresholds), covered=is_holdout
    )
    return evaluate_matching_accuracy(
        predictions.filter(is_holdout), snapshot.customers, thresholds
    )
