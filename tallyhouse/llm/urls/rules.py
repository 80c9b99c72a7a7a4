"""Match URLs to allow and block rules using equi-joins, so that matching scales to large rule tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    expr,
    least,
    left,
    lit,
    regexp_count,
    sequence,
    struct,
    transform,
)

from tallyhouse.llm.urls.addresses import host_of, path_of
from tallyhouse.operators.skew import lookup_join

ALLOW, BLOCK = "allow", "block"


def build_rule_table(
    spark: SparkSession, *, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """A short list of rules such as ``example.org/es/``, as a table of ``rule`` and ``action``."""
    rule_literals = [
        array(lit(rule), lit(action))
        for action, rules in ((ALLOW, allow), (BLOCK, block))
        for rule in rules
    ]
    pairs_df = spark.range(1, numPartitions=1).select(
        explode(array(*rule_literals).cast("array<array<string>>"))
    )
    return pairs_df.select(col("col")[0].alias("rule"), col("col")[1].alias("action"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``action`` for each distinct ``url`` that has a match.

    ``urls`` has columns ``url``, ``host`` and ``path``. A rule is a host followed by a path prefix. It matches URLs
    on that host or its subdomains whose path starts with the prefix. Ties on length go to allow rules, then to
    the lexicographically first rule. Rules with no host or an unknown action are ignored.
    """
    rule_url = concat(lit("://"), "rule")
    parsed_rules_df = rules.select(
        "rule",
        "action",
        host_of(rule_url).alias("domain"),
        path_of(rule_url).alias("prefix"),
    )
    parsed_rules_df = parsed_rules_df.filter(
        col("action").isin(ALLOW, BLOCK) & (col("domain") != "")
    ).distinct()
    # Generate one join candidate per distinct prefix length in a domain's rules, rather than one per rule.
    prefix_lengths_df = parsed_rules_df.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )

    max_dots = (
        parsed_rules_df.agg(F.max(regexp_count("domain", lit(r"\.")))).first()[0] or 0
    )
    label_count = least(regexp_count("host", lit(r"\.")), lit(max_dots)) + 1
    domains_df = urls.withColumn("labels", explode(sequence(lit(1), label_count)))
    domains_df = domains_df.select(
        "url", "path", expr("substring_index(host, '.', -labels)").alias("domain")
    )
    prefix = explode(
        array_distinct(transform("lengths", lambda length: left("path", length)))
    )
    candidates_df = lookup_join(
        domains_df, prefix_lengths_df, "domain", "inner"
    ).select("url", "domain", prefix.alias("prefix"))
    matches_df = lookup_join(
        candidates_df, parsed_rules_df, ["domain", "prefix"], "inner"
    )
    best_match = F.min(
        struct((-F.length("rule")).alias("shortness"), "action", "rule")
    ).alias("best")
    return (
        matches_df.groupBy("url")
        .agg(best_match)
        .select("url", "best.rule", "best.action")
    )
