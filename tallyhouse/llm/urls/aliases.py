"""Classify URLs as allowed or blocked, based on the rules that match them or their aliases.

Redirects and canonical links form the edges of a URL graph whose connected components are the alias groups.
A block on any member propagates to the whole group, regardless of path length or whether the intermediate URLs
were crawled. An explicit allow takes precedence over any inherited block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.llm.rows import exclude_ids
from tallyhouse.llm.urls.addresses import (
    canonicalize_resource,
    extract_declared_links,
    host_of,
    path_of,
    resource_of,
)
from tallyhouse.llm.urls.rules import ALLOW, BLOCK, match_rules
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize, release_materialized


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    id_column: str = "page_id",
    url: str = "url",
    html: str | None = "html",
    redirects: DataFrame | None = None,
    conventions: bool = True,
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, matching ``rule``, ``verdict``, ``alias_group`` and ``alias_rule``.

    ``rules`` has columns ``rule`` and ``action``; see ``match_rules``. A URL that matches a rule directly gets that
    rule's verdict. Otherwise it is allowed if any alias is explicitly allowed, else blocked if any alias is blocked,
    and ``alias_rule`` holds the inherited rule. The default is to allow. ``alias_group`` is the group's smallest URL.

    Edges come from the canonical links and meta refreshes in ``html``, from ``redirects`` (two columns: source and
    target) and, if ``conventions`` is set, from each URL to its canonical form; see ``canonicalize_resource``.

    A URL that is null or has no ``://`` has an empty host and path, no rule and no aliases, and is allowed.
    URLs and HTML are never truncated, and redirect cycles form ordinary groups. Duplicate rows and rows with a null
    id are classified like any other. Other columns are not read, and empty input produces empty output.
    """
    urls_df = pages.select(
        pages[id_column].alias("id"), coalesce(pages[url], lit("")).alias("url")
    )
    links_df = (
        extract_declared_links(pages, url=url, html=html)
        if html
        else urls_df.select("url", "url").limit(0)
    )
    links_df = materialize(
        (links_df if redirects is None else links_df.union(redirects)).toDF(
            "source", "target"
        )
    )

    all_urls_df = (
        urls_df.select("url")
        .union(links_df.dropna().select(explode(array("source", "target"))))
        .distinct()
    )
    extractors = {"host": host_of, "path": path_of, "node": resource_of}
    parsed_urls_df = materialize(
        all_urls_df.withColumns(
            {name: extract(col("url")) for name, extract in extractors.items()}
        )
    )
    edges_df = links_df.select(
        resource_of(col("source")).alias("source"),
        resource_of(col("target")).alias("target"),
    )
    if conventions:
        edges_df = edges_df.union(
            parsed_urls_df.select("node", canonicalize_resource(col("node")))
        )
    edges_df = materialize(edges_df)

    grouped_df = lookup_join(parsed_urls_df, connected_components(edges_df), "node")
    grouped_df = grouped_df.select(
        "url", "host", "path", coalesce("root", "node").alias("alias_group")
    )
    with_rules_df = materialize(
        grouped_df.join(match_rules(parsed_urls_df, rules), "url", "left")
    )
    classified_df = materialize(_with_verdicts(with_rules_df))
    release_materialized(links_df, parsed_urls_df, edges_df, with_rules_df)
    output_columns = "host", "path", "rule", "verdict", "alias_group", "alias_rule"
    return lookup_join(urls_df, classified_df, "url").select(
        col("id").alias(id_column), *output_columns
    )


def drop_blocked_urls(
    pages: DataFrame, rules: DataFrame, *, url: str = "url", **options
) -> DataFrame:
    """Return the rows whose URL ``classify_urls`` allows, preserving all columns."""
    classified_df = classify_urls(
        pages, rules, **options | {"id_column": url, "url": url}
    )
    blocked_df = (
        classified_df.toDF("url", *classified_df.columns[1:])
        .filter(col("verdict") == BLOCK)
        .select("url")
    )
    return exclude_ids(pages, url, materialize(blocked_df.distinct()))


def _with_verdicts(df: DataFrame) -> DataFrame:
    # "allow" sorts before "block", so allow rules take precedence within a group.
    group_rule = F.min(struct("action", "rule")).alias("shared")
    group_rules_df = df.filter(isnotnull("rule")).groupBy("alias_group").agg(group_rule)
    verdict_columns = {
        "verdict": coalesce("action", "shared.action", lit(ALLOW)),
        "alias_rule": when(isnull("rule"), col("shared.rule")),
    }
    return (
        lookup_join(df, group_rules_df, "alias_group")
        .withColumns(verdict_columns)
        .drop("action", "shared")
    )
