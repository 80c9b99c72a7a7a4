"""Test URL rules, link extraction and aliases against Python reference results. All URLs and pages are synthetic."""

from __future__ import annotations

import random
import re
from urllib.parse import urljoin

from pyspark.sql.functions import col, lit

from tallyhouse.llm import queries
from tallyhouse.llm.urls.addresses import (
    canonicalize_resource,
    extract_declared_links,
    resource_of,
)
from tallyhouse.llm.urls.aliases import drop_blocked_urls, classify_urls
from tallyhouse.llm.urls.rules import build_rule_table
from tests.compare import reference_connected_components, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from tests.snapshots import make_df

PAGE_SCHEMA = "page_id long, url string, html string"
URL_RULES = dict.fromkeys(queries.ALLOWED_URLS, "allow") | dict.fromkeys(
    queries.BLOCKED_URLS, "block"
)


def reference_url_match(url: str | None, rules: dict[str, str]) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule in rules
        for domain, slash, prefix in [rule.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + prefix)
    ]
    rule = min(
        matching_rules,
        key=lambda candidate: (-len(candidate), rules[candidate], candidate),
        default=None,
    )
    return host, path, rule, rules.get(rule)


def make_canonical_link(target: str) -> str:
    return f'<link rel="canonical" href="{target}">'


def test_classify_urls_uses_longest_match_and_handles_malformed_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://",
        "https://example.org",
        "https://example.org?/es/",
    ]
    urls += [
        "HTTP://WWW.Example.ORG/es/x#y",
        "https://example.org/ES/",
        "https://notexample.org/es/",
        "x://org/",
    ]
    urls += [
        "https://example.org/en/19?a=b",
        "https://example.org/en/2",
        "https://É.com/de/1",
        "https://a.com/fr/",
    ]
    urls += [
        "https://b.com:8080/de/",
        "https://a.net/?to=http://c.com/de/",
        "http://d.com/de/\n",
        "http://..com/de/",
    ]
    urls += ["http://" + "a." * 100_000 + "com/de/" + "x/" * 1_000_000]
    rows = [(key, url, None) for key, url in enumerate(urls)] + [
        (None, urls[7], ""),
        (7, urls[7], None),
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows)).withColumns(
        {"host": lit(1), "verdict": lit(2)}
    )
    rules_df = build_rule_table(
        spark, allow=queries.ALLOWED_URLS, block=queries.BLOCKED_URLS
    )
    classified_df = classify_urls(pages_df, rules_df)
    expected = [
        (
            key,
            *reference_url_match(url, URL_RULES)[:3],
            reference_url_match(url, URL_RULES)[3] or "allow",
        )
        for key, url, _ in rows
    ]
    assert [row[:5] for row in collect_sorted_rows(classified_df)] == sorted(
        expected, key=lambda row: -1 if row[0] is None else row[0]
    )
    assert not re.search(
        "Python|Arrow|RDD",
        classified_df._jdf.queryExecution().executedPlan().toString(),
    )
    allowed_df = drop_blocked_urls(pages_df, rules_df)
    assert allowed_df.columns == pages_df.columns and allowed_df.count() == sum(
        row[-1] == "allow" for row in expected
    )
    assert (
        classify_urls(pages_df.limit(0), build_rule_table(spark), html=None).collect()
        == []
    )


def test_declared_links_follow_browser_url_resolution(spark):
    page_url = "https://a.com/x/y/z?q=1"
    hrefs = [
        "http://b.org/1",
        "//b.org/2",
        "/3",
        "4",
        "./5",
        "../6",
        "../../../7",
        "?r=2",
        "8/../9/.",
        "..",
    ]
    hrefs += ["a?b=../c"]
    expected_by_html = {
        make_canonical_link(href): urljoin(page_url, href) for href in hrefs
    } | {
        "<LINK title='a href=no > b' HREF=/bare REL='alternate Canonical'>": "https://a.com/bare",
        make_canonical_link("/p?a=1&amp;b=2"): "https://a.com/p?a=1&b=2",
        """<meta content="0; URL='/moved'" http-equiv=Refresh>""": "https://a.com/moved",
        '<base target=_top><base href="//c.net/d/">'
        + make_canonical_link("e"): "https://c.net/d/e",
        "<p>filler</p>" * 300_000
        + "<link " * 50_000
        + make_canonical_link("/late"): "https://a.com/late",
        f"<!-- {make_canonical_link('/no')} --><script>'{make_canonical_link('/no')}'</script>": None,
        '<link rel=stylesheet href=/no><meta http-equiv=refresh content="30"><link rel=canonical>': None,
        make_canonical_link("mailto:someone"): None,
    }
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(key, f"{page_url}#{key}", html) for key, html in enumerate(expected_by_html)],
    )
    actual = dict(collect_sorted_rows(extract_declared_links(pages_df)))
    assert [
        actual.get(f"{page_url}#{key}") for key in range(len(expected_by_html))
    ] == list(expected_by_html.values())


def test_canonicalize_resource_normalizes_common_url_variants(spark):
    cases = {
        "https://WWW.a.com:443/x/?utm_source=f&page=2&gclid#top": "a.com/x?page=2",
        "http://m.a.com/x/index.html": "a.com/x",
        "http://a.com": "a.com/",
        "http://m.com/reindex.html?next=/y/": "m.com/reindex.html?next=/y/",
    }
    urls_df = make_df(spark, "url string", [(url,) for url in cases])
    assert (
        dict(
            collect_sorted_rows(
                urls_df.select("url", canonicalize_resource(resource_of(col("url"))))
            )
        )
        == cases
    )


def test_blocks_propagate_to_aliases_and_explicit_allows_take_precedence(spark):
    rows = [
        (1, "https://short.net/a", None),
        (
            2,
            "https://mirror.net/b",
            make_canonical_link("https://www.short.net/a/?utm_medium=x"),
        ),
        (3, "https://good.org/c", make_canonical_link("https://bad.com/c")),
        (4, "https://copy.net/c", make_canonical_link("https://good.org/c")),
        (5, "https://bad.com/c", None),
        (6, "https://loop.net/1", make_canonical_link("2")),
        (7, "https://loop.net/2", make_canonical_link("1")),
        (8, None, make_canonical_link("http://bad.com")),
    ]
    redirect_chain = [
        ("http://short.net/a", "https://hop.net/"),
        ("https://hop.net", "https://bad.com/a"),
    ]
    redirects_df = make_df(
        spark, "a string, b string", [*redirect_chain, (None, "http://bad.com")]
    )
    rules_df = build_rule_table(spark, allow=["good.org"], block=["bad.com"])
    classified_df = classify_urls(
        make_df(spark, PAGE_SCHEMA, rows), rules_df, redirects=redirects_df
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            classified_df.select("page_id", "verdict", "rule", "alias_rule")
        )
    ] == [
        ("block", None, "bad.com"),
        ("block", None, "bad.com"),
        ("allow", "good.org", None),
        ("allow", None, "good.org"),
        ("block", "bad.com", None),
        *[("allow", None, None)] * 3,
    ]


def test_alias_graph_with_hub_and_long_chains_matches_reference(spark_at_scale):
    rng = random.Random(2)
    urls = [
        f"https://h{rng.randrange(40)}.net/{rng.randrange(30)}/{key}"
        for key in range(600)
    ]
    targets = {
        key: 0 if key < 200 else key - 1 if key < 260 else rng.randrange(260, 600)
        for key in range(450)
    }
    rules = {
        f"h{rng.randrange(40)}.net/{rng.randrange(3)}": rng.choice(
            ["allow", "block", "block"]
        )
        for _ in range(25)
    }
    roots = reference_connected_components(targets.items())
    direct_actions = [reference_url_match(url, rules)[3] for url in urls]
    components = [roots.get(key, key) for key in range(600)]
    component_actions = [
        {
            action
            for action, other in zip(direct_actions, components)
            if other == component
        }
        for component in components
    ]
    expected = [
        (
            key,
            direct_actions[key]
            or ("block" if component_actions[key] - {None} == {"block"} else "allow"),
        )
        for key in range(600)
    ]
    assert any(
        verdict == "block" and not direct_actions[key] for key, verdict in expected
    )

    rows = [
        (key, url, make_canonical_link(urls[targets[key]]) if key in targets else None)
        for key, url in enumerate(urls)
    ]
    rules_df = make_df(
        spark_at_scale,
        "rule string, action string",
        [*rules.items(), (None, "block"), ("net", None)],
    )
    assert (
        collect_sorted_rows(
            classify_urls(make_df(spark_at_scale, PAGE_SCHEMA, rows), rules_df).select(
                "page_id", "verdict"
            )
        )
        == expected
    )


def test_url_verdicts_match_reference_on_sample_pages(spark, medium_dir):
    pages = collect_sorted_rows(
        queries.read_table(spark, medium_dir, "pages").select("page_id", "url")
    )
    expected = [
        (
            key,
            *reference_url_match(url, URL_RULES)[:3],
            reference_url_match(url, URL_RULES)[3] or "allow",
        )
        for key, url in pages
    ]
    assert [
        row[:5] for row in collect_sorted_rows(queries.url_verdicts(spark, medium_dir))
    ] == expected
