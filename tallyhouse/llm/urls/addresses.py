"""Parse URLs and extract redirects and canonical links from HTML."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

# Subdomains, file names and query parameters that sites commonly strip in redirects or canonical links.
MIRROR_SUBDOMAINS = ("amp", "m", "mobile", "www")
INDEX_FILE_PATTERN = r"(?:default|index)\.(?:aspx?|html?|php)"
TRACKING_PARAMETERS = (r"utm_\w+", "fbclid", "gclid", "mc_cid", "mc_eid", "msclkid")

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:"
# Comments and raw text elements also match, with an empty capture group, so that tags inside them are ignored.
_HEAD_TAGS_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|textarea|title)\b.*?(?:</\1|\z)"
    r"""|(<(?:base|link|meta)\s(?:[^<>"']++|"[^"]*+"|'[^']*+')*+)"""
)
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def host_of(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path_of(url: Column) -> Column:
    """Return the path, from the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def resource_of(url: Column) -> Column:
    """Return the host, path and query, without the scheme, default port or fragment; null if there is no host."""
    host = nullif(regexp_replace(host_of(url), r":(?:80|443)?\z", ""), lit(""))
    return concat(
        host, regexp_replace(path_of(url), r"\A\z", "/"), _extract_url_part(url, 3)
    )


def canonicalize_resource(resource: Column) -> Column:
    """Strip the mirror subdomain, index file, trailing slash and tracking parameters, as site redirects often do."""
    host_path = substring_index(resource, "?", 1)
    parameters = split(
        substring(resource, length(host_path) + 2, length(resource)), "&"
    )
    tracking_pattern = rf"\A(?:{'|'.join(TRACKING_PARAMETERS)})(?:=|\z)"
    query = array_join(
        F.filter(
            parameters, lambda param: (param != "") & ~param.rlike(tracking_pattern)
        ),
        "&",
    )
    host_path = regexp_replace(
        host_path,
        rf"\A(?:{'|'.join(MIRROR_SUBDOMAINS)})\.(?=[^/.]+\.)|(?<=/){INDEX_FILE_PATTERN}\z",
        "",
    )
    return concat_ws(
        "?", regexp_replace(host_path, r"(/[^/]+)/\z", "$1"), nullif(query, lit(""))
    )


def extract_declared_links(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return the ``source`` and absolute ``target`` of every canonical link and meta refresh anywhere in the HTML.

    Relative targets are resolved against the page's ``<base>``, falling back to its URL. Null HTML yields no links.
    """
    tags = F.filter(
        regexp_extract_all(pages[html], lit(_HEAD_TAGS_PATTERN), 2),
        lambda tag: tag != "",
    )
    tags_df = pages.select(
        pages[url].alias("source"), explode(array(tags)).alias("tags")
    )
    base_hrefs = transform(
        F.filter("tags", lambda tag: tag.ilike("<base%")),
        lambda tag: _extract_attribute(tag, "href"),
    )
    raw_links_df = tags_df.select(
        "source",
        get(array_compact(base_hrefs), 0).alias("base"),
        explode(array_compact(transform("tags", _extract_declared_target))).alias(
            "target"
        ),
    )
    with_base_df = raw_links_df.withColumn(
        "base", coalesce(_resolve_reference(col("base"), col("source")), "source")
    )
    resolved_df = with_base_df.select(
        "source", _resolve_reference(col("target"), col("base")).alias("target")
    )
    return resolved_df.withColumn("target", _remove_dot_segments(col("target")))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    """Return an attribute's value, or null. Quoted values are skipped so that a name inside one does not match."""
    pattern = rf"""(?is)\A(?:"[^"]*+"|'[^']*+'|(?!\s{name}\s*=).)*+\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)"""
    value = regexp_replace(regexp_extract(tag, pattern, 1), r"""\A["']\s*|["']\z""", "")
    return nullif(trim(replace(value, lit("&amp;"), lit("&"))), lit(""))


def _extract_declared_target(tag: Column) -> Column:
    is_canonical = tag.ilike("<link%") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(?<!\S)canonical(?!\S)"
    )
    is_refresh = tag.ilike("<meta%") & _extract_attribute(tag, "http-equiv").ilike(
        "refresh"
    )
    refresh_target = nullif(
        trim(
            regexp_extract(
                _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
            )
        ),
        lit(""),
    )
    return when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh, refresh_target
    )


def _resolve_reference(reference: Column, base: Column) -> Column:
    """Resolve a reference to an absolute URL (RFC 3986, section 5.2); null for schemes such as ``mailto:``."""
    scheme = substring_index(base, "://", 1)
    path = path_of(base)
    origin = when(
        base.contains("://"), concat(scheme, lit("://"), _extract_url_part(base, 1))
    )
    directory = coalesce(
        nullif(regexp_extract(path, r"(?s)\A.*/", 0), lit("")), lit("/")
    )
    return (
        when(
            reference.rlike(_SCHEME_PATTERN),
            when(reference.rlike(_SCHEME_PATTERN + "//"), reference),
        )
        .when(reference.startswith("//"), concat(scheme, lit(":"), reference))
        .when(reference.startswith("/"), concat(origin, reference))
        .when(reference.startswith("?"), concat(origin, path, reference))
        .when(reference.startswith("#"), base)
        .otherwise(concat(origin, directory, reference))
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path_of(url), r"/\.\.?\z", "$0/"), "/")
    path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    normalized_url = concat(
        substring_index(url, "://", 1),
        lit("://"),
        _extract_url_part(url, 1),
        path,
        _extract_url_part(url, 3),
    )
    return when(path_of(url).contains("/."), normalized_url).otherwise(url)
