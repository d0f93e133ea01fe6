"""Column expressions for parsing and normalizing URLs and extracting canonical and meta refresh links."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    transform,
    translate,
    when,
)

# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_ORIGIN_PATTERN = r"^([^:/?#]*://[^/?#]*)"
# Also match comments and scripts so that tags inside them are skipped.
_LINK_AND_META_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_LINK_PATTERN = (
    r"""(?is)^link(?=\s).*\srel\s*=\s*(?:["'][^"']*?)?(?<![\w-])canonical(?![\w-])"""
)
_META_REFRESH_PATTERN = r"""(?is)^meta(?=\s).*\shttp-equiv\s*=\s*["']?refresh\b"""
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Return the normalized form of a URL, or null if it has no host.

    Drops the scheme, default port, fragment and tracking parameters, and sorts the remaining parameters.
    """
    host = nullif(_strip_default_port(extract_host(url)), lit(""))
    query_params = F.filter(
        _extract_query_params(url), lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    return concat(host, _path_and_query(url, query_params))


def surt_key(url: Column) -> Column:
    """Return a SURT key, which sorts URLs by site: ``com,example,blog)/a?x=1`` for ``http://blog.example.com/a?x=1``.

    The key is lowercased and omits the scheme, user info, ``www.`` and fragment. A URL without a host maps to ``)/``.
    """
    authority = regexp_replace(
        _strip_default_port(extract_host(url)), r"(?s)^(.*@)?(www\d*\.)?", ""
    )
    host_labels = split(regexp_replace(authority, r":\d+\z", ""), r"\.")
    port = regexp_extract(authority, r":\d+\z", 0)
    key = concat(
        array_join(reverse(host_labels), ","),
        port,
        lit(")"),
        _path_and_query(url, _extract_query_params(url)),
    )
    return regexp_replace(ascii_lower(key), r"[\x00-\x20]", "%20")


def extract_alias_links(html: Column) -> Column:
    """Return the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        refresh_target = regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )
        link = when(
            tag.rlike(_CANONICAL_LINK_PATTERN), _extract_attribute(tag, "href")
        ).when(tag.rlike(_META_REFRESH_PATTERN), refresh_target)
        return nullif(
            replace(btrim(link, lit(string.whitespace)), lit("&amp;"), lit("&")),
            lit(""),
        )

    return array_compact(
        transform(
            regexp_extract_all(html, lit(_LINK_AND_META_TAG_PATTERN), 1), extract_target
        )
    )


def resolve_url(link: Column, base_url: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to an absolute URL."""
    origin = regexp_extract(base_url, _ORIGIN_PATTERN, 1)
    base_dir = concat(
        origin, regexp_replace(extract_path(base_url), r"/[^/]*\z", ""), lit("/")
    )
    prefix = (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(link.startswith("//"), regexp_extract(base_url, "^[^:/?#]*:", 0))
        .when(link.startswith("/"), origin)
        .when(link.startswith("?"), regexp_extract(base_url, "^[^?#]*", 0))
        .when(link.startswith("#"), regexp_extract(base_url, "^[^#]*", 0))
        .otherwise(base_dir)
    )
    return concat(prefix, link)


def remove_dot_segments(url: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in the path of an absolute URL."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = regexp_replace(path, r"/[^/]*\z", "")
        return (
            when(segment == ".", path)
            .when(segment == "..", parent)
            .otherwise(concat(path, lit("/"), segment))
        )

    segments = regexp_extract_all(
        regexp_replace(extract_path(url), r"/\.\.?\z", "$0/"), lit("/([^/]*)"), 1
    )
    query_and_fragment = regexp_extract(url, r"(?s)[?#].*", 0)
    return concat(
        regexp_extract(url, _ORIGIN_PATTERN, 1),
        aggregate(segments, lit(""), apply_segment),
        query_and_fragment,
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _strip_default_port(host: Column) -> Column:
    return regexp_replace(host, r":(80|443)\z", "")


def _extract_query_params(url: Column) -> Column:
    return array_remove(split(_extract_url_part(url, 3), "&"), "")


def _path_and_query(url: Column, query_params: Column) -> Column:
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return concat_ws("?", regexp_replace(extract_path(url), r"\A\z", "/"), query)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|[^\s"']+)""", 1)
    return regexp_replace(value, """^["']""", "")
