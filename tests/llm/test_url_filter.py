"""Check URL rules against a reference matcher and hand-computed redirect graphs. All URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, lit

from dustline.llm import corpus, queries, urls
from dustline.llm.url_filter import drop_blocked, evaluate_url_rules, build_rule_table
from tests.llm import support
from tests.llm.support import PAGE_SCHEMA
from tests.support import assert_rows_equal, create_df, get_generated_data_dir

RULES = [("block", "bad.test/"), ("allow", "good.test/")]
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "://",
        "example.com/en/",
        "http://example.com",
        "http://example.com?x=/en/",
        "http://com/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/1",
        "http://a.www.example.com/en/",
        "http://example.com/EN/",
        "http://É.net/fr/é",
    ),
    "https://example.com/en/",
    *(
        "http://notexample.com/en/",
        "http://example.com:80/en/",
        "http://telecom/",
        "http://net/es",
        "http://.net/es/",
    ),
    *(
        "x?to=http://example.com/en/a#b://c",
        "http://a\n.net/fr/\nb",
        "http://" + "a." * 300 + "net/es/" + "x" * 9_000,
    ),
]


def reference_url_verdict(url):
    host, path = (
        match.groups()
        if (match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [(0, None, "allow")]
    for verdict, rule in corpus.URL_RULES:
        domain, _, prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{prefix}"):
            matching_rules.append((len(rule), rule, verdict))
    return host, path, *max(matching_rules)[1:]


def make_canonical_link_html(url):
    return f'<html><head><link rel="canonical" href="{url}"></head></html>'


def test_corpus_verdicts_match_reference(spark):
    verdicts_df = queries.url_verdicts(spark, get_generated_data_dir("sf0.01"))
    expected = [
        (row["page_id"], *reference_url_verdict(row["url"]))
        for row in support.read_generated_rows("pages")
    ]
    assert_rows_equal(verdicts_df.drop("alias_rule"), expected)
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition|Cartesian|NestedLoop",
        support.get_executed_plan(verdicts_df),
    )


def test_handles_edge_case_and_duplicate_urls(strained):
    rows = [(None if i % 5 else i, url) for i, url in enumerate(EDGE_CASE_URLS)] * 2
    verdicts_df = evaluate_url_rules(
        create_df(strained, PAGE_SCHEMA, rows),
        build_rule_table(strained, corpus.URL_RULES),
    )
    expected = [(page_id, *reference_url_verdict(url)) for page_id, url in rows]
    assert_rows_equal(
        verdicts_df.select("page_id", "host", "path", "rule"),
        [row[:-1] for row in expected],
    )
    direct_verdicts_df = verdicts_df.where("alias_rule IS NULL").select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert set(direct_verdicts_df.collect()) <= set(expected)
    blocked_by_alias_df = verdicts_df.where(
        "alias_rule IS NOT NULL AND verdict = 'block'"
    ).select("url")
    assert_rows_equal(blocked_by_alias_df, [("http://example.com:80/en/",)] * 2)


def test_block_propagates_to_aliases_unless_one_is_allowed(strained):
    chain = [
        (i, f"http://hop.test/{i}", make_canonical_link_html(f"/{i + 1}"))
        for i in range(100, 130)
    ]
    rows = [
        *chain,
        (
            1,
            "https://hop.test/130?utm_source=x#top",
            '<meta http-equiv="refresh" content="0; URL=http://bad.test/x">',
        ),
        (2, "http://bad.test/y", make_canonical_link_html("http://mirror.test/")),
        (3, "http://mirror.test", None),
        (4, "http://good.test/", make_canonical_link_html("http://bad.test/z")),
        (5, "http://both.test/", make_canonical_link_html("http://good.test/")),
        (6, "http://bad.test/z", ""),
        (7, "http://moved.test/a", "x" * 500_000),
        (8, "http://loop.test/1", make_canonical_link_html("2")),
        (9, "http://loop.test/2", make_canonical_link_html("1")),
        (10, None, make_canonical_link_html("http://bad.test/x")),
        (11, "http://links.test/", '<a href="http://bad.test/x">a plain link</a>'),
    ]
    redirects = create_df(
        strained,
        "url string, location string",
        [("http://moved.test/a", "//bad.test/"), (None, None)],
    )
    pages = support.with_clashing_columns(create_df(strained, PAGE_SCHEMA, rows))
    rules = build_rule_table(strained, RULES)
    expected = [
        *(
            (page_id, None, "block", "bad.test/")
            for page_id in (*range(100, 130), 1, 3, 7)
        ),
        *((page_id, "bad.test/", "block", None) for page_id in (2, 6)),
        (4, "good.test/", "allow", None),
        (5, None, "allow", "good.test/"),
        *((page_id, None, "allow", None) for page_id in (8, 9, 10, 11)),
    ]
    assert_rows_equal(
        evaluate_url_rules(pages, rules, redirects).select(
            "page_id", "rule", "verdict", "alias_rule"
        ),
        expected,
    )
    allowed_df = drop_blocked(pages, rules, redirects)
    assert_rows_equal(allowed_df.select("page_id"), zip((4, 5, 8, 9, 10, 11)))
    assert allowed_df.columns == pages.columns and support.preserves_clashing_columns(
        allowed_df
    )


def test_allow_wins_ties_and_is_the_default_verdict(spark):
    pages = create_df(spark, PAGE_SCHEMA, [(1, "http://a.test/x")])
    for rules, expected_rule in (
        ([("block", "a.test/"), ("allow", "A.test/"), ("block", "test/")], "a.test/"),
        ([], None),
    ):
        assert_rows_equal(
            evaluate_url_rules(pages, build_rule_table(spark, rules)).select(
                "rule", "verdict"
            ),
            [(expected_rule, "allow")],
        )
    with pytest.raises(ValueError, match="allow or block"):
        build_rule_table(spark, [("deny", "a.test/")])


def test_alias_link_extraction_matches_browser_parsing(spark):
    cases = [
        ("<LINK href='/a?x=1&amp;y=2' REL=canonical>", ["/a?x=1&y=2"]),
        ('<link\nrel="alternate canonical" data-href="no" href=" b "/>', ["b"]),
        (
            """<meta content="5;url='c'" http-equiv=Refresh><link rel=canonical href=d>""",
            ["c", "d"],
        ),
        (
            '<link rel="stylesheet" href="canonical.css"><meta http-equiv="refresh" content="30">',
            [],
        ),
        (
            f"<!-- {make_canonical_link_html('no')} --><script>'{make_canonical_link_html('no')}'</script>{make_canonical_link_html('')}",
            [],
        ),
    ]
    pages = create_df(spark, "html string", [case[:1] for case in cases])
    assert_rows_equal(
        pages.select("html", urls.extract_alias_links(col("html"))), cases
    )


def test_relative_links_are_resolved(spark):
    expected = {
        "g": "https://a.test/b/c/g",
        "../g?y": "https://a.test/b/g?y",
        "../../../g": "https://a.test/g",
        ".": "https://a.test/b/c/",
        "/g/./h": "https://a.test/g/h",
        "//g.test": "https://g.test",
        "?y": "https://a.test/b/c/d?y",
        "#s": "https://a.test/b/c/d?q#s",
        "ftp://g.test/x/../y": "ftp://g.test/y",
    }
    absolute_url = urls.remove_dot_segments(
        urls.resolve_url(col("link"), lit("https://a.test/b/c/d?q"))
    )
    assert_rows_equal(
        create_df(spark, "link string", zip(expected)).select(
            "link", absolute_url.alias("url")
        ),
        expected.items(),
    )
