"""URL filter tests. All hosts and pages are fictitious."""

import pytest

from censario.llm.url_filter import filter_urls
from tests.llm.texts import add_placeholder_columns

RULES = [
    ("test", "/", "allow"),
    ("Site.test", "/es/", "block"),
    ("site.test", "/es/ok", "allow"),
    ("spam.example", None, "block"),
    ("tie.example", "/", "block"),
    ("tie.example", "/", "allow"),
]


def run_url_filter(spark, pages, redirects=None, rules=RULES):
    page_rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = spark.createDataFrame(
        page_rows, "page_id bigint, url string, html string"
    )
    verdicts_df = filter_urls(
        add_placeholder_columns(pages_df, "host", "verdict", "source"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        redirects and spark.createDataFrame(redirects, "source string, target string"),
    )
    return sorted(verdicts_df.collect())


def make_canonical_html(url: str) -> str:
    return f'<html><head><link rel="canonical" href="{url}"></head></html>'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Site.test/es/1?q=/x#y": (
            "www.site.test",
            "/es/1",
            "site.test/es/",
            "block",
        ),
        "https://site.test/es/okay": (
            "site.test",
            "/es/okay",
            "site.test/es/ok",
            "allow",
        ),
        "https://website.test/es/1": ("website.test", "/es/1", "test/", "allow"),
        "https://site.test/ES/": ("site.test", "/ES/", "test/", "allow"),
        "https://site.test?u=http://a/b": ("site.test", "", None, "allow"),
        "x://É.spam.example#/": ("É.spam.example", "", "spam.example", "block"),
        "http://tie.example/a\nb": ("tie.example", "/a\nb", "tie.example/", "allow"),
        "http://"
        + "a." * 20_000
        + "test/": ("a." * 20_000 + "test", "/", "test/", "allow"),
        "spam.example/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = run_url_filter(spark, [(url, None) for url in expected] * 2)
    assert [row[1:5] for row in rows] == [*expected.values()] * 2


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    spam_url = "http://spam.example/a?b=1&c=2"
    meta_refresh = "<META Content='0; URL=../x/1#top' HTTP-EQUIV=Refresh>"
    expected_verdicts = {
        (
            "http://one.example/x/1",
            make_canonical_html(spam_url.replace("&", "&amp;")),
        ): "block",
        ("http://one.example/y/2", meta_refresh): "block",
        ("https://ONE.example/y/2#end", ""): "block",
        (
            spam_url,
            "<p>text</p>" * 50_000 + make_canonical_html("//two.example"),
        ): "block",
        ("http://two.example/", None): "block",
        ("http://hop0.example/", None): "block",
        ("http://good.test/", make_canonical_html(spam_url)): "allow",
        (
            "http://three.example/",
            f"<!-- {make_canonical_html(spam_url)} --><script>{make_canonical_html(spam_url)}",
        ): "allow",
        (
            "http://four.example/",
            f'<link rel="next" title="canonical" href="{spam_url}">',
        ): "allow",
        (
            "http://five.example/",
            make_canonical_html("http://[") + make_canonical_html("//four.example"),
        ): "allow",
        (None, make_canonical_html(spam_url)): "allow",
    }
    hops = [*(f"http://hop{i}.example/" for i in range(6)), "http://spam.example/end"]
    rows = run_url_filter(
        spark,
        expected_verdicts,
        [*zip(hops, hops[1:]), (hops[3], hops[1]), (None, spam_url)],
    )
    assert [row.verdict for row in rows] == [*expected_verdicts.values()]
    inherited_rules = [
        row.inherited_rule for row in rows if row.verdict == "block" and not row.rule
    ]
    assert inherited_rules == ["spam.example"] * 5


def test_handles_empty_pages_and_empty_rules(spark):
    assert run_url_filter(spark, []) == []
    assert [
        row.verdict for row in run_url_filter(spark, [("http://a.test/", "")], rules=[])
    ] == ["allow"]


def test_unknown_verdict_raises(spark):
    with pytest.raises(Exception, match="allow or block"):
        run_url_filter(spark, [("http://a.test/", "")], rules=[("test", "/", "deny")])
