"""Address rules against a plain match, and verdicts carried over to aliases."""

from __future__ import annotations

from pitwall.llm import url_filter
from pitwall.llm.tables import SharedTables

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "bad.org/")]
PAGES = "page_id long, url string, html string"


def judged(spark, rows, **more):
    found = url_filter.judge_pages(spark.createDataFrame(rows, PAGES), RULES, SharedTables(spark), **more).collect()
    assert len(found) == len(rows)
    return {r["page_id"]: r for r in found}


def test_rules(spark):
    cases = [
        ("http://A.Example.COM/en/1?x=/es/", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("https://www.example.com/en/1#top", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://m.www.example.com/EN/1", "m.www.example.com", "/EN/1", "com/", "allow"),
        ("https://example.com?en/", "example.com", "", None, "allow"), ("http://x.net/es/a", "x.net", "/es/a", "net/es/", "block"),
        ("http://xnet/es/a", "xnet", "/es/a", None, "allow"), ("no address", "", "", None, "allow"), ("", "", "", None, "allow"),
        (None, "", "", None, "allow"), ("x://É.com/a://b\nc", "É.com", "/a://b\nc", "com/", "allow"), ("http://net#/es/", "net", "", None, "allow"),
    ]
    found = judged(spark, [(i, c[0], None) for i, c in enumerate(cases)])
    for i, (_, *expected) in enumerate(cases):
        assert [found[i][c] for c in ("host", "path", "rule", "verdict")] == expected


def test_aliases_share_a_block_unless_one_is_allowed(spark):
    link = '<head><LINK href="{}" rel="canonical"></head>'
    rows = [
        (1, "http://bad.org/a", ""), (2, "http://mirror.info/a", link.format("http://bad.org/a")),
        (3, "http://copy.info/a?utm_source=x", "<meta http-equiv='refresh' content='0; url=http://mirror.info/a/'>"),
        (4, "http://bad.org/b", ""), (5, "http://mirror.info/b", link.format("http://bad.org/b")),
        (6, "http://good.com/b", link.format("http://mirror.info/b")), (7, "http://mirror.info/c", link.format("/d")),
        (8, "http://moved.info/", None), (9, "http://mirror.info/a", None),
    ]
    redirects = spark.createDataFrame([("http://moved.info/", "https://m.bad.org/a#x")], "from_url string, to_url string")
    found = judged(spark, rows, redirects=redirects)
    assert {i: r["verdict"] for i, r in found.items()} == {
        1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow", 8: "block", 9: "block"}
    assert found[2]["by_alias"] and not found[1]["by_alias"] and not found[7]["by_alias"]


def test_relative_links_are_resolved(spark):
    link = '<link rel="canonical" href="{}">'
    cases = {"page": "site.info/a/page", "../b/page": "site.info/b/page", "//other.info/page": "other.info/page", "?id=3": "site.info/a/x?id=3",
             "/page": "site.info/page", "http://[bad": None, "#top": None}
    for target, address in cases.items():
        # no rule decides the page's address; the one it links to has a blocked alias
        rows = [(1, "http://site.info/a/x?old=1", link.format(target)), (2, f"http://{address or 'else.info'}", link.format("http://bad.org/")), (3, "http://bad.org/", "")]
        assert judged(spark, rows)[1]["verdict"] == ("block" if address else "allow"), target


def test_no_pages(spark):
    assert judged(spark, []) == {}
