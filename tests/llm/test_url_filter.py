"""URL rules and the decisions that aliases take over, on made-up pages."""

from pyspark.sql import functions as F

from drover.llm.url_filter import Rule, judge_urls, resolved

RULES = (Rule("allow", "com", "/"), Rule("block", "shop.com", "/en/"), Rule("allow", "www.shop.com", "/en/"), Rule("block", "net", "/es/"))


def verdicts(spark, pages, **options):
    df = spark.createDataFrame(pages, "page_id int, url string, html string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict, r.decided_by) for r in judge_urls(df, RULES, **options).collect()}


def test_longest_rule_wins_and_odd_urls_are_defined(spark):
    found = verdicts(spark, [
        (1, "https://A.Shop.com/en/x?q=1#f", None), (2, "http://www.shop.com/en/", ""), (3, "http://other.com", None),
        (4, "http://x.net/es/1", None), (5, None, None), (6, "no scheme", None), (7, "http://bishop.com/en/1", None),
        (8, "http://x.org?u=http://y.net/es/", None),
    ])
    assert found[1] == ("a.shop.com", "/en/x", "shop.com/en/", "block", "rule")
    assert found[2] == ("www.shop.com", "/en/", "www.shop.com/en/", "allow", "rule")
    assert found[3] == ("other.com", "", None, "allow", "default")
    assert found[4] == ("x.net", "/es/1", "net/es/", "block", "rule")
    assert found[5] == found[6] == ("", "", None, "allow", "default")
    assert found[7][2] == "com/"
    assert found[8][:2] == ("x.org", "")


def test_aliases_take_over_blocks_unless_one_is_allowed(spark):
    canonical = '<link href="{}" rel="canonical">'
    found = verdicts(spark, [
        (1, "http://a.org/1", canonical.format("http://b.org/2")),
        (2, "http://b.org/2", '<META http-equiv="refresh" content="0; url=http://x.net/es/3">'),
        (3, "http://c.org/dir/1", canonical.format("other?a=1&amp;b=2")),
        (4, "https://c.org/dir/other?a=1&b=2#top", canonical.format("//x.net/es/9")),
        (5, "http://d.org/1", canonical.format("http://x.net/es/5") + canonical.format("http://good.com/")),
        (6, "http://e.org/1", canonical.format("/2")),
        (7, "http://a.org/1", None),
    ])
    assert {k: v[3:] for k, v in found.items()} == {
        1: ("block", "alias"), 2: ("block", "alias"), 3: ("block", "alias"), 4: ("block", "alias"),
        5: ("allow", "default"), 6: ("allow", "default"), 7: ("block", "alias"),
    }


def test_relative_targets(spark):
    given = [
        ("/login?next=http://x.net/es/1", "http://a.org/1", "http://a.org/login?next=http://x.net/es/1"), ("page.html", "http://a.org", "http://a.org/page.html"),
        ("?p=2", "http://a.org/x/y?p=1", "http://a.org/x/y?p=2"), ("?p=2", "http://a.org", "http://a.org/?p=2"), ("b", "http://a.org/x/y", "http://a.org/x/b"),
        ("../b/./c", "http://a.org/x/y/z", "http://a.org/x/b/c"), ("../../../b", "http://a.org/x/", "http://a.org/b"), ("..", "http://a.org/x/y/z", "http://a.org/x/"),
        ("#top", "http://a.org/1", None), ("", "http://a.org/1", None), ("mailto:a@b.org", "http://a.org/1", None), ("//b.org/2", "http://a.org/1", "http://b.org/2"),
        ("HTTPS://b.org/2", "http://a.org/1", "HTTPS://b.org/2"),
    ]
    df = spark.createDataFrame([g[:2] for g in given], "target string, page string")
    assert [r[0] for r in df.select(resolved(F.col("target"), F.col("page"))).collect()] == [g[2] for g in given]
    canonical = '<link rel="canonical" href="/login?next=http://x.net/es/1">'
    assert verdicts(spark, [(1, "http://a.org/1", canonical), (2, "http://x.net/es/1", None)])[1][3] == "allow"


def test_redirects_seen_while_crawling(spark):
    hops = spark.createDataFrame([("http://f.org/1", "http://f.org/2"), ("http://f.org/2", "http://x.net/es/")], "a string, b string")
    assert verdicts(spark, [(1, "http://f.org/1", None)], redirects=hops)[1][3] == "block"


def test_empty_table_and_clashing_columns(spark):
    assert verdicts(spark, []) == {}
    pages = spark.createDataFrame([("http://x.net/es/", None, "mine", 1, 2, 3)], "url string, html string, verdict string, _alias int, _address int, _found int")
    assert [(r.verdict, r._alias, r._address, r._found) for r in judge_urls(pages, RULES).collect()] == [("block", 1, 2, 3)]
