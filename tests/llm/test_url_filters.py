from tallyline.llm.url_filters import RULES, judge_urls, rules_table


def judged(spark, pages):
    rows = judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string, rule int"), rules_table(spark, RULES)).collect()
    assert len(rows) == len(pages)
    return {r["row"]["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}


def test_rules(spark):
    assert judged(spark, [
        (1, "https://A.Example.com/en/x?q#f", "", 1),
        (2, "http://www.example.com/en/", "", 1),
        (3, "http://x.net/es/1", "", 1),
        (4, "http://x.net?/es/", "", 1),
        (5, "http://notexample.com/en/", None, None),
        (6, None, "", 1),
        (7, "no scheme", "", 1),
        (8, "s://h#://com/", "", 1),
        (9, "http://com", "", 1),
    ]) == {
        1: ("a.example.com", "/en/x", "example.com/en/", "block"),
        2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("x.net", "/es/1", "net/es/", "block"),
        4: ("x.net", "", None, "allow"),
        5: ("notexample.com", "/en/", "com/", "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("h", "", None, "allow"),
        9: ("com", "", None, "allow"),
    }


def test_other_addresses(spark):
    """Made-up pages that name each other."""
    out = judged(spark, [
        (1, "http://a.org/1", '<link rel="canonical" href="http://b.org/2">', 1),
        (2, "http://b.org/2", "<META HTTP-EQUIV=refresh content='0; url=http://x.net/es/3'>", 1),
        (3, "http://www.ok.com/4", "<link href='http://b.org/2' rel='canonical'>", 1),
        (4, "http://c.org/5", '<link rel=canonical href="/6">', 1),
        (5, "http://c.org/5", None, 1),
    ])
    assert {k: v[3] for k, v in out.items()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_other_addresses_written_differently(spark):
    """Made-up pages that name a blocked address, or are named by one, in another spelling."""
    out = judged(spark, [
        (1, "http://b.org/?x=1&y=2", "", 1),
        (2, "http://x.net/es/1", '<link rel="canonical" href="HTTP://B.org/?x=1&amp;y=2">', 1),
        (3, "http://C.org/a", "", 1),
        (4, "http://x.net/es/2", '<link rel="canonical" href="http://c.org/a">', 1),
        (5, "http://c.org/A", "", 1),
    ])
    assert {k: v[3] for k, v in out.items()} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow"}


def test_no_pages(spark):
    assert judged(spark, []) == {}
