"""URL judgements agree with testing every rule on every URL."""

from __future__ import annotations

import re

from quarry.llm.url_rules import judge_urls, rule_table

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"),
         ("block", "com", "/de/"), ("block", "a.b.com", ""), ("allow", "example.org", "/es/"), ("block", "", "/x")]
URLS = ["https://example.org/es/1?q=/en/", "http://www.EXAMPLE.org/en/12#top", "http://www.example.org/en/21", "https://notexample.org/es/",
        "https://example.org", "https://x.com/fr/", "x.com/fr/", "https://x.com/de/é/ü", "ftp://a.b.com?x", "https://z.a.b.com/fr/1", None, "",
        "://", "http://u?v=http://x.com/de/", "http://a..org/", "http://example.org./es/", "https://x.com/fr/" + "long/" * 5000]


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_same_as_trying_every_rule(spark):
    # "host" and "rule" clash with output columns.
    urls = spark.createDataFrame([(k, u, "x", 1) for k, u in enumerate(URLS)] + [(0, URLS[0], "x", 1)], "id int, url string, host string, rule int")
    found = judge_urls(urls, rule_table(spark, RULES)).select("id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(k, *expected(u)) for k, u in enumerate(URLS)] + [(0, *expected(URLS[0]))], key=str)


def test_no_urls_and_no_rules(spark):
    urls = spark.createDataFrame([("http://a.org/",)], "url string")
    rules = rule_table(spark, RULES)
    assert judge_urls(urls.limit(0), rules).count() == 0
    assert [(r["rule"], r["verdict"]) for r in judge_urls(urls, rules.where("false"), default="block").collect()] == [(None, "block")]
