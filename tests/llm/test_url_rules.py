import re

from pacsloom.llm.url_rules import RULES, judge_urls

MORE = [("org", "/a/", "block"), ("org", "/a/b", "allow"), ("org", "/a/b/c/", "block"), ("a.example.org", "/", "block"), ("com", "/de/", "allow")]
URLS = [
    "https://example.org/es/x", "http://WWW.Example.org/es/", "https://example.org/en/12?q#f", "https://example.org/en/2",
    "https://notexample.org/es/x", "https://badorg/x", "https://org", "https://org/", "https://x.org/a/b/c", "https://x.org/a/b/c/d",
    "https://x.org/a/a", "https://x.org/a/c", "https://b.a.example.org/es/1", "ftp://shop.com/fr/1", "https://shop.com/de/", "https://shop.com/de",
    "https://shop.com:80/de/", "example.org/es/", "", None, "https://x.org?/a/", "https://x.org#/a/", "a://b://x.org/", "https://x.org/a/\nb",
    "https://..org/a/", "https:///a/", "https://é.org/a/ü", "https://x.org/" + "a/" * 3000,
]


def by_hand(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_longest_rule_wins(spark):
    for rules in (RULES, RULES + MORE, RULES[:1]):
        pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS * 2)], "page_id long, url string, rule string")
        rows = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).orderBy("page_id").collect()
        assert len(rows) == 2 * len(URLS)
        for r, url in zip(rows, URLS * 2):
            assert tuple(r)[1:] == by_hand(url, rules), url


def test_no_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "https://x.org/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0)).collect()] == [(1, "x.org", "/", None, "allow")]
    assert judge_urls(pages.limit(0), rules).count() == 0
