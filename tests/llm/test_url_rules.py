from hirelens.llm import url_rules
from hirelens.llm.url_rules import PAGE_RULES, judge_urls

URLS = [
    "https://www.Example.ORG/es/1",
    "http://example.org/en/12?x=/es/",
    "http://example.org/en/2",
    "https://a.b.com/de/9#top",
    "a://com/fr/",
    "a://notcom.net/fr/",
    "a://xcom/fr/",
    "http://org?q",
    "mailto:someone",
    "x://",
    "://.org/a",
    "",
    None,
    "http://h.org/" + "p/" * 5000,
    "http://a.com\n/fr/",
]


def brute(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    tail = rest[cut:]
    path = tail[: min((tail.find(c) for c in "?#" if c in tail), default=len(tail))]
    fit = [(len(h + p), v, h + p) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fit, default=(0, "allow", None))
    return host, path, best[2], best[1]


def test_verdicts_match_a_scan_of_all_rules(spark):
    rules = [*PAGE_RULES, ("block", "org", "/"), ("block", "h.org", "/p/p/")]
    # the extra columns bear names that the operator uses itself
    rows = [(i, u, "x", "y") for i, u in enumerate(URLS * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, fits string, digest string")
    got = judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"), ["page_id"])
    want = {(i, *brute(u, rules)) for i, u, *_ in rows}
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(rows)


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "verdict string, host string, path string")
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, rules, ["page_id"]).collect()] == [(1, "a.org", "/", None, "allow")]
    assert judge_urls(pages.limit(0), rules, ["page_id"]).count() == 0


def test_addresses_that_share_the_short_prefix_only_match_nothing(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "SHORT_DIGITS", 1)
    rules = [*PAGE_RULES, ("block", "org", "/"), ("block", "h.org", "/p/p/")]
    rows = list(enumerate(URLS))
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), spark.createDataFrame(rules, "verdict string, host string, path string"), ["page_id"])
    assert {tuple(r) for r in got.collect()} == {(i, *brute(u, rules)) for i, u in rows}
