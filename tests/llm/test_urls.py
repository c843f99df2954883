import re

from mediahouse.llm.urls import FilterCascade, judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
URLS = [
    None, "", "no scheme.com/en/", "http://", "http://com", "http://COM/x", "https://a.Example.com/en/1?q=/es/", "http://www.example.com/en/",
    "http://x.www.example.com/en/a/b/c/d", "http://example.com/en", "http://notexample.com/en/", "http://b.net/es/#x", "http://b.net?/es/",
    "http://b.net/fr/es/", "ftp://..net/es/", "http://com./", "x://y://com/", "http://" + "a." * 5000 + "com/" + "b/" * 5000,
]


def _judge(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = host.lower()
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_rules_equal_plain_matching(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id int, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: _judge(u) for i, u in enumerate(URLS * 2)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(60_000).selectExpr("concat('host', id) as key")
    listed = spark.range(0, 60_000, 7).selectExpr("concat('host', id) as key")
    cascade = FilterCascade(listed, universe)
    assert len(cascade.levels) > 1
    found = universe.where(cascade.contains(universe["key"]))
    assert found.exceptAll(listed).isEmpty() and found.count() == listed.count()
