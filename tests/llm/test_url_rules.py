"""Url rules against a plain search through all of them."""

import random

import pytest

from seqprep.llm.url_rules import RULES, judge_urls

RULE_SCHEMA = "host string, path string, verdict string"


def plain(url, rules, default="allow"):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), v == "block", h + p) for h, p, v in rules
            if h and host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], default if best is None else "block" if best[2] else "allow"


@pytest.mark.parametrize("broadcast_rules", [1000, 0])
def test_verdicts_match_a_plain_search(spark, broadcast_rules):
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "b", "ab", "é", "x"])
    hosts = lambda n: ".".join(word() for _ in range(rng.randrange(1, n)))
    paths = lambda n: "".join("/" + word() for _ in range(rng.randrange(n))) + rng.choice(["", "/"])
    rules = [(hosts(4), paths(3), rng.choice(["allow", "block"])) for _ in range(80)]
    rules += [("a", "", "block"), ("a", "", "allow"), ("", "/", "block"), ("a/b", "/", "block")]
    urls = [f"{rng.choice(['http', 'X'])}://{hosts(6)}{paths(5)}{rng.choice(['', '?a://b/c', '#top', '/?#'])}" for _ in range(300)]
    urls += [None, "", "no scheme", "://", "http://", "http:///a", "http://A.B/x\ny", "http://É.a", urls[0], "http://a." + "b." * 5000 + "a" + "/ab" * 5000]
    pages = spark.createDataFrame([(i, u, "x", 0) for i, u in enumerate(urls)] + [(0, urls[0], "x", 0)], "page_id long, url string, host string, row int")
    got = judge_urls(pages.repartition(3), spark.createDataFrame(rules, RULE_SCHEMA), broadcast_rules=broadcast_rules)
    assert got.columns == [*pages.columns, "judged"]
    rows = got.collect()
    assert sorted(r.page_id for r in rows) == [0, *range(len(urls))]
    for r in rows:
        assert tuple(r.judged) == plain(r.url, rules)


def test_longest_rule_wins(spark):
    urls = {"http://www.example.com/en/1": "allow", "http://m.example.com/en/": "block", "http://example.com/en": "allow",
            "http://example.net/fr/?x": "block", "http://example.org/en/": "allow", "http://net": "allow"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = judge_urls(pages, spark.createDataFrame(RULES, RULE_SCHEMA)).collect()
    assert {r.url: r.judged.verdict for r in got} == urls


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([("http://a.b/c",)], "url string")
    none = spark.createDataFrame([], RULE_SCHEMA)
    assert [tuple(r.judged) for r in judge_urls(pages, none, "block").collect()] == [("a.b", "/c", None, "block")]
    assert judge_urls(pages.where("url is null"), none).collect() == []
