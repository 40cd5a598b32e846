"""Rules and host reputations, on addresses and outcomes that each test makes up."""

from __future__ import annotations

import math

import numpy as np

from episodia.llm import url_filter

URLS = {
    1: None, 2: "", 3: "example.com/en/", 4: "https://Example.COM/en/x?y#z", 5: "http://www.example.com/en/", 6: "x://a.net/es/1",
    7: "http://a.net?x=/es/", 8: "http://notexample.com/en/", 9: "http://a.net/ES/", 10: "http://example.com",
    11: "http://ÄB.org/a://b/c", 12: "http://WWW.example.com/en", 13: "s://user@a.net:80/fr/é\n#", 14: "http://a.example.com/en/1"}


def by_hand(url: str | None) -> tuple[str, str, str | None, str]:
    after = (url or "").partition("://")[2]
    end = next((k for k, c in enumerate(after) if c in "/?#"), len(after))
    host = "".join(c.lower() if c.isascii() else c for c in after[:end])
    path = after[end:].split("#")[0].split("?")[0]
    fits = [r for r in url_filter.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    rule = max(fits, key=lambda r: len(r.text), default=None)
    return host, path, rule and rule.text, rule.verdict if rule else "allow"


def test_the_longest_rule_wins(spark):
    pages = spark.createDataFrame([(k, u, 1) for k, u in URLS.items()] * 2, "page_id long, url string, host int")
    nothing = spark.createDataFrame([], "url string, good boolean")
    got = url_filter.judge(pages, nothing).collect()
    assert len(got) == 2 * len(URLS)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == by_hand(URLS[r.page_id])
    assert {r.page_id for r in got if r.verdict == "block"} == {4, 6, 14}
    assert url_filter.judge(pages.limit(0), nothing).count() == 0


def test_hosts_are_drawn_towards_their_domain(spark):
    outcomes = [(f"h{k}.good.org", True) for k in range(40) for _ in range(5)]
    outcomes += [(f"h{k}.bad.org", k == 0) for k in range(40) for _ in range(5)]
    outcomes += [("new.good.org", False), ("large.bad.org", None), (None, True)] + [("large.good.org", False)] * 300
    outcomes += [("a.co.uk", True), ("10.0.0.1:80", True)]
    hosts = spark.createDataFrame([("unseen.bad.org",), ("unseen.good.org",), ("h1.good.org",)], "host string")
    rows = {r.host: r for r in url_filter.reputations(
        spark.createDataFrame(outcomes, "host string, good boolean"), hosts).collect()}
    assert len(rows) == 40 + 40 + 2 + 2 + 2
    assert (rows["a.co.uk"].domain, rows["a.co.uk"].suffix, rows["10.0.0.1:80"].domain) == ("a.co.uk", "co.uk", "10.0.0.1")
    assert rows["unseen.bad.org"].share < 0.3 < 0.6 < rows["unseen.good.org"].share
    assert rows["new.good.org"].share > rows["h1.bad.org"].share and rows["new.good.org"].below < 0.95
    assert rows["large.good.org"].below > 0.95 > rows["h1.good.org"].below and rows["h1.good.org"].n == 5
    assert rows["h1.bad.org"].below > 0.95


def test_chance_that_a_share_lies_below_a_bound():
    # For whole numbers the chance is that of at least a successes in a + b - 1 tries.
    for bound in (0.1, 0.5, 0.83):
        for a, b in ((1, 1), (3, 9), (40, 2), (150, 170)):
            tries = a + b - 1
            want = sum(math.comb(tries, k) * bound ** k * (1 - bound) ** (tries - k) for k in range(a, tries + 1))
            assert math.isclose(url_filter.likely_below(bound, np.array([a]), np.array([b]))[0], want, rel_tol=1e-9)
    found = url_filter.likely_below(0.5, np.array([0.01, 1e7, 5e8]), np.array([30.0, 1.1e7, 5e8]))
    assert np.allclose(found, [1, 1, 0.5], atol=1e-3)
