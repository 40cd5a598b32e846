"""URL filter by rules and by the reputation of hosts.

A page is judged by the longest rule that fits its address.  Where none fits, its host decides.  The share of good pages that
a host is likely to deliver is learned from pages with a known outcome.  Most hosts have few such pages, so each share is drawn
towards that of the registered domain, the domain's towards that of its suffix, and the suffix's towards the overall share.
The pull has the weight of as many pages as the spread between the shares suggests (a beta-binomial model whose priors are
fitted to the data).  A host is blocked if even the upper bound of its share is too low, so a host that little is known about
is left alone.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia.llm import page_text, quality_rules
from episodia.llm.tables import read, written

LEAST_GOOD = 0.5  # a host is blocked below this share of good pages,
CONFIDENCE = 0.95  # if it is this likely to lie below it
PRIOR_PAGES = (1.0, 1000.0)  # bounds for the weight of a prior
VOICE = 10  # a host speaks for its domain, and a domain for its suffix, with fewer than so many pages, however many it has
# Common suffixes of two labels; any other suffix is the last label.
SUFFIXES = ["co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp", "com.br",
            "com.cn", "com.mx", "com.tr", "co.in", "co.kr", "co.za", "com.ar", "com.sg"]


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains, if the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A to Z in lower case; empty if there is no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def rule_value(host: Column, path: Column, rules: list[Rule], value: str) -> Column:
    """Field ``value`` of the longest rule that fits, else null.  Of equally long rules the first wins."""
    found = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, getattr(rule, value)).otherwise(found)
    return found


def with_domain(hosts: DataFrame) -> DataFrame:
    """Adds the registered ``domain`` of ``host`` and its ``suffix``; a numeric address is both itself."""
    name = F.regexp_replace("host", r"^.*@|:\d*$", "")
    labels = F.split(name, r"\.")
    tail = lambda n: F.substring_index(name, ".", -n)
    numeric, double = name.rlike(r"^[\d.]*$|^\["), tail(2).isin(SUFFIXES) & (F.size(labels) > 2)
    return hosts.withColumns({
        "suffix": F.when(numeric, name).when(double, tail(2)).otherwise(tail(1)),
        "domain": F.when(numeric, name).when(double, tail(3)).otherwise(tail(2))})


def likely_below(bound: float, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Probability that a share with the distribution beta(``good``, ``bad``) lies below ``bound``.

    The incomplete beta function as a continued fraction, from the side on which it converges fast.
    """
    swap = bound > (good + 1) / (good + bad + 2)
    a, b, x = np.where(swap, bad, good), np.where(swap, good, bad), np.where(swap, 1 - bound, bound)
    lgamma = np.vectorize(math.lgamma, otypes=[float])
    scale = np.exp(lgamma(a + b) - lgamma(a) - lgamma(b) + a * np.log(x) + b * np.log1p(-x)) / a
    tiny = 1e-300
    c, d = np.ones_like(x), 1 / np.maximum(np.abs(1 - (a + b) * x / (a + 1)), tiny)
    value, m = d.copy(), 1
    while True:
        before = value
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 + step * d, 1 + step / c
            d = 1 / np.where(np.abs(d) < tiny, tiny, d)
            c = np.where(np.abs(c) < tiny, tiny, c)
            value = value * d * c
        if not np.any(np.abs(value - before) > 1e-12 * np.abs(value)):
            break
        m += 1
    return np.clip(np.where(swap, 1 - scale * value, scale * value), 0, 1)


def _voice(count: str) -> Column:
    """``count`` of a row as its parent's share takes it in, so that one large host does not decide for all others."""
    return F.sum(F.col(count) * VOICE / (F.col("n") + VOICE)).alias(count)


def _prior_pages(level: DataFrame) -> float:
    """Weight of the prior in pages, from how far the shares of a level spread around those that its parents suggest."""
    voice, even = F.col("n") * VOICE / (F.col("n") + VOICE), F.col("prior") * (1 - F.col("prior"))
    spread, chance, room = level.where("n > 0").agg(
        F.sum(voice * (F.col("n_good") / F.col("n") - F.col("prior")) ** 2), F.sum(voice * even / F.col("n")),
        F.sum(voice * even * (1 - 1 / F.col("n")))).first()
    excess = (spread - chance) / room if room and room > 0 else 0
    least, most = PRIOR_PAGES
    return min(max(1 / excess - 1, least), most) if excess > 0 else most


def _drawn(level: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and ``prior``, the share of good pages after the pull of the level above; input for the level below."""
    pages = _prior_pages(level)
    share = (F.col("n_good") + pages * F.col("prior")) / (F.col("n") + pages)
    return level.select(*keys, share.alias("prior"))


def reputations(outcomes: DataFrame, hosts: DataFrame | None = None) -> DataFrame:
    """One row for each host: pages with a known outcome, good ones, expected ``share`` and chance ``below`` the least share.

    ``outcomes`` has columns ``host`` and ``good``; rows with a null in either are passed over.  ``hosts`` may name further
    hosts, which are judged by their domain and suffix alone.
    """
    rows = outcomes.where("host is not null and good is not null").select(
        "host", F.lit(1).alias("n"), F.col("good").cast("int").alias("good"))
    if hosts is not None:
        rows = rows.union(hosts.where("host is not null").select("host", F.lit(0), F.lit(0)))
    counts = with_domain(written(rows.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("n_good")), "hosts"))
    sums = [_voice("n"), _voice("n_good")]
    domains = counts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    n, n_good = suffixes.agg(*sums).first()
    overall = ((n_good or 0) + 1) / ((n or 0) + 2)
    suffixes = _drawn(suffixes.withColumn("prior", F.lit(overall)), "suffix")
    domains = _drawn(domains.join(suffixes, "suffix"), "domain", "suffix")
    level = counts.join(domains, ["domain", "suffix"])
    pages = _prior_pages(level)

    @F.pandas_udf("double")
    def below(good: pd.Series, bad: pd.Series) -> pd.Series:
        return pd.Series(likely_below(LEAST_GOOD, good.to_numpy(float), bad.to_numpy(float)))

    good, bad = F.col("n_good") + pages * F.col("prior"), F.col("n") - F.col("n_good") + pages * (1 - F.col("prior"))
    return level.select("host", "domain", "suffix", "n", "n_good", (good / (good + bad)).alias("share"),
                        below(good, bad).alias("below"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits and the ``verdict`` on every page.

    ``outcomes`` has columns ``url`` and ``good``.  Pages whose address is null or has no ``://`` share an empty host.
    Repeated rows get equal verdicts.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = outcomes.select(host_of(F.col("url")).alias("host"), "good")
    blocked = reputations(known, rows.select("host")).where(F.col("below") >= CONFIDENCE)
    rule, verdict = (rule_value(F.col("host"), F.col("path"), rules, field) for field in ("text", "verdict"))
    return rows.join(blocked.select("host", F.lit("block").alias("by_host")), "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, "by_host", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page.

    A page has a good outcome if its article text breaks none of the quality rules.
    """
    pages = read(spark, data_dir, "pages")
    texts = quality_rules.verdicts(page_text.extract(pages))
    return judge(pages, texts.select("row.url", F.col("kept").alias("good")))
