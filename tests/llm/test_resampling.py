"""Importance resampling against plain counting, on texts that each test makes up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from episodia.llm import resampling


def runs(text: str | None) -> list[int]:
    """Bucket of every run of one to three words, by the definition."""
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000
            for k in (1, 2, 3) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("partitions", [1, 6])
def test_draws_agree_with_plain_counting(spark, partitions):
    draw = random.Random(7)
    words = ["alpha", "Beta", "gamma", "ÉTÉ", "été", "日本", "x1", "2,5", "don't", "the", "of"]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    texts = {k: prose(draw.randint(15, 60)) for k in range(100, 400)}
    texts |= {1: None, 2: "", 3: "- . !", 4: "one", 5: prose(30_000), 6: texts[100], 7: "a\x00b\xa0c\u2003d"}
    target = [texts[120], None, "alpha Beta gamma", "the of the"]
    rows = [(k, t, "x", 0.5, None) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, score double, rank int").repartition(partitions)
    got = {r.doc_id: r for r in resampling.draw(
        docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=10).collect()}

    corpus, wanted = Counter(), Counter()
    for text in texts.values():
        corpus.update(runs(text))
    for text in target:
        wanted.update(runs(text))
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    scores = {}
    for key, text in texts.items():
        found = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in found)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        scores[key] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (got[key].n_features, got[key].weight, got[key].score) == (len(found), weight, scores[key])
    entitled = sorted((k for k in texts if got[k].n_words >= 20), key=lambda k: (-scores[k], k))
    ranks = {k: n + 1 for n, k in enumerate(entitled[:len(entitled) // 10])}
    assert {k: r.rank for k, r in got.items() if r.rank} == ranks and len(got) == len(texts)


def test_empty_tables_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "w " * 20)] * 30 + [(None, "w " * 20)] * 10, "doc_id long, text string")
    nothing = docs.limit(0)
    assert resampling.draw(nothing, docs).count() == 0
    rows = resampling.draw(docs, nothing).collect()
    assert len(rows) == 40 and sorted(r.rank for r in rows if r.rank) == [1, 2]
