"""Periodic runs against brute force, on texts that each test makes up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from episodia.llm import runs


def brute_runs(words: list, least_words: int = 1, least_turns: int = 2) -> list[tuple[int, int, int]]:
    """Start, length and period, by trying every period on the whole text."""
    ids = np.unique(np.array(words), return_inverse=True)[1] if words else np.zeros(0, int)
    found = []
    for period in range(1, len(ids) // least_turns + 1):
        same = np.concatenate([[False], ids[period:] == ids[:-period], [False]])
        for a, b in np.flatnonzero(np.diff(same)).reshape(-1, 2).tolist():
            length = b - a + period
            if length >= max(least_words, least_turns * period) and not any(
                    s <= a and a + length <= s + n for s, n, _ in found):
                found.append((a, length, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_all_runs_agree_with_brute_force():
    draw = random.Random(1)
    for _ in range(1500):
        n, kinds = draw.randint(1, 40), draw.randint(1, 4)
        text = [draw.randint(1, kinds) for _ in range(n)]
        if draw.random() < 0.5:
            start, period = draw.randrange(n), draw.randint(1, 9)
            text = [text[start + (i - start) % period] if i > start + period else text[i] for i in range(n)]
        got = [(a, b - a, p) for a, b, p in runs.all_runs(np.array(text)).tolist()]
        assert sorted(got, key=lambda r: (r[0], r[2])) == brute_runs(text)


def test_shared_length_and_order_of_suffixes():
    draw = random.Random(2)
    text = [draw.randint(1, 2) for _ in range(60)]
    tree = runs.SuffixTree(np.array(text))
    assert tree.order.tolist() == sorted(range(61), key=lambda k: text[k:])
    assert tree.rank_with_end_last().tolist() == np.argsort(sorted(range(61), key=lambda k: text[k:] + [9])).tolist()
    for a in range(60):
        for b in range(a):
            want = next((k for k in range(60 - a) if text[a + k] != text[b + k]), 60 - a)
            assert tree.common(np.array([a]), np.array([b]))[0] == want


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    prose = lambda n: [word() for _ in range(n)]
    line, page = prose(9), prose(400)
    return {
        1: None, 2: "", 3: " \n\t ", 4: "one", 5: " ".join(prose(300)),
        6: "\n".join([" ".join(prose(30)), *[" ".join(line)] * 7, " ".join(prose(30))]),  # one line printed over and over
        7: "no " * 23, 8: "no\t" * 24, 9: " ".join(line * 2 + prose(50) + line * 2),  # too few turns, twice
        10: " ".join(page * 4 + (["x"] * 30 + prose(10)) * 5),  # runs within runs
        11: " ".join(prose(2) * 15_000), None: "a b c " * 9}


def test_collapsed_texts(spark, texts):
    rows = [(k, t, 1, "x") for k, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, runs int, period string")
    got = runs.collapse_runs(docs)
    found = {r.doc_id: r for r in got.collect()}
    assert got.count() == len(texts) + 1 and set(found) == set(texts)
    for key, text in texts.items():
        words = (text or "").encode().split()
        want = brute_runs(words, 24, 3) if key != 11 else [(0, 30_000, 2)]
        assert [tuple(r) for r in found[key].runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert found[key].text.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    assert [len(found[k].runs) for k in (5, 6, 7, 8, 9, None)] == [0, 1, 0, 1, 0, 1] and len(found[10].runs) > 5
    assert runs.collapse_runs(docs.limit(0)).count() == 0


def test_summary_names_the_run_with_most_turns(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in runs.summary(runs.collapse_runs(docs)).collect():
        want = brute_runs((texts[r.doc_id] or "").split(), 24, 3) if r.doc_id != 11 else [(0, 30_000, 2)]
        lines = "".join(f"{a},{n},{p}\n" for a, n, p in want)
        assert r.n_runs == len(want) and r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        best = min(want, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None,) * 3)
        assert (r.start, r.length, r.period) == best
        assert r.exponent_milli == (1000 * best[1] // best[2] if want else None)
