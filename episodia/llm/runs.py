"""Stretches of a text that repeat themselves in a fixed period, such as a line printed over and over.

A run is a stretch of words in which words ``period`` apart are equal, as long as it can be.  All runs of a text are found
exactly, in time that is close to proportional to its length:

1. ``SuffixTree`` builds Ukkonen's tree of the words and of their reversal.  A tour around the tree visits the suffixes in order
   and notes how deep the lowest common ancestor of neighbours lies.  The least depth between two suffixes, looked up in constant
   time, is the number of words that they share.
2. Every run holds its period as a Lyndon word, under the order of words or under its opposite.  The longest Lyndon word at a
   position ends where the next smaller suffix starts, which gives two candidates for each position.
3. Each candidate is extended in both directions by the trees.  It is a run if it covers its period twice.

A run of ``MIN_WORDS`` words and ``MIN_TURNS`` periods repeats all runs of ``SEED_WORDS`` words in it, so trees are only built for
stretches covered by such repeats; no run reaches beyond them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_TURNS = 3
SEED_WORDS = MIN_WORDS - MIN_WORDS // MIN_TURNS
BASE = 0x9E3779B97F4A7C15
SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"


class Run(NamedTuple):
    start: int
    length: int
    period: int


class RangeMinimum:
    """The least of any range of ``values``, from a table of ranges whose lengths are powers of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            last, half = self.rows[-1], 1 << (len(self.rows) - 1)
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def over(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Least value from ``first`` to before ``end`` of each range, none of them empty."""
        level = np.frexp(end - first)[1] - 1
        found = np.empty(len(first), self.rows[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self.rows[k][first[at]], self.rows[k][end[at] - (1 << int(k))])
        return found

    def first_below(self, first: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """For each start the next position whose value is below ``bound``, or the number of values."""
        at, n = first.copy(), len(self.rows[0])
        for k in range(len(self.rows) - 1, -1, -1):
            fits = np.flatnonzero(at + (1 << k) <= n)
            at[fits[self.rows[k][at[fits]] >= bound[fits]]] += 1 << k
        return at


class SuffixTree:
    """Ukkonen's tree of ``symbols``, whole numbers above 0, read as the order of suffixes and what they share.

    ``order`` lists the starts of suffixes in ascending order, the empty one first; ``rank`` is its inverse.
    ``shared`` answers for how many symbols two neighbours in this order agree.
    """

    def __init__(self, symbols: np.ndarray):
        text = [*symbols.tolist(), 0]  # the end is smaller than every symbol
        self.n, self.size = len(text), int(symbols.max(initial=0)) + 1
        leaves, depths, edges = self._grow(text)
        self.order, shared = self._tour(leaves, depths, edges)
        self.rank = np.empty(self.n, np.int64)
        self.rank[self.order] = np.arange(self.n)
        self.shared = RangeMinimum(shared)

    def _grow(self, text: list[int]) -> tuple[list[int], list[int], dict[int, int]]:
        """Start of each leaf's suffix (-1: no leaf), depth of each inner node, and edges by parent and first symbol."""
        size, n = self.size, self.n
        begins, ends, links, leaves, depths, edges = [0], [0], [0], [-1], [0], {}
        node, edge, length, left = 0, 0, 0, 0  # where the longest suffix that is still open ends in the tree
        for i, symbol in enumerate(text):
            left += 1
            last = 0  # inner node that waits for its suffix link
            while left:
                if not length:
                    edge = i
                key = node * size + text[edge]
                child = edges.get(key)
                if child is None:
                    parent = node
                else:
                    span = ends[child] - begins[child]
                    if length >= span:
                        edge += span
                        length -= span
                        node = child
                        continue
                    middle = begins[child] + length
                    if text[middle] == symbol:
                        length += 1
                        if last:
                            links[last] = node
                        break
                    parent = len(begins)
                    begins.append(begins[child])
                    ends.append(middle)
                    links.append(0)
                    leaves.append(-1)
                    depths.append(left - 1)
                    edges[key] = parent
                    begins[child] = middle
                    edges[parent * size + text[middle]] = child
                    key = parent * size + symbol
                edges[key] = len(begins)
                begins.append(i)
                ends.append(n)
                links.append(0)
                leaves.append(i - left + 1)
                depths.append(0)
                if last:
                    links[last] = parent
                last = parent
                left -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - left + 1
        return leaves, depths, edges

    def _tour(self, leaves: list[int], depths: list[int], edges: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of a tour around the tree, and the depth at which it turned before each."""
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)[::-1]
        parents = keys[order] // self.size
        children = np.fromiter(edges.values(), np.int64, len(edges))[order]
        # Of equal parents the smallest first symbol comes last, and so is the first to be taken from the stack.
        turns = np.full(len(leaves), -1)
        later = np.flatnonzero(parents[:-1] == parents[1:])
        turns[children[later]] = np.array(depths)[parents[later]]
        nodes = -np.arange(len(leaves))
        first, last = (np.searchsorted(-parents, nodes, side).tolist() for side in ("left", "right"))
        children, turns = children.tolist(), turns.tolist()
        found, shared, stack, turn = [], [], [0], 0
        while stack:
            node = stack.pop()
            if turns[node] >= 0:
                turn = turns[node]
            if leaves[node] >= 0:
                found.append(leaves[node])
                shared.append(turn)
            else:
                stack += children[first[node]:last[node]]
        return np.array(found), np.array(shared, np.int32)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of symbols for which the suffixes at ``a`` and ``b``, never equal, agree."""
        a, b = self.rank[a], self.rank[b]
        return self.shared.over(np.minimum(a, b) + 1, np.maximum(a, b) + 1)

    def rank_with_end_last(self) -> np.ndarray:
        """Ranks if the end were larger than every symbol: each suffix follows those that it begins."""
        at = np.arange(1, self.n)
        after = self.shared.first_below(at + 1, self.n - 1 - self.order[1:])
        moves = after > at + 1
        at, after = np.append(0, at[moves]), np.append(self.n, after[moves])
        shift = np.zeros(self.n + 1, np.int64)
        np.add.at(shift, at + 1, -1)
        np.add.at(shift, after, 1)
        rank = np.arange(self.n) + np.cumsum(shift[:-1])
        rank[at] += after - at - 1
        return rank[self.rank]


def all_runs(symbols: np.ndarray) -> np.ndarray:
    """Start, end and period of every run that covers its period twice; ``symbols`` are whole numbers above 0."""
    n = len(symbols)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    tree, mirror = SuffixTree(symbols), SuffixTree(symbols[::-1])
    found = []
    for rank in (tree.rank, -tree.rank_with_end_last()):
        start = np.arange(n)
        following = RangeMinimum(rank).first_below(start + 1, rank[:-1])
        start, following = start[following < n], following[following < n]
        right = tree.common(start, following)
        left = np.zeros(len(start), np.int64)
        inner = start > 0
        left[inner] = mirror.common(n - start[inner], n - following[inner])
        period = following - start
        twice = left + right >= period
        found.append(np.column_stack([start - left, following + right, period])[twice])
    return np.unique(np.concatenate(found), axis=0)


def find_runs(words: list[bytes]) -> list[Run]:
    """Runs of ``MIN_WORDS`` words and ``MIN_TURNS`` periods or more, by start and period."""
    n = len(words)
    if n < MIN_WORDS:
        return []
    known: dict[bytes, int] = {}
    symbols = np.fromiter((known.setdefault(w, len(known) + 1) for w in words), np.int64, n)
    seeds = np.zeros(n - SEED_WORDS + 1, np.uint64)
    for k in range(SEED_WORDS):
        seeds = seeds * np.uint64(BASE) + symbols[k:k + len(seeds)].astype(np.uint64)
    order = np.argsort(seeds, kind="stable")
    same = np.flatnonzero(seeds[order[1:]] == seeds[order[:-1]])
    if not len(same):
        return []
    # Different seeds with one hash make a stretch longer than need be, which does no harm.
    change = np.zeros(n + 1, np.int64)
    repeated = np.union1d(order[same], order[same + 1])
    change[repeated] += 1
    change[repeated + SEED_WORDS] -= 1
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    found = []
    for start, end in edges.reshape(-1, 2).tolist():
        if end - start >= MIN_WORDS:
            runs = all_runs(np.unique(symbols[start:end], return_inverse=True)[1] + 1)
            length = runs[:, 1] - runs[:, 0]
            long = length >= np.maximum(MIN_WORDS, MIN_TURNS * runs[:, 2])
            found += map(Run._make, np.column_stack([runs[:, 0] + start, length, runs[:, 2]])[long].tolist())
    return found


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` with only the first period of each run; what any run repeats goes."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    start, length, period = np.array(runs).T
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the runs of each text, and the text without their repeats, its words joined by single spaces.

    Words stand between white space.  A null or empty text has no runs and becomes an empty one.  Rows are taken one by one,
    so repeated rows give equal results.  Memory grows with the longest repetitive stretch of a single text, by less than a
    kilobyte a word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [pa.field(name, pa.int64()) for name in Run._fields]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some, found, texts = batch.slice(at, 500), [], []
                for text in some.column(1).to_pylist():
                    words = (text or b"").split()
                    runs = find_runs(words)
                    found.append([r._asdict() for r in runs])
                    texts.append(b" ".join(collapse(words, runs)).decode())
                yield pa.record_batch([some.column(0), pa.array(found, pa.list_(pa.struct(fields))),
                                       pa.array(texts, pa.string())], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(
        run, SCHEMA)


def summary(collapsed: DataFrame) -> DataFrame:
    """For each row of ``collapse_runs`` the run with the most turns, and digests of all runs and of the text."""
    keys = F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("turns"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("top", F.array_min(keys)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
