"""Passages that several documents share, found by their sparse suffixes.

A passage counts if ``min_words`` words or more in a row occur in two documents.  Comparing the suffixes at all words
of a corpus would be too much, so only those at minimisers are kept: of the runs of ``HEAD_WORDS`` words that start in a
window, the one with the smallest hash.  The choice depends on the window's words alone, so equal windows keep equal
suffixes wherever they stand.

1. Suffixes are grouped by the hash of their first words and, among equals, by the hash of their surroundings: all words
   of the windows that chose them.  Those that agree on both share these windows whole.  (Neighbours in the order of letters
   would not do: the best match to the right of a suffix need not be the one that also agrees to its left.)
2. Suffixes that agree on their first words only are extended to the left and to the right: the windows around the
   suffix are compared one by one, which gives the exact word at which a passage begins and ends.
3. Touching windows of a document are joined to passages.

Most suffixes are unique and drop out after the first comparison.  Groups are aggregated before anything is joined, so
a passage in very many documents is no burden to one task, and pairs of documents are never formed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia.llm.tables import read, written

MIN_WORDS = 50
HEAD_WORDS = 12
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class Hashes:
    """Hashes of any run of words of a text, from running sums modulo 2**64."""

    def __init__(self, text: bytes):
        words = text.split()
        self.n = len(words)
        digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), np.uint64)
        up = np.full(self.n + 1, BASE, np.uint64)
        down = np.full(self.n + 1, INVERSE, np.uint64)
        up[0] = down[0] = 1
        self.back = np.multiply.accumulate(down)
        self.sums = np.concatenate([[np.uint64(0)], np.add.accumulate(digests * np.multiply.accumulate(up)[:-1])])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        h = (self.sums[start + length] - self.sums[start]) * self.back[start]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def suffixes(text: bytes, min_words: int = MIN_WORDS, head_words: int = HEAD_WORDS) -> tuple[np.ndarray, ...]:
    """For each suffix kept: hash of its head, hash of its surroundings, first window and number of windows."""
    hashes = Hashes(text)
    n_windows = hashes.n - min_words + 1
    if n_windows < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    heads = hashes.of(np.arange(hashes.n - head_words + 1), head_words)
    width = min_words - head_words + 1
    offset = np.concatenate([  # in pieces, as a very long text would need much memory at once
        np.lib.stride_tricks.sliding_window_view(heads[at:at + 65_535 + width], width).argmin(axis=1)
        for at in range(0, n_windows, 65_536)])
    chosen = np.arange(n_windows) + offset
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    count = np.diff(first, append=n_windows)
    return heads[chosen[first]], hashes.of(first, count + (min_words - 1)), first, count


def _suffix_table(docs: DataFrame, min_words: int, head_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at in range(0, batch.num_rows, 500):
                found = [suffixes(t or b"", min_words, head_words) for t in batch.slice(at, 500).column(1).to_pylist()]
                head, around, first, count = map(np.concatenate, zip(*found))
                doc = np.repeat(ids[at:at + 500], [len(f[0]) for f in found])
                yield pa.record_batch(
                    [pa.array(x) for x in (head.view(np.int64), around.view(np.int64), doc, first.astype(np.int32),
                                           count.astype(np.int32))], ["head", "around", "doc_id", "first", "count"])

    return docs.mapInArrow(run, "head long, around long, doc_id long, first int, count int")


def _windows(texts: DataFrame, min_words: int) -> DataFrame:
    """One row for each window of ``runs``, with the largest document id that is known to hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                first, count, last = (runs.values.field(k).to_numpy() for k in range(3))
                at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                window = Hashes(text.as_py()).of(at, min_words)
                yield pa.record_batch(
                    [pa.array(window.view(np.int64)), pa.array(np.full(len(at), doc_id)), pa.array(at.astype(np.int32)),
                     pa.array(np.repeat(last, count))], ["window", "doc_id", "first", "last_doc"])

    return texts.mapInArrow(run, "window long, doc_id long, first int, last_doc long")


def shared_windows(docs: DataFrame, min_words: int = MIN_WORDS, head_words: int = HEAD_WORDS) -> DataFrame:
    """Runs of windows that other documents hold too: ``doc_id``, ``first``, ``count`` and ``later``.

    ``later`` is false in the document with the smallest id that holds them.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    kept = written(_suffix_table(texts, min_words, head_words), "suffixes")
    around = kept.groupBy("head", "around").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    heads = around.groupBy("head").agg(F.min("first_doc").alias("a"), F.max("last_doc").alias("b"),
                                       F.count("*").alias("variants")).where("a <> b").select("head", "variants")
    found = written(kept.join(around.join(heads, "head"), ["head", "around"]).drop("head", "around"), "shared")
    # Surroundings that came up before, and those that are the only ones of their head.
    whole = found.where("first_doc <> last_doc and (doc_id <> first_doc or variants = 1)").select(
        "doc_id", "first", "count", (F.col("doc_id") != F.col("first_doc")).alias("later"))
    # The first document with given surroundings is compared window by window with those that differ.
    runs = found.where("doc_id = first_doc and variants > 1").distinct().groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "count", "last_doc")).alias("runs"))
    windows = written(_windows(texts.join(runs, "doc_id").select("doc_id", "text", "runs"), min_words), "windows")
    shared = windows.groupBy("window").agg(F.min("doc_id").alias("first_doc"), F.max("last_doc").alias("last_doc")).where(
        "first_doc <> last_doc").select("window", "first_doc")
    parts = windows.join(shared, "window").select(
        "doc_id", "first", F.lit(1).alias("count"), (F.col("doc_id") != F.col("first_doc")).alias("later"))
    return whole.union(parts)


def _merged(runs: Column, min_words: int) -> Column:
    """Word ranges covered by sorted runs of windows, touching ones joined."""
    start = F.struct(F.array().cast("array<struct<start:int,end:int>>").alias("done"),
                     F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("end"))

    def add(state: Column, run: Column) -> Column:
        end = run["first"] + run["count"] + (min_words - 1)
        apart = state["end"].isNotNull() & (run["first"] > state["end"])
        before = F.array(F.struct(state["start"].alias("start"), state["end"].alias("end")))
        return F.struct(
            F.when(apart, F.concat(state["done"], before)).otherwise(state["done"]).alias("done"),
            F.when(apart | state["end"].isNull(), run["first"]).otherwise(state["start"]).alias("start"),
            F.when(apart, end).otherwise(F.greatest(state["end"], end)).alias("end"))

    return F.aggregate(F.sort_array(runs), start, add, lambda s: F.concat(
        s["done"], F.array(F.struct(s["start"].alias("start"), s["end"].alias("end")))))


def passages(docs: DataFrame, min_words: int = MIN_WORDS, head_words: int = HEAD_WORDS) -> DataFrame:
    """``doc_id``, ``later`` and ``ranges``: the words (``start`` up to ``end``) that other documents hold too.

    Words are split at ASCII white space and counted from 0.  ``later`` is false for passages of which this document
    is the first holder by id.  Passages that recur inside one document only are no matter here, nor are repeated
    rows of one document.  Null and short texts and rows without a ``doc_id`` have no passages.
    """
    # A document has no more runs than words, so its list is bounded by its own text.
    return shared_windows(docs, min_words, head_words).groupBy("doc_id", "later").agg(
        _merged(F.collect_set(F.struct("first", "count")), min_words).alias("ranges"))


def cut(text: str, ranges: list[dict[str, int]]) -> str:
    """``text`` without the words in ``ranges``; what stays keeps its own white space."""
    data = text.encode()
    words = [m.span() for m in WORD.finditer(data)]
    parts, at = [], 0
    for r in ranges:
        parts.append(data[at:words[r["start"]][0]])
        at = words[r["end"]][0] if r["end"] < len(words) else len(data)
    return b"".join([*parts, data[at:]]).decode().strip()


def cut_repeats(docs: DataFrame, min_words: int = MIN_WORDS, head_words: int = HEAD_WORDS) -> DataFrame:
    """``docs`` with every shared passage left in its first document only.

    ``text`` and, where there is one, ``n_chars`` change; a document of which nothing is left goes.
    """
    later = passages(docs, min_words, head_words).where("later").select(F.col("doc_id").alias("id"), "ranges")
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ranges = batch.column(0), batch.column(1)
            columns = dict(zip(schema.names, rows.flatten()))
            text = [cut(t, r) if r and t else t for t, r in zip(columns["text"].to_pylist(), ranges.to_pylist())]
            stay = pa.array([not r or bool(t) for t, r in zip(text, ranges.to_pylist())], pa.bool_())
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([n if not r else len(t) for n, r, t in zip(
                    columns["n_chars"].to_pylist(), ranges.to_pylist(), text)], columns["n_chars"].type)
            columns["text"] = pa.array(text, columns["text"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns)).filter(stay)

    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    return rows.join(later, rows["row"]["doc_id"] == later["id"], "left").select("row", "ranges").mapInArrow(run, schema)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each passage of fifty words or more that a document shares with another."""
    found = passages(read(spark, data_dir, "documents"))
    return found.select("doc_id", "later", F.explode("ranges").alias("r")).select(
        "doc_id", F.col("r.start").alias("start_word"), F.col("r.end").alias("end_word"), "later")
