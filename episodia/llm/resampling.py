"""Drawing documents that resemble a target collection, by importance resampling.

Texts are compared by their features: every run of one to three words, counted in hashed buckets.  A bucket's gain is the
logarithm of how much more often its features occur in the target than in the corpus.  A document's weight is the sum of the
gains of its features.  Adding noise of the Gumbel distribution to the weights and taking the highest sums draws documents
without replacement, in proportion to their weights' exponentials.

Words come from a pre-tokeniser of the ``tokenizers`` library that needs no training: a split by pattern.  Splitting costs
most of the time, so the buckets of every document are written once; the histogram of the corpus and the weights are both
taken from there.  A run's checksum continues that of the run without its last word, so no run is put together as text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from episodia.llm.tables import read, written

WORD = r"[^\x{00}-\x{2F}\x{3A}-\x{60}\x{7B}-\x{7F}]+"  # digits, letters a to z, and everything beyond ASCII
BUCKETS = 10_000
LONGEST_RUN = 3
SEED = 42
MIN_WORDS = 20
PERCENT = 5
ROW_BITS = 33  # of monotonically_increasing_id


def splitter() -> pre_tokenizers.PreTokenizer:
    return pre_tokenizers.Split(Regex(WORD), "removed", invert=True)


def run_buckets(words: list[bytes]) -> np.ndarray:
    """Bucket of every run of one to ``LONGEST_RUN`` words, joined by spaces, in ascending order."""
    following, sums = [b" " + w for w in words], list(map(crc32, words))
    found = [np.array(sums, np.int64)]
    for k in range(1, LONGEST_RUN):
        sums = list(map(crc32, following[k:], sums))
        found.append(np.array(sums, np.int64))
    return np.sort(np.concatenate(found) % BUCKETS)


def features(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``steps``: the sorted buckets as differences, in two bytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = splitter().pre_tokenize_str
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some, n_words, steps = batch.slice(at, 500), [], []
                for text in some.column(1).to_pylist():
                    words = [w.encode() for w, _ in split(text.lower().decode())] if text else []
                    n_words.append(len(words))
                    steps.append(np.diff(run_buckets(words), prepend=0).astype("<u2").tobytes())
                yield pa.record_batch(
                    [some.column(0), pa.array(n_words, pa.int64()), pa.array([len(s) // 2 for s in steps], pa.int64()),
                     pa.array(steps, pa.binary())], ["doc_id", "n_words", "n_features", "steps"])

    # Bytes are lower-cased from A to Z only.
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, steps binary")


def _buckets(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, "<u2"), dtype=np.int64)


def histogram(found: DataFrame) -> np.ndarray:
    """Number of features in each bucket over all rows of ``features``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for steps in batch.column(0).to_pylist():
                counts += np.bincount(_buckets(steps), minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["bucket", "n"])

    rows = found.select("steps").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.collect():  # one row for each bucket at most
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's shares; one is added to every count."""
    t, s = target + 1.0, corpus + 1.0
    return np.array([math.floor(1000 * math.log(a / b)) for a, b in zip(
        (t * s.sum()).tolist(), (s * t.sum()).tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a draw from the Gumbel distribution, fixed by seed and id; a null id counts as empty."""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8]
    return math.floor(-1000 * math.log(-math.log((int(digits, 16) + 0.5) / 4294967296)))


def weigh(found: DataFrame, gain: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` (weight and noise) of every row of ``features``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = [int(gain[_buckets(s)].sum()) for s in batch.column(3).to_pylist()]
            score = [w + noise(d, seed) for w, d in zip(weight, batch.column(0).to_pylist())]
            yield pa.record_batch([*batch.columns[:3], pa.array(weight, pa.int64()), pa.array(score, pa.int64())],
                                  ["doc_id", "n_words", "n_features", "weight", "score"])

    return found.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long, score long")


def draw(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
         seed: int = SEED) -> DataFrame:
    """Every document with its weight, score and, if drawn, its rank.

    ``percent`` of the documents with ``min_words`` words or more are drawn, highest scores first, ties to the smaller
    ``doc_id``.  ``target`` has a column ``text``.  Null texts have no words and a weight of 0.  Repeated rows count and
    are drawn as often as they occur; a null ``doc_id`` loses every tie.
    """
    found = written(features(docs), "features")
    gain = gains(histogram(found), histogram(features(target.select(F.lit(0).alias("doc_id"), "text"))))
    # Ranks need one order over all rows.  Ranges of that order are sorted apart, and each adds the rows before it.
    entitled = F.col("n_words") >= min_words
    order = [entitled.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ordered = written(weigh(found, gain, seed), "weights").repartitionByRange(*order).sortWithinPartitions(*order)
    row = F.monotonically_increasing_id()
    ordered = written(ordered.select("*", F.shiftright(row, ROW_BITS).alias("part"),
                                     row.bitwiseAND((1 << ROW_BITS) - 1).alias("at")), "ranks")
    parts = ordered.groupBy("part").agg(F.count("*").alias("rows"), F.count_if(entitled).alias("entitled"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
                         F.sum("entitled").over(Window.partitionBy()).alias("n"))
    rank = F.col("before") + F.col("at") + 1
    drawn = entitled & (rank <= F.floor(F.col("n") * percent / 100))
    # One row for each range, thus no more than there are shuffle partitions.
    return ordered.join(F.broadcast(parts), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(drawn, rank).alias("rank"), "n_words")


def document_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by likeness to the benchmark's texts."""
    return draw(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
