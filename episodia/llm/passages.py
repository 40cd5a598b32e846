"""Quality classifier by attention over passages, learned from labels of whole documents.

A document is a bag of passages.  Each passage is encoded by a small network from counts that describe its writing:
kinds of characters, lengths of words and lines, and how much of it came up before in the document.  Gated attention
weighs the passages, and the weighted sum of their encodings gives the document's score.  Only documents carry labels;
training finds out which passages matter.

Training and scoring both read whole texts, in passages of the same size at every length.  Training uses a bounded sample
of the labelled documents, ``TRAINING_DOCS``, chosen by a hash of their ids.  It holds about 110 bytes for each of their
passages in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia.llm.tables import read

TRAINING_DOCS = 6_000
FOLDS = 5
PASSAGE_WORDS = 100
SCORED_PASSAGES = 20_000  # about as many are scored at once
ACCEPT = 0.3

_KINDS = [b" ", b"\n", b"\t\r\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".",
          b",", b"!", b"?", b"#", b"*", b"$", b"%", b"&", b"|", b"<>", b"=_/\\~^`", b"'\"", b":;", b"()[]{}", b"-", b"@"]
_KIND = np.full(256, len(_KINDS), np.int64)  # all other bytes
for _k, _chars in enumerate(_KINDS):
    _KIND[list(_chars)] = _k
FEATURES = len(_KINDS) + 1 + 4


def describe(text: bytes) -> np.ndarray:
    """A row of features for each passage of a UTF-8 text; an empty text is one passage of zeros."""
    words = text.split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    n = len(words)
    count = -(-n // PASSAGE_WORDS)
    passage = np.arange(n) * count // n
    lengths = np.fromiter(map(len, words), np.int64, n)
    kinds = _KIND[np.frombuffer(b"".join(words), np.uint8)]
    table = np.bincount(np.repeat(passage, lengths) * (len(_KINDS) + 1) + kinds,
                        minlength=count * (len(_KINDS) + 1)).reshape(count, -1)
    size, chars = np.bincount(passage, minlength=count), np.bincount(passage, lengths, count)
    # Words within three-word runs that the document had before.
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, n)
    runs = (ids[:-2] * 2_097_143 + ids[1:-1]) * 2_097_143 + ids[2:] if n > 2 else ids[:0]
    again = np.ones(len(runs), bool)
    again[np.unique(runs, return_index=True)[1]] = False
    repeats = np.bincount(passage[:len(runs)], again, count)
    squares = np.bincount(passage, lengths * lengths, count)
    mean = chars / size
    return np.column_stack([
        np.sqrt(table / chars[:, None]), mean / 10, np.sqrt(np.maximum(squares / size - mean ** 2, 0)) / 10,
        repeats / size, np.log1p(size) / 5]).astype(np.float32)


class AttentionModel:
    """Encoder, gated attention and score; ``weights`` holds plain arrays."""

    HIDDEN, GATE = 24, 12

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda a, b: rng.normal(0, a ** -0.5, (a, b))
        h, g = self.HIDDEN, self.GATE
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.weights = {"W": draw(FEATURES, h), "b": np.zeros(h), "V": draw(h, g), "U": draw(h, g), "w": draw(g, 1)[:, 0],
                        "c": draw(h, 1)[:, 0], "d": np.zeros(1)}

    def forward(self, bags: list[np.ndarray]) -> dict[str, np.ndarray]:
        p = self.weights
        size = np.array([len(b) for b in bags])
        start = np.cumsum(size) - size
        x = (np.concatenate(bags) - self.mean) / self.scale
        h = np.tanh(x @ p["W"] + p["b"])
        v, u = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        e = (v * u) @ p["w"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, start), size))
        a = e / np.repeat(np.add.reduceat(e, start), size)
        z = np.add.reduceat(a[:, None] * h, start)
        score = 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["d"], -30, 30)))
        return {"size": size, "start": start, "x": x, "h": h, "v": v, "u": u, "a": a, "z": z, "score": score}

    def gradients(self, f: dict[str, np.ndarray], label: np.ndarray) -> dict[str, np.ndarray]:
        p, each = self.weights, lambda rows: np.repeat(rows, f["size"], axis=0)
        out = (f["score"] - label) / len(label)
        dz = each(out[:, None] * p["c"])
        da = (dz * f["h"]).sum(1)
        de = f["a"] * (da - each(np.add.reduceat(f["a"] * da, f["start"])))
        dv = de[:, None] * p["w"] * f["u"] * (1 - f["v"] ** 2)
        du = de[:, None] * p["w"] * f["v"] * f["u"] * (1 - f["u"])
        dh = (f["a"][:, None] * dz + dv @ p["V"].T + du @ p["U"].T) * (1 - f["h"] ** 2)
        return {"W": f["x"].T @ dh, "b": dh.sum(0), "V": f["h"].T @ dv, "U": f["h"].T @ du,
                "w": (f["v"] * f["u"]).T @ de, "c": f["z"].T @ out, "d": out.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 1_500, batch: int = 128,
            rate: float = 0.01, decay: float = 1e-4, seed: int = 0) -> AttentionModel:
        """Adam on the log loss.  With labels of one kind only, the score settles at that kind."""
        rng, beta, gamma = np.random.default_rng(seed), 0.9, 0.999
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(0), every.std(0) + 0.02
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for t in range(1, steps + 1):
            some = rng.integers(0, len(bags), min(batch, len(bags)))
            step = self.gradients(self.forward([bags[k] for k in some]), labels[some])
            now = rate * min(1, 2 * (1 - t / (steps + 1)))
            for k, g in step.items():
                g = g + decay * self.weights[k]
                first[k] = beta * first[k] + (1 - beta) * g
                second[k] = gamma * second[k] + (1 - gamma) * g * g
                self.weights[k] = self.weights[k] - now * (first[k] / (1 - beta ** t)) / (
                    np.sqrt(second[k] / (1 - gamma ** t)) + 1e-8)
        return self

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        if not bags:
            return np.zeros(0)
        group = np.cumsum([len(b) for b in bags]) // SCORED_PASSAGES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(bags)]
        return np.concatenate([self.forward(bags[a:b])["score"] for a, b in zip(cuts, cuts[1:])])


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0


def train(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> AttentionModel:
    """A model from at most ``training_docs`` labelled documents outside the held-out fold.

    Labels that are null or without a document are passed over.  Without any label the model scores 0.5 throughout.
    """
    # At most training_docs rows of ids, so broadcasting them is safe.
    chosen = labels.where("doc_id is not null and quality is not null").where(~_held_out("doc_id")).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality").limit(training_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [describe(t or b"").ravel().tobytes() for t in batch.column(2).to_pylist()]
            yield pa.record_batch([*batch.columns[:2], pa.array(bags, pa.binary())], ["doc_id", "quality", "bag"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text").mapInArrow(
        run, "doc_id long, quality double, bag binary").toArrow().sort_by(
        [("doc_id", "ascending"), ("quality", "ascending")]).to_pydict()
    model = AttentionModel()
    if not rows["bag"]:
        model.weights["c"][:] = 0
        return model
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows["bag"]]
    return model.fit(bags, np.array(rows["quality"]))


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Every row of ``docs`` as struct ``row`` with its ``score`` from 0 to 1; a null text counts as empty.

    Each row is scored by itself, so repeated rows get equal scores.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                bags = [describe(t.encode() if t else b"") for t in some.column(0).field("text").to_pylist()]
                yield pa.record_batch([some.column(0), pa.array(model.score(bags))], ["row", "score"])

    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    return rows.mapInArrow(run, rows.select("row", F.lit(0.0).alias("score")).schema)


def keep_by_score(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The documents that score ``accept`` or more, with the columns they came with."""
    return score(docs, train(docs, labels)).where(F.col("score") >= accept).select("row.*")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with a mark on those kept from training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scores = score(docs, train(docs, read(spark, data_dir, "labels")))
    return scores.select("row.doc_id", _held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
