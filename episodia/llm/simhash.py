"""Near-copies by SimHash fingerprints, with pivot distance tables to discard pairs.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the hashes of a text's word shingles.
Texts are linked if their fingerprints differ in a few bits only, and links join into groups.

Search for links runs over distinct fingerprints, so any number of equal texts costs one row.

1. Distances from every fingerprint to ``PIVOTS`` reference fingerprints are computed once.
2. Fingerprints that differ in at most ``max_bits`` bits agree in all but ``max_bits`` of the blocks that the 64 bits
   are cut into.  Each choice of agreeing blocks gives a bucket, and only fingerprints of one bucket meet.
3. By the triangle inequality two fingerprints at distance d lie within d of each other in every coordinate of the
   distance table.  Pairs with a larger difference in any coordinate are discarded.
4. The exact distance decides on the pairs that survive.

Buckets beyond ``BUCKET_ROWS`` are cut into blocks, and every two blocks meet in a task of their own.  From each task
come only the links that are needed to hold its groups together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia.llm.components import components
from episodia.llm.tables import read, written

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
PIVOTS = 16
BUCKET_ROWS = 4096

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text; A-Z are lower-cased, words are split at ASCII white space."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(shingle_words, len(words)) - 1
    shingles = map(joined.__getitem__, map(slice, starts[:len(words) - last].tolist(), ends[last:].tolist()))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
    table = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    counts = [np.bincount(table[:, k], minlength=256) @ _BITS for k in range(8)]
    return int.from_bytes(np.packbits(2 * np.concatenate(counts) > len(table)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or b"", shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                                  ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _blocks(max_bits: int) -> tuple[list[int], int]:
    """Bit masks of the blocks and how many of them must agree; buckets have about 24 bits at least."""
    n = max_bits + 1
    while 64 * (n - max_bits) / n < 24:
        n += 1
    edges = [round(64 * k / n) for k in range(n + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])], n - max_bits


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _reduce(size: int, label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels of ``size`` rows after joining the rows ``a`` with the rows ``b``."""
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _links(key: np.ndarray, prints: np.ndarray, distances: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by ``key``: the first row of the group that each row belongs to."""
    label = np.arange(len(key))
    at, step = label, 0
    waiting, n_waiting = [], 0
    while len(at):
        step += 1
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
        near = at[np.abs(distances[at] - distances[at + step]).max(axis=1, initial=0) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        waiting.append((near, near + step))
        n_waiting += len(near)
        if n_waiting > 1_000_000 or not len(at):
            label = _reduce(len(key), label, *map(np.concatenate, zip(*waiting)))
            waiting, n_waiting = [], 0
    return label


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, n_pivots: int = PIVOTS,
               bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Edges (``a``, ``b``) between ``node`` ids that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has a distinct long ``fingerprint`` and a ``node`` id in each row.
    """
    masks, agreeing = _blocks(max_bits)
    pivots = [_signed(xxhash.xxh64_intdigest(b"pivot %d" % k, SEED)) for k in range(n_pivots)]
    table = prints.select("node", "fingerprint", F.array(
        *[F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("byte") for p in pivots]).alias("distances"))
    keys = [F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(chosen)))))
            for k, chosen in enumerate(combinations(masks, agreeing))]
    rows = table.select("*", F.explode(F.array(*keys)).alias("key"))
    parts = prints.select(F.explode(F.array(*keys)).alias("key")).groupBy("key").count().where(
        F.col("count") > bucket_rows).select("key", F.ceil(F.col("count") / bucket_rows).cast("int").alias("n_parts"))
    # A row of a large bucket goes to the tasks of its own part with every part.
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("n_parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("n_parts") - 1),
                        lambda k: F.xxhash64("key", F.least(k, mine), F.greatest(k, mine)))
    rows = rows.join(parts, "key", "left").select(
        "node", "fingerprint", "distances",
        F.explode(F.when(F.col("n_parts").isNull(), F.array("key")).otherwise(pairs)).alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            now = pa.Table.from_batches([batch])
            now = pa.concat_tables([kept, now]) if kept is not None else now
            key = now.column("key").to_numpy()
            # The last bucket may go on in the next batch.
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0
            kept = now.slice(whole)
            if whole:
                yield links(now.slice(0, whole))
        if kept is not None and kept.num_rows:
            yield links(kept)

    def links(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        node = rows.column("node").to_numpy()
        flat = rows.column("distances").combine_chunks().flatten().to_numpy()
        first = _links(rows.column("key").to_numpy(), rows.column("fingerprint").to_numpy().view(np.uint64),
                       flat.reshape(len(node), n_pivots), max_bits)
        some = first != np.arange(len(first))
        return pa.record_batch([pa.array(node[first[some]]), pa.array(node[some])], ["a", "b"])

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long").distinct()


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    A null text counts as empty.  Texts without words have fingerprint zero and are linked like any other.  Rows
    without a ``doc_id`` get the group of their fingerprint but never name one.  Repeated rows stay repeated.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    nodes = written(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    groups = components(near_links(nodes, max_bits))
    found = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The first row of each group, in the order in which ``docs`` comes.

    Rows are told apart by their place, so repeated rows, and different texts with one ``doc_id`` or none, are judged like
    all others.
    """
    rows = written(docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                               F.monotonically_increasing_id().alias("at")), "rows")
    groups = near_groups(rows.select(F.col("at").alias("doc_id"), "row.text"), shingle_words, max_bits)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("at"))
    return rows.join(gone, "at", "left_anti").select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_groups(read(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
