"""Packing documents into token sequences of a fixed length by the sum-of-squares rule.

Each task packs the documents it reads, in the order it reads them.  A level array holds the number of open
sequences for every fill level.  The next document goes to the level at which the sum of the squared counts becomes
smallest, which keeps the levels varied, so that some open sequence soon fits exactly what comes.  A document that is
longer than a sequence fills whole sequences first.  At the end of a task the open sequences are joined by cutting
documents at sequence ends, so each task leaves one padded sequence at most.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia.llm.encoding import encoder, portions
from episodia.llm.tables import read

SEQUENCE_TOKENS = 4096
END_ID = 2
SCHEMA = ("sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at:])


class Packer:
    """Takes pieces of at most ``size`` tokens; ``full`` gets sequences as they are closed."""

    def __init__(self, size: int = SEQUENCE_TOKENS):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}
        self.full: list[list[Piece]] = []

    def level_for(self, length: int) -> int:
        """Fill level (0: a new sequence) at which ``length`` tokens leave the least sum of squared counts."""
        counts, size = self.counts, self.size
        # Half of the change in the sum: one more sequence at level + length, one less at level.
        change = counts[length:] - counts[:size - length + 1] + 1.0
        change[0] = counts[length] + 0.5
        change[-1] = (0.5 - counts[size - length]) if length < size else 0.0
        change[1:][counts[1:size - length + 1] == 0] = np.inf
        # Of equal changes the fullest sequence wins.
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, piece: Piece) -> None:
        level = self.level_for(piece.length)
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.counts[level] -= 1
        pieces.append(piece)
        level += piece.length
        if level == self.size:
            self.full.append(pieces)
        else:
            self.open.setdefault(level, []).append(pieces)
            self.counts[level] += 1

    def finish(self) -> None:
        """Fill the open sequences from the emptiest ones, cutting documents where a sequence ends."""
        rest = [p for level in sorted(self.open, reverse=True) for pieces in self.open[level] for p in pieces]
        self.open, self.counts[:] = {}, 0
        pieces, level = [], 0
        for piece in rest:
            while level + piece.length >= self.size:
                head, piece = piece.cut(self.size - level)
                self.full.append([*pieces, head])
                pieces, level = [], 0
            if piece.length:
                pieces.append(piece)
                level += piece.length
        if pieces:
            self.full.append(pieces)


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
    packer, number = Packer(size), TaskContext.get().partitionId() << 33

    def closed() -> pa.RecordBatch:
        nonlocal number
        columns = [[] for _ in range(7)]
        for pieces in packer.full:
            offset = 0
            for p in pieces:
                for column, value in zip(columns, (number, offset, p.doc_id, p.start, p.length, p.doc_tokens, p.ids)):
                    column.append(value)
                offset += p.length
            number += 1
        packer.full = []
        return pa.record_batch([pa.array(c, pa.binary() if k == 6 else pa.int64()) for k, c in enumerate(columns)],
                               ["sequence_id", "offset", "doc_id", "start", "length", "doc_tokens", "ids"])

    for batch in batches:
        for some in portions(batch, 1):
            for doc_id, ids in zip(some.column(0).to_pylist(), encode(some.column(1))):
                piece = Piece(doc_id, 0, bytes(ids) + end, len(ids) // 4 + 1)
                while piece.length >= size:
                    head, piece = piece.cut(size)
                    packer.full.append([head])
                if piece.length:
                    packer.add(piece)
            if len(packer.full) >= 256:
                yield closed()
    packer.finish()
    yield closed()


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document: its place in a sequence and its token ids.

    ``ids`` holds little-endian unsigned 32-bit integers.  Every document ends with ``end_id``; a null or empty text
    is that id alone.  Pieces of a sequence follow each other from ``offset`` 0 without gaps.  Repeated rows are packed
    as often as they occur; an empty table gives no rows.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_pack, tokenizer=tokenizer, size=size, end_id=end_id), SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every piece of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
