"""Token ids of documents in Parquet files made for selective reads.

``write_tokens`` lays documents out in ascending order of ``doc_id``, one row each, with the ids in a list column.
Ids are dictionary-encoded; the ascending number columns are delta-encoded.  Row groups and pages have a set size, and
page indexes let a reader skip to the pages of the documents it asks for.  Reading the number columns alone never
touches the ids.

Columns: ``doc_id``, ``n_tokens`` (with the end id), ``part`` (files of a part cover one range of documents),
``part_start`` (ids before the document in its part) and ``ids``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episodia.llm.encoding import encoder, portions
from episodia.llm.tables import new_folder, read

END_ID = 2
SCHEMA = "doc_id long, n_tokens long, part int, part_start long, ids array<int>"
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
    part, start = TaskContext.get().partitionId(), 0
    for batch in batches:
        for some in portions(batch, 1):
            ids = encode(some.column(1))
            ends = np.cumsum([0, *(len(x) // 4 + 1 for x in ids)])
            data = b"".join(part for x in ids for part in (x, end))
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(data)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.record_batch(
                [some.column(0), pa.array(np.diff(ends)), pa.array(np.full(len(ids), part, np.int32)),
                 pa.array(start + ends[:-1]), lists], ["doc_id", "n_tokens", "part", "part_start", "ids"])
            start += int(ends[-1])


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` and write them to ``path``.

    A null or empty text is the end id alone.  Rows without a ``doc_id`` come first; repeated rows stay repeated.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    writer = rows.mapInArrow(partial(_encode, tokenizer=tokenizer, end_id=end_id), SCHEMA).write
    for name, value in {
        "compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size": PAGE_BYTES, "parquet.enable.dictionary": "true", "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#part_start": "false", "parquet.enable.dictionary#n_tokens": "false",
    }.items():
        writer = writer.option(name, value)
    writer.parquet(path)


def read_tokens(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Documents from ``first`` to ``last`` with ``start``, the number of ids of all documents before each."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    if first is not None:
        rows = rows.where(F.col("doc_id") >= first)
    if last is not None:
        rows = rows.where(F.col("doc_id") <= last)
    # One row for each written part, thus no more than the tasks that wrote them.
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(3)
        data, ends = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<i4")).cast("B"), lists.offsets.to_numpy()
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
        yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())],
                              ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, as read back from the files."""
    path = new_folder(spark, "tokens")
    write_tokens(read(spark, data_dir, "documents"), path,
                 os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
