"""Even placement of rows on named shards by a filled lookup table.

The table has a prime number of slots.  Every shard prefers the slots in an order of its own, a permutation given by
two hashes of its name, and the shards take turns in claiming the next free slot on their lists.  So each gets the
same number of slots, give or take one, and when a shard joins or leaves, most slots keep their shard.  A row's key is
hashed to a slot, which the broadcast table turns into a shard in constant time.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from episodia.llm.tables import new_folder, read

SLOTS = 65_537  # prime; also the number of rows that are broadcast
SHARDS = [f"shard-{k:03d}" for k in range(128)]


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Index of the shard that owns each slot.  ``slots`` must be prime and no less than the number of shards."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names, at least one, and no more than there are slots")
    names = sorted(range(len(shards)), key=shards.__getitem__)  # the order in which names are given has no effect
    at = {s: xxhash.xxh64_intdigest(shards[s], 0) % slots for s in names}
    step = {s: xxhash.xxh64_intdigest(shards[s], 1) % (slots - 1) + 1 for s in names}
    table = [-1] * slots
    free = slots
    while True:
        for shard in names:
            slot = at[shard]
            while table[slot] >= 0:
                slot = (slot + step[shard]) % slots
            table[slot] = shard
            at[shard] = (slot + step[shard]) % slots
            free -= 1
            if not free:
                return table


def _slot(columns: list[Column], key: Column, slots: int) -> Column:
    value = F.when(key.isNull(), F.xxhash64(*columns)).otherwise(F.xxhash64(key))
    return F.pmod(value, F.lit(slots)).cast("int").alias("slot")


def place(rows: DataFrame, key: str, shards: list[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Every row as struct ``row``, with its ``slot`` and the name of its ``shard``.

    Rows with equal keys share a shard.  Rows whose key is null have nothing in common and are spread by a hash of the
    whole row.
    """
    spark = rows.sparkSession
    table = spark.createDataFrame(
        [(slot, shards[s]) for slot, s in enumerate(fill_table(shards, slots))], "slot int, shard string")
    columns = [rows[f"`{c}`"] for c in rows.columns]
    placed = rows.select(F.struct(*columns).alias("row"), _slot(columns, rows[f"`{key}`"], slots))
    return placed.join(F.broadcast(table), "slot").select("row", "slot", "shard")


def _folder_column(columns: list[str]) -> str:
    """Name under which the shard stands beside the rows' own columns: ``shard``, or with underscores if that is taken."""
    name, taken = "shard", {c.lower() for c in columns}
    while name in taken:
        name += "_"
    return name


def write_shards(rows: DataFrame, path: str, key: str, shards: list[str] = SHARDS, slots: int = SLOTS) -> None:
    """Write ``rows`` as Parquet with a folder for each shard."""
    folder = _folder_column(rows.columns)
    placed = place(rows, key, shards, slots).select("row.*", F.col("shard").alias(folder))
    placed.hint("rebalance", folder).write.partitionBy(folder).parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType, key: str, slots: int = SLOTS) -> DataFrame:
    """Rows that ``write_shards`` wrote, as struct ``row`` with the ``slot`` of each and the ``shard`` it lies in.

    ``schema`` is that of the rows as they were before.
    """
    folder = _folder_column(schema.names)
    rows = spark.read.schema(StructType([*schema.fields, StructField(folder, StringType())])).parquet(path)
    columns = [rows[f"`{c}`"] for c in schema.names]
    return rows.select(F.struct(*columns).alias("row"), _slot(columns, rows[f"`{key}`"], slots), F.col(folder).alias("shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot, shard and checksum of the text of every document, as read back from the shards."""
    docs, path = read(spark, data_dir, "documents"), new_folder(spark, "shards")
    write_shards(docs, path, "doc_id")
    return read_shards(spark, path, docs.schema, "doc_id").select(
        "row.doc_id", "row.source", "row.n_chars", "slot", "shard", F.crc32("row.text").alias("text_crc32"))
