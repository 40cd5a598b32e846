"""Treatment episodes kept up to date from one data release to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from episodia.sources.buckets import BucketedTable

KEY = ["patid", "drugclass", "dstartdate"]
SCHEMA = "patid long, drugclass string, dstartdate date, dstopdate date"


def episode_store(spark: SparkSession, folder: str) -> BucketedTable:
    """Stored episodes, cut into buckets by patient."""
    return BucketedTable(spark, folder, StructType.fromDDL(SCHEMA), ["patid"])


def release_changes(stored: DataFrame, released: DataFrame) -> DataFrame:
    """What a release does to each stored or new episode: ``unchanged``, ``stop_moved``, ``added`` or ``removed``."""
    old = stored.select(*KEY, F.col("dstopdate").alias("old_stopdate"))
    new = released.select(*KEY, F.col("dstopdate").alias("new_stopdate"))
    change = (F.when(F.col("old_stopdate").isNull(), "added").when(F.col("new_stopdate").isNull(), "removed")
              .when(F.col("old_stopdate") == F.col("new_stopdate"), "unchanged").otherwise("stop_moved"))
    return old.join(new, KEY, "full").select(*KEY, "old_stopdate", "new_stopdate", change.alias("change"))


def update_episodes(table: BucketedTable, released: DataFrame) -> DataFrame:
    """Bring the stored episodes in line with ``released`` and return the changes.

    Only buckets of patients with a change are written.  The same release again changes nothing.
    """
    changes = release_changes(table.read(), released)
    moved = changes.filter("change <> 'unchanged'").select(*KEY, F.col("new_stopdate").alias("dstopdate"))
    table.merge(moved, lambda stored, new: stored.join(new, KEY, "left_anti").unionByName(new.filter("dstopdate is not null")))
    return changes
