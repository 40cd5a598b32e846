"""Reading the corpus tables and writing the intermediates that several steps share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from episodia.session import work_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder of its own for this call, below the folder that the cluster shares."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later jobs start from the files, so a lost executor costs no recomputation of what led to them.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
