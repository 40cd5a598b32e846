"""Lookup tables from delimited text files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_delimited(spark: SparkSession, path: str, columns: dict[str, tuple[str, str]], delimiter: str = ",",
                   line_end: str = "\n") -> DataFrame:
    """Read text whose first line names its columns, as declared.

    ``columns`` gives name and type for each column of the header, in its order; another header, or a value that does not
    fit its type, stops the read.  Quoted values may hold delimiters, doubled quotes and line breaks, and keep their outer
    spaces.  Nothing between two delimiters is null, an empty pair of quotes is an empty text.  A file is read by one task,
    so this is for lookups.
    """
    declared = ", ".join(f"`{header}` {kind}" for header, (_, kind) in columns.items())
    return (spark.read.schema(declared)
            .options(header=True, enforceSchema=False, sep=delimiter, lineSep=line_end, multiLine=True, quote='"', escape='"',
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST",
                     # Stands for null while parsing; drawn anew each time, so no text equals it.
                     nullValue=uuid.uuid4().hex, emptyValue="")
            .csv(path)
            .select(*[F.col(f"`{header}`").alias(name) for header, (name, _) in columns.items()]))
