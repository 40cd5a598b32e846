"""Code-list operators: newest versions, exact code matching, prefix matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_version(codelist: DataFrame, lists: list[str] | None = None) -> DataFrame:
    """Rows of each list's newest version, codes trimmed (optionally only ``lists``)."""
    cl = codelist
    if lists is not None:
        cl = cl.filter(F.col("list_name").isin(lists))
    newest = F.max("version").over(Window.partitionBy("list_name"))
    return (cl.withColumn("_newest", newest)
            .filter(F.col("version") == F.col("_newest"))
            .drop("_newest")
            .withColumn("code", F.trim("code")))


def numeric_codes(codes: DataFrame, key: str = "code_id") -> DataFrame:
    """Codes whose text is exactly the decimal text of a 64-bit id, with that id.

    Matching ``cast(id as string) = code`` is the same as matching the id
    against the code's parsed value, restricted to codes that are the
    canonical decimal text of their value.  The numeric form lets the large
    side join on a plain long key.
    """
    parsed = F.col("code").try_cast("bigint")
    return (codes.withColumn(key, parsed)
            .filter(F.col(key).isNotNull() & (F.col(key).cast("string") == F.col("code"))))


def prefix_match(df: DataFrame, text_col: str, codes: DataFrame, lengths: list[int],
                 code_col: str = "code") -> DataFrame:
    """Rows of ``df`` whose ``text_col`` starts with a code, one row per matching code.

    A prefix join written as ``startswith`` is a nested-loop join.  Here each
    text emits its prefixes at the (few) code lengths present in the list,
    and the prefixes are equi-joined to the codes, so the join is a hash
    join whatever the sizes.  Callers de-duplicate when overlapping codes
    (``I2`` and ``I21``) must not double a row.
    """
    if not lengths:
        return df.join(codes, F.lit(False))
    prefixes = F.array(*[F.when(F.length(text_col) >= n, F.substring(text_col, 1, n)) for n in sorted(set(lengths))])
    exploded = df.withColumn("_prefix", F.explode(prefixes)).filter(F.col("_prefix").isNotNull())
    return exploded.join(codes, exploded["_prefix"] == codes[code_col]).drop("_prefix")


def code_lengths(codes: DataFrame, code_col: str = "code") -> list[int]:
    """Distinct code lengths of a (small, fixed) code list."""
    return sorted(r[0] for r in codes.select(F.length(code_col)).distinct().collect() if r[0])
