"""Practice observations matched to code lists, and checks on code lists and keys.

All code lists are matched in one scan of ``observation``: the newest
version of every list is one small table, broadcast after a size check and
hash-joined on the numeric code, so a code that holds a large share of all
rows costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia.functions.dates import within_record
from episodia.operators.codes import newest_version, numeric_codes
from episodia.plans.patients import valid_date_lookup
from episodia.sources import Extracts


def practice_codes(x: Extracts) -> DataFrame:
    """Newest version of every list, as numeric practice codes (small)."""
    return x.derived("practice_codes", lambda: (numeric_codes(newest_version(x.table("codelist")))
        .select("list_name", "category", F.col("code_id").alias("medcodeid")).distinct()))


def code_matches(x: Extracts) -> DataFrame:
    """Written table of every observation matching any list, with a validity flag.

    Columns: obsid, patid, medcodeid, obsdate, testvalue, numunitid,
    obstypeid, list_name, category, valid.  Exact repeats of an observation
    count once; observations of unknown patients are left out.
    """
    def build():
        obs = x.table("observation").select("obsid", "patid", "medcodeid", "obsdate", "testvalue",
                                            "numunitid", "obstypeid")
        codes = practice_codes(x)
        listed = obs.join(codes.select("medcodeid"), "medcodeid", "left_semi")
        matched = x.by_patient(listed).distinct().join(codes, "medcodeid")
        vd = valid_date_lookup(x).select("patid", "min_dob", "end_date")
        return (matched.join(vd, "patid")
                .withColumn("valid", within_record("obsdate"))
                .drop("min_dob", "end_date"))
    return x.stored("code_matches", build, sort_by=["patid", "list_name", "obsdate"])


def valid_matches(x: Extracts, lists: list[str] | None = None) -> DataFrame:
    m = code_matches(x).filter(F.col("valid"))
    return m.filter(F.col("list_name").isin(lists)) if lists is not None else m


def list_codes(x: Extracts, list_name: str) -> DataFrame:
    """Newest codes of one list as trimmed text (small)."""
    return newest_version(x.table("codelist"), [list_name]).select("code", "category")


# -- registered queries -------------------------------------------------------

def codelist_extract_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation in any code list, with list name, category and validity."""
    return code_matches(Extracts(spark, data_dir)).select(
        "obsid", "patid", "list_name", "category", "obsdate", "testvalue", "numunitid", "valid").distinct()


def codelist_overlap(x: Extracts, list_a: str = "smoking", list_b: str = "qrisk2_smoking") -> DataFrame:
    """Codes in each of two lists and in both; ``same`` when the lists agree exactly."""
    a = list_codes(x, list_a).select("code").distinct().withColumn("in_a", F.lit(1))
    b = list_codes(x, list_b).select("code").distinct().withColumn("in_b", F.lit(1))
    both = a.join(b, "code", "full")
    counts = both.agg(F.count("in_a").alias("n_a"), F.count("in_b").alias("n_b"),
                      F.count(F.when(F.col("in_a").isNotNull() & F.col("in_b").isNotNull(), 1)).alias("n_common"))
    return counts.select(
        F.lit(list_a).alias("list_a"), F.lit(list_b).alias("list_b"),
        F.col("n_a").cast("long"), F.col("n_b").cast("long"), F.col("n_common").cast("long"),
        ((F.col("n_a") == F.col("n_b")) & (F.col("n_b") == F.col("n_common"))).alias("same"))


def codelist_overlap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return codelist_overlap(Extracts(spark, data_dir))


def patient_count_by_concept_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients per list among valid matches (HyperLogLog++, 1% error)."""
    return (valid_matches(Extracts(spark, data_dir))
            .groupBy("list_name")
            .agg(F.approx_count_distinct("patid", rsd=0.01).cast("long").alias("n_patients")))


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values on more than one row (null keys always reported), with distinct-row counts."""
    row = F.struct(*[F.col(c) for c in df.columns])
    grouped = (df.groupBy(F.col(key).alias("key_value"))
               .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row).alias("n_distinct")))
    return (grouped.filter((F.col("n_rows") > 1) | F.col("key_value").isNull())
            .select(F.lit(table_name).alias("table_name"), F.col("key_value").cast("long"),
                    F.col("n_rows").cast("long"), F.col("n_distinct").cast("long")))


def unique_key_check(x: Extracts, checks: list[tuple[str, str]] | None = None) -> DataFrame:
    checks = checks or [("patient", "patid"), ("linkage", "patid"), ("deaths", "patid")]
    return reduce(DataFrame.unionByName, [duplicate_keys(x.table(t), t, k) for t, k in checks])


def unique_key_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared-unique keys that occur more than once (empty when every key holds)."""
    return unique_key_check(Extracts(spark, data_dir))
