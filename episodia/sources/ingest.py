"""Loading raw extracts into clean, typed tables with a quarantine of rejected rows.

Each load reads the files with the declared schema, removes exact repeats,
tags every remaining row with the first failed check (or none), and writes
two tables: the accepted rows, laid out by patient, and the rejected rows
with their reason.  Both are written atomically (staging folder + rename),
so a rerun after a stop neither doubles nor half-writes output: complete
tables are reused, missing ones are built.

Law: accepted rows plus distinct rejected rows equal the distinct input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episodia.session import work_dir
from episodia.sources import Extracts
from episodia.sources.store import is_complete, write_atomic


def tag_rejections(rows: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Add ``reason``: the first check (in order) that rejects the row, else null."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return rows.withColumn("reason", reason)


def distinct_versions(raw: DataFrame, key: str, n_tasks: int | None = None) -> DataFrame:
    """Distinct rows, with ``_conflict`` where more than one of them carries the same key (the versions disagree).

    Rows are dealt out by key once, which brings repeats and versions together.  Rows without a key are spread.
    ``n_tasks`` keeps Spark from joining the portions into ones that are too large for a task's memory.
    """
    group = [key, "_spread"]
    spread = F.when(F.col(key).isNull(), F.xxhash64(*raw.columns))
    rows = raw.withColumn("_spread", spread).repartition(*[n_tasks] if n_tasks else [], *group).distinct()
    versions = F.count(F.lit(1)).over(Window.partitionBy(*group))
    return rows.withColumn("_conflict", F.col(key).isNotNull() & (versions > 1)).drop("_spread")


def mark_known(x: Extracts, rows: DataFrame, people: str) -> DataFrame:
    """``rows`` dealt out by patient, as they are then written, with ``_known`` for patients in the table ``people``."""
    known = x.by_patient(x.table(people).select("patid").filter(F.col("patid").isNotNull())).distinct()
    return x.by_patient(rows).join(known.withColumn("_known", F.lit(True)).hint("merge"), "patid", "left")


def split_load(x: Extracts, table: str, key: str, required: list[str],
               extra_checks: list[tuple[str, Column]] = ()) -> DataFrame:
    """Distinct rows of ``table`` tagged with a rejection reason (null = accepted)."""
    tagged = mark_known(x, distinct_versions(x.table(table), key, x.n_buckets), "patient")
    checks = [("missing_" + c, F.col(c).isNull()) for c in required]
    checks += [("unknown_patient", F.col("_known").isNull())]
    checks += list(extra_checks)
    checks += [(f"conflicting_{key}", F.col("_conflict"))]
    return tag_rejections(tagged, checks).drop("_known", "_conflict")


def write_load(x: Extracts, folder: str, tagged: DataFrame, columns: list[str],
               sort_by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Write accepted rows (laid out by patid) and the quarantine; return both as read back.

    Both are written in one pass over the input, each to a folder of its own below ``folder``.
    """
    spark, path, accepted = x.spark, f"{folder}/loaded", F.col("outcome") == "accepted"
    if not is_complete(spark, path):
        rows = tagged.withColumn("outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined"))
        write_atomic(x.by_patient(rows).sortWithinPartitions("outcome", *sort_by), path, ["outcome"])
    schema = tagged.schema.add("outcome", "string")
    rows = spark.read.schema(schema).parquet(path)
    return rows.filter(accepted).select(*columns), rows.filter(~accepted).drop("outcome")


OBSERVATION_COLUMNS = ["obsid", "patid", "medcodeid", "obsdate", "enterdate", "testvalue", "numunitid", "obstypeid"]
DRUG_ISSUE_COLUMNS = ["issueid", "patid", "prodcodeid", "issuedate", "enterdate", "dosageid", "quantity",
                      "quantunitid", "duration"]
DIAGNOSIS_COLUMNS = ["patid", "spno", "admidate", "admimeth", "epistart", "icd", "d_order"]


def load_observation(x: Extracts, folder: str) -> tuple[DataFrame, DataFrame]:
    tagged = split_load(x, "observation", "obsid", ["obsid", "patid", "medcodeid"])
    return write_load(x, folder, tagged, OBSERVATION_COLUMNS, ["patid", "obsdate"])


def load_drug_issue(x: Extracts, folder: str) -> tuple[DataFrame, DataFrame]:
    negative = [("negative_quantity", F.col("quantity") < 0), ("negative_duration", F.col("duration") < 0)]
    tagged = split_load(x, "drug_issue", "issueid", ["issueid", "patid", "prodcodeid"], negative)
    return write_load(x, folder, tagged, DRUG_ISSUE_COLUMNS, ["patid", "issuedate"])


def trimmed(column: str) -> Column:
    """Without white space of any kind at either end."""
    return F.regexp_replace(column, r"^\s+|\s+$", "")


def normalise_diagnoses(df: DataFrame) -> DataFrame:
    """Trim and upper-case diagnosis codes, trim admission methods (idempotent)."""
    return df.withColumns({"icd": F.upper(trimmed("icd")), "admimeth": trimmed("admimeth")})


def load_hospital_diagnosis(x: Extracts, folder: str) -> tuple[DataFrame, DataFrame]:
    tagged = mark_known(x, normalise_diagnoses(x.table("hospital_diagnosis")), "linkage").distinct()
    checks = [("missing_patid", F.col("patid").isNull()),
              ("missing_epistart", F.col("epistart").isNull()),
              ("missing_icd", F.col("icd").isNull() | (F.col("icd") == "")),
              ("not_linked", F.col("_known").isNull())]
    tagged = tag_rejections(tagged, checks).drop("_known")
    return write_load(x, folder, tagged, DIAGNOSIS_COLUMNS, ["patid", "epistart"])


def ingest_folder(x: Extracts, table: str) -> str:
    return f"{work_dir(x.spark).rstrip('/')}/ingest-{x.key}/{table}"


def ingest_observation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extracts(spark, data_dir)
    return load_observation(x, ingest_folder(x, "observation"))[0]


def ingest_drug_issue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extracts(spark, data_dir)
    return load_drug_issue(x, ingest_folder(x, "drug_issue"))[0]


def ingest_hospital_diagnosis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extracts(spark, data_dir)
    return load_hospital_diagnosis(x, ingest_folder(x, "hospital_diagnosis"))[0]
