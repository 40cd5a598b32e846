"""Per-patient reference tables: usable record window, birth date, acceptability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia.functions.dates import mid_month_of_birth, month_start_of_birth
from episodia.sources import Extracts


def registration(x: Extracts) -> DataFrame:
    """One patient row per patid: the earliest registration, then the smallest practice.

    Dealt out by patient as written tables are, and like those never sent whole through the driver.
    """
    def build():
        p = x.table("patient").filter(F.col("patid").isNotNull())
        keep = ["regstartdate", "pracid", "gender", "yob", "mob", "regenddate", "cprd_ddate",
                "acceptable", "patienttypeid"]
        return (x.by_patient(p).groupBy("patid")
                .agg(F.min(F.struct(*[F.col(c) for c in keep])).alias("r"))
                .select("patid", *[F.col(f"r.{c}").alias(c) for c in keep]).hint("merge"))
    return x.derived("registration", build)


def valid_date_lookup(x: Extracts) -> DataFrame:
    """Earliest possible birth date, end of usable record and death date per patient.

    ``death_date`` is the earliest of the practice death date and the
    registered death dates; ``end_date`` the earliest of deregistration, the
    practice's last collection date and the death date.
    """
    def build():
        reg = registration(x)
        dod = (x.by_patient(x.table("deaths").select("patid", "dod").filter(F.col("patid").isNotNull()))
               .groupBy("patid").agg(F.min("dod").alias("_dod")))
        lcd = x.lookup("practice").select("pracid", "lcd")
        return (reg.join(dod, "patid", "left")
                .join(lcd, "pracid", "left")
                .select("patid",
                        month_start_of_birth().alias("min_dob"),
                        F.least("regenddate", "lcd", F.least("cprd_ddate", "_dod")).alias("end_date"),
                        F.least("cprd_ddate", "_dod").alias("death_date"))
                .hint("merge"))
    return x.derived("valid_dates", build)


def earliest_observation(x: Extracts) -> DataFrame:
    """Earliest observation date per patient that is not before the earliest birth date."""
    def build():
        obs = x.table("observation").select("patid", "obsdate").filter(F.col("obsdate").isNotNull())
        vd = valid_date_lookup(x).select("patid", "min_dob")
        return (x.by_patient(obs).join(vd, "patid")
                .filter(F.col("obsdate") >= F.col("min_dob"))
                .groupBy("patid").agg(F.min("obsdate").alias("earliest_medcode")))
    return x.derived("earliest_observation", build)


def estimated_birth_date(x: Extracts) -> DataFrame:
    """Birth date: 15th of the birth month (1 July without month), or the first record if earlier.

    Written, since it takes a scan of all observations and most jobs need it.
    """
    def build():
        reg = registration(x).select("patid", "yob", "mob")
        base = reg.join(valid_date_lookup(x).select("patid"), "patid")
        return (base.join(earliest_observation(x), "patid", "left")
                .select("patid",
                        F.least(mid_month_of_birth(), F.col("earliest_medcode")).alias("dob"),
                        "earliest_medcode"))
    return x.stored("birth_date", build, sort_by=["patid"])


def acceptable_patients(x: Extracts) -> DataFrame:
    """Research-acceptable patients whose registration did not start in 2020."""
    return x.derived("acceptable", lambda: x.by_patient(
        x.table("patient")
        .filter((F.col("acceptable") == 1) & F.col("regstartdate").isNotNull()
                & (F.year("regstartdate") != 2020) & F.col("patid").isNotNull())
        .select("patid")).distinct())


# -- registered queries -------------------------------------------------------

def valid_date_lookup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_date_lookup(Extracts(spark, data_dir))


def estimated_birth_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimated_birth_date(Extracts(spark, data_dir))


def acceptable_patients_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return acceptable_patients(Extracts(spark, data_dir))
