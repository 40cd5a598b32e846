"""Coded events from practice and hospital records around treatment episodes.

Practice codes come from the single code-list match table; hospital
diagnoses are matched to ICD-10 prefix lists with an equi-join on emitted
prefixes (see ``operators.codes.prefix_match``) instead of a nested-loop
``startswith`` join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia.functions.dates import within_record
from episodia.operators.codes import code_lengths, newest_version, numeric_codes, prefix_match
from episodia.operators.features import first_after, pre_post_features
from episodia.operators.windows import window_join
from episodia.plans.codes import valid_matches
from episodia.plans.patients import valid_date_lookup
from episodia.plans.prescriptions import class_episodes
from episodia.sources import Extracts

EP = ["patid", "dstartdate", "drugclass"]

# Event concepts coded in practice records (and, where an ``<name>_icd10``
# list exists, in hospital diagnoses).
CONCEPTS = ["af", "angina", "asthma", "cld", "copd", "dementia", "heartfailure", "hypertension", "ihd",
            "myocardialinfarction", "neuropathy", "pad", "retinopathy", "stroke", "tia", "ckd5_code",
            "genital_infection_nonspec", "amputation", "osteoporosis", "cancer", "revasc", "nephropathy",
            "falls"]
# Concepts that also count as a primary-position hospital diagnosis.
PRIMARY_CONCEPTS = ["heartfailure", "myocardialinfarction", "stroke"]
# Other-medication product lists.
MED_LISTS = ["ace_inhibitors", "arb", "beta_blockers", "calcium_channel_blockers", "thiazide_diuretics",
             "loop_diuretics", "statins", "immunosuppressants", "oralsteroids"]
SOURCES = {"gp": "gp", "hes": "hes_icd10"}
PLANNED_ADMISSION_METHODS = ["11", "12", "13"]
LOOKBACK_DAYS = 365


def icd10_codes(x: Extracts, concepts: list[str]) -> DataFrame:
    """Newest ``<concept>_icd10`` codes, upper-cased, with their concept (small)."""
    names = [f"{c}_icd10" for c in concepts]
    codes = (newest_version(x.table("codelist"), names)
             .select(F.regexp_replace("list_name", "_icd10$", "").alias("concept"),
                     F.upper("code").alias("code")).distinct())
    return (codes)


def hospital_events(x: Extracts, concepts: list[str], primary: list[str]) -> DataFrame:
    """Hospital diagnoses matching concept prefix lists on usable dates, plus primary-position concepts."""
    codes = icd10_codes(x, concepts)
    lengths = code_lengths(codes)
    diag = (x.table("hospital_diagnosis")
            .select("patid", "epistart", "d_order", F.upper(F.trim("icd")).alias("icd"))
            .filter(F.col("icd").isNotNull() & F.col("epistart").isNotNull()))
    matched = prefix_match(diag, "icd", codes, lengths).select("patid", "epistart", "d_order", "concept")
    vd = valid_date_lookup(x).select("patid", "min_dob", "death_date")
    usable = (matched.join(vd, "patid")
              .filter((F.col("epistart") >= F.col("min_dob"))
                      & (F.col("death_date").isNull() | (F.col("epistart") <= F.col("death_date")))))
    rows = usable.select("patid", "concept", F.col("epistart").alias("date"), "d_order")
    primary_rows = (rows.filter((F.col("d_order") == 1) & F.col("concept").isin(primary))
                    .withColumn("concept", F.concat(F.lit("primary_"), F.col("concept"))))
    return rows.unionByName(primary_rows).drop("d_order").withColumn("source", F.lit("hes_icd10"))


def concept_events(x: Extracts) -> DataFrame:
    """Written long table (patid, concept, date, source) of practice and hospital events."""
    def build():
        gp = (valid_matches(x, CONCEPTS)
              .select("patid", F.col("list_name").alias("concept"), F.col("obsdate").alias("date"))
              .withColumn("source", F.lit("gp")))
        return x.by_patient(gp.unionByName(hospital_events(x, CONCEPTS, PRIMARY_CONCEPTS))).distinct()
    return x.stored("concept_events", build, sort_by=["patid", "concept", "date"])


def product_list_issues(x: Extracts, lists: list[str], usable_only: bool = True) -> DataFrame:
    """Issue days (patid, list_name, date) of products in product-code lists."""
    codes = (numeric_codes(newest_version(x.table("codelist"), lists))
                    .select("list_name", F.col("code_id").alias("prodcodeid")).distinct())
    listed = (x.table("drug_issue").select("patid", "prodcodeid", "issuedate")
              .filter(F.col("issuedate").isNotNull())
              .join(codes, "prodcodeid")
              .select("patid", "list_name", F.col("issuedate").alias("date")))
    issues = x.by_patient(listed).distinct()
    if not usable_only:
        return issues
    vd = valid_date_lookup(x).select("patid", "min_dob", "end_date")
    return issues.join(vd, "patid").filter(within_record("date")).drop("min_dob", "end_date")


def confirmed_genital_infection(x: Extracts) -> DataFrame:
    """Unspecific genital infection codes confirmed by a same-day topical antifungal issue."""
    def build():
        codes = (concept_events(x)
                 .filter((F.col("concept") == "genital_infection_nonspec") & (F.col("source") == "gp"))
                 .select("patid", "date").distinct())
        confirmers = product_list_issues(x, ["topical_candidal_meds"], usable_only=False).select("patid", "date")
        return codes.join(confirmers, ["patid", "date"], "left_semi")
    return x.derived("confirmed_genital_infection", build)


def flu_vaccine_events(x: Extracts) -> DataFrame:
    """Flu vaccination days from codes and prescriptions, labelled by source."""
    def build():
        coded = (valid_matches(x, ["fluvacc_stopflu_med"])
                 .select("patid", F.col("obsdate").alias("date"), F.lit(True).alias("_code"),
                         F.lit(False).alias("_script")))
        scripts = (product_list_issues(x, ["fluvacc_stopflu_prod"])
                   .select("patid", "date", F.lit(False).alias("_code"), F.lit(True).alias("_script")))
        days = coded.unionByName(scripts).groupBy("patid", "date").agg(
            F.max("_code").alias("_code"), F.max("_script").alias("_script"))
        return days.select("patid", "date", F.when(F.col("_code") & F.col("_script"), "both")
                           .when(F.col("_code"), "code").otherwise("script").alias("source"))
    return x.derived("flu_vaccine_events", build)


def prepost_features(x: Extracts) -> DataFrame:
    def build():
        f = pre_post_features(concept_events(x), class_episodes(x), EP, sources=SOURCES, deal=x.by_patient)
        return f.select(*EP, "concept", "pre_first", "pre_last", "post_first", "post_first_gp",
                        "post_first_hes", "predrug")
    return x.stored("prepost_features", build, sort_by=EP)


def med_features(x: Extracts) -> DataFrame:
    def build():
        issues = product_list_issues(x, MED_LISTS).withColumnRenamed("list_name", "med_list")
        f = pre_post_features(issues, class_episodes(x), EP, concept="med_list", source=None, deal=x.by_patient)
        return f.select(*EP, "med_list", F.col("pre_first").alias("first_before"),
                        F.col("pre_last").alias("last_before"), F.col("post_first").alias("first_after"))
    return x.derived("med_features", build)


def admissions(x: Extracts) -> DataFrame:
    return (x.table("hospital_diagnosis").select("patid", "admidate", "admimeth")
            .filter(F.col("patid").isNotNull() & F.col("admidate").isNotNull()))


def admission_lookback(x: Extracts, days: int = LOOKBACK_DAYS) -> DataFrame:
    """1 when a hospital admission lies 1 to ``days - 1`` days before start, 0 if none, null if unlinked."""
    def build():
        episodes = class_episodes(x).select(*EP)
        adm = admissions(x).select("patid", "admidate").distinct()
        hits = (window_join(adm, episodes, "patid", "admidate", "dstartdate", -(days - 1), -1)
                .select(*EP).distinct().withColumn("_hit", F.lit(1)))
        linked = x.table("linkage").select("patid").distinct().withColumn("_linked", F.lit(True)).hint("merge")
        return (episodes.join(hits, EP, "left").join(linked, "patid", "left")
                .select(*EP, F.when(F.col("_linked"), F.coalesce(F.col("_hit"), F.lit(0)))
                        .cast("int").alias("hosp_admission_prev_year")))
    return x.derived("admission_lookback", build)


def next_emergency(x: Extracts) -> DataFrame:
    """First admission after start whose method is not a planned one."""
    def build():
        method = F.trim("admimeth")
        emergency = (admissions(x).filter(method.isNotNull() & ~method.isin(PLANNED_ADMISSION_METHODS))
                     .select("patid", F.col("admidate").alias("date")))
        return first_after(emergency, class_episodes(x), EP, "next_emergency_admission")
    return x.derived("next_emergency", build)


def comorbidity_wide(x: Extracts) -> DataFrame:
    """One row per episode: pre/post dates and flags for every concept, plus admission columns.

    Confirmed genital infection and flu vaccination join the concepts as
    ``genital_infection`` and ``fluvacc``.
    """
    extra = reduce(DataFrame.unionByName, [
        confirmed_genital_infection(x).select("patid", F.lit("genital_infection").alias("concept"), "date",
                                              F.lit("gp").alias("source")),
        flu_vaccine_events(x).select("patid", F.lit("fluvacc").alias("concept"), "date",
                                     F.lit("gp").alias("source")),
    ])
    extra_features = pre_post_features(extra, class_episodes(x), EP, sources=SOURCES).select(
        *EP, "concept", "pre_first", "pre_last", "post_first", "post_first_gp", "post_first_hes", "predrug")
    features = prepost_features(x).unionByName(extra_features)
    names = CONCEPTS + [f"primary_{c}" for c in PRIMARY_CONCEPTS] + ["genital_infection", "fluvacc"]
    aggs = []
    for c in names:
        is_c = F.col("concept") == c
        aggs += [F.max(F.when(is_c, F.col("pre_first"))).alias(f"predrug_earliest_{c}"),
                 F.max(F.when(is_c, F.col("pre_last"))).alias(f"predrug_latest_{c}"),
                 F.max(F.when(is_c, F.col("post_first"))).alias(f"postdrug_first_{c}"),
                 F.max(F.when(is_c, F.col("post_first_gp"))).alias(f"postdrug_first_{c}_gp"),
                 F.max(F.when(is_c, F.col("post_first_hes"))).alias(f"postdrug_first_{c}_hes")]
    wide = features.groupBy(*EP).agg(*aggs)
    flags = [F.when(F.col(f"predrug_earliest_{c}").isNotNull(), 1).otherwise(0).alias(f"predrug_{c}")
             for c in names]
    flags += [F.when(F.col(f"postdrug_first_{c}").isNotNull(), 1).otherwise(0).alias(f"postdrug_{c}")
              for c in names]
    return (class_episodes(x).select(*EP)
            .join(wide.hint("merge"), EP, "left")
            .select("*", *flags)
            .join(admission_lookback(x).hint("merge"), EP, "left")
            .join(next_emergency(x).hint("merge"), EP, "left"))


# -- registered queries -------------------------------------------------------

def multi_source_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return concept_events(Extracts(spark, data_dir))


def prepost_event_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepost_features(Extracts(spark, data_dir))


def confirmed_genital_infection_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return confirmed_genital_infection(Extracts(spark, data_dir))


def flu_vaccine_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return flu_vaccine_events(Extracts(spark, data_dir))


def non_diabetes_med_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return med_features(Extracts(spark, data_dir))


def hospital_admission_lookback_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return admission_lookback(Extracts(spark, data_dir))


def next_emergency_admission_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_emergency(Extracts(spark, data_dir))


def comorbidity_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return comorbidity_wide(Extracts(spark, data_dir))
