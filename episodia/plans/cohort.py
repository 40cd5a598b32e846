"""The diabetes cohort: who is in it, when diabetes started, which type, and a profile.

Steps:

1. Acceptable patients with a usable diabetes code and no exclusion code.
2. Their usable diabetes prescriptions, split into tablets and insulin.
3. Diagnosis date as the earliest of first code, first high HbA1c, first
   tablet and first insulin, also computed ignoring the year of birth.
4. Type 1 / type 2 / unclassifiable from insulin, code counts, age at
   diagnosis and current tablets, reconciling the diagnosis date with the
   one that leaves out codes of the birth year; patients whose type or date
   hangs on those codes can be listed for review.
5. Profile: demographics, record end, death, linkage, ethnicity, area
   deprivation score.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia.functions.dates import within_record, years_between
from episodia.operators.categories import modal_category, recode
from episodia.operators.codes import newest_version, numeric_codes
from episodia.plans.biomarkers import clean_series
from episodia.plans.codes import practice_codes, valid_matches
from episodia.plans.patients import acceptable_patients, estimated_birth_date, registration, valid_date_lookup
from episodia.plans.prescriptions import CLASS_FLAGS, diabetes_issues
from episodia.sources import Extracts
from episodia.sources.checks import assert_unique

HIGH_HBA1C = 47.5
DIAG_SOURCES = ["first_code", "first_hba1c", "first_tablet", "first_insulin"]
# The same sources as the reconciled diagnosis names them.
FINAL_SOURCES = ["dm_diag_dmcodedate", "dm_diag_hba1cdate", "dm_diag_ohadate", "dm_diag_insdate"]
YOUNG_ONSET = 35
FAMILY_HISTORY_TYPE = 4
NEAR_REGISTRATION_DAYS = 91
MAX_SHARED_HES_LINKS = 20
NOT_STATED_ETHNICITY = 5
# Hospital ethnicity codes mapped to the five-group practice categories.
HES_TO_5CAT = {1: 0, 2: 2, 3: 2, 4: 2, 5: 1, 6: 1, 7: 1, 8: 1, 9: 3, 11: 3, 10: 4}
# The same codes mapped to the 16 groups, and to the groups of the risk models.
HES_TO_16CAT = {1: 1, 2: 12, 3: 13, 4: 14, 5: 8, 6: 9, 7: 10, 8: 11, 9: 15, 10: 7, 11: 16}
HES_TO_RISK_GROUP = {1: 1, 2: 6, 3: 7, 4: 9, 5: 2, 6: 3, 7: 4, 8: 5, 9: 8, 10: 9, 11: 9}
NOT_STATED_16CAT = 17
NOT_STATED_RISK_GROUP = 0


# -- ethnicity and deprivation -------------------------------------------------

def linked(x: Extracts, *columns: str | Column) -> DataFrame:
    """``columns`` of the hospital linkage, dealt out by patient and never sent whole through the driver."""
    return x.by_patient(x.table("linkage").select("patid", *columns)).hint("merge")


def all_patients(x: Extracts) -> DataFrame:
    """Every patient once, dealt out as written tables are."""
    return x.by_patient(x.table("patient").select("patid").filter(F.col("patid").isNotNull())).distinct()


def ethnicity_modal(x: Extracts) -> DataFrame:
    """Most frequent practice ethnicity category per patient (not-stated codes ignored)."""
    def build():
        codes = (numeric_codes(newest_version(x.table("codelist"), ["ethnicity_5cat"]))
                        .select(F.col("code_id").alias("medcodeid"), F.col("category").cast("int").alias("cat"))
                 .distinct())  # a code may be listed twice, apart from white space
        listed = x.table("observation").join(codes.select("medcodeid"), "medcodeid", "left_semi")
        records = (x.by_patient(listed).distinct().join(codes, "medcodeid")
                   .filter(F.col("cat").isNotNull() & (F.col("cat") != NOT_STATED_ETHNICITY)))
        return modal_category(records, "patid", "cat", "obsdate", "gp_5cat_ethnicity")
    return x.derived("ethnicity_modal", build)


def ethnicity_table(x: Extracts) -> DataFrame:
    """Written table of one ethnicity category per patient: practice codes first, the hospital record otherwise."""
    def build():
        hes = linked(x, recode("gen_ethnicity", HES_TO_5CAT).alias("_hes"))
        return (all_patients(x).join(ethnicity_modal(x), "patid", "left").join(hes, "patid", "left")
                .select("patid", F.coalesce("gp_5cat_ethnicity", "_hes").cast("int").alias("ethnicity_5cat")))
    return x.stored("ethnicity_table", build, sort_by=["patid"])


def ethnicity_groups(x: Extracts) -> DataFrame:
    """Written table of the 16-group category and the risk models' group per patient: practice codes first, then the hospital record."""
    def build():
        listed = numeric_codes(newest_version(x.lookup("codelist"), ["ethnicity_16cat"])).select(
            F.col("code_id").alias("medcodeid"), F.col("category").try_cast("int").alias("cat"))
        groups = {"ethnicity_16cat": (listed, NOT_STATED_16CAT, HES_TO_16CAT),
                  "ethnicity_qrisk2": (x.lookup("ethnicity_qrisk2").select("medcodeid", F.col("category").alias("cat")),
                                       NOT_STATED_RISK_GROUP, HES_TO_RISK_GROUP)}
        codes = reduce(DataFrame.union, [c.select("medcodeid") for c, _, _ in groups.values()]).distinct()
        records = x.by_patient(x.table("observation").join(codes, "medcodeid", "left_semi")).distinct()
        out = all_patients(x).join(linked(x, "gen_ethnicity"), "patid", "left")
        # The joins below add one row per patient at most, so patients stay unique if they are here.
        assert_unique(out, ["patid"], "ethnicity_groups")
        for name, (categories, not_stated, from_hospital) in groups.items():
            stated = categories.filter(F.col("cat") != not_stated).distinct()
            modal = modal_category(records.join(stated, "medcodeid"), "patid", "cat", "obsdate", "_modal")
            out = out.join(modal, "patid", "left").withColumn(
                name, F.coalesce("_modal", recode("gen_ethnicity", from_hospital)).cast("int")).drop("_modal")
        return out.drop("gen_ethnicity")
    return x.stored("ethnicity_groups", build, sort_by=["patid"])


def townsend_score(x: Extracts) -> DataFrame:
    """Median area deprivation score of each linked patient's deprivation decile (3 d.p., half-even)."""
    def build():
        medians = (x.lookup("area").filter(F.col("imd2015_10").isNotNull() & F.col("tds_2011").isNotNull())
                   .groupBy("imd2015_10").agg(F.bround(F.median("tds_2011"), 3).alias("tds_2011")))
        return (x.table("linkage").select("patid", "imd2015_10")
                # One row per deprivation decile: at most ten rows.
                .join(F.broadcast(medians), "imd2015_10")
                .select("patid", "imd2015_10", "tds_2011"))
    return x.derived("townsend", build)


# -- cohort membership ----------------------------------------------------------

def diabetes_code_cohort(x: Extracts) -> DataFrame:
    """Acceptable patients with a usable diabetes code and no exclusion code at any date."""
    def build():
        included = valid_matches(x, ["diabetes"]).select("patid").distinct()
        excl_codes = (numeric_codes(newest_version(x.table("codelist"), ["exclusion_diabetes"]))
                             .select(F.col("code_id").alias("medcodeid")).distinct())
        excluded = x.by_patient(x.table("observation").select("patid", "medcodeid").join(excl_codes, "medcodeid").select("patid"))
        return (acceptable_patients(x).join(included, "patid", "left_semi")
                .join(excluded, "patid", "left_anti"))
    return x.stored("diabetes_code_cohort", build, sort_by=["patid"])


def clean_diabetes_scripts(x: Extracts) -> DataFrame:
    """Usable diabetes prescriptions of cohort patients with class flags and kind."""
    def build():
        products = x.lookup("product_lookup").select("prodcodeid", "drug_substance1", "drug_substance2", *CLASS_FLAGS)
        vd = valid_date_lookup(x).select("patid", "min_dob", "end_date")
        return (diabetes_issues(x).join(diabetes_code_cohort(x), "patid", "left_semi")
                .join(vd, "patid").filter(within_record("issuedate"))
                .join(products, "prodcodeid")
                .select("issueid", "patid", F.col("issuedate").alias("date"), "prodcodeid", "drug_substance1",
                        "drug_substance2", *CLASS_FLAGS,
                        F.when(F.col("ins") == 1, "insulin").otherwise("tablet").alias("kind")))
    return x.stored("clean_diabetes_scripts", build, sort_by=["patid", "date"])


def _diag_events(x: Extracts) -> DataFrame:
    """(patid, source, date) of every diagnosis-date candidate of cohort patients."""
    cohort = diabetes_code_cohort(x)
    codes = (valid_matches(x, ["diabetes"]).filter(F.col("obstypeid") != FAMILY_HISTORY_TYPE)
             .select("patid", F.lit("first_code").alias("source"), F.col("obsdate").alias("date")))
    hba1c = (clean_series(x).filter((F.col("biomarker") == "hba1c") & (F.col("testvalue") > HIGH_HBA1C))
             .select("patid", F.lit("first_hba1c").alias("source"), "date"))
    scripts = clean_diabetes_scripts(x).select(
        "patid", F.when(F.col("kind") == "tablet", "first_tablet").otherwise("first_insulin").alias("source"), "date")
    return reduce(DataFrame.unionByName, [codes, hba1c, scripts]).join(cohort, "patid", "left_semi")


def earliest_diagnosis(x: Extracts) -> DataFrame:
    """Written table per cohort patient: first date per source, earliest overall, earliest after the birth year, age."""
    def build():
        ev = _diag_events(x).join(registration(x).select("patid", "yob"), "patid", "left")
        after_yob = F.year("date") > F.col("yob")
        firsts = ev.groupBy("patid").agg(
            *[F.min(F.when(F.col("source") == s, F.col("date"))).alias(s) for s in DIAG_SOURCES],
            *[F.min(F.when((F.col("source") == s) & after_yob, F.col("date"))).alias(f"_{s}_post") for s in DIAG_SOURCES])
        dob = estimated_birth_date(x).select("patid", "dob")
        return (diabetes_code_cohort(x).join(firsts, "patid", "left").join(dob, "patid", "left")
                .withColumns({
                    "dm_diag_date_all": F.least(*[F.col(s) for s in DIAG_SOURCES]),
                    "dm_diag_date_all_post_yob": F.least(*[F.col(f"_{s}_post") for s in DIAG_SOURCES]),
                })
                .select("patid", *DIAG_SOURCES, "dm_diag_date_all", "dm_diag_date_all_post_yob",
                        F.col("_first_code_post").alias("first_code_post_yob"),
                        years_between("dm_diag_date_all", "dob").alias("dm_diag_age_all"), "dob"))
    return x.stored("earliest_diagnosis", build, sort_by=["patid"])


def insulin_and_current_tablet(x: Extracts) -> DataFrame:
    """Insulin within a year of diagnosis; tablets in the last half year of record."""
    def build():
        latest_tablet = (clean_diabetes_scripts(x).filter(F.col("kind") == "tablet")
                         .groupBy("patid").agg(F.max("date").alias("_latest_tablet")))
        end = valid_date_lookup(x).select("patid", "end_date")
        return (earliest_diagnosis(x).join(latest_tablet, "patid", "left").join(end, "patid", "left")
                .select("patid", F.when(within_year_of("dm_diag_date_all"), F.lit(1)).alias("ins_in_1_year"),
                        F.when(years_between("end_date", "_latest_tablet") <= 0.5, F.lit(1)).alias("current_oha")))
    return x.derived("insulin_current_tablet", build)


def within_year_of(diagnosis: str) -> Column:
    """Whether insulin began before the date in column ``diagnosis`` or up to a year after it."""
    return years_between("first_insulin", diagnosis) <= 1


def typed_code_counts(x: Extracts) -> DataFrame:
    """Records of each cohort patient with a code for type 1 and for type 2, dated or not."""
    codes = practice_codes(x).filter((F.col("list_name") == "diabetes") & F.col("category").isin("type 1", "type 2")).select(
        "medcodeid", "category")
    records = (x.by_patient(x.table("observation").join(codes, "medcodeid", "left_semi"))
               .join(diabetes_code_cohort(x), "patid", "left_semi").distinct())
    return records.join(codes, "medcodeid").groupBy("patid").agg(
        F.count_if(F.col("category") == "type 1").alias("type1_code_count"),
        F.count_if(F.col("category") == "type 2").alias("type2_code_count"))


def type_by(diagnosis: str) -> Column:
    """Type of diabetes if it was diagnosed on the date in column ``diagnosis``.

    Type 1 needs insulin.  Codes decide where there are any for either type; otherwise it takes a start before the age of
    35 with insulin soon after, or before registration and without tablets since.  Unknown dates count against type 1.
    """
    type_1, type_2 = F.col("type1_code_count"), F.col("type2_code_count")
    by_codes = (type_1 > 0) & (type_1 >= 2 * type_2)
    long_on_insulin = (F.col(diagnosis) < F.col("regstartdate")) & F.col("current_oha").isNull()
    by_course = (type_1 + type_2 == 0) & (years_between(diagnosis, "dob") < YOUNG_ONSET) & (
        within_year_of(diagnosis) | long_on_insulin)
    return F.when(F.col("first_insulin").isNotNull() & (by_codes | by_course), "type 1").otherwise("type 2")


def type_assessment(x: Extracts) -> DataFrame:
    """The two diagnosis dates of each cohort patient, the type by each, and the ``problem`` between them.

    ``d1`` is the earliest date of any source.  ``d2`` leaves out codes of the birth year, which often stand for an unknown
    date.  Problems: ``type_differs``, and for type 2 ``birth_year_diagnosis`` or ``no_later_date`` by ``d2``.
    """
    def build():
        rows = (earliest_diagnosis(x).join(registration(x).select("patid", "regstartdate", "yob"), "patid", "left")
                .join(typed_code_counts(x), "patid", "left")
                .join(insulin_and_current_tablet(x).select("patid", "current_oha"), "patid", "left")
                .fillna(0, subset=["type1_code_count", "type2_code_count"])
                .withColumns({"d1": F.col("dm_diag_date_all"), "d2": F.least("first_code_post_yob", *DIAG_SOURCES[1:])}))
        problem = (F.when(F.col("type_d1") != F.col("type_d2"), "type_differs")
                   .when((F.col("type_d2") == "type 2") & F.col("d2").isNull(), "no_later_date")
                   .when((F.col("type_d2") == "type 2") & (F.year("d2") == F.col("yob")), "birth_year_diagnosis"))
        return rows.withColumns({"type_d1": type_by("d1"), "type_d2": type_by("d2")}).withColumn("problem", problem)
    return x.stored("type_assessment", build, sort_by=["patid"])


def diabetes_type(x: Extracts) -> DataFrame:
    """Final type and diagnosis of each cohort patient, with the source dates.

    Patients typed differently by the two dates are unclassifiable.  Type 2 patients take the date without codes of the
    birth year, and are left out if there is none or if it lies in that year.  ``dm_diag_date`` and ``dm_diag_age`` are null
    for diagnoses of the first weeks after registration, when old ones are entered.
    """
    rows = type_assessment(x).filter(F.coalesce("problem", F.lit("type_differs")) == "type_differs")
    kind = F.when(F.col("problem").isNull(), F.col("type_d1")).otherwise("unclassifiable")
    late = F.col("diabetes_type") == "type 2"
    rows = rows.withColumn("diabetes_type", kind).withColumns({
        "dm_diag_date_all": F.when(late, F.col("d2")).otherwise(F.col("d1")),
        "dm_diag_dmcodedate": F.when(late, F.col("first_code_post_yob")).otherwise(F.col("first_code")),
        "dm_diag_hba1cdate": F.col("first_hba1c"), "dm_diag_ohadate": F.col("first_tablet"),
        "dm_diag_insdate": F.col("first_insulin")})
    rows = rows.withColumns({"dm_diag_age_all": years_between("dm_diag_date_all", "dob"), "dm_diag_flag": near_registration()})
    masked = {c: F.when(~F.coalesce("dm_diag_flag", F.lit(False)), F.col(f"{c}_all")) for c in ("dm_diag_date", "dm_diag_age")}
    flags = {"dm_diag_before_reg": F.col("dm_diag_date_all") < F.col("regstartdate"),
             "ins_in_1_year": within_year_of("dm_diag_date_all"), "has_insulin": F.col("first_insulin").isNotNull(),
             "current_oha": F.col("current_oha") == 1}
    return rows.select(
        "patid", "diabetes_type", *FINAL_SOURCES, "dm_diag_date_all", diagnosis_source(FINAL_SOURCES).alias("dm_diag_codetype"),
        "dm_diag_flag", "dm_diag_age_all", *[c.alias(name) for name, c in masked.items()], "type1_code_count",
        "type2_code_count", *[F.coalesce(c, F.lit(False)).cast("int").alias(name) for name, c in flags.items()])


# -- profile ---------------------------------------------------------------------

def diagnosis_source(sources: list[str]) -> Column:
    """Number of the first column of ``sources`` whose date is the diagnosis date."""
    return F.coalesce(*[F.when(F.col(s) == F.col("dm_diag_date_all"), F.lit(i + 1))
                        for i, s in enumerate(sources)]).cast("int")


def near_registration() -> Column:
    """Whether diagnosis falls into the first weeks of registration, when old diagnoses are often entered."""
    return ((F.col("dm_diag_date_all") >= F.col("regstartdate"))
            & (F.datediff("dm_diag_date_all", "regstartdate") < NEAR_REGISTRATION_DAYS))


def cohort_profile(x: Extracts) -> DataFrame:
    """Demographics, record end, death, linkage eligibility and diagnosis source per cohort patient."""
    def build():
        reg = registration(x).select("patid", "gender", "yob", "pracid", "regstartdate")
        region = F.broadcast(x.lookup("practice").select("pracid", "region"))
        vd = valid_date_lookup(x).select("patid", "end_date", "death_date")
        link = linked(x, F.lit(1).alias("_linked"), "n_patid_hes")
        diag = earliest_diagnosis(x)
        return (diabetes_code_cohort(x).join(reg, "patid", "left").join(region, "pracid", "left")
                .join(vd, "patid", "left").join(link, "patid", "left").join(diag, "patid", "left")
                .select("patid", "gender", "yob", "pracid", "region", "regstartdate", "end_date", "death_date",
                        F.when(F.col("_linked").isNotNull() & (F.col("n_patid_hes") <= MAX_SHARED_HES_LINKS), 1)
                        .otherwise(0).cast("int").alias("with_hes"),
                        diagnosis_source(DIAG_SOURCES).alias("diag_source"), near_registration().alias("dm_diag_flag")))
    return x.derived("cohort_profile", build)


def t1t2_cohort(x: Extracts) -> DataFrame:
    """Written cohort table: type, diagnosis with its source dates, demographics, record end, death, linkage, ethnicity, deprivation."""
    def build():
        # Source and flag of the profile belong to the first diagnosis date, not to the one that fits the patient's type.
        profile = cohort_profile(x).drop("diag_source", "dm_diag_flag")
        dob = estimated_birth_date(x).select("patid", "dob")
        return (diabetes_type(x).join(profile, "patid").join(dob, "patid", "left")
                .join(ethnicity_table(x), "patid", "left").join(ethnicity_groups(x), "patid", "left")
                .join(x.by_patient(townsend_score(x).select("patid", "imd2015_10", "tds_2011")).hint("merge"), "patid", "left"))
    return assert_unique(x.stored("t1t2_cohort", build, sort_by=["patid"]), ["patid"], "t1t2_cohort")


# -- registered queries -------------------------------------------------------

def ethnicity_modal_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ethnicity_modal(Extracts(spark, data_dir))


def ethnicity_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ethnicity_groups(Extracts(spark, data_dir))


def ethnicity_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return assert_unique(ethnicity_table(Extracts(spark, data_dir)), ["patid"], "ethnicity_table")


def townsend_area_score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return townsend_score(Extracts(spark, data_dir))


def diabetes_code_cohort_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return assert_unique(diabetes_code_cohort(Extracts(spark, data_dir)), ["patid"], "diabetes_code_cohort")


def clean_diabetes_scripts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_diabetes_scripts(Extracts(spark, data_dir))


def earliest_diagnosis_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return earliest_diagnosis(Extracts(spark, data_dir)).select(
        "patid", *DIAG_SOURCES, "dm_diag_date_all", "dm_diag_date_all_post_yob", "dm_diag_age_all")


def insulin_and_current_tablet_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return insulin_and_current_tablet(Extracts(spark, data_dir)).select("patid", "ins_in_1_year", "current_oha")


def diabetes_type_classification_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return diabetes_type(Extracts(spark, data_dir))


def diabetes_type_exceptions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose type hangs on codes of their birth year, or whose type 2 diagnosis cannot be dated after it."""
    return type_assessment(Extracts(spark, data_dir)).filter(F.col("problem").isNotNull()).select(
        "patid", "problem", "type_d1", "type_d2", "d1", "d2")


def reconciled_diagnosis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return diabetes_type(Extracts(spark, data_dir)).select(
        "patid", "diabetes_type", *FINAL_SOURCES, "dm_diag_date_all", "dm_diag_codetype", "dm_diag_flag", "dm_diag_age_all",
        "dm_diag_date", "dm_diag_age")


def cohort_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_profile(Extracts(spark, data_dir))


def t1t2_cohort_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return t1t2_cohort(Extracts(spark, data_dir))
