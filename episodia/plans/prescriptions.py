"""Diabetes prescriptions to script-days, class episodes and combination periods.

Flow (every step keyed by patient):

1. ``drug_issue`` rows of diabetes products, exact repeats removed.
2. Each product split into its substances, each substance given its class
   (fixed lookups, broadcast after a size check).
3. One row per patient, date and class with mean positive quantity, dose
   and duration, coverage and the day's substances; only usable dates.
4. Episode start/stop flags by a 183-day gap, class episodes, the wide
   per-date matrix, the per-date state and the combination periods.

The script-day table, the class episodes and the combination periods are
written to the working folder and read back, so later jobs and restarts
start from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from episodia import CLASSES
from episodia.functions.dates import within_record
from episodia.operators.combos import build_combo_episodes, describe_transitions
from episodia.operators.episodes import build_episodes, days_covered, flag_episode_bounds, number_episodes
from episodia.operators.state import reconstruct_state, widen_script_days
from episodia.plans.patients import registration, valid_date_lookup
from episodia.sources import Extracts

GAP_DAYS = 183
CLASS_FLAGS = [k.lower() for k in CLASSES]


def product_substances(x: Extracts) -> DataFrame:
    """One row per product and non-null substance slot with the substance's class (or null)."""
    def build():
        products = x.lookup("product_lookup")
        slots = products.select(
            "prodcodeid",
            F.explode(F.array(
                F.struct(F.lit(1).alias("slot"), F.col("drug_substance1").alias("drugsubstance")),
                F.struct(F.lit(2).alias("slot"), F.col("drug_substance2").alias("drugsubstance")),
            )).alias("s"))
        slots = slots.select("prodcodeid", "s.slot", "s.drugsubstance").filter(F.col("drugsubstance").isNotNull())
        classes = x.lookup("substance_class").select("drugsubstance", "drugclass")
        return slots.join(classes, "drugsubstance", "left").select("prodcodeid", "slot", "drugsubstance", "drugclass")
    return x.derived("product_substances", build)


def diabetes_issues(x: Extracts) -> DataFrame:
    """Distinct ``drug_issue`` rows of products in the product lookup."""
    def build():
        products = x.lookup("product_lookup").select("prodcodeid")
        return x.by_patient(x.table("drug_issue").join(products, "prodcodeid", "left_semi")).distinct()
    return x.derived("diabetes_issues", build)


def _positive(c: str):
    return F.when(F.col(c) > 0, F.col(c).cast("double"))


def _script_days(x: Extracts, all_issues: Observation, by_kind: Observation) -> DataFrame:
    classified = (product_substances(x).filter(F.col("drugclass").isNotNull())
                         .select("prodcodeid", "drugsubstance", "drugclass"))
    dose = x.lookup("common_dose").select("dosageid", "daily_dose")
    kind = x.lookup("product_lookup").select("prodcodeid", (F.col("ins") == 1).alias("_ins"))
    issues = diabetes_issues(x).observe(all_issues, F.count(F.lit(1)).alias("n")).join(kind, "prodcodeid").observe(
        by_kind, F.count_if("_ins").alias("insulin"), F.count_if(~F.col("_ins")).alias("tablet")).drop("_ins")
    pairs = (issues.filter(F.col("issuedate").isNotNull())
             .join(classified, "prodcodeid").join(dose, "dosageid", "left"))
    days = (pairs.groupBy("patid", F.col("issuedate").alias("date"), "drugclass")
            .agg(F.avg(_positive("quantity")).alias("quantity"),
                 F.avg(_positive("daily_dose")).alias("daily_dose"),
                 F.avg(_positive("duration")).alias("duration"),
                 F.array_join(F.array_sort(F.collect_set("drugsubstance")), " & ").alias("drugsubstances")))
    # Usability depends only on (patid, date), so the filter is applied to
    # the reduced script-days rather than to every issue row.
    vd = valid_date_lookup(x).select("patid", "min_dob", "end_date")
    days = (days.join(vd, "patid").filter(within_record("date")).drop("min_dob", "end_date")
            .withColumn("coverage", F.when(F.col("quantity").isNotNull() & F.col("daily_dose").isNotNull(),
                                           F.col("quantity") / F.col("daily_dose"))
                        .otherwise(F.col("duration"))))
    return flag_episode_bounds(days, "patid", "drugclass", "date", GAP_DAYS)


def script_days(x: Extracts) -> DataFrame:
    """Written script-day table: one row per patient, date and class, with episode flags.

    While it is written, issues are counted before they meet their products,
    and again as tablets and as insulin.  A product listed twice or of
    unknown kind makes the counts differ, which stops the job.
    """
    all_issues, by_kind = Observation("diabetes_issues"), Observation("issues_by_kind")
    built = []

    def build():
        built.append(True)
        return _script_days(x, all_issues, by_kind)

    table = x.stored("script_days", build, sort_by=["patid", "date"])
    if built and sum(by_kind.get.values()) != all_issues.get["n"]:
        raise AssertionError(f"{all_issues.get['n']} issues of diabetes products, but by kind {by_kind.get}")
    return table


def class_episodes(x: Extracts) -> DataFrame:
    """Written per-class episode table with order, instance and line of therapy."""
    return x.stored("class_episodes", lambda: number_episodes(build_episodes(script_days(x))),
                    sort_by=["patid", "dstartdate"])


def coverage_ends(x: Extracts) -> DataFrame:
    """Class episodes extended by the supply of their last prescription, with the substances they started on.

    ``dstopdatepluscov`` is null where the last prescription's coverage is unknown.
    """
    key = ["patid", "drugclass"]
    days = script_days(x)
    starts = days.filter("dstart").select(*key, F.col("date").alias("dstartdate"), "drugsubstances")
    stops = days.filter("dstop").select(*key, F.col("date").alias("dstopdate"), F.round("coverage").cast("int").alias("_days"))
    end = F.date_add("dstopdate", F.col("_days"))
    return (class_episodes(x).join(starts, [*key, "dstartdate"], "left").join(stops, [*key, "dstopdate"], "left")
            .select(*key, "dstartdate", "dstopdate", end.alias("dstopdatepluscov"), "timeondrug",
                    F.datediff(end, "dstartdate").alias("timeondrugpluscov"), "drugsubstances"))


def episode_days_covered(x: Extracts) -> DataFrame:
    """Adherence per class episode: days that the prescribed supply covers, their share, and the longest gap."""
    return days_covered(script_days(x)).select(
        "patid", "drugclass", "dstartdate", "timeondrug", "covered_days",
        F.try_divide("covered_days", "timeondrug").alias("covered_share"), "longest_gap", "n_unknown")


def prescribing_trends(x: Extracts) -> DataFrame:
    """Patients on each class, their share of all treated patients, and new starts, per year and region.

    Patients whose practice has no region form a group of their own.
    """
    years = script_days(x).select("patid", "drugclass", F.year("date").alias("year")).distinct()
    first = F.min("year").over(Window.partitionBy("patid", "drugclass"))
    # One row per patient and year with the classes taken, at most nine; the entry without a class counts the patient once.
    taken = (years.withColumn("is_new", (F.col("year") == first).cast("int")).groupBy("patid", "year")
             .agg(F.collect_list(F.struct("drugclass", "is_new")).alias("classes")))
    anyone = F.array(F.struct(F.lit(None).cast("string").alias("drugclass"), F.lit(0).alias("is_new")))
    regions = (registration(x).select("patid", "pracid").join(F.broadcast(x.lookup("practice").select("pracid", "region")), "pracid", "left")
               .select("patid", "region"))
    counts = (taken.join(regions, "patid", "left")
              .select("year", "region", F.explode(F.concat(anyone, "classes")).alias("c"))
              .groupBy("year", "region", "c.drugclass")
              .agg(F.count(F.lit(1)).alias("n_patients"), F.sum("c.is_new").alias("n_starts")))
    treated = F.max(F.when(F.col("drugclass").isNull(), F.col("n_patients"))).over(Window.partitionBy("year", "region"))
    return (counts.withColumn("n_treated", treated).filter(F.col("drugclass").isNotNull())
            .select("year", "region", "drugclass", "n_patients", "n_treated",
                    (F.col("n_patients") / F.col("n_treated")).alias("share"), "n_starts"))


def script_day_matrix(x: Extracts) -> DataFrame:
    return x.derived("script_day_matrix",
                     lambda: widen_script_days(script_days(x), CLASSES))


def drug_state(x: Extracts) -> DataFrame:
    """What each patient is on at every prescription date."""
    def build():
        wide = widen_script_days(script_days(x), CLASSES, values=())
        return reconstruct_state(wide, CLASSES)
    return x.stored("drug_state", build, sort_by=["patid", "date"])


def combo_periods(x: Extracts) -> DataFrame:
    """Written combination periods with their transitions."""
    def build():
        return describe_transitions(build_combo_episodes(drug_state(x), CLASSES, gap_days=GAP_DAYS), CLASSES)
    return x.stored("combo_periods", build, sort_by=["patid", "dcstartdate"])


# -- registered queries -------------------------------------------------------

def product_substance_classes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products split into substances with each substance's drug class."""
    return product_substances(Extracts(spark, data_dir))


def unmatched_substance_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substances without a drug class, with the products and prescriptions carrying them."""
    x = Extracts(spark, data_dir)
    unmatched = product_substances(x).filter(F.col("drugclass").isNull()).select("drugsubstance", "prodcodeid").distinct()
    pairs = (unmatched)
    products = pairs.groupBy("drugsubstance").agg(F.count_distinct("prodcodeid").alias("n_products"))
    # Count distinct issue rows per product first, then attach substances.
    per_product = (x.table("drug_issue").join(pairs.select("prodcodeid").distinct(), "prodcodeid", "left_semi")
                   .distinct().groupBy("prodcodeid").agg(F.count(F.lit(1)).alias("n")))
    scripts = (pairs.join(per_product, "prodcodeid", "left").groupBy("drugsubstance")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_scripts")))
    return products.join(scripts, "drugsubstance").select(
        "drugsubstance", F.col("n_products").cast("long"), "n_scripts")


def script_day_collapse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return script_days(Extracts(spark, data_dir)).select(
        "patid", "date", "drugclass", "quantity", "daily_dose", "duration", "coverage", "drugsubstances")


def episode_bound_flags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return script_days(Extracts(spark, data_dir)).select(
        "patid", "date", "drugclass", "dstart", "dstop", "numpxdate", "numstart", "numstop")


def drug_class_episodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_episodes(Extracts(spark, data_dir)).select(
        "patid", "drugclass", "dstartdate", "dstopdate", "timeondrug", "drugorder", "druginstance",
        "drugline_all")


def episode_coverage_ends_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_ends(Extracts(spark, data_dir))


def episode_days_covered_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return episode_days_covered(Extracts(spark, data_dir))


def prescribing_trends_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return prescribing_trends(Extracts(spark, data_dir))


def script_day_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return script_day_matrix(Extracts(spark, data_dir))


def drug_state_by_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_state(Extracts(spark, data_dir)).select(
        "patid", "date", *[f"on_{k}" for k in CLASS_FLAGS], "numdrugs", "drugcombo",
        "ins_startdate", "ins_stopdate", "timetolastpx")


def combo_episodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return combo_periods(Extracts(spark, data_dir)).select(
        "patid", "drugcombo", "numdrugs", "dcstartdate", "dcstopdate", "drugcomboorder", "nextdcdate",
        "timetochange", "timetoaddrem", "timeprevcombo")


def combo_transitions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return combo_periods(Extracts(spark, data_dir)).select(
        "patid", "dcstartdate", "add", "adddrug", "rem", "remdrug", "nextadd", "nextadddrug", "nextrem",
        "nextremdrug", "swap", "nextswap", "drugchange", "nextdrugchange", "multi_drug_start")


def episode_counts_by_class_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes, first instances and patients per class and line of therapy."""
    return (class_episodes(Extracts(spark, data_dir))
            .groupBy("drugclass", "drugline_all")
            .agg(F.count(F.lit(1)).alias("n_episodes"),
                 F.count(F.when(F.col("druginstance") == 1, 1)).alias("n_first_instances"),
                 F.count_distinct("patid").alias("n_patients")))
