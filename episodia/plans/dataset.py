"""The analysis dataset: first episodes of linked type 2 patients with every feature table.

Every feature table is keyed by (patid, dstartdate, drugclass) and holds at
most one row per episode, so the star merge never changes the row count;
``druginstance`` is carried but not used as a join key.  Outputs that leave
the pipeline (the period extract and the dated export) are published into
new attempt folders, see ``sources.publish``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia import CLASSES
from episodia.functions.dates import years_between
from episodia.operators.scores import RangeRule, gate, score
from episodia.plans.biomarkers import baseline_picks, baseline_wide, egfr_series, episode_context, response_wide
from episodia.plans.cohort import (clean_diabetes_scripts, diabetes_code_cohort, earliest_diagnosis, ethnicity_groups,
                                   t1t2_cohort)
from episodia.plans.events import MED_LISTS, comorbidity_wide, med_features
from episodia.plans.kidney import confirmed_runs, stage_at_start, stage_runs
from episodia.plans.outcomes import death_causes, discontinuation
from episodia.plans.patients import estimated_birth_date, registration
from episodia.plans.prescriptions import class_episodes, drug_state
from episodia.plans.smoking import graded_category, latest_category
from episodia.session import work_dir
from episodia.sources import Extracts
from episodia.sources.publish import export

EP = ["patid", "dstartdate", "drugclass"]
MIN_DAYS_AFTER_REGISTRATION = 91
SPLIT_PATID = 2_000_000_000_000
# Diabetes duration bands (years): <=1, <4, <7, <11, more.
DURATION_BANDS = [(1, True), (4, False), (7, False), (11, False)]


def run_stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d")


def export_root(x: Extracts) -> str:
    return f"{work_dir(x.spark).rstrip('/')}/exports-{x.key}"


def first_instance_episodes(x: Extracts) -> DataFrame:
    """First episode of each class starting more than 91 days after registration, with age at start."""
    def build():
        reg = registration(x).select("patid", "regstartdate")
        dob = estimated_birth_date(x).select("patid", "dob")
        return (class_episodes(x).filter(F.col("druginstance") == 1)
                .join(reg, "patid")
                .filter(F.datediff("dstartdate", "regstartdate") > MIN_DAYS_AFTER_REGISTRATION)
                .join(dob, "patid", "left")
                .select("patid", "drugclass", "dstartdate", "dstopdate", "timeondrug", "drugline_all",
                        years_between("dstartdate", "dob").alias("age_at_start")))
    return x.derived("first_instance_episodes", build)


def analysis_cohort_episodes(x: Extracts) -> DataFrame:
    """Episodes of linked type 2 patients with their combination context.

    Diagnosis date and age are nulled when diagnosis falls within 91 days
    after registration (likely a registration artefact), and the line of
    therapy is nulled when diabetes was diagnosed before registration.
    """
    def build():
        cohort = (t1t2_cohort(x).filter((F.col("diabetes_type") == "type 2") & (F.col("with_hes") == 1))
                  .select("patid", "dm_diag_date_all", "dm_diag_age_all", "dm_diag_flag", "dm_diag_before_reg",
                          "gender", "ethnicity_5cat", "tds_2011", "imd2015_10", "regstartdate", "dob"))
        flagged = F.coalesce(F.col("dm_diag_flag"), F.lit(False))
        return (episode_context(x).join(cohort, "patid")
                .withColumns({
                    "dm_diag_date_all": F.when(~flagged, F.col("dm_diag_date_all")),
                    "dm_diag_age_all": F.when(~flagged, F.col("dm_diag_age_all")),
                    "drugline_all": F.when(F.coalesce(F.col("dm_diag_before_reg"), F.lit(0)) != 1,
                                           F.col("drugline_all")),
                }))
    return x.derived("analysis_cohort_episodes", build)


def med_wide(x: Extracts) -> DataFrame:
    aggs = []
    for m in MED_LISTS:
        is_m = F.col("med_list") == m
        aggs += [F.max(F.when(is_m, F.col("first_before"))).alias(f"predrug_earliest_{m}"),
                 F.max(F.when(is_m, F.col("last_before"))).alias(f"predrug_latest_{m}"),
                 F.max(F.when(is_m, F.col("first_after"))).alias(f"postdrug_first_{m}")]
    return med_features(x).groupBy(*EP).agg(*aggs)


def risk_model_inputs(x: Extracts) -> DataFrame:
    """Cholesterol/HDL ratio, sex text, diabetes duration band and advanced kidney disease flag."""
    def build():
        pre = (baseline_picks(x).filter(F.col("biomarker").isin("totalcholesterol", "hdl"))
               .groupBy(*EP).agg(
                   F.max(F.when(F.col("biomarker") == "totalcholesterol", F.col("value"))).alias("_tc"),
                   F.max(F.when(F.col("biomarker") == "hdl", F.col("value"))).alias("_hdl")))
        diag = earliest_diagnosis(x).select("patid", "dm_diag_date_all")
        sex = registration(x).select("patid", F.when(F.col("gender") == 1, "male")
                                     .when(F.col("gender") == 2, "female").alias("sex"))
        ckd = stage_at_start(x).select(*EP, "preckdstage")
        years = years_between("dstartdate", "dm_diag_date_all")
        band = F.when(years.isNull(), F.lit(None))
        for i, (limit, inclusive) in enumerate(DURATION_BANDS):
            band = band.when(years <= limit if inclusive else years < limit, F.lit(i))
        band = band.otherwise(F.lit(len(DURATION_BANDS)))
        return (first_instance_episodes(x).select(*EP)
                .join(pre, EP, "left").join(diag, "patid", "left").join(sex, "patid", "left")
                .join(ckd, EP, "left")
                .select("patid", "drugclass", "dstartdate",
                        F.when(F.col("_hdl") != 0, F.try_divide(F.col("_tc"), F.col("_hdl"))).alias("cholhdl_ratio"),
                        "sex", band.cast("int").alias("dm_duration_cat"),
                        F.when(F.col("preckdstage").isin("stage_4", "stage_5"), 1).otherwise(0).cast("int")
                        .alias("ckd45")))
    return x.derived("risk_model_inputs", build)


def first_instance_dataset(x: Extracts) -> DataFrame:
    """Written wide dataset: one row per first episode of linked type 2 patients."""
    def build():
        cohort_eps = analysis_cohort_episodes(x).drop("dstopdate", "timeondrug", "drugline_all")
        base = first_instance_episodes(x).join(cohort_eps, EP)
        # Duration counts from the diagnosis as recorded, also where the date itself is masked.
        recorded = t1t2_cohort(x).select("patid", F.col("dm_diag_date_all").alias("_diagnosed"))
        baseline = baseline_wide(x).drop("druginstance", "timetochange", "timetoaddrem", "multi_drug_start",
                                         "timeprevcombo")
        disc = discontinuation(x).drop("timeondrug", "nextremdrug", "timetolastpx")
        features = [baseline, response_wide(x), comorbidity_wide(x), stage_at_start(x), med_wide(x),
                    latest_category(x), graded_category(x), disc, risk_model_inputs(x)]
        deaths = death_causes(x)
        # The one patient-keyed table joins while rows are still narrow; every
        # later join is on the episode key, so the wide row is never reshuffled.
        merged = base.join(deaths.hint("merge"), "patid", "left").join(recorded, "patid", "left")
        # All of them grow with the patients, so none may pass whole through the driver.
        for f in features:
            merged = merged.join(f.hint("merge"), EP, "left")
        order = (base.columns + [c for f in features for c in f.columns if c not in EP]
                 + [c for c in deaths.columns if c != "patid"])
        return merged.select(*order, years_between("dstartdate", "_diagnosed").alias("dstartdate_dm_dur_all"))
    return x.stored("first_instance_dataset", build, sort_by=EP)


# Blood-pressure medication lists and prior cardiovascular disease concepts used as score inputs.
BP_MED_LISTS = ["ace_inhibitors", "beta_blockers", "calcium_channel_blockers", "thiazide_diuretics"]
CVD_CONCEPTS = ["myocardialinfarction", "angina", "stroke"]
BP_MED_DAYS = 28
# Input ranges the scores are valid for (outside them the score is nulled):
# heart failure: cholesterol/HDL missing or 1-11, HbA1c 40-150, SBP missing or 70-210, age 25-84, BMI >= 20;
# cardiovascular: cholesterol/HDL missing or 1-12, SBP missing or 70-210, age 25-84, BMI >= 20.
HF_GATES = [RangeRule("cholhdl_ratio", 1, 11, True), RangeRule("prehba1c", 40, 150),
            RangeRule("presbp", 70, 210, True), RangeRule("age_at_start", 25, 84), RangeRule("prebmi", 20)]
CVD_GATES = [RangeRule("cholhdl_ratio", 1, 12, True), RangeRule("presbp", 70, 210, True),
             RangeRule("age_at_start", 25, 84), RangeRule("prebmi", 20)]
# Scores computed: (model, horizon in years, score column, linear-predictor column, gates).
SCORES = [("qdiabeteshf", 5, "qdiabeteshf_5yr_score", "qdiabeteshf_lin_predictor", HF_GATES),
          ("qrisk2", 5, "qrisk2_5yr_score", None, CVD_GATES),
          ("qrisk2", 10, "qrisk2_10yr_score", "qrisk2_lin_predictor", CVD_GATES)]


def score_inputs(dataset: DataFrame) -> DataFrame:
    """Prior cardiovascular disease and current blood-pressure medication flags on the dataset rows.

    Blood-pressure medication: issues of the listed classes before start on
    more than one date, the latest no later than 28 days after start.
    """
    earliest = F.least(*[F.col(f"predrug_earliest_{m}") for m in BP_MED_LISTS])
    latest = F.greatest(*[F.col(f"predrug_latest_{m}") for m in BP_MED_LISTS])
    bp = (earliest.isNotNull() & latest.isNotNull() & (F.datediff(latest, "dstartdate") <= BP_MED_DAYS)
          & (earliest != latest))
    cvd = reduce(lambda a, b: a | b, [F.col(f"predrug_{c}") == 1 for c in CVD_CONCEPTS])
    return dataset.withColumns({"bp_meds": F.when(bp, 1).otherwise(0), "cvd": cvd.cast("int"),
                                "type1": F.lit(0), "type2": F.lit(1)})


def risk_scores(x: Extracts, coefficients: DataFrame, baselines: DataFrame) -> DataFrame:
    """Five-year heart-failure and five- and ten-year cardiovascular risk per first episode, range-gated.

    ``coefficients`` and ``baselines`` describe the models by sex (see
    ``operators.scores``); their terms may use any dataset column plus
    ``bp_meds``, ``cvd``, ``type1``, ``type2``, ``ethnicity_qrisk2``,
    ``dstartdate_age`` and ``precholhdl``.  A score is null if a term is.
    """
    groups = ethnicity_groups(x).select("patid", "ethnicity_qrisk2")
    rows = score_inputs(first_instance_dataset(x)).join(groups, "patid", "left").withColumns(
        {"dstartdate_age": F.col("age_at_start"), "precholhdl": F.col("cholhdl_ratio")})
    outputs = []
    for model, years, out, lp, rules in SCORES:
        rows = score(rows, coefficients, baselines, model, years, "sex", out, lp)
        gated = [out] + ([lp] if lp else [])
        rows = gate(rows, gated, rules)
        outputs += gated
    return rows.select(*EP, *outputs)


def cohort_drug_periods(x: Extracts, out_folder: str | None = None, stamp: str | None = None) -> DataFrame:
    """Every class period of cohort patients, published to a run-stamped Parquet folder."""
    rows = (class_episodes(x).join(diabetes_code_cohort(x), "patid", "left_semi")
            .select("patid", "drugclass", "dstartdate", "dstopdate"))
    folder = out_folder or f"{export_root(x)}/cohort_drug_periods/run={stamp or run_stamp()}"
    return export(rows, folder)


def dataset_export(x: Extracts, out_folder: str | None = None, stamp: str | None = None) -> DataFrame:
    """First-episode rows with patid as text, published in two patient-id ranges."""
    rows = first_instance_episodes(x).select(
        F.col("patid").cast("string").alias("patid"),
        F.when(F.col("patid") < SPLIT_PATID, "a").otherwise("b").alias("part"),
        "drugclass", "dstartdate", "dstopdate", "timeondrug", "drugline_all", "age_at_start")
    folder = out_folder or f"{export_root(x)}/dataset_export/run={stamp or run_stamp()}"
    written = export(rows, folder, partition_by=["part"])
    return written.select("patid", "part", "drugclass", "dstartdate", "dstopdate", "timeondrug", "drugline_all",
                          "age_at_start")


def qa_invariant_counts(x: Extracts) -> DataFrame:
    """Row counts and invariants of the episode and kidney jobs, one row per check."""
    scripts = clean_diabetes_scripts(x)
    state = drug_state(x)
    on_sum = sum((F.col(f"on_{k.lower()}").cast("int") for k in CLASSES), F.lit(0))
    firsts = first_instance_episodes(x)

    def check(name, df, value):
        return df.agg(value.cast("long").alias("value")).select(F.lit(name).alias("check_name"), "value")
    parts = [
        check("n_scripts_tablet", scripts, F.count(F.when(F.col("kind") == "tablet", 1))),
        check("n_scripts_insulin", scripts, F.count(F.when(F.col("kind") == "insulin", 1))),
        check("n_scripts_all", scripts, F.count(F.lit(1))),
        check("n_state_mismatch", state, F.count(F.when(F.col("numdrugs") != on_sum, 1))),
        check("n_egfr_readings", egfr_series(x), F.count(F.lit(1))),
        check("n_egfr_run_tests", stage_runs(x), F.coalesce(F.sum("test_count"), F.lit(0))),
        check("n_runs", stage_runs(x), F.count(F.lit(1))),
        check("n_confirmed_runs", confirmed_runs(x), F.count(F.lit(1))),
        check("n_first_instance_rows", firsts, F.count(F.lit(1))),
        check("n_first_instance_patients", firsts, F.count_distinct("patid")),
    ]
    return reduce(DataFrame.unionByName, parts)


# -- registered queries -------------------------------------------------------

def first_instance_episodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_instance_episodes(Extracts(spark, data_dir))


def analysis_cohort_episodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_cohort_episodes(Extracts(spark, data_dir))


def first_instance_dataset_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_instance_dataset(Extracts(spark, data_dir))


def risk_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores by the models in the tables ``risk_coefficients`` and ``risk_survival``.

    The baseline survival holds where all terms are zero, so a term whose input is missing counts as zero.  Rows
    that lack an input which a score requires get none (see the gates).
    """
    x = Extracts(spark, data_dir)
    coefficients = x.lookup("risk_coefficients").select(
        "model", F.col("sex").alias("stratum"), F.concat(F.lit("coalesce("), "expression", F.lit(", 0.0)")).alias("term"),
        "coefficient")
    baselines = x.lookup("risk_survival").select(
        "model", F.col("sex").alias("stratum"), F.col("years").alias("horizon"), F.col("survival").alias("baseline_survival"))
    return risk_scores(x, coefficients, baselines)


def risk_model_inputs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_model_inputs(Extracts(spark, data_dir))


def cohort_drug_periods_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_drug_periods(Extracts(spark, data_dir))


def dataset_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset_export(Extracts(spark, data_dir))


def qa_invariant_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa_invariant_counts(Extracts(spark, data_dir))
