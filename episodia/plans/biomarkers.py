"""Measurement series and their use around treatment episodes.

* ``measurement_series``: one long table (patid, biomarker, date, testvalue)
  of cleaned daily means for the 13 coded biomarkers, plus eGFR derived
  from creatinine and the urine albumin-to-creatinine ratio.
* Baseline: the reading nearest the episode start in a look-back window.
* Response: the reading nearest 6 and 12 months after a first episode
  starts, in a window capped by the next therapy change.
* Change from baseline, mean height after start, and the first eGFR at or
  below 40% of baseline.

Readings meet episodes through ``window_join`` (an equi-join on patient and
time bucket), and best readings are chosen with ``pick_first`` (an ordinary
aggregate), so no step sorts or materialises a patient's full history
against all of its episodes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia.functions.clinical import BIOMARKER_LIMITS, BIOMARKERS, UNIT_REQUIRED, convert_units, egfr_ckd_epi_2021
from episodia.functions.dates import years_between
from episodia.operators.features import mean_on_or_after
from episodia.operators.windows import pick_first, window_join
from episodia.plans.codes import code_matches
from episodia.plans.patients import estimated_birth_date, registration
from episodia.plans.prescriptions import class_episodes, combo_periods
from episodia.sources import Extracts

EP = ["patid", "dstartdate", "drugclass"]
BASELINE_LOOKBACK = {"hba1c": 183}
DEFAULT_LOOKBACK = 730
BASELINE_GRACE = 7
# Horizons of the response window: name, first day, cap, target day.
HORIZONS = [("6m", 91, 274, 183), ("12m", 274, 457, 365)]
CHANGE_GRACE = 91
HBA1C_WASHOUT = 61
SERIES = BIOMARKERS + ["egfr", "acr"]


def limits_table(x: Extracts) -> DataFrame:
    rows = [(name, lo, hi, units) for name, lo, hi, units in BIOMARKER_LIMITS]
    df = x.spark.createDataFrame(rows, "biomarker string, lower double, upper double, units array<int>")
    return F.broadcast(df)


def clean_series(x: Extracts) -> DataFrame:
    """Written daily-mean series of the coded biomarkers on usable dates."""
    def build():
        raw = (code_matches(x)
               .filter(F.col("list_name").isin(BIOMARKERS) & F.col("testvalue").isNotNull())
               .select("patid", F.col("list_name").alias("biomarker"), F.col("obsdate").alias("date"),
                       "testvalue", "numunitid", "valid"))
        converted = raw.withColumn("value", convert_units(F.col("biomarker"), F.col("testvalue"), F.col("numunitid")))
        unit_ok = (F.array_contains("units", F.col("numunitid"))
                   | (F.col("numunitid").isNull() & ~F.col("biomarker").isin(list(UNIT_REQUIRED))))
        kept = (converted.join(limits_table(x), "biomarker")
                .filter(F.col("value").between(F.col("lower"), F.col("upper")) & unit_ok))
        # Validity depends on (patid, date) only, so it is applied after the mean.
        return (kept.groupBy("patid", "biomarker", "date")
                .agg(F.avg("value").alias("testvalue"), F.max("valid").alias("valid"))
                .filter(F.col("valid")).drop("valid"))
    return x.stored("clean_series", build, sort_by=["patid", "biomarker", "date"])


def egfr_series(x: Extracts) -> DataFrame:
    """eGFR per creatinine reading from the patient's age and sex; null results dropped."""
    def build():
        creat = clean_series(x).filter(F.col("biomarker") == "creatinine_blood")
        people = (estimated_birth_date(x).select("patid", "dob")
                  .join(registration(x).select("patid", "gender"), "patid")
                  .filter(F.col("dob").isNotNull()))
        egfr = egfr_ckd_epi_2021(F.col("testvalue"), years_between("date", "dob"), F.col("gender"))
        return (creat.join(people, "patid")
                .select("patid", "date", egfr.alias("testvalue"))
                .filter(F.col("testvalue").isNotNull()))
    return x.derived("egfr_series", build)


def acr_series(x: Extracts, low: float = 0.6, high: float = 2000.0) -> DataFrame:
    """Urine albumin / urine creatinine on days with both tests, within [low, high]."""
    def build():
        urine = clean_series(x).filter(F.col("biomarker").isin("urinealbumin", "urinecreatinine"))
        day = (urine.groupBy("patid", "date")
               .agg(F.max(F.when(F.col("biomarker") == "urinealbumin", F.col("testvalue"))).alias("alb"),
                    F.max(F.when(F.col("biomarker") == "urinecreatinine", F.col("testvalue"))).alias("cre")))
        ratio = F.try_divide(F.col("alb"), F.col("cre"))
        return (day.select("patid", "date", F.when(F.col("cre") != 0, ratio).alias("testvalue"))
                .filter(F.col("testvalue").between(low, high)))
    return x.derived("acr_series", build)


def measurement_series(x: Extracts) -> DataFrame:
    """Written long table of every series used around episodes."""
    def build():
        return reduce(DataFrame.unionByName, [
            clean_series(x),
            egfr_series(x).withColumn("biomarker", F.lit("egfr")),
            acr_series(x).withColumn("biomarker", F.lit("acr")),
        ]).select("patid", "biomarker", "date", "testvalue")
    return x.stored("measurement_series", build, sort_by=["patid", "biomarker", "date"])


def episode_context(x: Extracts) -> DataFrame:
    """Class episodes with the combination period starting the same day (if any)."""
    def build():
        combos = combo_periods(x).select(
            "patid", F.col("dcstartdate").alias("dstartdate"), "timetochange", "timetoaddrem",
            "timeprevcombo", "multi_drug_start", "nextremdrug")
        return class_episodes(x).join(combos, ["patid", "dstartdate"], "left")
    return x.derived("episode_context", build)


def baseline_picks(x: Extracts) -> DataFrame:
    """Nearest pre-start reading per episode and series, with the HbA1c anchor guard."""
    def build():
        episodes = episode_context(x).select(*EP, "timeprevcombo")
        pairs = window_join(measurement_series(x), episodes, "patid", "date", "dstartdate",
                            -DEFAULT_LOOKBACK, BASELINE_GRACE)
        lookback = F.coalesce(*[F.when(F.col("biomarker") == b, F.lit(d)) for b, d in BASELINE_LOOKBACK.items()],
                              F.lit(DEFAULT_LOOKBACK))
        pairs = pairs.filter(F.col("diff") >= -lookback)
        value_key = F.when(F.col("biomarker") == "egfr", -F.col("testvalue")).otherwise(F.col("testvalue"))
        picked = pick_first(pairs, EP + ["biomarker"], [F.abs("diff"), value_key, F.col("diff")],
                            ["testvalue", "date", "diff", "timeprevcombo"])
        # The guard is applied after picking: a dropped HbA1c gets no second choice.
        dropped = ((F.col("biomarker") == "hba1c") & (F.col("diff") < 0) & F.col("timeprevcombo").isNotNull()
                   & (F.col("timeprevcombo") < F.abs("diff")))
        return (picked.filter(~dropped)
                .select(*EP, "biomarker", F.col("testvalue").alias("value"), "date", "diff"))
    return x.stored("baseline_picks", build, sort_by=EP)


def height_post_start(x: Extracts) -> DataFrame:
    def build():
        heights = clean_series(x).filter(F.col("biomarker") == "height").select("patid", "date", "testvalue")
        episodes = class_episodes(x).select(*EP)
        return mean_on_or_after(heights, episodes, EP, "testvalue", "height")
    return x.derived("height_post_start", build)


def first_episodes(x: Extracts) -> DataFrame:
    return episode_context(x).filter(F.col("druginstance") == 1)


def response_picks(x: Extracts) -> DataFrame:
    """Reading nearest each horizon's target day, in a window capped by therapy change."""
    def build():
        episodes = first_episodes(x).select(*EP, "timetoaddrem", "timetochange")
        series = measurement_series(x)
        parts = []
        for name, low, cap, target in HORIZONS:
            bound = F.least(F.col("timetoaddrem"), F.col("timetochange") + CHANGE_GRACE, F.lit(cap))
            pairs = (window_join(series, episodes, "patid", "date", "dstartdate", low, cap)
                     .filter(F.col("diff") <= bound))
            picked = pick_first(pairs, EP + ["biomarker"],
                                [F.abs(F.col("diff") - target), F.col("testvalue"), F.col("diff")],
                                ["testvalue", "date", "diff"])
            parts.append(picked.withColumn("horizon", F.lit(name)))
        return (reduce(DataFrame.unionByName, parts)
                .select(*EP, "biomarker", "horizon", F.col("testvalue").alias("value"), "date", "diff"))
    return x.stored("response_picks", build, sort_by=EP)


def baseline_change(x: Extracts) -> DataFrame:
    """Pre, post and change per first episode, series and horizon (HbA1c washout applied)."""
    def build():
        firsts = first_episodes(x).select(*EP, "timeprevcombo")
        pre = (baseline_picks(x).join(firsts.select(*EP), EP, "left_semi")
               .select(*EP, "biomarker", F.col("value").alias("pre"))
               .withColumn("horizon", F.explode(F.array(*[F.lit(h[0]) for h in HORIZONS]))))
        post = response_picks(x).select(*EP, "biomarker", "horizon", F.col("value").alias("post"))
        keys = EP + ["biomarker", "horizon"]
        both = pre.join(post, keys, "full").join(firsts, EP, "left")
        washed = (F.col("biomarker") == "hba1c") & (F.col("timeprevcombo") <= HBA1C_WASHOUT)
        post_col = F.when(washed, F.lit(None).cast("double")).otherwise(F.col("post"))
        return (both.withColumn("post", post_col)
                .select(*keys, "pre", "post", (F.col("post") - F.col("pre")).alias("change")))
    return x.derived("baseline_change", build)


def first_fall(readings: DataFrame, episodes: DataFrame, ratio: float, after_days: int, out: str) -> DataFrame:
    """Episodes with a reading at or below ``ratio`` x their ``baseline``, more than ``after_days`` after start, and its first date."""
    low = ((F.datediff("_date", "dstartdate") > after_days) & (F.col("_value") <= ratio * F.col("baseline"))
           & (episodes["patid"] == F.col("_patid")))
    readings = readings.select(F.col("patid").alias("_patid"), F.col("date").alias("_date"), F.col("testvalue").alias("_value"))
    return episodes.join(readings, low).groupBy(*EP).agg(F.min("_date").alias(out))


def egfr_decline(x: Extracts, ratio: float = 0.4, after_days: int = 7) -> DataFrame:
    """First eGFR more than ``after_days`` after start at or below ``ratio`` x baseline."""
    def build():
        base = (baseline_picks(x).filter(F.col("biomarker") == "egfr")
                .join(first_episodes(x).select(*EP), EP, "left_semi")
                .select(*EP, F.col("value").alias("baseline")))
        return base.select(*EP).join(
            first_fall(egfr_series(x), base, ratio, after_days, "egfr_40_decline_date"), EP, "left")
    return x.derived("egfr_decline", build)


def baseline_wide(x: Extracts) -> DataFrame:
    """One row per episode: pre value, date and lag per series, height and combination context."""
    picks = baseline_picks(x)
    aggs = []
    for b in SERIES:
        is_b = F.col("biomarker") == b
        aggs += [F.max(F.when(is_b, F.col("value"))).alias(f"pre{b}"),
                 F.max(F.when(is_b, F.col("date"))).alias(f"pre{b}date"),
                 F.max(F.when(is_b, F.col("diff"))).alias(f"pre{b}drugdiff")]
    wide = picks.groupBy(*EP).agg(*aggs)
    episodes = episode_context(x).select(*EP, "druginstance", "timetochange", "timetoaddrem",
                                         "multi_drug_start", "timeprevcombo")
    return (episodes.join(wide, EP, "left").join(height_post_start(x).hint("merge"), EP, "left"))


def response_wide(x: Extracts) -> DataFrame:
    """One row per first episode: post values, dates, lags and changes per series and horizon."""
    post = response_picks(x)
    change = baseline_change(x)
    aggs, change_aggs = [], []
    for b in SERIES:
        for h, *_ in HORIZONS:
            sel = (F.col("biomarker") == b) & (F.col("horizon") == h)
            aggs += [F.max(F.when(sel, F.col("value"))).alias(f"post{b}{h}"),
                     F.max(F.when(sel, F.col("date"))).alias(f"post{b}{h}date"),
                     F.max(F.when(sel, F.col("diff"))).alias(f"post{b}{h}drugdiff")]
            change_aggs.append(F.max(F.when(sel, F.col("change"))).alias(f"{b}resp{h}"))
    episodes = first_episodes(x).select(*EP)
    return (episodes
            .join(post.groupBy(*EP).agg(*aggs), EP, "left")
            .join(change.groupBy(*EP).agg(*change_aggs).hint("merge"), EP, "left")
            .join(egfr_decline(x).hint("merge"), EP, "left"))


# -- registered queries -------------------------------------------------------

def clean_biomarker_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_series(Extracts(spark, data_dir)).select("patid", "biomarker", "date", "testvalue")


def egfr_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return egfr_series(Extracts(spark, data_dir))


def acr_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return acr_series(Extracts(spark, data_dir))


def baseline_nearest_measurement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_picks(Extracts(spark, data_dir))


def height_post_start_mean_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return height_post_start(Extracts(spark, data_dir))


def baseline_biomarkers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_wide(Extracts(spark, data_dir))


def response_measurement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_picks(Extracts(spark, data_dir))


def baseline_change_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_change(Extracts(spark, data_dir))


def egfr_40pct_decline_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return egfr_decline(Extracts(spark, data_dir))


def response_biomarkers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_wide(Extracts(spark, data_dir))
