"""How HbA1c responds to treatment, and what is done when it does not.

* Predicted change in HbA1c under every drug class, from what is known at the
  start of treatment, to help choose a class.
* What follows a high HbA1c under treatment: drugs added, swapped, removed,
  stopped or continued, and the HbA1c a year later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia.operators.regression import fitted_values, least_squares
from episodia.operators.windows import latest_period, pick_first, window_join
from episodia.plans.biomarkers import baseline_change, baseline_picks, clean_series
from episodia.plans.dataset import first_instance_episodes
from episodia.plans.patients import valid_date_lookup
from episodia.plans.prescriptions import GAP_DAYS, combo_periods
from episodia.sources import Extracts

EP = ["patid", "dstartdate", "drugclass"]
PREDICTORS = ["age_at_start", "hba1c", "egfr", "bmi"]
MAY_BE_MISSING = ["egfr", "bmi"]
MIN_EPISODES = 10
HIGH_HBA1C = 58
SETTLED_DAYS = 91
# A year later: first, last and best day after the high reading.
LATER = (274, 457, 365)


def response_predictors(x: Extracts) -> DataFrame:
    """First episodes with a baseline HbA1c, their predictors, and the change in HbA1c after six months where known.

    A missing eGFR or body mass index is replaced by the mean of the known ones.
    """
    baseline = baseline_picks(x).filter(F.col("biomarker").isin(PREDICTORS)).groupBy(*EP).agg(
        *[F.max(F.when(F.col("biomarker") == b, F.col("value"))).alias(b) for b in PREDICTORS[1:]])
    rows = (first_instance_episodes(x).select(*EP, "age_at_start").join(baseline, EP).filter(F.col("hba1c").isNotNull()))
    means = rows.agg(*[F.avg(c).alias(c) for c in MAY_BE_MISSING]).first().asDict()
    change = baseline_change(x).filter("biomarker = 'hba1c' and horizon = '6m' and change is not null").select(*EP, "change")
    return rows.fillna({c: m for c, m in means.items() if m is not None}).join(change, EP, "left")


def response_models(x: Extracts) -> DataFrame:
    """Written coefficients per class of the six-month change in HbA1c."""
    return x.stored("response_models", lambda: least_squares(
        response_predictors(x), "drugclass", PREDICTORS, "change", MIN_EPISODES), layout_key=None)


def predicted_response(x: Extracts) -> DataFrame:
    """Predicted change for every first episode and class that has a model, and the class's place among them.

    ``preference`` is 1 for the largest fall; equal predictions share a place.
    """
    candidates = fitted_values(response_models(x).withColumnRenamed("drugclass", "candidate_class"), "candidate_class",
                               PREDICTORS, "predicted_change")
    lower = lambda c: F.filter("candidates", lambda other: other["predicted_change"] < c["predicted_change"])
    ranked = F.transform("candidates", lambda c: F.struct(
        c["candidate_class"].alias("candidate_class"), c["predicted_change"].alias("predicted_change"),
        F.when(c["predicted_change"].isNotNull(), F.size(lower(c)) + 1).alias("preference")))
    return response_predictors(x).withColumn("candidates", candidates).select(*EP, F.inline(ranked))


def high_hba1c_actions(x: Extracts) -> DataFrame:
    """First high HbA1c in each combination period once it has settled, the action taken on it, and the HbA1c a year later."""
    hba1c = clean_series(x).filter(F.col("biomarker") == "hba1c").select("patid", "date", "testvalue")
    period = ["dcstartdate", "dcstopdate", "drugcombo", "timetochange", "nextdcdate", "nextdrugchange"]
    days_in = F.datediff("date", "dcstartdate")
    under_treatment = (latest_period(hba1c.filter(F.col("testvalue") > HIGH_HBA1C), combo_periods(x), "patid", "date",
                                     "dcstartdate", period)
                       .filter((days_in >= SETTLED_DAYS) & (days_in <= F.col("timetochange"))))
    high = pick_first(under_treatment, ["patid", "dcstartdate"], [F.col("date")], ["date", "testvalue", *period[1:]])
    high = high.withColumnsRenamed({"date": "index_date", "testvalue": "index_hba1c"})
    first, last, best = LATER
    later = pick_first(
        window_join(hba1c, high.select("patid", "dcstartdate", "index_date"), "patid", "date", "index_date", first, last),
        ["patid", "dcstartdate"], [F.abs(F.col("diff") - best), F.col("testvalue"), F.col("date")], ["date", "testvalue"])
    record_ends = F.datediff("end_date", "dcstopdate") < GAP_DAYS
    change = F.date_add("dcstartdate", F.col("timetochange"))
    action = (F.when(F.datediff(change, "index_date") > GAP_DAYS, "continue")
              .when(F.datediff("nextdcdate", "dcstopdate") > GAP_DAYS, "stop - break")
              .when((F.col("nextdrugchange") == "stop - end of px") & record_ends, "unclear")
              .otherwise(F.col("nextdrugchange")))
    return (high.join(valid_date_lookup(x).select("patid", "end_date"), "patid", "left")
            .join(later.withColumnsRenamed({"date": "later_date", "testvalue": "later_hba1c"}), ["patid", "dcstartdate"], "left")
            .select("patid", "dcstartdate", "drugcombo", "index_date", "index_hba1c", action.alias("action"), "later_date",
                    "later_hba1c", (F.col("later_hba1c") - F.col("index_hba1c")).alias("hba1c_change")))


# -- registered queries -------------------------------------------------------

def predicted_response_by_class_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return predicted_response(Extracts(spark, data_dir))


def high_hba1c_actions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_hba1c_actions(Extracts(spark, data_dir))
