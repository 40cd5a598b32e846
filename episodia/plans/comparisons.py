"""Drug classes compared by what happens to the patients who start them.

* Event-free survival after the first start of each class.
* Event rates after starting one class against another, each divided by the
  same patients' rate before starting (prior event rate ratio).  What makes
  patients of one class ill more often before treatment cancels out.
* Event rates of two classes after weighting their patients so that both
  groups are alike at the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia import CLASSES
from episodia.operators.survival import event_free_survival
from episodia.operators.weighting import overlap_weights
from episodia.operators.windows import window_join
from episodia.plans.dataset import first_instance_episodes
from episodia.plans.events import concept_events, prepost_features
from episodia.plans.patients import registration, valid_date_lookup
from episodia.sources import Extracts

EP = ["patid", "dstartdate", "drugclass"]
OUTCOMES = ["heartfailure", "myocardialinfarction", "stroke"]
RATE_DAYS = 365
# What two classes are made alike in: age, calendar year, line of therapy, sex and the number of earlier conditions.
PREDICTORS = ["age_at_start", "start_year", "drugline_all", "male", "n_prior"]
PAIR = ["outcome", "drugclass", "comparator"]
MIN_EPISODES = 10


def follow_up(x: Extracts) -> DataFrame:
    """Written table: per first episode and outcome the days followed, and whether they end with the event.

    Patients who had heart failure, a heart attack or a stroke before the start are not followed for another.  Follow-up
    ends with the usable record, or with the latest data of any practice where that has no end.
    """
    def build():
        latest = x.lookup("practice").agg(F.max("lcd")).first()[0]
        starts = first_instance_episodes(x).select(*EP)
        features = prepost_features(x).filter(F.col("concept").isin(OUTCOMES)).groupBy(*EP).agg(
            *[F.max(F.when(F.col("concept") == c, F.struct("predrug", "post_first"))).alias(c) for c in OUTCOMES])
        ends = valid_date_lookup(x).select("patid", "end_date", "death_date")
        outcomes = [F.struct(F.lit(c).alias("outcome"), F.coalesce(f"{c}.predrug", F.lit(False)).alias("before"),
                             F.col(f"{c}.post_first").alias("date")) for c in OUTCOMES]
        death = F.struct(F.lit("death").alias("outcome"), F.lit(False).alias("before"), F.col("death_date").alias("date"))
        end = F.coalesce("end_date", F.greatest(F.lit(latest).cast("date"), "dstartdate"))
        happened = F.coalesce(F.col("o.date") <= F.col("end"), F.lit(False))
        return (starts.join(features, EP, "left").join(ends, "patid")
                .select(*EP, end.alias("end"), F.explode(F.array(*outcomes, death)).alias("o"))
                .filter(~F.col("o.before"))
                .select(*EP, "o.outcome", happened.alias("event"),
                        F.datediff(F.when(happened, F.col("o.date")).otherwise(F.col("end")), "dstartdate").alias("day")))
    return x.stored("follow_up", build, sort_by=EP)


def events_around_start(x: Extracts) -> DataFrame:
    """Written counts per class and concept: events in the year up to the start and in the year after it.

    Only patients registered for both years count.  ``concept`` is null in one row per class, which counts its starts.
    """
    def build():
        registered = registration(x).select("patid", "regstartdate")
        ends = valid_date_lookup(x).select("patid", "end_date")
        starts = (first_instance_episodes(x).select(*EP).join(registered, "patid").join(ends, "patid")
                  .filter((F.datediff("dstartdate", "regstartdate") >= RATE_DAYS)
                          & (F.col("end_date").isNull() | (F.datediff("end_date", "dstartdate") >= RATE_DAYS)))
                  .select(*EP))
        events = concept_events(x).select("patid", "concept", "date").distinct()
        near = window_join(events, starts, "patid", "date", "dstartdate", 1 - RATE_DAYS, RATE_DAYS)
        counts = near.groupBy("drugclass", "concept").agg(
            F.count_if(F.col("diff") <= 0).alias("prior_events"), F.count_if(F.col("diff") > 0).alias("later_events"))
        n = F.count(F.lit(1))
        return counts.unionByName(starts.groupBy("drugclass").agg(n.alias("prior_events"), n.alias("later_events"))
                                  .withColumn("concept", F.lit(None).cast("string")))
    return x.stored("events_around_start", build, layout_key=None)


def prior_event_rate_ratio(x: Extracts) -> DataFrame:
    """Per ordered pair of classes and concept the event counts of both, and the ratio of their after-to-before ratios."""
    rows = events_around_start(x)
    started = rows.filter(F.col("concept").isNull()).select("drugclass")
    counts = rows.filter(F.col("concept").isNotNull())
    both_ways = F.explode(F.flatten(F.transform(F.array(*map(F.lit, CLASSES)), lambda other: F.array(
        F.struct(F.col("drugclass").alias("drugclass"), other.alias("comparator")),
        F.struct(other.alias("drugclass"), F.col("drugclass").alias("comparator"))))))
    pairs = (counts.select("concept", both_ways.alias("p")).select("p.drugclass", "p.comparator", "concept")
             .filter(F.col("drugclass") != F.col("comparator")).distinct())
    others = counts.select(F.col("drugclass").alias("comparator"), "concept", F.col("prior_events").alias("comparator_prior_events"),
                           F.col("later_events").alias("comparator_later_events"))
    sums = ["prior_events", "later_events", "comparator_prior_events", "comparator_later_events"]
    rate = lambda above, below: F.try_divide(F.col(above[0]) * F.col(above[1]), F.col(below[0]) * F.col(below[1]))
    return (pairs.join(started, "drugclass", "left_semi")
            .join(started.withColumnRenamed("drugclass", "comparator"), "comparator", "left_semi")
            .join(counts, ["drugclass", "concept"], "left").join(others, ["comparator", "concept"], "left")
            .fillna(0, subset=sums)
            .select("drugclass", "comparator", "concept", *sums,
                    rate((sums[1], sums[2]), (sums[3], sums[0])).alias("rate_ratio")))


def comparison_weights(x: Extracts) -> DataFrame:
    """Written weights per outcome, pair of classes and followed episode; ``first`` marks episodes of ``drugclass``."""
    def build():
        prior = prepost_features(x).filter("predrug").groupBy(*EP).agg(F.count(F.lit(1)).alias("n_prior"))
        known = (first_instance_episodes(x).select(*EP, "age_at_start", "drugline_all", F.year("dstartdate").alias("start_year"))
                 .join(registration(x).select("patid", (F.col("gender") == 1).cast("int").alias("male")), "patid")
                 .join(prior, EP, "left").fillna(0, subset=["n_prior"]))
        rows = x.stored("followed_starts", lambda: follow_up(x).join(known, EP), sort_by=EP)
        other = F.explode(F.array(*map(F.lit, CLASSES)))
        pairs = (rows.withColumnRenamed("drugclass", "own").withColumn("other", other).filter(F.col("own") != F.col("other"))
                 .select("outcome", F.least("own", "other").alias("drugclass"), F.greatest("own", "other").alias("comparator"),
                         (F.col("own") < F.col("other")).alias("first"), "patid", "dstartdate", "event", "day", *PREDICTORS))
        return overlap_weights(pairs, PAIR, "first", PREDICTORS, MIN_EPISODES)
    return x.stored("comparison_weights", build, layout_key=None)


def comparison_balance(x: Extracts) -> DataFrame:
    """Written means of each predictor in both classes of a pair, before and after weighting."""
    def build():
        values = F.inline(F.array(*[F.struct(F.lit(p).alias("predictor"), F.col(p).cast("double").alias("value")) for p in PREDICTORS]))
        weighted = F.try_divide(F.sum(F.col("weight") * F.col("value")), F.sum("weight"))
        return (comparison_weights(x).select(*PAIR, "first", "weight", values).groupBy(*PAIR, "first", "predictor")
                .agg(F.avg("value").alias("mean"), weighted.alias("weighted_mean")))
    return x.stored("comparison_balance", build, layout_key=None)


def balanced_event_rates(x: Extracts) -> DataFrame:
    """Events per 1,000 years followed in both classes of a pair, as if alike patients had started them."""
    comparison_balance(x)
    first = {"drugclass": F.col("first"), "comparator": ~F.col("first")}
    total = lambda c, side: F.sum(F.when(side, F.col("weight") * F.col(c).cast("double")))
    rates = comparison_weights(x).groupBy(*PAIR).agg(
        *[F.count_if(side).alias(f"n_{name}") for name, side in first.items()],
        *[F.try_divide(1000 * total("event", side), total("day", side) / 365.25).alias(f"rate_{name}") for name, side in first.items()])
    return rates.withColumn("rate_ratio", F.try_divide("rate_drugclass", "rate_comparator"))


# -- registered queries -------------------------------------------------------

def event_free_survival_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_free_survival(follow_up(Extracts(spark, data_dir)), ["drugclass", "outcome"])


def balanced_event_rates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_event_rates(Extracts(spark, data_dir))


def prior_event_rate_ratio_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return prior_event_rate_ratio(Extracts(spark, data_dir))
