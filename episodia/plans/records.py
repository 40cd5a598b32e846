"""Every dated record of a patient beside every treatment episode, as the base of studies with windows of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia.plans.biomarkers import episode_context, measurement_series
from episodia.plans.events import concept_events
from episodia.sources import Extracts

EPISODE = ["druginstance", "timetochange", "timetoaddrem", "multi_drug_start"]


def _beside_episodes(x: Extracts, records: DataFrame) -> DataFrame:
    """``records`` paired with the episodes of their patient.

    Both sides are stored in the same buckets by patient, so records join where they lie.  A patient's pairs number episodes
    times records, whose days the calendar bounds.
    """
    episodes = x.bucketed("episodes_by_patient", lambda: episode_context(x).select("patid", "dstartdate", "drugclass", *EPISODE))
    return episodes.join(records, "patid").select(
        "patid", "dstartdate", "drugclass", "source", "record", "date", "value",
        F.datediff("date", "dstartdate").alias("drugdatediff"), *EPISODE)


def episode_readings(x: Extracts) -> DataFrame:
    """Written pairs of episodes and biomarker readings."""
    readings = measurement_series(x).select(
        "patid", F.lit("reading").alias("source"), F.col("biomarker").alias("record"), "date", F.col("testvalue").alias("value"))
    return x.stored("episode_readings", lambda: _beside_episodes(x, readings), layout_key=None)


def episode_events(x: Extracts) -> DataFrame:
    """Written pairs of episodes and coded events."""
    events = concept_events(x).select(
        "patid", "source", F.col("concept").alias("record"), "date", F.lit(None).cast("double").alias("value"))
    return x.stored("episode_events", lambda: _beside_episodes(x, events), layout_key=None)


# -- registered queries -------------------------------------------------------

def episode_record_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extracts(spark, data_dir)
    return episode_readings(x).unionByName(episode_events(x))
