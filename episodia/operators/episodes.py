"""Gap-based treatment episodes from dated script-days.

All windows here are partitioned by the entity (or the entity plus class),
so one exchange on the entity serves every step.  Inputs are already
reduced to one row per entity, date and class, which bounds the rows one
entity can contribute by the calendar rather than by raw record volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUNNING = (Window.unboundedPreceding, 0)


def flag_episode_bounds(df: DataFrame, entity: str = "patid", cls: str = "drugclass",
                        date: str = "date", gap_days: int = 183) -> DataFrame:
    """Mark each dated row as the start and/or stop of an episode.

    ``dstart``: no earlier row of the same entity and class, or the previous
    one lies more than ``gap_days`` before; ``dstop`` mirrors it forwards, so
    a gap of exactly ``gap_days`` continues the episode.  Adds same-day
    counts over all classes: ``numpxdate``, ``numstart``, ``numstop``.
    """
    w = Window.partitionBy(entity, cls).orderBy(date)
    prev_date = F.lag(date).over(w)
    next_date = F.lead(date).over(w)
    flagged = df.withColumns({
        "dstart": prev_date.isNull() | (F.datediff(F.col(date), prev_date) > gap_days),
        "dstop": next_date.isNull() | (F.datediff(next_date, F.col(date)) > gap_days),
    })
    day = Window.partitionBy(entity, date)
    return flagged.withColumns({
        "numpxdate": F.count(F.lit(1)).over(day).cast("int"),
        "numstart": F.sum(F.col("dstart").cast("int")).over(day).cast("int"),
        "numstop": F.sum(F.col("dstop").cast("int")).over(day).cast("int"),
    })


def build_episodes(flagged: DataFrame, entity: str = "patid", cls: str = "drugclass",
                   date: str = "date") -> DataFrame:
    """Collapse flagged rows to one row per episode with its first and last date."""
    w = Window.partitionBy(entity, cls).orderBy(date).rowsBetween(*RUNNING)
    return (flagged
            .withColumn("_episode", F.sum(F.col("dstart").cast("int")).over(w))
            .groupBy(entity, cls, "_episode")
            .agg(F.min(date).alias("dstartdate"), F.max(date).alias("dstopdate"))
            .drop("_episode")
            .withColumn("timeondrug", F.datediff("dstopdate", "dstartdate")))


def number_episodes(episodes: DataFrame, entity: str = "patid", cls: str = "drugclass",
                    start: str = "dstartdate") -> DataFrame:
    """Order, instance and line of therapy of each episode.

    ``drugorder``: rank of the start among the entity's episodes (ties share
    and the next rank skips).  ``druginstance``: 1, 2, ... per entity and
    class.  ``drugline_all``: rank of the class's first start among the
    entity's first-instance starts, repeated on every instance of the class.
    The line is computed from the array of first-instance starts of the
    entity, which holds at most one date per class, so no join is needed.
    """
    by_entity = Window.partitionBy(entity).orderBy(start)
    by_class = Window.partitionBy(entity, cls).orderBy(start)
    numbered = episodes.withColumns({
        "drugorder": F.rank().over(by_entity),
        "druginstance": F.row_number().over(by_class),
    })
    whole_entity = Window.partitionBy(entity)
    whole_class = Window.partitionBy(entity, cls)
    firsts = F.collect_list(F.when(F.col("druginstance") == 1, F.col(start))).over(whole_entity)
    first_start = F.min(start).over(whole_class)
    return (numbered
            .withColumns({"_firsts": firsts, "_first": first_start})
            .withColumn("drugline_all",
                        (F.size(F.filter("_firsts", lambda d: d < F.col("_first"))) + 1).cast("int"))
            .drop("_firsts", "_first"))


def days_covered(flagged: DataFrame, supply: str = "coverage", entity: str = "patid", cls: str = "drugclass",
                 date: str = "date") -> DataFrame:
    """Days of each episode that the ``supply`` of its dated rows covers, and the longest stretch without.

    Supply begins on its date or, while earlier supply of the episode lasts, after that.  After the n-th row it so lasts
    until the largest value, over all rows up to then, of the row's day plus the supply from that row on.  The last row
    ends the episode, so its own supply plays no part.  A null supply covers nothing and is counted in ``n_unknown``.
    """
    in_class = Window.partitionBy(entity, cls).orderBy(date).rowsBetween(*RUNNING)
    in_episode = Window.partitionBy(entity, cls, "dstartdate")
    so_far = in_episode.orderBy(date).rowsBetween(*RUNNING)
    before = in_episode.orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    rows = flagged.withColumn("dstartdate", F.last(F.when(F.col("dstart"), F.col(date)), ignorenulls=True).over(in_class))
    rows = rows.withColumns({"_day": F.datediff(date, "dstartdate"),
                             "_end": F.datediff(F.max(date).over(in_episode), "dstartdate")})
    open_yet = F.col("_day") < F.col("_end")
    rows = rows.withColumn("_supply", F.when(open_yet, F.coalesce(F.floor(F.col(supply) + 0.5), F.lit(0))).otherwise(0))
    rows = rows.withColumn("_total", F.sum("_supply").over(so_far))
    rows = rows.withColumn("_until", F.col("_total") + F.max(F.col("_day") - F.col("_total") + F.col("_supply")).over(so_far))
    lasted = F.coalesce(F.max(F.when(F.col("_supply") > 0, F.col("_until"))).over(before), F.lit(0))
    rows = rows.withColumns({
        "_covered": F.least("_until", "_end") - F.least(F.col("_until") - F.col("_supply"), "_end"),
        "_gap": F.greatest(F.col("_day") - lasted, F.lit(0))})
    return rows.groupBy(entity, cls, "dstartdate").agg(
        F.max("_end").alias("timeondrug"), F.sum("_covered").cast("int").alias("covered_days"),
        F.max("_gap").cast("int").alias("longest_gap"),
        F.count_if(open_yet & F.col(supply).isNull()).cast("int").alias("n_unknown"))
