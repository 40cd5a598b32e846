"""Event-free survival from follow-up times (the product-limit estimator)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def event_free_survival(follow_up: DataFrame, groups: list[str], day: str = "day", event: str = "event") -> DataFrame:
    """Share still free of the event after each day with one, per group.

    ``follow_up`` has one row per subject: the ``day`` it leaves and whether it leaves with the ``event``.  Subjects are first
    counted per day, so the windows hold one row for each day of the calendar, however many subjects there are.
    """
    days = follow_up.groupBy(*groups, day).agg(F.count(F.lit(1)).alias("n_leaving"), F.count_if(F.col(event)).alias("n_events"))
    in_group = Window.partitionBy(*groups)
    at_risk = F.sum("n_leaving").over(in_group.orderBy(F.col(day).desc()).rowsBetween(Window.unboundedPreceding, 0))
    survival = F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(
        in_group.orderBy(day).rowsBetween(Window.unboundedPreceding, 0))
    return (days.withColumn("n_at_risk", at_risk).filter(F.col("n_events") > 0)
            .select(*groups, day, "n_at_risk", "n_events", survival.alias("survival")))
