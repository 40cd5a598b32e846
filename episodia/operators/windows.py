"""Range joins of dated events to anchor dates, and best-row picks.

``window_join`` pairs each anchor (an episode start) with the same entity's
events whose day offset lies in ``[lo, hi]``.  Both sides get a time bucket
of width ``hi - lo + 1`` days: an event carries its own bucket, an anchor
the (at most two) buckets its window touches, and the join is an equi-join
on (entity, bucket) followed by the exact offset filter.  Every qualifying
pair meets in exactly one bucket, so nothing is lost or doubled, and an
entity with a very long history is spread over many join keys instead of
one.

``pick_first`` keeps, per group, the row that is smallest by an ordered
list of keys.  It is a ``min`` over a struct, i.e. an ordinary aggregate
with map-side partial aggregation, not a sort of each group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def _day(c) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(F.col(c) if isinstance(c, str) else c)


def window_join(events: DataFrame, anchors: DataFrame, entity: str, event_date: str,
                anchor_date: str, lo: int, hi: int, diff_col: str = "diff") -> DataFrame:
    """Event-anchor pairs of one entity with ``lo <= event_date - anchor_date <= hi``."""
    width = max(hi - lo + 1, 1)
    ev = events.withColumn("_bucket", F.floor(_day(event_date) / width))
    first = F.floor((_day(anchor_date) + lo) / width)
    last = F.floor((_day(anchor_date) + hi) / width)
    an = anchors.withColumn("_bucket", F.explode(F.sequence(first, last)))
    diff = F.datediff(F.col(event_date), F.col(anchor_date))
    return (ev.join(an, [entity, "_bucket"])
            .drop("_bucket")
            .withColumn(diff_col, diff)
            .filter(F.col(diff_col).between(lo, hi)))


def pick_first(df: DataFrame, keys: list[str], order: list[Column], keep: list[str]) -> DataFrame:
    """Per ``keys`` group, the ``keep`` columns of the row smallest by ``order``."""
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in keep]
    return (df.groupBy(*keys)
            .agg(F.min(F.struct(*fields)).alias("_best"))
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep]))


def latest_period(events: DataFrame, periods: DataFrame, entity: str, event_date: str, start: str,
                  keep: list[str]) -> DataFrame:
    """Each event with the ``keep`` columns of the entity's latest period that started before it.

    For periods that do not overlap and differ in length.  Events and period starts pass through one running window, so
    the work grows with their sum.  Events before the first period are left out.
    """
    starts = periods.select(entity, F.col(start).alias("_t"), F.lit(1).alias("_kind"), F.struct(*keep).alias("_period"))
    rows = (events.withColumns({"_t": F.col(event_date), "_kind": F.lit(0)})
            .unionByName(starts, allowMissingColumns=True))
    # On one day events come first: a period takes in events from the day after its start.
    so_far = Window.partitionBy(entity).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_period", F.last("_period", ignorenulls=True).over(so_far))
            .filter((F.col("_kind") == 0) & F.col("_period").isNotNull())
            .select(*events.columns, *[F.col(f"_period.{c}").alias(c) for c in keep]))
