"""Wide script-day matrix and reconstruction of what an entity is on.

Class columns come from an explicit class list, so a class absent from the
data still gets its columns and the plan needs no extra job to discover
pivot values.  The whole matrix is one conditional aggregation and the
state is one window pass with running sums (ROWS frames, so equal dates
never share a frame row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def widen_script_days(days: DataFrame, classes: list[str], entity: str = "patid",
                      date: str = "date", cls: str = "drugclass",
                      values: tuple[str, ...] = ("coverage", "drugsubstances")) -> DataFrame:
    """One row per entity and date with ``dstart_k``, ``dstop_k`` and value columns per class."""
    aggs = []
    for k in classes:
        lk = k.lower()
        is_k = F.col(cls) == k
        aggs.append(F.coalesce(F.max(F.when(is_k, F.col("dstart"))), F.lit(False)).alias(f"dstart_{lk}"))
        aggs.append(F.coalesce(F.max(F.when(is_k, F.col("dstop"))), F.lit(False)).alias(f"dstop_{lk}"))
        for v in values:
            aggs.append(F.max(F.when(is_k, F.col(v))).alias(f"{v}_{lk}"))
    return days.groupBy(entity, date).agg(*aggs)


def reconstruct_state(wide: DataFrame, classes: list[str], entity: str = "patid",
                      date: str = "date", bounds_for: tuple[str, ...] = ("INS",)) -> DataFrame:
    """Which classes are on at each date, from start/stop flags.

    A class is on when its episodes started so far outnumber those stopped
    before today; a class still counts on its stop date.  Adds ``numdrugs``,
    ``drugcombo`` (names of classes on, in list order, joined with ``_``),
    the bounds of the current episode of the classes in ``bounds_for`` and
    ``timetolastpx`` (days to the entity's last date).
    """
    upto = Window.partitionBy(entity).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    onward = Window.partitionBy(entity).orderBy(date).rowsBetween(0, Window.unboundedFollowing)
    on_cols = {}
    for k in classes:
        lk = k.lower()
        started = F.sum(F.col(f"dstart_{lk}").cast("int")).over(upto)
        stopped_before = F.sum(F.col(f"dstop_{lk}").cast("int")).over(upto) - F.col(f"dstop_{lk}").cast("int")
        on_cols[f"on_{lk}"] = (started - stopped_before) > 0
    state = wide.withColumns(on_cols)

    def changes(kind: str) -> Column:
        return sum((F.col(f"{kind}_{k.lower()}").cast("int") for k in classes), F.lit(0))

    extra = {
        # Counted apart from the flags, from the starts and stops of all classes together, so that each checks the other.
        "numdrugs": (F.sum(changes("dstart")).over(upto) - F.sum(changes("dstop")).over(upto) + changes("dstop")).cast("int"),
        "drugcombo": F.concat_ws("_", *[F.when(F.col(f"on_{k.lower()}"), F.lit(k)) for k in classes]),
        "timetolastpx": F.datediff(F.max(date).over(Window.partitionBy(entity)), F.col(date)),
    }
    for k in bounds_for:
        lk = k.lower()
        on = F.col(f"on_{lk}")
        extra[f"{lk}_startdate"] = F.when(
            on, F.last(F.when(F.col(f"dstart_{lk}"), F.col(date)), ignorenulls=True).over(upto))
        extra[f"{lk}_stopdate"] = F.when(
            on, F.first(F.when(F.col(f"dstop_{lk}"), F.col(date)), ignorenulls=True).over(onward))
    return state.withColumns(extra)
