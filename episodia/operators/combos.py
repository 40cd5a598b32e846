"""Combination-therapy periods and the transitions between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_combo_episodes(state: DataFrame, classes: list[str], entity: str = "patid",
                         date: str = "date", gap_days: int = 183) -> DataFrame:
    """Runs of consecutive dates with one combination label.

    A run also splits where two consecutive dates lie more than ``gap_days``
    apart.  Per run: ``drugcombo``, ``numdrugs``, the ``on_k`` flags,
    ``dcstartdate``/``dcstopdate``, ``drugcomboorder``, ``nextdcdate`` and the
    break-aware times ``timetochange``, ``timetoaddrem``, ``timeprevcombo``.
    """
    w = Window.partitionBy(entity).orderBy(date)
    prev_combo = F.lag("drugcombo").over(w)
    prev_date = F.lag(date).over(w)
    is_new = (prev_combo.isNull() | (prev_combo != F.col("drugcombo"))
              | (F.datediff(F.col(date), prev_date) > gap_days))
    on_cols = [f"on_{k.lower()}" for k in classes]
    runs = (state
            .withColumn("_new", is_new.cast("int"))
            .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(entity, "_run")
            .agg(F.max("drugcombo").alias("drugcombo"),
                 F.max("numdrugs").alias("numdrugs"),
                 *[F.max(c).alias(c) for c in on_cols],
                 F.min(date).alias("dcstartdate"),
                 F.max(date).alias("dcstopdate"))
            .drop("_run"))
    ws = Window.partitionBy(entity).orderBy("dcstartdate")
    next_start = F.lead("dcstartdate").over(ws)
    prev_start = F.lag("dcstartdate").over(ws)
    return (runs
            .withColumns({"_next": next_start, "_prev": prev_start,
                          "drugcomboorder": F.row_number().over(ws)})
            .withColumns({
                "nextdcdate": F.coalesce(F.col("_next"), F.col("dcstopdate")),
                "timetochange": F.when(
                    F.col("_next").isNull() | (F.datediff("_next", "dcstopdate") > gap_days),
                    F.datediff("dcstopdate", "dcstartdate")).otherwise(F.datediff("_next", "dcstartdate")),
                "timetoaddrem": F.datediff("_next", "dcstartdate"),
                "timeprevcombo": F.datediff("dcstartdate", "_prev"),
            })
            .drop("_next", "_prev"))


def _names(flags: list[tuple[str, Column]]) -> Column:
    joined = F.concat_ws(" & ", *[F.when(flag, F.lit(name)) for name, flag in flags])
    return F.when(joined != "", joined)


def describe_transitions(combos: DataFrame, classes: list[str], entity: str = "patid") -> DataFrame:
    """Classes added, removed and swapped against the previous and next period.

    The first period has nothing added or removed, the last nothing next.
    ``drugchange`` is add/remove/swap, else ``start of px`` for the first
    period and ``stop - break`` otherwise; ``nextdrugchange`` is add/remove/
    swap, else ``stop - end of px`` for the last period and ``stop - break``.
    """
    w = Window.partitionBy(entity).orderBy("dcstartdate")
    added, removed, next_added, next_removed = [], [], [], []
    for k in classes:
        on = F.col(f"on_{k.lower()}")
        prev = F.lag(on).over(w)
        nxt = F.lead(on).over(w)
        added.append((k, prev.isNotNull() & on & ~prev))
        removed.append((k, prev.isNotNull() & ~on & prev))
        next_added.append((k, nxt.isNotNull() & nxt & ~on))
        next_removed.append((k, nxt.isNotNull() & ~nxt & on))

    def count(flags):
        return sum((f.cast("int") for _, f in flags), F.lit(0)).cast("int")

    out = combos.withColumns({
        "add": count(added), "adddrug": _names(added),
        "rem": count(removed), "remdrug": _names(removed),
        "nextadd": count(next_added), "nextadddrug": _names(next_added),
        "nextrem": count(next_removed), "nextremdrug": _names(next_removed),
        "_first": F.lag("dcstartdate").over(w).isNull(),
    })
    add, rem, nadd, nrem = (F.col(c) for c in ("add", "rem", "nextadd", "nextrem"))
    return (out
            .withColumns({
                "swap": (add >= 1) & (rem >= 1),
                "nextswap": (nadd >= 1) & (nrem >= 1),
                "drugchange": (F.when((add >= 1) & (rem >= 1), "swap").when(add >= 1, "add")
                               .when(rem >= 1, "remove").when(F.col("_first"), "start of px")
                               .otherwise("stop - break")),
                "nextdrugchange": (F.when((nadd >= 1) & (nrem >= 1), "swap").when(nadd >= 1, "add")
                                   .when(nrem >= 1, "remove")
                                   .when(F.col("nextdcdate") == F.col("dcstopdate"), "stop - end of px")
                                   .otherwise("stop - break")),
                "multi_drug_start": add > 1,
            })
            .drop("_first"))
