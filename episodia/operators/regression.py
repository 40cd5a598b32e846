"""Ordinary least squares per group, from means and covariances that one aggregate gathers."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Below this smallest eigenvalue of their correlations, predictors count as dependent on each other.
LEAST_EIGENVALUE = 1e-10


def least_squares(rows: DataFrame, group: str, predictors: list[str], outcome: str, min_rows: int) -> DataFrame:
    """Coefficients per group: ``intercept`` and one column per predictor, with ``n_rows``.

    Groups with fewer than ``min_rows`` rows are left out, and so are those whose rows do not determine every coefficient.
    Rows with a null take no part.  The data are only aggregated; each group sends one row of sums to be solved, so groups
    must be few, such as drug classes.
    """
    complete = rows.dropna(subset=[*predictors, outcome])
    pairs = [*combinations_with_replacement(predictors, 2), *[(p, outcome) for p in predictors]]
    sums = complete.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(f"mean_{c}") for c in [*predictors, outcome]],
        *[F.covar_samp(a, b).alias(f"{a}*{b}") for a, b in pairs])
    found = []
    for r in sums.filter(F.col("n_rows") >= min_rows).collect():
        spread = np.sqrt([r[f"{p}*{p}"] for p in predictors])
        if not (spread > 0).all():
            continue
        together = np.array([[r[f"{a}*{b}"] if f"{a}*{b}" in r else r[f"{b}*{a}"] for b in predictors] for a in predictors])
        together /= np.outer(spread, spread)
        if np.linalg.eigvalsh(together)[0] < LEAST_EIGENVALUE:
            continue
        slopes = np.linalg.solve(together, np.array([r[f"{p}*{outcome}"] for p in predictors]) / spread) / spread
        intercept = r[f"mean_{outcome}"] - slopes @ [r[f"mean_{p}"] for p in predictors]
        found.append((r[group], r["n_rows"], float(intercept), *slopes.tolist()))
    columns = "".join(f", `{p}` double" for p in predictors)
    return rows.sparkSession.createDataFrame(found, f"`{group}` string, n_rows long, intercept double{columns}")


def fitted_values(models: DataFrame, group: str, predictors: list[str], name: str = "fitted") -> Column:
    """Array with one entry per model of ``least_squares``: the group's name and its value for the row's predictors."""
    entries = [F.struct(F.lit(m[group]).alias(group),
                        sum((F.col(p) * m[p] for p in predictors), F.lit(m["intercept"])).alias(name))
               for m in models.orderBy(group).collect()]
    return F.array(*entries).cast(f"array<struct<{group}: string, {name}: double>>")
