"""Weights that make two groups alike, from logistic regressions fitted by aggregates.

Overlap weights: a row of the first group weighs one minus its probability of belonging there, a row of the second that
probability.  With a maximum-likelihood fit, every predictor then has the same weighted mean in both groups.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episodia.operators.regression import LEAST_EIGENVALUE

MAX_STEPS = 40
SETTLED = 1e-9  # largest change of a coefficient, per standard deviation of its predictor, at which a fit has settled
LEAST_CURVATURE = 1e-8  # below this the likelihood only levels off: the groups can be told apart without error


def _probability(predictors: list[str]) -> Column:
    terms = [F.col("_model.b")[j + 1] * (F.col(p) - F.col("_model.m")[j]) / F.col("_model.s")[j] for j, p in enumerate(predictors)]
    return 1 / (1 + F.exp(-sum(terms, F.col("_model.b")[0])))


def _with_models(rows: DataFrame, keys: list[str], models: dict[tuple, dict]) -> DataFrame:
    """``rows`` of the groups that have a model.  There is one model per group, and groups are few."""
    types = dict(rows.dtypes)
    schema = "".join(f"`{k}` {types[k]}, " for k in keys) + "_model struct<b: array<double>, m: array<double>, s: array<double>>"
    table = [(*group, tuple(map(np.ndarray.tolist, (m["b"], m["m"], m["s"])))) for group, m in models.items()]
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame(table, schema)), keys)


def fit_memberships(rows: DataFrame, keys: list[str], member: str, predictors: list[str], min_rows: int) -> dict[tuple, dict]:
    """One logistic regression of the flag ``member`` per group of ``keys``, by Newton's method.

    Each step is one aggregate over ``rows``; only sums reach the session, so groups must be few.  Groups with fewer than
    ``min_rows`` members or others are left out, and so are those whose coefficients have no unique finite solution.
    """
    n = len(predictors)
    pairs = list(combinations_with_replacement(range(n), 2))
    sums = rows.groupBy(*keys).agg(
        F.count_if(F.col(member)).alias("inside"), F.count_if(~F.col(member)).alias("outside"),
        *[F.avg(p).alias(f"m{j}") for j, p in enumerate(predictors)],
        *[F.covar_pop(predictors[i], predictors[j]).alias(f"c{i}_{j}") for i, j in pairs]).collect()
    open_, settled = {}, {}
    for r in sums:
        spread = np.sqrt([r[f"c{j}_{j}"] for j in range(n)])
        if min(r.inside, r.outside) < min_rows or not (spread > 0).all():
            continue
        together = np.array([[r[f"c{min(i, j)}_{max(i, j)}"] for j in range(n)] for i in range(n)]) / np.outer(spread, spread)
        if np.linalg.eigvalsh(together)[0] >= LEAST_EIGENVALUE:
            start = np.zeros(n + 1)
            start[0] = np.log(r.inside / r.outside)
            open_[tuple(r[k] for k in keys)] = {
                "b": start, "m": np.array([r[f"m{j}"] for j in range(n)]), "s": spread, "best": -np.inf, "from": start}
    pairs = list(combinations_with_replacement(range(n + 1), 2))
    p = F.col("_p")
    z = [F.lit(1.0), *[(F.col(c) - F.col("_model.m")[j]) / F.col("_model.s")[j] for j, c in enumerate(predictors)]]
    chance = F.greatest(F.when(F.col(member), p).otherwise(1 - p), F.lit(1e-300))
    for _ in range(MAX_STEPS):
        if not open_:
            break
        found = _with_models(rows, keys, open_).withColumn("_p", _probability(predictors)).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.avg(F.log(chance)).alias("fit"),
            *[F.avg((F.col(member).cast("int") - p) * z[j]).alias(f"g{j}") for j in range(n + 1)],
            *[F.avg(p * (1 - p) * z[i] * z[j]).alias(f"h{i}_{j}") for i, j in pairs]).collect()
        for r in found:
            key = tuple(r[k] for k in keys)
            model = open_[key]
            if r.fit < model["best"] - 1e-12:  # the last step went too far
                model["b"] = (model["b"] + model["from"]) / 2
                continue
            curvature = np.array([[r[f"h{min(i, j)}_{max(i, j)}"] for j in range(n + 1)] for i in range(n + 1)])
            if np.linalg.eigvalsh(curvature)[0] < LEAST_CURVATURE:
                del open_[key]
                continue
            step = np.linalg.solve(curvature, np.array([r[f"g{j}"] for j in range(n + 1)]))
            model.update({"from": model["b"], "b": model["b"] + step, "best": r.fit})
            if np.abs(step).max() < SETTLED:
                settled[key] = open_.pop(key)
    return settled


def overlap_weights(rows: DataFrame, keys: list[str], member: str, predictors: list[str], min_rows: int) -> DataFrame:
    """``rows`` of all groups with a fit (see ``fit_memberships``), with their ``weight``."""
    models = fit_memberships(rows, keys, member, predictors, min_rows)
    p = _probability(predictors)
    return _with_models(rows, keys, models).withColumn("weight", F.when(F.col(member), 1 - p).otherwise(p)).drop("_model")
