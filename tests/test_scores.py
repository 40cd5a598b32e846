"""Risk scores from supplied coefficients and range gates, against plain Python arithmetic.

Every model below is made up for the test; none is a published risk model.
"""

from __future__ import annotations

import math
import os

import pytest
from episodia.plans.dataset import (CVD_GATES, HF_GATES, SCORES, first_instance_dataset, risk_scores, risk_scores_query,
                                    score_inputs)
from episodia.sources import Extracts

COEF_SCHEMA = "model string, stratum string, term string, coefficient double"
BASE_SCHEMA = "model string, stratum string, horizon int, baseline_survival double"


def made_up_model(spark):
    coefs = spark.createDataFrame([
        ("m", "male", "age / 10", 0.5), ("m", "male", "ln(bmi)", -1.0), ("m", "male", "1", -2.0),
        ("m", "female", "age / 10", 0.4), ("m", "female", "smoker", 0.7),
    ], COEF_SCHEMA)
    bases = spark.createDataFrame([("m", "male", 5, 0.97), ("m", "female", 5, 0.98), ("m", "male", 10, 0.9)],
                                  BASE_SCHEMA)
    return coefs, bases


def expected(sex, age, bmi, smoker, horizon=5):
    s0 = {("male", 5): 0.97, ("female", 5): 0.98, ("male", 10): 0.9}.get((sex, horizon))
    if sex == "male" and s0 and None not in (age, bmi):
        lp = 0.5 * age / 10 - math.log(bmi) - 2.0
    elif sex == "female" and s0 and None not in (age, smoker):
        lp = 0.4 * age / 10 + 0.7 * smoker
    else:
        return None, None
    return 100 * (1 - s0 ** math.exp(lp)), lp


def test_risk_scores_on_the_sample_extract(spark, data_root):
    x = Extracts(spark, os.path.join(data_root, "sf0.001"))
    coefs = spark.createDataFrame(
        [(m, s, "age_at_start / 10", 0.3) for m in ("qrisk2", "qdiabeteshf") for s in ("male", "female")]
        + [(m, s, "bp_meds + cvd", 0.2) for m in ("qrisk2", "qdiabeteshf") for s in ("male", "female")],
        COEF_SCHEMA)
    bases = spark.createDataFrame([(m, s, h, 0.95) for m, h, *_ in SCORES for s in ("male", "female")], BASE_SCHEMA)
    got = risk_scores(x, coefs, bases)
    inputs = {(r.patid, r.dstartdate, r.drugclass): r for r in score_inputs(first_instance_dataset(x)).collect()}
    rows = got.collect()
    assert len(rows) == len(inputs) > 0
    assert any(r.qrisk2_10yr_score is not None for r in rows)

    def ok(r, rules):
        for rule in rules:
            v = r[rule.column]
            if v is None:
                if not rule.missing_ok:
                    return None
                continue
            if (rule.lower is not None and v < rule.lower) or (rule.upper is not None and v > rule.upper):
                return False
        return True

    for row in rows:
        r = inputs[(row.patid, row.dstartdate, row.drugclass)]
        if r.sex in ("male", "female") and r.age_at_start is not None:
            lp = 0.3 * r.age_at_start / 10 + 0.2 * (r.bp_meds + (r.cvd if r.cvd is not None else math.nan))
            risk = 100 * (1 - 0.95 ** math.exp(lp)) if not math.isnan(lp) else None
        else:
            risk = None
        for out, rules in (("qrisk2_10yr_score", CVD_GATES), ("qdiabeteshf_5yr_score", HF_GATES)):
            want = risk if ok(r, rules) else None
            if want is None:
                assert row[out] is None
            else:
                assert row[out] == pytest.approx(want)
