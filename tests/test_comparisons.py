"""Comparisons between drug classes, responses and the diabetes type, by hand-made rows and plain arithmetic."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from episodia import CLASSES
from episodia.operators.episodes import days_covered, flag_episode_bounds
from episodia.operators.regression import fitted_values, least_squares
from episodia.operators.state import reconstruct_state, widen_script_days
from episodia.operators.survival import event_free_survival
from episodia.plans import cohort, comparisons, prescriptions, response
from episodia.sources import Extracts

START = dt.date(2010, 1, 1)


def day(n: int | None) -> dt.date | None:
    return None if n is None else START + dt.timedelta(days=n)


def prepared(spark, folder: str, **tables) -> Extracts:
    """Extracts whose named intermediate tables are given instead of built."""
    x = Extracts(spark, folder)
    x._memo.update(tables)
    return x


def test_survival_curve_computed_by_hand(spark):
    # Made-up follow-up of group a: events on days 2, 2 and 5, leavers on days 2, 3 and 9; nobody in b has an event.
    rows = [("a", 2, True), ("a", 2, True), ("a", 2, False), ("a", 3, False), ("a", 5, True), ("a", 9, False), ("b", 4, False)]
    got = event_free_survival(spark.createDataFrame(rows, "g string, day int, event boolean"), ["g"]).orderBy("day").collect()
    assert [(r.g, r.day, r.n_at_risk, r.n_events) for r in got] == [("a", 2, 6, 2), ("a", 5, 2, 1)]
    assert [r.survival for r in got] == pytest.approx([4 / 6, 4 / 6 * 1 / 2])


def test_survival_reaches_zero_when_all_have_the_event(spark):
    rows = spark.createDataFrame([("a", 1, True), ("a", 2, True)], "g string, day int, event boolean")
    assert [r.survival for r in event_free_survival(rows, ["g"]).orderBy("day").collect()] == [0.5, 0.0]


def test_least_squares_equals_a_plain_fit(spark):
    draw = np.random.default_rng(4)
    rows, want = [], {}
    for name, n in (("full", 40), ("exact", 12), ("few", 9), ("constant", 20), ("twin", 20)):
        a, b = draw.normal(50, 12, n), draw.normal(1e4, 3, n)
        if name == "constant":
            b = np.full(n, 1e4)
        if name == "twin":
            b = 3 * a - 7  # says the same as a
        y = 2 + 0.5 * a - 0.1 * b + draw.normal(0, 1, n)
        rows += [(name, *map(float, r)) for r in zip(a, b, y)]
        want[name] = np.linalg.lstsq(np.column_stack([np.ones(n), a, b]), y, rcond=None)[0]
    data = spark.createDataFrame(rows + [("full", 1.0, None, 3.0), ("full", 1.0, 2.0, None)], "g string, a double, b double, y double")
    models = least_squares(data, "g", ["a", "b"], "y", min_rows=10)
    found = {r.g: r for r in models.collect()}
    assert set(found) == {"full", "exact"} and found["full"].n_rows == 40
    for name, r in found.items():
        assert [r.intercept, r.a, r.b] == pytest.approx(want[name], rel=1e-6)
    fits = data.limit(3).select("a", "b", fitted_values(models, "g", ["a", "b"]).alias("f")).collect()
    for r in fits:
        assert [f.g for f in r.f] == ["exact", "full"]
        assert r.f[1].fitted == pytest.approx(want["full"] @ [1, r.a, r.b])
    assert data.select(fitted_values(models.limit(0), "g", ["a", "b"]).alias("f")).first().f == []


def test_predicted_classes_are_ranked_for_every_episode(spark, data_root, monkeypatch):
    models = spark.createDataFrame([("MFN", 10, 0.0, 0.0, -0.1, 0.0, 0.0), ("SU", 10, 0.0, 0.0, -0.1, 0.0, 0.0),
                                    ("TZD", 10, -30.0, 0.0, 0.0, 0.0, 0.0)],
                                   "drugclass string, n_rows long, intercept double, age_at_start double, hba1c double, egfr double, bmi double")
    people = spark.createDataFrame([(1, START, "MFN", 50.0, 70.0, 80.0, 30.0), (1, START, "SU", 50.0, 400.0, 80.0, 30.0)],
                                   "patid long, dstartdate date, drugclass string, age_at_start double, hba1c double, egfr double, bmi double")
    monkeypatch.setattr(response, "response_predictors", lambda x: people)
    x = prepared(spark, os.path.join(data_root, "sf0.001"), response_models=models)
    got = {(r.drugclass, r.candidate_class): (round(r.predicted_change, 6), r.preference) for r in response.predicted_response(x).collect()}
    assert got == {("MFN", "MFN"): (-7, 2), ("MFN", "SU"): (-7, 2), ("MFN", "TZD"): (-30, 1),
                   ("SU", "MFN"): (-40, 1), ("SU", "SU"): (-40, 1), ("SU", "TZD"): (-30, 3)}


def test_each_action_after_a_high_hba1c(spark, data_root):
    # Patient, start, stop, days to change, next start, next change, end of record, HbA1c readings by day; all made up.
    cases = {
        "add": (0, 100, 200, 200, "add", None, [(91, 60.0), (150, 90.0), (91 + 365, 48.0)]),
        "swap": (0, 100, 200, 200, "swap", None, [(90, 99.0), (200, 59.0)]),  # still in force on the day of change
        "continue": (0, 500, 500, 500, "stop - end of px", None, [(100, 70.0), (374, 50.0), (557, 40.0)]),
        "stop - break": (0, 200, 200, 400, "add", None, [(120, 70.0)]),
        "stop - end of px": (0, 200, 200, 200, "stop - end of px", 400, [(120, 70.0)]),
        "unclear": (0, 200, 200, 200, "stop - end of px", 300, [(120, 70.0), (120 + 364, 55.0), (120 + 366, 54.0)]),
        None: (0, 200, 200, 200, "add", None, [(120, 58.0), (90, 80.0), (201, 80.0)]),
    }
    periods, ends, readings = [], [], []
    for patid, (start, stop, ttc, nxt, change, end, values) in enumerate(cases.values()):
        periods += [(patid, day(start), day(stop), f"c{patid}", ttc, day(nxt), change)]
        ends.append((patid, day(end)))
        readings += [(patid, "hba1c", day(d), v) for d, v in values] + [(patid, "sbp", day(130), 140.0)]
    x = prepared(
        spark, os.path.join(data_root, "sf0.001"),
        combo_periods=spark.createDataFrame(periods, "patid long, dcstartdate date, dcstopdate date, drugcombo string, "
                                                     "timetochange int, nextdcdate date, nextdrugchange string"),
        valid_dates=spark.createDataFrame(ends, "patid long, end_date date"),
        clean_series=spark.createDataFrame(readings, "patid long, biomarker string, date date, testvalue double"))
    got = {r.patid: r for r in response.high_hba1c_actions(x).collect()}
    assert [got[k].action if k in got else None for k in range(len(cases))] == list(cases)
    assert (got[0].index_date, got[0].index_hba1c, got[0].later_hba1c, got[0].hba1c_change) == (day(91), 60.0, 48.0, -12.0)
    assert (got[1].index_date, got[1].later_date) == (day(200), None)
    assert (got[2].later_date, got[2].later_hba1c) == (day(374), 50.0)  # 91 days off the best day, not 92
    assert (got[5].later_date, got[5].later_hba1c) == (day(486), 54.0)  # equally near: the smaller value


def test_rate_ratios_of_swapped_classes_are_inverse(spark, data_root):
    rows = spark.createDataFrame([("MFN", "af", 4, 6), ("SU", "af", 2, 9), ("SU", "falls", 0, 1), ("MFN", None, 50, 50),
                                  ("SU", None, 40, 40), ("TZD", None, 3, 3)],
                                 "drugclass string, concept string, prior_events long, later_events long")
    x = prepared(spark, os.path.join(data_root, "sf0.001"), events_around_start=rows)
    got = {(r.drugclass, r.comparator, r.concept): r for r in comparisons.prior_event_rate_ratio(x).collect()}
    assert len(got) == 10  # all six pairs have af in one class; four pairs have falls
    assert got["MFN", "SU", "af"].rate_ratio == pytest.approx(6 * 2 / (9 * 4))
    assert got["SU", "MFN", "af"].rate_ratio == pytest.approx(1 / got["MFN", "SU", "af"].rate_ratio)
    assert got["TZD", "SU", "falls"].rate_ratio is None and got["TZD", "SU", "falls"].comparator_later_events == 1
    assert ("TZD", "MFN", "falls") not in got


def test_days_covered_with_overlaps_and_gaps(spark):
    # Made-up supplies: leftover stock carried over, an unknown one inside a gap, and one that outlasts the episode.
    cases = {1: ([(0, 30.0), (20, 30.0), (90, 5.0)], (90, 60, 30, 0)),
             2: ([(0, None), (40, None), (70, 10.0), (100, 10.0)], (100, 10, 70, 2)),
             3: ([(0, 500.0), (50, 500.0), (60, 1.0)], (60, 60, 0, 0)),
             4: ([(0, 28.0)], (0, 0, 0, 0)),
             5: ([(0, 9.5), (10, 0.4), (30, 1.0)], (30, 10, 20, 0))}
    rows = [(k, day(d), "MFN", c) for k, (days, _) in cases.items() for d, c in days]
    flagged = flag_episode_bounds(spark.createDataFrame(rows, "patid long, date date, drugclass string, coverage double"))
    got = {r.patid: (r.timeondrug, r.covered_days, r.longest_gap, r.n_unknown) for r in days_covered(flagged).collect()}
    assert got == {k: want for k, (_, want) in cases.items()}


# Diagnosis and first insulin in days since 2010, age at diagnosis, code counts, current tablets, code after the birth year.
TYPES = {
    "codes for type 1 outnumber those for type 2": ((0, 900, 60, 4, 2, 1, 0), "type 1", None),
    "type 1 codes only": ((0, 900, 60, 1, 0, None, 0), "type 1", None),
    "too few type 1 codes": ((0, 0, 20, 3, 2, None, 0), "type 2", None),
    "no insulin": ((0, None, 20, 5, 0, None, 0), "type 2", None),
    "young, insulin within a year": ((0, 365, 34, 0, 0, 1, 0), "type 1", None),
    "young, insulin later": ((0, 366, 34, 0, 0, None, 0), "type 2", None),
    "young, long on insulin alone": ((-400, 900, 30, 0, 0, None, -400), "type 1", None),
    "young, long on insulin with tablets": ((-400, 900, 30, 0, 0, 1, -400), "type 2", None),
    "not young": ((0, 10, 35, 0, 0, None, 0), "type 2", None),
    "type depends on a code of the birth year": ((-400, 2000, 0.1, 0, 0, None, 800), "unclassifiable", "type_differs"),
    "no date after the birth year": ((0, None, 0.1, 0, 0, None, None), None, "no_later_date"),
    "diagnosis in the birth year": ((200, None, 0.1, 0, 0, None, 200), None, "birth_year_diagnosis"),
}


def test_each_rule_for_the_type_of_diabetes(spark, data_root, monkeypatch):
    diagnoses, people, counts, tablets = [], [], [], []
    for k, ((diagnosed, insulin, age, t1, t2, tablet, later_code), *_) in enumerate(TYPES.values()):
        born = day(diagnosed - round(age * 365.25))
        diagnoses.append((k, day(diagnosed), None, None, day(insulin), day(diagnosed), day(later_code), born))
        people.append((k, day(-200), born.year))
        counts += [(k, t1, t2)] * bool(t1 or t2)
        tablets.append((k, tablet))
    monkeypatch.setattr(cohort, "typed_code_counts", lambda x: spark.createDataFrame(
        counts, "patid long, type1_code_count long, type2_code_count long"))
    given = dict(
        earliest_diagnosis=spark.createDataFrame(diagnoses, "patid long, first_code date, first_hba1c date, first_tablet date, "
                                                 "first_insulin date, dm_diag_date_all date, first_code_post_yob date, dob date"),
        registration=spark.createDataFrame(people, "patid long, regstartdate date, yob int"),
        insulin_current_tablet=spark.createDataFrame(tablets, "patid long, current_oha int"))
    x = prepared(spark, os.path.join(data_root, "sf0.001"), **given)
    monkeypatch.setattr(x, "stored", lambda name, build, **_: x.derived(name, build))
    problems = {r.patid: r.problem for r in cohort.type_assessment(x).collect()}
    final = {r.patid: r for r in cohort.diabetes_type(x).collect()}
    got = {name: (final[k].diabetes_type if k in final else None, problems[k]) for k, name in enumerate(TYPES)}
    assert got == {name: (kind, problem) for name, (_, kind, problem) in TYPES.items()}
    near = final[list(TYPES).index("not young")]
    assert near.dm_diag_codetype == 1 and near.dm_diag_flag is False and near.dm_diag_date == day(0)


def test_checks_on_prescriptions_can_fail(spark, data_root, tmp_path, monkeypatch):
    x = Extracts(spark, os.path.join(data_root, "sf0.001"), store_root=str(tmp_path))
    products = x.lookup("product_lookup")
    other = x.lookup
    monkeypatch.setattr(x, "lookup", lambda name: products.union(products) if name == "product_lookup" else other(name))
    with pytest.raises(AssertionError, match="by kind"):
        prescriptions.script_days(x)
    # Made-up script-days in which a class starts twice without a stop: the count of drugs then differs from the flags.
    rows = [(1, day(0), "MFN", True, False), (1, day(9), "MFN", True, False), (1, day(9), "SU", True, True)]
    days = spark.createDataFrame(rows, "patid long, date date, drugclass string, dstart boolean, dstop boolean")
    state = reconstruct_state(widen_script_days(days, CLASSES, values=()), CLASSES).orderBy("date").collect()
    assert [(r.numdrugs, r.drugcombo) for r in state] == [(1, "MFN"), (3, "MFN_SU")]
