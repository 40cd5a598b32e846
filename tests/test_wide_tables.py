"""Wide tables hold exactly what the long tables behind them say, and the cohort tables what their parts say."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from episodia.plans import biomarkers, codes, cohort, dataset, events, prescriptions
from episodia.sources import Extracts

EP = ("patid", "dstartdate", "drugclass")


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def by_episode(rows) -> dict:
    found = {tuple(r[c] for c in EP): r for r in rows}
    assert len(found) == len(rows)
    return found


def filled(rows, prefixes: tuple[str, ...]) -> int:
    """Number of values in the columns that start with one of ``prefixes``."""
    names = [c for c in rows[0].__fields__ if c.startswith(prefixes)]
    return sum(r[c] is not None for r in rows for c in names)


def test_baseline_table_is_the_pivot_of_its_picks(spark, folder):
    x = Extracts(spark, folder)
    rows, picks = biomarkers.baseline_biomarkers_query(spark, folder).collect(), biomarkers.baseline_picks(x).collect()
    wide = by_episode(rows)
    assert len(wide) == prescriptions.class_episodes(x).count()
    for p in picks:
        r = wide[tuple(p[c] for c in EP)]
        assert (r[f"pre{p.biomarker}"], r[f"pre{p.biomarker}date"], r[f"pre{p.biomarker}drugdiff"]) == (p.value, p.date, p["diff"])
    assert filled(rows, ("pre",)) == 3 * len(picks)


def test_response_table_is_the_pivot_of_its_picks(spark, folder):
    x = Extracts(spark, folder)
    rows, picks = biomarkers.response_biomarkers_query(spark, folder).collect(), biomarkers.response_picks(x).collect()
    wide = by_episode(rows)
    for p in picks:
        r, name = wide[tuple(p[c] for c in EP)], f"post{p.biomarker}{p.horizon}"
        assert (r[name], r[f"{name}date"], r[f"{name}drugdiff"]) == (p.value, p.date, p["diff"])
    assert filled(rows, ("post",)) == 3 * len(picks)
    changes = biomarkers.baseline_change(x).filter("change is not null").collect()
    assert changes and all(wide[tuple(c[k] for k in EP)][f"{c.biomarker}resp{c.horizon}"] == c.change for c in changes)


def test_comorbidity_table_is_the_pivot_of_its_features(spark, folder):
    x = Extracts(spark, folder)
    wide = by_episode(events.comorbidity_features_query(spark, folder).collect())
    features = {(*(f[c] for c in EP), f.concept): f for f in events.prepost_features(x).collect()}
    assert len(wide) == prescriptions.class_episodes(x).count()
    for key, r in wide.items():
        for c in ("heartfailure", "primary_stroke", "falls"):
            f = features.get((*key, c))
            before, after = (f.pre_first, f.post_first) if f else (None, None)
            assert (r[f"predrug_earliest_{c}"], r[f"postdrug_first_{c}"]) == (before, after)
            assert (r[f"predrug_{c}"], r[f"postdrug_{c}"]) == (int(before is not None), int(after is not None))


def test_cohort_tables_agree_with_their_parts(spark, folder):
    x = Extracts(spark, folder)
    people = {r.patid: r for r in cohort.t1t2_cohort_query(spark, folder).collect()}
    types = {r.patid: r for r in cohort.diabetes_type_classification_query(spark, folder).collect()}
    profiles = {r.patid: r for r in cohort.cohort_profile(x).collect()}
    assert people.keys() == types.keys() and people
    for k, r in people.items():
        assert (r.diabetes_type, r.dm_diag_date_all, r.with_hes) == (types[k].diabetes_type, types[k].dm_diag_date_all, profiles[k].with_hes)
    rows = by_episode(dataset.analysis_cohort_episodes_query(spark, folder).collect())
    want = {tuple(e[c] for c in EP): e for e in prescriptions.class_episodes(x).collect()
            if e.patid in people and people[e.patid].diabetes_type == "type 2" and people[e.patid].with_hes == 1}
    assert rows.keys() == want.keys()
    for key, r in rows.items():
        p = people[r.patid]
        near = dt.timedelta(0) <= p.dm_diag_date_all - p.regstartdate < dt.timedelta(91)
        assert r.dm_diag_date_all == (None if near else p.dm_diag_date_all)
        assert r.drugline_all == (None if p.dm_diag_date_all < p.regstartdate else want[key].drugline_all)


def test_approximate_counts_are_near_the_exact_ones(spark, folder):
    exact = {r.list_name: r[1] for r in codes.valid_matches(Extracts(spark, folder)).select("list_name", "patid").distinct()
             .groupBy("list_name").count().collect()}
    got = {r.list_name: r.n_patients for r in codes.patient_count_by_concept_approx_query(spark, folder).collect()}
    assert got.keys() == exact.keys() and all(got[k] == pytest.approx(exact[k], rel=0.05, abs=1) for k in exact)
