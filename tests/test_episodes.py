"""Episode, state and combination operators on hand-made prescription days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from episodia import CLASSES
from episodia.operators.combos import build_combo_episodes, describe_transitions
from episodia.operators.episodes import build_episodes, flag_episode_bounds, number_episodes
from episodia.operators.state import reconstruct_state, widen_script_days

D = dt.date


def days(spark, rows):
    return spark.createDataFrame(rows, "patid long, date date, drugclass string, coverage double, drugsubstances string")


def worked_patient(spark):
    # MFN on 4 dates, SU on 2, as in the documented worked example.
    rows = [(1, D(2010, 1, 1), "MFN", 30.0, "m"), (1, D(2010, 3, 1), "MFN", 30.0, "m"),
            (1, D(2010, 6, 1), "MFN", 30.0, "m"), (1, D(2011, 6, 1), "MFN", 30.0, "m"),
            (1, D(2010, 6, 1), "SU", 30.0, "s"), (1, D(2010, 8, 1), "SU", 30.0, "s")]
    return flag_episode_bounds(days(spark, rows))


def test_class_episodes_of_worked_patient(spark):
    eps = number_episodes(build_episodes(worked_patient(spark)))
    got = {(r.drugclass, r.dstartdate, r.dstopdate, r.timeondrug, r.drugorder, r.druginstance, r.drugline_all)
           for r in eps.collect()}
    assert got == {("MFN", D(2010, 1, 1), D(2010, 6, 1), 151, 1, 1, 1),
                   ("SU", D(2010, 6, 1), D(2010, 8, 1), 61, 2, 1, 2),
                   ("MFN", D(2011, 6, 1), D(2011, 6, 1), 0, 3, 2, 1)}


def test_state_and_combinations_of_worked_patient(spark):
    state = reconstruct_state(widen_script_days(worked_patient(spark), CLASSES), CLASSES)
    got = {(r.date, r.drugcombo, r.numdrugs, r.timetolastpx) for r in state.collect()}
    assert got == {(D(2010, 1, 1), "MFN", 1, 516), (D(2010, 3, 1), "MFN", 1, 457),
                   (D(2010, 6, 1), "MFN_SU", 2, 365), (D(2010, 8, 1), "SU", 1, 304),
                   (D(2011, 6, 1), "MFN", 1, 0)}
    combos = describe_transitions(build_combo_episodes(state, CLASSES), CLASSES)
    got = {(r.drugcombo, r.dcstartdate, r.dcstopdate, r.nextdcdate, r.timetochange, r.timetoaddrem,
            r.timeprevcombo, r.adddrug, r.remdrug, r.drugchange, r.nextdrugchange, r.multi_drug_start)
           for r in combos.collect()}
    assert got == {
        ("MFN", D(2010, 1, 1), D(2010, 3, 1), D(2010, 6, 1), 151, 151, None, None, None, "start of px", "add", False),
        ("MFN_SU", D(2010, 6, 1), D(2010, 6, 1), D(2010, 8, 1), 61, 61, 151, "SU", None, "add", "remove", False),
        ("SU", D(2010, 8, 1), D(2010, 8, 1), D(2011, 6, 1), 0, 304, 61, None, "MFN", "remove", "swap", False),
        ("MFN", D(2011, 6, 1), D(2011, 6, 1), D(2011, 6, 1), 0, None, 304, "MFN", "SU", "swap",
         "stop - end of px", False),
    }


def test_gap_of_183_days_continues_and_184_splits(spark):
    start = D(2015, 1, 1)
    rows = [(1, start, "SU", None, "s"), (1, start + dt.timedelta(days=183), "SU", None, "s"),
            (2, start, "SU", None, "s"), (2, start + dt.timedelta(days=184), "SU", None, "s")]
    eps = build_episodes(flag_episode_bounds(days(spark, rows)))
    counts = {r.patid: r["count"] for r in eps.groupBy("patid").count().collect()}
    assert counts == {1: 1, 2: 2}


def test_single_script_is_start_and_stop(spark):
    flagged = flag_episode_bounds(days(spark, [(1, D(2020, 1, 1), "TZD", None, "t")])).first()
    assert flagged.dstart and flagged.dstop and flagged.numstart == 1 and flagged.numstop == 1


def test_lines_of_therapy_rank_first_instances_only(spark):
    # MFN, SU, MFN again after a long break, then TZD: lines 1, 2, 1, 3.
    rows = [(1, D(2010, 1, 1), "MFN", None, "m"), (1, D(2011, 1, 1), "SU", None, "s"),
            (1, D(2013, 1, 1), "MFN", None, "m"), (1, D(2014, 1, 1), "TZD", None, "t")]
    eps = number_episodes(build_episodes(flag_episode_bounds(days(spark, rows))))
    got = sorted((r.dstartdate, r.drugclass, r.drugline_all) for r in eps.collect())
    assert [g[2] for g in got] == [1, 2, 1, 3]


def test_two_classes_started_together_share_order_and_first_combo_adds_nothing(spark):
    rows = [(1, D(2012, 5, 1), "MFN", None, "m"), (1, D(2012, 5, 1), "SU", None, "s"),
            (1, D(2012, 9, 1), "MFN", None, "m"), (1, D(2012, 9, 1), "SU", None, "s"),
            (1, D(2012, 9, 1), "DPP4", None, "d"), (1, D(2012, 9, 1), "GLP1", None, "g")]
    flagged = flag_episode_bounds(days(spark, rows))
    eps = number_episodes(build_episodes(flagged))
    orders = {r.drugclass: r.drugorder for r in eps.collect()}
    assert orders["MFN"] == orders["SU"] == 1 and orders["DPP4"] == orders["GLP1"] == 3
    state = reconstruct_state(widen_script_days(flagged, CLASSES), CLASSES)
    combos = describe_transitions(build_combo_episodes(state, CLASSES), CLASSES).orderBy("dcstartdate").collect()
    assert combos[0].add == 0 and combos[0].multi_drug_start is False
    assert combos[1].add == 2 and combos[1].adddrug == "DPP4 & GLP1" and combos[1].multi_drug_start is True


def test_same_combination_after_long_break_is_a_new_period(spark):
    rows = [(1, D(2010, 1, 1), "MFN", None, "m"), (1, D(2010, 2, 1), "MFN", None, "m"),
            (1, D(2012, 1, 1), "MFN", None, "m")]
    state = reconstruct_state(widen_script_days(flag_episode_bounds(days(spark, rows)), CLASSES), CLASSES)
    combos = describe_transitions(build_combo_episodes(state, CLASSES), CLASSES).orderBy("dcstartdate").collect()
    assert [c.drugcombo for c in combos] == ["MFN", "MFN"]
    assert combos[0].nextdrugchange == "stop - break" and combos[1].drugchange == "stop - break"
    assert combos[0].timetochange == 31


def test_insulin_bounds_carried_to_every_date_in_the_episode(spark):
    rows = [(1, D(2010, 1, 1), "INS", None, "i"), (1, D(2010, 3, 1), "MFN", None, "m"),
            (1, D(2010, 4, 1), "INS", None, "i")]
    state = reconstruct_state(widen_script_days(flag_episode_bounds(days(spark, rows)), CLASSES), CLASSES)
    got = {r.date: (r.ins_startdate, r.ins_stopdate) for r in state.collect()}
    assert got[D(2010, 3, 1)] == (D(2010, 1, 1), D(2010, 4, 1))
    assert sorted(r.numdrugs for r in state.collect()) == [1, 1, 2]
