"""Range joins, best-row picks, prefix matching, runs, categories and clinical expressions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from episodia.functions.clinical import ckd_stage, convert_units, egfr_ckd_epi_2021
from episodia.operators.codes import numeric_codes, prefix_match
from episodia.operators.windows import pick_first, window_join

D = dt.date


def test_window_join_equals_brute_force(spark):
    rng = random.Random(7)
    base = D(2000, 1, 1)
    events = [(rng.randint(1, 5), base + dt.timedelta(days=rng.randint(0, 4000)), float(i)) for i in range(600)]
    anchors = [(rng.randint(1, 5), base + dt.timedelta(days=rng.randint(0, 4000)), i) for i in range(80)]
    ev = spark.createDataFrame(events, "patid long, date date, v double")
    an = spark.createDataFrame(anchors, "patid long, start date, a int")
    got = window_join(ev, an, "patid", "date", "start", -730, 7).select("a", "v", "diff")
    want = (ev.join(an, "patid").withColumn("diff", F.datediff("date", "start"))
            .filter(F.col("diff").between(-730, 7)).select("a", "v", "diff"))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() > 0


def test_pick_first_breaks_ties_in_key_order(spark):
    rows = [(1, -5, 7.0), (1, 5, 6.0), (1, -5, 6.0), (2, 3, 1.0)]
    df = spark.createDataFrame(rows, "k int, diff int, value double")
    best = pick_first(df, ["k"], [F.abs("diff"), F.col("value"), F.col("diff")], ["diff", "value"])
    got = {r.k: (r.diff, r.value) for r in best.collect()}
    # Equal distance and equal value: the smaller (earlier) offset wins.
    assert got == {1: (-5, 6.0), 2: (3, 1.0)}


def test_prefix_match_is_the_startswith_join(spark):
    codes = spark.createDataFrame([("I2", "a"), ("I21", "a"), ("I21", "b"), ("E1", "b"), ("Z3", "c")],
                                  "code string, list string")
    texts = spark.createDataFrame([(1, "I219"), (2, "I2"), (3, "E11X"), (4, "Q1"), (5, None), (6, "Z")],
                                  "id int, text string")
    got = prefix_match(texts, "text", codes, [2, 3]).select("id", "code", "list")
    want = texts.join(codes, F.expr("startswith(text, code)")).select("id", "code", "list")
    assert sorted(got.collect()) == sorted(want.collect())


def test_numeric_codes_keep_only_canonical_decimal_text(spark):
    codes = spark.createDataFrame([("123",), ("0123",), ("12a",), ("-5",), ("9223372036854775808",)], "code string")
    assert sorted(r.code_id for r in numeric_codes(codes).collect()) == [-5, 123]


def test_egfr_matches_the_published_equation(spark):
    df = spark.createDataFrame([(70.0, 50.0, 2), (120.0, 70.0, 1), (80.0, 40.0, 3)], "scr double, age double, g int")
    got = [r.e for r in df.select(egfr_ckd_epi_2021(F.col("scr"), F.col("age"), F.col("g")).alias("e")).collect()]

    def ref(scr_umol, age, female):
        scr = scr_umol / 88.4
        k, a = (0.7, -0.241) if female else (0.9, -0.302)
        v = 142 * min(scr / k, 1) ** a * max(scr / k, 1) ** -1.200 * 0.9938 ** age
        return v * (1.012 if female else 1.0)
    assert abs(got[0] - ref(70, 50, True)) < 1e-9
    assert abs(got[1] - ref(120, 70, False)) < 1e-9
    assert got[2] is None


def test_stage_cut_points(spark):
    df = spark.createDataFrame([(v,) for v in [90.0, 89.9, 60.0, 45.0, 44.9, 30.0, 15.0, 14.9]], "v double")
    got = [r.s for r in df.select(ckd_stage(F.col("v")).alias("s")).collect()]
    assert got == ["stage_1", "stage_2", "stage_2", "stage_3a", "stage_3b", "stage_3b", "stage_4", "stage_5"]


def test_unit_conversions(spark):
    rows = [("hba1c", 7.5, None), ("hba1c", 58.0, None), ("haemoglobin", 13.5, None),
            ("urinecreatinine", 9000.0, 285), ("urinecreatinine", 9.0, 218)]
    df = spark.createDataFrame(rows, "b string, v double, u int")
    got = [r.c for r in df.select(convert_units(F.col("b"), F.col("v"), F.col("u")).alias("c")).collect()]
    assert abs(got[0] - (7.5 - 2.152) / 0.09148) < 1e-9
    assert got[1:] == [58.0, 135.0, 9.0, 9.0]

