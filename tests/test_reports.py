"""Report tables, data releases, lookups from text and weighted comparisons, on rows that each test makes up."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from episodia.operators.weighting import fit_memberships, overlap_weights
from episodia.plans.lookups import load_lookups
from episodia.plans.releases import episode_store, update_episodes
from episodia.sources import Extracts
from episodia.sources.delimited import read_delimited

START = dt.date(2010, 1, 1)


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def test_releases_replace_only_what_changed(spark, tmp_path):
    schema = "patid long, drugclass string, dstartdate date, dstopdate date"
    frame = lambda rows: spark.createDataFrame([(p, c, day(a), day(b)) for p, c, a, b in rows], schema)
    table = episode_store(spark, str(tmp_path / "episodes"))
    first = [(1, "MFN", 273, 400), (2, "SU", 0, 10), (3, "SU", 0, 10), (4, "TZD", 5, 6)]
    second = [(1, "MFN", 212, 400), (2, "SU", 0, 90), (3, "SU", 0, 10), (5, "INS", 1, 1)]
    assert {r.change for r in update_episodes(table, frame(first)).collect()} == {"added"}
    before = table.places()
    got = {(r.patid, (r.dstartdate - START).days): r.change for r in update_episodes(table, frame(second)).collect()}
    assert got == {(1, 273): "removed", (1, 212): "added", (2, 0): "stop_moved", (3, 0): "unchanged", (4, 5): "removed", (5, 1): "added"}
    assert sorted(table.read().collect()) == sorted(frame(second).collect())
    kept = frame(first).filter("patid = 3").select(table.bucket()).first()[0]
    places = table.places()
    assert places[kept] == before[kept]
    assert {r.change for r in update_episodes(table, frame(second)).collect()} == {"unchanged"}
    assert table.places() == places and sorted(table.read().collect()) == sorted(frame(second).collect())


def test_stored_buckets_join_without_a_shuffle(spark, tmp_path):
    x = Extracts(spark, str(tmp_path), store_root=str(tmp_path / "it's stored"))
    rows = spark.range(1000).selectExpr("id % 97 as patid", "id")
    a, b = x.bucketed("a", lambda: rows), x.bucketed("b", lambda: rows.withColumnRenamed("id", "other").filter("patid > 3"))
    again = Extracts(spark, str(tmp_path), store_root=str(tmp_path / "it's stored")).bucketed("a", None)  # is not built again
    assert again.count() == 1000
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = a.join(b, "patid")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Join" in plan
        assert joined.count() == rows.alias("a").join(rows.alias("b"), "patid").filter("patid > 3").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lookups_keep_every_character(spark, tmp_path):
    texts = ["plain", " outer  ", "007", 'say "no"', "a,b\tc", "two\nlines", "two\r\nlines", "Süß ∞", "", "\\", "#x", "null", '"']
    quote = lambda t: "" if t is None else '"' + t.replace('"', '""') + '"'
    lines = ["drug_substance\tdrug_class", *[f"{quote(t)}\t{quote(c)}" for t, c in zip(texts, [None, "", *texts[2:]])]]
    (tmp_path / "s.txt").write_bytes("\n".join(lines).encode())
    (tmp_path / "d.csv").write_text('lsoa_code,imd_decile\n"E2",\n"E1",7\n')
    (tmp_path / "t.csv").write_text('GEO_CODE,TDS\nE1,-0.1\n"E3",2.5e-3\n')
    rows = load_lookups(spark, *[str(tmp_path / f) for f in ("s.txt", "d.csv", "t.csv")]).collect()
    assert {r.code: r.drugclass for r in rows if r.lookup == "substance"} == dict(zip(texts, [None, "", *texts[2:]]))
    assert {tuple(r)[1:] for r in rows if r.lookup == "area"} == {("E1", None, 7, -0.1), ("E2", None, None, None), ("E3", None, None, 0.0025)}
    with pytest.raises(Exception, match="(?i)header"):
        read_delimited(spark, str(tmp_path / "d.csv"), {"code": ("code", "string"), "imd_decile": ("d", "int")}).collect()
    with pytest.raises(Exception, match="(?i)malformed"):
        read_delimited(spark, str(tmp_path / "t.csv"), {"GEO_CODE": ("code", "string"), "TDS": ("d", "int")}).collect()


def test_weights_make_groups_alike(spark):
    draw = np.random.default_rng(8)
    rows = []
    for name, n in (("good", 300), ("apart", 40), ("constant", 40), ("few", 12)):
        a, b = draw.normal(60, 10, n), draw.normal(2015, 2, n)
        first = draw.random(n) < 1 / (1 + np.exp(-(a - 62) / 8))
        if name == "apart":
            first = a > 60  # told apart by a alone
        if name == "constant":
            b[:] = 2015
        if name == "few":
            first = np.arange(n) < 4
        rows += [(name, bool(f), float(x), float(y)) for f, x, y in zip(first, a, b)]
    data = spark.createDataFrame(rows, "g string, first boolean, a double, b double")
    assert set(fit_memberships(data, ["g"], "first", ["a", "b"], 10)) == {("good",)}
    got = overlap_weights(data, ["g"], "first", ["a", "b"], 10).toPandas()
    mean = lambda side, c: np.average(got[c][got["first"] == side], weights=got.weight[got["first"] == side])
    assert len(got) == 300 and got.weight.between(0, 1).all()
    for c in ("a", "b"):
        assert mean(True, c) == pytest.approx(mean(False, c), rel=1e-9)
    assert overlap_weights(data.limit(0), ["g"], "first", ["a", "b"], 10).count() == 0
