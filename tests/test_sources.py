"""Written tables, published outputs, upserts, ingestion and checks."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from episodia.plans.biomarkers import baseline_picks
from episodia.plans.cohort import t1t2_cohort
from episodia.plans.events import med_features
from episodia.plans.prescriptions import diabetes_issues
from episodia.sources import Extracts, ingest, store
from episodia.sources.ingest import distinct_versions, load_drug_issue, load_hospital_diagnosis, load_observation, normalise_diagnoses
from episodia.sources.store import materialise

D = dt.date


def test_materialise_builds_once_and_resumes(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "t")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1, 2)], "patid long, v int")
    first = materialise(spark, path, build)
    again = materialise(spark, path, build)
    assert calls == [1] and first.collect() == again.collect()


@pytest.mark.parametrize("load, table", [(load_observation, "observation"), (load_drug_issue, "drug_issue"),
                                          (load_hospital_diagnosis, "hospital_diagnosis")])
def test_ingest_accounts_for_every_distinct_row(spark, data_root, load, table):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty extracts")
    x = Extracts(spark, odd)
    folder = os.path.join(tempfile.mkdtemp(prefix="ingest-"), table)
    accepted, quarantine = load(x, folder)
    raw = x.table(table)
    if table == "hospital_diagnosis":
        raw = raw.withColumns({"icd": F.upper(F.trim("icd")), "admimeth": F.trim("admimeth")})
    assert accepted.count() + quarantine.drop("reason").distinct().count() == raw.distinct().count()
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    again, _ = load(x, folder)
    assert again.count() == accepted.count()


def test_tables_are_kept_apart_by_the_parameters_of_their_job(spark, data_root, tmp_path):
    def numbers(x, last):
        return x.stored("numbers", lambda: x.spark.range(last).withColumnRenamed("id", "patid"))

    for _ in range(2):  # the second time from the written tables
        x = Extracts(spark, os.path.join(data_root, "sf0.001"), store_root=str(tmp_path))
        assert [numbers(x, n).count() for n in (3, 5)] == [3, 5]


def test_white_space_around_a_diagnosis_code_is_dropped(spark):
    rows = spark.createDataFrame([("\ti21 ", " 11\n"), ("\t", None)], "icd string, admimeth string")
    assert [tuple(r) for r in normalise_diagnoses(rows).collect()] == [("I21", "11"), ("", None)]


def test_written_tables_neither_pass_through_the_driver_nor_move_again(spark, tmp_path):
    x = Extracts(spark, str(tmp_path), store_root=str(tmp_path / "store"))
    rows = spark.range(1000).selectExpr("id % 97 as patid", "id")
    a, b = x.stored("a", lambda: rows), x.stored("b", lambda: rows.withColumnRenamed("id", "other"), sort_by=["patid", "other"])
    joined = a.join(b.groupBy("patid").agg(F.max("other").alias("last")), "patid")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 1000


def test_repeats_are_removed_where_all_rows_of_a_patient_lie(spark, data_root):
    plan = diabetes_issues(Extracts(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    above, shuffled, below = plan.partition("REPARTITION_BY_NUM")
    # A table of distinct rows before the shuffle would grow with the files that one task reads.
    assert shuffled and "Aggregate" in above and above.count("Exchange") == 1 and "Aggregate" not in below


def test_versions_of_a_record_are_found_in_one_shuffle(spark):
    rows = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (2, 6), (None, 7), (None, 8), (None, 8)], "k int, v int")
    found = distinct_versions(rows, "k")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert set(found.collect()) == {(1, 5, False), (2, 5, True), (2, 6, True), (None, 7, False), (None, 8, False)}
    assert found.count() == 5


def written_plan(monkeypatch, table, build):
    """Plan by which ``build`` writes the table whose folder starts with ``table``."""
    plans = {}
    write = store.write_atomic

    def noting(df, path, *args, **options):
        plans[os.path.basename(path)] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, path, *args, **options)

    for module in (store, ingest):
        monkeypatch.setattr(module, "write_atomic", noting)
    build()
    plan, = [p for name, p in plans.items() if name.startswith(table)]
    return plan


def test_readings_meet_episodes_where_both_are_stored(spark, data_root, tmp_path, monkeypatch):
    x = Extracts(spark, f"{data_root}/sf0.001", store_root=str(tmp_path))
    assert "Exchange" not in written_plan(monkeypatch, "baseline_picks", lambda: baseline_picks(x))


def test_cohort_rows_lie_in_portions_of_a_fixed_size(spark, data_root, tmp_path, monkeypatch):
    x = Extracts(spark, f"{data_root}/sf0.001", store_root=str(tmp_path))
    plan = written_plan(monkeypatch, "t1t2_cohort", lambda: t1t2_cohort(x))
    by_patient = re.findall(r"Exchange hashpartitioning\(patid#.*", plan)
    assert by_patient and all(f", {x.n_buckets}), REPARTITION_BY_NUM" in line for line in by_patient)


def test_medication_features_stay_with_their_patients(spark, data_root, tmp_path):
    x = Extracts(spark, f"{data_root}/sf0.001", store_root=str(tmp_path))
    plan = med_features(x)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(patid" in plan and "med_list" in plan
    assert not re.search(r"Exchange hashpartitioning\(patid#\d+L?, med_list", plan)


def test_a_load_deals_out_its_rows_in_portions_of_a_fixed_size(spark, data_root, tmp_path, monkeypatch):
    x = Extracts(spark, f"{data_root}/sf0.001", store_root=str(tmp_path))
    plan = written_plan(monkeypatch, "loaded", lambda: load_drug_issue(x, str(tmp_path / "load")))
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 3
