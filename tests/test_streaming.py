"""The two incremental jobs against batch answers on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from episodia.sources.store import write_atomic
from episodia.sources.tables import SCHEMAS
from episodia.streaming.hba1c_monthly import current_monthly, hba1c_monthly_stream

D = dt.date


def obs_row(obsid, patid, code, obsdate, enterdate, value=None, unit=None):
    return (obsid, patid, code, obsdate, enterdate, value, unit, 1)


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS["observation"]).coalesce(1).write.parquet(os.path.join(folder, name))
    time.sleep(0.05)


def static_inputs(spark):
    codes = spark.createDataFrame([("hba1c", None, 100), ("af", None, 200)], "list_name string, category string, medcodeid long")
    valid = spark.createDataFrame([(1, D(1950, 1, 1), D(2020, 1, 1)), (2, D(1960, 1, 1), None)],
                                  "patid long, min_dob date, end_date date")
    return codes, valid


def test_monthly_hba1c_updates_past_months(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(run, "landing")
    codes, valid = static_inputs(spark)
    hba1c = codes.filter(F.col("list_name") == "hba1c").select("medcodeid")
    regions = spark.createDataFrame([(1, 4), (2, None)], "patid long, region int")
    limits = (20.0, 195.0, [96, 97])
    # Made-up readings: two on one day (daily mean), one in percent, one implausible.
    land(spark, landing, "a", [obs_row(1, 1, 100, D(2010, 5, 1), D(2010, 5, 2), 50.0, 96),
                               obs_row(2, 1, 100, D(2010, 5, 1), D(2010, 5, 2), 60.0, 96),
                               obs_row(3, 1, 100, D(2010, 5, 20), D(2010, 5, 22), 7.5, None),
                               obs_row(4, 2, 100, D(2010, 5, 3), D(2010, 5, 4), 900.0, 96)])

    def run_once():
        hba1c_monthly_stream(spark, landing, hba1c, valid, regions, limits, f"{run}/ckpt", f"{run}/store",
                             f"{run}/out").awaitTermination()
        return {(r.region, r.month): (r.n_readings, round(r.mean_value, 6))
                for r in current_monthly(spark, f"{run}/out").collect()}
    pct = (7.5 - 2.152) / 0.09148
    assert run_once() == {(4, D(2010, 5, 1)): (2, round((55.0 + pct) / 2, 6))}
    # A late reading for May arrives much later, and one for a patient without a region.
    land(spark, landing, "b", [obs_row(5, 1, 100, D(2010, 5, 25), D(2014, 1, 1), 40.0, 97),
                               obs_row(6, 2, 100, D(2012, 1, 9), D(2014, 1, 1), 70.0, 97)])
    assert run_once() == {(4, D(2010, 5, 1)): (3, round((55.0 + pct + 40.0) / 3, 6)),
                          (None, D(2012, 1, 1)): (1, 70.0)}


def test_monthly_hba1c_goes_on_after_a_delivery_without_readings(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(run, "landing")
    codes, valid = static_inputs(spark)
    hba1c = codes.filter(F.col("list_name") == "hba1c").select("medcodeid")
    regions = spark.createDataFrame([(1, 4)], "patid long, region int")
    # Made-up deliveries: the first has no HbA1c record at all.
    for name, row in (("a", obs_row(1, 1, 200, D(2010, 5, 1), D(2010, 5, 2))),
                      ("b", obs_row(2, 1, 100, D(2010, 6, 3), D(2010, 6, 4), 50.0, 97))):
        land(spark, landing, name, [row])
        hba1c_monthly_stream(spark, landing, hba1c, valid, regions, (20, 195, [96, 97]), f"{run}/ckpt", f"{run}/store",
                             f"{run}/out").awaitTermination()
    assert [tuple(r) for r in current_monthly(spark, f"{run}/out").collect()] == [(4, D(2010, 6, 1), 1, 50.0)]


def test_monthly_hba1c_restarts_after_a_half_written_batch(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(run, "landing")
    codes, valid = static_inputs(spark)
    hba1c = codes.filter(F.col("list_name") == "hba1c").select("medcodeid")
    regions = spark.createDataFrame([(1, 4)], "patid long, region int")
    reading = spark.createDataFrame([(1, D(2010, 5, 1))], "patid long, month date")

    def stop_before_rename(*_, **__):
        raise OSError("stopped")  # made up: the job ends between writing a batch and renaming it

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("episodia.sources.store.is_complete", stop_before_rename)
        with pytest.raises(OSError):
            write_atomic(reading, f"{run}/store/batch=0", ["month"])
    assert any(name.startswith("_staging") for name in os.listdir(f"{run}/store"))
    land(spark, landing, "a", [obs_row(1, 1, 100, D(2010, 5, 1), D(2010, 5, 2), 50.0, 96)])
    hba1c_monthly_stream(spark, landing, hba1c, valid, regions, (20, 195, [96, 97]), f"{run}/ckpt", f"{run}/store",
                         f"{run}/out").awaitTermination()
    assert [tuple(r) for r in current_monthly(spark, f"{run}/out").collect()] == [(4, D(2010, 5, 1), 1, 50.0)]
