"""Monthly HbA1c counts and means per practice region, updated as records arrive late.

Each micro-batch of newly landed observation files is reduced to cleaned
HbA1c readings (unit conversion, plausibility and unit gates, usable date),
appended to a readings store partitioned by month under the batch id, and
the months that batch touched are recomputed from the store: exact repeats
once, daily mean per patient, then count and mean per region and month.
The recomputed months replace their rows in the published result.

A late record only re-opens its own month.  A replayed batch finds its
readings already written and recomputes the same months, so results are
exactly-once without keeping the readings in streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from episodia.functions.clinical import convert_units
from episodia.functions.dates import within_record
from episodia.sources.buckets import BucketedTable
from episodia.sources.tables import SCHEMAS, read_stream
from episodia.sources.upsert import replace_by_key
from episodia.streaming.arrivals import take_in

OBS_COLUMNS = [f.name for f in SCHEMAS["observation"].fields]


def clean_hba1c(rows: DataFrame, codes: DataFrame, valid_dates: DataFrame, lower: float, upper: float,
                units: list[int]) -> DataFrame:
    """Observation rows of HbA1c codes that pass the gates, with converted ``value`` and ``month``."""
    value = convert_units(F.lit("hba1c"), F.col("testvalue"), F.col("numunitid"))
    return (rows.join(codes, "medcodeid", "left_semi")
            .filter(F.col("testvalue").isNotNull())
            .withColumn("value", value)
            .filter(F.col("value").between(lower, upper)
                    & (F.col("numunitid").isNull() | F.col("numunitid").isin(units)))
            .join(valid_dates, "patid")
            .filter(within_record("obsdate"))
            .select(*OBS_COLUMNS, "value", F.trunc("obsdate", "month").alias("month")))


def monthly_summary(readings: DataFrame, regions: DataFrame) -> DataFrame:
    """Count and mean of daily means per region and month (null region is its own group)."""
    daily = (readings.select(*OBS_COLUMNS, "value", "month").distinct()
             .groupBy("patid", "obsdate", "month").agg(F.avg("value").alias("value")))
    return (daily.join(regions, "patid", "left")
            .groupBy("region", "month")
            .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("value").alias("mean_value")))


def monthly_table(spark: SparkSession, folder: str) -> BucketedTable:
    schema = StructType.fromDDL("region int, month date, n_readings long, mean_value double")
    return BucketedTable(spark, folder, schema, ["month"])


def hba1c_monthly_stream(spark: SparkSession, landing: str, codes: DataFrame, valid_dates: DataFrame,
                         regions: DataFrame, limits: tuple[float, float, list[int]], checkpoint: str,
                         store_folder: str, result_folder: str, files_per_batch: int = 1):
    """Start the streaming query; returns the ``StreamingQuery`` (trigger: all available, then stop).

    ``codes``: (medcodeid) of the HbA1c list; ``valid_dates``: (patid,
    min_dob, end_date); ``regions``: (patid, region).
    """
    lower, upper, units = limits

    def process(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_hba1c(batch, codes, valid_dates, lower, upper, units)
        _, readings = take_in(cleaned, store_folder, batch_id, "month")
        replace_by_key(monthly_table(batch.sparkSession, result_folder), monthly_summary(readings, regions))

    stream = read_stream(spark, landing, "observation", files_per_batch)
    return (stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def current_monthly(spark: SparkSession, result_folder: str) -> DataFrame:
    return monthly_table(spark, result_folder).read()
