"""Drug substance and small-area lookups, as delivered in delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia.sources.delimited import read_delimited

SUBSTANCES = {"drug_substance": ("code", "string"), "drug_class": ("drugclass", "string")}
DECILES = {"lsoa_code": ("code", "string"), "imd_decile": ("imd2015_10", "int")}
SCORES = {"GEO_CODE": ("code", "string"), "TDS": ("tds_2011", "double")}


def load_lookups(spark: SparkSession, substances: str, deciles: str, scores: str) -> DataFrame:
    """Class of each drug substance, and deprivation decile and score of each small area, from three text files.

    ``substances`` is separated by tabs, the two area files by commas.  Areas in only one of them lack the other's value.
    """
    areas = read_delimited(spark, deciles, DECILES).join(read_delimited(spark, scores, SCORES), "code", "full")
    classes = read_delimited(spark, substances, SUBSTANCES, delimiter="\t")
    rows = classes.withColumn("lookup", F.lit("substance")).unionByName(areas.withColumn("lookup", F.lit("area")), allowMissingColumns=True)
    return rows.select("lookup", "code", "drugclass", "imd2015_10", "tds_2011")
