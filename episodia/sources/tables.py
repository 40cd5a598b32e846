"""Declared schemas of the source extracts and a typed reader.

Every scan goes through :func:`read_table`, so the files are read with the
schema below instead of an inferred one, and column pruning and predicate
pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S, F = T.LongType(), T.IntegerType(), T.DateType(), T.StringType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patient": _schema(("patid", L), ("pracid", I), ("gender", I), ("yob", I), ("mob", I),
                       ("regstartdate", D), ("regenddate", D), ("cprd_ddate", D),
                       ("acceptable", I), ("patienttypeid", I)),
    "observation": _schema(("obsid", L), ("patid", L), ("medcodeid", L), ("obsdate", D),
                           ("enterdate", D), ("testvalue", F), ("numunitid", I), ("obstypeid", I)),
    "drug_issue": _schema(("issueid", L), ("patid", L), ("prodcodeid", L), ("issuedate", D),
                          ("enterdate", D), ("dosageid", S), ("quantity", F), ("quantunitid", I),
                          ("duration", I)),
    "hospital_diagnosis": _schema(("patid", L), ("spno", L), ("admidate", D), ("admimeth", S),
                                  ("epistart", D), ("icd", S), ("d_order", I)),
    "deaths": _schema(("patid", L), ("dod", D), ("cause", S),
                      *[(f"cause{i}", S) for i in range(1, 16)]),
    "linkage": _schema(("patid", L), ("n_patid_hes", I), ("gen_ethnicity", I), ("imd2015_10", I)),
    "practice": _schema(("pracid", I), ("lcd", D), ("region", I), ("uts", D)),
    "product_lookup": _schema(("prodcodeid", L), ("drug_substance1", S), ("drug_substance2", S),
                              ("productname", S), ("acarbose", I), ("dpp4", I), ("glinide", I),
                              ("glp1", I), ("mfn", I), ("sglt2", I), ("su", I), ("tzd", I), ("ins", I)),
    "substance_class": _schema(("drugsubstance", S), ("drugclass", S)),
    "common_dose": _schema(("dosageid", S), ("dosage_text", S), ("daily_dose", F)),
    "codelist": _schema(("list_name", S), ("version", D), ("code", S), ("category", S)),
    "area": _schema(("lsoa_2011", S), ("imd2015_10", I), ("tds_2011", F)),
    "ethnicity_qrisk2": _schema(("medcodeid", L), ("category", I)),
    "risk_coefficients": _schema(("term_key", S), ("model", S), ("sex", S), ("term", S), ("expression", S),
                                 ("coefficient", F)),
    "risk_survival": _schema(("curve_key", S), ("model", S), ("sex", S), ("years", I), ("survival", F)),
}

# Lookup tables that do not grow with the number of patients.  They are the
# only candidates for broadcasting, and even then only after a size check
# (see ``Extracts.lookup``).
FIXED_TABLES = {"practice", "product_lookup", "substance_class", "common_dose", "codelist", "area",
                "ethnicity_qrisk2", "risk_coefficients", "risk_survival"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema."""
    return read_file(spark, table_path(data_dir, name), name)


def read_file(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the extract ``name`` from a path of its own."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int = 1) -> DataFrame:
    """Read a landing folder of one extract as a file stream, oldest files first.

    Files are picked up at any depth below ``folder`` (deliveries usually
    land in sub-folders) and no partition columns are inferred from folder
    names, so the rows have exactly the declared schema.
    """
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", max_files)
            .option("latestFirst", "false")
            .option("recursiveFileLookup", "true")
            .parquet(folder))
