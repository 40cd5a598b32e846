"""Clinical column expressions: unit conversions, kidney function, staging."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plausibility limits (inclusive) and allowed unit codes per biomarker.
# A null unit passes, except for the two urine tests.
BIOMARKER_LIMITS = [
    ("hba1c", 20.0, 195.0, [96, 97]),
    ("creatinine_blood", 20.0, 3500.0, [142, 143]),
    ("sbp", 50.0, 300.0, [143]),
    ("dbp", 20.0, 200.0, [143]),
    ("bmi", 15.0, 100.0, [156]),
    ("weight", 20.0, 300.0, [162]),
    ("height", 1.2, 2.2, [173]),
    ("hdl", 0.2, 10.0, [96, 218]),
    ("totalcholesterol", 0.5, 20.0, [96, 218]),
    ("alt", 1.0, 2000.0, [122]),
    ("urinealbumin", 0.0, 5000.0, [183]),
    ("urinecreatinine", 0.1, 100.0, [218, 285]),
    ("haemoglobin", 30.0, 250.0, [60]),
]
UNIT_REQUIRED = ("urinealbumin", "urinecreatinine")
BIOMARKERS = [name for name, *_ in BIOMARKER_LIMITS]

# Kidney disease stages by eGFR lower bound, most severe last.
CKD_STAGES = ["stage_1", "stage_2", "stage_3a", "stage_3b", "stage_4", "stage_5"]


def convert_units(biomarker: Column, value: Column, unit: Column) -> Column:
    """Bring values recorded in other units to the series unit.

    HbA1c in percent (<= 20) to mmol/mol, haemoglobin in g/dL (< 30) to g/L,
    urine creatinine recorded with unit 285 divided by 1000.
    """
    return (F.when((biomarker == "hba1c") & (value <= 20), (value - 2.152) / 0.09148)
            .when((biomarker == "haemoglobin") & (value < 30), value * 10)
            .when((biomarker == "urinecreatinine") & (unit == 285), value / 1000)
            .otherwise(value))


def egfr_ckd_epi_2021(creatinine_umol: Column, age_years: Column, gender: Column) -> Column:
    """Race-free CKD-EPI 2021 creatinine equation (mL/min/1.73m2).

    Creatinine in umol/L; gender 1 male, 2 female, anything else gives null.
    """
    female = gender == 2
    male = gender == 1
    scr = creatinine_umol / 88.4
    kappa = F.when(female, 0.7).when(male, 0.9)
    alpha = F.when(female, -0.241).when(male, -0.302)
    ratio = scr / kappa
    value = (F.lit(142.0) * F.pow(F.least(ratio, F.lit(1.0)), alpha)
             * F.pow(F.greatest(ratio, F.lit(1.0)), F.lit(-1.200))
             * F.pow(F.lit(0.9938), age_years)
             * F.when(female, 1.012).otherwise(1.0))
    return F.when(male | female, value)


def ckd_stage(egfr: Column) -> Column:
    """Kidney disease stage from eGFR (>=90, 60, 45, 30, 15, below 15)."""
    return (F.when(egfr >= 90, "stage_1").when(egfr >= 60, "stage_2").when(egfr >= 45, "stage_3a")
            .when(egfr >= 30, "stage_3b").when(egfr >= 15, "stage_4").when(egfr.isNotNull(), "stage_5"))
