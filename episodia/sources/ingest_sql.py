"""SQL twins of the ingestion loads: the accepted rows."""

INGEST_OBSERVATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM observation),
conflict AS (SELECT obsid FROM d WHERE obsid IS NOT NULL GROUP BY obsid HAVING count(*) > 1)
SELECT * FROM d
WHERE obsid IS NOT NULL AND patid IS NOT NULL AND medcodeid IS NOT NULL
  AND patid IN (SELECT patid FROM patient WHERE patid IS NOT NULL)
  AND obsid NOT IN (SELECT obsid FROM conflict)"""

INGEST_DRUG_ISSUE_SQL = """
WITH d AS (SELECT DISTINCT * FROM drug_issue),
conflict AS (SELECT issueid FROM d WHERE issueid IS NOT NULL GROUP BY issueid HAVING count(*) > 1)
SELECT * FROM d
WHERE issueid IS NOT NULL AND patid IS NOT NULL AND prodcodeid IS NOT NULL
  AND patid IN (SELECT patid FROM patient WHERE patid IS NOT NULL)
  AND coalesce(quantity, 0) >= 0 AND coalesce(duration, 0) >= 0
  AND issueid NOT IN (SELECT issueid FROM conflict)"""

INGEST_HOSPITAL_DIAGNOSIS_SQL = """
SELECT DISTINCT patid, spno, admidate, trim(admimeth) AS admimeth, epistart, upper(trim(icd)) AS icd, d_order
FROM hospital_diagnosis
WHERE patid IS NOT NULL AND epistart IS NOT NULL AND icd IS NOT NULL AND trim(icd) <> ''
  AND patid IN (SELECT patid FROM linkage)"""
