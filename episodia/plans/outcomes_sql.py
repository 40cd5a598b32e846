"""SQL twins of the outcome jobs (see ``common_sql``)."""

from episodia.plans.common_sql import COMBOS, NEWEST_CODES

DISCONTINUATION_FLAGS_SQL = "WITH " + COMBOS + """,
tr AS (
  SELECT c.patid, c.dcstartdate,
         nullif(concat_ws(' & ', """ + ", ".join(
    f"CASE WHEN nc IS NOT NULL AND NOT list_contains(string_split(nc, '_'), '{k}') "
    f"AND list_contains(string_split(c.drugcombo, '_'), '{k}') THEN '{k}' END"
    for k in ["Acarbose", "DPP4", "Glinide", "GLP1", "MFN", "SGLT2", "SU", "TZD", "INS"]) + """), '') AS nextremdrug
  FROM (SELECT *, lead(drugcombo) OVER (PARTITION BY patid ORDER BY dcstartdate) AS nc FROM combos) c
),
rows AS (
  SELECT e.patid, e.dstartdate, e.drugclass, e.timeondrug, t.nextremdrug, s.timetolastpx,
         e.timeondrug <= 91 AS ttc3m, e.timeondrug <= 183 AS ttc6m, e.timeondrug <= 365 AS ttc12m
  FROM ep e JOIN tr t ON t.patid = e.patid AND t.dcstartdate = e.dstartdate
  LEFT JOIN st s ON s.patid = e.patid AND s.date = e.dstartdate
)
SELECT *,
  CASE WHEN NOT ttc3m THEN 0 WHEN nextremdrug = drugclass AND timetolastpx - timeondrug > 91 THEN 1 END AS stopdrug_3m_3mFU,
  CASE WHEN NOT ttc3m THEN 0 WHEN nextremdrug = drugclass AND timetolastpx - timeondrug > 183 THEN 1 END AS stopdrug_3m_6mFU,
  CASE WHEN NOT ttc6m THEN 0 WHEN nextremdrug = drugclass AND timetolastpx - timeondrug > 91 THEN 1 END AS stopdrug_6m_3mFU,
  CASE WHEN NOT ttc6m THEN 0 WHEN nextremdrug = drugclass AND timetolastpx - timeondrug > 183 THEN 1 END AS stopdrug_6m_6mFU,
  CASE WHEN NOT ttc12m THEN 0 WHEN nextremdrug = drugclass AND timetolastpx - timeondrug > 91 THEN 1 END AS stopdrug_12m_3mFU,
  CASE WHEN NOT ttc12m THEN 0 WHEN nextremdrug = drugclass AND timetolastpx - timeondrug > 183 THEN 1 END AS stopdrug_12m_6mFU
FROM rows"""

DEATH_CAUSE_FLAGS_SQL = "WITH " + NEWEST_CODES + """,
causes AS (
  SELECT patid, true AS is_primary, upper(trim(cause)) AS c FROM deaths WHERE patid IS NOT NULL
  UNION ALL
  SELECT patid, false, upper(trim(c)) FROM deaths
  UNPIVOT (c FOR k IN (cause1, cause2, cause3, cause4, cause5, cause6, cause7, cause8, cause9, cause10, cause11,
                       cause12, cause13, cause14, cause15))
  WHERE patid IS NOT NULL
),
hits AS (
  SELECT DISTINCT c.patid, c.is_primary, n.list_name FROM causes c
  JOIN newest n ON n.list_name IN ('cv_death_icd10', 'hf_death_icd10') AND starts_with(c.c, upper(n.code))
  WHERE c.c IS NOT NULL
)
SELECT p.patid,
  CASE WHEN EXISTS (SELECT 1 FROM hits h WHERE h.patid = p.patid AND h.list_name = 'cv_death_icd10' AND h.is_primary) THEN 1 ELSE 0 END AS cv_death_primary_cause,
  CASE WHEN EXISTS (SELECT 1 FROM hits h WHERE h.patid = p.patid AND h.list_name = 'cv_death_icd10') THEN 1 ELSE 0 END AS cv_death_any_cause,
  CASE WHEN EXISTS (SELECT 1 FROM hits h WHERE h.patid = p.patid AND h.list_name = 'hf_death_icd10' AND h.is_primary) THEN 1 ELSE 0 END AS hf_death_primary_cause,
  CASE WHEN EXISTS (SELECT 1 FROM hits h WHERE h.patid = p.patid AND h.list_name = 'hf_death_icd10') THEN 1 ELSE 0 END AS hf_death_any_cause
FROM (SELECT DISTINCT patid FROM deaths WHERE patid IS NOT NULL) p"""
