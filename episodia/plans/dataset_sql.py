"""SQL twins of the dataset jobs (see ``common_sql``)."""

from episodia.plans.biomarkers_sql import BASELINE_TAIL, CLEAN_BODY
from episodia.plans.cohort_sql import COHORT_BODY
from episodia.plans.common_sql import COMBOS_BODY, DRUG_STATE_BODY, SCRIPT_DAYS_BODY, VALID_DATES
from episodia.plans.kidney_sql import EVENTS_TAIL, STAGES

FIRST_INSTANCE = VALID_DATES + CLEAN_BODY + SCRIPT_DAYS_BODY + """,
firsts_ep AS (
  SELECT e.patid, e.drugclass, e.dstartdate, e.dstopdate, e.timeondrug, e.drugline_all,
         date_diff('day', d.dob, e.dstartdate) / 365.25 AS age_at_start
  FROM ep e JOIN reg r ON r.patid = e.patid LEFT JOIN dob d ON d.patid = e.patid
  WHERE e.druginstance = 1 AND date_diff('day', r.regstartdate, e.dstartdate) > 91
)"""

FIRST_INSTANCE_EPISODES_SQL = "WITH " + FIRST_INSTANCE + "\nSELECT * FROM firsts_ep"

DATASET_EXPORT_SQL = "WITH " + FIRST_INSTANCE + """
SELECT CAST(patid AS VARCHAR) AS patid, CASE WHEN patid < 2000000000000 THEN 'a' ELSE 'b' END AS part,
       drugclass, dstartdate, dstopdate, timeondrug, drugline_all, age_at_start
FROM firsts_ep"""

RISK_MODEL_INPUTS_SQL = ("WITH " + VALID_DATES + SCRIPT_DAYS_BODY + DRUG_STATE_BODY + COMBOS_BODY + CLEAN_BODY
                         + BASELINE_TAIL + EVENTS_TAIL + STAGES + COHORT_BODY + """,
firsts_ep AS (
  SELECT e.patid, e.drugclass, e.dstartdate FROM ep e JOIN reg r ON r.patid = e.patid
  WHERE e.druginstance = 1 AND date_diff('day', r.regstartdate, e.dstartdate) > 91
),
sev AS (
  SELECT patid, stage, d FROM onsets UNPIVOT (d FOR stage IN (stage_1, stage_2, stage_3a, stage_3b, stage_4, stage_5))
),
pre_stage AS (
  SELECT f.patid, f.dstartdate, f.drugclass,
         bool_or(s.stage IN ('stage_4', 'stage_5')) AS adv,
         max(CASE s.stage WHEN 'stage_1' THEN 1 WHEN 'stage_2' THEN 2 WHEN 'stage_3a' THEN 3 WHEN 'stage_3b' THEN 4
                          WHEN 'stage_4' THEN 5 ELSE 6 END) AS worst
  FROM firsts_ep f JOIN sev s ON s.patid = f.patid AND date_diff('day', f.dstartdate, s.d) <= 7
  GROUP BY f.patid, f.dstartdate, f.drugclass
)
SELECT f.patid, f.drugclass, f.dstartdate,
       CASE WHEN h.value <> 0 THEN t.value / h.value END AS cholhdl_ratio,
       CASE r.gender WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex,
       CASE WHEN g.dm_diag_date_all IS NULL THEN NULL
            WHEN date_diff('day', g.dm_diag_date_all, f.dstartdate) / 365.25 <= 1 THEN 0
            WHEN date_diff('day', g.dm_diag_date_all, f.dstartdate) / 365.25 < 4 THEN 1
            WHEN date_diff('day', g.dm_diag_date_all, f.dstartdate) / 365.25 < 7 THEN 2
            WHEN date_diff('day', g.dm_diag_date_all, f.dstartdate) / 365.25 < 11 THEN 3 ELSE 4 END AS dm_duration_cat,
       CASE WHEN p.worst >= 5 THEN 1 ELSE 0 END AS ckd45
FROM firsts_ep f
JOIN reg r ON r.patid = f.patid
LEFT JOIN base t ON t.patid = f.patid AND t.dstartdate = f.dstartdate AND t.drugclass = f.drugclass
                 AND t.biomarker = 'totalcholesterol'
LEFT JOIN base h ON h.patid = f.patid AND h.dstartdate = f.dstartdate AND h.drugclass = f.drugclass
                 AND h.biomarker = 'hdl'
LEFT JOIN diag g ON g.patid = f.patid
LEFT JOIN pre_stage p ON p.patid = f.patid AND p.dstartdate = f.dstartdate AND p.drugclass = f.drugclass""")

COHORT_DRUG_PERIODS_SQL = "WITH " + VALID_DATES + CLEAN_BODY + SCRIPT_DAYS_BODY + COHORT_BODY + """
SELECT e.patid, e.drugclass, e.dstartdate, e.dstopdate FROM ep e WHERE e.patid IN (SELECT patid FROM cohort)"""

QA_INVARIANT_COUNTS_SQL = ("WITH " + VALID_DATES + CLEAN_BODY + SCRIPT_DAYS_BODY + DRUG_STATE_BODY + EVENTS_TAIL
                           + STAGES + COHORT_BODY + """,
firsts_ep AS (
  SELECT e.patid FROM ep e JOIN reg r ON r.patid = e.patid
  WHERE e.druginstance = 1 AND date_diff('day', r.regstartdate, e.dstartdate) > 91
)
SELECT 'n_scripts_tablet' AS check_name, count(*) FILTER (WHERE kind = 'tablet') AS value FROM scripts
UNION ALL SELECT 'n_scripts_insulin', count(*) FILTER (WHERE kind = 'insulin') FROM scripts
UNION ALL SELECT 'n_scripts_all', count(*) FROM scripts
UNION ALL SELECT 'n_state_mismatch', count(*) FILTER (WHERE numdrugs <> length(string_split(drugcombo, '_'))) FROM st
UNION ALL SELECT 'n_egfr_readings', count(*) FROM egfr
UNION ALL SELECT 'n_egfr_run_tests', coalesce(sum(test_count), 0) FROM runs
UNION ALL SELECT 'n_runs', count(*) FROM runs
UNION ALL SELECT 'n_confirmed_runs', count(*) FROM confirmed
UNION ALL SELECT 'n_first_instance_rows', count(*) FROM firsts_ep
UNION ALL SELECT 'n_first_instance_patients', count(DISTINCT patid) FROM firsts_ep""")
