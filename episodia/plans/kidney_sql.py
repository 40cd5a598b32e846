"""SQL twins of the kidney staging jobs (see ``common_sql``)."""

from episodia.plans.biomarkers_sql import BASELINE_TAIL, CLEAN_BODY
from episodia.plans.common_sql import COMBOS, SCRIPT_DAYS_BODY, VALID_DATES
from episodia.plans.events_sql import EVENTS_BODY

STAGES = """,
staged AS (
  SELECT patid, date, CASE WHEN testvalue >= 90 THEN 'stage_1' WHEN testvalue >= 60 THEN 'stage_2'
                           WHEN testvalue >= 45 THEN 'stage_3a' WHEN testvalue >= 30 THEN 'stage_3b'
                           WHEN testvalue >= 15 THEN 'stage_4' ELSE 'stage_5' END AS ckd_stage
  FROM egfr
),
isl AS (
  SELECT *, row_number() OVER (PARTITION BY patid ORDER BY date)
            - row_number() OVER (PARTITION BY patid, ckd_stage ORDER BY date) AS island
  FROM staged
),
runs0 AS (
  SELECT patid, ckd_stage, min(date) AS first_test_date, max(date) AS last_test_date,
         CAST(count(*) AS INTEGER) AS test_count
  FROM isl GROUP BY patid, ckd_stage, island
),
runs AS (
  SELECT patid, ckd_stage, first_test_date, last_test_date,
         coalesce((SELECT min(s.date) FROM staged s WHERE s.patid = r.patid AND s.date > r.last_test_date),
                  last_test_date) AS end_date, test_count
  FROM runs0 r
),
confirmed AS (SELECT * FROM runs WHERE test_count > 1 AND date_diff('day', first_test_date, last_test_date) >= 90),
onset_long AS (
  SELECT patid, ckd_stage, min(first_test_date) AS d FROM confirmed GROUP BY patid, ckd_stage
  UNION ALL SELECT patid, 'stage_5', min(date) FROM events WHERE concept = 'ckd5_code' GROUP BY patid
),
raw_onsets AS (
  SELECT patid,
         min(d) FILTER (WHERE ckd_stage = 'stage_1') AS s1, min(d) FILTER (WHERE ckd_stage = 'stage_2') AS s2,
         min(d) FILTER (WHERE ckd_stage = 'stage_3a') AS s3a, min(d) FILTER (WHERE ckd_stage = 'stage_3b') AS s3b,
         min(d) FILTER (WHERE ckd_stage = 'stage_4') AS s4, min(d) FILTER (WHERE ckd_stage = 'stage_5') AS s5
  FROM onset_long GROUP BY patid
),
onsets AS (
  SELECT patid,
         CASE WHEN s1 > least(s2, s3a, s3b, s4, s5) THEN NULL ELSE s1 END AS stage_1,
         CASE WHEN s2 > least(s3a, s3b, s4, s5) THEN NULL ELSE s2 END AS stage_2,
         CASE WHEN s3a > least(s3b, s4, s5) THEN NULL ELSE s3a END AS stage_3a,
         CASE WHEN s3b > least(s4, s5) THEN NULL ELSE s3b END AS stage_3b,
         CASE WHEN s4 > s5 THEN NULL ELSE s4 END AS stage_4,
         s5 AS stage_5
  FROM raw_onsets
)"""

# The event chain after its code-match and script-day parts, which the
# biomarker chain already holds.
EVENTS_TAIL = ",\nicd AS (" + EVENTS_BODY.split("),\nicd AS (", 1)[1]
KIDNEY = VALID_DATES + CLEAN_BODY + SCRIPT_DAYS_BODY + EVENTS_TAIL + STAGES

EGFR_STAGE_RUNS_SQL = "WITH " + KIDNEY + "\nSELECT * FROM runs"
CONFIRMED_CKD_RUNS_SQL = "WITH " + KIDNEY + "\nSELECT * FROM confirmed"
CKD_STAGE_ONSETS_SQL = "WITH " + KIDNEY + "\nSELECT * FROM onsets"

CKD_STAGE_AT_START_SQL = "WITH " + KIDNEY + """,
long_onsets AS (
  SELECT patid, stage, d, CASE stage WHEN 'stage_1' THEN 1 WHEN 'stage_2' THEN 2 WHEN 'stage_3a' THEN 3
                                     WHEN 'stage_3b' THEN 4 WHEN 'stage_4' THEN 5 ELSE 6 END AS severity
  FROM onsets UNPIVOT (d FOR stage IN (stage_1, stage_2, stage_3a, stage_3b, stage_4, stage_5))
),
pre AS (
  SELECT * FROM (
    SELECT e.patid, e.dstartdate, e.drugclass, o.stage, o.d,
           row_number() OVER (PARTITION BY e.patid, e.dstartdate, e.drugclass ORDER BY o.severity DESC) AS rn
    FROM ep e JOIN long_onsets o ON o.patid = e.patid AND date_diff('day', e.dstartdate, o.d) <= 7)
  WHERE rn = 1
)
SELECT e.patid, e.dstartdate, e.drugclass, p.stage AS preckdstage, p.d AS preckdstagedate,
       CAST(date_diff('day', e.dstartdate, p.d) AS INTEGER) AS preckdstagedrugdiff,
       (SELECT min(o.d) FROM long_onsets o WHERE o.patid = e.patid AND o.stage = 'stage_5'
          AND date_diff('day', e.dstartdate, o.d) > 7) AS postckdstage5date,
       (SELECT min(o.d) FROM long_onsets o WHERE o.patid = e.patid AND o.severity >= 3
          AND date_diff('day', e.dstartdate, o.d) > 7) AS postckdstage345date
FROM ep e LEFT JOIN pre p ON p.patid = e.patid AND p.dstartdate = e.dstartdate AND p.drugclass = e.drugclass"""

KIDNEY_COMPOSITE_OUTCOME_SQL = "WITH " + COMBOS + CLEAN_BODY + BASELINE_TAIL + EVENTS_TAIL + STAGES + """,
dated AS (
  SELECT e.patid, e.dstartdate, e.drugclass,
         (SELECT min(g.date) FROM egfr g JOIN base b ON b.patid = g.patid
          WHERE b.patid = e.patid AND b.dstartdate = e.dstartdate AND b.drugclass = e.drugclass AND b.biomarker = 'egfr'
            AND date_diff('day', e.dstartdate, g.date) > 7 AND g.testvalue <= 0.6 * b.value) AS egfr_fall_date,
         (SELECT min(stage_5) FROM onsets o WHERE o.patid = e.patid AND date_diff('day', e.dstartdate, stage_5) > 7) AS stage_5_date
  FROM ep e
)
SELECT *, least(egfr_fall_date, stage_5_date) AS outcome_date,
       CASE WHEN egfr_fall_date = stage_5_date THEN 'both' WHEN coalesce(egfr_fall_date < stage_5_date, stage_5_date IS NULL)
            AND egfr_fall_date IS NOT NULL THEN 'egfr_fall' WHEN stage_5_date IS NOT NULL THEN 'stage_5' END AS outcome
FROM dated"""
