"""SQL twins of the biomarker jobs (see ``common_sql``)."""

from episodia.plans.common_sql import (CODE_MATCHES_BODY, COMBOS_BODY, DRUG_STATE_BODY, SCRIPT_DAYS_BODY,
                                       VALID_DATES)

LIMITS = """
limits(biomarker, lower, upper, units) AS (VALUES
  ('hba1c', 20.0, 195.0, [96, 97]), ('creatinine_blood', 20.0, 3500.0, [142, 143]),
  ('sbp', 50.0, 300.0, [143]), ('dbp', 20.0, 200.0, [143]), ('bmi', 15.0, 100.0, [156]),
  ('weight', 20.0, 300.0, [162]), ('height', 1.2, 2.2, [173]), ('hdl', 0.2, 10.0, [96, 218]),
  ('totalcholesterol', 0.5, 20.0, [96, 218]), ('alt', 1.0, 2000.0, [122]),
  ('urinealbumin', 0.0, 5000.0, [183]), ('urinecreatinine', 0.1, 100.0, [218, 285]),
  ('haemoglobin', 30.0, 250.0, [60]))"""

CLEAN_BODY = CODE_MATCHES_BODY + "," + LIMITS + """,
raw AS (
  SELECT DISTINCT m.obsid, m.patid, m.list_name AS biomarker, m.obsdate AS date, m.testvalue, m.numunitid, m.valid
  FROM matches m WHERE m.list_name IN (SELECT biomarker FROM limits) AND m.testvalue IS NOT NULL
),
conv AS (
  SELECT *, CASE WHEN biomarker = 'hba1c' AND testvalue <= 20 THEN (testvalue - 2.152) / 0.09148
                 WHEN biomarker = 'haemoglobin' AND testvalue < 30 THEN testvalue * 10
                 WHEN biomarker = 'urinecreatinine' AND numunitid = 285 THEN testvalue / 1000
                 ELSE testvalue END AS value
  FROM raw
),
kept AS (
  SELECT c.* FROM conv c JOIN limits l USING (biomarker)
  WHERE c.value BETWEEN l.lower AND l.upper
    AND (list_contains(l.units, c.numunitid)
         OR (c.numunitid IS NULL AND c.biomarker NOT IN ('urinealbumin', 'urinecreatinine')))
),
clean AS (
  SELECT patid, biomarker, date, avg(value) AS testvalue FROM kept WHERE valid
  GROUP BY patid, biomarker, date
),
dob AS (
  SELECT vd.patid,
         least(CASE WHEN r.mob BETWEEN 1 AND 12 THEN make_date(r.yob, r.mob, 15) ELSE make_date(r.yob, 7, 1) END,
               (SELECT min(o.obsdate) FROM observation o WHERE o.patid = vd.patid AND o.obsdate >= vd.min_dob)) AS dob,
         r.gender
  FROM vd JOIN reg r USING (patid)
),
egfr AS (
  SELECT * FROM (
    SELECT c.patid, c.date,
           142 * pow(least(c.testvalue / 88.4 / k, 1), a) * pow(greatest(c.testvalue / 88.4 / k, 1), -1.200)
               * pow(0.9938, date_diff('day', d.dob, c.date) / 365.25) * f AS testvalue
    FROM clean c JOIN (
      SELECT patid, dob, CASE gender WHEN 2 THEN 0.7 WHEN 1 THEN 0.9 END AS k,
             CASE gender WHEN 2 THEN -0.241 WHEN 1 THEN -0.302 END AS a,
             CASE gender WHEN 2 THEN 1.012 WHEN 1 THEN 1.0 END AS f
      FROM dob WHERE dob IS NOT NULL AND gender IN (1, 2)) d USING (patid)
    WHERE c.biomarker = 'creatinine_blood') WHERE testvalue IS NOT NULL
),
acr AS (
  SELECT a.patid, a.date, a.testvalue / c.testvalue AS testvalue
  FROM clean a JOIN clean c ON c.patid = a.patid AND c.date = a.date
  WHERE a.biomarker = 'urinealbumin' AND c.biomarker = 'urinecreatinine' AND c.testvalue <> 0
    AND a.testvalue / c.testvalue BETWEEN 0.6 AND 2000
),
series AS (
  SELECT patid, biomarker, date, testvalue FROM clean
  UNION ALL SELECT patid, 'egfr', date, testvalue FROM egfr
  UNION ALL SELECT patid, 'acr', date, testvalue FROM acr
)"""
CLEAN = VALID_DATES + CLEAN_BODY

CLEAN_BIOMARKER_SERIES_SQL = "WITH " + CLEAN + "\nSELECT * FROM clean"
EGFR_SERIES_SQL = "WITH " + CLEAN + "\nSELECT * FROM egfr"
ACR_SERIES_SQL = "WITH " + CLEAN + "\nSELECT * FROM acr"

# Episodes with their combination context need the combination chain too.
BASELINE_TAIL = """,
ctx AS (
  SELECT e.*, c.timeprevcombo, c.timetochange, c.timetoaddrem
  FROM ep e LEFT JOIN combos c ON c.patid = e.patid AND c.dcstartdate = e.dstartdate
),
cand AS (
  SELECT x.patid, x.dstartdate, x.drugclass, x.timeprevcombo, s.biomarker, s.testvalue AS value, s.date,
         CAST(date_diff('day', x.dstartdate, s.date) AS INTEGER) AS diff
  FROM ctx x JOIN series s ON s.patid = x.patid
  WHERE date_diff('day', x.dstartdate, s.date) BETWEEN
        CASE WHEN s.biomarker = 'hba1c' THEN -183 ELSE -730 END AND 7
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patid, dstartdate, drugclass, biomarker
                               ORDER BY abs(diff), CASE WHEN biomarker = 'egfr' THEN -value ELSE value END, diff) AS rn
  FROM cand
),
base AS (
  SELECT patid, dstartdate, drugclass, biomarker, value, date, diff FROM ranked
  WHERE rn = 1 AND NOT (biomarker = 'hba1c' AND diff < 0 AND timeprevcombo IS NOT NULL
                        AND timeprevcombo < abs(diff))
)"""

_CONTEXT = VALID_DATES + SCRIPT_DAYS_BODY + DRUG_STATE_BODY + COMBOS_BODY + CLEAN_BODY + BASELINE_TAIL
BASELINE_SQL_PREFIX = "WITH " + _CONTEXT

BASELINE_NEAREST_MEASUREMENT_SQL = BASELINE_SQL_PREFIX + "\nSELECT * FROM base"

HEIGHT_POST_START_MEAN_SQL = BASELINE_SQL_PREFIX + """
SELECT e.patid, e.dstartdate, e.drugclass, avg(c.testvalue) AS height
FROM ep e JOIN clean c ON c.patid = e.patid AND c.biomarker = 'height' AND c.date >= e.dstartdate
GROUP BY e.patid, e.dstartdate, e.drugclass"""

_RESPONSE = """,
hz(horizon, low, cap, target) AS (VALUES ('6m', 91, 274, 183), ('12m', 274, 457, 365)),
rcand AS (
  SELECT x.patid, x.dstartdate, x.drugclass, h.horizon, h.target, s.biomarker, s.testvalue AS value, s.date,
         CAST(date_diff('day', x.dstartdate, s.date) AS INTEGER) AS diff
  FROM ctx x CROSS JOIN hz h JOIN series s ON s.patid = x.patid
  WHERE x.druginstance = 1
    AND date_diff('day', x.dstartdate, s.date) >= h.low
    AND date_diff('day', x.dstartdate, s.date) <= least(x.timetoaddrem, x.timetochange + 91, h.cap)
),
post AS (
  SELECT patid, dstartdate, drugclass, biomarker, horizon, value, date, diff FROM (
    SELECT *, row_number() OVER (PARTITION BY patid, dstartdate, drugclass, biomarker, horizon
                                 ORDER BY abs(diff - target), value, diff) AS rn FROM rcand) WHERE rn = 1
)"""

RESPONSE_MEASUREMENT_SQL = BASELINE_SQL_PREFIX + _RESPONSE + "\nSELECT * FROM post"

BASELINE_CHANGE_SQL = BASELINE_SQL_PREFIX + _RESPONSE + """,
pre AS (
  SELECT b.patid, b.dstartdate, b.drugclass, b.biomarker, h.horizon, b.value AS pre
  FROM base b JOIN ctx x ON x.patid = b.patid AND x.dstartdate = b.dstartdate AND x.drugclass = b.drugclass
  CROSS JOIN hz h WHERE x.druginstance = 1
),
j AS (
  SELECT coalesce(pre.patid, post.patid) AS patid, coalesce(pre.dstartdate, post.dstartdate) AS dstartdate,
         coalesce(pre.drugclass, post.drugclass) AS drugclass, coalesce(pre.biomarker, post.biomarker) AS biomarker,
         coalesce(pre.horizon, post.horizon) AS horizon, pre.pre, post.value AS post
  FROM pre FULL JOIN post ON pre.patid = post.patid AND pre.dstartdate = post.dstartdate
       AND pre.drugclass = post.drugclass AND pre.biomarker = post.biomarker AND pre.horizon = post.horizon
)
SELECT j.patid, j.dstartdate, j.drugclass, j.biomarker, j.horizon, j.pre,
       CASE WHEN j.biomarker = 'hba1c' AND x.timeprevcombo <= 61 THEN NULL ELSE j.post END AS post,
       CASE WHEN j.biomarker = 'hba1c' AND x.timeprevcombo <= 61 THEN NULL ELSE j.post END - j.pre AS change
FROM j JOIN ctx x ON x.patid = j.patid AND x.dstartdate = j.dstartdate AND x.drugclass = j.drugclass"""

EGFR_40PCT_DECLINE_SQL = BASELINE_SQL_PREFIX + """
SELECT b.patid, b.dstartdate, b.drugclass,
       (SELECT min(g.date) FROM egfr g WHERE g.patid = b.patid AND date_diff('day', b.dstartdate, g.date) > 7
          AND g.testvalue <= 0.4 * b.value) AS egfr_40_decline_date
FROM base b JOIN ctx x ON x.patid = b.patid AND x.dstartdate = b.dstartdate AND x.drugclass = b.drugclass
WHERE b.biomarker = 'egfr' AND x.druginstance = 1"""
