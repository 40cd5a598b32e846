"""SQL twins of the smoking jobs (see ``common_sql``)."""

from episodia.plans.common_sql import CODE_MATCHES_BODY, SCRIPT_DAYS_BODY, VALID_DATES

_BASE = VALID_DATES + CODE_MATCHES_BODY + SCRIPT_DAYS_BODY

SMOKING_LATEST_CATEGORY_SQL = "WITH " + _BASE + """,
rec AS (SELECT DISTINCT patid, obsdate AS date, category FROM matches WHERE valid AND list_name = 'smoking'),
per_day AS (
  SELECT e.patid, e.dstartdate, e.drugclass, r.date, count(DISTINCT r.category) AS n, min(r.category) AS cat,
         dense_rank() OVER (PARTITION BY e.patid, e.dstartdate, e.drugclass ORDER BY r.date DESC) AS dr
  FROM ep e JOIN rec r ON r.patid = e.patid AND date_diff('day', e.dstartdate, r.date) <= 7
  GROUP BY e.patid, e.dstartdate, e.drugclass, r.date
),
active AS (
  SELECT DISTINCT e.patid, e.dstartdate, e.drugclass FROM ep e
  JOIN rec r ON r.patid = e.patid AND date_diff('day', e.dstartdate, r.date) <= 7 AND r.category = 'Active smoker'
),
pick AS (
  SELECT patid, dstartdate, drugclass,
         CASE WHEN max(n) FILTER (WHERE dr = 1) = 1 THEN max(cat) FILTER (WHERE dr = 1)
              WHEN max(n) FILTER (WHERE dr = 2) = 1 THEN max(cat) FILTER (WHERE dr = 2) END AS cat
  FROM per_day GROUP BY patid, dstartdate, drugclass
)
SELECT e.patid, e.dstartdate, e.drugclass,
       CASE WHEN p.cat = 'Non-smoker' AND a.patid IS NOT NULL THEN 'Ex-smoker' ELSE p.cat END AS smoking_cat
FROM ep e LEFT JOIN pick p USING (patid, dstartdate, drugclass) LEFT JOIN active a USING (patid, dstartdate, drugclass)"""

QRISK2_SMOKING_GRADE_SQL = "WITH " + _BASE + """,
rec AS (
  SELECT patid, obsdate AS date, CAST(category AS INTEGER) AS category, testvalue, medcodeid, numunitid
  FROM matches WHERE valid AND list_name = 'qrisk2_smoking'
),
graded AS (
  SELECT e.patid, e.dstartdate, e.drugclass, r.date,
         CASE WHEN r.testvalue IS NULL OR r.category = 1 OR r.medcodeid = 1780396011
                   OR (r.numunitid IS NOT NULL AND r.numunitid NOT IN (39, 118, 247, 98, 120, 237, 478, 1496, 1394,
                                                                       1202, 38))
              THEN r.category WHEN r.testvalue < 10 THEN 2 WHEN r.testvalue < 20 THEN 3 ELSE 4 END AS grade,
         max(r.date) OVER (PARTITION BY e.patid, e.dstartdate, e.drugclass) AS latest
  FROM ep e JOIN rec r ON r.patid = e.patid AND date_diff('day', e.dstartdate, r.date) <= 7
                      AND date_diff('day', r.date, e.dstartdate) <= 1826
),
best AS (
  SELECT patid, dstartdate, drugclass, min(grade) AS g FROM graded WHERE date = latest
  GROUP BY patid, dstartdate, drugclass
)
SELECT e.patid, e.dstartdate, e.drugclass, CAST(b.g AS INTEGER) AS qrisk2_smoking_cat,
       CASE b.g WHEN 0 THEN 'Non-smoker' WHEN 1 THEN 'Ex-smoker' WHEN 2 THEN 'Light smoker'
                WHEN 3 THEN 'Moderate smoker' WHEN 4 THEN 'Heavy smoker' END AS qrisk2_smoking_cat_uncoded
FROM ep e LEFT JOIN best b USING (patid, dstartdate, drugclass)"""
