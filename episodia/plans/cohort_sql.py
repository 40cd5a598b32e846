"""SQL twins of the cohort jobs (see ``common_sql``)."""

from episodia.plans.biomarkers_sql import CLEAN_BODY
from episodia.plans.common_sql import NEWEST_CODES, VALID_DATES

ETHNICITY_MODAL_SQL = "WITH " + NEWEST_CODES + """,
codes AS (SELECT DISTINCT trim(code) AS code, CAST(category AS INTEGER) AS cat FROM newest WHERE list_name = 'ethnicity_5cat'),
rec AS (
  SELECT o.patid, o.obsdate, c.cat
  FROM (SELECT DISTINCT * FROM observation) o JOIN codes c ON CAST(o.medcodeid AS VARCHAR) = c.code
  WHERE c.cat IS NOT NULL AND c.cat <> 5
),
cnt AS (SELECT patid, cat, count(*) AS n, max(obsdate) AS latest FROM rec GROUP BY patid, cat),
top_n AS (SELECT * FROM cnt WHERE n = (SELECT max(n) FROM cnt c2 WHERE c2.patid = cnt.patid)),
top_l AS (
  SELECT t.*, count(*) OVER (PARTITION BY patid) AS k FROM top_n t
),
kept AS (
  SELECT * FROM top_l WHERE k = 1 OR latest = (SELECT max(latest) FROM top_l t2 WHERE t2.patid = top_l.patid)
)
SELECT p.patid, CASE WHEN (SELECT count(*) FROM kept k WHERE k.patid = p.patid) = 1
                     THEN (SELECT max(cat) FROM kept k WHERE k.patid = p.patid) END AS gp_5cat_ethnicity
FROM (SELECT DISTINCT patid FROM rec) p"""

ETHNICITY_TABLE_SQL = ETHNICITY_MODAL_SQL.replace(
    "SELECT p.patid, CASE WHEN", "SELECT * FROM (SELECT p.patid, CASE WHEN").replace(
    "FROM (SELECT DISTINCT patid FROM rec) p", "FROM (SELECT DISTINCT patid FROM rec) p) m") \
    .replace("WITH ", "WITH modal AS (WITH ", 1) + """)
SELECT p.patid, CAST(coalesce(m.gp_5cat_ethnicity,
         CASE WHEN l.gen_ethnicity = 1 THEN 0 WHEN l.gen_ethnicity IN (2, 3, 4) THEN 2
              WHEN l.gen_ethnicity IN (5, 6, 7, 8) THEN 1 WHEN l.gen_ethnicity IN (9, 11) THEN 3
              WHEN l.gen_ethnicity = 10 THEN 4 END) AS INTEGER) AS ethnicity_5cat
FROM (SELECT DISTINCT patid FROM patient WHERE patid IS NOT NULL) p
LEFT JOIN modal m USING (patid) LEFT JOIN linkage l USING (patid)"""

ETHNICITY_GROUPS_SQL = "WITH " + NEWEST_CODES + """,
grouped AS (
  SELECT 'list' AS kind, trim(code) AS code, CAST(category AS INTEGER) AS cat FROM newest
  WHERE list_name = 'ethnicity_16cat' AND category <> '17'
  UNION SELECT 'risk', CAST(medcodeid AS VARCHAR), category FROM ethnicity_qrisk2 WHERE category <> 0
),
cnt AS (
  SELECT g.kind, o.patid, g.cat, count(*) AS n, max(o.obsdate) AS latest
  FROM (SELECT DISTINCT * FROM observation) o JOIN grouped g ON CAST(o.medcodeid AS VARCHAR) = g.code GROUP BY ALL
),
ranked AS (SELECT *, rank() OVER (PARTITION BY kind, patid ORDER BY n DESC, latest DESC NULLS LAST) AS r FROM cnt),
modal AS (SELECT kind, patid, max(cat) AS cat FROM ranked WHERE r = 1 GROUP BY kind, patid HAVING count(*) = 1)
SELECT p.patid,
       coalesce(a.cat, CASE WHEN l.gen_ethnicity BETWEEN 1 AND 11
                       THEN ([1, 12, 13, 14, 8, 9, 10, 11, 15, 7, 16])[l.gen_ethnicity] END) AS ethnicity_16cat,
       coalesce(b.cat, CASE WHEN l.gen_ethnicity BETWEEN 1 AND 11
                       THEN ([1, 6, 7, 9, 2, 3, 4, 5, 8, 9, 9])[l.gen_ethnicity] END) AS ethnicity_qrisk2
FROM (SELECT DISTINCT patid FROM patient WHERE patid IS NOT NULL) p LEFT JOIN linkage l ON l.patid = p.patid
LEFT JOIN modal a ON a.patid = p.patid AND a.kind = 'list' LEFT JOIN modal b ON b.patid = p.patid AND b.kind = 'risk'"""

TOWNSEND_AREA_SCORE_SQL = """
WITH med AS (
  SELECT imd2015_10, round_even(CAST(median(tds_2011) AS DOUBLE), 3) AS tds_2011 FROM area
  WHERE imd2015_10 IS NOT NULL AND tds_2011 IS NOT NULL GROUP BY imd2015_10
)
SELECT l.patid, l.imd2015_10, m.tds_2011 FROM linkage l JOIN med m USING (imd2015_10)"""

COHORT_BODY = """,
acceptable AS (
  SELECT DISTINCT patid FROM patient
  WHERE acceptable = 1 AND regstartdate IS NOT NULL AND year(regstartdate) <> 2020 AND patid IS NOT NULL
),
cohort AS (
  SELECT patid FROM acceptable
  WHERE patid IN (SELECT patid FROM matches WHERE valid AND list_name = 'diabetes')
    AND patid NOT IN (SELECT o.patid FROM observation o JOIN newest n ON n.list_name = 'exclusion_diabetes'
                      AND CAST(o.medcodeid AS VARCHAR) = n.code WHERE o.patid IS NOT NULL)
),
scripts AS (
  SELECT d.issueid, d.patid, d.issuedate AS date, d.prodcodeid, p.drug_substance1, p.drug_substance2,
         p.acarbose, p.dpp4, p.glinide, p.glp1, p.mfn, p.sglt2, p.su, p.tzd, p.ins,
         CASE WHEN p.ins = 1 THEN 'insulin' ELSE 'tablet' END AS kind
  FROM (SELECT DISTINCT * FROM drug_issue) d JOIN product_lookup p ON p.prodcodeid = d.prodcodeid
  JOIN vd ON vd.patid = d.patid
  WHERE d.patid IN (SELECT patid FROM cohort) AND d.issuedate IS NOT NULL AND d.issuedate >= vd.min_dob
    AND (vd.end_date IS NULL OR d.issuedate <= vd.end_date)
),
firsts AS (
  SELECT c.patid,
    (SELECT min(obsdate) FROM matches m WHERE m.patid = c.patid AND m.valid AND m.list_name = 'diabetes'
       AND m.obstypeid <> 4) AS first_code,
    (SELECT min(date) FROM clean s WHERE s.patid = c.patid AND s.biomarker = 'hba1c' AND s.testvalue > 47.5) AS first_hba1c,
    (SELECT min(date) FROM scripts s WHERE s.patid = c.patid AND s.kind = 'tablet') AS first_tablet,
    (SELECT min(date) FROM scripts s WHERE s.patid = c.patid AND s.kind = 'insulin') AS first_insulin,
    (SELECT min(obsdate) FROM matches m JOIN reg r USING (patid) WHERE m.patid = c.patid AND m.valid
       AND m.list_name = 'diabetes' AND m.obstypeid <> 4 AND year(m.obsdate) > r.yob) AS c_post,
    (SELECT min(date) FROM clean s JOIN reg r USING (patid) WHERE s.patid = c.patid AND s.biomarker = 'hba1c'
       AND s.testvalue > 47.5 AND year(s.date) > r.yob) AS h_post,
    (SELECT min(date) FROM scripts s JOIN reg r USING (patid) WHERE s.patid = c.patid AND s.kind = 'tablet'
       AND year(s.date) > r.yob) AS t_post,
    (SELECT min(date) FROM scripts s JOIN reg r USING (patid) WHERE s.patid = c.patid AND s.kind = 'insulin'
       AND year(s.date) > r.yob) AS i_post
  FROM cohort c
),
diag AS (
  SELECT f.patid, first_code, first_hba1c, first_tablet, first_insulin,
         least(first_code, first_hba1c, first_tablet, first_insulin) AS dm_diag_date_all,
         least(c_post, h_post, t_post, i_post) AS dm_diag_date_all_post_yob,
         date_diff('day', d.dob, least(first_code, first_hba1c, first_tablet, first_insulin)) / 365.25 AS dm_diag_age_all
  FROM firsts f LEFT JOIN dob d USING (patid)
)"""
COHORT = VALID_DATES + CLEAN_BODY + COHORT_BODY

DIABETES_CODE_COHORT_SQL = "WITH " + COHORT + "\nSELECT patid FROM cohort"
CLEAN_DIABETES_SCRIPTS_SQL = "WITH " + COHORT + "\nSELECT * FROM scripts"
EARLIEST_DIAGNOSIS_DATE_SQL = "WITH " + COHORT + "\nSELECT * FROM diag"

INSULIN_AND_CURRENT_TABLET_SQL = "WITH " + COHORT + """
SELECT d.patid,
       CASE WHEN date_diff('day', d.dm_diag_date_all, d.first_insulin) / 365.25 <= 1 THEN 1 END AS ins_in_1_year,
       CASE WHEN date_diff('day', (SELECT max(date) FROM scripts s WHERE s.patid = d.patid AND s.kind = 'tablet'),
                           vd.end_date) / 365.25 <= 0.5 THEN 1 END AS current_oha
FROM diag d LEFT JOIN vd USING (patid)"""

COHORT_PROFILE_SQL = "WITH " + COHORT + """
SELECT c.patid, r.gender, r.yob, r.pracid, pr.region, r.regstartdate, vd.end_date, vd.death_date,
       CASE WHEN l.patid IS NOT NULL AND l.n_patid_hes <= 20 THEN 1 ELSE 0 END AS with_hes,
       CASE WHEN d.first_code = d.dm_diag_date_all THEN 1 WHEN d.first_hba1c = d.dm_diag_date_all THEN 2
            WHEN d.first_tablet = d.dm_diag_date_all THEN 3 WHEN d.first_insulin = d.dm_diag_date_all THEN 4 END
         AS diag_source,
       (d.dm_diag_date_all >= r.regstartdate AND date_diff('day', r.regstartdate, d.dm_diag_date_all) < 91)
         AS dm_diag_flag
FROM cohort c JOIN reg r USING (patid) LEFT JOIN practice pr ON pr.pracid = r.pracid
LEFT JOIN vd USING (patid) LEFT JOIN linkage l USING (patid) LEFT JOIN diag d USING (patid)"""


def _type_by(date: str) -> str:
    return f"""CASE WHEN first_insulin IS NOT NULL AND (
      (t1 > 0 AND t1 >= 2 * t2)
      OR (t1 = 0 AND t2 = 0 AND date_diff('day', dob, {date}) / 365.25 < 35
          AND (date_diff('day', {date}, first_insulin) <= 365.25 OR ({date} < regstartdate AND current_oha IS NULL))))
    THEN 'type 1' ELSE 'type 2' END"""


ASSESSED = COHORT + """,
typed AS (
  SELECT o.patid, count(*) FILTER (WHERE n.category = 'type 1') AS t1, count(*) FILTER (WHERE n.category = 'type 2') AS t2
  FROM (SELECT DISTINCT * FROM observation) o
  JOIN (SELECT DISTINCT code, category FROM newest WHERE list_name = 'diabetes') n ON CAST(o.medcodeid AS VARCHAR) = n.code
  GROUP BY o.patid
),
options AS (
  SELECT g.*, f.c_post, r.regstartdate, r.yob, b.dob, coalesce(t.t1, 0) AS t1, coalesce(t.t2, 0) AS t2,
         g.dm_diag_date_all AS d1, least(f.c_post, g.first_hba1c, g.first_tablet, g.first_insulin) AS d2,
         CASE WHEN date_diff('day', (SELECT max(date) FROM scripts s WHERE s.patid = g.patid AND s.kind = 'tablet'),
                             vd.end_date) / 365.25 <= 0.5 THEN 1 END AS current_oha
  FROM diag g JOIN firsts f USING (patid) JOIN reg r USING (patid) JOIN vd USING (patid) JOIN dob b USING (patid)
  LEFT JOIN typed t USING (patid)
),
types AS (SELECT *, """ + _type_by("d1") + " AS type_d1, " + _type_by("d2") + """ AS type_d2 FROM options),
assessed AS (
  SELECT *, CASE WHEN type_d1 <> type_d2 THEN 'type_differs' WHEN type_d1 = 'type 1' THEN NULL
                 WHEN d2 IS NULL THEN 'no_later_date' WHEN year(d2) = yob THEN 'birth_year_diagnosis' END AS problem
  FROM types
)"""

DIABETES_TYPE_EXCEPTIONS_SQL = "WITH " + ASSESSED + "\nSELECT patid, problem, type_d1, type_d2, d1, d2 FROM assessed WHERE problem IS NOT NULL"

RECONCILED_DIAGNOSIS_SQL = "WITH " + ASSESSED + """,
final AS (
  SELECT *, CASE WHEN problem IS NULL THEN type_d1 ELSE 'unclassifiable' END AS diabetes_type,
         CASE WHEN problem IS NULL AND type_d1 = 'type 2' THEN d2 ELSE d1 END AS d,
         CASE WHEN problem IS NULL AND type_d1 = 'type 2' THEN c_post ELSE first_code END AS code_date
  FROM assessed WHERE problem IS NULL OR problem = 'type_differs'
),
flagged AS (SELECT *, d >= regstartdate AND date_diff('day', regstartdate, d) < 91 AS near FROM final)
SELECT patid, diabetes_type, code_date AS dm_diag_dmcodedate, first_hba1c AS dm_diag_hba1cdate, first_tablet AS dm_diag_ohadate,
       first_insulin AS dm_diag_insdate, d AS dm_diag_date_all,
       CASE d WHEN code_date THEN 1 WHEN first_hba1c THEN 2 WHEN first_tablet THEN 3 WHEN first_insulin THEN 4 END
         AS dm_diag_codetype,
       near AS dm_diag_flag, date_diff('day', dob, d) / 365.25 AS dm_diag_age_all,
       CASE WHEN near IS NOT TRUE THEN d END AS dm_diag_date, CASE WHEN near IS NOT TRUE THEN date_diff('day', dob, d) / 365.25 END AS dm_diag_age
FROM flagged"""
