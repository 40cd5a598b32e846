"""SQL twins of the per-patient reference tables (see ``common_sql``)."""

from episodia.plans.common_sql import VALID_DATES

VALID_DATE_LOOKUP_SQL = "WITH " + VALID_DATES + "\nSELECT patid, min_dob, end_date, death_date FROM vd"

ESTIMATED_BIRTH_DATE_SQL = "WITH " + VALID_DATES + """,
first_obs AS (
  SELECT o.patid, min(o.obsdate) AS earliest_medcode
  FROM observation o JOIN vd ON vd.patid = o.patid
  WHERE o.obsdate IS NOT NULL AND o.obsdate >= vd.min_dob
  GROUP BY o.patid
)
SELECT vd.patid,
       least(CASE WHEN r.mob BETWEEN 1 AND 12 THEN make_date(r.yob, r.mob, 15) ELSE make_date(r.yob, 7, 1) END,
             f.earliest_medcode) AS dob,
       f.earliest_medcode
FROM vd JOIN reg r USING (patid) LEFT JOIN first_obs f USING (patid)"""

ACCEPTABLE_PATIENTS_SQL = """
SELECT DISTINCT patid FROM patient
WHERE acceptable = 1 AND regstartdate IS NOT NULL AND year(regstartdate) <> 2020 AND patid IS NOT NULL"""
