"""SQL twins of the coded-event jobs (see ``common_sql``)."""

from episodia.plans.common_sql import CODE_MATCHES_BODY, SCRIPT_DAYS_BODY, VALID_DATES

CONCEPTS = ["af", "angina", "asthma", "cld", "copd", "dementia", "heartfailure", "hypertension", "ihd",
            "myocardialinfarction", "neuropathy", "pad", "retinopathy", "stroke", "tia", "ckd5_code",
            "genital_infection_nonspec", "amputation", "osteoporosis", "cancer", "revasc", "nephropathy", "falls"]
_LIST = ", ".join(f"'{c}'" for c in CONCEPTS)
_ICD = ", ".join(f"'{c}_icd10'" for c in CONCEPTS)

EVENTS_BODY = CODE_MATCHES_BODY + SCRIPT_DAYS_BODY + f""",
icd AS (
  SELECT DISTINCT regexp_replace(list_name, '_icd10$', '') AS concept, upper(code) AS code
  FROM newest WHERE list_name IN ({_ICD})
),
hes AS (
  SELECT h.patid, i.concept, h.epistart AS date, h.d_order
  FROM hospital_diagnosis h JOIN icd i ON starts_with(upper(trim(h.icd)), i.code)
  JOIN vd ON vd.patid = h.patid
  WHERE h.epistart IS NOT NULL AND h.epistart >= vd.min_dob AND (vd.death_date IS NULL OR h.epistart <= vd.death_date)
),
events AS (
  SELECT DISTINCT patid, list_name AS concept, obsdate AS date, 'gp' AS source FROM matches
  WHERE valid AND list_name IN ({_LIST})
  UNION
  SELECT patid, concept, date, 'hes_icd10' FROM hes
  UNION
  SELECT patid, 'primary_' || concept, date, 'hes_icd10' FROM hes
  WHERE d_order = 1 AND concept IN ('heartfailure', 'myocardialinfarction', 'stroke')
)"""
EVENTS = VALID_DATES + EVENTS_BODY

MULTI_SOURCE_EVENTS_SQL = "WITH " + EVENTS + "\nSELECT * FROM events"

PREPOST_EVENT_FEATURES_SQL = "WITH " + EVENTS + """
SELECT e.patid, e.dstartdate, e.drugclass, v.concept,
       min(v.date) FILTER (WHERE v.date <= e.dstartdate) AS pre_first,
       max(v.date) FILTER (WHERE v.date <= e.dstartdate) AS pre_last,
       min(v.date) FILTER (WHERE v.date > e.dstartdate) AS post_first,
       min(v.date) FILTER (WHERE v.date > e.dstartdate AND v.source = 'gp') AS post_first_gp,
       min(v.date) FILTER (WHERE v.date > e.dstartdate AND v.source = 'hes_icd10') AS post_first_hes,
       min(v.date) FILTER (WHERE v.date <= e.dstartdate) IS NOT NULL AS predrug
FROM ep e JOIN events v ON v.patid = e.patid
GROUP BY e.patid, e.dstartdate, e.drugclass, v.concept"""

_PRODUCT_ISSUES = """
prod_codes AS (SELECT list_name, code FROM newest),
issues AS (
  SELECT DISTINCT d.patid, p.list_name, d.issuedate AS date
  FROM drug_issue d JOIN prod_codes p ON CAST(d.prodcodeid AS VARCHAR) = p.code
  WHERE d.issuedate IS NOT NULL
)"""

CONFIRMED_GENITAL_INFECTION_SQL = "WITH " + EVENTS + "," + _PRODUCT_ISSUES + """
SELECT DISTINCT e.patid, e.date FROM events e
WHERE e.concept = 'genital_infection_nonspec' AND e.source = 'gp'
  AND EXISTS (SELECT 1 FROM issues i WHERE i.list_name = 'topical_candidal_meds' AND i.patid = e.patid
              AND i.date = e.date)"""

FLU_VACCINE_EVENTS_SQL = "WITH " + EVENTS + "," + _PRODUCT_ISSUES + """,
coded AS (SELECT DISTINCT patid, obsdate AS date FROM matches WHERE valid AND list_name = 'fluvacc_stopflu_med'),
scripts AS (
  SELECT DISTINCT i.patid, i.date FROM issues i JOIN vd ON vd.patid = i.patid
  WHERE i.list_name = 'fluvacc_stopflu_prod' AND i.date >= vd.min_dob AND (vd.end_date IS NULL OR i.date <= vd.end_date)
)
SELECT coalesce(c.patid, s.patid) AS patid, coalesce(c.date, s.date) AS date,
       CASE WHEN c.patid IS NOT NULL AND s.patid IS NOT NULL THEN 'both' WHEN c.patid IS NOT NULL THEN 'code'
            ELSE 'script' END AS source
FROM coded c FULL JOIN scripts s ON s.patid = c.patid AND s.date = c.date"""

_MEDS = ", ".join(f"'{m}'" for m in ["ace_inhibitors", "arb", "beta_blockers", "calcium_channel_blockers",
                                      "thiazide_diuretics", "loop_diuretics", "statins", "immunosuppressants",
                                      "oralsteroids"])

NON_DIABETES_MED_FEATURES_SQL = "WITH " + EVENTS + "," + _PRODUCT_ISSUES + f""",
med AS (
  SELECT i.* FROM issues i JOIN vd ON vd.patid = i.patid
  WHERE i.list_name IN ({_MEDS}) AND i.date >= vd.min_dob AND (vd.end_date IS NULL OR i.date <= vd.end_date)
)
SELECT e.patid, e.dstartdate, e.drugclass, m.list_name AS med_list,
       min(m.date) FILTER (WHERE m.date <= e.dstartdate) AS first_before,
       max(m.date) FILTER (WHERE m.date <= e.dstartdate) AS last_before,
       min(m.date) FILTER (WHERE m.date > e.dstartdate) AS first_after
FROM ep e JOIN med m ON m.patid = e.patid
GROUP BY e.patid, e.dstartdate, e.drugclass, m.list_name"""

HOSPITAL_ADMISSION_LOOKBACK_SQL = "WITH " + VALID_DATES + SCRIPT_DAYS_BODY + """
SELECT e.patid, e.dstartdate, e.drugclass,
       CASE WHEN e.patid IN (SELECT patid FROM linkage) THEN
         CASE WHEN EXISTS (SELECT 1 FROM hospital_diagnosis h WHERE h.patid = e.patid AND h.admidate IS NOT NULL
                           AND date_diff('day', h.admidate, e.dstartdate) > 0
                           AND date_diff('day', h.admidate, e.dstartdate) < 365) THEN 1 ELSE 0 END
       END AS hosp_admission_prev_year
FROM ep e"""

NEXT_EMERGENCY_ADMISSION_SQL = "WITH " + VALID_DATES + SCRIPT_DAYS_BODY + """
SELECT e.patid, e.dstartdate, e.drugclass,
       (SELECT min(h.admidate) FROM hospital_diagnosis h
        WHERE h.patid = e.patid AND h.admidate > e.dstartdate AND h.admimeth IS NOT NULL
          AND trim(h.admimeth) NOT IN ('11', '12', '13')) AS next_emergency_admission
FROM ep e"""
