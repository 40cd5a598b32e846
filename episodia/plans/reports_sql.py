"""SQL twins of the report tables, built on the twins of the jobs that they summarise (see ``common_sql``)."""

from episodia.plans.biomarkers_sql import BASELINE_CHANGE_SQL, BASELINE_NEAREST_MEASUREMENT_SQL
from episodia.plans.cohort_sql import COHORT_PROFILE_SQL, RECONCILED_DIAGNOSIS_SQL
from episodia.plans.common_sql import NEWEST_CODES
from episodia.plans.dataset_sql import FIRST_INSTANCE_EPISODES_SQL
from episodia.plans.events_sql import MULTI_SOURCE_EVENTS_SQL
from episodia.plans.outcomes_sql import DISCONTINUATION_FLAGS_SQL
from episodia.plans.patients_sql import VALID_DATE_LOOKUP_SQL
from episodia.plans.prescriptions_sql import COMBO_EPISODES_SQL


def _with(**tables: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in tables.items())


BASELINE_CHARACTERISTICS_SQL = _with(
    first_starts=FIRST_INSTANCE_EPISODES_SQL, diagnoses=RECONCILED_DIAGNOSIS_SQL, profiles=COHORT_PROFILE_SQL,
    readings=BASELINE_NEAREST_MEASUREMENT_SQL, happened=MULTI_SOURCE_EVENTS_SQL) + """,
described AS (
  SELECT s.patid, s.drugclass, s.dstartdate, s.age_at_start, p.gender, d.dm_diag_date_all
  FROM first_starts s JOIN diagnoses d USING (patid) JOIN profiles p USING (patid)
  WHERE d.diabetes_type = 'type 2' AND p.with_hes = 1
),
known AS (
  SELECT drugclass, 'age' AS characteristic, age_at_start AS value FROM described
  UNION ALL SELECT drugclass, 'male', CASE gender WHEN 1 THEN 1 WHEN 2 THEN 0 END FROM described
  UNION ALL SELECT drugclass, 'duration', date_diff('day', dm_diag_date_all, dstartdate) / 365.25 FROM described
  UNION ALL SELECT drugclass, biomarker, value FROM described JOIN readings USING (patid, drugclass, dstartdate)
  UNION ALL
  SELECT s.drugclass, 'prior_' || c.concept,
         CASE WHEN EXISTS (SELECT 1 FROM happened e WHERE e.patid = s.patid AND e.concept = c.concept AND e.date <= s.dstartdate)
              THEN 1 ELSE 0 END
  FROM described s CROSS JOIN (SELECT DISTINCT concept FROM happened) c
)
SELECT drugclass, characteristic, count(value) AS n_known, avg(value) AS mean, stddev_samp(value) AS sd
FROM known GROUP BY drugclass, characteristic HAVING count(value) > 0"""

RESPONSE_TRENDS_SQL = _with(
    first_starts=FIRST_INSTANCE_EPISODES_SQL, readings=BASELINE_NEAREST_MEASUREMENT_SQL, changes=BASELINE_CHANGE_SQL,
    stops=DISCONTINUATION_FLAGS_SQL) + """,
rows AS (
  SELECT year(s.dstartdate) AS year, s.drugclass, s.age_at_start AS age, r.value AS hba1c_pre, h.change AS hba1c_change,
         w.change AS weight_change, b.change AS sbp_change, t.stopdrug_6m_3mFU AS stopped
  FROM first_starts s
  LEFT JOIN readings r ON r.patid = s.patid AND r.drugclass = s.drugclass AND r.dstartdate = s.dstartdate AND r.biomarker = 'hba1c'
""" + "".join(f"""  LEFT JOIN changes {alias} ON {alias}.patid = s.patid AND {alias}.drugclass = s.drugclass
    AND {alias}.dstartdate = s.dstartdate AND {alias}.biomarker = '{name}' AND {alias}.horizon = '6m'
""" for alias, name in [("h", "hba1c"), ("w", "weight"), ("b", "sbp")]) + """
  LEFT JOIN stops t ON t.patid = s.patid AND t.drugclass = s.drugclass AND t.dstartdate = s.dstartdate
)
SELECT CAST(year AS INTEGER) AS year, coalesce(drugclass, 'all') AS drugclass, count(*) AS n_starts, avg(age) AS age,
       avg(hba1c_pre) AS hba1c_pre, avg(hba1c_change) AS hba1c_change, avg(weight_change) AS weight_change,
       avg(sbp_change) AS sbp_change, avg(stopped) AS stopped_share
FROM rows GROUP BY GROUPING SETS ((year, drugclass), (year))"""

TREATMENT_PATHWAYS_SQL = _with(periods=COMBO_EPISODES_SQL) + """,
changed AS (
  SELECT *, lag(drugcombo) OVER (PARTITION BY patid ORDER BY dcstartdate) IS DISTINCT FROM drugcombo AS is_step FROM periods
),
sequences AS (
  SELECT patid, list(drugcombo ORDER BY dcstartdate) AS combos, list(dcstartdate ORDER BY dcstartdate) AS starts
  FROM changed WHERE is_step GROUP BY patid
  HAVING min(dcstartdate) > (SELECT min(regstartdate) + 91 FROM patient p WHERE p.patid = changed.patid)
),
beginnings AS (
  SELECT array_to_string(combos[:step], ' > ') AS pathway, step, len(combos) = step AS ended,
         date_diff('day', starts[step], starts[step + 1]) AS days
  FROM (SELECT *, unnest(range(1, len(combos) + 1)) AS step FROM sequences)
)
SELECT pathway, CAST(step AS INTEGER) AS step, count(*) AS n_patients, count(*) FILTER (WHERE ended) AS n_ended,
       avg(days) AS mean_days
FROM beginnings GROUP BY pathway, step"""

GENITAL_INFECTION_AFTER_START_SQL = _with(
    first_starts=FIRST_INSTANCE_EPISODES_SQL, dates=VALID_DATE_LOOKUP_SQL, stops=DISCONTINUATION_FLAGS_SQL) + "," + NEWEST_CODES + """,
infections AS (
  SELECT d.patid, d.issuedate AS date FROM drug_issue d JOIN dates v USING (patid)
  WHERE CAST(d.prodcodeid AS VARCHAR) IN (SELECT code FROM newest WHERE list_name = 'topical_candidal_meds')
    AND d.issuedate >= v.min_dob AND (v.end_date IS NULL OR d.issuedate <= v.end_date)
),
rows AS (
  SELECT s.drugclass, (SELECT min(struct_pack(r := p.regstartdate, c := p.pracid, gender := p.gender)).gender FROM patient p
                       WHERE p.patid = s.patid) AS gender,
         EXISTS (SELECT 1 FROM infections i WHERE i.patid = s.patid AND i.date <= s.dstartdate) AS prior_infection,
         EXISTS (SELECT 1 FROM infections i WHERE i.patid = s.patid AND i.date - s.dstartdate BETWEEN 1 AND 365
                 AND i.date - s.dstopdate <= 91) AS infected,
         t.stopdrug_12m_3mFU AS stopped
  FROM first_starts s JOIN dates v USING (patid)
  LEFT JOIN stops t ON t.patid = s.patid AND t.drugclass = s.drugclass AND t.dstartdate = s.dstartdate
  WHERE v.end_date IS NULL OR v.end_date - s.dstartdate >= 365
)
SELECT drugclass, gender, prior_infection, count(*) AS n_starts, count(*) FILTER (WHERE infected) AS n_infected,
       avg(infected::INTEGER) AS infected_share, avg(stopped) FILTER (WHERE infected) AS stopped_infected,
       avg(stopped) FILTER (WHERE NOT infected) AS stopped_uninfected
FROM rows GROUP BY drugclass, gender, prior_infection"""
