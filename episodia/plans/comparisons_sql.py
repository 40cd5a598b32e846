"""SQL twins of the comparisons between drug classes (see ``common_sql``)."""

from episodia.plans.common_sql import VALID_DATES
from episodia.plans.events_sql import EVENTS_BODY

STARTS = "WITH " + VALID_DATES + EVENTS_BODY + """,
firsts_ep AS (
  SELECT e.patid, e.drugclass, e.dstartdate, r.regstartdate, vd.end_date, vd.death_date
  FROM ep e JOIN reg r USING (patid) JOIN vd USING (patid)
  WHERE e.druginstance = 1 AND date_diff('day', r.regstartdate, e.dstartdate) > 91
)"""

EVENT_FREE_SURVIVAL_SQL = STARTS + """,
followed AS (
  SELECT f.*, o.outcome, coalesce(end_date, greatest((SELECT max(lcd) FROM practice), dstartdate)) AS stop,
         CASE o.outcome WHEN 'death' THEN death_date
              ELSE (SELECT min(date) FROM events v WHERE v.patid = f.patid AND v.concept = o.outcome AND v.date > f.dstartdate)
         END AS happened
  FROM firsts_ep f CROSS JOIN (VALUES ('heartfailure'), ('myocardialinfarction'), ('stroke'), ('death')) o(outcome)
  WHERE NOT EXISTS (SELECT 1 FROM events v WHERE v.patid = f.patid AND v.concept = o.outcome AND v.date <= f.dstartdate)
),
left_on AS (
  SELECT drugclass, outcome, happened <= stop IS TRUE AS event,
         date_diff('day', dstartdate, CASE WHEN happened <= stop THEN happened ELSE stop END) AS day
  FROM followed
),
days AS (
  SELECT a.drugclass, a.outcome, a.day, count(*) AS n_events,
         (SELECT count(*) FROM left_on b WHERE b.drugclass = a.drugclass AND b.outcome = a.outcome AND b.day >= a.day) AS n_at_risk
  FROM left_on a WHERE a.event GROUP BY a.drugclass, a.outcome, a.day
)
SELECT drugclass, outcome, CAST(day AS INTEGER) AS day, n_at_risk, n_events,
       (SELECT product(1 - b.n_events / b.n_at_risk) FROM days b
        WHERE b.drugclass = a.drugclass AND b.outcome = a.outcome AND b.day <= a.day) AS survival
FROM days a"""

PRIOR_EVENT_RATE_RATIO_SQL = STARTS + """,
starts AS (
  SELECT * FROM firsts_ep WHERE date_diff('day', regstartdate, dstartdate) >= 365
    AND (end_date IS NULL OR date_diff('day', dstartdate, end_date) >= 365)
),
near AS (
  SELECT s.drugclass, v.concept, date_diff('day', s.dstartdate, v.date) AS diff
  FROM starts s JOIN (SELECT DISTINCT patid, concept, date FROM events) v USING (patid)
  WHERE date_diff('day', s.dstartdate, v.date) BETWEEN -364 AND 365
),
grid AS (
  SELECT k.drugclass, c.concept, (SELECT count(*) FROM near n WHERE n.drugclass = k.drugclass AND n.concept = c.concept AND diff <= 0) AS prior,
         (SELECT count(*) FROM near n WHERE n.drugclass = k.drugclass AND n.concept = c.concept AND diff > 0) AS later
  FROM (SELECT DISTINCT drugclass FROM starts) k CROSS JOIN (SELECT DISTINCT concept FROM near) c
)
SELECT a.drugclass, b.drugclass AS comparator, a.concept, a.prior AS prior_events, a.later AS later_events,
       b.prior AS comparator_prior_events, b.later AS comparator_later_events,
       CASE WHEN b.later * a.prior <> 0 THEN (a.later * b.prior) / (b.later * a.prior) END AS rate_ratio
FROM grid a JOIN grid b ON b.concept = a.concept AND b.drugclass <> a.drugclass
WHERE a.prior + a.later + b.prior + b.later > 0"""
