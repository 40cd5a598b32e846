"""Shared SQL building blocks for the SQL twins of the jobs.

The twins restate each job's rules as plain SQL over the extracts
(registered as views under their table names) and are used in tests to
check the Spark plans.  They follow the rules in their most literal form
(row_number filters, interval membership, self-contained CTE chains)
rather than the Spark formulation, so the two are independent.
"""

from __future__ import annotations

CLASSES = ["Acarbose", "DPP4", "Glinide", "GLP1", "MFN", "SGLT2", "SU", "TZD", "INS"]

# Usable record window per patient.
VALID_DATES = """
reg AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY patid ORDER BY regstartdate, pracid) AS rn
    FROM patient p WHERE patid IS NOT NULL) WHERE rn = 1
),
dod AS (SELECT patid, min(dod) AS dod FROM deaths WHERE patid IS NOT NULL GROUP BY patid),
vd AS (
  SELECT r.patid,
         make_date(r.yob, CASE WHEN r.mob BETWEEN 1 AND 12 THEN r.mob ELSE 1 END, 1) AS min_dob,
         least(r.regenddate, pr.lcd, least(r.cprd_ddate, d.dod)) AS end_date,
         least(r.cprd_ddate, d.dod) AS death_date
  FROM reg r LEFT JOIN dod d USING (patid) LEFT JOIN practice pr ON pr.pracid = r.pracid
)"""

# Script-days of diabetes prescriptions with episode flags, and class episodes.
SCRIPT_DAYS_BODY = """,
di AS (SELECT DISTINCT * FROM drug_issue WHERE prodcodeid IN (SELECT prodcodeid FROM product_lookup)),
subst AS (
  SELECT prodcodeid, 1 AS slot, drug_substance1 AS drugsubstance FROM product_lookup WHERE drug_substance1 IS NOT NULL
  UNION ALL
  SELECT prodcodeid, 2 AS slot, drug_substance2 AS drugsubstance FROM product_lookup WHERE drug_substance2 IS NOT NULL
),
pairs AS (
  SELECT di.patid, di.issuedate AS date, sc.drugclass, s.drugsubstance, di.quantity, cd.daily_dose, di.duration
  FROM di
  JOIN subst s ON s.prodcodeid = di.prodcodeid
  JOIN substance_class sc ON sc.drugsubstance = s.drugsubstance
  LEFT JOIN common_dose cd ON cd.dosageid = di.dosageid
  JOIN vd ON vd.patid = di.patid
  WHERE di.issuedate IS NOT NULL AND di.issuedate >= vd.min_dob
    AND (vd.end_date IS NULL OR di.issuedate <= vd.end_date)
),
sd AS (
  SELECT patid, date, drugclass,
         avg(CASE WHEN quantity > 0 THEN quantity END) AS quantity,
         avg(CASE WHEN daily_dose > 0 THEN daily_dose END) AS daily_dose,
         avg(CASE WHEN duration > 0 THEN duration END) AS duration,
         string_agg(DISTINCT drugsubstance, ' & ' ORDER BY drugsubstance) AS drugsubstances
  FROM pairs GROUP BY patid, date, drugclass
),
sdc AS (
  SELECT *, CASE WHEN quantity IS NOT NULL AND daily_dose IS NOT NULL THEN quantity / daily_dose
                 ELSE duration END AS coverage
  FROM sd
),
fl AS (
  SELECT *,
         (lag(date) OVER w IS NULL OR date_diff('day', lag(date) OVER w, date) > 183) AS dstart,
         (lead(date) OVER w IS NULL OR date_diff('day', date, lead(date) OVER w) > 183) AS dstop
  FROM sdc WINDOW w AS (PARTITION BY patid, drugclass ORDER BY date)
),
bnd AS (SELECT patid, drugclass, date, dstart, dstop FROM fl WHERE dstart OR dstop),
ep0 AS (
  SELECT patid, drugclass, date AS dstartdate, dstart,
         CASE WHEN dstop THEN date ELSE lead(date) OVER (PARTITION BY patid, drugclass ORDER BY date) END AS dstopdate
  FROM bnd
),
ep1 AS (
  SELECT patid, drugclass, dstartdate, dstopdate,
         CAST(date_diff('day', dstartdate, dstopdate) AS INTEGER) AS timeondrug,
         CAST(rank() OVER (PARTITION BY patid ORDER BY dstartdate) AS INTEGER) AS drugorder,
         CAST(row_number() OVER (PARTITION BY patid, drugclass ORDER BY dstartdate) AS INTEGER) AS druginstance
  FROM ep0 WHERE dstart
),
line AS (
  SELECT patid, drugclass, CAST(rank() OVER (PARTITION BY patid ORDER BY dstartdate) AS INTEGER) AS drugline_all
  FROM ep1 WHERE druginstance = 1
),
ep AS (SELECT ep1.*, line.drugline_all FROM ep1 JOIN line USING (patid, drugclass))"""
SCRIPT_DAYS = VALID_DATES + SCRIPT_DAYS_BODY


def _on(k: str) -> str:
    return f"coalesce(bool_or(e.drugclass = '{k}'), false) AS on_{k.lower()}"


# What each patient is on at every prescription date, by interval membership.
DRUG_STATE_BODY = """,
days AS (SELECT DISTINCT patid, date FROM fl),
st0 AS (
  SELECT d.patid, d.date, """ + ", ".join(_on(k) for k in CLASSES) + """,
         max(CASE WHEN e.drugclass = 'INS' THEN e.dstartdate END) AS ins_startdate,
         max(CASE WHEN e.drugclass = 'INS' THEN e.dstopdate END) AS ins_stopdate
  FROM days d LEFT JOIN ep e ON e.patid = d.patid AND d.date BETWEEN e.dstartdate AND e.dstopdate
  GROUP BY d.patid, d.date
),
st AS (
  SELECT *, CAST(""" + " + ".join(f"on_{k.lower()}::INTEGER" for k in CLASSES) + """ AS INTEGER) AS numdrugs,
         concat_ws('_', """ + ", ".join(f"CASE WHEN on_{k.lower()} THEN '{k}' END" for k in CLASSES) + """) AS drugcombo,
         CAST(date_diff('day', date, max(date) OVER (PARTITION BY patid)) AS INTEGER) AS timetolastpx
  FROM st0
)"""
DRUG_STATE = SCRIPT_DAYS + DRUG_STATE_BODY

# Combination periods.
COMBOS_BODY = """,
cs AS (
  SELECT *, lag(drugcombo) OVER w AS pc, lag(date) OVER w AS pd
  FROM st WINDOW w AS (PARTITION BY patid ORDER BY date)
),
cs2 AS (
  SELECT *, sum(CASE WHEN pc IS NULL OR pc <> drugcombo OR date_diff('day', pd, date) > 183 THEN 1 ELSE 0 END)
              OVER (PARTITION BY patid ORDER BY date ROWS UNBOUNDED PRECEDING) AS grp
  FROM cs
),
ce AS (
  SELECT patid, grp, min(drugcombo) AS drugcombo, min(numdrugs) AS numdrugs,
         min(date) AS dcstartdate, max(date) AS dcstopdate
  FROM cs2 GROUP BY patid, grp
),
ce2 AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS drugcomboorder,
         lead(dcstartdate) OVER w AS nxt, lag(dcstartdate) OVER w AS prv
  FROM ce WINDOW w AS (PARTITION BY patid ORDER BY dcstartdate)
),
combos AS (
  SELECT patid, drugcombo, numdrugs, dcstartdate, dcstopdate, drugcomboorder,
         coalesce(nxt, dcstopdate) AS nextdcdate,
         CAST(CASE WHEN nxt IS NULL OR date_diff('day', dcstopdate, nxt) > 183
                   THEN date_diff('day', dcstartdate, dcstopdate)
                   ELSE date_diff('day', dcstartdate, nxt) END AS INTEGER) AS timetochange,
         CAST(date_diff('day', dcstartdate, nxt) AS INTEGER) AS timetoaddrem,
         CAST(date_diff('day', prv, dcstartdate) AS INTEGER) AS timeprevcombo
  FROM ce2
)"""
COMBOS = DRUG_STATE + COMBOS_BODY

# Newest version of every list, with codes trimmed.
NEWEST_CODES = """
newest AS (
  SELECT list_name, trim(code) AS code, category FROM codelist c
  WHERE version = (SELECT max(version) FROM codelist c2 WHERE c2.list_name = c.list_name)
)"""

# Observations matching any list, with validity.
CODE_MATCHES_BODY = "," + NEWEST_CODES + """,
matches AS (
  SELECT DISTINCT o.obsid, o.patid, o.medcodeid, n.list_name, n.category, o.obsdate, o.testvalue, o.numunitid,
         o.obstypeid,
         (o.obsdate IS NOT NULL AND o.obsdate >= vd.min_dob AND (vd.end_date IS NULL OR o.obsdate <= vd.end_date))
           AS valid
  FROM observation o
  JOIN newest n ON CAST(o.medcodeid AS VARCHAR) = n.code
  JOIN vd ON vd.patid = o.patid
)"""
CODE_MATCHES = VALID_DATES + CODE_MATCHES_BODY
