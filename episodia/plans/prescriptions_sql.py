"""SQL twins of the prescription jobs (see ``common_sql``)."""

from episodia.plans.common_sql import CLASSES, COMBOS, DRUG_STATE, SCRIPT_DAYS

SCRIPT_DAY_COLLAPSE_SQL = "WITH " + SCRIPT_DAYS + """
SELECT patid, date, drugclass, quantity, daily_dose, duration, coverage, drugsubstances FROM fl"""

EPISODE_BOUND_FLAGS_SQL = "WITH " + SCRIPT_DAYS + """
SELECT patid, date, drugclass, dstart, dstop,
       CAST(count(*) OVER d AS INTEGER) AS numpxdate,
       CAST(sum(dstart::INTEGER) OVER d AS INTEGER) AS numstart,
       CAST(sum(dstop::INTEGER) OVER d AS INTEGER) AS numstop
FROM fl WINDOW d AS (PARTITION BY patid, date)"""

DRUG_CLASS_EPISODES_SQL = "WITH " + SCRIPT_DAYS + """
SELECT patid, drugclass, dstartdate, dstopdate, timeondrug, drugorder, druginstance, drugline_all FROM ep"""

EPISODE_COVERAGE_ENDS_SQL = "WITH " + SCRIPT_DAYS + """
SELECT e.patid, e.drugclass, e.dstartdate, e.dstopdate, e.dstopdate + CAST(round(b.coverage) AS INTEGER) AS dstopdatepluscov,
       e.timeondrug, e.dstopdate + CAST(round(b.coverage) AS INTEGER) - e.dstartdate AS timeondrugpluscov, a.drugsubstances
FROM ep e
LEFT JOIN fl a ON a.patid = e.patid AND a.drugclass = e.drugclass AND a.date = e.dstartdate
LEFT JOIN fl b ON b.patid = e.patid AND b.drugclass = e.drugclass AND b.date = e.dstopdate"""

PRESCRIBING_TRENDS_SQL = "WITH " + SCRIPT_DAYS + """,
place AS (SELECT r.patid, p.region FROM reg r LEFT JOIN practice p ON p.pracid = r.pracid),
used AS (SELECT year(f.date) AS year, l.region, f.drugclass, f.patid FROM fl f LEFT JOIN place l ON l.patid = f.patid),
started AS (
  SELECT year(e.dstartdate) AS year, l.region, e.drugclass, count(*) AS n
  FROM ep e LEFT JOIN place l ON l.patid = e.patid WHERE e.druginstance = 1 GROUP BY ALL
),
treated AS (SELECT year, region, count(DISTINCT patid) AS n FROM used GROUP BY ALL),
taken AS (SELECT year, region, drugclass, count(DISTINCT patid) AS n FROM used GROUP BY ALL)
SELECT k.year, k.region, k.drugclass, k.n AS n_patients, t.n AS n_treated, k.n / t.n AS share, coalesce(s.n, 0) AS n_starts
FROM taken k JOIN treated t ON t.year = k.year AND t.region IS NOT DISTINCT FROM k.region
LEFT JOIN started s ON s.year = k.year AND s.drugclass = k.drugclass AND s.region IS NOT DISTINCT FROM k.region"""

SCRIPT_DAY_MATRIX_SQL = "WITH " + SCRIPT_DAYS + """
SELECT patid, date, """ + ",\n       ".join(
    f"coalesce(bool_or(dstart) FILTER (WHERE drugclass = '{k}'), false) AS dstart_{k.lower()}, "
    f"coalesce(bool_or(dstop) FILTER (WHERE drugclass = '{k}'), false) AS dstop_{k.lower()}, "
    f"max(coverage) FILTER (WHERE drugclass = '{k}') AS coverage_{k.lower()}, "
    f"max(drugsubstances) FILTER (WHERE drugclass = '{k}') AS drugsubstances_{k.lower()}"
    for k in CLASSES) + """
FROM fl GROUP BY patid, date"""

DRUG_STATE_BY_DATE_SQL = "WITH " + DRUG_STATE + """
SELECT patid, date, """ + ", ".join(f"on_{k.lower()}" for k in CLASSES) + """,
       numdrugs, drugcombo, ins_startdate, ins_stopdate, timetolastpx FROM st"""

COMBO_EPISODES_SQL = "WITH " + COMBOS + "\nSELECT * FROM combos"


def _flag(k: str, rel: str) -> str:
    return f"list_contains(string_split({rel}, '_'), '{k}')"


def _count(cond: str) -> str:
    return "CAST(" + " + ".join(f"({cond.format(k=k)})::INTEGER" for k in CLASSES) + " AS INTEGER)"


def _names(cond: str) -> str:
    return "nullif(concat_ws(' & ', " + ", ".join(f"CASE WHEN {cond.format(k=k)} THEN '{k}' END" for k in CLASSES) + "), '')"


_ADD = "pc IS NOT NULL AND list_contains(string_split(drugcombo, '_'), '{k}') AND NOT list_contains(string_split(pc, '_'), '{k}')"
_REM = "pc IS NOT NULL AND NOT list_contains(string_split(drugcombo, '_'), '{k}') AND list_contains(string_split(pc, '_'), '{k}')"
_NADD = "nc IS NOT NULL AND list_contains(string_split(nc, '_'), '{k}') AND NOT list_contains(string_split(drugcombo, '_'), '{k}')"
_NREM = "nc IS NOT NULL AND NOT list_contains(string_split(nc, '_'), '{k}') AND list_contains(string_split(drugcombo, '_'), '{k}')"

TRANSITIONS_BODY = """,
nb AS (
  SELECT *, lag(drugcombo) OVER w AS pc, lead(drugcombo) OVER w AS nc
  FROM combos WINDOW w AS (PARTITION BY patid ORDER BY dcstartdate)
),
tr AS (
  SELECT patid, dcstartdate, dcstopdate, nextdcdate, pc,
         """ + _count(_ADD) + """ AS "add", """ + _names(_ADD) + """ AS adddrug,
         """ + _count(_REM) + """ AS rem, """ + _names(_REM) + """ AS remdrug,
         """ + _count(_NADD) + """ AS nextadd, """ + _names(_NADD) + """ AS nextadddrug,
         """ + _count(_NREM) + """ AS nextrem, """ + _names(_NREM) + """ AS nextremdrug
  FROM nb
),
transitions AS (
SELECT patid, dcstartdate, "add", adddrug, rem, remdrug, nextadd, nextadddrug, nextrem, nextremdrug,
       ("add" >= 1 AND rem >= 1) AS swap, (nextadd >= 1 AND nextrem >= 1) AS nextswap,
       CASE WHEN "add" >= 1 AND rem >= 1 THEN 'swap' WHEN "add" >= 1 THEN 'add' WHEN rem >= 1 THEN 'remove'
            WHEN pc IS NULL THEN 'start of px' ELSE 'stop - break' END AS drugchange,
       CASE WHEN nextadd >= 1 AND nextrem >= 1 THEN 'swap' WHEN nextadd >= 1 THEN 'add'
            WHEN nextrem >= 1 THEN 'remove' WHEN nextdcdate = dcstopdate THEN 'stop - end of px'
            ELSE 'stop - break' END AS nextdrugchange,
       ("add" > 1) AS multi_drug_start
FROM tr
)"""
COMBO_TRANSITIONS_SQL = "WITH " + COMBOS + TRANSITIONS_BODY + "\nSELECT * FROM transitions"

EPISODE_COUNTS_BY_CLASS_SQL = "WITH " + SCRIPT_DAYS + """
SELECT drugclass, drugline_all, count(*) AS n_episodes, count(*) FILTER (WHERE druginstance = 1) AS n_first_instances,
       count(DISTINCT patid) AS n_patients
FROM ep GROUP BY drugclass, drugline_all"""

PRODUCT_SUBSTANCE_CLASSES_SQL = """
WITH subst AS (
  SELECT prodcodeid, 1 AS slot, drug_substance1 AS drugsubstance FROM product_lookup WHERE drug_substance1 IS NOT NULL
  UNION ALL
  SELECT prodcodeid, 2 AS slot, drug_substance2 AS drugsubstance FROM product_lookup WHERE drug_substance2 IS NOT NULL
)
SELECT s.prodcodeid, s.slot, s.drugsubstance, c.drugclass
FROM subst s LEFT JOIN substance_class c ON c.drugsubstance = s.drugsubstance"""

UNMATCHED_SUBSTANCE_REPORT_SQL = """
WITH subst AS (
  SELECT prodcodeid, drug_substance1 AS drugsubstance FROM product_lookup WHERE drug_substance1 IS NOT NULL
  UNION
  SELECT prodcodeid, drug_substance2 FROM product_lookup WHERE drug_substance2 IS NOT NULL
),
unmatched AS (SELECT * FROM subst WHERE drugsubstance NOT IN (SELECT drugsubstance FROM substance_class)),
di AS (SELECT DISTINCT * FROM drug_issue)
SELECT u.drugsubstance, count(DISTINCT u.prodcodeid) AS n_products,
       (SELECT count(*) FROM di WHERE di.prodcodeid IN (SELECT prodcodeid FROM unmatched u2
                                                        WHERE u2.drugsubstance = u.drugsubstance)) AS n_scripts
FROM unmatched u GROUP BY u.drugsubstance"""

EPISODE_DAYS_COVERED_SQL = "WITH RECURSIVE " + SCRIPT_DAYS + """,
inside AS (
  SELECT e.patid, e.drugclass, e.dstartdate, e.timeondrug, date_diff('day', e.dstartdate, s.date) AS day, s.coverage,
         CAST(coalesce(floor(s.coverage + 0.5), 0) AS BIGINT) AS supply,
         row_number() OVER (PARTITION BY e.patid, e.drugclass, e.dstartdate ORDER BY s.date) AS rn
  FROM ep e JOIN sdc s ON s.patid = e.patid AND s.drugclass = e.drugclass AND s.date >= e.dstartdate AND s.date < e.dstopdate
),
steps AS (
  SELECT patid, drugclass, dstartdate, 0 AS rn, 0 AS supplied_from, 0 AS until FROM ep
  UNION ALL
  SELECT i.patid, i.drugclass, i.dstartdate, i.rn, CASE WHEN supply > 0 THEN greatest(p.until, i.day) ELSE p.until END,
         CASE WHEN supply > 0 THEN greatest(p.until, i.day) + supply ELSE p.until END
  FROM steps p JOIN inside i ON i.patid = p.patid AND i.drugclass = p.drugclass AND i.dstartdate = p.dstartdate AND i.rn = p.rn + 1
),
spans AS (
  SELECT *, lag(until, 1, 0) OVER w AS before, lead(rn) OVER w IS NULL AS is_last
  FROM steps WINDOW w AS (PARTITION BY patid, drugclass, dstartdate ORDER BY rn)
)
SELECT e.patid, e.drugclass, e.dstartdate, e.timeondrug,
       sum(least(s.until, e.timeondrug) - least(s.supplied_from, e.timeondrug)) AS covered_days,
       CASE WHEN e.timeondrug > 0 THEN sum(least(s.until, e.timeondrug) - least(s.supplied_from, e.timeondrug)) / e.timeondrug END
         AS covered_share,
       max(greatest(s.supplied_from - s.before, CASE WHEN is_last THEN e.timeondrug - s.until ELSE 0 END)) AS longest_gap,
       (SELECT count(*) FROM inside i WHERE i.patid = e.patid AND i.drugclass = e.drugclass AND i.dstartdate = e.dstartdate
          AND i.coverage IS NULL) AS n_unknown
FROM ep e JOIN spans s ON s.patid = e.patid AND s.drugclass = e.drugclass AND s.dstartdate = e.dstartdate
GROUP BY e.patid, e.drugclass, e.dstartdate, e.timeondrug"""
