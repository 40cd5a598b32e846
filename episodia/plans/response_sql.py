"""SQL twin of the actions after a high HbA1c (see ``common_sql``)."""

from episodia.plans.biomarkers_sql import CLEAN_BODY
from episodia.plans.common_sql import COMBOS
from episodia.plans.prescriptions_sql import TRANSITIONS_BODY

HIGH_HBA1C_ACTIONS_SQL = "WITH " + COMBOS + TRANSITIONS_BODY + CLEAN_BODY + """,
high AS (
  SELECT c.*, s.date AS index_date, s.testvalue AS index_hba1c, c.dcstartdate + c.timetochange AS change,
         row_number() OVER (PARTITION BY c.patid, c.dcstartdate ORDER BY s.date) AS rn
  FROM combos c JOIN clean s ON s.patid = c.patid AND s.biomarker = 'hba1c' AND s.testvalue > 58
    AND s.date BETWEEN c.dcstartdate + 91 AND c.dcstartdate + c.timetochange
),
later AS (
  SELECT h.patid, h.dcstartdate, s.date, s.testvalue,
         row_number() OVER (PARTITION BY h.patid, h.dcstartdate
                            ORDER BY abs(date_diff('day', h.index_date, s.date) - 365), s.testvalue, s.date) AS rn
  FROM high h JOIN clean s ON s.patid = h.patid AND s.biomarker = 'hba1c'
    AND date_diff('day', h.index_date, s.date) BETWEEN 274 AND 457
  WHERE h.rn = 1
)
SELECT h.patid, h.dcstartdate, h.drugcombo, h.index_date, h.index_hba1c,
       CASE WHEN date_diff('day', h.index_date, h.change) > 183 THEN 'continue'
            WHEN date_diff('day', h.dcstopdate, h.nextdcdate) > 183 THEN 'stop - break'
            WHEN t.nextdrugchange = 'stop - end of px' AND date_diff('day', h.dcstopdate, vd.end_date) < 183 THEN 'unclear'
            ELSE t.nextdrugchange END AS action,
       l.date AS later_date, l.testvalue AS later_hba1c, l.testvalue - h.index_hba1c AS hba1c_change
FROM high h JOIN transitions t ON t.patid = h.patid AND t.dcstartdate = h.dcstartdate
LEFT JOIN vd ON vd.patid = h.patid
LEFT JOIN later l ON l.patid = h.patid AND l.dcstartdate = h.dcstartdate AND l.rn = 1
WHERE h.rn = 1"""
