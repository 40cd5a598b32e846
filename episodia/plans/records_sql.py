"""SQL twin of the records beside episodes (see ``common_sql``)."""

from episodia.plans.biomarkers_sql import ACR_SERIES_SQL, CLEAN_BIOMARKER_SERIES_SQL, EGFR_SERIES_SQL
from episodia.plans.events_sql import MULTI_SOURCE_EVENTS_SQL
from episodia.plans.prescriptions_sql import COMBO_EPISODES_SQL, COMBO_TRANSITIONS_SQL, DRUG_CLASS_EPISODES_SQL

EPISODE_RECORD_MERGE_SQL = f"""
WITH records AS (
  SELECT patid, 'reading' AS source, biomarker AS record, date, testvalue AS value FROM ({CLEAN_BIOMARKER_SERIES_SQL})
  UNION ALL SELECT patid, 'reading', 'egfr', date, testvalue FROM ({EGFR_SERIES_SQL})
  UNION ALL SELECT patid, 'reading', 'acr', date, testvalue FROM ({ACR_SERIES_SQL})
  UNION ALL SELECT patid, source, concept, date, NULL FROM ({MULTI_SOURCE_EVENTS_SQL})
)
SELECT e.patid, e.dstartdate, e.drugclass, r.source, r.record, r.date, r.value,
       CAST(date_diff('day', e.dstartdate, r.date) AS INTEGER) AS drugdatediff, e.druginstance, c.timetochange, c.timetoaddrem,
       t.multi_drug_start
FROM ({DRUG_CLASS_EPISODES_SQL}) e JOIN records r USING (patid)
LEFT JOIN ({COMBO_EPISODES_SQL}) c ON c.patid = e.patid AND c.dcstartdate = e.dstartdate
LEFT JOIN ({COMBO_TRANSITIONS_SQL}) t ON t.patid = e.patid AND t.dcstartdate = e.dstartdate"""
