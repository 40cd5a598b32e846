"""SQL twins of the code-list jobs (see ``common_sql``)."""

from episodia.plans.common_sql import CODE_MATCHES, NEWEST_CODES

CODELIST_EXTRACT_SQL = "WITH " + CODE_MATCHES + """
SELECT DISTINCT obsid, patid, list_name, category, obsdate, testvalue, numunitid, valid FROM matches"""

CODELIST_OVERLAP_SQL = "WITH " + NEWEST_CODES + """,
a AS (SELECT DISTINCT code FROM newest WHERE list_name = 'smoking'),
b AS (SELECT DISTINCT code FROM newest WHERE list_name = 'qrisk2_smoking')
SELECT 'smoking' AS list_a, 'qrisk2_smoking' AS list_b,
       (SELECT count(*) FROM a) AS n_a, (SELECT count(*) FROM b) AS n_b,
       (SELECT count(*) FROM a JOIN b USING (code)) AS n_common,
       ((SELECT count(*) FROM a) = (SELECT count(*) FROM b)
        AND (SELECT count(*) FROM b) = (SELECT count(*) FROM a JOIN b USING (code))) AS same"""

UNIQUE_KEY_CHECK_SQL = """
SELECT 'patient' AS table_name, patid AS key_value, count(*) AS n_rows, count(DISTINCT p) AS n_distinct
FROM patient p GROUP BY patid HAVING count(*) > 1 OR patid IS NULL
UNION ALL
SELECT 'linkage', patid, count(*), count(DISTINCT l) FROM linkage l GROUP BY patid HAVING count(*) > 1 OR patid IS NULL
UNION ALL
SELECT 'deaths', patid, count(*), count(DISTINCT d) FROM deaths d GROUP BY patid HAVING count(*) > 1 OR patid IS NULL"""
