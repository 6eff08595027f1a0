"""DuckDB reference queries for the jobs in ``geographies``."""

from tierscope.sql_parts import BASES, CUSTOMERS, LEVELS, whole_number

_IN_BASE = f"""EXISTS (
    SELECT 1 FROM {BASES} b WHERE b.geo_level = levels.geo_level AND b.geoid = left(c.geoid, levels.digits)
)"""

MISSING_GEOGRAPHIES_SQL = f"""
SELECT geo_level, left(geoid, digits) AS geoid, count(*) AS lost_customers
FROM {CUSTOMERS} c, {LEVELS} WHERE NOT {_IN_BASE} GROUP BY ALL
"""

CUSTOMER_RECONCILIATION_SQL = f"""
WITH fates AS (
    SELECT geo_level,
           CASE WHEN customer_flag IS DISTINCT FROM 'True' THEN 'not_flagged' WHEN customer_id IS NULL THEN 'no_id'
                WHEN geoid IS NULL THEN 'no_geoid' WHEN {_IN_BASE} THEN 'counted' ELSE 'not_in_base' END AS fate
    FROM customer_locations c, {LEVELS}
)
SELECT geo_level, count(fate) AS input_rows,
       count(*) FILTER (fate = 'not_flagged') AS not_flagged, count(*) FILTER (fate = 'no_id') AS no_id,
       count(*) FILTER (fate = 'no_geoid') AS no_geoid, count(*) FILTER (fate = 'not_in_base') AS not_in_base,
       count(*) FILTER (fate = 'counted') AS counted
FROM {LEVELS} LEFT JOIN fates USING (geo_level) GROUP BY ALL
"""

HIERARCHY_FAULTS_SQL = f"""
WITH places AS (
    SELECT geo_level, digits, geoid, {whole_number("population")} AS people,
           CASE digits WHEN 15 THEN 12 WHEN 12 THEN 11 WHEN 11 THEN 5 WHEN 5 THEN 2 END AS parent_digits,
           left(geoid, parent_digits) AS parent
    FROM {BASES}
)
SELECT geo_level, geoid, 'no_parent' AS fault, NULL::BIGINT AS difference FROM places c
WHERE digits > 2 AND NOT EXISTS (SELECT 1 FROM places p WHERE p.digits = c.parent_digits AND p.geoid = c.parent)
UNION ALL
SELECT geo_level, geoid, 'no_children', NULL FROM places p
WHERE digits < 15 AND NOT EXISTS (SELECT 1 FROM places c WHERE p.digits = c.parent_digits AND p.geoid = c.parent)
UNION ALL
SELECT p.geo_level, p.geoid, 'population_differs', (p.people - sum(c.people))::BIGINT
FROM places p JOIN places c ON p.digits = c.parent_digits AND p.geoid = c.parent
WHERE p.digits IN (12, 11)
GROUP BY p.geo_level, p.geoid, p.people HAVING count(c.people) = count(*) AND p.people <> sum(c.people)
"""
