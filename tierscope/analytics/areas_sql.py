"""DuckDB reference queries that define the expected output of the ``areas`` jobs."""

from tierscope.sql_parts import LEVELS, OVERALL_COUNTS, TIERED_CUSTOMERS

_PARENT_DIGITS = (
    "CASE digits WHEN 15 THEN 12 WHEN 12 THEN 11 WHEN 11 THEN 5 WHEN 5 THEN 2 END"
)

_AREAS = f"""(
    SELECT geo_level, digits, left(c.geoid, digits) AS geoid, left(c.geoid, {_PARENT_DIGITS}) AS parent,
           list(DISTINCT tier) AS tiers, {OVERALL_COUNTS}
    FROM {TIERED_CUSTOMERS} c, {LEVELS} GROUP BY ALL
)"""

_OUTER_CONTAINS_AREA = (
    "o.digits < a.digits AND o.geoid IS NOT DISTINCT FROM left(a.geoid, o.digits)"
)

PRIORITY_AREAS_SQL = f"""
WITH needy AS (SELECT * FROM {_AREAS} WHERE total_customers >= 5 AND 5 * bronze_customers >= 4 * total_customers)
SELECT geo_level, geoid, total_customers, bronze_customers, bronze_customers / total_customers AS bronze_share
FROM needy a WHERE NOT EXISTS (FROM needy o WHERE {_OUTER_CONTAINS_AREA})
"""

VARIANCE_BY_LEVEL_SQL = f"""
WITH means AS (
    SELECT geo_level, left(geoid, digits) AS area, (tier = 'Bronze')::INTEGER AS bronze,
           avg(bronze) OVER (PARTITION BY geo_level, area) AS own,
           avg(bronze) OVER (PARTITION BY geo_level, left(geoid, {_PARENT_DIGITS})) AS larger,
           avg(bronze) OVER () AS nation
    FROM {TIERED_CUSTOMERS}, {LEVELS}
)
SELECT geo_level, count(DISTINCT [area]) FILTER (bronze IS NOT NULL) AS areas,
       sum((own - nation) ^ 2) / nullif(sum((bronze - nation) ^ 2), 0) AS explained,
       sum((own - larger) ^ 2) / nullif(sum((bronze - nation) ^ 2), 0) AS added
FROM {LEVELS} LEFT JOIN means USING (geo_level) GROUP BY ALL
"""

PROTECTED_COUNTS_SQL = f"""
WITH counted AS {_AREAS}, areas AS (
    SELECT *, total_customers < 3 OR len(tiers) = 1 AND EXISTS (
        FROM counted a WHERE a.total_customers < 3 AND {_OUTER_CONTAINS_AREA}
    ) AS exposed
    FROM counted o
), hidden AS (
    SELECT digits, parent, sum(total_customers) AS customers, list_distinct(flatten(list(tiers))) AS tiers
    FROM areas WHERE exposed GROUP BY ALL
), complements AS (
    SELECT digits, geoid FROM areas WHERE exposed
    UNION ALL
    SELECT a.digits, a.geoid
    FROM areas a JOIN hidden h ON h.digits = a.digits AND h.parent IS NOT DISTINCT FROM a.parent
    WHERE NOT a.exposed AND (h.customers < 3 OR len(h.tiers) = 1 AND a.tiers <> h.tiers)
    QUALIFY row_number() OVER (
        PARTITION BY a.digits, a.parent
        ORDER BY len(h.tiers) = 1 AND a.tiers = h.tiers, total_customers, geoid NULLS FIRST
    ) = 1
), marked AS (
    SELECT *, CASE WHEN total_customers < 3 THEN 'small'
                   WHEN EXISTS (FROM complements o WHERE {_OUTER_CONTAINS_AREA}) THEN 'inside'
                   WHEN EXISTS (FROM complements o WHERE o.digits = a.digits AND o.geoid IS NOT DISTINCT FROM a.geoid)
                   THEN 'complement' END AS withheld
    FROM areas a
)
SELECT geo_level, geoid, total_customers, if(withheld IS NULL, bronze_customers, NULL) AS bronze_customers,
       if(withheld IS NULL, silver_customers, NULL) AS silver_customers,
       if(withheld IS NULL, gold_customers, NULL) AS gold_customers, withheld
FROM marked
"""
