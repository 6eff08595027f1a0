"""DuckDB reference queries for the ``rollups`` jobs."""

from tierscope.sql_parts import ALL_COUNTS, LEVELS, OVERALL_COUNTS, TIERED_CUSTOMERS

GEOGRAPHY_TOTALS_SQL = f"""
SELECT geo_level, left(geoid, digits) AS geoid, count(customer_id) AS total_customers
FROM customer_locations, {LEVELS} WHERE customer_flag = 'True' GROUP BY ALL
"""

COVERAGE_ROLLUP_SQL = f"""
SELECT geo_level, left(geoid, digits) AS geoid, {ALL_COUNTS} FROM {TIERED_CUSTOMERS} c, {LEVELS} GROUP BY ALL
"""

NAMED_STATE_COVERAGE_SQL = f"""
SELECT coalesce(statefp20, left(geoid, 2)) AS state_fips, state_name, state_abbr, {OVERALL_COUNTS}
FROM (SELECT * FROM {TIERED_CUSTOMERS} WHERE geoid IS NOT NULL) c FULL JOIN state_codes ON statefp20 = left(geoid, 2)
GROUP BY ALL
"""

DISTINCT_CUSTOMERS_SQL = f"""
SELECT geo_level, left(geoid, digits) AS geoid, count(*) AS customer_rows,
       count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT customer_id) FILTER (tier = 'Bronze') AS bronze_customers,
       count(DISTINCT customer_id) FILTER (tier = 'Silver') AS silver_customers,
       count(DISTINCT customer_id) FILTER (tier = 'Gold') AS gold_customers
FROM {TIERED_CUSTOMERS} c, {LEVELS} WHERE c.geoid IS NOT NULL GROUP BY ALL
"""
