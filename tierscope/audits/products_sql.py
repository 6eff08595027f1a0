"""DuckDB reference queries for the jobs in ``products``."""

from tierscope.sql_parts import CUSTOMERS, PRODUCT_COLUMNS

FILING_FAULTS_SQL = f"""
SELECT business_id, count(*) AS product_rows,
       count(*) - count(DISTINCT struct_pack({PRODUCT_COLUMNS})) AS surplus_copies,
       count(*) FILTER (customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM {CUSTOMERS}))
           AS unmatched_rows,
       count(*) FILTER (coalesce(product_max_power, -1) < 0 OR coalesce(product_min_power, -1) < 0) AS bad_power_rows,
       count(*) FILTER (product_min_power > product_max_power) AS inverted_rows,
       count(*) FILTER (product_model IS NULL OR product_model NOT IN (1, 2, 4)) AS unmapped_model_rows,
       count(*) FILTER (product_tier IS NULL OR product_tier NOT IN (0, 1)) AS bad_warranty_rows
FROM products GROUP BY business_id
"""

BLOCK_AGREEMENT_SQL = f"""
WITH filings AS (SELECT customer_id, block_geoid, count(*) AS copies FROM products GROUP BY ALL),
graded AS (
    SELECT left(block_geoid, 2) AS state_fips, copies,
           CASE WHEN count(c.customer_id) = 0 THEN 'no_customer'
                WHEN block_geoid IS NULL OR count(geoid) = 0 THEN 'no_geoid'
                WHEN bool_or(left(geoid, 15) = left(block_geoid, 15)) THEN 'Blocks'
                WHEN bool_or(left(geoid, 12) = left(block_geoid, 12)) THEN 'Block Groups'
                WHEN bool_or(left(geoid, 11) = left(block_geoid, 11)) THEN 'Tracts'
                WHEN bool_or(left(geoid, 5) = left(block_geoid, 5)) THEN 'Counties'
                WHEN bool_or(left(geoid, 2) = left(block_geoid, 2)) THEN 'States'
                ELSE 'other_state' END AS agreement
    FROM filings f LEFT JOIN {CUSTOMERS} c ON c.customer_id = f.customer_id
    GROUP BY f.customer_id, block_geoid, copies
)
SELECT state_fips, agreement, sum(copies)::BIGINT AS product_rows FROM graded GROUP BY ALL
"""
