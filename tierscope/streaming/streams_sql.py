"""DuckDB queries for the expected results of the streaming jobs once all input has been processed."""

from tierscope.plans.deliveries_sql import (
    CHECKED_PRODUCT_LINES_SQL,
    PRODUCT_HEADERS_SQL,
)
from tierscope.sql_parts import (
    ADEQUATE,
    ALL_COUNTS,
    CUSTOMERS,
    EXCELLENT,
    MERGED_CUSTOMERS,
    merged_products,
    report,
    tier,
    tiered_customers_sql,
)

LOADED_FILES_SQL = f"""
WITH contents AS (
    SELECT folder, file_name, count(reason) AS bad_lines, count(*) FILTER ({ADEQUATE}) AS adequate
    FROM ({CHECKED_PRODUCT_LINES_SQL}) GROUP BY ALL
)
SELECT folder, file_name, header_status IN ('ok', 'other_order') AND coalesce(bad_lines, 0) = 0 AS loaded,
       if(loaded, data_lines, 0) AS loaded_rows, if(loaded, coalesce(adequate, 0), 0) AS qualifying_rows
FROM ({PRODUCT_HEADERS_SQL}) LEFT JOIN contents USING (folder, file_name)
"""

TIERS_PER_ID_SQL = f"""
SELECT * FROM {tiered_customers_sql("(SELECT DISTINCT customer_id FROM products WHERE customer_id IS NOT NULL)")}
"""

COUNTY_COUNTS_SQL = report("base_counties", 5, counts=ALL_COUNTS)

TRACT_TOTALS_SQL = f"""
SELECT geoid, (SELECT count(*) FROM {CUSTOMERS} c WHERE left(c.geoid, 11) = b.geoid) AS opening_customers,
       (SELECT count(*) FROM {MERGED_CUSTOMERS} c WHERE left(c.geoid, 11) = b.geoid) AS total_customers
FROM base_tracts b
"""

TIER_CHANGES_SQL = f"""
WITH new_products AS {merged_products()}
SELECT * FROM (SELECT DISTINCT customer_id, {tier()} AS old_tier, {tier("new_products")} AS new_tier FROM {CUSTOMERS} c)
WHERE old_tier <> new_tier
"""

DAILY_CHANGES_SQL = f"""
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, left(block_geoid, 2) AS state_fips,
       count(*) FILTER (change_kind = 'upsert') AS upserts, count(*) FILTER (change_kind = 'delete') AS deletes,
       count(*) FILTER (change_kind IS NULL OR change_kind NOT IN ('upsert', 'delete')) AS other_updates,
       count(*) FILTER (change_kind = 'upsert' AND {EXCELLENT}) AS gold_upserts,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS late_updates
FROM (SELECT DISTINCT * FROM product_updates) GROUP BY ALL
"""

FIRST_OFFERS_SQL = f"""
SELECT m.update_id AS location_update_id, m.customer_id, o.update_id AS product_update_id,
       (epoch_us(o.changed_at) - epoch_us(m.changed_at)) // 1000000 AS wait_seconds
FROM (
    SELECT DISTINCT * FROM location_updates
    WHERE change_kind = 'upsert' AND customer_flag = 'True' AND customer_id IS NOT NULL
) m
LEFT JOIN (SELECT * FROM product_updates WHERE change_kind = 'upsert' AND {ADEQUATE}) o
  ON o.customer_id = m.customer_id AND epoch_us(o.changed_at) - epoch_us(m.changed_at) BETWEEN 0 AND 604800000000
QUALIFY row_number() OVER (PARTITION BY m.update_id ORDER BY o.changed_at, o.update_id) = 1
"""
