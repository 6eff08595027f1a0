"""DuckDB reference queries for the jobs in ``merges``, ``refresh``, ``history`` and ``impact``."""

import datetime as dt

from tierscope.sql_parts import (
    CUSTOMERS,
    MERGED_CUSTOMERS,
    MERGED_LOCATIONS,
    merged_products,
    report,
    tier,
    tiered_customers_sql,
)

MERGED_CUSTOMERS_SQL = f"SELECT * EXCLUDE (customer_flag) FROM {MERGED_LOCATIONS} WHERE customer_flag = 'True'"

MERGED_PRODUCTS_SQL = f"SELECT * FROM {merged_products()}"

REFRESHED_BLOCK_REPORT_SQL = f"""
WITH new_products AS {merged_products()}
SELECT refreshed.*, refreshed <> opening AS changed
FROM ({report("base_blocks", 15, rows=tiered_customers_sql(MERGED_CUSTOMERS, "new_products"))}) refreshed
JOIN ({report("base_blocks", 15)}) opening ON opening.geoid = refreshed.geoid
"""

RESIDENCE_PERIODS_SQL = """
WITH events AS (
    SELECT DISTINCT update_id, customer_id, changed_at,
           CASE WHEN change_kind = 'upsert' AND customer_flag = 'True' THEN geoid END AS place
    FROM location_updates WHERE change_kind IN ('upsert', 'delete') AND customer_id IS NOT NULL
), turns AS (
    SELECT * FROM events
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY customer_id ORDER BY changed_at, update_id)
)
SELECT update_id AS first_update_id, customer_id, place AS geoid, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, update_id) AS valid_to
FROM turns QUALIFY place IS NOT NULL
"""

_MONDAYS = [dt.date(2024, 1, 1) + dt.timedelta(weeks=week) for week in range(9)]

WEEKLY_STATE_REPORTS_SQL = " UNION ALL ".join(
    "(WITH products_then AS {products} {report})".format(
        products=merged_products(
            f"(SELECT * FROM product_updates WHERE changed_at < TIMESTAMPTZ '{day} 00:00:00Z')"
        ),
        report=report(
            "base_states",
            2,
            f"DATE '{day}' AS as_of, b.geoid",
            rows=tiered_customers_sql(products="products_then"),
        ),
    )
    for day in _MONDAYS
)

CHANGE_CAUSES_SQL = f"""
WITH new_products AS {merged_products()},
updated AS (SELECT customer_id FROM location_updates WHERE change_kind IN ('upsert', 'delete')),
opening AS (SELECT *, {tier()} AS old_tier, {tier("new_products")} AS new_tier FROM {CUSTOMERS} c),
closing AS (SELECT *, {tier("new_products")} AS new_tier FROM {MERGED_CUSTOMERS} c),
offers AS (
    SELECT *, if(old_tier = 'Bronze' OR new_tier = 'Gold', 'upgraded', 'downgraded') AS cause
    FROM opening WHERE old_tier <> new_tier
),
steps AS (
    SELECT geoid, cause, old_tier AS tier, -1 AS shift FROM offers
    UNION ALL SELECT geoid, cause, new_tier, 1 FROM offers
    UNION ALL SELECT geoid, if(customer_id IN (SELECT customer_id FROM closing), 'moved', 'closed'), new_tier, -1
              FROM opening WHERE customer_id IN (SELECT customer_id FROM updated)
    UNION ALL SELECT geoid, if(customer_id IN (SELECT customer_id FROM opening), 'moved', 'new'), new_tier, 1
              FROM closing WHERE customer_id IN (SELECT customer_id FROM updated)
)
SELECT left(geoid, 5) AS geoid, cause, sum(shift)::BIGINT AS total_customers,
       sum(if(tier = 'Bronze', shift, 0))::BIGINT AS bronze_customers,
       sum(if(tier = 'Silver', shift, 0))::BIGINT AS silver_customers,
       sum(if(tier = 'Gold', shift, 0))::BIGINT AS gold_customers
FROM steps GROUP BY 1, 2 HAVING bronze_customers <> 0 OR silver_customers <> 0 OR gold_customers <> 0
"""
