"""DuckDB reference queries for the jobs in ``quality``."""

from tierscope.sql_parts import ADEQUATE, CUSTOMERS, EXCELLENT, TIERED_CUSTOMERS, tier

THRESHOLD_SENSITIVITY_SQL = f"""
WITH limits AS (
    SELECT * FROM unnest([25, 100, 250, 500, 1000, 2000]) a (max_limit),
                  unnest([3, 20, 50, 100, 200, 500]) b (min_limit)
), marked AS (
    SELECT left(geoid, 2) AS geoid, max_limit, min_limit, EXISTS (
        SELECT 1 FROM products p WHERE p.customer_id = c.customer_id AND product_tier = 1
           AND product_max_power >= max_limit AND product_min_power >= min_limit
    ) AS covered
    FROM {CUSTOMERS} c, limits
)
SELECT geoid, max_limit, min_limit, count(covered) AS total_customers, count(*) FILTER (covered) AS covered_customers
FROM (SELECT geoid, limits.* FROM base_states, limits) LEFT JOIN marked USING (geoid, max_limit, min_limit)
GROUP BY ALL
"""

WARRANTY_GAP_SQL = f"""
SELECT b.geoid, count(actual) AS total_customers,
       count(*) FILTER (actual = 'Bronze' AND possible = 'Silver') AS bronze_to_silver,
       count(*) FILTER (actual = 'Bronze' AND possible = 'Gold') AS bronze_to_gold,
       count(*) FILTER (actual = 'Silver' AND possible = 'Gold') AS silver_to_gold
FROM base_counties b LEFT JOIN (
    SELECT geoid, {tier()} AS actual, {tier("(SELECT * REPLACE (1 AS product_tier) FROM products)")} AS possible
    FROM {CUSTOMERS} c
) c ON left(c.geoid, 5) = b.geoid
GROUP BY ALL
"""

TIER_COMBINATIONS_SQL = f"""
SELECT left(geoid, 2) AS state_fips, tier, tier_c, tier_b, tier_a, count(*) AS customers
FROM {TIERED_CUSTOMERS} WHERE geoid IS NOT NULL GROUP BY ALL
"""

BEST_PRODUCTS_SQL = f"""
SELECT customer_id, CASE WHEN {EXCELLENT} THEN 'Gold' WHEN {ADEQUATE} THEN 'Silver' ELSE 'Bronze' END AS quality,
       business_id, product_model, product_max_power, product_min_power,
       count(*) OVER (PARTITION BY customer_id) AS product_rows
FROM products WHERE customer_id IN (SELECT customer_id FROM {CUSTOMERS})
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY list_position(['Gold', 'Silver', 'Bronze'], quality), list_position([1, 2, 4], product_model) NULLS LAST,
             product_max_power DESC NULLS LAST, product_min_power DESC NULLS LAST,
             business_id NULLS LAST, product_model NULLS LAST
) = 1
"""

_CUSTOMER_PRODUCTS_SUBQUERY = (
    "SELECT 1 FROM products p WHERE p.customer_id = c.customer_id"
)

BRONZE_CAUSES_SQL = f"""
WITH causes AS (
    SELECT geoid, CASE WHEN EXISTS ({_CUSTOMER_PRODUCTS_SUBQUERY} AND product_max_power >= 100 AND product_min_power >= 50) THEN 'warranty'
                       WHEN EXISTS ({_CUSTOMER_PRODUCTS_SUBQUERY} AND product_tier = 1 AND product_max_power >= 100) THEN 'min'
                       WHEN EXISTS ({_CUSTOMER_PRODUCTS_SUBQUERY} AND product_tier = 1 AND product_min_power >= 50) THEN 'max'
                       WHEN EXISTS ({_CUSTOMER_PRODUCTS_SUBQUERY}) THEN 'several' ELSE 'none' END AS cause
    FROM {TIERED_CUSTOMERS} c WHERE tier = 'Bronze'
)
SELECT b.geoid, count(cause) AS bronze_customers, count(*) FILTER (cause = 'warranty') AS lacks_warranty,
       count(*) FILTER (cause = 'min') AS lacks_min_power, count(*) FILTER (cause = 'max') AS lacks_max_power,
       count(*) FILTER (cause = 'several') AS lacks_several, count(*) FILTER (cause = 'none') AS no_products
FROM base_counties b LEFT JOIN causes c ON left(c.geoid, 5) = b.geoid GROUP BY ALL
"""
