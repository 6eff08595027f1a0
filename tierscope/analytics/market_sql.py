"""DuckDB reference queries for the ``market``, ``footprints`` and ``cover_plans`` jobs."""

from tierscope.sql_parts import ADEQUATE, CUSTOMERS, EXCELLENT, tier

_REACH = f"""(
    SELECT customer_id, business_id, bool_or({EXCELLENT}) AS gold
    FROM products WHERE {ADEQUATE} AND business_id IS NOT NULL GROUP BY ALL
)"""

_REACHED_ROWS = f"(SELECT * FROM {CUSTOMERS} JOIN {_REACH} USING (customer_id) WHERE geoid IS NOT NULL)"

BUSINESS_FOOTPRINTS_SQL = f"""
SELECT business_id, left(geoid, 2) AS state_fips, count(*) AS reached_customers,
       count(*) FILTER (gold) AS gold_customers, count(DISTINCT left(geoid, 15)) AS blocks
FROM {_REACHED_ROWS} GROUP BY ALL
"""

BUSINESS_CHOICE_SQL = f"""
SELECT b.geoid, count(choices) AS total_customers,
       count(*) FILTER (choices = 0) AS no_business, count(*) FILTER (choices = 1) AS one_business,
       count(*) FILTER (choices = 2) AS two_businesses, count(*) FILTER (choices >= 3) AS more_businesses
FROM base_tracts b LEFT JOIN (
    SELECT geoid, (SELECT count(*) FROM {_REACH} r WHERE r.customer_id = c.customer_id) AS choices FROM {CUSTOMERS} c
) c ON left(c.geoid, 11) = b.geoid
GROUP BY ALL
"""

MARKET_CONCENTRATION_SQL = f"""
WITH reach AS (SELECT left(geoid, 5) AS geoid, business_id, count(*) AS reached FROM {_REACHED_ROWS} GROUP BY ALL),
shares AS (SELECT *, reached / sum(reached) OVER (PARTITION BY geoid) AS part FROM reach)
SELECT geoid, count(*) AS businesses, sum(part * part) AS concentration,
       first(business_id ORDER BY reached DESC, business_id) AS top_business_id, max(part) AS top_share
FROM shares GROUP BY ALL
"""

EXIT_IMPACT_SQL = f"""
WITH suppliers AS (SELECT DISTINCT customer_id, business_id FROM products WHERE business_id IS NOT NULL),
falls AS (
    SELECT business_id, copies,
           {tier()} || ' to ' || {tier(among="p.business_id IS DISTINCT FROM s.business_id")} AS fall
    FROM suppliers s LEFT JOIN (SELECT customer_id, count(*) AS copies FROM {CUSTOMERS} GROUP BY ALL) c
      ON c.customer_id = s.customer_id
)
SELECT business_id, sum(if(fall = 'Gold to Silver', copies, 0))::BIGINT AS gold_to_silver,
       sum(if(fall = 'Gold to Bronze', copies, 0))::BIGINT AS gold_to_bronze,
       sum(if(fall = 'Silver to Bronze', copies, 0))::BIGINT AS silver_to_bronze
FROM falls GROUP BY ALL
"""

_PICK_STEPS = ", ".join(f"""pick_{step} AS MATERIALIZED (
        SELECT state_fips, {step} AS pick_no, business_id, sum(copies)::BIGINT AS added_customers
        FROM open_{step} GROUP BY state_fips, business_id
        QUALIFY row_number() OVER (PARTITION BY state_fips ORDER BY sum(copies) DESC, business_id) = 1
    ), open_{step + 1} AS MATERIALIZED (
        SELECT * FROM open_{step}
        ANTI JOIN (SELECT * FROM open_{step} JOIN pick_{step} USING (state_fips, business_id))
            USING (state_fips, customer_id)
    )""" for step in range(1, 11))

COVER_PLAN_SQL = f"""
WITH open_1 AS MATERIALIZED (
    SELECT left(geoid, 2) AS state_fips, customer_id, business_id, count(*) AS copies FROM {_REACHED_ROWS} GROUP BY ALL
), {_PICK_STEPS}
SELECT *, (sum(added_customers) OVER (PARTITION BY state_fips ORDER BY pick_no))::BIGINT AS covered_customers
FROM ({" UNION ALL ".join(f"SELECT * FROM pick_{step}" for step in range(1, 11))})
"""

BUSINESS_CHURN_SQL = f"""
WITH earlier AS (
    SELECT business_id, customer_id, bool_or({EXCELLENT}) AS was_gold FROM products_previous
    WHERE {ADEQUATE} GROUP BY ALL
), later AS (
    SELECT business_id, customer_id, bool_or({EXCELLENT}) AS is_gold FROM products WHERE {ADEQUATE} GROUP BY ALL
)
SELECT business_id, count(*) FILTER (was_gold IS NULL) AS gained, count(*) FILTER (is_gold IS NULL) AS lost,
       count(*) FILTER (is_gold AND NOT was_gold) AS upgraded, count(*) FILTER (was_gold AND NOT is_gold) AS downgraded,
       count(*) FILTER (was_gold = is_gold) AS kept
FROM earlier FULL JOIN later USING (business_id, customer_id) JOIN {CUSTOMERS} USING (customer_id)
WHERE business_id IS NOT NULL GROUP BY ALL
"""
