"""DuckDB SQL equivalents of the jobs in ``versions``."""

from tierscope.sql_parts import (
    ALL_COUNTS,
    CUSTOMERS,
    report,
    tier,
    tiered_customers_sql,
)

TRACT_REPORTS_BY_VERSION_SQL = " UNION ALL ".join(
    report(
        "base_tracts",
        11,
        f"'{version}' AS product_version, b.geoid",
        ALL_COUNTS,
        tiered_customers_sql(products=table),
    )
    for version, table in (("p2", "products_previous"), ("p3", "products"))
)

_IN_SCOPE = "(code IS NULL OR product_model = code)"

TIER_TRANSITIONS_SQL = f"""
SELECT geoid, model_scope, previous_tier, current_tier, count(*) AS customers
FROM (
    SELECT left(geoid, 5) AS geoid, model_scope,
           {tier("products_previous", _IN_SCOPE)} AS previous_tier, {tier("products", _IN_SCOPE)} AS current_tier
    FROM {CUSTOMERS} c, (VALUES ('All', NULL), ('C', 4), ('B', 2), ('A', 1)) AS scopes (model_scope, code)
    WHERE c.geoid IS NOT NULL
)
GROUP BY ALL
"""

OFFER_DIFFERENCES_SQL = """
WITH versions AS (SELECT *, FALSE AS is_current FROM products_previous UNION ALL SELECT *, TRUE FROM products),
offers AS (
    SELECT business_id, customer_id, product_model,
           count(*) FILTER (NOT is_current) AS previous_rows, count(*) FILTER (is_current) AS current_rows,
           list_sort(list(DISTINCT terms) FILTER (NOT is_current)) AS previous_terms,
           list_sort(list(DISTINCT terms) FILTER (is_current)) AS current_terms
    FROM (SELECT *, struct_pack(block_geoid, product_max_power, product_min_power, product_tier) AS terms FROM versions)
    GROUP BY ALL
)
SELECT business_id, customer_id, product_model,
       CASE WHEN previous_rows = 0 THEN 'added' WHEN current_rows = 0 THEN 'withdrawn'
            ELSE 'changed' END AS change_kind,
       previous_rows, current_rows
FROM offers WHERE previous_terms IS DISTINCT FROM current_terms
"""
