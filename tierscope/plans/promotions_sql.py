"""DuckDB reference query for the ``promotions`` job."""

PROMOTED_PRODUCTS_SQL = """
WITH rejected AS (
    SELECT business_id FROM products GROUP BY ALL
    HAVING 100 * count(*) FILTER (
        customer_id IS NOT NULL AND product_min_power BETWEEN 0 AND product_max_power AND product_tier IN (0, 1)
    ) < 98 * count(*)
)
SELECT *, 'p3' AS source_version FROM products p
WHERE NOT EXISTS (FROM rejected r WHERE r.business_id IS NOT DISTINCT FROM p.business_id)
UNION ALL
SELECT *, 'p2' FROM products_previous p
WHERE EXISTS (FROM rejected r WHERE r.business_id IS NOT DISTINCT FROM p.business_id)
"""
