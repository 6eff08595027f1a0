"""DuckDB reference query for the ``cleaning`` job."""

from tierscope.sql_parts import ALL_COUNTS, BASES, LEVELS, tiered_customers_sql

_HAS_VALID_ID = "regexp_full_match(customer_id, ' *[0-9]{1,10} *')"
_NORMALIZED_ID = "lpad(trim(customer_id, ' '), 10, '0')"
_NORMALIZED_GEOID = (
    r"lpad(nullif(regexp_extract(geoid, '^ *([0-9]{14,15})(\.0)? *$', 1), ''), 15, '0')"
)

CLEANED_REPORTS_SQL = f"""
WITH mended_customers AS (
    SELECT {_NORMALIZED_ID} AS customer_id, min({_NORMALIZED_GEOID}) AS geoid
    FROM customer_locations WHERE customer_flag = 'True' AND {_HAS_VALID_ID} GROUP BY 1
), mended_products AS (SELECT * REPLACE ({_NORMALIZED_ID} AS customer_id) FROM products WHERE {_HAS_VALID_ID})
SELECT b.geo_level, b.geoid, {ALL_COUNTS}
FROM {BASES} b LEFT JOIN (SELECT * FROM {tiered_customers_sql("mended_customers", "mended_products")}, {LEVELS}) c
  ON c.geo_level = b.geo_level AND left(c.geoid, c.digits) = b.geoid
GROUP BY ALL
"""
