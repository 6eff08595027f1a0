"""DuckDB reference queries for the ``extracts`` jobs."""

from tierscope.sql_parts import ADEQUATE, EXCELLENT, TIERED_CUSTOMERS

STATE_CUSTOMERS_SQL = """
SELECT customer_id, geoid FROM customer_locations
WHERE customer_flag = 'True' AND try_cast(left(geoid, 2) AS INTEGER) = 11
"""

STATE_PRODUCTS_SQL = "SELECT * EXCLUDE (business_id) FROM products WHERE try_cast(left(block_geoid, 2) AS INTEGER) = 11"

BRONZE_PRODUCTS_SQL = f"SELECT * EXCLUDE (business_id) FROM products WHERE {ADEQUATE}"

GOLD_MODEL_A_PRODUCTS_SQL = f"SELECT * EXCLUDE (business_id) FROM products WHERE {EXCELLENT} AND product_model = 1"

CUSTOMER_TIERS_SQL = (
    f"SELECT customer_id, geoid, tier, tier_c, tier_b, tier_a FROM {TIERED_CUSTOMERS}"
)

SILVER_MODEL_B_CUSTOMERS_SQL = (
    f"SELECT customer_id, geoid FROM {TIERED_CUSTOMERS} WHERE tier_b = 'Silver'"
)
