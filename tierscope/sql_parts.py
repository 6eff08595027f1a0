"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The reference queries define each job's expected output. They favor simplicity over performance and
share no code with the jobs. The tests compare the two.
"""

from __future__ import annotations

CUSTOMERS = "(SELECT * FROM customer_locations WHERE customer_flag = 'True' AND customer_id IS NOT NULL)"

ADEQUATE = "product_tier = 1 AND product_max_power >= 100 AND product_min_power >= 50"
EXCELLENT = (
    "product_tier = 1 AND product_max_power >= 1000 AND product_min_power >= 200"
)

PRODUCT_COLUMNS = "business_id, customer_id, block_geoid, product_model, product_max_power, product_min_power, product_tier"

LEVELS = """(VALUES ('Blocks', 15), ('Block Groups', 12), ('Tracts', 11), ('Counties', 5), ('States', 2))
    AS levels (geo_level, digits)"""

BASES = """(
    SELECT 'Blocks' AS geo_level, 15 AS digits, * FROM base_blocks
    UNION ALL BY NAME SELECT 'Block Groups' AS geo_level, 12 AS digits, * FROM base_block_groups
    UNION ALL BY NAME SELECT 'Tracts' AS geo_level, 11 AS digits, * FROM base_tracts
    UNION ALL BY NAME SELECT 'Counties' AS geo_level, 5 AS digits, * FROM base_counties
    UNION ALL BY NAME SELECT 'States' AS geo_level, 2 AS digits, * FROM base_states
)"""


def tier(products: str = "products", among: str = "TRUE") -> str:
    """Build SQL for the tier of customer ``c``, based on the products matching the ``among`` predicate."""
    subquery = (
        f"SELECT 1 FROM {products} p WHERE p.customer_id = c.customer_id AND {among}"
    )
    return f"""CASE WHEN EXISTS ({subquery} AND {EXCELLENT}) THEN 'Gold'
                    WHEN EXISTS ({subquery} AND {ADEQUATE}) THEN 'Silver' ELSE 'Bronze' END"""


def tiered_customers_sql(customers: str = CUSTOMERS, products: str = "products") -> str:
    """Build a subquery that adds ``tier``, ``tier_c``, ``tier_b`` and ``tier_a`` to the customer rows."""
    return f"""(
        SELECT c.*, {tier(products)} AS tier,
               {tier(products, "product_model = 4")} AS tier_c,
               {tier(products, "product_model = 2")} AS tier_b,
               {tier(products, "product_model = 1")} AS tier_a
        FROM {customers} c
    )"""


def _counts(*suffixes: str) -> str:
    tier_counts = (
        f"count(*) FILTER (c.tier{suffix} = '{name}') AS {name.lower()}_customers{suffix}"
        for suffix in suffixes
        for name in ("Bronze", "Silver", "Gold")
    )
    return ", ".join(["count(c.tier) AS total_customers", *tier_counts])


TIERED_CUSTOMERS = tiered_customers_sql()
OVERALL_COUNTS = _counts("")
ALL_COUNTS = _counts("", "_c", "_b", "_a")


def report(
    base_table: str,
    geoid_length: int,
    columns: str = "b.geoid",
    counts: str = OVERALL_COUNTS,
    rows: str = TIERED_CUSTOMERS,
) -> str:
    """Build a query for ``columns`` of each base row ``b``, with ``counts`` over the matching tiered ``rows``."""
    return f"""SELECT {columns}, {counts}
               FROM {base_table} b LEFT JOIN {rows} c ON left(c.geoid, {geoid_length}) = b.geoid GROUP BY ALL"""


def whole_number(column: str, max_digits: int = 9) -> str:
    """Build SQL that casts a string of 1 to ``max_digits`` digits to BIGINT. Other values become NULL."""
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,{max_digits}}}') THEN {column}::BIGINT END"


def percentage(column: str) -> str:
    """Build SQL that casts an unsigned decimal string of at most 100 to DOUBLE. Other values become NULL."""
    return rf"""CASE WHEN regexp_full_match({column}, '[0-9]+(\.[0-9]+)?') AND try_cast({column} AS DOUBLE) <= 100
                     THEN {column}::DOUBLE END"""


def valid_coordinates_sql(
    latitude: str = "latitude", longitude: str = "longitude"
) -> str:
    """Build a predicate checking that two string columns are plain decimals, in range and not both zero."""
    decimal_pattern = r"'[+-]?[0-9]+(\.[0-9]+)?'"
    lat_expr = f"try_cast({latitude} AS DOUBLE)"
    lon_expr = f"try_cast({longitude} AS DOUBLE)"
    return f"""coalesce(regexp_full_match({latitude}, {decimal_pattern}) AND regexp_full_match({longitude}, {decimal_pattern})
        AND abs({lat_expr}) <= 90 AND abs({lon_expr}) <= 180 AND ({lat_expr} <> 0 OR {lon_expr} <> 0), FALSE)"""


def great_circle_distance_sql(*coordinates: str) -> str:
    """Build SQL for the haversine distance in metres between two latitude/longitude pairs."""
    lat_a, lon_a, lat_b, lon_b = (
        f"radians(try_cast({coordinate} AS DOUBLE))" for coordinate in coordinates
    )
    return f"""2 * 6371000 * asin(sqrt(least(1,
        sin(({lat_b} - {lat_a}) / 2) ^ 2 + cos({lat_a}) * cos({lat_b}) * sin(({lon_b} - {lon_a}) / 2) ^ 2)))"""


def merged(table: str, updates: str, keys: str, columns: str) -> str:
    """Build a subquery that replaces or deletes each key's rows in ``table`` using its latest applicable update."""
    join_condition = " AND ".join(
        f"u.{key} IS NOT DISTINCT FROM t.{key}" for key in keys.split(", ")
    )
    latest_updates = f"""(
        SELECT * FROM {updates} WHERE change_kind IN ('upsert', 'delete') AND customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY changed_at DESC, update_id DESC) = 1
    )"""
    return f"""(
        SELECT {columns} FROM {table} t WHERE NOT EXISTS (SELECT 1 FROM {latest_updates} u WHERE {join_condition})
        UNION ALL SELECT {columns} FROM {latest_updates} WHERE change_kind = 'upsert'
    )"""


def merged_products(updates: str = "product_updates") -> str:
    """Build a subquery for the products with ``updates`` applied."""
    return merged(
        "products", updates, "business_id, customer_id, product_model", PRODUCT_COLUMNS
    )


MERGED_LOCATIONS = merged(
    "customer_locations",
    "location_updates",
    "customer_id",
    "customer_id, latitude, longitude, geoid, customer_flag",
)
MERGED_CUSTOMERS = f"(SELECT * FROM {MERGED_LOCATIONS} WHERE customer_flag = 'True' AND customer_id IS NOT NULL)"
