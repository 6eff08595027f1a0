"""DuckDB reference queries for the ``reports`` jobs."""

from tierscope.sql_parts import (
    ALL_COUNTS,
    CUSTOMERS,
    OVERALL_COUNTS,
    report,
    tiered_customers_sql,
)

BLOCK_REPORT_SQL = report("base_blocks", 15, "b.*", ALL_COUNTS)
BLOCK_GROUP_REPORT_SQL = report("base_block_groups", 12, "b.*", ALL_COUNTS)
TRACT_REPORT_SQL = report("base_tracts", 11, "b.*", ALL_COUNTS)
COUNTY_REPORT_SQL = report("base_counties", 5, "b.*", ALL_COUNTS)
STATE_REPORT_SQL = report("base_states", 2, "b.*", ALL_COUNTS)

BLOCKS_BY_STATE_NAME_SQL = f"""
SELECT nullif(s.state_name, '') AS state_name, r.* REPLACE (nullif(r.geoid, '') AS geoid)
FROM ({report("base_blocks", 15, counts=ALL_COUNTS)}) r LEFT JOIN state_codes s ON s.statefp20 = left(r.geoid, 2)
"""

COUNTY_BRONZE_REACH_SQL = report(
    "base_counties", 5, counts=ALL_COUNTS.replace("= 'Bronze'", "<> 'Bronze'")
)

TRACT_MODEL_A_COUNTS_SQL = report(
    "base_tracts", 11, counts=OVERALL_COUNTS.replace("c.tier", "c.tier_a")
)


def _requested_report_sql(
    output_format: str, version: str, level: str, digits: int, state: str, location: str
) -> str:
    products_table = {"p2": "products_previous", "p3": "products"}[version]
    customers_sql = tiered_customers_sql(
        f"(SELECT * FROM {CUSTOMERS} WHERE '{state}' IN ('All', left(geoid, 2)))",
        f"(SELECT * FROM {products_table} WHERE '{state}' IN ('All', left(block_geoid, 2)))",
    )
    counts_sql = report(
        f"base_{level.replace(' ', '_')}", digits, counts=ALL_COUNTS, rows=customers_sql
    )
    return f"""SELECT '{output_format}' AS output_form, '{version}' AS product_version, '{level}' AS geo_level,
                      '{state}' AS state_scope, '{location}' AS location, * FROM ({counts_sql})"""


REQUESTED_REPORTS_SQL = " UNION ALL ".join(
    [
        _requested_report_sql(
            "csv", "p2", "Tracts", 11, "06", "output/p2/CustomerProductp2Tracts06.csv"
        ),
        _requested_report_sql(
            "columnar",
            "p3",
            "Block Groups",
            12,
            "11",
            "staging/p3/CustomerProductp3Block Groups11.parquet",
        ),
        _requested_report_sql(
            "by_state",
            "p2",
            "Blocks",
            15,
            "All",
            "output/p2/CustomerProductp2BlocksAll_ByState.csv",
        ),
    ]
)
