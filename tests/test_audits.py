"""Tests for the side-output tables written by the customer audits."""

from __future__ import annotations

from tests.support import assert_rows_equal, sql_rows, write_tables
from tierscope.audits.customers import quarantine_customer_rows, repair_geoids

BLOCK = "060010001001000"


def test_every_checked_row_is_either_clean_or_quarantined(spark, odd_dir, tmp_path):
    quarantined_df = quarantine_customer_rows(spark, odd_dir, str(tmp_path))
    clean_df = spark.read.parquet(f"{tmp_path}/checked_customers/status=clean")
    assert clean_df.filter(
        "no_id OR bad_geoid OR unknown_block OR bad_position"
    ).isEmpty()
    customers_sql = "SELECT * EXCLUDE (customer_flag) FROM customer_locations WHERE customer_flag = 'True'"
    combined_df = clean_df.unionByName(quarantined_df).select(
        "customer_id", "latitude", "longitude", "geoid"
    )
    assert_rows_equal(combined_df, sql_rows(odd_dir, customers_sql))


def test_repaired_table_keeps_every_row_and_its_raw_geoid(spark, tmp_path):
    repairs = {
        BLOCK: BLOCK,
        " 60010001001000.0 ": BLOCK,
        "60010001001999": "60010001001999",
        None: None,
    }
    data_dir = write_tables(
        tmp_path,
        customer_locations=[
            ("ann", None, None, raw_geoid, flag)
            for raw_geoid in repairs
            for flag in ("True", "False")
        ],
        base_blocks=[(BLOCK, *[None] * 6)],
    )
    repair_geoids(spark, data_dir, f"{tmp_path}/out")
    repaired_df = spark.read.parquet(f"{tmp_path}/out/repaired_customers")
    assert_rows_equal(repaired_df.select("raw_geoid", "geoid"), [*repairs.items()] * 2)
