"""Tests for the outputs of data cleaning, product promotion, base data generation and report publishing."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import isnotnull, raise_error, when

from tests.support import assert_rows_equal, get_file_mtimes, make_table_df
from tierscope import Folders, RunConfig, Tables
from tierscope.domain import COUNTIES, STATES
from tierscope.plans.base_data import generate_base_tables
from tierscope.plans.cleaning import clean_inputs
from tierscope.plans.promotions import ActiveProductTable
from tierscope.plans.reports import ReportRequest, publish_report
from tierscope.sources.inputs import load_base


def product(business_id, customer_id="ann", min_power=50):
    return business_id, customer_id, "01", 1, 100, min_power, 1


def test_cleaning_deduplicates_normalizes_quarantines_and_counts_repairs(
    spark, tmp_path
):
    customer_geoids = [
        ("0000000007", "020010001001000"),
        (" 7 ", " 10010001001000.0"),
        ("8", "1E+13"),
        ("UNKNOWN", "01"),
    ]
    locations = [
        (customer_id, None, None, geoid, "True")
        for customer_id, geoid in customer_geoids
    ]
    products = [product("A", "07"), product("A", "12345678901"), product("A", None)]
    inputs = make_table_df(spark, "customer_locations", locations), make_table_df(
        spark, "products", products
    )
    cleaned = clean_inputs(*inputs, str(tmp_path))
    assert_rows_equal(
        cleaned.customers, [("0000000007", "010010001001000"), ("0000000008", None)]
    )
    assert_rows_equal(cleaned.products, [product("A", "0000000007")])
    assert_rows_equal(cleaned.dropped_locations, locations[3:])
    assert_rows_equal(cleaned.dropped_products, products[1:])
    expected_repairs = {
        "customer_ids_mended": 2,
        "geoids_mended": 1,
        "customer_rows_merged": 1,
        "product_ids_mended": 1,
    }
    assert_rows_equal(cleaned.repairs, expected_repairs.items())


def test_promotion_keeps_previous_rows_of_rejected_businesses_and_recovers_from_failure(
    spark, tmp_path
):
    previous_rows = [product("at the limit"), product(None), product("gone")]
    accepted_rows = [
        product("at the limit", None),
        *[product("at the limit", "bob")] * 49,
    ]
    rejected_rows = [product(None, min_power=101), *[product(None, "bob")] * 48]
    candidate = make_table_df(spark, "products", accepted_rows + rejected_rows)
    active_table = ActiveProductTable(
        make_table_df(spark, "products", previous_rows), "p2", str(tmp_path)
    )

    fail_last_write = when(
        isnotnull("business_id"), raise_error("stopped by the test")
    ).cast("string")
    with pytest.raises(SparkRuntimeException, match="stopped by the test"):
        active_table.promote(
            candidate.repartition(2).withColumn("block_geoid", fail_last_write), "p3", 2
        )
    assert_rows_equal(active_table.rows(), [(*row, "p2") for row in previous_rows])

    for _ in range(2):
        active_table.promote(candidate, "p3", 2)
        assert_rows_equal(
            active_table.rows(),
            [(*product(None), "p2"), *((*row, "p3") for row in accepted_rows)],
        )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/p3/decisions"),
        [("at the limit", 50, 1, False), (None, 49, 1, True)],
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/p3/quarantine"), rejected_rows)


def test_load_base_reads_generated_base_files(spark, odd_dir, tmp_path):
    generated = generate_base_tables(spark, odd_dir, str(tmp_path)).filter(
        "geo_level = 'Counties'"
    )
    base = load_base(spark, RunConfig(Folders.under(f"{tmp_path}/generated")), COUNTIES)
    assert_rows_equal(
        base.select("GEOID", "blocks"),
        generated.selectExpr("nullif(geoid, '')", "string(blocks)").collect(),
    )


def test_publish_report_returns_location_and_preserves_existing_reports(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    columnar_request = ReportRequest(STATES, "p3", 11, "columnar")
    publish_report(tables, columnar_request, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    report = publish_report(
        tables, ReportRequest.parse("States,p2,6,csv"), str(tmp_path)
    )
    assert report.location == f"{tmp_path}/output/p2/CustomerProductp2States06.csv"
    with pytest.raises(FileExistsError):
        publish_report(tables, columnar_request, str(tmp_path))
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
