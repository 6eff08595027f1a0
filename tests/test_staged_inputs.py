"""Tests for reading a run's CSV inputs and persisting them as staged tables."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    PRODUCT_HEADER,
    assert_rows_equal,
    count_scanned_rows,
    sql_rows,
    write_lines,
)
from tests.worked_example import NAME
from tierscope import Folders, RunConfig, Staging, Tables
from tierscope.domain import STATES, TRACTS
from tierscope.functions.geoids import in_state
from tierscope.sources.csv_records import CSV_FORMAT
from tierscope.sources.inputs import load_base, load_customers, load_products
from tierscope.storage.columnar import is_write_complete

VALID_LINE = "001,ann,010010001001000,1,1000,200,1"


def product_file(config, name):
    return config.product_csv_pattern().replace("*", name)


def test_customer_columns_are_resolved_by_name_and_parsed_permissively(spark, config):
    customers = load_customers(spark, config)
    assert customers.dtypes == [
        ("customer_id", "string"),
        ("latitude", "float"),
        ("longitude", "float"),
        ("geoid", "string"),
    ]
    assert customers.count() == 9
    assert_rows_equal(
        customers.filter("customer_id IN ('ann', 'bob', 'eve', 'gus')"),
        [
            ("ann", 32.5, -86.5, "010010001001000"),
            ("bob", None, None, "010010001001001"),
            ("bob", None, None, "010010001001001"),
            ("eve", None, None, "110010002002000"),
        ],
    )


def test_edge_case_products_and_base_data_round_trip_through_csv(
    spark, odd_dir, tmp_path
):
    config = RunConfig(Folders.under(str(tmp_path)))
    tables = Tables(spark, odd_dir)
    products = tables.products()
    products.select(*reversed(products.columns)).write.options(**CSV_FORMAT).csv(
        product_file(config, "1")
    )
    tables.base(TRACTS).write.options(**CSV_FORMAT).csv(config.base_csv(TRACTS))

    for staged, name in (
        (load_products(spark, config), "products"),
        (load_base(spark, config, TRACTS), "base_tracts"),
    ):
        source_rows = sql_rows(odd_dir, f"SELECT * FROM {name}")
        assert_rows_equal(
            staged,
            [[None if value == "" else value for value in row] for row in source_rows],
        )


# These malformed files are synthetic test data.
@pytest.mark.parametrize(
    "lines",
    [
        pytest.param([PRODUCT_HEADER, "001,ann,01,1,100.0,200,1"], id="no integer"),
        pytest.param([PRODUCT_HEADER, "001,ann,01,1,3000000000,200,1"], id="too large"),
        pytest.param([PRODUCT_HEADER, "001,ann,01,1,1000"], id="cut"),
        pytest.param([PRODUCT_HEADER, f"{VALID_LINE},1"], id="surplus field"),
        pytest.param(
            [PRODUCT_HEADER, '"0"01,ann,01,1,1000,200,1'], id="broken quoting"
        ),
        pytest.param(
            [
                PRODUCT_HEADER.replace(
                    "business_id,customer_id", "customer_id,business_id"
                )
            ],
            id="other order",
        ),
    ],
)
def test_one_malformed_product_file_aborts_staging(spark, config, lines):
    write_lines(product_file(config, "3"), *lines, VALID_LINE)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        load_products(spark, config)
    assert not is_write_complete(spark, config.staged_products())


def test_malformed_product_field_fails_query_even_when_unused(spark, config):
    write_lines(
        product_file(config, "3"), PRODUCT_HEADER, "001,ann,01,first,1000,200,0"
    )
    products = load_products(spark, replace(config, staging=Staging(enabled=False)))
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        products.filter("product_tier = 1").select("customer_id").collect()


def test_rejects_unknown_product_column(spark, tmp_path):
    config = RunConfig(Folders.under(str(tmp_path)))
    write_lines(
        product_file(config, "1"),
        PRODUCT_HEADER.replace("product_tier", "warranty"),
        VALID_LINE,
    )
    with pytest.raises(
        ValueError, match=r"unknown columns \['warranty'\], missing \['product_tier'\]"
    ):
        load_products(spark, config)


def test_staged_table_is_reused_until_refresh(spark, config):
    load_base(spark, config, STATES)
    write_lines(config.base_csv(STATES), "GEOID,Population", "06,007")
    assert_rows_equal(
        load_base(spark, config, STATES), [("01", NAME, None), ("11", NAME, None)]
    )
    assert_rows_equal(
        load_base(spark, replace(config, staging=Staging(refresh=True)), STATES),
        [("06", "007")],
    )
    assert_rows_equal(load_base(spark, config, STATES), [("06", "007")])


def test_incomplete_table_is_rebuilt_but_corrupt_table_raises(spark, config):
    for level in (STATES, TRACTS):
        write_lines(f"{config.staged_base(level)}/part-00000.parquet", "made-up junk")
    Path(config.staged_base(TRACTS), "_SUCCESS").touch()

    assert load_base(spark, config, STATES).count() == 2
    with pytest.raises(Py4JJavaError):
        load_base(spark, config, TRACTS)


@pytest.mark.usefixtures("as_if_large")
def test_staging_clusters_by_state_for_data_skipping(spark, config):
    staged = load_products(spark, config)
    blocks_per_file = [
        pq.read_table(file)["block_geoid"].to_pylist()
        for file in Path(config.staged_products()).glob("part-*")
    ]
    assert all(blocks == sorted(blocks) for blocks in blocks_per_file)
    assert sorted(
        state for blocks in blocks_per_file for state in {block[:2] for block in blocks}
    ) == ["01", "11"]
    assert staged.count() == 10
    state_products = staged.filter(in_state("11", "block_geoid"))
    assert 0 < count_scanned_rows(state_products) == state_products.count() < 10


def test_failed_refresh_preserves_staged_table(spark, config):
    staged_rows = load_products(spark, config).collect()
    refresh_config = replace(config, staging=Staging(refresh=True))
    write_lines(product_file(config, "3"), PRODUCT_HEADER, "made-up junk")
    with pytest.raises(Py4JJavaError):
        load_products(spark, refresh_config)
    assert_rows_equal(load_products(spark, config), staged_rows)

    write_lines(product_file(config, "3"), PRODUCT_HEADER, VALID_LINE)
    load_products(spark, refresh_config)
    assert load_products(spark, config).count() == len(staged_rows) + 1
