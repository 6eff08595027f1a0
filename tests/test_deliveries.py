"""Tests for the ledgers, quarantined records and staged rows written by delivery jobs, including reruns."""

from __future__ import annotations

import pytest

from tests.support import (
    PRODUCT_HEADER,
    assert_rows_equal,
    make_delivery_rows,
    get_file_mtimes,
    make_table_df,
    write_lines,
)
from tierscope.plans.deliveries import sort_product_lines
from tierscope.plans.strict_loads import StrictProductLoader
from tierscope.sources.delivered_files import ingest_deliveries

LINE = "001,ann,01,1,1000,200,1"
PRODUCT = ("001", "ann", "01", 1, 1000, 200, 1)

# Synthetic data: the maximum power is not an integer.
BAD_LINE = "001,ann,01,1,1e3,200,1"


def test_folder_load_is_atomic_idempotent_and_retryable(spark, tmp_path):
    valid_rows = [
        *make_delivery_rows("north", "product_1.csv", PRODUCT_HEADER, LINE, LINE),
        *make_delivery_rows("south", "product_1.csv", PRODUCT_HEADER, LINE),
    ]
    loader = StrictProductLoader(spark, str(tmp_path), whole_folders=True)
    loader.load(
        make_table_df(
            spark,
            "csv_lines",
            valid_rows
            + make_delivery_rows(
                "south", "product_2.csv", PRODUCT_HEADER, LINE, BAD_LINE
            ),
        )
    )
    assert_rows_equal(loader.products(), [("north", *PRODUCT)] * 2)
    assert_rows_equal(
        loader.ledger().select(
            "folder", "file_name", "loaded", "faulty_file", "faulty_line", "reason"
        ),
        [
            ("north", "product_1.csv", True, None, None, None),
            ("south", "product_1.csv", False, "product_2.csv", 3, "not_integer"),
            ("south", "product_2.csv", False, "product_2.csv", 3, "not_integer"),
        ],
    )

    loader = StrictProductLoader(spark, str(tmp_path), whole_folders=True)
    loader.load(
        make_table_df(
            spark,
            "csv_lines",
            valid_rows
            + make_delivery_rows("south", "product_2.csv", PRODUCT_HEADER, LINE, LINE),
        )
    )
    assert_rows_equal(
        loader.products(), [("north", *PRODUCT)] * 2 + [("south", *PRODUCT)] * 3
    )
    assert_rows_equal(
        loader.ledger().select("loaded", "loaded_rows"),
        [(True, 2), (True, 1), (True, 2)],
    )


def test_splits_lines_into_products_bad_lines_and_skipped_files(spark, tmp_path):
    long_name = "x," * 100_000
    lines = [
        *make_delivery_rows(
            "north",
            "product_1.csv",
            PRODUCT_HEADER,
            LINE,
            "",
            BAD_LINE,
            "001,ann",
            f'"{long_name}",,,,,,',
        ),
        *make_delivery_rows("north", "product_2.csv", "customer_id", "ann"),
    ]
    result = sort_product_lines(make_table_df(spark, "csv_lines", lines), str(tmp_path))
    assert_rows_equal(
        result.products, [("north", *PRODUCT), ("north", long_name, *[None] * 6)]
    )
    assert_rows_equal(
        result.bad_lines,
        [
            ("north", "product_1.csv", 4, "not_integer", "product_max_power", BAD_LINE),
            ("north", "product_1.csv", 5, "shape", None, "001,ann"),
        ],
    )
    assert_rows_equal(
        result.skipped_files,
        [("north", "product_2.csv", "customer_id", "incomplete", 1)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    files = {
        ("a+b 100%", "Block GroupsBaseData.csv"): [
            "",
            *(f"línea {number}" * (number % 3) for number in range(4_000)),
        ],
        ("south", "product_1.csv"): [PRODUCT_HEADER, LINE],
    }
    for (folder, name), lines in files.items():
        write_lines(tmp_path / "inbox" / folder / name, *lines)
    expected = [
        row
        for (folder, name), lines in files.items()
        for row in make_delivery_rows(folder, name, *lines)
    ]
    assert_rows_equal(
        ingest_deliveries(spark, f"{tmp_path}/inbox", str(tmp_path), split_bytes=1_000),
        expected,
    )


def test_rerun_ingests_only_new_files_regardless_of_name_or_line_ending(
    spark, tmp_path
):
    def ingest():
        return ingest_deliveries(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/tables", split_bytes=1
        )

    write_lines(tmp_path / "inbox/north/_first.gz", "one")
    ingest()
    (tmp_path / "inbox/north/.a:b*").write_bytes(b'a\r\n\r"b\nc"\r\r\nd')
    (tmp_path / "inbox/north/empty").touch()
    expected = make_delivery_rows("north", "_first.gz", "one") + make_delivery_rows(
        "north", ".a:b*", "a", "", '"b', 'c"', "", "d"
    )
    assert_rows_equal(ingest(), expected)
    mtimes_before = get_file_mtimes(tmp_path)
    assert_rows_equal(ingest(), expected)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_file_added_to_loaded_folder_is_staged_or_recorded_as_rejected(spark, tmp_path):
    reordered_header = PRODUCT_HEADER.replace(
        "business_id,customer_id", "customer_id,business_id"
    )
    initial_rows = [
        row
        for folder in ("north", "south")
        for row in make_delivery_rows(folder, "product_2.csv", PRODUCT_HEADER, LINE)
    ]
    new_rows = [
        *make_delivery_rows("north", "product_1.csv", PRODUCT_HEADER, LINE),
        *make_delivery_rows("south", "product_1.csv", reordered_header, LINE),
        ("south", "product_2.csv", 3, LINE),
    ]
    loader = StrictProductLoader(spark, str(tmp_path), whole_folders=True)
    for lines in (initial_rows, initial_rows + new_rows, initial_rows + new_rows):
        loader.load(make_table_df(spark, "csv_lines", lines))
    assert_rows_equal(
        loader.products(), [("north", *PRODUCT)] * 2 + [("south", *PRODUCT)]
    )
    rejected_df = (
        loader.ledger().filter("NOT loaded").select("folder", "file_name", "reason")
    )
    assert_rows_equal(rejected_df, [("south", "product_1.csv", "other_order")])
    assert_rows_equal(loader.changed_files(), [("south", "product_2.csv", 1, 2)])
