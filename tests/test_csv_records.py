"""Tests that multiline CSV values are preserved and unbalanced quotes do not affect other records."""

from __future__ import annotations

import csv
from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import PRODUCT_HEADER, assert_rows_equal, write_lines, write_tables
from tierscope import Folders, RunConfig, Tables, run_coverage
from tierscope.domain import STATES
from tierscope.plans.reports import coverage_states
from tierscope.sources.csv_files import read_product_csv, read_csv_as_strings
from tierscope.sources.csv_records import CSV_FORMAT
from tierscope.sources.inputs import load_base, load_customers, load_products
from tierscope.storage.reports import read_csv_report

LINE_BREAKS = ["\n", "\r", "\r\n"]
MULTILINE_PRODUCT = '"Acme\nInc",ann,01,1,1000,200,1'


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_large_csv_with_line_breaks_and_quotes_in_parallel(
    spark, tmp_path, line_end
):
    rng = Random(0)
    tokens = [*LINE_BREAKS, '"', ",", " ", "é"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(3_000)
    ]
    with open(tmp_path / "file.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_ALL).writerows(
            [["a", "b", "c"], *rows]
        )
    records_df = read_csv_as_strings(spark, f"{tmp_path}/file.csv")
    assert records_df.rdd.getNumPartitions() > 1
    assert_rows_equal(records_df, [[value or None for value in row] for row in rows])


def test_unbalanced_quotes_do_not_affect_other_records(spark, tmp_path):
    # Synthetic data: records 1, 4 and 6 have unbalanced quotes.
    write_lines(
        tmp_path / "file.csv",
        "a,b",
        '1,"x',
        "2,y",
        '3,"two',
        'lines"',
        '4,"x',
        "5,y",
        '6,12",x',
        "7,y",
    )
    actual = dict(read_csv_as_strings(spark, f"{tmp_path}/file.csv").collect())
    assert sorted(actual) == list("1234567")
    assert [actual[key] for key in "2357"] == ["y", "two\nlines", "y", "y"]


# These malformed lines are synthetic.
@pytest.mark.parametrize(
    "line",
    ['"001,ann,01,1,1000,200,1', '"0"01,ann,01,1,1000,200,1', "001,ann,01,1,1e3,200,1"],
)
def test_malformed_product_line_raises(spark, tmp_path, line):
    write_lines(tmp_path / "product_1.csv", PRODUCT_HEADER, line, MULTILINE_PRODUCT)
    with pytest.raises(Py4JJavaError):
        read_product_csv(spark, f"{tmp_path}/product_*.csv").collect()


def test_mismatched_product_headers_raise(spark, tmp_path):
    write_lines(tmp_path / "product_1.csv", PRODUCT_HEADER, MULTILINE_PRODUCT)
    write_lines(
        tmp_path / "product_2.csv", ",".join(reversed(PRODUCT_HEADER.split(",")))
    )
    with pytest.raises(ValueError, match="the header of"):
        read_product_csv(spark, f"{tmp_path}/product_*.csv")


def test_run_on_multiline_csv_matches_report_from_tables(spark, tmp_path):
    locations = [(f"c{eol}", f"1{eol}2", "3", "01", "True") for eol in LINE_BREAKS]
    products = [
        (f"Acme{eol}Inc", f"c{eol}", "01", 1, 1000, 200, 1) for eol in LINE_BREAKS
    ]
    states = [
        (f"0{number}", *[None] * 6, f"one{eol}two{eol}")
        for number, eol in enumerate(LINE_BREAKS, 1)
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        customer_locations=locations,
        products=products,
        base_states=states,
    )
    tables = Tables(spark, data_dir)
    config = RunConfig(Folders.under(str(tmp_path)), levels=(STATES,))
    tables.locations().write.options(**CSV_FORMAT).csv(config.customer_csv())
    tables.products().write.options(**CSV_FORMAT).csv(
        config.product_csv_pattern().replace("*", "1")
    )
    tables.base(STATES).write.options(**CSV_FORMAT).csv(config.base_csv(STATES))

    (report,) = run_coverage(spark, config).reports
    assert_rows_equal(
        load_customers(spark, config),
        [(f"c{eol}", None, 3.0, "01") for eol in LINE_BREAKS],
    )
    assert_rows_equal(load_products(spark, config), products)
    assert_rows_equal(load_base(spark, config, STATES), states)
    report_df = read_csv_report(spark, report.location)
    assert_rows_equal(
        report_df.select("remarks", "gold_customers"),
        zip([state[-1] for state in states], [3, 0, 0]),
    )
    assert_rows_equal(report_df, coverage_states(spark, data_dir).collect())
