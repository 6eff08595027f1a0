"""CLI tests, run in the shared test Spark session."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from tests.support import PRODUCT_HEADER, assert_rows_equal, sql_rows, write_lines
from tests.worked_example import expected_report
from tierscope import Folders, Outputs, RunConfig, Staging, Standard, Standards, Tables
from tierscope.catalog import discover_jobs
from tierscope.cli import build_parser, main, build_run_config
from tierscope.domain import BLOCK_GROUPS, COUNTIES
from tierscope.plans.reports import coverage_counties
from tierscope.storage.reports import read_csv_report


def test_run_uses_library_defaults():
    assert build_run_config(build_parser().parse_args(["run", "root"])) == RunConfig(
        Folders.under("root")
    )


def test_run_options_map_to_run_config():
    options = (
        "run root --products-dir inbox --product-version p4 --customer-version c6 --state 6 --gold 2000 500"
        " --no-staging --table-format orc --no-csv --columnar --levels"
    )
    assert build_run_config(
        build_parser().parse_args([*options.split(), "Block Groups"])
    ) == RunConfig(
        Folders("root/customer", "inbox", "root/base", "root/staging", "root/output"),
        product_version="p4",
        customer_version="c6",
        state="06",
        levels=(BLOCK_GROUPS,),
        standards=Standards(gold=Standard(2000, 500)),
        staging=Staging(enabled=False, table_format="orc"),
        outputs=Outputs(csv=False, columnar=True),
    )


def test_run_prints_report_paths(spark, config, tmp_path, capsys):
    main(["run", str(tmp_path), "--levels", "Counties"])
    assert capsys.readouterr().out == f"Counties\t{config.report_csv(COUNTIES)}\n"
    assert_rows_equal(
        read_csv_report(spark, config.report_csv(COUNTIES)), expected_report(COUNTIES)
    )


@pytest.mark.parametrize(
    ("state", "message"),
    [("DC", "or a numeric state code"), ("11", "Path does not exist")],
)
def test_invalid_state_or_missing_input_exits_with_error_message(
    spark, tmp_path, capsys, state, message
):
    with pytest.raises(SystemExit, match="2"):
        main(["run", str(tmp_path), "--state", state])
    assert message in capsys.readouterr().err


def test_job_accepts_job_specific_options_and_saves_result(spark, odd_dir, tmp_path):
    main(
        [
            "job",
            "gold_quality_products_of_model",
            odd_dir,
            "--model",
            "C",
            "--save",
            f"{tmp_path}/gold",
        ]
    )
    predicate = "product_model = 4 AND product_tier = 1 AND product_max_power >= 1000 AND product_min_power >= 200"
    expected = sql_rows(
        odd_dir, f"SELECT * EXCLUDE (business_id) FROM products WHERE {predicate}"
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/gold"), expected)


def test_job_option_types_are_inferred_from_defaults():
    args = build_parser().parse_args(
        "job weekly_coverage_snapshots data --first-day 2024-03-04 --weeks 2".split()
    )
    assert (args.first_day, args.weeks) == (dt.date(2024, 3, 4), 2)


def test_jobs_on_imported_tables_match_run_reports(spark, config, tmp_path):
    write_lines(
        tmp_path / "product/vp2/product_1.csv", PRODUCT_HEADER, "001,ann,01,1,100,50,1"
    )
    main(["import", str(tmp_path), f"{tmp_path}/tables", "--previous-version", "p2"])
    assert_rows_equal(
        coverage_counties(spark, f"{tmp_path}/tables"), expected_report(COUNTIES)
    )
    tables = Tables(spark, f"{tmp_path}/tables")
    counts = [
        df.count()
        for df in (tables.locations(), tables.previous_products(), tables.state_codes())
    ]
    assert counts == [10, 1, 56]


def test_receive_creates_delivered_lines_table(spark, tmp_path):
    write_lines(tmp_path / "inbox/north/notes.txt", "one", "two")
    main(["receive", f"{tmp_path}/inbox", f"{tmp_path}/tables"])
    expected = [("north", "notes.txt", 1, "one"), ("north", "notes.txt", 2, "two")]
    assert_rows_equal(Tables(spark, f"{tmp_path}/tables").delivered_lines(), expected)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
