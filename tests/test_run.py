"""End-to-end tests on the worked example, from CSV inputs to published reports."""

from __future__ import annotations

import logging
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import assert_rows_equal, get_file_mtimes, write_lines
from tests.worked_example import NAME, ZERO_COUNTS, expected_report
from tierscope import Outputs, Staging, Standard, Standards, run_coverage
from tierscope.domain import BLOCK_GROUPS, LEVELS, STATES, TRACTS
from tierscope.storage.columnar import is_write_complete
from tierscope.storage.reports import read_csv_report

HEADER = (
    "GEOID,Name,Customer.Notes,TotalCustomers,BronzeCustomers,SilverCustomers,GoldCustomers,"
    "BronzeCustomersC,SilverCustomersC,GoldCustomersC,BronzeCustomersB,SilverCustomersB,GoldCustomersB,"
    "BronzeCustomersA,SilverCustomersA,GoldCustomersA"
)


def state_report(spark, config, **overrides):
    (report,) = run_coverage(
        spark, replace(config, levels=(STATES,), **overrides)
    ).reports
    return read_csv_report(spark, report.location)


def test_national_run_writes_five_single_file_reports(spark, config, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tierscope"):
        result = run_coverage(spark, config)

    assert [report.level for report in result.reports] == list(LEVELS)
    for report in result.reports:
        assert (
            report.location
            == f"{tmp_path}/output/p3/CustomerProductp3{report.level.name}All.csv"
        )
        (file,) = Path(report.location).glob("*.csv")
        assert file.read_text().splitlines()[0] == HEADER
        assert_rows_equal(
            read_csv_report(spark, report.location), expected_report(report.level)
        )
        assert f"{report.level.name} written in" in caplog.text
        assert 0 < report.minutes < result.minutes
    assert "run finished in" in caplog.text


def test_state_run_counts_one_state_and_stages_national_data(spark, config):
    # Customer eve's only product was filed in another state, so eve is Bronze in this run.
    state_counts = (4, 3, 0, 1, 4, 0, 0, 4, 0, 0, 4, 0, 0)
    assert_rows_equal(
        state_report(spark, config, state=11),
        [("01", NAME, None, *ZERO_COUNTS), ("11", NAME, None, *state_counts)],
    )

    staging_mtimes = get_file_mtimes(config.folders.staging)
    output_mtimes = get_file_mtimes(config.folders.output)
    assert_rows_equal(state_report(spark, config), expected_report(STATES))
    assert get_file_mtimes(config.folders.staging) == staging_mtimes
    assert get_file_mtimes(config.folders.output).items() > output_mtimes.items()


def test_interrupted_run_recovers_from_staged_inputs(spark, config):
    def interrupt_after_second_report(report):
        if report.level == BLOCK_GROUPS:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_coverage(
            spark,
            replace(config, parallel_reports=1),
            on_report=interrupt_after_second_report,
        )
    assert [is_write_complete(spark, config.report_csv(level)) for level in LEVELS] == [
        True,
        True,
        False,
        False,
        False,
    ]

    # Simulate a partial file left by an interrupted write.
    write_lines(
        f"{config.report_csv(TRACTS)}/part-00000.csv", HEADER, "01001000100,cut"
    )
    with pytest.raises(FileNotFoundError):
        read_csv_report(spark, config.report_csv(TRACTS))

    folders_without_csv = replace(
        config.folders, customers="nowhere", products="nowhere", base="nowhere"
    )
    for report in run_coverage(
        spark, replace(config, folders=folders_without_csv)
    ).reports:
        assert_rows_equal(
            read_csv_report(spark, report.location), expected_report(report.level)
        )


def test_run_fails_fast_when_table_exists_and_replace_is_disabled(spark, config):
    spark.range(1).write.parquet(config.report_table(STATES))
    with pytest.raises(FileExistsError):
        run_coverage(spark, replace(config, outputs=Outputs(columnar=True)))
    assert not Path(config.staged_products()).exists()


def test_run_without_staging_writes_only_reports(spark, config):
    assert_rows_equal(
        state_report(spark, config, staging=Staging(enabled=False)),
        expected_report(STATES),
    )
    assert not Path(config.folders.staging).exists()


def test_run_applies_custom_standards_and_bronze_as_reach(spark, config):
    standards = Standards(bronze=Standard(100, 49), gold=Standard(2000, 200))
    report_df = state_report(
        spark,
        config,
        standards=standards,
        bronze_as_reach=True,
        staging=Staging(table_format="orc"),
    )
    tiers_df = report_df.select(
        "geoid", "bronze_customers", "silver_customers", "gold_customers"
    )
    assert_rows_equal(tiers_df, [("01", 3, 3, 0), ("11", 3, 2, 1)])
