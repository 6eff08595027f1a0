"""Tests for publishing CSV, state-partitioned CSV and columnar reports, and for backfilling multiple versions."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import assert_rows_equal, get_file_mtimes
from tierscope import Folders, Outputs, RunConfig, Staging, Tables
from tierscope.domain import COUNTIES
from tierscope.plans.versions import backfill_reports
from tierscope.sources.literals import create_local_dataframe
from tierscope.storage.columnar import VersionedTable
from tierscope.storage.reports import publish, read_columnar_report, read_csv_report

ROWS = [
    ("06001", "", 1),
    ("06003", None, 0),
    ("11001", ' two\nlines, "quoted" \\', 2**40),
    ("99001", "null", 4),
]


@pytest.fixture
def report(spark):
    return create_local_dataframe(
        spark, ROWS, "geoid string, remarks string, gold_customers_a bigint"
    )


def make_publish_config(root, **outputs):
    return RunConfig(Folders.under(str(root)), outputs=Outputs(**outputs))


def state_folders(location):
    return sorted(folder.name for folder in Path(location).iterdir() if folder.is_dir())


def test_csv_preserves_text_and_overwrites_existing_report(spark, report, tmp_path):
    publish(report.union(report), COUNTIES, make_publish_config(tmp_path))
    location = publish(report.repartition(3), COUNTIES, make_publish_config(tmp_path))
    assert len(list(Path(location).glob("*.csv"))) == 1
    assert_rows_equal(read_csv_report(spark, location), ROWS)


@pytest.mark.parametrize("line_break", ["\n", "\r", ""])
def test_large_csv_is_read_in_parallel_even_with_multiline_values(
    spark, tmp_path, line_break
):
    rows = [
        ("06001", text, 1)
        for text in ["", None, f'say "so"{line_break}twice', *["x" * 60_000] * 100]
    ]
    large_df = create_local_dataframe(
        spark, rows, "geoid string, remarks string, total_customers bigint"
    )
    published_df = read_csv_report(
        spark, publish(large_df, COUNTIES, make_publish_config(tmp_path))
    )
    assert published_df.rdd.getNumPartitions() > 1
    assert_rows_equal(published_df, rows)


def test_csv_can_be_written_as_multiple_part_files(spark, report, tmp_path):
    location = publish(
        report.repartitionByRange(2, "geoid"),
        COUNTIES,
        make_publish_config(tmp_path, single_file=False),
    )
    assert len(list(Path(location).glob("*.csv"))) == 2
    assert_rows_equal(read_csv_report(spark, location), ROWS)


def test_partition_by_state_keeps_unknown_states_and_removes_stale_partitions(
    spark, report, tmp_path
):
    config = make_publish_config(tmp_path, csv=False, by_state=True)
    location = publish(report, COUNTIES, config)
    assert location == f"{tmp_path}/output/p3/CustomerProductp3CountiesAll_ByState.csv"
    assert len(state_folders(location)) == 3
    state_names = ["California", "California", "District of Columbia", None]
    assert_rows_equal(
        read_csv_report(spark, location),
        [(*row, name) for row, name in zip(ROWS, state_names)],
    )

    publish(report.filter("geoid = '06001'"), COUNTIES, config)
    assert state_folders(location) == ["StateName=California"]


def test_partition_by_state_prefers_state_name_from_base_data(report, tmp_path):
    named_df = report.selectExpr("*", "'Home' AS StateName")
    assert state_folders(
        publish(
            named_df, COUNTIES, make_publish_config(tmp_path, csv=False, by_state=True)
        )
    ) == ["StateName=Home"]


def test_columnar_table_is_overwritten_only_when_replace_is_enabled(
    spark, report, tmp_path
):
    config = make_publish_config(tmp_path, columnar=True)
    location = publish(report, COUNTIES, config)
    assert location == f"{tmp_path}/staging/p3/CustomerProductp3CountiesAll.parquet"
    assert spark.read.parquet(location).dtypes[-1] == ("GoldCustomersA", "bigint")
    assert_rows_equal(read_columnar_report(spark, location), ROWS)
    assert_rows_equal(read_csv_report(spark, config.report_csv(COUNTIES)), ROWS)

    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        publish(report.limit(1), COUNTIES, config)
    assert get_file_mtimes(tmp_path) == mtimes_before

    publish(
        report.limit(1),
        COUNTIES,
        make_publish_config(tmp_path, csv=False, columnar=True, replace_columnar=True),
    )
    assert_rows_equal(read_columnar_report(spark, location), ROWS[:1])


def test_rerunning_one_version_leaves_other_versions_unchanged(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    config = make_publish_config(tmp_path)
    customers_df = tables.customers()
    base_df = tables.base(COUNTIES, "geoid")
    backfill_reports(
        customers_df,
        {"p2": tables.previous_products(), "p3": tables.products()},
        base_df,
        COUNTIES,
        config,
    )
    mtimes_before = get_file_mtimes(tmp_path)

    refresh_config = replace(config, staging=Staging(refresh=True))
    backfill_reports(
        customers_df, {"p3": tables.products()}, base_df, COUNTIES, refresh_config
    )
    unchanged_dirs = {
        str(path.parent.relative_to(tmp_path))
        for path, _ in get_file_mtimes(tmp_path).items() & mtimes_before.items()
    }
    other_version_dirs = {
        "staging/productp2.parquet",
        "output/p2/CustomerProductp2CountiesAll.csv",
    }
    assert unchanged_dirs == other_version_dirs | {"staging/productp3.parquet"}
    assert VersionedTable(spark, config.staged_products()).superseded() == [
        config.staged_products()
    ]
