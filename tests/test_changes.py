"""Tests for merging change feeds into stored tables with late, replayed and interrupted batches."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_file_mtimes,
    feed_timestamp,
    make_table_df,
)
from tierscope import Tables, sql_parts
from tierscope.changes import changes_sql
from tierscope.changes.feeds import LOCATION_FEED, arrival_batches
from tierscope.changes.impact import coverage_change_causes
from tierscope.changes.merges import MergedTable, merge_product_updates
from tierscope.changes.refresh import StoredBlockReport, refresh_coverage_report
from tierscope.domain import BLOCKS, COUNTIES
from tierscope.operators.counts import (
    apply_count_deltas,
    attach_counts,
    count_tiers,
    roll_up,
)
from tierscope.operators.tiers import rank_customers


def location(customer_id, geoid):
    return customer_id, None, None, geoid, "True"


def test_stale_and_replayed_updates_are_no_ops(spark, tmp_path):
    initial_rows = [
        location("ann", "01"),
        location("ann", "02"),
        location("bob", "03"),
        location(None, "04"),
    ]
    ignored = [
        (3, feed_timestamp(1), feed_timestamp(1), "touch", *location("bob", "05")),
        (4, feed_timestamp(1), feed_timestamp(1), "delete", *[None] * 5),
    ]
    first_batch = [
        (1, feed_timestamp(9), feed_timestamp(9), "delete", *location("ann", None)),
        (2, feed_timestamp(5), feed_timestamp(5), "upsert", *location("cy", "06")),
        *ignored,
    ]
    late_batch = [
        (5, feed_timestamp(8), feed_timestamp(99), "upsert", *location("ann", "07")),
        (6, feed_timestamp(5), feed_timestamp(99), "upsert", *location("cy", None)),
    ]
    for batch in (first_batch, late_batch, first_batch):
        merged = MergedTable(
            make_table_df(spark, "customer_locations", initial_rows),
            LOCATION_FEED,
            str(tmp_path),
        )
        merged.compact()
        merged.apply(make_table_df(spark, "location_updates", batch))
    assert_rows_equal(
        merged.rows(),
        [location("bob", "03"), location(None, "04"), location("cy", None)],
    )
    assert_rows_equal(merged.ignored_updates(), ignored)


@pytest.mark.parametrize(
    "last_write", ["changes/upserts/batch-00000001", "merged/batch-00000003"]
)
def test_interrupted_merge_recovers_on_rerun(
    spark, odd_dir, tmp_path, stop_while_writing, last_write
):
    with stop_while_writing(last_write):
        merge_product_updates(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        merge_product_updates(spark, odd_dir, str(tmp_path)),
        odd_dir,
        changes_sql.MERGED_PRODUCTS_SQL,
    )


def test_catch_up_applies_backdated_arrivals_and_skips_writes_when_up_to_date(
    spark, tmp_path
):
    merged = MergedTable(
        make_table_df(spark, "customer_locations", []), LOCATION_FEED, str(tmp_path)
    )
    feed = [
        (1, feed_timestamp(9), feed_timestamp(9), "upsert", *location("ann", "01")),
        (2, feed_timestamp(9), feed_timestamp(9), "touch", *[None] * 5),
    ]
    merged.catch_up(make_table_df(spark, "location_updates", feed), batches=1)
    mtimes_before = get_file_mtimes(tmp_path)
    merged.catch_up(make_table_df(spark, "location_updates", feed))
    assert get_file_mtimes(tmp_path) == mtimes_before

    feed.append(
        (3, feed_timestamp(1), feed_timestamp(1), "upsert", *location("bob", "02"))
    )
    merged.catch_up(make_table_df(spark, "location_updates", feed), batches=1)
    assert_rows_equal(merged.rows(), [location("ann", "01"), location("bob", "02")])


def test_incremental_refresh_matches_full_recompute_and_rerun_writes_no_rows(
    spark, odd_dir, tmp_path, stop_while_writing
):
    tables = Tables(spark, odd_dir)
    report_dir = f"{tmp_path}/block_report"
    report = StoredBlockReport(
        tables.customers(), tables.products(), tables.base(BLOCKS, "geoid"), report_dir
    )
    report.refresh(
        *(
            arrival_batches(feed, 2)[0]
            for feed in (tables.location_updates(), tables.product_updates())
        )
    )
    with stop_while_writing("upserts/batch-00000002"):
        refresh_coverage_report(spark, odd_dir, str(tmp_path))

    for _ in range(2):
        refreshed_df = refresh_coverage_report(spark, odd_dir, str(tmp_path))
        assert_matches_sql(
            refreshed_df, odd_dir, changes_sql.REFRESHED_BLOCK_REPORT_SQL
        )
    assert spark.read.parquet(f"{report_dir}/upserts/batch-00000003").isEmpty()


def test_deltas_by_cause_sum_to_difference_between_full_runs(spark, odd_dir):
    merged_sql = sql_parts.tiered_customers_sql(
        sql_parts.MERGED_CUSTOMERS, sql_parts.merged_products()
    )
    tables = Tables(spark, odd_dir)
    counts_df = count_tiers(
        rank_customers(tables.customers(), tables.products()), COUNTIES
    )
    initial_df = attach_counts(tables.base(COUNTIES, "geoid"), counts_df)
    deltas_df = roll_up(coverage_change_causes(spark, odd_dir).drop("cause"), COUNTIES)
    assert_matches_sql(
        apply_count_deltas(initial_df, deltas_df),
        odd_dir,
        sql_parts.report("base_counties", 5, rows=merged_sql),
    )


def test_catch_up_writes_only_changes_and_compaction_retains_two_snapshots(
    spark, tmp_path
):
    initial_rows = [location(str(i), "01") for i in range(100)]
    merged = MergedTable(
        make_table_df(spark, "customer_locations", initial_rows),
        LOCATION_FEED,
        str(tmp_path),
    )
    for i in range(3):
        snapshot_mtimes = get_file_mtimes(tmp_path / "merged")
        update = (
            i,
            feed_timestamp(i),
            feed_timestamp(i),
            "upsert",
            *location(str(i), "02"),
        )
        merged.catch_up(make_table_df(spark, "location_updates", [update]))
        assert get_file_mtimes(tmp_path / "merged") == snapshot_mtimes
        assert merged.rows().filter("geoid = '02'").count() == i + 1
        merged.compact()
    assert len(list(tmp_path.glob("merged/batch-*"))) == 2


def test_interrupted_catch_up_preserves_ignored_updates(
    spark, tmp_path, stop_while_writing
):
    feed = [
        (1, feed_timestamp(1), feed_timestamp(1), "upsert", *location("ann", "01")),
        (2, feed_timestamp(1), feed_timestamp(1), "touch", *[None] * 5),
    ]
    merged = MergedTable(
        make_table_df(spark, "customer_locations", []), LOCATION_FEED, str(tmp_path)
    )
    with stop_while_writing("changes/upserts/batch-00000000"):
        merged.catch_up(make_table_df(spark, "location_updates", feed))
    merged.catch_up(make_table_df(spark, "location_updates", feed))
    assert_rows_equal(merged.ignored_updates(), feed[1:])
