"""Streams end with the result of a batch job, whatever the order, the batch cuts and the stops."""

from __future__ import annotations

import os
import zlib
from functools import partial

import pytest

from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    feed_timestamp,
    count_scanned_rows,
    write_parquet,
    write_tables,
)
from tierscope.session import spark_settings
from tierscope.sources.tables import MAX_BYTES_PER_BATCH, TableStreams
from tierscope.storage import batches, lookups
from tierscope.streaming import customers, first_offers, products, streams_sql

NUM_BATCHES = 3

# Each job with its statement, the tables that it follows and the last table that a batch writes.
STREAMS = {
    products.stream_product_files: (
        streams_sql.LOADED_FILES_SQL,
        ["csv_lines"],
        "products",
    ),
    products.stream_customer_tiers: (
        streams_sql.TIERS_PER_ID_SQL,
        ["products"],
        "tiers/upserts",
    ),
    products.stream_tier_changes: (
        streams_sql.TIER_CHANGES_SQL,
        ["product_updates"],
        "tallies/upserts",
    ),
    products.stream_daily_product_changes: (
        streams_sql.DAILY_CHANGES_SQL,
        ["product_updates"],
        "days",
    ),
    customers.stream_county_coverage: (
        streams_sql.COUNTY_COUNTS_SQL,
        ["customer_locations"],
        "report",
    ),
    customers.stream_tract_totals: (
        streams_sql.TRACT_TOTALS_SQL,
        ["location_updates"],
        "report",
    ),
    first_offers.stream_first_offer_after_move: (
        streams_sql.FIRST_OFFERS_SQL,
        ["location_updates", "product_updates"],
        "matches/upserts",
    ),
}


def split_into_batches(name, rows):
    """The rows in no order of time, so that copies land apart; only a delivered file stays together."""
    if name != "csv_lines":
        return [rows[wave::NUM_BATCHES] for wave in range(NUM_BATCHES)]
    return [
        [
            row
            for row in rows
            if zlib.crc32(repr(row[:2]).encode()) % NUM_BATCHES == wave
        ]
        for wave in range(NUM_BATCHES)
    ]


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stop_in_the_middle_of_a_batch_loses_and_repeats_nothing(
    spark, odd_dir, tmp_path, stop_while_writing, job
):
    statement, followed, last_table = STREAMS[job]
    rows = generate_edge_case_rows()
    data_dir = tmp_path / "data"
    for name in rows.keys() - followed:
        write_parquet(data_dir / f"{name}.parquet", name, rows[name])

    def land_and_catch_up(wave):
        """Each file is dated weeks before those that landed earlier."""
        for name in followed:
            file = data_dir / f"{name}.parquet/{wave}.parquet"
            write_parquet(file, name, split_into_batches(name, rows[name])[wave])
            os.utime(file, (0, feed_timestamp(-1_000 * wave).timestamp()))
        return job(spark, str(data_dir), f"{tmp_path}/out")

    land_and_catch_up(0)
    with stop_while_writing(f"{last_table}/batch-00000001"):
        land_and_catch_up(1)
    assert_matches_sql(land_and_catch_up(2), odd_dir, statement)


def test_customer_back_at_the_old_tier_leaves_the_list(spark, tmp_path):
    offer = ("001", "ann", "01", 1, 1000, 200, 1)
    data_dir = write_tables(
        tmp_path,
        customer_locations=[("ann", None, None, "01", "True")],
        products=[offer],
    )
    catch_up = partial(
        products.stream_tier_changes,
        spark,
        data_dir,
        f"{tmp_path}/out",
        f"{tmp_path}/landing",
    )
    for number, (kind, listed) in enumerate(
        [("delete", [("ann", "Gold", "Bronze")]), ("upsert", [])]
    ):
        update = (number, feed_timestamp(number), feed_timestamp(number), kind, *offer)
        write_parquet(
            tmp_path / f"landing/product_updates.parquet/{number}.parquet",
            "product_updates",
            [update],
        )
        assert_rows_equal(catch_up(), listed)


def test_running_stream_cuts_a_backlog_into_bounded_batches(spark, tmp_path):
    for number, powers in enumerate([(1000, 200), (100, 50)]):
        offer = ("001", "ann", "01", number + 1, *powers, 1)
        write_parquet(
            tmp_path / f"products.parquet/{number}.parquet", "products", [offer]
        )
    job = products.CurrentTiersJob(spark, f"{tmp_path}/out")
    with spark_settings(spark, {MAX_BYTES_PER_BATCH: "1"}):
        query = job.start(
            TableStreams(spark, str(tmp_path)).products(),
            processingTime="100 milliseconds",
        )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        batch.numInputRows for batch in query.recentProgress if batch.numInputRows
    ] == [1, 1]
    assert_rows_equal(job.rows(), [("ann", "Gold", "Bronze", "Silver", "Gold")])


def test_batch_of_repeats_writes_no_tiers(spark, tmp_path):
    silver = [("001", name, "01", 1, 100, 50, 1) for name in ("ann", "bob", "cy")]
    for number, offers in enumerate(
        [silver, silver, [*silver, ("001", "bob", "01", 1, 1000, 200, 1)]]
    ):
        write_parquet(
            tmp_path / f"products.parquet/{number}.parquet", "products", offers
        )
        products.stream_customer_tiers(spark, str(tmp_path), f"{tmp_path}/out")
    upserts = sorted(tmp_path.glob("out/current_tiers/tiers/upserts/batch-*"))
    assert [spark.read.parquet(str(batch)).count() for batch in upserts] == [3, 0, 1]


@pytest.mark.parametrize(
    "job",
    [
        products.stream_tier_changes,
        customers.stream_county_coverage,
        customers.stream_tract_totals,
        first_offers.stream_first_offer_after_move,
    ],
    ids=lambda job: job.__name__,
)
def test_batch_of_one_customer_reads_a_small_part_of_what_is_stored(
    spark, tmp_path, monkeypatch, job
):
    n_customers, followed = 5_000, STREAMS[job][1]
    homes = [
        (str(number), None, None, "010010001001000", "True")
        for number in range(n_customers)
    ]
    offers = [
        ("001", str(number), "01", 1, 1000, 200, 1) for number in range(n_customers)
    ]
    rows = {
        "customer_locations": homes,
        "products": offers,
        "base_counties": [],
        "base_tracts": [],
    }
    for feed, changed in (("location_updates", homes), ("product_updates", offers)):
        rows[feed] = [
            (number, feed_timestamp(1), feed_timestamp(1), "upsert", *row)
            for number, row in enumerate(changed)
        ]
    for name in rows:
        write_parquet(tmp_path / f"{name}.parquet/0.parquet", name, rows[name])
    with spark_settings(spark, {"parquet.page.row.count.limit": "100"}):
        job(spark, str(tmp_path), f"{tmp_path}/out")

    scanned = []

    def counting(stored, buckets):
        scanned.append(count_scanned_rows(lookups.within(stored, buckets)))
        return lookups.within(stored, buckets)

    for module in (batches, customers, products):
        monkeypatch.setattr(module, "within", counting)
    for name in followed:
        write_parquet(tmp_path / f"{name}.parquet/1.parquet", name, rows[name][:1])
    job(spark, str(tmp_path), f"{tmp_path}/out")
    assert 0 < sum(scanned) < n_customers / 5
