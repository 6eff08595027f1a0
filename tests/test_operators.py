"""Tests comparing operators with brute-force results, using thresholds low enough to cover every hot-key code path."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import groupby, product

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_matches_sql, assert_rows_equal, physical_plan
from tierscope import Tables
from tierscope.analytics import market_sql
from tierscope.analytics.cover_plans import plan_greedy_cover
from tierscope.analytics.footprints import compute_footprints
from tierscope.operators.nearest import with_nearest_site
from tierscope.operators.pairs import pair_join
from tierscope.operators.regions import label_regions
from tierscope.operators.skew import balanced_join, sample_frequencies
from tierscope.operators.timelines import collapse_runs, backward_fill
from tierscope.session import spark_settings
from tierscope.sources.literals import create_local_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 <> 0 THEN id END AS key"
    return spark.range(0, 3_000, numPartitions=16).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    return create_local_dataframe(
        spark,
        [(0, "hot"), (0, "again"), (1, "cold"), (None, "null")],
        "key int, label string",
    )


@pytest.mark.parametrize("nulls_equal", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_balanced_join_matches_standard_join(skewed, lookup, how, nulls_equal):
    join_condition = (
        skewed.key.eqNullSafe(lookup.key) if nulls_equal else skewed.key == lookup.key
    )
    expected_df = skewed.join(lookup, join_condition, how).drop(lookup.key)
    assert_rows_equal(
        balanced_join(skewed, lookup, "key", how, nulls_equal), expected_df.collect()
    )


def test_balanced_join_distributes_hot_key_across_partitions(spark, skewed, lookup):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = balanced_join(skewed, lookup.filter("label <> 'again'"), "key")
        rows_per_partition = Counter(
            joined_df.select(spark_partition_id(), "label").collect()
        )
    assert max(rows_per_partition.values()) < 3_000 / 5


def test_balanced_join_prefilters_large_table_with_broadcast_semi_join(spark, lookup):
    large_df = spark.range(100_000).selectExpr("id AS key", "-id AS opposite")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined_df = balanced_join(lookup, large_df, "key")
        assert "BroadcastHashJoin LeftSemi" in physical_plan(joined_df)
        assert_rows_equal(
            joined_df,
            [(0, "hot", 0), (0, "again", 0), (1, "cold", -1), (None, "null", None)],
        )


def haversine_m(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        [math.radians(float(coord)) for coord in point] for point in (point_a, point_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize(
    "rows_per_task", [60, 50_000], ids=["crowded cubes", "one task per cube"]
)
def test_nearest_site_matches_brute_force_search(spark, rows_per_task):
    rng = random.Random(1)

    def sample_points(size, stddev):
        return [
            (f"{40.7 + rng.gauss(0, stddev):.6f}", f"{-77 + rng.gauss(0, stddev):.6f}")
            for _ in range(size)
        ]

    points = (
        sample_points(300, 0.003)
        + sample_points(100, 0.1)
        + [("10", "179.9999"), ("89.999", "0")]
        + [("40.7", "-77")] * 100
    )
    sites = [
        (site, *point) for site, point in enumerate(rng.sample(points, len(points)))
    ]
    rows = (
        sample_points(200, 0.005)
        + sample_points(200, 0.1)
        + [("10", "-179.9999"), ("89.999", "180"), ("-5", "5")]
        + points[-3:]
    )

    actual = with_nearest_site(
        create_local_dataframe(spark, rows, "latitude string, longitude string"),
        create_local_dataframe(
            spark, sites, "site int, latitude string, longitude string"
        ),
        within_m=1_000,
        rows_per_task=rows_per_task,
    ).collect()
    assert sorted(row[:2] for row in actual) == sorted(rows)
    for row in actual:
        distance, site = min(
            (haversine_m(row[:2], point), site) for site, *point in sites
        )
        assert row[2:] == (
            (site, pytest.approx(distance, abs=1e-6))
            if distance <= 1_000
            else (None, None)
        )


def test_region_labels_match_flood_fill_across_all_tile_sizes(spark):
    rng = random.Random(2)
    random_cells = {
        (y, x)
        for y, x in product(range(-20, 20), range(240, 280))
        if rng.random() < 0.35
    }
    zigzag_cells = {(100 + x % 2, x) for x in range(-4_500, 4_500)}
    cells = (
        random_cells
        | zigzag_cells
        | {(-9_000, -18_000), (9_000, 18_000), (-9_000, 18_000), (-8_999, -18_000)}
    )

    region_by_cell = {}
    for seed_cell in sorted(cells):
        frontier = [seed_cell]
        while frontier:
            y, x = cell = frontier.pop()
            if cell in cells and cell not in region_by_cell:
                region_by_cell[cell] = seed_cell
                frontier += product((y - 1, y, y + 1), (x - 1, x, x + 1))
    labelled_df = label_regions(
        create_local_dataframe(spark, cells, "cell_y int, cell_x int")
    )
    assert_rows_equal(
        labelled_df, [(*cell, *region) for cell, region in region_by_cell.items()]
    )


@pytest.fixture
def events():
    """Return ordered (key, moment, value) rows with one hot key whose runs span multiple slices."""
    rng = random.Random(3)
    hot_values = [
        value
        for length in (1, 150, 2, 1, 120, 3, 1)
        for value in [rng.choice("ab")] * length + [None] * length
    ]
    values = {
        "hot": [*hot_values, "z", "z"],
        **{f"key {key}": rng.choices(["a", "b", None], k=6) for key in range(9)},
    }
    return [(key, ts, value) for key in values for ts, value in enumerate(values[key])]


def test_collapse_runs_merges_runs_across_slices(spark, events):
    last_ts_by_key = {key: ts for key, ts, _ in events}
    runs = [
        list(run)
        for (_, value), run in groupby(events, lambda event: event[::2])
        if value
    ]
    expected = [
        (*run[0], run[-1][1] + 1 if run[-1][1] < last_ts_by_key[run[0][0]] else None)
        for run in runs
    ]
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        events_df = create_local_dataframe(
            spark, events[::-1], "key string, moment int, value string"
        )
        assert_rows_equal(
            collapse_runs(events_df, "key", ["moment"], "value"), expected
        )


def test_backward_fill_propagates_values_across_slices(spark, events):
    expected = [
        (
            key,
            ts,
            next(
                (
                    value
                    for other_key, _, value in events[i:]
                    if other_key == key and value
                ),
                None,
            ),
        )
        for i, (key, ts, _) in enumerate(events)
    ]
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        events_df = create_local_dataframe(
            spark, events[::-1], "key string, moment int, value string"
        )
        assert_rows_equal(
            backward_fill(events_df, "key", ["moment"], "value"), expected
        )


def test_pair_join_distributes_many_hot_keys_across_partitions(spark):
    homes_df = spark.range(4_000).selectExpr(
        "CASE WHEN id < 3000 THEN id % 100 ELSE id END AS key", "id AS home"
    )
    offers_df = spark.range(3_500).selectExpr(
        "CASE WHEN id < 1000 THEN id % 100 ELSE id END AS key", "id AS offer"
    )
    pairs = (
        pair_join(homes_df, offers_df, "key", pairs_per_piece=50)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_rows_equal(
        [pair[:3] for pair in pairs], homes_df.join(offers_df, "key").collect()
    )
    partitions_per_key = Counter(
        key for key, _ in {(pair.key, pair.task) for pair in pairs}
    )
    assert sum(partitions_per_key[key] > 1 for key in range(100)) > 90


def test_key_frequency_sample_is_cached_across_joins(skewed, lookup):
    sample_frequencies.cache_clear()
    for how in ("left", "left_anti"):
        balanced_join(skewed, lookup, "key", how)
    assert sample_frequencies.cache_info().misses == 1


@pytest.mark.parametrize(
    "pairs_per_piece", [1, 50], ids=["many ids", "the bulk account"]
)
def test_footprints_are_independent_of_hot_key_split_threshold(
    spark, odd_dir, pairs_per_piece
):
    tables = Tables(spark, odd_dir)
    footprints_df = compute_footprints(
        tables.customers(), tables.products(), pairs_per_piece
    )
    assert_matches_sql(footprints_df, odd_dir, market_sql.BUSINESS_FOOTPRINTS_SQL)


def test_cover_plan_is_independent_of_bundle_size(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    plan_df = plan_greedy_cover(tables.customers(), tables.products(), bundle_size=2)
    assert_matches_sql(plan_df, odd_dir, market_sql.COVER_PLAN_SQL)
