"""Tests that sketch- and sample-based estimates stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import sql_rows
from tierscope.analytics import estimates
from tierscope.sql_parts import ADEQUATE, report


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customer_counts_are_within_tolerance(spark, data_dir):
    ids_by_area = defaultdict(list)
    for customer_id, block in sql_rows(
        data_dir, f"SELECT customer_id, block_geoid FROM products WHERE {ADEQUATE}"
    ):
        if customer_id is not None and block is not None:
            for area in (
                ("Counties", block[:5]),
                ("States", block[:2]),
                ("Nation", "All"),
            ):
                ids_by_area[area].append(customer_id)

    actual = estimates.approx_reached_customers(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*area, len(ids)) for area, ids in ids_by_area.items()
    )
    for row in actual:
        assert row.approx_customers == pytest.approx(
            len(set(ids_by_area[row[:2]])), rel=0.04, abs=2
        )


def test_approx_quantile_rank_error_is_within_one_percentile(spark, data_dir):
    sorted_powers_sql = " UNION ALL ".join(
        f"""SELECT left(block_geoid, 2), product_model, '{kind}', list_sort(list(product_{kind}_power))
            FROM products WHERE product_{kind}_power IS NOT NULL GROUP BY ALL"""
        for kind in ("max", "min")
    )
    powers = {row[:3]: row[3] for row in sql_rows(data_dir, sorted_powers_sql)}

    actual = estimates.approx_power_quantiles(spark, data_dir).collect()
    assert Counter(row[:4] for row in actual) == {
        (*group, pct): 1 for group in powers for pct in (10, 25, 50, 75, 90)
    }
    for row in actual:
        values = powers[row[:3]]
        lower_rank = bisect_left(values, row.approx_power)
        upper_rank = bisect_right(values, row.approx_power)
        assert row.value_count == len(values) and lower_rank < upper_rank
        assert 100 * lower_rank <= (row.pct + 1) * len(values) and 100 * upper_rank >= (
            row.pct - 1
        ) * len(values)


def test_dominant_keys_include_all_heavy_hitters_and_no_rare_keys(spark, data_dir):
    rows = sql_rows(
        data_dir, f"SELECT {', '.join(estimates.KEY_COLUMNS)} FROM products"
    )
    exact_counts = Counter(
        key
        for row in rows
        for key in zip(estimates.KEY_COLUMNS, row)
        if key[1] is not None
    )

    actual = estimates.approx_dominant_keys(spark, data_dir).collect()
    reported_keys = {row[:2] for row in actual}
    assert len(reported_keys) == len(actual)
    assert reported_keys >= {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    }
    for row in actual:
        assert (
            abs(row.approx_rows - exact_counts[row[:2]])
            <= 0.005 * len(rows)
            <= exact_counts[row[:2]]
        )


def test_preview_is_within_tolerance_for_large_states_and_exact_for_small_states(
    spark, data_dir
):
    exact_counts = {
        geoid: counts
        for geoid, *counts in sql_rows(data_dir, report("base_states", 2))
        if counts[0]
    }

    actual = estimates.sampled_coverage_preview(spark, data_dir).collect()
    assert sorted(row.geoid for row in actual) == sorted(exact_counts)
    for geoid, total, sample_size, *shares in actual:
        expected_total, *tier_counts = exact_counts[geoid]
        assert (total, sample_size) == (expected_total, min(expected_total, 1_000))
        assert shares == pytest.approx(
            [n / total for n in tier_counts], abs=0.08 if sample_size < total else 1e-12
        )
        assert sum(shares) == pytest.approx(1)
