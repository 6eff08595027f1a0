"""Tests for the physical plan properties that determine how the core queries perform at scale."""

from __future__ import annotations

import re

import pytest

from tests.support import physical_plan
from tierscope.plans.extracts import state_product_extract
from tierscope.plans.rollups import coverage_rollup

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_coverage_rollup_uses_one_pruned_scan_per_table_and_one_join(spark, odd_dir):
    plan = physical_plan(coverage_rollup(spark, odd_dir))
    assert [
        re.findall(r"(\w+):", fields)
        for fields in re.findall("ReadSchema: struct<(.*)>", plan)
    ] == [
        ["customer_id", "geoid", "customer_flag"],
        [
            "customer_id",
            "product_model",
            "product_max_power",
            "product_min_power",
            "product_tier",
        ],
    ]
    assert len(re.findall(r"^\(\d+\) \w+Join", plan, re.MULTILINE)) == 1
    for pushed_filter in (
        "EqualTo(customer_flag,True)",
        "EqualTo(product_tier,1)",
        "OrEqual(product_min_power,50)",
    ):
        assert pushed_filter in plan


def test_state_filter_is_pushed_down_to_scan(spark, odd_dir):
    assert "StringStartsWith(block_geoid,11)" in physical_plan(
        state_product_extract(spark, odd_dir)
    )
