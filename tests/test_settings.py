"""Tests for up-front configuration validation and built-in domain definitions."""

from __future__ import annotations

import pytest

from tierscope import Folders, Outputs, RunConfig, Standard, Standards
from tierscope.domain import (
    BLOCK_GROUPS,
    STANDARDS,
    level_named,
    model_scope,
    state_scope,
    tier_rank,
)
from tierscope.sources.states import US_STATES

FOLDERS = Folders.under("root")


@pytest.mark.parametrize("state", [6, "6", "06"])
def test_state_code_is_zero_padded(state):
    config = RunConfig(FOLDERS, product_version="p4", state=state)
    assert (
        config.report_csv(BLOCK_GROUPS)
        == "root/output/p4/CustomerProductp4Block Groups06.csv"
    )
    assert config.staged_products() == "root/staging/productp4.parquet"


@pytest.mark.parametrize("state", ["all", "DC", "", "11 OR TRUE", "110", -1, None])
def test_rejects_invalid_state_scopes(state):
    with pytest.raises(ValueError, match="state scope"):
        state_scope(state)


@pytest.mark.parametrize(
    ("attempt", "message"),
    [
        (lambda: STANDARDS.named("Silver"), "no limits of its own"),
        (lambda: STANDARDS.named("Platinum"), "unknown quality level"),
        (lambda: Standards(gold=Standard(1000, 10)), "must include the Bronze one"),
        (lambda: model_scope(3), "unknown product model"),
        (lambda: level_named("Cities"), "unknown geography level"),
        (lambda: tier_rank("gold"), "unknown tier"),
        (lambda: Outputs(csv=False), "at least one"),
        (lambda: RunConfig(FOLDERS, product_version="../p3"), "part of file names"),
        (lambda: RunConfig(FOLDERS, levels=()), "at least one level"),
    ],
)
def test_rejects_invalid_settings(attempt, message):
    with pytest.raises(ValueError, match=message):
        attempt()


def test_model_scope_accepts_letter_or_code():
    assert [model_scope(model).code for model in ("A", "B", "C", 4, "4", "All")] == [
        1,
        2,
        4,
        4,
        4,
        None,
    ]


def test_state_table_has_no_duplicates():
    assert [len(set(column)) for column in zip(*US_STATES)] == [56, 56, 56]
