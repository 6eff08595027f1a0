"""Tests that the schedule keeps each source within one block of its target share and assigns unique positions."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal
from tierscope.llm.jobs import mixture_schedule
from tierscope.llm.mixing import (
    earliest_deadline_first,
    mix_sources,
    mix_tempered,
    tempered_weights,
)
from tierscope.session import spark_settings
from tierscope.sources.literals import create_local_dataframe


def make_docs_by_source(spark, sizes):
    return create_local_dataframe(
        spark, enumerate(Counter(sizes).elements()), "doc_id bigint, source string"
    )


def max_deviation(schedule, weights):
    slot_counts = Counter()
    total_weight = sum(weights.values())
    max_error = 0
    for n_slots, source in enumerate(schedule, 1):
        slot_counts[source] += 1
        max_error = max(
            max_error,
            *(
                abs(slot_counts[name] - Fraction(n_slots * weights[name], total_weight))
                for name in weights
            ),
        )
    return max_error


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_each_source_stays_within_one_block_of_target_share(quotas):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(earliest_deadline_first(quotas))
        for slot in slots
    }
    assert (
        max_deviation(
            [source_by_slot[slot] for slot in range(sum(quotas))],
            dict(enumerate(quotas)),
        )
        < 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_mixture_follows_weights_until_a_source_is_exhausted(spark):
    weights = {"web": 7, "books": 2, None: 1}
    docs = make_docs_by_source(
        spark, {"web": 900, "books": 60, None: 90, "unweighted": 5}
    )
    rows = mix_sources(docs, weights, block_size=3).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1055))
    assert {row.source for row in rows if row.slot is None} == {"unweighted"}
    assert all(
        row.release <= row.slot < row.deadline for row in rows if row.slot is not None
    )
    mixture = sorted(
        (row for row in rows if row.in_mixture), key=lambda row: row.position
    )
    assert [row.position for row in mixture] == list(range(len(mixture)))
    assert max_deviation([row.source for row in mixture[::3]], weights) < 1
    assert sum(row.source == "books" for row in mixture) == 60
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert_rows_equal(mix_sources(docs.repartition(3), weights, block_size=3), rows)


def test_small_source_is_repeated_up_to_epoch_limit(spark):
    mixed = mix_sources(
        make_docs_by_source(spark, {"a": 100, "b": 4}),
        {"a": 0.5, "b": 0.5},
        block_size=1,
        epochs=3,
    )
    counts = mixed.filter("in_mixture").groupBy("source", "epoch").count()
    assert_rows_equal(counts, [("a", 0, 13), ("b", 0, 4), ("b", 1, 4), ("b", 2, 4)])


def test_weights_can_apply_to_token_counts(spark):
    docs = make_docs_by_source(spark, {"long": 30, "short": 400}).selectExpr(
        "*", "if(source = 'long', 25, NULL) AS n_tokens"
    )
    mixture = mix_sources(
        docs, {"long": 3, "short": 1}, n_slots=40, block_size=10, size_column="n_tokens"
    )
    assert_rows_equal(
        mixture.filter("in_mixture").groupBy("source").count(),
        [("long", 300 // 25), ("short", 100)],
    )


def test_tempering_downsamples_only_the_large_source(spark):
    mixture = mix_tempered(
        make_docs_by_source(spark, {"hot": 400, "a": 49, "b": 49, "c": 1, None: 1})
    ).filter("in_mixture")
    assert_rows_equal(
        mixture.groupBy("source").count(),
        [("hot", 200), ("a", 49), ("b", 49), ("c", 1), (None, 1)],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10**11), min_size=1, max_size=20))
def test_tempering_allocates_enough_slots_for_small_sources_at_any_scale(sizes):
    weights, n_slots = tempered_weights(
        dict(enumerate(sizes)), exponent=0.5, block_size=4
    )
    n_periods, remainder = divmod(n_slots, period := sum(weights.values()))
    assert period <= 2**17 and not remainder
    small_sources = [
        source for source, size in enumerate(sizes) if size * len(sizes) <= sum(sizes)
    ]
    assert all(
        0 <= 4 * n_periods * weights[source] - sizes[source] < 4 * n_periods
        for source in small_sources
    )


def test_small_sources_are_fully_retained_across_multiple_periods(spark):
    source_expr = "CASE WHEN id < 4 THEN 'tiny' WHEN id < 11 THEN 'small' ELSE 'hot' END AS source"
    mixture = mix_tempered(
        spark.range(330_000).selectExpr("id AS doc_id", source_expr), block_size=1
    ).filter("in_mixture")
    assert_rows_equal(
        mixture.filter("source != 'hot'").groupBy("source").count(),
        [("tiny", 4), ("small", 7)],
    )


def test_target_shares_match_decimal_weights_exactly(spark):
    weights = {"web": 0.7, "books": 0.2, "code": 0.1, "unweighted": 0.0}
    mixed = mix_sources(make_docs_by_source(spark, dict.fromkeys(weights, 1)), weights)
    assert dict(mixed.select("source", "target_share").collect()) == weights


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    rows = [(1, "a"), (1, "a"), (None, "a")]
    docs = with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, source string")
    )
    mixed = mix_tempered(docs)
    assert_rows_equal(
        mixed.select("position", "slot", "rank"),
        [(position, 0, "other") for position in range(3)],
    )
    assert mix_tempered(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="none negative"):
        mix_sources(docs, {"a": -1})


def test_every_sample_document_has_a_unique_position(spark, sample_dir):
    rows = mixture_schedule(spark, sample_dir).collect()
    n_docs = spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert (
        len({row.doc_id for row in rows})
        == len({row.position for row in rows})
        == len(rows)
        == n_docs
    )
