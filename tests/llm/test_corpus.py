"""Tests for the helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import ascii_lower, documents, split_on_whitespace
from tests.support import assert_rows_equal, physical_plan
from tierscope.llm import corpus
from tierscope.llm.arrow_texts import slice_by_bytes, split_words
from tierscope.sources.literals import create_local_dataframe


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAzZ É😀\0\t\n\x1c\xa0", max_size=12), max_size=12),
    st.integers(1, 40),
)
def test_slices_cover_each_text_once_and_tokenize_correctly(texts, slice_bytes):
    column, actual = pa.array(texts, pa.string()), []
    for row_slice in slice_by_bytes(column, slice_bytes):
        assert (
            len(texts[row_slice]) == 1
            or len("".join(texts[row_slice]).encode()) <= slice_bytes
        )
        words = split_words(column[row_slice])
        decoded = [
            word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
        ]
        actual += [
            decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
    assert actual == [split_on_whitespace(ascii_lower(text)) for text in texts]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("most_ids", "is_broadcast"), [(2, True), (1, False)])
def test_filter_by_ids_broadcasts_only_within_threshold(
    spark, monkeypatch, most_ids, is_broadcast
):
    monkeypatch.setattr(corpus, "_MOST_BROADCAST_IDS", most_ids)
    docs = documents(spark, "abc", [1, 2, None])
    ids = create_local_dataframe(spark, [(2,), (None,)], "doc_id bigint")
    unmatched = corpus.filter_by_ids(docs, ids, "left_anti")
    assert ("BroadcastHashJoin" in physical_plan(unmatched)) == is_broadcast
    assert_rows_equal(unmatched.select("text"), [("a",)])
    assert_rows_equal(
        corpus.filter_by_ids(docs, ids, "left_semi").select("text"), [("b",), ("c",)]
    )


def test_bounded_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    samples = [
        corpus.bounded_sample(
            spark.range(0, 5_000, 1, n_partitions), "id", 30
        ).collect()
        for n_partitions in (1, 7)
    ]
    assert len(samples[0]) == 30 and samples[0] == samples[1]
