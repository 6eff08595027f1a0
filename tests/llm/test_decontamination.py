"""Tests for the FM-index and benchmark search, compared against a brute-force scan."""

from __future__ import annotations

import hashlib
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    column_by_id,
    documents,
    generate_text,
    sliding_windows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, physical_plan
from tierscope.llm.decontamination import decontaminate, find_benchmark_passages
from tierscope.llm.fm_index import FMIndex
from tierscope.llm.jobs import contamination_report
from tierscope.sources.literals import create_local_dataframe


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def reference_benchmark_matches(text, items, width=13):
    """Return the word count, the positions of matched words, and the IDs of the matching benchmark items."""

    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        length = min(width, len(item_words := tokenize(item_text)))
        item_windows = set(sliding_windows(item_words, length)) if length else ()
        for start, window in enumerate(sliding_windows(words, length)):
            if window in item_windows:
                hit_positions.update(range(start, start + length))
                item_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=5),
)
def test_fm_index_matches_brute_force_search(sequence, phrase):
    index = FMIndex(np.array(sequence, np.int64), sample_rate=5)
    symbols = np.array([symbol if symbol in sequence else -1 for symbol in phrase])
    (start,), (count,) = index.search(
        symbols, np.array([len(phrase)]), np.array([len(phrase)])
    )
    expected = [
        pos
        for pos in range(len(sequence))
        if sequence[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 100, "block_bytes": 60}],
    ids=["one block", "many blocks"],
)
def test_hits_match_reference_regardless_of_shard_and_block_size(spark, sizes):
    rng = Random(1)

    def generate_random_text(word_limit):
        return "".join(
            rng.choice("aAbéÉ7") + rng.choice(" ,\n_")
            for _ in range(rng.randrange(word_limit))
        )

    items = [
        *((n, generate_random_text(12)) for n in range(5, 16)),
        (9, "b b"),
        (20, "b b"),
        (None, "x"),
        (21, None),
        (22, "--"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(60) for _ in range(80)),
        "b " * 20_000,
        "b",
        "b",
    ]
    docs = with_clashing_columns(documents(spark, texts))
    rows = find_benchmark_passages(
        docs, benchmark(spark, items), window_words=4, **sizes
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        hit_positions = [pos for start, end in row.spans for pos in range(start, end)]
        assert (
            row.n_words,
            set(hit_positions),
            row.item_ids,
        ) == reference_benchmark_matches(texts[row.doc_id], items, width=4)
        assert row.n_hit == len(hit_positions) == len(set(hit_positions))


def test_drops_documents_at_threshold_and_strips_passages_below_it(spark):
    at_threshold, below_threshold = (
        f"{'né ' * n_words}Two Words! End" for n_words in (37, 38)
    )
    docs = with_clashing_columns(
        documents(
            spark,
            [at_threshold, below_threshold, None, "ok", "ok"],
            [0, 1, 2, None, None],
        )
    )
    cleaned = decontaminate(docs, benchmark(spark, [(1, "two words")]))
    assert cleaned.dtypes == docs.dtypes
    assert physical_plan(cleaned).count(") ArrowEvalPython") == 1
    remaining_text = f"{'né ' * 38}! End"
    expected = [
        (1, remaining_text, len(remaining_text)),
        (2, None, None),
        (None, "ok", 2),
        (None, "ok", 2),
    ]
    assert_rows_equal(cleaned.select("doc_id", "text", "n_chars"), expected)


def test_handles_empty_inputs(spark):
    docs = documents(spark, [generate_text(0, 20)])
    items = benchmark(spark, [(1, generate_text(0, 20))])
    assert_rows_equal(
        find_benchmark_passages(docs, items.limit(0)), [(0, 20, 0, [], [])]
    )
    assert find_benchmark_passages(docs.limit(0), items).isEmpty()


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    items = list(column_by_id(sample_dir, "benchmark", "text").items())
    expected = []
    for doc_id, text in column_by_id(sample_dir, "documents", "text").items():
        n_words, hit_positions, item_ids = reference_benchmark_matches(text, items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions) and 20 * len(hit_positions) >= n_words,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(contamination_report(spark, sample_dir), expected)
