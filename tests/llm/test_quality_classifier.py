"""Tests for CRF marginals against brute-force enumeration, and for accuracy on held-out documents."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tierscope.llm.crf import forward_backward
from tierscope.llm.jobs import quality_scores
from tierscope.llm.quality_classifier import score_quality, train_line_model
from tierscope.sources.literals import create_local_dataframe


def make_junk_text(text):
    """Simulate low-quality text by uppercasing it and adding exclamation marks."""
    return text.upper().replace(" ", "!! ")


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(n, 60) if n % 2 else make_junk_text(generate_text(n, 60))
        for n in range(80)
    ]
    label_rows = [
        *((n, n % 2) for n in range(80)),
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    return train_line_model(
        with_clashing_columns(documents(spark, texts)),
        labels(spark, label_rows),
        max_documents=60,
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 7, 2, 5])
    scores = 3 * rng.normal(size=lengths.sum())
    transitions = rng.normal(size=(2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for chain in np.split(scores, np.cumsum(lengths)[:-1]):
        label_sequences = np.array(list(product([0, 1], repeat=len(chain))))
        weights = np.exp(
            label_sequences @ chain
            + transitions[label_sequences[:, :-1], label_sequences[:, 1:]].sum(axis=1)
        )
        marginals.extend(weights @ label_sequences / weights.sum())
        log_partition += np.log(weights.sum())
        for states, weight in zip(label_sequences, weights / weights.sum()):
            np.add.at(transition_counts, (states[:-1], states[1:]), weight)
    for actual, expected in zip(
        forward_backward(scores, transitions, lengths),
        (marginals, transition_counts, log_partition),
    ):
        assert actual == pytest.approx(expected)


def test_mixed_document_score_matches_fraction_of_good_text(spark, model):
    good_text = generate_text(100, 180)
    junk_text = make_junk_text(generate_text(101, 120))
    row = score_quality(documents(spark, [f"{good_text}\n{junk_text}"]), model).first()
    assert min(row.line_scores[:14]) > 0.9 and max(row.line_scores[16:]) < 0.1
    assert row.score == pytest.approx(
        len(good_text) / len(good_text + junk_text), abs=0.05
    )


def test_edge_case_duplicate_and_long_texts_are_scored_independently(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000, line_words=8)]
    docs = with_clashing_columns(documents(spark, texts + texts[::-1])).coalesce(1)
    scores = [row.score for row in score_quality(docs, model).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores == pytest.approx(scores[::-1]) and scores[0] == pytest.approx(
        scores[1]
    )
    assert score_quality(docs.limit(0), model).isEmpty()


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, ["some text", None], [None, 1])
    assert [
        row.score
        for row in score_quality(
            docs, train_line_model(docs, labels(spark, []))
        ).collect()
    ] == [0.5, 0.5]


def test_accuracy_on_held_out_documents(spark, large_sample_dir):
    true_labels = column_by_id(large_sample_dir, "labels", "quality")
    held_out = quality_scores(spark, large_sample_dir).filter("held_out").collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in held_out
                    if true_labels.get(row.doc_id) == quality
                ]
            )
            > 0.95
        )
