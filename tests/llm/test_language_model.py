"""Tests for the Bloom filter's one-sided error and for language model scores against exact n-gram counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    column_by_id,
    documents,
    generate_text,
    with_clashing_columns,
    split_on_whitespace,
)
from tests.support import assert_rows_equal
from tierscope.llm.bloom import BLOCK_BYTES, FilterConfig, LogFrequencyFilter
from tierscope.llm.jobs import language_model_scores
from tierscope.llm.language_model import (
    SmoothingConfig,
    score_texts,
    train_language_model,
)


def tokenize(text):
    return [*split_on_whitespace(ascii_lower(text)), " "]


def ngrams_by_position(text, order):
    """Return the n-grams ending at each token, shortest first."""
    padded = [" ", *tokenize(text)]
    return [
        [tuple(padded[end - n : end]) for n in range(1, min(order, end) + 1)]
        for end in range(2, len(padded) + 1)
    ]


def exact_scores(train_texts, texts, order, smoothing=SmoothingConfig()):
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in ngrams_by_position(text, order)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
    for text in texts:
        n_known = base_score = score = 0
        for unigram, *higher_order_ngrams in (
            positions := ngrams_by_position(text, order)
        ):
            prob = (counts[unigram] + 0.1) / total
            n_known = n_known + (counts[unigram] > 0)
            base_score = base_score + math.log10(prob)
            for ngram in higher_order_ngrams:
                if context_count := counts[ngram[:-1]]:
                    weight = (
                        smoothing.most_trust
                        * context_count
                        / (context_count + smoothing.half_trust_count)
                    )
                    prob = weight * counts[ngram] / context_count + (1 - weight) * prob
            score += math.log10(prob)
        yield len(positions), n_known, base_score, score


def test_filter_never_underestimates_and_rarely_overestimates_quantized_counts():
    rng = np.random.default_rng(0)
    filter_config = FilterConfig()
    keys, absent_keys = rng.integers(2**64, size=(2, 20_000), dtype=np.uint64)
    counts = np.minimum(rng.zipf(1.5, len(keys)), 10**12)
    bits = filter_config.build_shard(keys, counts)
    bloom_filter = LogFrequencyFilter(filter_config, bits)
    estimated_levels, true_levels = (
        np.searchsorted(filter_config.ladder(), values, side="right")
        for values in (bloom_filter.counts(keys), counts)
    )
    assert (estimated_levels >= true_levels).all()
    assert (estimated_levels > true_levels).mean() < 0.02 and (
        bloom_filter.counts(absent_keys) > 0
    ).mean() < 0.02


def test_probe_reads_one_block_and_all_blocks_are_used():
    keys = np.random.default_rng(1).integers(2**64, size=5_000, dtype=np.uint64)
    blocks = np.stack(
        list(FilterConfig().places(keys, 3, np.uint64(10), np.uint64(50)))
    ) // (8 * BLOCK_BYTES)
    assert (blocks == blocks[0]).all()
    assert set(blocks[0]) == set(range(10, 60))


@pytest.mark.parametrize(("order", "broadcast_bytes"), [(1, 2**30), (3, 2**30), (3, 0)])
def test_scores_approximate_exact_scores_with_and_without_broadcast(
    spark, order, broadcast_bytes
):
    rng = Random(0)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(rng.choices("a A b c d é".split(), k=rng.randrange(30)))
            for _ in range(100)
        ),
    ]
    texts = [*train_texts, "unseen a b", generate_text(0, 20_000)]
    high_precision_config = FilterConfig(base=1.01, bits_per_entry=40, n_hashes=10)
    model = train_language_model(
        documents(spark, train_texts),
        order,
        high_precision_config,
        shard_text_bytes=100,
    )
    scored = score_texts(
        with_clashing_columns(documents(spark, texts)),
        model,
        broadcast_bytes=broadcast_bytes,
    )
    expected = exact_scores(train_texts, texts, order)
    for row, (n_tokens, n_known, base_score, score) in zip(
        scored.orderBy("doc_id").collect(), expected, strict=True
    ):
        assert row[1:] == (
            n_tokens,
            n_known,
            pytest.approx(base_score),
            pytest.approx(score, abs=0.005 * n_tokens),
        )


def test_word_order_seen_in_training_scores_higher(spark):
    phrase = generate_text(0, 24).split()
    model = train_language_model(documents(spark, [" ".join(phrase)] * 500))
    docs = documents(spark, [" ".join(phrase[5:]), " ".join(reversed(phrase[5:]))])
    in_order, in_reverse = score_texts(docs, model).orderBy("doc_id").collect()
    assert in_order.base_score == pytest.approx(in_reverse.base_score)
    assert in_order.score > in_order.base_score > in_reverse.score


def test_handles_empty_inputs_and_duplicate_rows(spark):
    docs = documents(spark, ["a b", "a b", None], [1, 1, None])
    empty_model = train_language_model(docs.limit(0))
    assert_rows_equal(
        score_texts(docs, empty_model),
        [(1, 3, 0, 0.0, 0.0)] * 2 + [(None, 1, 0, 0.0, 0.0)],
    )
    assert score_texts(docs.limit(0), empty_model).isEmpty()


def test_baseline_scores_are_exact_on_sample_data(spark, sample_dir):
    texts = column_by_id(sample_dir, "documents", "text")
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts}
    train_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    train_tokens = sum(len(tokenize(text)) for text in train_texts)
    expected = [
        (doc_id, held_out[doc_id], n_tokens, n_known, train_tokens, base_score)
        for doc_id, (n_tokens, n_known, base_score, _) in zip(
            texts, exact_scores(train_texts, texts.values(), 1)
        )
    ]
    assert_rows_equal(language_model_scores(spark, sample_dir).drop("score"), expected)


def test_model_outperforms_baseline_on_held_out_documents(spark, large_sample_dir):
    held_out = language_model_scores(spark, large_sample_dir).filter("held_out")
    base_score, score = held_out.groupBy().sum("base_score", "score").first()
    assert base_score < score < 0
