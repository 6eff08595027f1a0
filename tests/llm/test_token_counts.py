"""Chunked token counts match the counts from encoding each text in full."""

from __future__ import annotations

import os
from functools import cache, partial
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal
from tierscope.llm.encoders import ENCODERS_BY_SUFFIX
from tierscope.llm.jobs import token_count_report
from tierscope.llm.token_counts import TokenCounter, count_tokens

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

# Fragments whose tokenization depends on the surrounding text.
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "'",
    "'ll",
    "l",
    "s",
    "the",
    "aaaa",
    "12",
    "!?",
    "😀",
    "漢",
    "e\u0301",
    "<|",
]
SPECIAL_STRINGS = ["<|endoftext|>", "</s>", "\u2581"]
TRICKY_TEXTS = st.lists(
    st.sampled_from(FRAGMENTS + SPECIAL_STRINGS), min_size=40, max_size=200
).map("".join)


def tokenizer_file(name=BYTE_LEVEL):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def plain_encoder(name):
    if name == PIECES:
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    return partial(
        Tokenizer.from_file(tokenizer_file(name)).encode, add_special_tokens=False
    )


@cache
def counter(name):
    path = Path(tokenizer_file(name))
    return TokenCounter(
        ENCODERS_BY_SUFFIX[path.suffix](path.read_bytes()),
        chunk_chars=17,
        overlap_chars=5,
    )


def reference_token_count(text, name=BYTE_LEVEL):
    return len(plain_encoder(name)(text or ""))


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, PIECES])
@settings(deadline=None, database=None, max_examples=200)
@given(text=TRICKY_TEXTS)
def test_chunk_boundaries_do_not_change_token_count(name, text):
    assert counter(name).count_in_chunks(text)[0] == reference_token_count(text, name)
    assert counter(name).count_short(pa.array([text, "", text])).tolist() == [
        n := reference_token_count(text, name),
        0,
        n,
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, PIECES])
def test_long_texts_are_spliced_and_overlap_widens_when_no_boundary_is_found(
    spark, name
):
    texts = [
        generate_text(0, 30_000),
        f"{generate_text(1, 1200)} {'ab' * 3000} {generate_text(2, 3000)}",
        "z" * 30_000,
        " " * 20_000,
    ]
    rows = (
        count_tokens(documents(spark, texts), tokenizer_file(name))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_tokens for row in rows] == [
        reference_token_count(text, name) for text in texts
    ]
    assert [(row.n_splices > 0, row.n_widenings > 0) for row in rows] == [
        (1, 0),
        (1, 1),
        (0, 1),
        (0, 1),
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, PIECES])
def test_handles_edge_cases_duplicates_and_empty_input(spark, name):
    texts = EDGE_CASE_TEXTS * 2
    ids = [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    docs_df = with_clashing_columns(documents(spark, texts, ids))
    expected = [
        (doc_id, len((text or "").encode()), reference_token_count(text, name), 0, 0)
        for doc_id, text in zip(ids, texts)
    ]
    assert_rows_equal(count_tokens(docs_df, tokenizer_file(name)), expected)
    assert count_tokens(docs_df.limit(0), tokenizer_file(name)).isEmpty()


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="ends in .json or .model"):
        count_tokens(documents(spark, []), "ranks.tiktoken")


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    texts = column_by_id(sample_dir, "documents", "text")
    expected = [
        (doc_id, len(text.encode()), n := reference_token_count(text), n > 1024)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        token_count_report(spark, sample_dir).drop("n_splices", "n_widenings"), expected
    )
