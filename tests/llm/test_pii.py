"""Tests for strict PII formats against reference regexes, and for the detector on unseen text.

All addresses, numbers and keys in this file are synthetic test data.
"""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal
from tierscope.llm.jobs import personal_data_report
from tierscope.llm.pii import find_personal_data, redact_personal_data, train_detector
from tierscope.llm.pii_examples import generate_synthetic_examples
from tierscope.llm.pii_spans import PII_KINDS

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@@..._-+ ()\n😀0٣",
    "b.c",
    "0001",
    "255",
    "256",
    "1.2.",
    "4111 1111",
    "000000",
    "+49",
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
        return 12 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(
        generate_synthetic_examples(
            documents(spark, [generate_text(n, 30) for n in range(50)])
        )
    )


@settings(deadline=None, database=None, max_examples=400)
@given(text=st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_strict_spans_match_reference_regexes(detector, text):
    for sample in (text, f"a@b.c_d@e.f{text}"):
        (spans,) = detector.find([sample])
        strict_spans = [
            (PII_KINDS[kind], start, end)
            for (start, kind, end), is_strict in spans.items()
            if is_strict
        ]
        assert strict_spans == reference_pii_spans(sample)


def test_precision_and_recall_on_unseen_examples(spark, detector):
    examples = generate_synthetic_examples(
        documents(spark, [generate_text(n, 30) for n in range(50, 99)]), 1500, seed=1
    ).collect()
    labeled_spans = {
        (idx, *span) for idx, row in enumerate(examples) for span in row.spans
    }
    predictions = detector.find([row.text for row in examples])
    is_strict_by_span = {
        (idx, PII_KINDS[kind], start, end): is_strict
        for idx, example_spans in enumerate(predictions)
        for (start, kind, end), is_strict in example_spans.items()
    }
    # Strict spans are kept regardless of the model's prediction, even if a non-PII number happens to pass validation.
    model_spans = {
        span for span, is_strict in is_strict_by_span.items() if not is_strict
    }
    assert len(is_strict_by_span.keys() & labeled_spans) > 0.97 * len(labeled_spans)
    assert len(model_spans & labeled_spans) > 0.97 * len(model_spans)


def test_redaction_uses_context_and_leaves_clean_rows_unchanged(spark, detector):
    key = "3f786850e387550fdab836ed7e6dc881de23001b"
    redacted = {
        "😀 write to jane [at] example [dot] org today": "😀 write to <EMAIL> today",
        "first line\nsend it to jürgen.12@mail4.example.com now": "first line\nsend it to <EMAIL> now",
        "please call (415) 555-0132 or +44 20 7946 0958.": "please call <PHONE> or <PHONE>.",
        "paid with 4111 1111 1111 1112 from 192.0.2.1": "paid with <CARD> from <IP>",
        f'token = "{key}"': 'token = "<SECRET>"',
    }
    clean = [
        *EDGE_CASE_TEXTS,
        f"see commit {key}",
        "order no. 4111111111111112",
        "on 2021-03-14 it cost $1234567.89",
    ]
    texts = [*redacted, *clean] * 2
    docs = with_clashing_columns(documents(spark, texts, [None] * len(texts)))
    result = redact_personal_data(docs, detector)
    assert result.dtypes == docs.dtypes
    expected = [redacted.get(text, text) for text in texts]
    assert_rows_equal(
        result.select("text", "n_chars"),
        [(text, None if text is None else len(text)) for text in expected],
    )


def test_detects_pii_after_long_repetitive_text_in_linear_time(spark, detector):
    texts = [
        f"{fragment * 100_000} x a@b.co"
        for fragment in ("a", "1", "a.", "+1", "a@", "f:")
    ]
    rows = find_personal_data(documents(spark, texts), detector).collect()
    assert [tuple(row.spans[-1]) for row in rows] == [
        ("email", len(text) - 6, len(text), True) for text in texts
    ]


def test_training_accepts_empty_corpus_but_requires_labeled_examples(spark):
    empty_docs = documents(spark, [])
    assert find_personal_data(
        empty_docs, train_detector(generate_synthetic_examples(empty_docs, 500))
    ).isEmpty()
    with pytest.raises(ValueError, match="training needs"):
        train_detector(generate_synthetic_examples(empty_docs, 0))


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    texts = column_by_id(sample_dir, "documents", "text")
    rows = personal_data_report(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
