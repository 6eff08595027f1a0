"""Detect and redact PII by classifying candidate spans with gradient-boosted trees.

Loose patterns generate overlapping candidate spans, which boosted trees score on format and context features.
Scores are calibrated on held-out lines, and a threshold per PII kind selects the spans to redact. Well-formed
email addresses, IP addresses, card numbers and phone numbers are redacted regardless of the model score.
Detection runs within each partition and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from tierscope.llm.arrow_texts import map_text_batches
from tierscope.llm.boosting import BoostedTrees, fit_boosted_trees
from tierscope.llm.corpus import bounded_sample, pack_documents, unpack_with_text
from tierscope.llm.pii_spans import (
    PREFILTER_PATTERN,
    PII_KINDS,
    Span,
    find_candidate_spans,
    extract_span_features,
    prefilter_lines,
    find_strict_spans,
)

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, strict: boolean>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "strict": pa.bool_(),
        }
    )
)

_CANDIDATE_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class PiiDetector:
    """Calibrated boosted trees and the minimum probability to select a candidate of each of the ``PII_KINDS``."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]

    def find(self, texts: Sequence[str]) -> list[dict[Span, bool]]:
        """Return the sorted PII spans of each text, mapping each span to whether it is a strict match."""
        lines = [
            (text_index, offset, line, find_candidate_spans(line))
            for text_index, text in enumerate(texts)
            for offset, line in prefilter_lines(text)
        ]
        probabilities = self._probabilities(
            extract_span_features(line, span)
            for *_, line, spans in lines
            for span in spans
        )
        spans_by_text = [{} for _ in texts]
        for text_index, offset, line, candidates in lines:
            strict_spans = find_strict_spans(line)
            scored = zip(candidates, islice(probabilities, len(candidates)))
            accepted = {
                span: probability
                for span, probability in scored
                if probability >= self.thresholds[span.kind]
            }
            strict_flags = dict.fromkeys(
                _select_additional_spans(accepted, strict_spans, len(line)), False
            ) | dict.fromkeys(strict_spans, True)
            for span in sorted(strict_flags):
                spans_by_text[text_index][
                    Span(offset + span.start, span.kind, offset + span.end)
                ] = strict_flags[span]
        return spans_by_text

    def _probabilities(self, features: Iterator[list[float]]) -> Iterator[float]:
        while batch := list(islice(features, _CANDIDATE_BATCH_SIZE)):
            yield from self.trees.probabilities(np.array(batch, np.float64))


def train_detector(
    labelled_df: DataFrame,
    precision: float = 0.97,
    max_lines: int = 20_000,
    max_line_chars: int = 2000,
) -> PiiDetector:
    """Train a detector on lines of ``text`` fully annotated with ``spans`` (``kind``, ``start`` and ``end``).

    A candidate is a positive example if it exactly matches a labelled span. Three quarters of the lines are
    used to train the trees. The rest are held out for calibration and for choosing each kind's threshold: the
    lowest value, starting at 0.5, at which the fraction of selected candidates inside labelled spans reaches
    ``precision``.

    Args:
        max_lines: Maximum number of lines in the training sample, selected by a hash of the text.
        max_line_chars: Maximum length of a sampled line. Together with ``max_lines``, this bounds training memory.
    """
    eligible_df = labelled_df.select("text", "spans").filter(
        length("text") <= max_line_chars
    )
    features, annotations_by_span = [], []
    for line_index, (line, spans) in enumerate(
        bounded_sample(eligible_df, "text", max_lines).collect()
    ):
        true_spans = {
            Span(span["start"], PII_KINDS.index(span["kind"]), span["end"])
            for span in spans or ()
        }
        for span in find_candidate_spans(line):
            features.append(extract_span_features(line, span))
            is_pii = any(
                true_span.start <= span.start and span.end <= true_span.end
                for true_span in true_spans
            )
            annotations_by_span.append(
                (span.kind, span in true_spans, is_pii, line_index % 4)
            )
    if (
        len(
            {
                is_exact_match
                for _, is_exact_match, _, fold in annotations_by_span
                if fold
            }
        )
        < 2
    ):
        raise ValueError(
            "training needs lines with personal data and lines that only look like it"
        )
    feature_matrix, (kinds, labels, pii_flags, folds) = (
        np.array(features, np.float64),
        np.array(annotations_by_span).T,
    )
    held_out = folds == 0
    trees = fit_boosted_trees(feature_matrix[~held_out], labels[~held_out]).calibrated(
        feature_matrix[held_out], labels[held_out]
    )
    kind_masks = (held_out & (kinds == kind) for kind in range(len(PII_KINDS)))
    thresholds = (
        _select_threshold(
            trees.probabilities(feature_matrix[mask]), pii_flags[mask], precision
        )
        for mask in kind_masks
    )
    return PiiDetector(trees, tuple(thresholds))


def find_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return the ``doc_id`` and the PII ``spans`` found in the full text of each row of ``docs``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``strict`` flag for
    strict pattern matches. Spans are sorted by start, then in ``PII_KINDS`` order. Overlapping candidates are
    resolved by highest probability, then greatest length, then earliest start. Null and empty texts have no
    spans, and duplicate rows are preserved.
    """
    return docs.select(
        "doc_id",
        map_text_batches(
            lambda: partial(_extract_slice_spans, detector), _SPANS_SCHEMA
        ).alias("spans"),
    )


def redact_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return all rows of ``docs`` with each PII span replaced by a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Rows without spans are unchanged.
    """
    redacted = map_text_batches(lambda: partial(_redact_slice, detector), "string")
    return unpack_with_text(
        pack_documents(docs, redacted.alias("redacted")), col("redacted")
    )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold, starting at 0.5, that reaches the target precision.

    Returns 0.5 if there are no candidates, and infinity (selecting nothing) if no threshold is precise enough.
    """
    for threshold in (0.5, *np.unique(probabilities[probabilities > 0.5])):
        selected = labels[probabilities >= threshold]
        if selected.sum() >= precision * len(selected):
            return float(threshold)
    return np.inf


def _select_additional_spans(
    scores: dict[Span, float], strict_spans: Iterable[Span], line_length: int
) -> Iterator[Span]:
    """Greedily select non-overlapping candidates by score, omitting those fully covered by strict spans."""
    selected_mask, strict_mask = np.zeros((2, line_length), bool)
    for start, _, end in strict_spans:
        strict_mask[start:end] = True
    for span in sorted(
        scores, key=lambda span: (-scores[span], span.start - span.end, span)
    ):
        if not selected_mask[span.start : span.end].any():
            selected_mask[span.start : span.end] = True
            if not strict_mask[span.start : span.end].all():
                yield span


def _detect_in_slice(
    detector: PiiDetector, texts: pa.Array
) -> Iterator[tuple[int, str, dict[Span, bool]]]:
    """Return the row index, text and spans of each text that matches the prefilter."""
    row_indices = np.flatnonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    matched_texts = texts.take(row_indices).to_pylist()
    return zip(row_indices, matched_texts, detector.find(matched_texts))


def _extract_slice_spans(detector: PiiDetector, texts: pa.Array) -> pa.Array:
    spans_by_text = [[] for _ in range(len(texts))]
    for row_index, _, spans in _detect_in_slice(detector, texts):
        spans_by_text[row_index] = [
            (PII_KINDS[kind], start, end, is_strict)
            for (start, kind, end), is_strict in spans.items()
        ]
    return pa.array(spans_by_text, _SPANS_ARROW_TYPE)


def _redact_slice(detector: PiiDetector, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with null for texts that need no redaction."""
    redacted = [None] * len(texts)
    for row_index, text, spans in _detect_in_slice(detector, texts):
        parts, cursor = [], 0
        for start, kind, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"<{PII_KINDS[kind].upper()}>"]
            cursor = max(cursor, end)
        if parts:
            redacted[row_index] = "".join(parts) + text[cursor:]
    return pa.array(redacted, pa.string())
