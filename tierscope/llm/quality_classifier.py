"""Score documents by the fraction of their text in high-quality lines, using a conditional random field (CRF)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col

from tierscope.llm.arrow_texts import (
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    map_text_batches,
    lengths_to_parent_indices,
    to_struct_array,
)
from tierscope.llm.corpus import bounded_sample, hash_to_uniform
from tierscope.llm.crf import LinearChainCRF, fit_crf
from tierscope.llm.line_features import N_FEATURES, extract_line_features


def train_line_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_lines: int = 24
) -> LinearChainCRF:
    """Train the CRF on documents with a ``quality`` of 0 or 1 in ``labels``, using only their text.

    Lines inherit their document's label. Documents are concatenated in pairs, so the model also sees
    quality transitions within a sequence. Other label values and nulls are ignored, as are ids with
    conflicting labels. If there are no labelled documents, the model predicts 0.5 for every line.

    Args:
        max_documents: Maximum number of documents in the training sample, selected by a hash of the id.
        max_lines: Maximum number of lines taken from the middle of each sampled document. Together with
            ``max_documents``, this bounds training memory. Scoring uses all lines.
    """
    valid_labels_df = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_df = broadcast(bounded_sample(valid_labels_df, "doc_id", max_documents))
    features = map_text_batches(
        lambda: partial(_extract_training_features, max_lines), "array<float>"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sample_df, "doc_id")
        .select(
            hash_to_uniform("doc_id").alias("draw"),
            col("quality").cast("int"),
            features.alias("features"),
        )
        .orderBy("draw", "features")
        .limit(max_documents)
        .toArrow()
    )
    feature_lists = examples["features"].combine_chunks()
    line_counts = (
        feature_lists.value_lengths().to_numpy().astype(np.int64) // N_FEATURES
    )
    return fit_crf(
        features=feature_lists.flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
        .astype(np.float64),
        labels=np.repeat(examples["quality"].to_numpy(), line_counts),
        lengths=np.add.reduceat(line_counts, np.arange(0, len(line_counts), 2)),
    )


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return the ``doc_id``, a quality ``score`` from 0 to 1 and the ``line_scores`` for each row of ``docs``.

    A line's score is its marginal probability of being high quality. The document score is the mean line
    score, weighted by line length including the newline. Null and empty texts are scored as a single empty
    line. Duplicate rows are preserved, and identical texts get identical scores.
    """
    scores = map_text_batches(
        lambda: partial(_score_slice, model),
        "struct<score: double, line_scores: array<float>>",
    )
    return docs.select("doc_id", scores.alias("scores")).select("doc_id", "scores.*")


def _extract_training_features(max_lines: int, texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    sample_sizes = np.minimum(lines.per_text, max_lines)
    line_indices = expand_ranges(
        lengths_to_offsets(lines.per_text)[:-1] + (lines.per_text - sample_sizes) // 2,
        sample_sizes,
    )
    return to_list_array(
        lines.features[line_indices].astype(np.float32).ravel(),
        lengths_to_parent_indices(sample_sizes * N_FEATURES),
        len(texts),
    )


def _score_slice(model: LinearChainCRF, texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    line_scores = model.marginals(lines.features, lines.per_text)
    parent_indices = lengths_to_parent_indices(lines.per_text)
    weights = lines.chars + 1
    return to_struct_array(
        score=np.bincount(parent_indices, line_scores * weights)
        / np.bincount(parent_indices, weights),
        line_scores=to_list_array(
            line_scores.astype(np.float32), parent_indices, len(texts)
        ),
    )
