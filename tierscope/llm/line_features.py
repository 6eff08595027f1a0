"""Language-independent quality features for each line of text and its adjacent lines."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierscope.llm.arrow_texts import (
    TokenizedTexts,
    extended,
    lengths_to_offsets,
    lengths_to_parent_indices,
    split_words,
    to_utf8_buffer,
)

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:",
    "!?",
    "|",
    "#*$%&<>{}[]=_~^\\",
)
_SENTENCE_ENDS = list(b".?\"'")
_SHORT_WORD_BYTES = 3

# Seven character-class ratios, six word-level and three line-level features, for a line and both adjacent lines.
N_FEATURES = 3 * (len(_CHARACTER_CLASSES) + 6 + 3)


@dataclass(frozen=True)
class LineFeatures:
    """Flattened lines of a batch of texts: line counts (``per_text``), line lengths (``chars``) and ``features``."""

    per_text: np.ndarray
    chars: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute the features of each line.

    An empty text has one line. A missing previous or next line is padded with the line's own features.
    """
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_counts = line_lists.value_lengths().to_numpy().astype(np.int64)
    text_indices = lengths_to_parent_indices(line_counts)
    char_counts = pc.utf8_length(lines).to_numpy()
    data, offsets = to_utf8_buffer(lines)
    words = split_words(lines)

    ends_sentence = np.zeros(len(lines))
    has_words = words.counts() > 0
    last_bytes = np.frombuffer(data, np.uint8)[
        words.ends[words.bounds[1:][has_words] - 1] - 1
    ]
    ends_sentence[has_words] = np.isin(last_bytes, _SENTENCE_ENDS)
    is_duplicate = _is_duplicated(
        text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )
    features = np.column_stack(
        [
            _character_class_ratios(data, offsets),
            *_word_features(words, text_indices),
            np.log1p(char_counts),
            ends_sentence,
            is_duplicate,
        ]
    )

    text_offsets = lengths_to_offsets(line_counts)
    line_indices = np.arange(len(lines))
    prev_indices = np.maximum(line_indices - 1, text_offsets[text_indices])
    next_indices = np.minimum(line_indices + 1, text_offsets[text_indices + 1] - 1)
    return LineFeatures(
        line_counts,
        char_counts,
        np.hstack([features, features[prev_indices], features[next_indices]]),
    )


def _character_class_ratios(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each line's bytes in each character class."""
    byte_to_class = bytearray(256)
    for class_id, chars in enumerate(_CHARACTER_CLASSES, 1):
        for byte in chars.encode():
            byte_to_class[byte] = class_id
    line_lengths = np.diff(offsets)
    n_classes = len(_CHARACTER_CLASSES) + 1
    bin_indices = np.repeat(np.arange(len(line_lengths)) * n_classes, line_lengths)
    bin_indices += np.frombuffer(data.translate(byte_to_class), np.uint8)
    return (
        np.bincount(bin_indices, minlength=len(line_lengths) * n_classes).reshape(
            -1, n_classes
        )[:, 1:]
        / np.maximum(line_lengths, 1)[:, None]
    )


def _word_features(words: TokenizedTexts, line_to_text: np.ndarray) -> list[np.ndarray]:
    """Return per-line means of word length features and of repetition features within the line and the text."""
    word_to_line = words.owners()
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    word_to_text = line_to_text[word_to_line]
    positions = np.arange(len(hashes)) - words.bounds[word_to_line]
    trigrams = reduce(
        extended,
        [
            word_to_text.astype(np.uint64),
            np.roll(hashes, 2),
            np.roll(hashes, 1),
            hashes,
        ],
    )
    ends_duplicate_trigram = np.zeros(len(hashes), bool)
    ends_duplicate_trigram[positions >= 2] = _is_duplicated(trigrams[positions >= 2])
    features = (
        np.log(word_lengths),
        word_lengths == 1,
        word_lengths <= _SHORT_WORD_BYTES,
        (positions >= 1) & (hashes == np.roll(hashes, 1)),
        (positions >= 2) & (hashes == np.roll(hashes, 2)),
        ends_duplicate_trigram,
    )
    n_words = np.maximum(words.counts(), 1)
    return [
        np.bincount(word_to_line, feature, len(n_words)) / n_words
        for feature in features
    ]


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
