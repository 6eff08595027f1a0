"""Find and remove benchmark passages using one FM-index per shard of the training texts.

Documents are never shuffled. Each task indexes its texts one shard at a time, runs a backward search
for every benchmark window, locates the occurrences and merges them into spans. The benchmark is
broadcast in blocks of bounded size, and each additional block requires another pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    lit,
    sort_array,
)

from tierscope.llm.arrow_texts import (
    ASCII_NON_ALPHANUMERIC,
    SLICE_BYTES,
    TokenizedTexts,
    expand_ranges,
    to_list_array,
    map_text_batches,
    lengths_to_parent_indices,
    split_words,
    to_struct_array,
    to_utf8_buffer,
)
from tierscope.llm.corpus import (
    pack_documents,
    text_digest,
    unpack_with_text,
    sanitize_text,
)
from tierscope.llm.fm_index import FMIndex
from tierscope.operators.skew import balanced_join
from tierscope.storage.workspace import materialize

WINDOW_WORDS = 13
BLOCK_BYTES = 8 * 2**20

_SPANS_SCHEMA = "array<struct<first_word: bigint, end_word: bigint>>"
_MATCHES_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, spans: {_SPANS_SCHEMA}, item_ids: array<string>, rest: string>"

# Symbol 1 terminates each text in a shard so matches cannot cross text boundaries. Word symbols start at 2.
_TEXT_END, _FIRST_WORD = 1, 2


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the word spans in each row of ``docs`` that match a benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.

    Null and empty texts have no words in either input. Duplicate documents each produce a row, and
    duplicate items count once. Items with a null id still match but are not listed. An empty benchmark
    matches nothing. A text longer than ``shard_bytes`` gets its own shard.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit``, the merged ``spans`` as zero-based word indices, and the sorted
        ``item_ids`` as strings.
    """
    matches = _search_all_blocks(
        docs.select("doc_id", "text"), benchmark, window_words, shard_bytes, block_bytes
    )
    return matches.select("doc.doc_id", "n_words", "n_hit", "spans", "item_ids")


def is_contaminated(min_percent: int = 5) -> Column:
    """Flag rows from ``find_benchmark_passages`` with matches covering at least ``min_percent``% of their words."""
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words"))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_percent: int = 5,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the remaining ones.

    Rows without a match are returned unchanged, including null texts, empty texts and duplicates.
    """
    matches = _search_all_blocks(
        docs, benchmark, window_words, shard_bytes, block_bytes
    )
    return unpack_with_text(matches.filter(~is_contaminated(min_percent)), col("rest"))


def _search_all_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Return packed documents with their matches. Only hits are materialized between passes, keyed by text digest."""
    packed_docs = pack_documents(docs, "text", text_digest().alias("digest"))
    rows = packed_docs.withColumns({"spans": lit(None), "earlier_ids": lit(None)})
    matches = None
    for block in _iter_benchmark_blocks(benchmark, block_bytes):
        if matches is not None:
            hits = matches.filter(col("n_hit") > 0).select(
                "digest", "spans", col("item_ids").alias("earlier_ids")
            )
            rows = balanced_join(
                packed_docs, materialize(hits.distinct(), "benchmark-hits"), "digest"
            )
        block_matches = _find_block_matches(
            docs.sparkSession.sparkContext.broadcast(block), window_words, shard_bytes
        )
        item_ids = array_union(coalesce("earlier_ids", "item_ids"), "item_ids")
        matches = (
            rows.select("doc", "digest", "earlier_ids", block_matches.alias("found"))
            .select("doc", "digest", "earlier_ids", "found.*")
            .withColumn("item_ids", sort_array(array_compact(item_ids)))
        )
    return matches


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield one or more blocks of items with up to ``block_bytes`` of text. Oversized items get their own block."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).filter(col("text") != "")
    block, buffered_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        item_bytes = len(text.encode())
        if block and buffered_bytes + item_bytes > block_bytes:
            yield block
            block, buffered_bytes = [], 0
        block.append((item_id, text))
        buffered_bytes += item_bytes
    yield block


def _find_block_matches(
    block: Broadcast, window_words: int, shard_bytes: int
) -> Column:
    def build_searcher():
        return partial(_search_shard, _WindowIndex(block.value, window_words))

    return map_text_batches(
        build_searcher,
        _MATCHES_SCHEMA,
        coalesce("spans", array().cast(_SPANS_SCHEMA)),
        slice_bytes=shard_bytes,
    )


class _WindowIndex:
    """The windows of a benchmark block, stored as item indices, lengths and end offsets into the block's words."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int) -> None:
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        self.words = split_words(
            pa.array([text for _, text in items], pa.string()), ASCII_NON_ALPHANUMERIC
        )
        word_counts = self.words.counts()
        lengths = np.minimum(word_counts, window_words)
        windows_per_item = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        self.items = lengths_to_parent_indices(windows_per_item)
        self.lengths = lengths[self.items]
        self.ends = expand_ranges(self.words.bounds[:-1] + lengths, windows_per_item)

    def symbols_in(self, shard: TokenizedTexts) -> np.ndarray:
        """Map the block's words to the shard's symbols, using -1 for out-of-vocabulary words."""
        codes = pc.index_in(self.words.vocabulary, value_set=shard.vocabulary)
        return pc.add(codes, _FIRST_WORD).fill_null(-1).to_numpy()[self.words.codes]


def _search_shard(
    windows: _WindowIndex, texts: pa.Array, earlier_spans: pa.Array
) -> pa.Array:
    words = split_words(texts, ASCII_NON_ALPHANUMERIC)
    word_to_text = words.owners()
    starts, ends, (matched_texts, matched_items) = _find_occurrences(windows, words)

    text_starts = words.bounds[earlier_spans.value_parent_indices().to_numpy()]
    earlier_starts, earlier_ends = (
        field.to_numpy() + text_starts for field in earlier_spans.flatten().flatten()
    )
    starts, ends = _merge_spans(
        np.append(starts, earlier_starts), np.append(ends, earlier_ends), word_to_text
    )

    span_to_text = word_to_text[starts]
    spans = to_struct_array(
        first_word=starts - words.bounds[span_to_text],
        end_word=ends - words.bounds[span_to_text],
    )
    return to_struct_array(
        n_words=words.counts(),
        n_hit=np.bincount(span_to_text, ends - starts, len(texts)).astype(np.int64),
        spans=to_list_array(spans, span_to_text, len(texts)),
        item_ids=to_list_array(
            windows.item_ids.take(matched_items), matched_texts, len(texts)
        ),
        rest=_remove_spans(
            texts, span_to_text, words.starts[starts], words.ends[ends - 1]
        ),
    )


def _find_occurrences(
    windows: _WindowIndex, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end word indices of every occurrence in a shard, and the distinct (text, item) pairs."""
    index = FMIndex(np.insert(words.codes + _FIRST_WORD, words.bounds[1:], _TEXT_END))
    first_rows, counts = index.search(
        windows.symbols_in(words), windows.ends, windows.lengths
    )

    # Identical windows share index rows. Deduplicate them so each phrase is located once across all items.
    matches = np.stack([first_rows, counts, windows.lengths, windows.items])[
        :, counts > 0
    ]
    matches = np.unique(matches, axis=1)
    phrases, first_match, n_matches = np.unique(
        matches[:3], axis=1, return_index=True, return_counts=True
    )
    first_rows, counts, lengths = phrases
    positions = index.locate(expand_ranges(first_rows, counts))
    phrase_indices = lengths_to_parent_indices(counts)
    text_indices = (
        np.searchsorted(
            words.bounds + np.arange(len(words.bounds)), positions, side="right"
        )
        - 1
    )
    starts = positions - text_indices
    ends = starts + lengths[phrase_indices]

    text_indices, phrase_indices = np.unique(
        np.stack([text_indices, phrase_indices]), axis=1
    )
    item_indices = matches[
        3, expand_ranges(first_match[phrase_indices], n_matches[phrase_indices])
    ]
    return (
        starts,
        ends,
        np.unique(
            np.stack(
                [np.repeat(text_indices, n_matches[phrase_indices]), item_indices]
            ),
            axis=1,
        ),
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, word_to_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort word spans and merge overlapping or adjacent spans within the same text."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = (starts[1:] > ends[:-1]) | (
        word_to_text[starts[1:]] != word_to_text[starts[:-1]]
    )
    return np.append(starts[:1], starts[1:][is_new_span]), np.append(
        ends[:-1][is_new_span], ends[-1:]
    )


def _remove_spans(
    texts: pa.Array, span_to_text: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the given byte ranges from each text, returning null for texts with nothing to remove."""
    data, offsets = to_utf8_buffer(texts)
    cleaned_texts = [None] * len(texts)
    for text_index, first_span, n_spans in zip(
        *np.unique(span_to_text, return_index=True, return_counts=True)
    ):
        span_slice = slice(first_span, first_span + n_spans)
        retained_ranges = zip(
            [offsets[text_index], *ends[span_slice]],
            [*starts[span_slice], offsets[text_index + 1]],
        )
        cleaned_texts[text_index] = b"".join(
            data[start:end] for start, end in retained_ranges
        ).decode()
    return pa.array(cleaned_texts, pa.string())
