"""Exact token counting for texts of any length, using overlap resynchronisation.

A tokenizer needs a few hundred bytes of memory per token, so long texts are encoded in overlapping
chunks. Tokens at either end of a chunk may be wrong, so chunks are spliced at a boundary where both
are known to be correct. This relies on three properties:

* The model encodes each *pre-token* (a word, a number, a run of punctuation or spaces) independently.
* Pre-tokens are matched left to right without lookbehind, so two scans that share one boundary
  share all later ones.
* Truncating a text changes only its last two pre-tokens, plus those of any special token it splits.

A pre-token boundary found in both chunks, far enough from their edges, is therefore a boundary of the
full text: the left chunk is correct before it and the right chunk after it. If the overlap contains no
such boundary, it is doubled until it does or the text ends.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tierscope.llm.arrow_texts import (
    lengths_to_offsets,
    map_text_batches,
    to_struct_array,
    to_utf8_buffer,
)
from tierscope.llm.corpus import sanitize_text
from tierscope.llm.encoders import ENCODERS_BY_SUFFIX, Encoder

# Size limit for the broadcast tokenizer file. The largest public vocabularies are about half this size.
_MAX_DEFINITION_BYTES = 64 * 2**20

_UNSTABLE_PRE_TOKENS = 2
_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_CHARS = 40
_ENCODE_BATCH_SIZE = 64


def count_tokens(
    docs_df: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 8192,
    overlap_chars: int = 128,
) -> DataFrame:
    """Count the tokens in the full text of each row of ``docs_df``.

    No BOS or EOS token is added, and no truncation or padding is applied. Special tokens in the text
    follow the tokenizer's default handling. Null and empty texts have zero bytes and zero tokens.
    Duplicate rows are preserved.

    Args:
        tokenizer_file: Path on the submitting machine to a ``tokenizers`` ``.json`` file or a SentencePiece
            BPE ``.model`` file. It is broadcast to the executors.
        chunk_chars: Chunk size in characters. Longer texts are encoded in chunks.
        overlap_chars: Initial overlap between adjacent chunks, in characters.

    Returns:
        ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``n_splices`` and ``n_widenings`` (overlap doublings).
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps must have at least one character")
    path = Path(tokenizer_file)
    if path.suffix not in ENCODERS_BY_SUFFIX:
        raise ValueError(
            f"a tokenizer file ends in {' or '.join(ENCODERS_BY_SUFFIX)}, unlike {path.name}"
        )
    if path.stat().st_size > _MAX_DEFINITION_BYTES:
        raise ValueError(f"{tokenizer_file} is too large for a tokenizer")
    load_encoder = ENCODERS_BY_SUFFIX[path.suffix]
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(path.read_bytes())

    def make_batch_counter():
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return partial(
            _count_slice,
            TokenCounter(load_encoder(tokenizer_bc.value), chunk_chars, overlap_chars),
        )

    counts = map_text_batches(
        make_batch_counter,
        "struct<n_tokens: bigint, n_splices: bigint, n_widenings: bigint>",
    )
    n_bytes = octet_length(sanitize_text()).cast("bigint").alias("n_bytes")
    return docs_df.select("doc_id", n_bytes, counts.alias("counted")).select(
        "doc_id", "n_bytes", "counted.*"
    )


class _Chunk:
    """The encoding of ``text[start:end]``, with positions relative to the start of the full text."""

    def __init__(self, encoder: Encoder, text: str, start: int, end: int) -> None:
        self.start, self.end = start, min(end, len(text))
        self.encoding = encoder.encode(text[start:end])
        self.ids = self.encoding.ids

    def boundaries(self, min_position: int, max_position: int) -> dict[int, int]:
        """Map each pre-token start in ``[min_position, max_position]`` to the number of tokens before it."""
        index_by_position = {}
        token_index = bisect_left(
            range(len(self.ids)), min_position, key=self._position
        )
        while (
            token_index < len(self.ids)
            and (position := self._position(token_index)) <= max_position
        ):
            if token_index and self.encoding.begins_pre_token(token_index):
                index_by_position.setdefault(position, token_index)
            token_index += 1
        return index_by_position

    def _position(self, token_index: int) -> int:
        return self.start + self.encoding.offset(token_index)


class TokenCounter:
    """Token counter that passes ``encoder`` at most one chunk of a text, plus its overlap, at a time."""

    def __init__(self, encoder: Encoder, chunk_chars: int, overlap_chars: int) -> None:
        self._encoder = encoder
        self._piece_counts: dict[str, int] = {}
        self._overlap_chars = overlap_chars
        self.chunk_chars = chunk_chars

    def count_in_chunks(self, text: str) -> tuple[int, int, int]:
        """Encode ``text`` in chunks and return the number of tokens, splices and overlap widenings."""
        n_tokens = n_splices = n_widenings = 0
        left = self._chunk(text, 0, self._overlap_chars)
        start_index = 0
        while left.end < len(text):
            overlap = self._overlap_chars
            right = self._chunk(text, left.end - overlap, overlap)
            while (splice := self._splice(left, right)) is None:
                overlap = 2 * overlap
                n_widenings = n_widenings + 1
                left = _Chunk(self._encoder, text, left.start, right.start + overlap)
                if left.end == len(text):
                    return (
                        n_tokens + len(left.ids) - start_index,
                        n_splices,
                        n_widenings,
                    )
                right = self._chunk(text, right.start, overlap)
            n_tokens = n_tokens + splice[0] - start_index
            n_splices = n_splices + 1
            left, start_index = right, splice[1]
        return n_tokens + len(left.ids) - start_index, n_splices, n_widenings

    def count_short(self, texts: pa.Array) -> np.ndarray:
        """Return token counts for texts that each fit in a single chunk.

        If the encoder always starts a pre-token at a space following a visible character, the texts are
        split at those spaces and each distinct piece is encoded only once.
        """
        if not self._encoder.splits_at_spaces:
            return np.array(self._lengths(texts.to_pylist()), np.int64)
        data, offsets = to_utf8_buffer(texts)
        codes = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(codes) + 1, bool)
        is_boundary[1:-1] = (
            (codes[1:] == ord(" "))
            & (codes[:-1] >= ord("!"))
            & (codes[:-1] <= ord("~"))
        )
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(piece_offsets) - 1, buffers
        ).dictionary_encode()
        tokens_per_piece = self._remembered_lengths(pieces.dictionary.to_numpy(False))[
            pieces.indices.to_numpy()
        ]
        return np.diff(
            lengths_to_offsets(tokens_per_piece)[
                np.searchsorted(piece_offsets, offsets)
            ]
        )

    def _chunk(self, text: str, start: int, overlap: int) -> _Chunk:
        return _Chunk(self._encoder, text, start, start + self.chunk_chars + overlap)

    def _splice(self, left: _Chunk, right: _Chunk) -> tuple[int, int] | None:
        """Return each chunk's token index at a stable shared boundary, or None if the overlap has none.

        As a final check, both chunks must have identical tokens from that boundary to the last stable one.
        """
        min_position = right.start + self._encoder.clearance
        max_position = left.end - self._encoder.clearance
        left_bounds = left.boundaries(min_position, max_position)
        right_bounds = right.boundaries(min_position, max_position)
        common = [
            position
            for position in list(left_bounds)[:-_UNSTABLE_PRE_TOKENS]
            if position in right_bounds
        ]
        for position in common[:-1]:
            left_index = left_bounds[position]
            right_index = right_bounds[position]
            if (
                left.ids[left_index : left_bounds[common[-1]]]
                == right.ids[right_index : right_bounds[common[-1]]]
            ):
                return left_index, right_index
        return None

    def _remembered_lengths(self, pieces: np.ndarray) -> np.ndarray:
        cache = self._piece_counts
        if len(cache) > _MAX_CACHED_PIECES:
            cache.clear()
        lengths = np.fromiter((cache.get(piece, -1) for piece in pieces), np.int64)
        new_pieces = pieces[lengths < 0].tolist()
        lengths[lengths < 0] = new_lengths = self._lengths(new_pieces)
        cache.update(
            pair
            for pair in zip(new_pieces, new_lengths)
            if len(pair[0]) <= _MAX_CACHED_PIECE_CHARS
        )
        return lengths

    def _lengths(self, texts: list[str]) -> list[int]:
        batches = (
            texts[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        return [length for batch in batches for length in self._encoder.lengths(batch)]


def _count_slice(counter: TokenCounter, texts: pa.Array) -> pa.Array:
    is_long = pc.utf8_length(texts).to_numpy() > counter.chunk_chars
    counts = np.zeros((3, len(texts)), np.int64)
    counts[0, ~is_long] = counter.count_short(texts.filter(~is_long))
    for row in np.flatnonzero(is_long):
        counts[:, row] = counter.count_in_chunks(texts[row].as_py())
    return to_struct_array(
        n_tokens=counts[0], n_splices=counts[1], n_widenings=counts[2]
    )
