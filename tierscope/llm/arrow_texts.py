"""Working on many texts at once inside a task: slices of bounded size, their words and their n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from tierscope.llm.corpus import sanitize_text

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Working arrays take some thirty times the bytes of their texts.
SLICE_BYTES = 2 * 2**20


def map_text_batches(
    prepare: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    *further: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column computed from the column ``text``, a slice of rows at a time. Null counts as the empty text.

    ``prepare`` runs once per task. The function that it returns takes a slice's texts and its
    ``further`` columns as Arrow arrays, and gives one value per text.
    """

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = prepare()
        for batch in batches:
            for rows in slice_by_bytes(batch.field(0), slice_bytes):
                yield compute(*batch[rows].flatten())

    arguments = [
        column.alias(f"argument_{at}")
        for at, column in enumerate([sanitize_text(), *further])
    ]
    # Otherwise the optimizer would run the function once more for a filter on its result.
    return arrow_udf(compute_slices, return_type).asNondeterministic()(
        struct(*arguments)
    )


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts with at most ``slice_bytes`` bytes. A longer text is a run of its own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    first = 0
    while first < len(texts):
        end = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right"))
            - 1,
        )
        yield slice(first, end)
        first = end


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, one text after the other.

    Attributes:
        vocabulary: The distinct words as UTF-8, with A to Z in lower case.
        codes: Each word's place in the vocabulary.
        bounds: Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
        starts: Where each word begins in the bytes of all texts.
        ends: Where each word ends there.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return lengths_to_parent_indices(self.counts())

    def hashes(self) -> np.ndarray:
        """64 bits for each word, equal for equal words in every task."""
        distinct = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )
        return distinct[self.codes]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """The longest runs without any of the ASCII ``separators``."""
    data, offsets = to_utf8_buffer(texts)
    folding = bytes.maketrans(separators, b" " * len(separators)).lower()
    inside = np.frombuffer(data.translate(folding), np.uint8) != ord(" ")
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = inside[:-1] & inside[1:]
    continues[offsets] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    ends = np.flatnonzero(inside & ~continues[1:]) + 1
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data.translate(folding, separators)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts in a row, and the offsets that divide them."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    wide = texts.cast(pa.large_binary())
    _, offset_buffer, data = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit keys, with the constants of the SplitMix64 generator."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def extended(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """The hashes of n-grams with one more word at their end."""
    return splitmix64(ngram_hashes) + word_hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For runs of these lengths laid end to end, the run of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(firsts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(
    values: np.ndarray | pa.Array, owners: np.ndarray, n_lists: int
) -> pa.Array:
    """One list per owner, from values that are sorted by their owner."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(n_lists + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Equally long arrays as one array of structs."""
    return pa.record_batch(fields).to_struct_array()
