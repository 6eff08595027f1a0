"""An n-gram language model backed by a log-frequency Bloom filter.

Training counts every n-gram of every text. Tasks pre-aggregate their counts before hash-partitioning them
into shards, so frequent words do not cause skew. Each shard builds a filter sized for its entries.
For scoring, a model within the size limit is broadcast to avoid shuffling the texts. For larger models,
the n-grams are shuffled to the shards instead, with the same result.

Texts are split on ASCII whitespace, with A to Z lowercased, and terminated by one end token,
which also serves as the context of a text's first word. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from tierscope.llm.arrow_texts import (
    extended,
    lengths_to_offsets,
    map_text_batches,
    lengths_to_parent_indices,
    slice_by_bytes,
    split_words,
    to_struct_array,
)
from tierscope.llm.bloom import (
    BLOCK_BYTES,
    FilterConfig,
    LogFrequencyFilter,
    assign_shards,
)
from tierscope.llm.corpus import sanitize_text
from tierscope.llm.mapped_arrays import broadcast_array
from tierscope.session import shuffle_cleanup_scope
from tierscope.storage.workspace import materialize

# Words never contain spaces, so hashing a space keeps the end token distinct from them.
_END_TOKEN_HASH = xxhash.xxh3_64_intdigest(b" ")

# A task flushes its partial counts once it has buffered this many n-grams.
_MAX_BUFFERED_NGRAMS = 2_000_000

_BLOCK_TEXT_BYTES = 8 * 2**20

_EMPTY_SHARD = bytes(BLOCK_BYTES)

_SCORES_SCHEMA = "n_tokens: bigint, n_known: bigint, base_score: double, score: double"

Lookup = Callable[[np.ndarray], np.ndarray]
Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing and interpolation parameters for converting counts to probabilities.

    Attributes:
        added_count: Pseudocount added to every known token and to a single out-of-vocabulary token.
        most_trust: Maximum interpolation weight of a context against the next shorter one, approached by
            very frequent contexts.
        half_trust_count: Context count at which the interpolation weight is half its maximum.
    """

    added_count: float = 0.1
    most_trust: float = 0.6
    half_trust_count: float = 100.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``shards`` holds the filter ``bits`` and, in ``words``, exact unigram counts for the baseline."""

    shards: DataFrame
    n_shards: int
    order: int
    shape: FilterConfig
    n_tokens: int
    n_distinct: int
    n_bytes: int


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    filter_config: FilterConfig = FilterConfig(),
    shard_text_bytes: int = 16 * 2**20,
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens.

    A null or empty text counts as one end token. Duplicate texts are counted each time they occur.

    Args:
        shard_text_bytes: Bytes of text per shard for each n-gram order, which bounds task memory.
    """
    if order < 1:
        raise ValueError("a model needs an order of at least 1")
    texts = docs.select(sanitize_text().alias("text"))
    n_shards = order * _total_text_bytes(texts) // shard_text_bytes + 1
    shards = (
        texts.mapInArrow(
            partial(_count_partition_ngrams, order, n_shards),
            "shard bigint, words binary, phrases binary",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda partial_counts: _build_shard(filter_config, partial_counts),
            "shard bigint, bits binary, words binary, n_tokens bigint, n_distinct bigint, n_bytes bigint",
        )
    )
    with shuffle_cleanup_scope(docs.sparkSession):
        shards = materialize(shards, "language-model")
    totals = shards.agg(
        *(
            coalesce(F.sum(name), lit(0))
            for name in ("n_tokens", "n_distinct", "n_bytes")
        )
    ).first()
    return LanguageModel(
        shards.select("shard", "bits", "words"), n_shards, order, filter_config, *totals
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    smoothing: SmoothingConfig = SmoothingConfig(),
    broadcast_bytes: int = 2**30,
) -> DataFrame:
    """Compute the log10 probability of the full text of each row in ``docs``.

    A null or empty text counts as one end token, and duplicate rows are preserved. A model trained on
    empty input has only the unknown token and assigns probability 1 to every text.

    Args:
        broadcast_bytes: Maximum model size to broadcast. Each executor holds its copy off-heap.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (from exact unigram
        counts) and ``score`` (from the filter's counts, interpolated from lower to higher orders).
    """
    score = partial(
        _score_slice, model.order, model.n_tokens, model.n_distinct, smoothing
    )
    return (
        _score_by_broadcast
        if model.n_bytes <= broadcast_bytes
        else _score_by_shard_lookup
    )(docs, model, score)


class _TokenizedTexts:
    """A tokenized slice of texts, with the hash of the n-gram of each order ending at each token."""

    def __init__(self, texts: pa.Array, order: int) -> None:
        words = split_words(texts)
        self.per_text = words.counts() + 1
        self.owners = lengths_to_parent_indices(self.per_text)
        self._places = (
            np.arange(len(self.owners))
            - (words.bounds[:-1] + np.arange(len(texts)))[self.owners]
        )
        tokens = np.insert(words.hashes(), words.bounds[1:], np.uint64(_END_TOKEN_HASH))
        self.ngrams = [tokens]
        for _ in range(1, order):
            # A text's first token always follows an end token, even where np.roll wraps around the slice.
            self.ngrams.append(extended(np.roll(self.ngrams[-1], 1), tokens))

    def has_context(self, length: int) -> np.ndarray:
        """Return a mask of tokens with at least ``length`` preceding tokens, counting the start of the text as one."""
        return self._places + 1 >= length


def _count_partition_ngrams(
    order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    unigrams, higher_ngrams, n_buffered = [], [], 0
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            tokens = _TokenizedTexts(batch["text"][rows], order)
            for context_length, ngrams in enumerate(tokens.ngrams):
                ngram_counts = np.unique(
                    ngrams[tokens.has_context(context_length)], return_counts=True
                )
                (higher_ngrams if context_length else unigrams).append(ngram_counts)
                n_buffered += len(ngram_counts[0])
            if n_buffered >= _MAX_BUFFERED_NGRAMS:
                yield _pack_counts_by_shard(
                    _merge_counts(unigrams), _merge_counts(higher_ngrams), n_shards
                )
                unigrams, higher_ngrams, n_buffered = [], [], 0
    if n_buffered:
        yield _pack_counts_by_shard(
            _merge_counts(unigrams), _merge_counts(higher_ngrams), n_shards
        )


def _pack_counts_by_shard(
    unigrams: Counts, higher_ngrams: Counts, n_shards: int
) -> pa.RecordBatch:
    """Pack counts into one row per shard, which shuffles far fewer bytes than one row per n-gram."""
    shard_ids = {
        "words": assign_shards(unigrams[0], n_shards),
        "phrases": assign_shards(higher_ngrams[0], n_shards),
    }
    columns = {"shard": np.union1d(*shard_ids.values())}
    for name, (keys, counts) in (("words", unigrams), ("phrases", higher_ngrams)):
        split_indices = np.searchsorted(shard_ids[name], columns["shard"][1:])
        columns[name] = pa.array(
            map(
                _serialize_counts,
                np.split(keys, split_indices),
                np.split(counts, split_indices),
            ),
            pa.binary(),
        )
    return pa.record_batch(columns)


def _build_shard(filter_config: FilterConfig, partial_counts: pa.Table) -> pa.Table:
    unigrams, higher_ngrams = (
        _merge_counts(map(_deserialize_counts, partial_counts[name].to_pylist()))
        for name in ("words", "phrases")
    )
    bits = filter_config.build_shard(
        np.append(unigrams[0], higher_ngrams[0]),
        np.append(unigrams[1], higher_ngrams[1]),
    )
    unigram_bytes = _serialize_counts(*unigrams)
    totals = {
        "n_tokens": int(unigrams[1].sum()),
        "n_distinct": len(unigrams[0]),
        "n_bytes": len(bits) + len(unigram_bytes),
    }
    return pa.Table.from_pylist(
        [
            {
                "shard": partial_counts["shard"][0].as_py(),
                "bits": bits,
                "words": unigram_bytes,
                **totals,
            }
        ]
    )


def _merge_counts(partial_counts: Iterable[Counts]) -> Counts:
    """Merge partial counts into sorted distinct keys and their totals."""
    keys, counts = map(
        np.concatenate,
        zip((np.empty(0, np.uint64), np.empty(0, np.int64)), *partial_counts),
    )
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[group_starts], np.add.reduceat(counts[sort_indices], group_starts)


def _serialize_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize sorted keys and their counts, delta-encoding the keys."""
    return _byte_shuffle(np.diff(keys, prepend=np.uint64(0)), counts)


def _deserialize_counts(data: bytes) -> Counts:
    deltas, counts = _byte_unshuffle(data, 2)
    return np.cumsum(deltas), counts.astype(np.int64)


def _byte_shuffle(*columns: np.ndarray) -> bytes:
    """Serialize 64-bit columns grouped by byte position, producing runs of zeros that compress well."""
    return (
        np.stack([column.view(np.uint64) for column in columns], axis=1)
        .view(np.uint8)
        .T.tobytes()
    )


def _byte_unshuffle(data: bytes, n_columns: int) -> np.ndarray:
    return (
        np.frombuffer(data, np.uint8)
        .reshape(8 * n_columns, -1)
        .T.copy()
        .view(np.uint64)
        .T
    )


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def _make_sorted_lookup(keys: np.ndarray, values: np.ndarray) -> Lookup:
    """Build a binary-search lookup over sorted keys that returns 0 for missing keys."""

    def lookup(query_keys: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.zeros(len(query_keys), values.dtype)
        indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
        return np.where(keys[indices] == query_keys, values[indices], 0)

    return lookup


def _score_slice(
    order: int,
    n_tokens: int,
    n_distinct: int,
    smoothing: SmoothingConfig,
    probe: Lookup,
    exact: Lookup,
    texts: pa.Array,
) -> pa.Array:
    tokens = _TokenizedTexts(texts, order)
    smoothed_total = n_tokens + smoothing.added_count * (n_distinct + 1)
    unique_keys, inverse = np.unique(tokens.ngrams[0], return_inverse=True)
    exact_counts = exact(unique_keys)[inverse]
    counts = np.minimum(probe(unique_keys), n_tokens)[inverse]
    probabilities = (counts + smoothing.added_count) / smoothed_total
    for context_length in range(1, order):
        context_counts = np.where(
            tokens.has_context(context_length), np.roll(counts, 1), 0
        )
        unique_keys, inverse = np.unique(
            tokens.ngrams[context_length], return_inverse=True
        )
        # An n-gram cannot be more frequent than its prefix or suffix, so capping removes many false positives.
        counts = np.minimum(
            probe(unique_keys)[inverse], np.minimum(counts, context_counts)
        )
        weight_per_count = smoothing.most_trust / (
            context_counts + smoothing.half_trust_count
        )
        probabilities = (
            weight_per_count * counts
            + (1 - weight_per_count * context_counts) * probabilities
        )
    sum_per_text = partial(np.bincount, tokens.owners)
    return to_struct_array(
        n_tokens=tokens.per_text,
        n_known=sum_per_text(exact_counts > 0).astype(np.int64),
        base_score=sum_per_text(
            np.log10((exact_counts + smoothing.added_count) / smoothed_total)
        ),
        score=sum_per_text(np.log10(probabilities)),
    )


def _score_by_broadcast(
    docs: DataFrame, model: LanguageModel, score: Callable[..., pa.Array]
) -> DataFrame:
    """Score by streaming the shards into two memory-mapped arrays, so no process holds the full model on its heap."""
    spark = docs.sparkSession
    filter_config = model.shape
    extents = [(0, len(_EMPTY_SHARD))] * model.n_shards

    def iter_shard_bits() -> Iterator[bytes]:
        offset = len(_EMPTY_SHARD)
        yield _EMPTY_SHARD
        for shard in model.shards.select("shard", "bits").toLocalIterator():
            extents[shard["shard"]] = (offset, len(shard["bits"]))
            offset += len(shard["bits"])
            yield shard["bits"]

    def iter_unigram_counts() -> Iterator[np.ndarray]:
        # Shards cover contiguous key ranges, so reading them in order yields globally sorted keys.
        for shard in (
            model.shards.select("shard", "words").orderBy("shard").toLocalIterator()
        ):
            keys, counts = _deserialize_counts(shard["words"])
            yield np.column_stack([keys, counts.view(np.uint64)])

    bits = broadcast_array(spark, iter_shard_bits(), np.uint8)
    unigrams = broadcast_array(spark, iter_unigram_counts(), np.uint64)

    def make_scorer():
        probe = LogFrequencyFilter(filter_config, bits.open(), extents).counts
        return partial(
            score, probe, _make_sorted_lookup(*unigrams.open().reshape(-1, 2).T)
        )

    return docs.select(
        "doc_id",
        map_text_batches(make_scorer, f"struct<{_SCORES_SCHEMA}>").alias("scores"),
    ).select("doc_id", "scores.*")


def _score_by_shard_lookup(
    docs: DataFrame, model: LanguageModel, score: Callable[..., pa.Array]
) -> DataFrame:
    """Hash-partition texts into blocks and score each block with one shard lookup of its distinct n-grams."""
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    n_blocks = _total_text_bytes(texts) // _BLOCK_TEXT_BYTES + 1
    blocks = texts.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(n_blocks)))
    order = model.order
    n_shards = model.n_shards
    filter_config = model.shape
    responses = (
        blocks.groupBy("block")
        .applyInArrow(
            lambda block: _build_lookup_requests(order, n_shards, block),
            "shard bigint, block bigint, keys binary",
        )
        .groupBy("shard")
        .cogroup(model.shards.groupBy("shard"))
        .applyInArrow(
            lambda requests, shard: _serve_lookup_requests(
                filter_config, requests, shard
            ),
            "shard bigint, block bigint, counts binary",
        )
    )
    output_schema = f"struct<doc_id: {texts.schema['doc_id'].dataType.simpleString()}, {_SCORES_SCHEMA}>"
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, counts: _score_block(order, score, block, counts), output_schema
    )


def _distinct_ngrams(texts: pa.Array, order: int) -> np.ndarray:
    ngrams = (
        keys
        for rows in slice_by_bytes(texts)
        for keys in _TokenizedTexts(texts[rows], order).ngrams
    )
    return _merge_counts(np.unique(keys, return_counts=True) for keys in ngrams)[0]


def _build_lookup_requests(order: int, n_shards: int, block: pa.Table) -> pa.Table:
    keys = _distinct_ngrams(block["text"].combine_chunks(), order)
    shard_ids, shard_starts = np.unique(
        assign_shards(keys, n_shards), return_index=True
    )
    encoded_keys = [
        _byte_shuffle(np.diff(shard_keys, prepend=np.uint64(0)))
        for shard_keys in np.split(keys, shard_starts[1:])
    ]
    return pa.table(
        {
            "shard": shard_ids,
            "block": pa.repeat(block["block"][0], len(shard_ids)),
            "keys": encoded_keys,
        }
    )


def _serve_lookup_requests(
    filter_config: FilterConfig, requests: pa.Table, shard: pa.Table
) -> pa.Table:
    """Return the filter estimates and exact unigram counts for each request, preserving its key order."""
    bits, unigram_bytes = (
        (shard["bits"][0].as_py(), shard["words"][0].as_py())
        if len(shard)
        else (_EMPTY_SHARD, b"")
    )
    keys_by_request = [
        np.cumsum(_byte_unshuffle(data, 1)[0]) for data in requests["keys"].to_pylist()
    ]
    keys = np.concatenate([np.empty(0, np.uint64), *keys_by_request])
    approx_counts = LogFrequencyFilter(filter_config, bits).counts(keys)
    exact_counts = _make_sorted_lookup(*_deserialize_counts(unigram_bytes))(keys)
    bounds = pairwise(
        lengths_to_offsets([len(request_keys) for request_keys in keys_by_request])
    )
    counts = pa.array(
        (
            _byte_shuffle(approx_counts[start:end], exact_counts[start:end])
            for start, end in bounds
        ),
        pa.binary(),
    )
    return pa.table(
        {"shard": requests["shard"], "block": requests["block"], "counts": counts}
    )


def _score_block(
    order: int, score: Callable[..., pa.Array], block: pa.Table, responses: pa.Table
) -> pa.Table:
    texts = block["text"].combine_chunks()
    keys = _distinct_ngrams(texts, order)
    approx_counts, exact_counts = np.hstack(
        [
            _byte_unshuffle(data, 2)
            for data in responses.sort_by("shard")["counts"].to_pylist()
        ]
    )
    lookups = _make_sorted_lookup(
        keys, approx_counts.view(np.float64)
    ), _make_sorted_lookup(keys, exact_counts.view(np.int64))
    scores = pa.concat_arrays(
        [score(*lookups, texts[rows]) for rows in slice_by_bytes(texts)]
    )
    return pa.Table.from_struct_array(scores).add_column(0, "doc_id", block["doc_id"])
