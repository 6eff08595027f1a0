"""A log-frequency Bloom filter (Talbot and Osborne, 2007), built by concatenating independent shards.

Each count is rounded down to a geometrically spaced quantization level, and its key is inserted once
per level up to that one. Lookups probe successive levels until one misses. A stored key's level is
therefore never underestimated, and the probability of overestimation falls with each extra level.

The filter is blocked (Putze et al., 2007): all bits of an entry lie in one cache-line-sized block. A probe
incurs one cache miss rather than one per hash, and cache misses dominate its cost in a large filter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tierscope.llm.arrow_texts import splitmix64

_BIT_INDEX_WIDTH = 9
BLOCK_BYTES = 2**_BIT_INDEX_WIDTH // 8

# 2 ** 64 divided by the golden ratio, the standard constant for multiplicative hashing.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Sized so that a batch's blocks stay in the per-core CPU cache between hash functions.
_KEY_BATCH_SIZE = 8192


@dataclass(frozen=True)
class FilterConfig:
    """Filter parameters. Levels grow by a factor of ``base``; 10 bits per entry and 5 hashes give 1% false positives."""

    base: float = 1.5
    bits_per_entry: int = 10
    n_hashes: int = 5

    def __post_init__(self) -> None:
        if self.base <= 1 or min(self.bits_per_entry, self.n_hashes) < 1:
            raise ValueError(
                "a filter needs a base above 1, and at least one bit and one hash per entry"
            )

    def ladder(self) -> np.ndarray:
        """Return the minimum count for each quantization level: 1, 2, 3, 5, 8, 12, ... by default."""
        thresholds = [1]
        while thresholds[-1] < 2**53:
            thresholds.append(math.ceil(thresholds[-1] * self.base))
        return np.array(thresholds)

    def build_shard(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Build a shard's bit array from distinct keys with positive counts, sized to fit their entries."""
        levels = np.searchsorted(self.ladder(), counts, side="right")
        n_blocks = int(levels.sum()) * self.bits_per_entry // (8 * BLOCK_BYTES) + 1
        bits = np.zeros(8 * BLOCK_BYTES * n_blocks, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            for bit_indices in self.places(
                keys, level, np.uint64(0), np.uint64(n_blocks)
            ):
                bits[bit_indices] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def places(
        self,
        keys: np.ndarray,
        level: int,
        first_block: np.ndarray,
        n_blocks: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the keys' bit indices at ``level`` for each hash function.

        Each key maps to one of the ``n_blocks`` blocks starting at its ``first_block``.
        """
        hashes = splitmix64(keys + np.uint64(level))
        block_starts = (
            first_block + ((hashes >> 32) * n_blocks >> 32)
        ) << _BIT_INDEX_WIDTH
        for _ in range(self.n_hashes):
            hashes *= _GOLDEN_GAMMA
            yield (block_starts | hashes >> (64 - _BIT_INDEX_WIDTH)).view(np.int64)


class LogFrequencyFilter:
    """A filter backed by one buffer of concatenated shards. ``extents`` gives each shard's (offset, length) in bytes."""

    def __init__(
        self,
        config: FilterConfig,
        bits: bytes,
        extents: Sequence[tuple[int, int]] | None = None,
    ) -> None:
        self._shape = config
        self._bytes = np.frombuffer(bits, np.uint8)
        self._first_blocks, self._n_blocks = (
            np.array(extents or [(0, len(bits))], np.uint64).T // BLOCK_BYTES
        )
        thresholds = config.ladder()
        self._typical_counts = np.append(
            0.0, (thresholds[:-1] + thresholds[1:] - 1) / 2
        )

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the midpoint of the highest level it reaches, or 0 if not found."""
        levels = np.zeros(len(keys), np.int64)
        active_indices = np.arange(len(keys))
        for level in range(1, len(self._typical_counts)):
            if not len(keys):
                break
            batches = np.split(keys, range(_KEY_BATCH_SIZE, len(keys), _KEY_BATCH_SIZE))
            hit_indices = np.flatnonzero(
                np.concatenate([self._holds(batch, level) for batch in batches])
            )
            active_indices = active_indices[hit_indices]
            keys = keys[hit_indices]
            levels[active_indices] = level
        return self._typical_counts[levels]

    def _holds(self, keys: np.ndarray, level: int) -> np.ndarray:
        shard_ids = assign_shards(keys, len(self._n_blocks))
        present = np.ones(len(keys), np.uint8)
        for bit_indices in self._shape.places(
            keys, level, self._first_blocks[shard_ids], self._n_blocks[shard_ids]
        ):
            present &= self._bytes.take(bit_indices >> 3) >> (
                bit_indices.astype(np.uint8) & 7
            )
        return present.view(bool)


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign unsigned 64-bit keys to shards by range partitioning, so sorted keys are grouped by shard."""
    return (((keys >> 32) * np.uint64(n_shards)) >> 32).view(np.int64)
