"""A log-frequency Bloom filter that stores approximate counts in a few bits per key.

See Talbot and Osborne, "Smoothed Bloom filter language models" (EMNLP 2007). Each count is
quantised to a level on a logarithmic scale, and its key is inserted once for every level up to that
one. A lookup probes the levels in order and stops at the first miss. False positives can only
overestimate a level, and each extra level requires another, equally unlikely false positive.
"""

import functools
from dataclasses import dataclass

import numpy as np

from tallygate.llm.arrays import (
    GOLDEN_GAMMA,
    chain,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_to_slot,
)

# An entry sets four bits in each of two words of a cache line. The false positive rate is ~0.2%.
BITS_PER_ENTRY = 16
_WORDS_PER_LINE = 8
_BITS_PER_WORD = 4
_MAX_LEVEL = 64
_PATTERN_BITS = 12
# Probe keys in batches so that everything except the filter itself fits in the CPU cache.
_KEY_BATCH_SIZE = 2**16
# Frequent keys need the most probes, so each worker caches results at or above this level.
_CACHE_LEVEL = 3
_KEY_CACHE_SIZE = 2**20

EMPTY_SHARD = np.zeros(_WORDS_PER_LINE, np.uint64)


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Map counts to log-scale levels: 1 -> 1, 2 -> 2, 3-5 -> 3, 6-11 -> 4, and so on."""
    return np.rint(np.log2(counts)).astype(np.int64) + 1


def dequantise_levels(levels: np.ndarray) -> np.ndarray:
    """Map levels back to approximate counts, accurate to within a factor of sqrt(2)."""
    return np.floor(np.exp2(np.arange(-1, _MAX_LEVEL))).take(levels)


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard of 64-bit words, sized to fit the given entries. Counts must be positive."""
    levels = quantise_counts(counts)
    keys = keys.repeat(levels)
    levels = concat_ranges(1, levels).view(np.uint64)
    num_lines = 1 + len(keys) * BITS_PER_ENTRY // (64 * _WORDS_PER_LINE)
    words = np.zeros(num_lines * _WORDS_PER_LINE, np.uint64)
    for word_indices, masks in _get_entry_masks(keys, levels, len(words)):
        np.bitwise_or.at(words, word_indices, masks)
    return words


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A Bloom filter stored as concatenated shards, with keys partitioned by `assign_shards`."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, shards: list[np.ndarray]) -> "LogFrequencyFilter":
        """Create a filter from `build_shard` outputs, which must be ordered by shard id."""
        return cls(
            np.concatenate(shards),
            lengths_to_offsets(np.array([len(shard) for shard in shards])),
        )

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the level of each key, or zero if the key is absent."""
        batches = np.split(keys, range(_KEY_BATCH_SIZE, len(keys), _KEY_BATCH_SIZE))
        return np.concatenate(list(map(self._recall, batches)))

    @functools.cached_property
    def _answers(self) -> np.ndarray:
        """Direct-mapped cache, indexed by a key's low bits and storing its high bits and level."""
        return np.full(_KEY_CACHE_SIZE, _MAX_LEVEL + 1, np.uint64)

    def _recall(self, keys: np.ndarray) -> np.ndarray:
        slots = keys.view(np.int64) & (_KEY_CACHE_SIZE - 1)
        high_bits = keys - slots.view(np.uint64)
        levels = self._answers[slots] ^ high_bits
        misses = np.flatnonzero(levels > _MAX_LEVEL)
        levels[misses] = probed_levels = self._probe(keys[misses])
        to_cache = misses[probed_levels >= _CACHE_LEVEL]
        self._answers[slots[to_cache]] = high_bits[to_cache] | levels[to_cache]
        return levels.astype(np.int8)

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = assign_shards(keys, len(self.offsets) - 1)
        starts, sizes = (
            self.offsets[shard_ids],
            np.diff(self.offsets).view(np.uint64)[shard_ids],
        )
        levels, active = np.zeros(len(keys), np.int8), np.arange(len(keys))
        for level in range(1, _MAX_LEVEL + 1):
            missing_bits = np.uint64(0)
            for word_indices, masks in _get_entry_masks(keys, level, sizes):
                missing_bits |= masks & ~self.words.take(
                    starts + word_indices, mode="clip"
                )
            hits = np.flatnonzero(missing_bits == 0)
            if not len(hits):
                break
            active, keys, starts, sizes = (
                a[hits] for a in (active, keys, starts, sizes)
            )
            levels[active] = level
        return levels


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Hash-partition the keys and return the shard id of each."""
    return hash_to_slot(chain(keys, 0), shards).astype(np.min_scalar_type(shards))


def _get_entry_masks(
    keys: np.ndarray, level: np.ndarray | int, num_words: np.ndarray | int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the two (word indices, bit masks) pairs that encode the keys at the given level."""
    hashes = chain(keys, level)
    first_word = hash_to_slot(hashes, num_words)
    hash_bits = hashes.view(np.int64)
    patterns = _build_bit_patterns()
    second_word = first_word ^ hash_bits >> 2 * _PATTERN_BITS & (_WORDS_PER_LINE - 1)
    return [
        (word_indices, patterns[hash_bits >> shift & (len(patterns) - 1)])
        for word_indices, shift in ((first_word, 0), (second_word, _PATTERN_BITS))
    ]


@functools.cache
def _build_bit_patterns() -> np.ndarray:
    """Build a table of 64-bit masks, each with `_BITS_PER_WORD` distinct pseudorandom bits set."""
    hashes = mix64(
        np.arange(2**_PATTERN_BITS * 64, dtype=np.uint64) + GOLDEN_GAMMA
    ).reshape(-1, 64)
    bit_positions = np.argsort(hashes)[:, :_BITS_PER_WORD].view(np.uint64)
    return np.bitwise_or.reduce(np.uint64(1) << bit_positions, axis=1)
