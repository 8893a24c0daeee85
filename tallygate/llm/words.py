"""Split batches of texts into words and hash them, without creating a Python object per word."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygate.llm.arrays import (
    roll_left,
    binary_array,
    to_byte_buffer,
    chain,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()

_LANE_BYTES = 8
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE_BYTES + 1)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as disjoint byte ranges of `data`.

    Text `i` contains the words from `offsets[i]` up to, but excluding, `offsets[i + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def places(self, indices: np.ndarray) -> np.ndarray:
        """Return the position of each given word within its text."""
        return (indices - self.offsets[self.owners[indices]]).astype(np.int32)

    def only(self, indices: np.ndarray) -> "Words":
        """Return the same texts with only the words at `indices`, which must be ascending."""
        offsets = np.searchsorted(indices, self.offsets)
        return Words(self.data, self.starts[indices], self.ends[indices], offsets)

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return binary_array(self.data, bounds).take(np.arange(0, 2 * len(self), 2))

    def fingerprints(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return _hash_byte_ranges(self.data, self.starts, self.ends)

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated with a space after each, and their start offsets."""
        buffer, offsets = to_byte_buffer(
            pc.binary_join_element_wise(self.strings(), b"", b" ")
        )
        return buffer.tobytes(), offsets

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return the space-separated phrases of `lengths` words beginning at `start_indices`."""
        joined, offsets = self.joined()
        starts = offsets[start_indices].tolist()
        ends = (offsets[start_indices + lengths] - 1).tolist()
        return [joined[start:end] for start, end in zip(starts, ends)]


def split_words(
    texts: pa.Array, lower: bool = False, separators: bytes = WHITESPACE
) -> Words:
    """Split texts into maximal runs of non-separator bytes. `lower` only affects ASCII letters."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    data, bounds = to_byte_buffer(terminated)
    raw = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(
        np.frombuffer(raw, np.uint8), starts, ends, np.searchsorted(starts, bounds)
    )


def split_terms(texts: pa.Array) -> Words:
    """Split texts into terms for content matching: Unicode-lowercased, no ASCII punctuation."""
    non_ascii = pc.invert(pc.string_is_ascii(texts)).fill_null(False)
    texts = pc.replace_with_mask(
        texts, non_ascii, pc.utf8_lower(texts.filter(non_ascii))
    )
    return split_words(texts, lower=True, separators=WHITESPACE + PUNCTUATION)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string with the same function as `Words.fingerprints`."""
    data, offsets = to_byte_buffer(strings)
    return _hash_byte_ranges(data, offsets[:-1], offsets[1:])


def ngram_hashes(
    hashes: np.ndarray, length: int, current_length: int = 1
) -> np.ndarray:
    """Extend the n-gram hash at each position from `current_length` words to `length` words.

    The result is undefined at positions with fewer than `length` words left in the text.
    """
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = chain(hashes, roll_left(hashes, step))
        current_length += step
    return hashes


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(_LANE_BYTES, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_lanes(lane_starts: np.ndarray, range_ends: np.ndarray) -> np.ndarray:
        return mix64(
            lanes[lane_starts] & _LANE_MASKS.take(range_ends - lane_starts, mode="clip")
        )

    lengths = ends - starts
    sums = hash_lanes(starts, ends)
    multi_lane = np.flatnonzero(lengths > _LANE_BYTES)
    extra_lanes = (lengths[multi_lane] - 1) // _LANE_BYTES
    lane_indices = concat_ranges(1, extra_lanes)
    lane_hashes = hash_lanes(
        starts[multi_lane].repeat(extra_lanes) + _LANE_BYTES * lane_indices,
        ends[multi_lane].repeat(extra_lanes),
    )
    sums[multi_lane] += np.add.reduceat(
        chain(lane_hashes, lane_indices.view(np.uint64)),
        lengths_to_offsets(extra_lanes)[:-1],
    )
    return chain(sums, lengths.view(np.uint64))
