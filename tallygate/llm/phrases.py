"""Exact multi-phrase matching over a batch of texts, with no false negatives.

Texts are scanned in eight-byte lanes. A long enough phrase covers full lanes at any alignment, so
it is indexed by one anchor for each of the eight alignments. Each hit is verified byte for byte.
"""

from collections.abc import Iterator

import numpy as np

from tallygate.llm.arrays import isin_sorted
from tallygate.llm.words import Words, ngram_hashes

_LANE_BYTES = 8
_ANCHOR_BYTES = (32, 16, 8)


class PhraseMatcher:
    """A search index with one phrase per text in a `Words` batch. Phrases must be non-empty."""

    def __init__(self, words: Words):
        self._phrases = words.phrases(words.offsets[:-1], words.counts)
        self._anchors: dict[bytes, list[tuple[int, int]]] = {}
        self._unanchored: list[int] = []
        for phrase_index, phrase in enumerate(self._phrases):
            width = next(
                (
                    width
                    for width in _ANCHOR_BYTES
                    if width + _LANE_BYTES - 1 <= len(phrase)
                ),
                0,
            )
            if not width:
                self._unanchored.append(phrase_index)
                continue
            for alignment in range(_LANE_BYTES):
                # Phrases often share a prefix, so choose the least-used anchor.
                candidate_offsets = reversed(
                    range(alignment, len(phrase) - width + 1, _LANE_BYTES)
                )
                offset = min(
                    candidate_offsets,
                    key=lambda i: len(self._anchors.get(phrase[i : i + width], ())),
                )
                self._anchors.setdefault(phrase[offset : offset + width], []).append(
                    (phrase_index, offset)
                )
        self._keys = {}
        for width in set(map(len, self._anchors)):
            anchor_bytes = b"".join(
                anchor for anchor in self._anchors if len(anchor) == width
            )
            self._keys[width] = np.sort(
                _keys(anchor_bytes, width)[:: width // _LANE_BYTES]
            )

    def find(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, phrase index, starting word index) for every match.

        A match may begin or end inside a word, since not all scripts separate words with spaces,
        but never between two ASCII letters or digits.
        """
        data, offsets = words.joined()
        for phrase_index, start in self._occurrences(data):
            end = start + len(self._phrases[phrase_index])
            if any(
                boundary and data[boundary - 1 : boundary + 1].isalnum()
                for boundary in (start, end)
            ):
                continue
            first_word, last_word = offsets.searchsorted([start, end - 1], "right") - 1
            if (text_index := words.owners[first_word]) == words.owners[last_word]:
                yield int(text_index), phrase_index, int(
                    first_word - words.offsets[text_index]
                )

    def _occurrences(self, data: bytes) -> Iterator[tuple[int, int]]:
        for width, keys in self._keys.items():
            for hit in (
                np.flatnonzero(isin_sorted(_keys(data, width), keys)) * _LANE_BYTES
            ).tolist():
                for phrase_index, offset in self._anchors.get(
                    data[hit : hit + width], ()
                ):
                    if offset <= hit and data.startswith(
                        self._phrases[phrase_index], hit - offset
                    ):
                        yield phrase_index, hit - offset
        for phrase_index in self._unanchored:
            start = -1
            while (start := data.find(self._phrases[phrase_index], start + 1)) >= 0:
                yield phrase_index, start


def _keys(data: bytes, width: int) -> np.ndarray:
    """Return the fingerprint of each lane-aligned window of `width` bytes."""
    return ngram_hashes(
        np.frombuffer(data, "<u8", len(data) // _LANE_BYTES), width // _LANE_BYTES
    )
