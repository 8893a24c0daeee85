"""Test vectorized word splitting and fingerprinting against per-text reference results."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygate.llm import packed
from tallygate.llm.batches import slice_batches
from tallygate.llm.words import hash_strings, ngram_hashes, split_terms, split_words
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text("aAbÉ字\x00\x1c  \t\n\v\f\r", max_size=40), max_size=8
)


@given(TEXTS, st.booleans())
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace(texts, lower):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], lower)
    expected = [words_of(text, lower) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == [
        word.encode() for text_words in expected for word in text_words
    ]
    assert words.fingerprints().tolist() == hash_strings(words.strings()).tolist()


def test_fingerprints_depend_on_byte_values_positions_and_length():
    strings = {b"a" * size for size in range(40)} | {b"\0" * size for size in range(40)}
    strings |= {b"a" * pos + b"b" + b"a" * (39 - pos) for pos in range(40)}
    assert len(set(hash_strings(pa.array(strings)).tolist())) == len(strings)


def test_ngram_hashes_match_iff_ngrams_are_equal():
    letters = np.random.default_rng(0).choice(["a", "b"], 3000).tolist()
    fingerprints = split_words(pa.array([" ".join(letters)])).fingerprints()
    for length in (1, 2, 7, 11):
        ngrams = [
            tuple(letters[start : start + length]) for start in range(3001 - length)
        ]
        hashes = ngram_hashes(fingerprints, length)[: len(ngrams)].tolist()
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_terms_ignore_case_and_punctuation():
    terms = split_terms(pa.array(["ÉTÉ, Straße!!", None, "A.b"]))
    assert [term.decode() for term in terms.strings().to_pylist()] == [
        "été",
        "straße",
        "a",
        "b",
    ]


def test_slice_batches_limits_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["aaaa", None, "bbbb", "c" * 50, "d"]})
    slices = [chunk["text"].to_pylist() for chunk in slice_batches([batch], "text", 8)]
    assert slices == [["aaaa", None, "bbbb"], ["c" * 50], ["d"]]


def test_packed_records_round_trip_by_group():
    fields = {"value": np.int32}
    packed_rows = packed.pack(
        {"group": np.array([5, 2, 5]), "value": np.array([1, 2, 3])}, fields
    )
    assert packed_rows["group"].to_pylist() == [2, 5]
    assert packed.unpack(packed_rows.slice(1), fields)["value"].tolist() == [1, 3]
