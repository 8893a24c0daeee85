"""Test pre-tokenization, encoding, decoding and token counts against reference tokenizers."""

import functools

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygate.llm import bpe
from tallygate.llm.perfect_hash import PerfectHash
from tallygate.llm.pretokens import SPLIT_PATTERN, split_pretokens
from tallygate.llm.queries import RANK_FILE, TOKENIZER_FILE
from tallygate.llm.token_counts import PieceCounter, count_tokens
from tests.llm.corpus import (
    assert_adds_columns,
    library_encoding,
    library_token_counts,
    tokenizer_file,
)
from tests.support import rows

TEXT_FRAGMENTS = "' ' s t re ve m ll d r l S é 字 ² 7 ! . <|endoftext|> <| |>".split()
TEXT_FRAGMENTS += "   \n\t\x1c\x85\xa0"
EDGE_CASE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
TEXTS = st.lists(
    EDGE_CASE_TEXT | st.text(st.characters(max_codepoint=0x7FF), max_size=30),
    max_size=6,
)


@functools.cache
def vocabulary(name=RANK_FILE):
    return bpe.Vocabulary.from_rank_file(tokenizer_file(name))


@given(TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_pretokens_match_reference_regex(texts):
    pretokens = split_pretokens(pa.array(texts, pa.string()))
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert pretokens.counts.tolist() == list(map(len, expected))
    assert pretokens.strings().to_pylist() == [
        match.encode() for matches in expected for match in matches
    ]


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@given(texts=TEXTS)
@settings(deadline=None, database=None)
def test_token_ids_match_reference_and_decode_to_original_text(name, texts):
    ids = vocabulary(name).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library_encoding(name).encode_ordinary(text) for text in texts
    ]
    assert vocabulary(name).decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_reference_across_unicode_range():
    texts = [
        f"{chr(codepoint)}'s"
        for codepoint in range(0, 0x110000, 23)
        if not 0xD800 <= codepoint < 0xE000
    ]
    expected = list(map(library_encoding().encode_ordinary, texts))
    assert vocabulary().encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("size", [1, 2, 5000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys = pa.array([str(number).encode() for number in range(size)])
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == table.find(keys).tolist() == list(range(size))
    assert set(table.find(pa.array([b"", b"x", b"00", b"5000"]))) == {-1}


def test_unknown_ids_decode_to_null():
    ids = pa.array(
        [[64], None, [], [64, 50_256], [-1], [None], [65]], pa.list_(pa.int32())
    )
    assert vocabulary().decode(ids).to_pylist() == [
        b"a",
        None,
        b"",
        None,
        None,
        None,
        b"b",
    ]


def test_edge_case_rows_round_trip_exactly(docs, documents):
    texts = [document.text or "" for document in documents]
    expected = [
        (library_encoding().encode_ordinary(text), text.encode()) for text in texts
    ]
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary()), vocabulary())
    assert_adds_columns(decoded_df, documents, ["ids", "decoded"], expected)
    assert_adds_columns(
        bpe.round_trip(docs, vocabulary()), documents, ["ids", "decoded"], expected
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text intentionally contains an invalid UTF-8 byte.
    corrupt_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert rows(bpe.round_trip(corrupt_df, vocabulary()), "decoded") == [
        ("a�b".encode(),)
    ]


@functools.cache
def counter():
    return PieceCounter.from_file(tokenizer_file(TOKENIZER_FILE))


@given(TEXTS)
@settings(deadline=None, database=None, max_examples=200)
def test_token_count_equals_sum_over_pretokens(texts):
    pretokens = counter().split(pa.array(texts, pa.string()))
    token_counts = counter().count(pretokens.strings()).to_pylist()
    totals = [
        sum(token_counts[start:end])
        for start, end in zip(pretokens.offsets, pretokens.offsets[1:])
    ]
    assert totals == library_token_counts(texts)


@pytest.mark.parametrize("head_bytes", [2000, 2**23])
def test_token_counts_match_reference_regardless_of_broadcast_size(
    docs, documents, head_bytes
):
    expected = [
        (n,) for n in library_token_counts(document.text for document in documents)
    ]
    counts_df = count_tokens(docs, tokenizer_file(TOKENIZER_FILE), head_bytes)
    assert_adds_columns(counts_df, documents, ["n_tokens"], expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        PieceCounter.from_file(tokenizer_file("word_bpe_49k.json"))
