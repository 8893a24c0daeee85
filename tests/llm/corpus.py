"""A small edge-case corpus and plain Python reference implementations of the operators.

All corpus text is synthetic.
"""

import base64
import functools
import itertools
import math
import os
import random
import re
from collections import Counter, namedtuple
from pathlib import Path

import tiktoken
import tokenizers
import xxhash

from tallygate.llm.pretokens import SPLIT_PATTERN
from tallygate.llm.queries import RANK_FILE, TOKENIZER_FILE
from tallygate.session import create_local_dataframe
from tests.support import assert_rows_equal, merge_overlapping_sets, rows

Document = namedtuple("Document", ["doc_id", "text"])

# Names that the operators also use for intermediate columns.
CONFLICTING_COLUMNS = "key _key start starts count group result fields term id host rules column_0".split()

_SYLLABLES = "ka lo mi tu ren sa vi po ña ß 字".split()


def generate_text(rng, length):
    """Generate a text of `length` random words."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    )


def replace_random_words(rng, text, num_replacements):
    """Return `text` with `num_replacements` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = generate_text(rng, 1) + "x"
    return " ".join(words)


@functools.cache
def odd_documents():
    """Build the edge-case corpus.

    Includes exact and near duplicates, shared passages, repetitive text, nulls, blanks, a long
    document and a long word.
    """
    rng = random.Random(7)
    passage = generate_text(rng, 70)
    original = generate_text(rng, 400)
    boilerplate = generate_text(rng, 30)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(40)]
    texts += [
        f"{generate_text(rng, n)}\n{passage}\t {generate_text(rng, 40 - n)}"
        for n in range(0, 41, 2)
    ]
    texts += [
        f"{generate_text(rng, 30)} {boilerplate} {generate_text(rng, 30)}"
        for _ in range(10)
    ]
    texts += [original] * 30 + [
        replace_random_words(rng, original, n % 6) for n in range(20)
    ]
    for length in (34, 35, 49, 50):
        shared_text = generate_text(rng, length)
        texts += [f"one {shared_text} two", f"three {shared_text}"]
    texts += [
        " ".join([generate_text(rng, period)] * (120 // period))
        for period in (1, 3, 60)
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=200)) for _ in range(4)]
    texts += [
        None,
        None,
        "",
        " \t\r\n",
        "Upper UPPER upper É",
        "no break \x00 \x1f \U0001f600",
    ]
    texts += ["it's <|endoftext|><|endoftext|> 12  spaced   \n\n out ", "z" * 30_000]
    texts += [generate_text(rng, 20_000)]
    documents = [Document(10**12 - 7 * i, text) for i, text in enumerate(texts)]
    duplicate = Document(-5, generate_text(rng, 80))
    id_edge_cases = [
        Document(doc_id, generate_text(rng, 60)) for doc_id in (-5, None, None)
    ]
    return [
        *documents,
        duplicate,
        duplicate,
        *id_edge_cases,
        Document(None, original),
        Document(None, None),
    ]


def create_documents_df(spark, documents):
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    schema = "doc_id long, text string, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMNS
    )
    extra_values = [None, *CONFLICTING_COLUMNS[1:]]
    return create_local_dataframe(
        spark, [(*document, *extra_values) for document in documents], schema
    ).repartition(3)


def assert_adds_columns(result_df, documents, columns, expected):
    """Assert that document IDs and extra columns are preserved and `columns` match `expected`."""
    expected_rows = [
        (doc.doc_id, None, *CONFLICTING_COLUMNS[1:], *values)
        for doc, values in zip(documents, expected)
    ]
    assert len(expected_rows) == len(documents)
    assert_rows_equal(
        map(_to_hashable, rows(result_df, "doc_id", *CONFLICTING_COLUMNS, *columns)),
        map(_to_hashable, expected_rows),
    )


def _to_hashable(values):
    return [repr(value) if isinstance(value, list) else value for value in values]


def words_of(text, lower=False):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def find_repeated_word_positions(texts, window):
    """Return, for each text, the word positions covered by any window repeated in the corpus."""
    windows_by_text = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in map(words_of, texts)
    ]
    counts = Counter(phrase for windows in windows_by_text for phrase in windows)
    return [
        {
            start + n
            for start, phrase in enumerate(windows)
            if counts[phrase] > 1
            for n in range(window)
        }
        for windows in windows_by_text
    ]


def compute_simhash(text, shingle_words=4):
    words = words_of(text, lower=True)
    starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
    shingles = (" ".join(words[start : start + shingle_words]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def simhash_components(documents, max_distance=4):
    """Return each document's fingerprint and its connected component, comparing all pairs."""
    fingerprints = [compute_simhash(document.text) for document in documents]
    distinct = set(fingerprints)
    neighbours = (
        {b for b in distinct if (a ^ b).bit_count() <= max_distance} for a in distinct
    )
    component_by_fingerprint = {
        member: component
        for component in merge_overlapping_sets(neighbours)
        for member in component
    }
    return [
        (fingerprint, component_by_fingerprint[fingerprint])
        for fingerprint in fingerprints
    ]


def unigram_scores(texts, train_mask):
    """Score texts with an add-one smoothed unigram model.

    Returns (token count, in-vocabulary count, total training tokens, log10 probability) per text.
    """
    tokenized = [[*words_of(text, lower=True), None] for text in texts]
    counts = Counter(
        token
        for tokens in itertools.compress(tokenized, train_mask)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for tokens in tokenized
    ]


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def library_encoding(name=RANK_FILE):
    lines = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@functools.cache
def _tokenizer():
    return tokenizers.Tokenizer.from_file(str(tokenizer_file(TOKENIZER_FILE)))


def library_token_counts(texts):
    return [
        len(_tokenizer().encode(text or "", add_special_tokens=False)) for text in texts
    ]
