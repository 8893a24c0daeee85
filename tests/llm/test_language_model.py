"""Tests for the Bloom filter language model against an exact-count reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallygate.llm import bloom, language_model
from tests.llm.corpus import (
    Document,
    assert_adds_columns,
    create_documents_df,
    unigram_scores,
    words_of,
)
from tests.support import assert_rows_equal, rows


def quantise_count(count):
    return 2 ** round(math.log2(count)) if count > 0 else 0


def exact_scores(texts, order):
    """Compute reference scores for the training texts without a Bloom filter."""
    tokenized = [["", *words_of(text, lower=True), ""] for text in texts]

    def iter_ngrams_by_token(tokens):
        for end in range(1, len(tokens)):
            yield [tuple(tokens[end - n : end + 1]) for n in range(min(order, end + 1))]

    counts = Counter(
        ngram
        for tokens in tokenized
        for ngrams in iter_ngrams_by_token(tokens)
        for ngram in ngrams
    )
    total_tokens = sum(len(tokens) - 1 for tokens in tokenized)
    context_masses = Counter()
    for ngram, count in counts.items():
        context_masses[ngram[:-1]] += count - 1

    def interpolate_probability(unigram, *higher_order_ngrams):
        prob = (quantise_count(counts[unigram] - 1) + 1) / total_tokens
        for ngram in higher_order_ngrams:
            mass = quantise_count(context_masses[ngram[:-1]])
            weight = min(mass / (quantise_count(counts[ngram[:-1]] - 1) + 1), 0.9)
            prob = (
                weight * quantise_count(counts[ngram] - 1) / max(mass, 1)
                + (1 - weight) * prob
            )
        return prob

    return [
        sum(
            math.log10(interpolate_probability(*ngrams))
            for ngrams in iter_ngrams_by_token(tokens)
        )
        for tokens in tokenized
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.7, len(keys))
    shard_ids = bloom.assign_shards(keys, 3)
    bloom_filter = bloom.LogFrequencyFilter.of(
        [
            bloom.build_shard(keys[shard_ids == n], counts[shard_ids == n])
            for n in range(3)
        ]
    )
    level_errors = bloom_filter.levels(keys) - bloom.quantise_counts(counts)
    assert level_errors.min() == 0
    assert np.mean(level_errors > 0) < 0.005
    assert np.mean(bloom_filter.levels(absent_keys) > 0) < 0.005
    assert (
        np.abs(
            np.log2(bloom.dequantise_levels(bloom.quantise_counts(counts)) / counts)
        ).max()
        <= 0.5
    )


@pytest.mark.parametrize("order", [2, 3])
def test_broadcast_and_sharded_scores_match_reference(
    docs, documents, order, monkeypatch
):
    monkeypatch.setattr(language_model, "LOT_TEXT_BYTES", 50_000)
    model = language_model.train(docs, order, shard_text_bytes=100_000)
    texts = [document.text for document in documents]
    assert model.shard_count > 3
    assert model.tokens == sum(len(words_of(text)) + 1 for text in texts)

    broadcast_scores = dict(rows(language_model.score(docs, model), "text", "score"))
    # Scores differ only on Bloom filter false positives, which most texts do not hit.
    errors = np.abs(
        [broadcast_scores[text] for text in texts]
        - np.array(exact_scores(texts, order))
    )
    assert np.median(errors) < 1e-9
    assert errors.sum() < 0.002 * model.tokens
    sharded_df = language_model.score(docs, model, max_broadcast_bytes=0)
    assert_adds_columns(
        sharded_df, documents, ["score"], [(broadcast_scores[text],) for text in texts]
    )


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(0)

    def generate_random_walk():
        states = np.cumsum([rng.randrange(200), *rng.choices([1, 2, 7], k=99)]) % 200
        return [f"w{state}" for state in states]

    train_documents = [
        Document(doc_id, " ".join(generate_random_walk())) for doc_id in range(99)
    ]
    model = language_model.train(create_documents_df(spark, train_documents))
    words = generate_random_walk()
    held_out = [
        Document(1, " ".join(words)),
        Document(2, " ".join(rng.sample(words, len(words)))),
    ]
    scores = dict(
        rows(
            language_model.score(create_documents_df(spark, held_out), model),
            "doc_id",
            "score",
        )
    )
    assert scores[2] < 100 * math.log10(1 / 200) < 3 * scores[1] < 0


@pytest.mark.parametrize("head_bytes", [0, 3000])
def test_unigram_baseline_is_exact_regardless_of_broadcast_size(
    docs, documents, head_bytes
):
    train_mask = [
        document.doc_id is not None and document.doc_id % 2 != 0
        for document in documents
    ]
    texts = [document.text for document in documents]
    expected = dict(zip(texts, unigram_scores(texts, train_mask)))
    scored_df = language_model.unigram_baseline(
        docs, col("doc_id") % 2 != 0, head_bytes
    )
    actual = rows(
        scored_df, "text", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert len(actual) == len(documents)
    assert all(
        row[1:] == pytest.approx(expected[row.text], rel=1e-11) for row in actual
    )


def test_empty_model_scores_zero_with_and_without_broadcast(spark, docs):
    empty_df = create_documents_df(spark, [])
    model = language_model.train(empty_df)
    for broadcast_limit in (0, -1):
        assert {
            row.score
            for row in rows(language_model.score(docs, model, broadcast_limit))
        } == {0}
        assert rows(language_model.score(empty_df, model, broadcast_limit)) == []


def test_save_and_load_preserves_scores(spark, docs, tmp_path):
    model = language_model.train(docs, order=3, shard_text_bytes=100_000)
    model.save(str(tmp_path))
    loaded = language_model.NgramModel.load(spark, str(tmp_path))
    assert_rows_equal(
        rows(language_model.score(docs, loaded)),
        rows(language_model.score(docs, model)),
    )
