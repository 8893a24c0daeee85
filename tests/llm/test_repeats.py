"""Test suffix array and suffix tree deduplication against brute-force window counts."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tallygate.llm import packed, suffix_array, suffix_tree
from tallygate.llm.suffix_array import remove_repeated_passages
from tallygate.llm.suffix_tree import (
    PrefixPlan,
    path_fingerprints,
    remove_repeated_substrings,
)
from tallygate.llm.words import split_words
from tallygate.session import create_local_dataframe
from tests.llm.corpus import CONFLICTING_COLUMNS, find_repeated_word_positions, words_of
from tests.support import assert_rows_equal, get_physical_plan, rows, setting


def assert_repeats_removed(result_df, documents, window):
    def summarize(doc_id, text, n_words, positions):
        return (
            doc_id,
            " ".join(words_of(text)) if positions else text,
            n_words,
            frozenset(positions),
        )

    expected = []
    for doc, positions in zip(
        documents, find_repeated_word_positions([doc.text for doc in documents], window)
    ):
        words = words_of(doc.text)
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in positions
        )
        expected.append(
            summarize(
                doc.doc_id,
                deduped_text if positions else doc.text,
                len(words),
                positions,
            )
        )

    actual = []
    for row in result_df.toArrow().to_pylist():
        positions = [
            n
            for span in row["removed_spans"]
            for n in range(span["start"], span["end"])
        ]
        assert row["n_removed"] == len(positions)
        assert [row[name] for name in CONFLICTING_COLUMNS] == [
            None,
            *CONFLICTING_COLUMNS[1:],
        ]
        actual.append(summarize(row["doc_id"], row["text"], row["n_words"], positions))
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize(("min_words", "bucket_size"), [(50, 2000), (35, 8), (3, 50)])
def test_suffix_array_dedup_matches_brute_force(
    docs, documents, min_words, bucket_size
):
    assert_repeats_removed(
        remove_repeated_passages(docs, min_words, bucket_size), documents, min_words
    )


@pytest.mark.parametrize(("window", "group_size"), [(35, 2**20), (35, 500), (3, 2000)])
def test_suffix_tree_dedup_matches_brute_force(docs, documents, window, group_size):
    assert_repeats_removed(
        remove_repeated_substrings(docs, window, group_size), documents, window
    )


def test_dedup_is_correct_when_hot_keys_exceed_list_limits(
    docs, documents, monkeypatch
):
    monkeypatch.setattr(suffix_array, "MAX_LISTED_SEEDS", 1)
    monkeypatch.setattr(suffix_tree, "MAX_LISTED_PREFIXES", 1)
    assert_repeats_removed(remove_repeated_passages(docs, bucket_size=5), documents, 50)
    assert_repeats_removed(
        remove_repeated_substrings(docs, group_size=500), documents, 35
    )


def test_finds_unique_windows_when_leaves_span_many_chunks(monkeypatch):
    monkeypatch.setattr(packed, "CHUNK_RECORDS", 7)
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(["a", "b"], 40)) for _ in range(30)]
    null_offsets = pa.nulls(len(texts), pa.list_(pa.int32()))
    table = pa.table(
        {"key": range(30), "text": texts, "starts": null_offsets, "ends": null_offsets}
    )
    plan = SimpleNamespace(value=PrefixPlan(10, 1, [None] * 4))
    (actual,) = suffix_tree._find_unique_windows(
        0, suffix_tree._partition_leaves(table.to_batches(1), plan)
    )

    windows = {
        (key, n): text[2 * n :][:19]
        for key, text in enumerate(texts)
        for n in range(31)
    }
    counts = Counter(windows.values())
    expected = [pos for pos, window in windows.items() if counts[window] == 1]
    assert_rows_equal(
        zip(actual["key"].to_pylist(), actual["start"].to_pylist()), expected
    )


def test_frequent_prefixes_are_extended_until_groups_are_balanced(spark):
    texts = [
        " ".join(f"the of {doc_id}_{n}" for n in range(200)) for doc_id in range(20)
    ]
    df = create_local_dataframe(spark, list(enumerate(texts)), "key long, text string")
    plan = PrefixPlan.of(df, window=35, group_size=500)
    words = split_words(pa.array(texts))
    groups = plan.groups_of(
        path_fingerprints(words, np.flatnonzero(words.remaining >= 35), 35)
    )
    assert [len(prefixes) for prefixes in plan.lengthened] == [2, 1, 0, 0]
    assert np.bincount(groups).max() < 600


def test_dedup_preserves_line_breaks_and_shuffles_text_once(spark):
    records = [(1, "Title\n\nx y z\nlast  line", "old"), (2, "x y z", "old")]
    df = create_local_dataframe(
        spark, records, "number int, body string, n_removed string"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        deduped_df = remove_repeated_substrings(
            df.repartition(2), 3, 500, "number", "body"
        )
        actual = [row[:4] for row in rows(deduped_df)]
    assert_rows_equal(actual, [(1, "Title\n\nlast  line", 6, 3), (2, "", 3, 3)])
    assert any(
        "text" in line
        for line in get_physical_plan(deduped_df).splitlines()
        if "ReusedExchange" in line
    )
