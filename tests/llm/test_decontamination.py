"""Tests that decontamination flags injected benchmark items without false positives.

All benchmark items are synthetic.
"""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygate.llm import latent
from tallygate.llm.decontamination import (
    MatchOptions,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from tallygate.llm.phrases import PhraseMatcher
from tallygate.llm.words import split_terms
from tallygate.session import create_local_dataframe
from tests.llm.corpus import (
    Document,
    assert_adds_columns,
    generate_text,
    create_documents_df,
)
from tests.support import rows

NUMBERS = st.lists(st.integers(0, 3), max_size=80)


@given(NUMBERS, NUMBERS)
@settings(deadline=None, database=None)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for j, right_token in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_token == right_token
                else max(row[-1], prev_row[j + 1])
            )
    assert lcs_length(left, right) == row[-1]


@given(st.lists(st.text("ab ", max_size=150), min_size=1, max_size=4), st.randoms())
@settings(deadline=None, database=None)
def test_phrase_matcher_agrees_with_regex_search(texts, rng):
    texts = [" ".join(text.split()) for text in texts]
    words = [*" ".join(texts).split(), "a"]
    phrases = [
        " ".join(words[rng.randrange(len(words)) :][:size]) for size in range(1, 25, 2)
    ]
    expected = [
        (text_index, phrase_index, text[: match.start()].count(" "))
        for text_index, text in enumerate(texts)
        for phrase_index, phrase in enumerate(phrases)
        for match in re.finditer(rf"\b(?={phrase}\b)", text)
    ]
    matcher = PhraseMatcher(split_terms(pa.array(phrases)))
    assert sorted(matcher.find(split_terms(pa.array(texts)))) == expected


def test_randomised_svd_approximates_exact_singular_values(spark):
    rng = random.Random(0)
    topics = [[f"t{topic}w{word}" for word in range(25)] for topic in range(6)]
    corpora = [
        [" ".join(rng.choices(topic, k=30)) for topic in topics * size]
        for size in (50, 5)
    ]
    dfs = [
        create_local_dataframe(spark, list(zip(texts)), "text string").repartition(3)
        for texts in corpora
    ]
    space = latent.fit(*dfs, rank=6)

    def build_tfidf_matrix(texts):
        words = split_terms(pa.array(texts))
        passages = latent.Passages.of(words, latent.term_slots(words.fingerprints()))
        dense = np.zeros((len(passages), len(space.basis)))
        weights = space.idf[passages.slots] * passages.frequencies
        dense[passages.rows, space.columns[passages.slots]] = weights
        assert space.project(passages) == pytest.approx(dense @ space.basis, abs=1e-4)
        return (
            dense / np.linalg.norm(dense, axis=1, keepdims=True) / np.sqrt(len(texts))
        )

    tfidf = np.vstack([build_tfidf_matrix(texts) for texts in corpora])
    singular_values = np.linalg.svd(tfidf, compute_uv=False)[:6]
    assert np.linalg.norm(tfidf @ space.basis, axis=0) == pytest.approx(
        singular_values, rel=0.01
    )


def test_rank_scales_with_benchmark_size(spark):
    rng = random.Random(5)
    df = create_local_dataframe(
        spark, [(generate_text(rng, 20),) for _ in range(900)], "text string"
    )
    ranks = [
        latent.fit(df, benchmark).basis.shape[1] for benchmark in (df.limit(200), df)
    ]
    assert ranks == [128, 180]


@pytest.mark.parametrize("block_bytes", [2**22, 6000])
def test_detects_verbatim_and_paraphrased_items_but_not_fragments(
    spark, documents, block_bytes
):
    rng = random.Random(3)
    items = {item_id: generate_text(rng, 12 + 3 * item_id) for item_id in range(25)}

    def paraphrase(text):
        words = text.split()
        words[1:-5:3] = [f"{word}ish" for word in words[1:-5:3]]
        return " ".join(words)

    def reformat(text):
        return text.title().replace("Ss", "ß").replace(" ", ",\n")

    injected = [(text, [item_id]) for item_id, text in items.items()]
    injected += [(reformat(text), [item_id]) for item_id, text in items.items()]
    injected += [(paraphrase(items[item_id]), [item_id]) for item_id in range(3, 25)]
    injected += [
        (f"{items[9]} {generate_text(rng, 30_000)} {items[2]} {items[9]}", [2, 9])
    ]
    injected += [(" ".join(text.split()[-5:]), []) for text in items.values()]
    injected += [(" ".join(reversed(text.split())), []) for text in items.values()]
    cases = [(document, []) for document in documents] + [
        (
            Document(
                n, f"{generate_text(rng, n % 40)} {text} {generate_text(rng, n % 7)}"
            ),
            leaked_ids,
        )
        for n, (text, leaked_ids) in enumerate(injected)
    ]
    edge_case_items = [
        (0, items[0]),
        (90, None),
        (91, ""),
        (92, "ka lo"),
        (None, generate_text(rng, 20)),
    ]
    benchmark = create_local_dataframe(
        spark, [*items.items(), *edge_case_items], "item_id long, text string"
    )

    all_documents = [document for document, _ in cases]
    result_df = find_leaks(
        create_documents_df(spark, all_documents),
        benchmark,
        MatchOptions(block_bytes=block_bytes),
    )
    assert_adds_columns(
        result_df,
        all_documents,
        ["leaks.item_id"],
        [(leaked_ids,) for _, leaked_ids in cases],
    )


def test_detects_all_verbatim_items_in_large_benchmark(spark):
    rng = random.Random(4)
    items = [generate_text(rng, 8 + i % 11) for i in range(3000)]
    texts = [
        f"{generate_text(rng, rng.randint(20, 60))} {item} {generate_text(rng, 40)}"
        for item in items
    ]
    benchmark = create_local_dataframe(
        spark, list(enumerate(items)), "item_id long, text string"
    )
    docs = create_local_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    )
    actual = rows(find_leaks(docs, benchmark), "doc_id", "leaks.item_id")
    assert sum(doc_id in leaked_ids for doc_id, leaked_ids in actual) == len(items)


def test_paraphrased_question_is_flagged_only_when_answer_is_present(spark, documents):
    question = "which river runs through the old walled town of Quill and powers its seven mills"
    paraphrase = "The stream that runs through the ancient town of Quill and drives its seven mills"
    items = [(1, question, "Marrow")]
    benchmark = create_local_dataframe(
        spark, items, "item_id long, text string, key string"
    )
    texts = [
        f"{paraphrase} is the Marrow.",
        f"{paraphrase} is dry in June.",
        f"{question}?",
    ]
    docs = create_documents_df(
        spark, [Document(*fields) for fields in enumerate(texts)] + documents
    )
    actual = rows(
        find_leaks(docs, benchmark, answer_column="key"), "doc_id", "leaks.has_answer"
    )
    assert {doc_id: flags for doc_id, flags in actual if flags} == {
        0: [True],
        2: [False],
    }


def test_short_and_unsegmented_items_require_verbatim_match(spark, documents):
    items = [
        "Who founded the town of Quill?",
        "哪条河流经奎尔古城并推动七座磨坊",
        "Is 17 > 23?",
    ]
    benchmark = create_local_dataframe(
        spark, list(enumerate(items)), "item_id long, text string"
    )
    injected = [
        ("Quiz: “WHO founded the\ntown of Quill”, and when?", [0]),
        (f"请问{items[1]}呢。", [1]),
        ("So is 17 > 23? No.", [2]),
        ("Who founded the town of Quillon, and is 17 > 230?", []),
        ("The town of Quill, who founded it?", []),
        (items[1][:-1], []),
    ]
    all_documents = [
        Document(doc_id, text) for doc_id, (text, _) in enumerate(injected)
    ] + documents
    expected = [(leaked_ids,) for _, leaked_ids in injected] + [([],)] * len(documents)
    docs = create_documents_df(spark, all_documents)
    assert drop_contaminated(docs, benchmark).count() == len(all_documents) - 3
    assert_adds_columns(
        find_leaks(docs, benchmark), all_documents, ["leaks.item_id"], expected
    )


def test_warns_and_skips_items_likely_to_match_by_chance(spark, docs):
    benchmark = create_local_dataframe(
        spark, [(7, "ka lo"), (8, None)], "item_id long, text string"
    )
    with pytest.warns(UserWarning, match=r"prove a leak: \[7\]"):
        assert drop_contaminated(docs, benchmark).count() == docs.count()
