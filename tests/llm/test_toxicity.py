"""Test the toxicity classifier on held-out texts. The toxic words and phrases are synthetic."""

import random

import pytest

from tallygate.llm import toxicity
from tallygate.llm.toxicity import ToxicityModel, TrainingOptions
from tallygate.session import create_local_dataframe
from tests.llm.corpus import (
    Document,
    assert_adds_columns,
    generate_text,
    create_documents_df,
)
from tests.support import rows

# "blunt" and "spoon" are toxic only in that order, either adjacent or one word apart.
TOXIC_PHRASES = ["grumblewort", "SNARFLE!", "blunt spoon", "blunt {} spoon"]
NON_TOXIC_PHRASES = ["", "spoon blunt", "spoon {} blunt"]


def generate_documents(rng, count):
    """Generate synthetic documents. Those with odd-numbered IDs are toxic."""

    def build_text(is_toxic):
        phrase = rng.choice(TOXIC_PHRASES if is_toxic else NON_TOXIC_PHRASES).format(
            generate_text(rng, 1)
        )
        return f"{generate_text(rng, rng.randint(2, 12))} {phrase} {generate_text(rng, rng.randint(2, 12))}"

    return [Document(doc_id, build_text(doc_id % 2)) for doc_id in range(count)]


def create_labels_df(spark, labels):
    return create_local_dataframe(spark, labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark, documents):
    labels = [(doc_id, doc_id % 2) for doc_id in range(4000)]
    labels += [(document.doc_id, 0) for document in documents] + [
        (1, None),
        (3, 0),
        (4, 7),
    ]
    docs_df = create_documents_df(
        spark, generate_documents(random.Random(0), 4000) + documents
    )
    return toxicity.train(
        docs_df, create_labels_df(spark, labels), TrainingOptions(shard_size=1500)
    )


def test_learns_sparse_model_of_unigrams_bigrams_and_skip_grams(spark, model):
    held_out_docs = generate_documents(random.Random(1), 400)
    retained_ids = {
        row.doc_id
        for row in rows(
            toxicity.drop_toxic(create_documents_df(spark, held_out_docs), model)
        )
    }
    assert len(retained_ids ^ set(range(0, 400, 2))) <= 4
    assert len(model.weights) < 500


@pytest.mark.parametrize("epochs", [3, 4])
def test_sharded_training_does_not_overshoot_on_common_words(spark, epochs):
    rng = random.Random(2)

    def build_text(doc_id):
        common_words = " ".join(
            f"common{word_id}" for word_id in rng.sample(range(40), 30)
        )
        return f"{common_words} {generate_text(rng, 5)}" + f" offence{doc_id % 30}" * (
            doc_id % 10 == 0
        )

    docs_df = create_documents_df(
        spark, [Document(doc_id, build_text(doc_id)) for doc_id in range(4500)]
    )
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(4000)]
    )
    model = toxicity.train(
        docs_df, labels_df, TrainingOptions(epochs=epochs, shard_size=500)
    )
    retained_ids = {
        row.doc_id
        for row in rows(toxicity.drop_toxic(docs_df.filter("doc_id >= 4000"), model))
    }
    assert retained_ids == {doc_id for doc_id in range(4000, 4500) if doc_id % 10}


def test_edge_case_scores_depend_only_on_full_text(spark, docs, documents, model):
    scores = dict(rows(toxicity.score(docs, model), "text", "score"))
    assert scores[None] == scores[""] == scores[" \t\r\n"]
    assert all(0 <= score < 0.5 for score in scores.values())
    expected = [(scores[document.text],) for document in documents]
    assert_adds_columns(
        toxicity.score(docs.repartition(5), model), documents, ["score"], expected
    )

    long_doc_df = create_documents_df(
        spark, [Document(1, "filler " * 300_000 + "grumblewort")]
    )
    assert rows(toxicity.drop_toxic(long_doc_df, model)) == []


def test_model_save_and_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert dict(zip(loaded.slots, loaded.weights)) == dict(
        zip(model.slots, model.weights)
    )


def test_model_trained_without_labels_scores_one_half(spark, docs):
    model = toxicity.train(docs, create_labels_df(spark, []), TrainingOptions(epochs=1))
    assert {row.score for row in rows(toxicity.score(docs, model))} == {0.5}
