"""Tests for the corpus pipeline on synthetic data and edge cases. The toxic word is made up."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallygate.scratch import materialize
from tallygate.session import create_local_dataframe
from tests.llm.corpus import replace_random_words, library_encoding, generate_text
from tests.support import assert_rows_equal, rows

DOCUMENTS_SCHEMA = """
    doc_id long, text string, lang string, source string, n_chars long,
    score string, n_removed string, leaks string, others string, key string"""


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    original = generate_text(rng, 2000)
    passage = generate_text(rng, 60)
    case_texts = {
        "toxic": f"{generate_text(rng, 20)} grumblewort",
        "original": original,
        "copy": original,
        "near copy": replace_random_words(rng, original, 1),
        "first quote": f"first words\n{passage}",
        "second quote": f"{passage} last words",
        "leak": generate_text(rng, 90),
        "long": generate_text(rng, 30_000),
        "null": None,
        "empty": "",
    }
    labelled_texts = {
        f"labelled {n}": generate_text(rng, 20) + " grumblewort" * (n % 2)
        for n in range(200)
    }
    return labelled_texts | case_texts


def write_input_tables(spark, input_dir, documents, labels, benchmark_items):
    tables = {
        "documents": create_local_dataframe(spark, documents, DOCUMENTS_SCHEMA),
        "labels": create_local_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_dataframe(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def test_each_stage_removes_only_targeted_content(spark, texts, tmp_path):
    documents = [
        (
            None if name == "long" else doc_id,
            text,
            None,
            name,
            text and len(text) or 0,
            *"abcde",
        )
        for doc_id, (name, text) in enumerate(texts.items())
    ]
    benchmark_text = " ".join(texts["leak"].split()[40:65])
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)]
    input_dir = write_input_tables(
        spark, tmp_path, [documents[0], *documents], labels, [(1, benchmark_text)]
    )

    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, input_dir))
        stage_outputs[name] = rows(docs)

    toxic_sources = {"toxic", *(f"labelled {n}" for n in range(1, 200, 2))}
    expected = [doc for doc in documents if doc[3] not in toxic_sources]
    assert_rows_equal(stage_outputs["toxicity"], [documents[0], *expected])
    expected = [doc for doc in expected if doc[3] not in ("copy", "near copy", "empty")]
    assert_rows_equal(stage_outputs["simhash_near_dedup"], expected)
    deduped_texts = {"first quote": "first words", "second quote": "last words"}
    expected = [
        (
            (doc[0], deduped, *doc[2:4], len(deduped), *doc[5:])
            if (deduped := deduped_texts.get(doc[3]))
            else doc
        )
        for doc in expected
    ]
    assert_rows_equal(stage_outputs["substring_dedup"], expected)
    expected = [doc for doc in expected if doc[3] != "leak"]
    assert_rows_equal(stage_outputs["benchmark_decontamination"], expected)
    expected_token_ids = {
        doc[3]: library_encoding().encode_ordinary(doc[1] or "") for doc in expected
    }
    assert {
        row.source: row.ids for row in stage_outputs["bpe_encoding"]
    } == expected_token_ids
    assert all(row.n_tokens == len(row.ids) for row in stage_outputs["bpe_encoding"])


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        rows(
            corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], [], []))
        )
        == []
    )


def test_keeps_clean_documents_when_labels_and_benchmark_are_empty(
    spark, texts, tmp_path
):
    documents = [(n, texts[f"labelled {n}"], *[None] * 8) for n in range(5)]
    encoded_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, documents, [], [])
    )
    assert sorted(row.doc_id for row in rows(encoded_df)) == list(range(5))


@pytest.mark.parametrize(
    "extra",
    [
        [],
        [
            "meta.url",
            "a b",
            "back`tick",
            "KEY",
            "Score",
            "spans",
            "n_words",
            "fingerprint",
            "id",
        ],
    ],
)
def test_stages_preserve_optional_extra_columns(spark, texts, tmp_path, extra):
    input_dir = write_input_tables(spark, tmp_path, [], [], [])
    quotes = [(1, texts["first quote"]), (2, texts["second quote"])]
    docs = create_local_dataframe(spark, quotes, "doc_id long, text string")
    docs = docs.select(*(lit(name).alias(name) for name in extra), "*")
    for _name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, input_dir))
        assert docs.columns == [*extra, "doc_id", "text"]
    assert_rows_equal(
        rows(docs), [(*extra, 1, "first words"), (*extra, 2, "last words")]
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).drop("ids")
    assert_rows_equal(rows(encoded_df), [(*extra, 1, 2), (*extra, 2, 2)])
