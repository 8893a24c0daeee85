"""Test the built-in queries on realistic and empty tables against SQL and Python references."""

import hashlib
import html
import re
import zlib
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from tallygate.llm import queries, sql
from tests.llm import corpus
from tests.support import assert_rows_equal, run_duckdb_sql, started

QUERIES = [
    queries.suffix_array_dedup,
    queries.substring_dedup,
    queries.nearest_embeddings,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.simhash_components,
    queries.document_token_counts,
    queries.bpe_round_trip,
    queries.page_main_texts,
    queries.benchmark_leaks,
]
STATEMENTS = {
    queries.suffix_array_dedup: sql.PASSAGE_DEDUP_SQL,
    queries.substring_dedup: sql.SUBSTRING_DEDUP_SQL,
    queries.nearest_embeddings: sql.NEAREST_EMBEDDINGS_SQL,
}


@pytest.fixture(scope="module")
def result_of(spark, shop_folder):
    with started(QUERIES, spark, shop_folder) as get_result:
        yield lambda query: sorted(get_result(query).rows)


@pytest.fixture(scope="module")
def stored(shop_folder):
    return run_duckdb_sql(
        shop_folder, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(result_of, shop_folder, query):
    expected = run_duckdb_sql(shop_folder, STATEMENTS[query])
    assert result_of(query)[0]._fields == expected[0]._fields
    assert_rows_equal(result_of(query), expected)


def test_language_model_scores(result_of, stored):
    held_out = [assign_fold(doc.doc_id, 7) == 2 for doc in stored]
    baseline = corpus.unigram_scores(
        [doc.text for doc in stored], [not flag for flag in held_out]
    )
    actual = result_of(queries.language_model_scores)
    assert [row[:2] for row in actual] == [
        (doc.doc_id, flag) for doc, flag in zip(stored, held_out)
    ]
    assert all(
        row[2:6] == pytest.approx(scores, rel=1e-11)
        for row, scores in zip(actual, baseline)
    )
    held_out_rows = [row for row in actual if row.held_out]
    assert (
        sum(row.base_score for row in held_out_rows)
        < sum(row.score for row in held_out_rows)
        < 0
    )


def test_toxicity_scores(result_of, stored, shop_folder):
    labels = dict(run_duckdb_sql(shop_folder, "SELECT doc_id, toxic FROM labels"))
    actual = result_of(queries.toxicity_scores)
    assert [row[:2] for row in actual] == [
        (doc.doc_id, assign_fold(doc.doc_id, 5) == 0) for doc in stored
    ]
    assert all(row.predicted == (row.score >= 0.5) for row in actual)
    held_out_rows = [row for row in actual if row.held_out and row.doc_id in labels]
    baseline_accuracy = fmean(labels[row.doc_id] == 0 for row in held_out_rows)
    assert (
        fmean(row.predicted == labels[row.doc_id] for row in held_out_rows)
        > baseline_accuracy
    )


def test_simhash_components(result_of, stored):
    min_ids = {}
    expected = [
        (doc.doc_id, f"{fingerprint:016x}", min_ids.setdefault(component, doc.doc_id))
        for doc, (fingerprint, component) in zip(
            stored, corpus.simhash_components(stored)
        )
    ]
    assert result_of(queries.simhash_components) == expected


def test_document_token_counts(result_of, stored):
    counts = corpus.library_token_counts(doc.text for doc in stored)
    expected = [
        (doc.doc_id, len(doc.text.encode()), n, n > 512)
        for doc, n in zip(stored, counts)
    ]
    assert result_of(queries.document_token_counts) == expected


def test_bpe_round_trip(result_of, stored):
    encoded = [corpus.library_encoding().encode_ordinary(doc.text) for doc in stored]
    assert result_of(queries.bpe_round_trip) == [
        (
            doc.doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(doc.text),
        )
        for doc, ids in zip(stored, encoded)
    ]


def test_page_main_texts(result_of, shop_folder):
    def extract_article(page_html):
        inner_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = run_duckdb_sql(
        shop_folder, "SELECT page_id, url, html FROM pages ORDER BY page_id"
    )
    expected = [
        (*page[:2], extract_article(page.html), len(extract_article(page.html)))
        for page in pages
    ]
    assert result_of(queries.page_main_texts) == expected


def test_benchmark_leaks(result_of, stored, shop_folder):
    def extract_trigrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(words, words[1:], words[2:]))

    benchmark = sorted(run_duckdb_sql(shop_folder, "FROM benchmark"))
    items = [(item_id, extract_trigrams(text)) for item_id, text in benchmark]
    expected = [
        [
            item_id
            for item_id, trigrams in items
            if 2 * len(trigrams & doc_trigrams) > len(trigrams)
        ]
        for doc_trigrams in (extract_trigrams(doc.text) for doc in stored)
    ]
    actual = result_of(queries.benchmark_leaks)
    assert any(expected)
    assert [(row.contaminated, row.item_ids) for row in actual] == [
        (bool(e), e) for e in expected
    ]


def test_empty_tables_return_empty_results(spark, shop_folder, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages", "benchmark"):
        schema = pq.read_schema(f"{shop_folder}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    with started(QUERIES, spark, str(tmp_path)) as get_result:
        assert [get_result(query).rows for query in QUERIES] == [[]] * len(QUERIES)
