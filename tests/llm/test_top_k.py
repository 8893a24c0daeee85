"""Test threshold-based top-k search against brute-force scoring with exact Python integers."""

import math
import random

import pytest
from pyspark.sql.functions import col

from tallygate.llm.top_k import quantise, top_k
from tallygate.session import create_local_dataframe
from tests.support import assert_rows_equal, rows


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries.items():
        scores = [
            (
                max(
                    -(2**63), min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1)
                ),
                vec_id,
            )
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        scores.sort(key=lambda entry: (-entry[0], entry[1]))
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def create_vectors_df(spark, vectors):
    rows_with_conflicting_columns = [(*vector, "score", "block") for vector in vectors]
    schema = "vec_id long, embedding array<long>, score string, block string"
    return create_local_dataframe(spark, rows_with_conflicting_columns, schema)


@pytest.mark.parametrize(
    ("k", "parts", "block_components"), [(7, 2, 300), (1, 4, 9999), (999, 3, 900)]
)
def test_top_k_matches_brute_force_on_ties_duplicates_and_edge_cases(
    spark, k, parts, block_components
):
    rng = random.Random(0)
    vectors = {n: [rng.randint(-4, 3) for _ in range(6)] for n in range(-20, 180)}
    vectors |= dict.fromkeys(range(200, 300), [3, 3, -1, 0, 2, 1])
    vectors |= {300: [], 301: [9], 304: [0] * 6, 308: [-9] * 8}
    invalid_rows = [
        (400, None),
        (404, [1, None]),
        (None, [9] * 6),
        (4, vectors[4]),
        (8, [99] * 6),
    ]
    df = create_vectors_df(spark, [*vectors.items(), *invalid_rows])

    result_df = top_k(df.filter("vec_id % 4 = 0"), df, k, True, parts, block_components)
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 4 == 0}
    assert_rows_equal(rows(result_df), brute_force_top_k(queries, vectors, k))


def test_scores_are_exact_for_large_components(spark):
    large_values = [2**12 + 1, 2**12, 2**27 + 1, 2**27, 2**40, -(2**40)]
    vectors = {n: [value, 1 - n] for n, value in enumerate(large_values)}
    df = create_vectors_df(spark, vectors.items())
    assert_rows_equal(
        rows(top_k(df, df, 5, block_components=2)),
        brute_force_top_k(vectors, vectors, 5),
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [None], [math.nan], [-math.inf, 0.0]]
    df = create_local_dataframe(
        spark, [(vector,) for vector in vectors], "v array<float>"
    )
    quantised = [row[0] for row in rows(df.select(quantise(col("v"), 64)))]
    assert quantised == [[32, -1], [], None, None, None, None]
