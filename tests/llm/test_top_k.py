"""Test histogram-based top-k selection against a full sort of all scores."""

import random

import pytest

from headline_signals.llm.queries import nearest_vectors
from headline_signals.llm.queries_sql import NEAREST_VECTORS
from headline_signals.llm.top_k import MAX_SCORE, quantize, top_k
from headline_signals.sources.tables import create_dataframe
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.helpers import with_conflicting_columns


def vectors(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        dot_products = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(-MAX_SCORE, min(score, MAX_SCORE)), vec_id)
            for score, vec_id in dot_products
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        )


def test_top_k_matches_brute_force_with_ties_across_tiles_and_rounds(spark):
    rng = random.Random(3)
    rows = [
        (n, [rng.randint(-9, 9) for _ in range(4)] if n % 3 else [7, 7, -7, 7])
        for n in range(-50, 250)
    ]
    neighbors = top_k(
        vectors(spark, rows[::4]), vectors(spark, rows), 7, block_rows=40, bin_bits=4
    )
    assert_rows_equal(neighbors, brute_force_top_k(rows[::4], rows, 7))


@pytest.mark.parametrize("large", [2**28 + 1, 2**63 - 1])
def test_edge_case_vectors_and_large_scores_with_fewer_than_k_candidates(spark, large):
    valid_rows = [
        (1, [large, 1]),
        (2, [large, 2]),
        (3, [-large]),
        (4, []),
        (5, [0, 3, 5]),
    ]
    df = vectors(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (5, [0, 2]),
            (6, None),
            (7, [1, None]),
            (None, [1]),
        ],
    )
    assert_rows_equal(
        top_k(df, df, 9, bin_bits=21), brute_force_top_k(valid_rows, valid_rows, 9)
    )


def test_query_without_candidates_returns_no_rows(spark):
    single_row_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        top_k(single_row_df, single_row_df, 3).isEmpty()
        and top_k(empty_df, empty_df, 3).isEmpty()
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.999],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    df = create_dataframe(spark, zip(embeddings), "embedding array<float>")
    assert [row[0] for row in df.select(quantize(df.embedding, 256)).collect()] == [
        [128, -1, 255],
        *[None] * 4,
    ]


def test_nearest_vectors_matches_reference_sql(spark, medium_dir):
    assert (
        assert_matches_sql(
            nearest_vectors(spark, medium_dir), medium_dir, NEAREST_VECTORS
        )
        > 0
    )
