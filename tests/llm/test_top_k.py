"""Tests for exact top-k search, using brute-force reference results."""

import math
import random

import pytest

from fleettally.llm.queries import nearest_vectors
from fleettally.llm.queries_sql import NEAREST_VECTORS_SQL
from fleettally.llm.top_k import top_k
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import table


def make_embeddings_df(spark, element_type, data):
    return table(spark, f"vec_id bigint, embedding array<{element_type}>", data)


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize(
    "tiling", [{}, {"block_rows": 7, "shard_rows": 25, "fan_in": 3}]
)
def test_top_k_with_ties_matches_brute_force_for_any_tiling(spark, tiling):
    rng = random.Random(1)
    data = [
        (n, [2, 2, 2] if n % 3 == 0 else rng.choices(range(-2, 3), k=3))
        for n in range(300)
    ]
    result_df = top_k(
        make_embeddings_df(spark, "int", data[::10]),
        make_embeddings_df(spark, "int", data),
        6,
        **tiling,
    )
    assert_rows_equal(result_df, brute_force_top_k(data[::10], data, 6))


def test_ignores_invalid_vectors_and_duplicate_ids(spark):
    valid = [(1, [1.0, 0.5]), (2, [0.25]), (3, []), (4, [-1.0, 2.0, 7.0])]
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    df = make_embeddings_df(
        spark, "float", valid + invalid + [(1, [1.0, 0.5]), (2, [8.0])]
    )
    assert_rows_equal(
        top_k(df, df, 20, shard_rows=1), brute_force_top_k(valid, valid, 20)
    )
    assert top_k(df, df.limit(0), 3).isEmpty() and top_k(df.limit(0), df, 3).isEmpty()


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    query_df = make_embeddings_df(spark, "bigint", [(0, [2**30 + 1])])
    candidates_df = make_embeddings_df(
        spark, "bigint", [(0, [2**30 + 1]), (1, [2**60])]
    )
    expected = [(0, 1, 1, 2**63 - 1), (0, 2, 0, (2**30 + 1) ** 2)]
    assert_rows_equal(top_k(query_df, candidates_df, 2, skip_own_id=False), expected)


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        nearest_vectors(spark, sample_dir), sample_dir, NEAREST_VECTORS_SQL
    )
