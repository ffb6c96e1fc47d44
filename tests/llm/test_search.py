"""Tests for block-max search, checked against brute-force scoring of every pair."""

import math
import operator
import random

import pytest

from skyledger.llm import queries
from skyledger.llm.search import build_index, quantize, search_segment, top_k
from tests.comparison import assert_same_rows
from tests.llm.corpus import stored_rows, table


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query_vector in (vector for vector in vectors if vector[0] % 20 == 0):
        candidates = (vector for vector in vectors if vector[0] != query_id)
        scores = sorted(
            (-sum(map(operator.mul, query_vector, candidate)), vec_id)
            for vec_id, candidate in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


def test_nearest_vectors_match_brute_force(spark, corpus_dir):
    expected = brute_force_top_k(stored_rows(corpus_dir, "embeddings"), 20)
    assert_same_rows(queries.nearest_vectors(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "values",
    [[-1 / 64, 0.0, 1 / 64], [-(2.0**23), 2.0**23 - 1, 1 / 64]],
    ids=["ties", "huge"],
)
def test_top_k_matches_brute_force_across_segments_and_batches(
    spark, many_partitions, values
):
    rng = random.Random(19)
    rows = [
        (vec_id, rng.choices(values, k=5) if vec_id % 3 else [values[1]] * 5)
        for vec_id in range(-100, 400)
    ]
    vectors_df = quantize(table(spark, "embeddings", rows), 64)
    index = build_index(vectors_df, block_rows=4, segment_rows=70)
    result_df = top_k(index, vectors_df.filter("vec_id % 20 = 0"), 7, batch_rows=9)
    assert_same_rows(result_df, brute_force_top_k(rows, 7))


def test_prunes_blocks_that_cannot_reach_top_k(spark):
    rng = random.Random(20)
    # Each group of 100 rows has a different dominant term.
    rows = [
        (n, [rng.randint(0, 6) / 64 + (term == n // 100) for term in range(10)])
        for n in range(1_000)
    ]
    vectors_df = quantize(table(spark, "embeddings", rows), 64)
    blocks = build_index(vectors_df, block_rows=10).blocks.toArrow()
    query_batch = (
        vectors_df.filter("vec_id % 20 = 0")
        .selectExpr("*", "vec_id AS position")
        .toArrow()
    )
    hits, num_scored = search_segment(blocks, query_batch, 5)
    assert num_scored <= len(blocks) * len(query_batch) / 10
    actual = [
        (hit["query_id"], hit["vec_id"], hit["score"]) for hit in hits.to_pylist()
    ]
    assert_same_rows(
        actual, [(query_id, *rest) for query_id, _, *rest in brute_force_top_k(rows, 5)]
    )


def test_quantize_drops_vectors_whose_scores_could_overflow(spark):
    assert_same_rows(
        quantize(table(spark, "embeddings", [(1, [3e38]), (2, [-0.01])]), 64),
        [(2, [-1])],
    )
