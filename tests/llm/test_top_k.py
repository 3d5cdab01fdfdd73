"""Test branch-and-bound top-k search against brute-force scoring with Python integers."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from presslake.llm import queries
from presslake.llm.top_k import (
    Columns,
    quantise_vector,
    find_pairs_meeting_threshold,
    top_k_inner_products,
)
from presslake.sources.tables import create_local_dataframe
from tests.llm.samples import read_parquet_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, corpus_rows, k):
    results = []
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


def search(spark, query_rows, corpus_rows, k, **options):
    conflicting_columns = {
        name: lit("mine") for name in ("score", "rank", "id", "query_block")
    }
    input_dfs = (
        create_local_dataframe(spark, rows, VECTORS_SCHEMA).withColumns(
            conflicting_columns
        )
        for rows in (query_rows, corpus_rows)
    )
    return sorted(map(tuple, top_k_inner_products(*input_dfs, k, **options).collect()))


def test_pruning_keeps_all_pairs_meeting_threshold():
    rng = np.random.default_rng(0)
    query_vectors, corpus_vectors = (
        rng.integers(-99, 99, (70, count)) // np.arange(1, 71)[:, None]
        for count in (20, 900)
    )
    scores = query_vectors.T @ corpus_vectors
    thresholds = np.sort(scores)[:, -3]
    query_indices, candidate_indices, actual_scores = find_pairs_meeting_threshold(
        Columns.of(query_vectors * 1.0),
        Columns.of(corpus_vectors * 1.0),
        thresholds * 1.0,
    )
    assert np.array_equal(
        [query_indices, candidate_indices], np.nonzero(scores >= thresholds[:, None])
    )
    assert np.array_equal(actual_scores, scores[query_indices, candidate_indices])


@pytest.mark.parametrize(
    ("spread", "values_per_block"), [(100, 10**6), (100, 3000), (1, 20_000)]
)
def test_top_k_with_ties_is_exact_for_any_block_size(spark, spread, values_per_block):
    vectors = np.random.default_rng(spread).integers(-spread, spread + 1, (900, 40))
    vectors[::3] = vectors[0]
    corpus_rows = list(enumerate(vectors.tolist()))
    assert search(
        spark, corpus_rows[::10], corpus_rows, 5, values_per_block=values_per_block
    ) == brute_force_top_k(corpus_rows[::10], corpus_rows, 5)


def test_edge_case_vectors(spark):
    valid_rows = [
        (1, [3, 4]),
        (2, []),
        (3, [0, 0]),
        (4, [-1]),
        (5, [1, 1, 7]),
        (5, [1, 1, 7]),
        (6, [2**31, 1]),
        (7, [2**31, 2]),
    ]
    corpus_rows = [*valid_rows, (8, None), (9, [1, None]), (None, [9, 9])]
    assert search(spark, corpus_rows, corpus_rows, 20) == brute_force_top_k(
        valid_rows[:5] + valid_rows[6:], valid_rows, 20
    )
    assert search(spark, [(1, [2**62])], [(2, [4]), (3, [-4])], 2) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, -(2**63)),
    ]


@pytest.mark.parametrize(
    ("asked", "stored"),
    [([], []), ([(1, [1])], []), ([], [(1, [1])]), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_rows_without_candidate_pairs(spark, asked, stored):
    assert search(spark, asked, stored, 5) == []


def test_quantisation_rounds_down_and_rejects_non_finite_values(spark):
    rows = [
        ([0.5, -0.001, 0.0],),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
        (None,),
    ]
    quantised_df = create_local_dataframe(spark, rows, "embedding array<float>").select(
        quantise_vector("embedding", 256)
    )
    assert [row[0] for row in quantised_df.collect()] == [
        [128, -1, 0],
        None,
        None,
        None,
        None,
    ]


def test_query_matches_brute_force(spark, medium_dir):
    corpus_rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in read_parquet_rows(medium_dir, "embeddings")
    ]
    expected = brute_force_top_k(
        [row for row in corpus_rows if row[0] % 50 == 0], corpus_rows, 5
    )
    assert (
        sorted(map(tuple, queries.nearest_vectors(spark, medium_dir).collect()))
        == expected
    )
