"""Test approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from closebook.llm.prefix_forest import (
    Forest,
    compute_lsh_hashes,
    find_nearest_neighbours,
)
from closebook.llm.queries import embedding_neighbours
from tests.llm.corpus import table, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def assert_min_recall(neighbours, vectors, query_ids):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -2)
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-similarities[query_id])[:5]
    }
    assert sorted((row.query_id, row.rank) for row in neighbours) == [
        (q, rank) for q in query_ids for rank in range(1, 6)
    ]
    assert all(
        row.score == pytest.approx(similarities[row.query_id, row.vec_id], abs=1e-12)
        for row in neighbours
    )
    assert sorted(neighbours) == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score)
    )
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(ground_truth)


def test_recall_holds_across_shards_blocks_and_search_rounds(spark):
    vectors = np.random.default_rng(1).standard_normal((3000, 32))
    vectors_df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        5,
        trees=32,
        shard_rows=500,
        block_rows=100,
    )
    assert_min_recall(neighbours_df.collect(), vectors, range(0, 3000, 20))


def test_recall_on_shared_embeddings(spark, corpus, corpus_duck):
    vectors = np.array(
        corpus_duck.sql("SELECT embedding FROM embeddings ORDER BY vec_id").fetchall()
    )[:, 0]
    assert_min_recall(
        embedding_neighbours(spark, corpus).collect(),
        vectors,
        range(0, len(vectors), 50),
    )


def test_search_stops_early_for_close_neighbours_and_is_exact_at_full_recall():
    rng = np.random.default_rng(2)
    vectors = np.repeat(
        rng.standard_normal((400, 32)), 10, axis=0
    ) + 0.2 * rng.standard_normal((4000, 32))
    hashes = compute_lsh_hashes(vectors, 64, seed=0)
    forest = Forest.build(np.arange(4000), vectors, hashes)
    approx_ids, _, n_scanned_approx = forest.search(
        0, vectors[0], hashes[:, 0], 5, recall=0.95
    )
    exact_ids, _, n_scanned_exact = forest.search(
        0, vectors[0], hashes[:, 0], 5, recall=1.0
    )
    assert (
        approx_ids.tolist() == exact_ids.tolist()
        and n_scanned_approx < 40
        and n_scanned_exact == 4000
    )


def test_invalid_vectors_are_ignored_and_ties_break_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *((100 + i, vector) for i, vector in enumerate(invalid_vectors)),
        *((vec_id, [3.0, 4.0]) for vec_id in (5, 4, 3, 3, 2, 1)),
        (None, [3.0, 4.0]),
        (20, [1e300, 0.0, 0.0]),
        (21, [-1e-300, 0.0, 0.0]),
        (30, [1.0]),
    ]
    vectors_df = with_clashing_columns(table(spark, rows, SCHEMA))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 3 OR vec_id >= 21"), 3, shard_rows=3
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (3, 1, 1, 1.0),
        (3, 2, 2, 1.0),
        (3, 3, 4, 1.0),
        (21, 1, 20, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, [], SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df, 5).count() == 0
