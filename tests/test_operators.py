"""Tests for the distributed operators, using brute-force results as the reference."""

import random
from collections import Counter
from statistics import median

import pytest
from pyspark.sql.functions import lit, xxhash64

from closebook.operators.graphs import find_ancestors, find_chain_roots
from closebook.operators.multisets import find_equal_multisets
from closebook.operators.ranking import compute_median_and_mad, rank_rows
from tests.ledger_data import values


@pytest.fixture
def many_blocks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_ranks_continue_across_partitions(spark, many_blocks):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), rng.choice([1, 5, 5, 5, 5, 9]), row_id)
        for row_id in range(400)
    ]
    ranked_df = rank_rows(
        spark.createDataFrame(rows, "team string, score int, id int"),
        ["team"],
        "score",
        ["id"],
    )
    for team, score, row_id, rank, row_no in values(
        ranked_df, "team", "score", "id", "rank", "row_no"
    ):
        sort_keys = [row[1:] for row in rows if row[0] == team]
        assert rank == 1 + sum(key[0] < score for key in sort_keys)
        assert row_no == 1 + sum(key < (score, row_id) for key in sort_keys)
    assert ranked_df.count() == len(rows)


def test_medians_are_exact_for_small_and_large_groups(spark, many_blocks):
    rng = random.Random(2)
    groups = {
        size: [rng.choice([1.0, rng.random()]) for _ in range(size)]
        for size in (1, 4, 5, 200, 301)
    }
    rows = [
        (size, row_id, value)
        for size, members in groups.items()
        for row_id, value in enumerate(members)
    ]
    df = spark.createDataFrame(rows, "team int, id int, x double")
    stats_df = compute_median_and_mad(
        df, ["team"], "x", ["id"], min_rows=2, in_memory_rows=10
    )
    assert values(stats_df, "team", "centre", "spread") == [
        (
            size,
            median(members),
            median(abs(value - median(members)) for value in members),
        )
        for size, members in groups.items()
        if size >= 2
    ]


def test_find_ancestors_returns_shortest_distances(spark):
    chain = [(node, node + 1) for node in range(12)]
    edges = chain * 2 + [
        (3, 9),
        (20, 21),
        (21, 22),
        (22, 20),
        (22, 0),
        (30, 30),
        (31, None),
    ]
    expected = []
    for node in {child for child, _ in edges}:
        visited, frontier, distance = {node, None}, {node}, 0
        while frontier:
            frontier = {
                parent for child, parent in edges if child in frontier
            } - visited
            visited, distance = visited | frontier, distance + 1
            expected += [(node, ancestor, distance) for ancestor in frontier]
    edges_df = spark.createDataFrame(edges, "node int, ancestor int").withColumn(
        "tree", lit("one")
    )
    assert values(find_ancestors(edges_df), "node", "ancestor", "distance") == sorted(
        expected
    )


def test_find_chain_roots_detects_complete_broken_and_cyclic_chains(spark):
    parents = {0: None} | {node: node - 1 for node in range(1, 22)}
    parents |= {30: 99, 31: 30, 32: 31, 40: 41, 41: 42, 42: 40, 43: 42, 50: 50, 60: 0}

    def traverse_chain(node):
        path = [node]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return node, None, None, None, "loop"
            path.append(parents[path[-1]])
        return (
            node,
            path[-1],
            str(path[-1]),
            len(path) - 1,
            "complete" if parents[path[-1]] is None else "broken",
        )

    node_rows = [(node, parent, str(node)) for node, parent in parents.items()]
    nodes_df = spark.createDataFrame(node_rows, "node int, link int, label string")
    actual = values(
        find_chain_roots(nodes_df), "node", "root", "root_label", "depth", "status"
    )
    assert actual == [
        traverse_chain(node) for node, parent in parents.items() if parent is not None
    ]


def test_equal_multisets_are_exact_despite_hash_collisions(spark):
    multisets = {
        1: "aab",
        2: "aba",
        3: "abb",
        4: "baa",
        5: "c",
        6: "c",
        7: "d",
        8: "",
        9: "",
        10: "c",
    }
    owners_df = spark.createDataFrame(
        [(owner, owner == 10) for owner in multisets], "owner int, foreign boolean"
    )
    item_rows = [(owner, item) for owner, items in multisets.items() for item in items]
    items_df = spark.createDataFrame(item_rows, "owner int, item string")
    calls_by_seed = Counter()

    def hash_with_initial_collision(seed, columns):
        calls_by_seed[seed] += 1
        return xxhash64(*columns) if seed else lit(0)

    duplicates_df = find_equal_multisets(
        owners_df, items_df, "owner", ["item"], hash_with_initial_collision
    )
    expected = [(1, 1, 3), (2, 1, 3), (4, 1, 3), (5, 5, 2), (6, 5, 2)]
    assert values(duplicates_df, "owner", "first_owner", "group_size") == expected
    assert list(calls_by_seed) == [0, 1]
