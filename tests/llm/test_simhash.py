"""Test SimHash fingerprints, near-duplicate edges and groups against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from closebook.llm.components import connected_components
from closebook.llm.pigeonring import RingSegments, find_spanning_edges
from closebook.llm.queries import simhash_groups
from closebook.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents,
    lower,
    make_edge_case_rows,
    make_random_text,
    table,
    with_clashing_columns,
    words,
)


def compute_reference_fingerprint(text):
    tokens = words(lower(text))
    shingles = (
        [" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hashes)]
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_groups(fingerprints):
    near_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    )
    return find_connected_components(fingerprints, near_pairs)


def assert_groups_match(groups_df, input_rows):
    doc_fingerprints = [
        (row[0], compute_reference_fingerprint(row[1])) for row in input_rows
    ]
    groups = near_groups({fingerprint for _, fingerprint in doc_fingerprints})
    min_id_by_group = {}
    for doc_id, fingerprint in sorted(
        pair for pair in doc_fingerprints if pair[0] is not None
    ):
        min_id_by_group.setdefault(groups[fingerprint], doc_id)
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id_by_group.get(groups[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert Counter(map(tuple, groups_df.collect())) == Counter(expected)


def flip_random_bits(rng, fingerprint, n_flips):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_every_near_pair_shares_a_key_with_a_viable_chain(distance):
    ring = RingSegments(distance)
    rng = random.Random(distance)
    chain_lengths = range(1, ring.segments + 1)
    chains = [
        [(ring.mask(start, range(2 * n)), ring.budget(n)) for n in chain_lengths]
        for start in range(ring.segments)
    ]
    for key_length in chain_lengths[:5]:
        key_masks = ring.key_masks(key_length)
        for diff_bits in (flip_random_bits(rng, 0, distance) for _ in range(1000)):
            matching_starts = {
                start for start, mask in key_masks if not diff_bits & mask
            }
            assert any(
                all(
                    (diff_bits & mask).bit_count() <= budget
                    for mask, budget in chains[start]
                )
                for start in matching_starts
            )


def test_skewed_buckets_preserve_connectivity_without_emitting_all_pairs(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(100)]
    fingerprints = {
        flip_random_bits(rng, centre, rng.randrange(6)) for centre in centres * 3
    }
    fingerprints |= {
        flip_random_bits(rng, centres[0], n_flips)
        for n_flips in [2] * 400 + [5, 6, 7] * 40
    }
    signed_fingerprints = {value - 2**63 for value in fingerprints}
    edges = find_spanning_edges(
        table(spark, [(value,) for value in signed_fingerprints], "bits long"),
        4,
        block_rows=100,
    ).collect()
    assert find_connected_components(signed_fingerprints, edges) == near_groups(
        signed_fingerprints
    )
    assert len(edges) < 20 * len(signed_fingerprints)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(-500, 500), 120)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((9000, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        sorted(
            map(
                tuple,
                connected_components(table(spark, edges, "a long, b long")).collect(),
            )
        )
        == expected
    )


def test_edge_cases_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    long_text = make_random_text(1, 3000)
    docs_df = with_clashing_columns(
        make_documents(
            spark,
            [
                long_text,
                f"{long_text} more",
                long_text.replace(" ", "\n "),
                make_random_text(2, 50),
            ],
            make_edge_case_rows(),
        )
    )
    assert_groups_match(find_near_duplicate_groups(docs_df), docs_df.collect())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 3, -3, -4, -5, -6, -7, -8, -8, None]
    )
    assert_columns_preserved(deduplicated_df, docs_df)


def test_shared_corpus_matches_brute_force(spark, corpus, corpus_duck):
    assert_groups_match(
        simhash_groups(spark, corpus),
        corpus_duck.sql("SELECT doc_id, text FROM documents").fetchall(),
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0
