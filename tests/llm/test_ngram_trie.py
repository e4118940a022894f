"""Test the compressed data structures against plain arrays and dictionaries."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.elias_fano import EliasFano, PackedIntegers
from closebook.llm.ngram_trie import HASHED_ID_FLAG, Trie, open_trie, save_trie
from closebook.llm.record_exchange import encode_records, decode_records

NATURALS = st.one_of(st.integers(0, 70), st.integers(0, 5000), st.integers(0, 2**62))
WORD_IDS = st.sampled_from(
    [1, 2, 3, 50, 9000, HASHED_ID_FLAG, HASHED_ID_FLAG + 7, 2**63 - 1]
)
NGRAMS = st.lists(WORD_IDS, min_size=1, max_size=3).map(tuple)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def columns(ngrams):
    return np.array([[*ngram, 0, 0][:3] for ngram in ngrams], np.int64).reshape(-1, 3).T


@hypothesis_settings
@given(st.lists(st.integers(-(2**61), 2**61)))
def test_packed_integers_round_trip(values):
    packed = PackedIntegers(PackedIntegers.encode(np.array(values, np.int64)))
    assert packed[np.arange(len(values))].tolist() == values


@hypothesis_settings
@given(
    st.one_of(st.lists(st.integers(0, 70), min_size=60), st.lists(NATURALS)),
    st.lists(NATURALS),
)
def test_elias_fano_indexing_and_search_match_sorted_array(values, extra_queries):
    sorted_values = np.array(sorted(values), np.int64)
    queries = np.array(values + extra_queries, np.int64)
    sequence = EliasFano(EliasFano.encode(sorted_values))
    positions, found = sequence.successor(queries)
    assert sequence[np.arange(len(values))].tolist() == sorted_values.tolist()
    assert positions.tolist() == np.searchsorted(sorted_values, queries).tolist()
    assert found.tolist() == np.isin(queries, sorted_values).tolist()


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 2**24, 2**16))
    assert 64 * len(EliasFano.encode(values)) / len(values) < 2 + 8 + 0.1


@hypothesis_settings
@given(st.dictionaries(NGRAMS, st.integers(-4000, 4000)), st.lists(NGRAMS))
def test_trie_lookup_matches_dictionary(ngram_weights, extra_queries):
    weights = np.array(list(ngram_weights.values()), np.int64)
    queries = [*ngram_weights, *extra_queries]
    actual_weights, counts = Trie(
        Trie.encode(columns(ngram_weights), weights, abs(weights))
    ).look_up(columns(queries))
    expected = [
        [ngram_weights.get(ngram[:n], 0) if n <= len(ngram) else 0 for n in (1, 2, 3)]
        for ngram in queries
    ]
    assert actual_weights.T.tolist() == expected
    assert counts.tolist() == [abs(row[0]) for row in expected]


def test_saved_trie_is_memory_mapped(tmp_path):
    ngrams = np.unique(np.random.default_rng(0).integers(1, 100, (3, 100_000)), axis=1)
    weights = ngrams.sum(axis=0)
    path = tmp_path / "my model" / "shard.arrow"
    save_trie(f"file:{path}", Trie.encode(ngrams, weights, weights))
    allocated_before = pa.total_allocated_bytes()
    trie = open_trie(str(path))
    assert (
        pa.total_allocated_bytes() <= allocated_before
        and path.stat().st_size < 3 * len(weights)
    )
    assert trie.look_up(ngrams)[0][2].tolist() == weights.tolist()


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), NATURALS)))
def test_record_encoding_round_trip(pairs):
    records = np.array(pairs, np.int64).reshape(-1, 2).T
    assert decode_records(encode_records(records), 2).tolist() == records.tolist()
