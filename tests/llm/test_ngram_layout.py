"""Test word hashing and the sort order of n-gram records. All words are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm.language_model import NgramModel
from closebook.llm.ngram_layout import NgramLayout, sort_by_prefix, hash_words
from closebook.llm.ngram_trie import HASHED_ID_FLAG, memory_map_table, write_table


def test_word_hash_depends_on_every_byte_and_length():
    tokens = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len, suffix_len in product(range(20), repeat=2)
        for char in "ab\x00é😀"
    }
    tokens |= {"\x00" * length for length in range(20)} | set(
        map("".join, product("abcd", repeat=9))
    )
    hashes = hash_words(pa.array(sorted(tokens)))
    assert len(set(hashes.tolist())) == len(tokens) and hashes.min() >= HASHED_ID_FLAG
    assert [(hashes >> bit & 1).mean() for bit in range(62)] == pytest.approx(
        [0.5] * 62, abs=0.01
    )


def test_word_hash_is_independent_of_adjacent_words():
    tokens = ["x" * length for length in (1, 7, 8, 9, 15, 16, 17, 5000, 2)]
    individual_hashes = [hash_words(pa.array([word]))[0] for word in tokens]
    assert (
        hash_words(pa.array(["before", *tokens, "after"])[1:-1]).tolist()
        == individual_hashes
    )
    assert len(hash_words(pa.array([], pa.string()))) == 0


@pytest.mark.parametrize("order, count", [(2, 0), (3, 2000), (7, 2000)])
def test_records_are_sorted_by_word_ids_of_any_bit_width(order, count):
    word_ids = np.random.default_rng(order).choice(
        [0, 1, 1 << 18, HASHED_ID_FLAG + 5, 2**63 - 1], (order, count)
    )
    records = np.vstack([word_ids, np.arange(count)])
    sorted_records = sort_by_prefix(records, order)
    assert sorted_records[:order].T.tolist() == sorted(word_ids.T.tolist())
    assert sorted(sorted_records.T.tolist()) == sorted(records.T.tolist())


def test_load_rejects_model_saved_with_different_hash_function(tmp_path):
    NgramModel(
        str(tmp_path), NgramLayout(3, 1, 2, hash_words(pa.array(["a", "b"]))), 7, 2
    ).save()
    assert NgramModel.load(str(tmp_path)).train_tokens == 7
    model_table = memory_map_table(f"{tmp_path}/model.arrow")
    write_table(
        f"{tmp_path}/model.arrow",
        model_table.replace_schema_metadata(
            {"sizes": model_table.schema.metadata[b"sizes"]}
        ),
    )
    with pytest.raises(ValueError, match="Train it again"):
        NgramModel.load(str(tmp_path))
