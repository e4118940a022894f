"""Test sequence packing with exact round trips and against the definition of the sum-of-squares heuristic."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from closebook.llm import tokenization
from closebook.llm.packing import (
    Piece,
    assemble_sequences,
    find_best_fit_level,
    fill_windows,
    pack_documents,
)
from closebook.llm.queries import packed_pieces
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)

WORD_BPE, BYTE_BPE = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)


@cache
def load(file):
    tokenizer = Tokenizer.from_file(str(file))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(file, texts, suffix_ids=()):
    encodings = load(file).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, *suffix_ids], "<u4").tobytes()
        for encoding in encodings
    ]


def reassemble_token_ids(pieces, key_fn, position_col):
    """Concatenate the pieces' token IDs per key, asserting that there are no gaps or overlaps."""
    ids_by_key = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        assert (
            len(ids_by_key[key_fn(piece)]) == 4 * piece[position_col]
            and len(piece.ids) == 4 * piece.length > 0
        )
        ids_by_key[key_fn(piece)] += piece.ids
    return ids_by_key


@pytest.mark.parametrize("file", [WORD_BPE, BYTE_BPE], ids=lambda file: file.stem)
def test_cached_word_encoding_matches_tokenizer(file, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 150)
    rng = random.Random(0)
    alphabet = [
        *"aJé1's.,! \t\n\r\x0b\u00a0\u2003\u0301\u030c\x1c😀Σİ",
        "<|endoftext|>",
    ]
    encoder = tokenization.TextEncoder(file.read_text(encoding="utf-8"))
    for _ in range(20):
        texts = [
            None,
            "\u00a0",
            *("".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(20)),
        ]
        assert encoder.encode(pa.array(texts)) == reference_token_ids(file, texts)


def test_best_fit_level_minimises_sum_of_squares():
    rng = np.random.default_rng(0)
    for _ in range(500):
        counts, size = np.array([0, *rng.integers(0, 4, 11), 0]), int(
            rng.integers(1, 13)
        )
        cost_by_level = {}
        for level in (
            level for level in range(13 - size) if level == 0 or counts[level]
        ):
            updated_counts = (
                counts - (np.arange(13) == level) + (np.arange(13) == level + size)
            )
            cost_by_level[level] = (updated_counts[1:-1] ** 2).sum()
        assert find_best_fit_level(counts, size) == min(
            cost_by_level, key=lambda level: (cost_by_level[level], -level)
        )


def test_heuristic_alone_achieves_high_utilisation_without_splitting():
    sizes = np.random.default_rng(0).integers(10, 60, 5000)
    windows = list(
        fill_windows(
            (Piece(i, 0, size, 0, bytes(4 * size)) for i, size in enumerate(sizes)),
            100,
            None,
        )
    )
    assert (
        sum(map(len, windows)) == len(sizes)
        and sizes.sum() / (100 * len(windows)) > 0.99
    )


def test_edge_cases_round_trip_regardless_of_partitioning(spark):
    docs_df = make_documents(
        spark, [make_random_text(i, i) for i in range(150)], make_edge_case_rows()
    )
    packed_df, repacked_df = (
        pack_documents(df, str(WORD_BPE), 2, capacity=100, docs_per_stream=60)
        for df in (with_clashing_columns(docs_df), docs_df.repartition(3))
    )
    pieces = packed_df.collect()
    rows = docs_df.collect()
    ids_by_doc = reassemble_token_ids(
        pieces, lambda piece: (piece.doc_id, piece.copy, piece.doc_tokens), "start"
    )
    expected = zip(
        rows,
        reference_token_ids(WORD_BPE, [row.text for row in rows], [2]),
        strict=True,
    )
    assert Counter(
        (doc_id, 4 * n_tokens, ids) for (doc_id, _, n_tokens), ids in ids_by_doc.items()
    ) == Counter((row.doc_id, len(ids), ids) for row, ids in expected)
    assert Counter(repacked_df.coalesce(1).collect()) == Counter(pieces)
    ids_by_sequence = reassemble_token_ids(
        pieces, lambda piece: piece.sequence_id, "offset"
    )
    for row in assemble_sequences(packed_df, 9, capacity=100).collect():
        padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert (
            row.n_tokens <= 100
            and row.ids
            == ids_by_sequence.pop(row.sequence_id) + b"\x09\0\0\0" * padding
        )
    assert not ids_by_sequence


def test_shared_corpus_packs_with_minimal_padding(spark, corpus, corpus_duck):
    doc_ids, texts = zip(
        *corpus_duck.sql("SELECT doc_id, text FROM documents").fetchall(), strict=True
    )
    ids_by_doc = dict(
        zip(doc_ids, reference_token_ids(WORD_BPE, texts, [2]), strict=True)
    )
    pieces = packed_pieces(spark, corpus).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(ids_by_doc[row.doc_id][4 * row.start :][: 4 * row.length])
        for row in pieces
    )
    total_tokens = sum(row.length for row in pieces)
    assert 4 * total_tokens == sum(map(len, ids_by_doc.values()))
    assert len({row.sequence_id for row in pieces}) <= total_tokens / 4096 + 2


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents(spark, []), str(WORD_BPE), 2).count() == 0
