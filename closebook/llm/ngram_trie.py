"""Store one shard of an n-gram model as a trie of Elias-Fano sequences (Pibiri and Venturini, 2017).

Level ``n`` lists the last word of every n-gram, sorted by context. Monotone pointers give the range of each context.
Each word is offset by the last value before its range, which makes the whole level increasing, so looking up a word
in a context takes one successor search. Quantized weights are stored in a parallel array.
"""

import uuid
from collections.abc import Sequence
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from closebook.llm.elias_fano import EliasFano, PackedIntegers

# Pads the positions after the last word of a shorter n-gram.
NO_WORD_ID = 0
# Ids at or above this value are hashes. Each shard remaps its hashes to consecutive codes to keep its levels dense.
HASHED_ID_FLAG = 1 << 62


class TrieLevel:
    """One trie level, holding the n-grams of a single length."""

    def __init__(
        self, pointers: np.ndarray, words: np.ndarray, weights: np.ndarray
    ) -> None:
        self.pointers = EliasFano(pointers)
        self.words = EliasFano(words)
        self.weights = PackedIntegers(weights)

    @staticmethod
    def encode(
        contexts: np.ndarray, codes: np.ndarray, weights: np.ndarray, num_contexts: int
    ) -> list[np.ndarray]:
        """Encode a level from n-grams sorted by context and then by code. Codes must be positive."""
        pointers = np.searchsorted(contexts, np.arange(num_contexts + 1))
        deltas = np.where(
            np.diff(contexts, prepend=-1) > 0, codes, np.diff(codes, prepend=0)
        )
        words = np.concatenate([[0], np.cumsum(deltas)])
        return [
            EliasFano.encode(pointers),
            EliasFano.encode(words),
            PackedIntegers.encode(weights),
        ]

    def find(self, contexts: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the node index of each (context, code) pair, or -1 if it is not found."""
        run_contexts, context_inverse = _deduplicate_consecutive(contexts)
        start = self.pointers[run_contexts]
        end = self.pointers[run_contexts + 1]
        (base, last), has_children = (
            np.zeros((2, len(run_contexts)), np.int64),
            start < end,
        )
        base[has_children], last[has_children] = (
            self.words[start[has_children]],
            self.words[end[has_children]],
        )
        in_range = np.flatnonzero(codes <= (last - base)[context_inverse])
        targets, target_inverse = _deduplicate_consecutive(
            base[context_inverse[in_range]] + codes[in_range]
        )
        position, found = self.words.successor(targets)
        nodes = np.full(len(codes), -1)
        nodes[in_range] = np.where(found, position - 1, -1)[target_inverse]
        return nodes


class Trie:
    """N-gram weights and unigram counts, read in place from the arrays produced by ``encode``."""

    def __init__(self, arrays: Sequence[np.ndarray]) -> None:
        self._plain_ids = int(arrays[0][0])
        self._hashes = EliasFano(arrays[1])
        self._counts = EliasFano(arrays[2])
        self.levels = [TrieLevel(*arrays[i : i + 3]) for i in range(3, len(arrays), 3)]

    @staticmethod
    def encode(
        ngrams: np.ndarray, weights: np.ndarray, counts: np.ndarray
    ) -> list[np.ndarray]:
        """Encode ``ngrams``, which has one column of word ids per n-gram. Missing prefixes become nodes of weight 0."""
        hashes = np.unique(ngrams[ngrams >= HASHED_ID_FLAG])
        num_plain_ids = int(ngrams[ngrams < HASHED_ID_FLAG].max(initial=0)) + 1
        codes = np.where(
            ngrams >= HASHED_ID_FLAG,
            num_plain_ids + np.searchsorted(hashes, ngrams),
            ngrams,
        )
        lengths = (ngrams != NO_WORD_ID).sum(axis=0)
        num_codes = num_plain_ids + len(hashes)
        arrays = [
            np.array([num_plain_ids], np.uint64),
            EliasFano.encode(hashes - HASHED_ID_FLAG),
        ]
        nodes = np.zeros(len(weights), np.int64)
        num_contexts = 1
        for length, level_codes in enumerate(codes, 1):
            is_active = lengths >= length
            is_terminal = lengths == length
            keys, nodes[is_active] = np.unique(
                nodes[is_active] * num_codes + level_codes[is_active],
                return_inverse=True,
            )
            values = np.zeros((2, len(keys)), np.int64)
            values[:, nodes[is_terminal]] = weights[is_terminal], counts[is_terminal]
            if length == 1:
                arrays.append(
                    EliasFano.encode(np.concatenate([[0], np.cumsum(values[1])]))
                )
            arrays += TrieLevel.encode(
                keys // num_codes, keys % num_codes, values[0], num_contexts
            )
            num_contexts = len(keys)
        return arrays

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight of every prefix of each n-gram and the count of its first word, or 0 where missing.

        Adjacent n-grams with a common prefix share one search, so sorted input is fastest.
        """
        weights = np.zeros(ngrams.shape, np.int32)
        counts = np.zeros(ngrams.shape[1], np.int64)
        rows = np.arange(ngrams.shape[1])
        nodes = np.zeros(ngrams.shape[1], np.int64)
        for depth, level in enumerate(self.levels):
            codes = self._codes(ngrams[depth, rows])
            rows = rows[codes > 0]
            nodes = level.find(nodes[codes > 0], codes[codes > 0])
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            weights[depth, rows] = level.weights[nodes]
            if depth == 0:
                run_nodes, inverse = _deduplicate_consecutive(nodes)
                counts[rows] = (self._counts[run_nodes + 1] - self._counts[run_nodes])[
                    inverse
                ]
        return weights, counts

    def _codes(self, word_ids: np.ndarray) -> np.ndarray:
        """Map word ids to shard-local codes, with 0 for ids that cannot be in this shard."""
        codes = np.where(word_ids < self._plain_ids, word_ids, 0)
        is_hashed = word_ids >= HASHED_ID_FLAG
        position, found = self._hashes.successor(word_ids[is_hashed] - HASHED_ID_FLAG)
        codes[is_hashed] = np.where(found, self._plain_ids + position, 0)
        return codes


def save_trie(path: str, arrays: Sequence[np.ndarray]) -> None:
    """Write the encoded arrays of one trie to an Arrow file."""
    write_table(path, pa.table({"words": pa.array(arrays, pa.large_list(pa.uint64()))}))


def open_trie(path: str) -> Trie:
    """Open a trie whose levels are zero-copy views of its file."""
    return Trie([words.values.to_numpy() for words in memory_map_table(path)["words"]])


def write_table(path: str, table: pa.Table) -> None:
    """Write an Arrow file via a temporary path, so a failed or retried task leaves no partial file at ``path``."""
    file_system, resolved_path = _resolve_filesystem(path)
    temp_path = f"{resolved_path}.{uuid.uuid4().hex}"
    file_system.create_dir(resolved_path.rpartition("/")[0])
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    file_system.move(temp_path, resolved_path)


def memory_map_table(path: str) -> pa.Table:
    """Memory-map an Arrow file on a local or mounted filesystem, or read it in full from a remote one."""
    file_system, resolved_path = _resolve_filesystem(path)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(resolved_path)
        if is_local
        else file_system.open_input_file(resolved_path)
    ) as source:
        return pa.ipc.open_file(source).read_all()


def _deduplicate_consecutive(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one value per run of equal values, and the inverse indices that reconstruct the input."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return values.compress(is_run_start), np.cumsum(is_run_start) - 1


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri = urlsplit(path)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), str(
            Path(uri.path if uri.scheme else path).absolute()
        )
    return fs.FileSystem.from_uri(
        uri._replace(scheme="s3").geturl() if uri.scheme == "s3a" else path
    )
