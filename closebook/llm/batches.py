"""Helpers for processing Arrow batches of text within a task using bounded memory."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


def get_chunk_slices(texts: pa.Array) -> list[slice]:
    """Return slices covering about ``CHUNK_BYTES`` of text each. A single text is never split, even if it is larger."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    return runs(end_offsets // CHUNK_BYTES)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield record batches in chunks sized by their ``text`` column."""
    for batch in batches:
        for chunk_slice in get_chunk_slices(batch["text"]):
            yield batch[chunk_slice]
    # Python workers are reused, and Arrow's memory pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def runs(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return [slice(start, end) for start, end in pairwise(boundaries) if start < end]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each ``(start, length)`` pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def get_string_buffers(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the contiguous data buffer and byte offsets of a string array. The array must not contain nulls."""
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)]
    )
    compacted = pa.concat_arrays([values]) if values.offset else values
    return (
        compacted.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as a flattened array of words and a word count per text."""

    values: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace. A null text produces no words."""
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            word_lists.flatten(),
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64),
        )

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first word in ``values``."""
        return np.cumsum(self.counts) - self.counts

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
