"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from closebook.llm.batches import Words, get_string_buffers
from closebook.llm.expressions import WHITESPACE_CHARS

TOKEN_ID_DTYPE = np.dtype("<u4")
# Capacity of each worker's LRU word cache (about 30 MB).
_REMEMBERED_WORDS = 800_000
_WORDS_PER_CALL = 512
_PUNCTUATION = ".,;:!?"
# Latin letters without combining marks, followed by at most one punctuation mark.
_SIMPLE_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]?$"


class TextEncoder:
    """Encodes texts as little-endian 32-bit token ids. Special tokens are never added and are parsed as plain text.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Each distinct word is
    then encoded once and cached, which produces the same ids several times faster. If the tokenizer also lowercases
    and splits punctuation from letters, ``Word,`` is looked up as ``word`` and ``,``, greatly reducing cache misses.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = self._encode("One,") + self._encode("two")
        self._by_word = all(
            self._encode(f"{space}One,{space * 2}two{space}") == per_word_ids
            for space in WHITESPACE_CHARS
        )
        self._folds = self._by_word and all(
            self._parts(f"Word{mark}") == ["word", mark] for mark in _PUNCTUATION
        )
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text. A null text produces no ids."""
        if not self._by_word:
            return [self._encode(text or "") for text in texts.to_pylist()]
        words = Words.of(texts)
        distinct_words, word_indices = words.distinct()
        ids, offsets = get_string_buffers(
            self._word_ids(distinct_words).take(word_indices)
        )
        spans = zip(
            offsets[words.starts], offsets[words.starts + words.counts], strict=True
        )
        return [ids[start:end] for start, end in spans]

    def _encode(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        ).tobytes()

    def _parts(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text, returning the input to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        if not self._folds:
            return self._look_up(words)
        is_simple = pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN)
        normalized = pc.if_else(
            is_simple, pc.ascii_rtrim(pc.ascii_lower(words), _PUNCTUATION), words
        )
        was_trimmed = pc.less(pc.binary_length(normalized), pc.binary_length(words))
        punctuation = pc.if_else(was_trimmed, pc.utf8_slice_codeunits(words, -1), "")
        ids = self._look_up(pa.concat_arrays([normalized, punctuation]))
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word and move these words to the front of the LRU cache."""
        distinct_words = words.unique()
        is_requested = pc.is_in(self._known["word"], distinct_words)
        cache_hits = self._known.filter(is_requested)
        cache_misses = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, cache_hits["word"]))
        )
        new_entries = (
            self._learn(cache_misses.slice(start, _WORDS_PER_CALL))
            for start in range(0, len(cache_misses), _WORDS_PER_CALL)
        )
        entries = pa.concat_tables([cache_hits, *new_entries])
        retained_indices = pc.indices_nonzero(pc.invert(is_requested).combine_chunks())[
            : max(_REMEMBERED_WORDS - len(entries), 0)
        ]
        self._known = pa.concat_tables([entries, self._known.take(retained_indices)])
        return entries["ids"].combine_chunks().take(pc.index_in(words, entries["word"]))

    def _learn(self, words: pa.Array) -> pa.Table:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
                np.int32
            )
            * TOKEN_ID_DTYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.array(encoding.ids, TOKEN_ID_DTYPE)),
        ]
        return pa.table(
            {
                "word": words,
                "ids": pa.Array.from_buffers(pa.binary(), len(words), buffers),
            }
        )


def get_smallest_id_dtype(definition: str, eos_token_id: int) -> np.dtype:
    """Return the smallest dtype that can represent every token id."""
    return np.min_scalar_type(
        max(eos_token_id, *Tokenizer.from_str(definition).get_vocab().values())
    )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return this Python worker's shared encoder, so its word cache is reused across tasks."""
    return TextEncoder(definition)
