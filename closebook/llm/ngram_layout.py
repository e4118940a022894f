"""Convert texts to sliding windows of word ids, and assign n-grams to model shards."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from closebook.llm.batches import Words, get_string_buffers
from closebook.llm.ngram_trie import HASHED_ID_FLAG, NO_WORD_ID
from closebook.llm.record_exchange import hash_records, sum_by_key

# Start- and end-of-text markers. They contain a space, so they cannot collide with a real word.
START_MARK, END_MARK = " start", " end"
START, END = 1, 2
# Words of up to this many bytes fit in two 64-bit integers and are hashed in one vectorized pass.
_SHORT_WORD_BYTES = 16
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class NgramLayout:
    """The vocabulary and sharding scheme of an n-gram model.

    ``common_words`` holds the ``hash_words`` hashes of the two markers followed by the most frequent words, which get
    sequential ids from 1. This only keeps records compact: any other word uses its hash as its id and is modelled the
    same way.

    N-grams are sharded by their first word, which co-locates them with their prefixes. The first ``hot_words`` ids
    are frequent enough to cause skew, so after a hot word the next word is also included in the shard key.
    """

    order: int
    shards: int
    hot_words: int
    common_words: np.ndarray

    def word_ids(self, words: pa.Array) -> np.ndarray:
        hashes = hash_words(words)
        ranks = self._ranks.get_indexer(hashes)
        return np.where(ranks >= 0, ranks + 1, hashes)

    def windows(self, texts: pa.Array, tags: np.ndarray) -> np.ndarray:
        """Return records of ``order`` word ids, the text's tag and a count. Together the records account for each
        n-gram occurrence exactly once (see ``own``).

        A window starts at every word and marker. Its hot prefixes belong to other shards, so they are emitted as
        separate records. Records with only hot words are pre-aggregated per tag, so that a frequent phrase cannot
        overload a shard.
        """
        words = Words.of(pc.ascii_lower(texts))
        ids = self.word_ids(words.values)
        # Wrap each text in its markers and pad it so that no window extends into the next text.
        extra_slots = self.order + 1
        text_starts = words.starts + extra_slots * np.arange(len(texts))
        padded_ids = np.full(len(ids) + extra_slots * len(texts), NO_WORD_ID)
        padded_ids[text_starts], padded_ids[text_starts + words.counts + 1] = START, END
        padded_ids[np.arange(len(ids)) + extra_slots * words.owners + 1] = ids
        window_starts = np.flatnonzero(padded_ids)
        fields = [padded_ids[window_starts + offset] for offset in range(self.order)]
        records = np.stack(
            [*fields, np.repeat(tags, words.counts + 2), np.ones_like(window_starts)]
        )
        is_hot = self.hot_so_far(records)
        hot_prefixes = []
        for length in range(1, self.order):
            hot_prefixes.append(
                records.compress(
                    is_hot[length - 1] & (records[length] != NO_WORD_ID), axis=1
                )
            )
            hot_prefixes[-1][length : self.order] = NO_WORD_ID
        aggregated = sum_by_key(
            np.hstack([*hot_prefixes, records.compress(is_hot[-1], axis=1)]),
            self.order + 1,
        )
        return np.hstack([records.compress(~is_hot[-1], axis=1), aggregated])

    def shard_of(self, records: np.ndarray) -> np.ndarray:
        """Return the shard that stores the n-grams owned by each record."""
        return (
            hash_records(
                [records[0], *(records[1 : self.order] * self.hot_so_far(records)[:-1])]
            )
            % self.shards
        )

    def own(self, records: np.ndarray) -> np.ndarray:
        """Return a mask, per prefix length, of the records that own (are counted for) their prefix of that length."""
        is_present = records[: self.order] != NO_WORD_ID
        is_owned = is_present.copy()
        is_owned[:-1] &= ~(self.hot_so_far(records)[:-1] & is_present[1:])
        return is_owned

    def hot_so_far(self, records: np.ndarray) -> np.ndarray:
        """Return a mask, per prefix length, of the records whose prefix contains only hot words or padding."""
        is_hot = records[: self.order] <= self.hot_words
        for depth in range(1, self.order):
            is_hot[depth] &= is_hot[depth - 1]
        return is_hot

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.common_words).drop_duplicates()


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word to 62 bits. With a billion distinct words, the chance of any collision is about 10%."""
    data, offsets = get_string_buffers(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    uint64_at_offset = np.ndarray(
        len(data) + 9, "<u8", data + bytes(_SHORT_WORD_BYTES), strides=(1,)
    )
    head, tail = (
        uint64_at_offset[starts + skip]
        & _LOW_BYTE_MASKS.take(lengths - skip, mode="clip")
        for skip in (0, 8)
    )
    hashes = _mix_bits(_mix_bits(head) + tail + lengths.view(np.uint64) * _GAMMA)
    long_word_idx = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
    spans = zip(
        starts[long_word_idx].tolist(), offsets[long_word_idx + 1].tolist(), strict=True
    )
    hashes[long_word_idx] = np.fromiter(
        (xxh64_intdigest(data[start:end]) for start, end in spans), np.uint64
    )
    return (hashes >> 2).view(np.int64) + HASHED_ID_FLAG


def sort_by_prefix(records: np.ndarray, order: int) -> np.ndarray:
    """Sort records by their first ``order`` word ids, packed into one integer key so that a single sort suffices."""
    sort_keys = np.zeros(records.shape[1], np.int64)
    key_range = 1
    for ids in records[:order]:
        is_hashed = ids >= HASHED_ID_FLAG
        codes = np.where(is_hashed, 0, ids)
        codes[is_hashed] = (
            codes.max(initial=0) + 1 + np.unique(ids[is_hashed], return_inverse=True)[1]
        )
        radix = int(codes.max(initial=0)) + 1
        if key_range * radix >= 2**63:
            sort_keys, key_range = np.unique(sort_keys, return_inverse=True)[1], len(
                sort_keys
            )
        sort_keys = sort_keys * radix + codes
        key_range = key_range * radix
    return records.take(np.argsort(sort_keys), axis=1)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31
