"""Compressed integer sequences with vectorized random access and no up-front decoding.

Each sequence is a self-describing array of 64-bit words, so it can be a view into a memory-mapped file.
"""

import numpy as np

_ONE = np.uint64(1)
_SELECT_SAMPLE_INTERVAL = 16


class PackedIntegers:
    """Integers bit-packed at the minimum width for their range. Word layout: count, width, minimum, packed bits."""

    def __init__(self, words: np.ndarray) -> None:
        self.count, self.width, self._smallest = words[:3].view(np.int64).tolist()
        self._bits = words[3:]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = int(values.min()) if len(values) else 0
        offsets = (values - min_value).astype(np.uint64)
        width = int(offsets.max(initial=0)).bit_length()
        word_idx, shift = _locate_bits(np.arange(len(values)) * width)
        bits = np.zeros(len(values) * width // 64 + 2, np.uint64)
        np.add.at(bits, word_idx, offsets << shift)
        np.add.at(bits, word_idx + 1, offsets >> _ONE >> (63 - shift))
        return np.concatenate(
            [np.array([len(values), width, min_value]).view(np.uint64), bits]
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        word_idx, shift = _locate_bits(positions * self.width)
        unmasked = self._bits[word_idx] >> shift | self._bits[word_idx + 1] << _ONE << (
            63 - shift
        )
        return (unmasked & np.uint64((1 << self.width) - 1)).view(
            np.int64
        ) + self._smallest


class BitSelectIndex:
    """Finds the n-th set bit of a bit vector, using cumulative popcounts and the word index of every 16th set bit."""

    def __init__(self, words: np.ndarray, invert: bool = False) -> None:
        self._words = words
        self._flip = ~np.uint64(0) if invert else np.uint64(0)
        self._before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(words ^ self._flip), dtype=np.int64)]
        )
        self.count = int(self._before[-1])
        self._hints = self._search(np.arange(0, self.count, _SELECT_SAMPLE_INTERVAL))

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        word_idx = self._hints[ranks // _SELECT_SAMPLE_INTERVAL]
        word_idx += self._before[word_idx + 1] <= ranks
        unresolved = np.flatnonzero(self._before[word_idx + 1] <= ranks)
        word_idx[unresolved] = self._search(ranks[unresolved])
        return 64 * word_idx + _select_in_word(
            self._words[word_idx] ^ self._flip, ranks - self._before[word_idx]
        )

    def _search(self, ranks: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._before, ranks, side="right") - 1


class EliasFano:
    """Encodes non-decreasing, non-negative integers in about ``2 + log2(max_value / count)`` bits each.

    The low bits of each value are bit-packed. Its high part ``h`` sets bit ``h + position`` of a bit vector, in which
    each one represents a value and each zero ends a bucket of equal high parts. Word layout: low-bit width, bit
    vector length, bit vector, packed low bits.
    """

    def __init__(self, words: np.ndarray) -> None:
        self._low_width, num_high_words = words[:2].tolist()
        high = words[2 : 2 + num_high_words]
        self._low = PackedIntegers(words[2 + num_high_words :])
        self._ones = BitSelectIndex(high)
        self._zeros = BitSelectIndex(high, invert=True)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        word_idx, shift = _locate_bits((values >> low_width) + np.arange(len(values)))
        high = np.zeros(
            ((max_value >> low_width) + len(values) + 1) // 64 + 1, np.uint64
        )
        np.add.at(high, word_idx, _ONE << shift)
        low = PackedIntegers.encode(values & (1 << low_width) - 1)
        return np.concatenate([np.array([low_width, len(high)], np.uint64), high, low])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._ones[positions] - positions) << self._low_width | self._low[
            positions
        ]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first element >= each value, and whether that element is an exact match."""
        high = np.minimum(values >> self._low_width, self._zeros.count - 1)
        low = values & (1 << self._low_width) - 1
        begin = np.where(high > 0, self._count_through(np.maximum(high - 1, 0)), 0)
        end = self._count_through(high)
        active = np.flatnonzero(begin < end)
        left, right, targets = begin[active], end[active], low[active]
        while len(active):
            mid = (left + right) >> 1
            is_below = self._low[mid] < targets
            left, right = left + is_below * (mid + 1 - left), mid + is_below * (
                right - mid
            )
            begin[active], unresolved = left, np.flatnonzero(left < right)
            active, left, right, targets = (
                array[unresolved] for array in (active, left, right, targets)
            )
        return begin, (begin < end) & (self._low[begin] == low)

    def _count_through(self, high: np.ndarray) -> np.ndarray:
        """Count the elements whose high part is at most ``high``, i.e. the set bits before that bucket's zero."""
        return self._zeros[high] - high


def _locate_bits(bit_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bit_positions >> 6, (bit_positions & 63).astype(np.uint64)


def _select_in_word(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given zero-based rank in each word.

    Uses binary search to find the longest run of low bits whose popcount does not exceed the rank.
    """
    ranks = ranks.astype(np.uint8)
    position = np.zeros(len(words), np.uint8)
    for step in (32, 16, 8, 4, 2, 1):
        position += (
            np.bitwise_count(words << (64 - step - position)) <= ranks
        ) * np.uint8(step)
    return position
