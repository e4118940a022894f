"""Exact set membership within a known universe of keys, using a Bloom filter cascade (Larisch et al., 2017).

The first level stores the member keys. The second stores the first level's false positives, the third stores the
second level's false positives, and so on until a level has none. The result is a constant column expression whose
size depends on the number of members and barely on the universe, so filtering a table needs no join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    explode,
    forall,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from closebook.llm.expressions import long_array
from closebook.workspace import stage_with_metrics

MAX_BYTES = 64 << 20
# Gives every level after the first a false positive rate of 1/16.
_LATER_LEVEL_PROBES = 4


class CascadeTooLargeError(ValueError):
    """Raised when the cascade exceeds the size limit for sending it to every task."""


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter with ``probes`` hash functions and its bit array stored in ``words``."""

    depth: int
    probes: int
    words: tuple[int, ...]

    @classmethod
    def build(
        cls, keys_df: DataFrame, depth: int, probes: int, num_words: int
    ) -> "BloomLevel":
        """Build a filter from the ``key`` column. At most ``num_words`` words are collected to the driver."""
        probes_df = keys_df.select(
            "key", explode(lit(list(range(probes)))).alias("probe")
        )
        positions_df = probes_df.select(
            _bit_position(col("key"), depth, col("probe"), num_words).alias("position")
        )
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), (col("position") % 64).cast("int")
        )
        words = dict(
            positions_df.groupBy(shiftright("position", 6))
            .agg(bit_or(bit_mask))
            .collect()
        )
        return cls(
            depth, probes, tuple(words.get(index, 0) for index in range(num_words))
        )

    def might_contain(self, key: Column) -> Column:
        words = long_array(self.words)

        def is_bit_set(probe: Column) -> Column:
            position = _bit_position(key, self.depth, probe, len(self.words))
            return (
                bit_get(words[shiftright(position, 6)], (position % 64).cast("int"))
                == 1
            )

        return forall(lit(list(range(self.probes))), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact within the universe it was built on. Other keys may be false positives."""

    levels: tuple[BloomLevel, ...]

    @classmethod
    def build(
        cls, members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BYTES
    ) -> "BloomCascade":
        """Build a cascade from two DataFrames with a ``key`` column, which may contain duplicates and nulls.

        The universe is scanned but never shuffled. The first level is sized to produce about as many false positives
        as there are members. The cascade takes about four bytes per member; if it would exceed ``max_bytes``,
        ``CascadeTooLargeError`` is raised before that much is collected.
        """
        members_df, num_keys = _stage_keys(members_df)
        universe_df = universe_df.select("key").dropna()
        first_probes = math.ceil(
            math.log2(
                2
                + universe_df.agg(approx_count_distinct("key")).first()[0]
                / max(num_keys, 1)
            )
        )
        levels: list[BloomLevel] = []
        included_df, excluded_df = members_df, universe_df
        while num_keys:
            probes = _LATER_LEVEL_PROBES if levels else first_probes
            num_words = math.ceil(num_keys * probes / math.log(2) / 64)
            if 8 * (num_words + sum(len(level.words) for level in levels)) > max_bytes:
                raise CascadeTooLargeError(
                    f"The cascade needs more than max_bytes, which is {max_bytes}."
                )
            levels.append(BloomLevel.build(included_df, len(levels), probes, num_words))
            false_positives_df = excluded_df.where(levels[-1].might_contain(col("key")))
            if len(levels) == 1:
                false_positives_df = false_positives_df.distinct().join(
                    members_df, "key", "left_anti"
                )
            excluded_df = included_df
            included_df, num_keys = _stage_keys(false_positives_df)
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether a key is a member. A level's match counts unless later levels mark it as a false positive."""
        is_match = lit(False)
        for level in reversed(self.levels):
            is_match = level.might_contain(key) & ~is_match
        return key.isNotNull() & is_match


def _bit_position(key: Column, depth: int, probe: Column, num_words: int) -> Column:
    return pmod(xxhash64(lit(depth), probe, key), lit(64 * num_words))


def _stage_keys(keys_df: DataFrame) -> tuple[DataFrame, int]:
    staged_df, metrics = stage_with_metrics(
        keys_df.select("key").dropna().distinct(), "cascade-keys", size=count("*")
    )
    return staged_df, metrics["size"]
