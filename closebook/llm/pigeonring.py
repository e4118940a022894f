"""Link 64-bit fingerprints within a small Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of ``distance + 1`` segments. If two fingerprints are within the distance, there is a
starting segment from which every chain of consecutive segments stays within its budget: ``n`` segments differ in at
most ``n * distance / segments`` bits. The shuffle key enforces this for the first segments of the chain and popcount
filters enforce it for the rest. Only pairs that pass every filter are compared in full. There are no false negatives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from closebook.llm.components import connected_components
from closebook.llm.expressions import long_array
from closebook.operators.ranking import number_rows
from closebook.operators.skew import skew_safe_aggregate, repartition_evenly
from closebook.session import add_package_to_worker_path
from closebook.workspace import stage, stage_with_metrics

BLOCK_ROWS = 2048


@dataclass(frozen=True)
class RingSegments:
    """The segment layout for a Hamming distance threshold. Each segment is split into two halves."""

    distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.distance < 32:
            raise ValueError("The distance must be between 0 and 31 bits.")

    @property
    def segments(self) -> int:
        return self.distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.distance // self.segments

    def mask(self, start: int, halves: Iterable[int]) -> int:
        """Return the bitmask covering the given half segments, indexed from segment ``start``."""
        num_halves = 2 * self.segments
        positions = ((2 * start + half) % num_halves for half in halves)
        return sum(
            (1 << 64 * (position + 1) // num_halves)
            - (1 << 64 * position // num_halves)
            for position in positions
        )

    def key_masks(self, length: int) -> list[tuple[int, int]]:
        """Return the ``(start, mask)`` pairs that define the bucket keys for chains of ``length`` segments.

        Two fingerprints with a viable chain match on at least one mask for that chain's start: the chain differs in
        at most ``budget`` halves, and each mask excludes one possible combination of them.
        """
        halves = range(2 * length)
        exclusions = [
            excluded
            for excluded in combinations(halves, self.budget(length))
            if all(
                num_errors <= self.budget(half // 2 + 1)
                for num_errors, half in enumerate(excluded, 1)
            )
        ]
        return [
            (start, self.mask(start, set(halves) - set(excluded)))
            for start in range(self.segments)
            for excluded in exclusions
        ]

    def keyed_length(self, num_fingerprints: int) -> int:
        """Return the shortest chain length, capped at five, that leaves few unrelated fingerprints per bucket."""
        max_length = min(self.segments, 5)
        selective_lengths = (
            n
            for n in range(2, max_length)
            if num_fingerprints <= 16 * 2 ** ((n + 1) * 32 / self.segments)
        )
        return next(selective_lengths, max_length)


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int,
    *,
    keyed_length: int | None = None,
    block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs of ``bits`` within ``distance``.

    A bucket yields fewer edges than it has members, regardless of how many pairs match. Buckets larger than
    ``block_rows`` are split into tiles. A larger ``keyed_length`` gives more, smaller buckets; by default it is
    derived from the row count. Neither parameter affects the components. ``fingerprints`` should be materialized
    and deduplicated.
    """
    add_package_to_worker_path(fingerprints.sparkSession)
    ring = RingSegments(distance)
    starts, masks = zip(
        *ring.key_masks(keyed_length or ring.keyed_length(fingerprints.count())),
        strict=True
    )
    signed_masks = long_array(np.array(masks, np.uint64).view(np.int64))
    entries = fingerprints.select(
        "bits", posexplode(signed_masks).alias("key_no", "mask")
    ).select(
        "bits",
        long_array(starts)[col("key_no")].alias("start"),
        xxhash64("key_no", col("bits").bitwiseAND(col("mask"))).alias("bucket"),
    )
    oversized = entries.groupBy("bucket").count().where(col("count") > block_rows)
    oversized, metrics = stage_with_metrics(
        oversized, "crowded-buckets", buckets=F.count("*")
    )
    edges = _compare_within_tiles(
        ring, entries.join(oversized, "bucket", "left_anti"), col("bucket")
    )
    if not metrics["buckets"]:
        return edges
    members = stage(entries.join(oversized, "bucket", "left_semi"), "crowded-members")
    return edges.union(_link_oversized_buckets(ring, members, block_rows))


def _link_oversized_buckets(
    ring: RingSegments, members: DataFrame, block_rows: int
) -> DataFrame:
    """Find edges within buckets that are too large for a single task.

    Such a bucket is a dense cluster of near-duplicates. Comparing only within blocks of adjacent sorted values already
    connects most of it, and pairs inside the largest component (the core) need no further comparison. Blocks of the
    remaining members are then compared against all blocks.
    """
    block = xxhash64("bucket", ceil(col("row_no") / block_rows))
    initial_edges = _compare_within_tiles(
        ring, number_rows(members, ["bucket"], ["bits"]), block
    )
    roots = connected_components(initial_edges).toDF("bits", "root")
    labeled = stage(
        members.join(roots, "bits", "left").withColumn(
            "root", coalesce("root", "bits")
        ),
        "rooted-members",
    )
    size = col("count")
    outer_blocks = col("outer_blocks")
    core_blocks = col("core_blocks")
    cores = skew_safe_aggregate(
        labeled.groupBy("bucket", "root").count(),
        ["bucket"],
        core=F.max(struct(size, "root"))["root"],
        core_blocks=ceil(F.max(size) / block_rows),
        outer_blocks=ceil((F.sum(size) - F.max(size)) / block_rows),
    )
    in_core = col("root") == col("core")
    salt = xxhash64("bits")
    replicated = (
        labeled.join(stage(cores.where(outer_blocks > 0), "bucket-cores"), "bucket")
        .withColumn(
            "own",
            when(in_core, outer_blocks + pmod(salt, core_blocks)).otherwise(
                pmod(salt, outer_blocks)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks)
                    - 1,
                )
            ),
        )
    )
    tile = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    return _compare_within_tiles(ring, replicated, tile).union(roots)


def _compare_within_tiles(
    ring: RingSegments, entries: DataFrame, tile: Column
) -> DataFrame:
    """Partition the entries by ``tile`` and return the edges found within each tile."""
    tiles = repartition_evenly(
        entries.select(tile.alias("tile"), "start", "bits"), "tile"
    )
    return tiles.sortWithinPartitions("tile").mapInArrow(
        partial(_link_batches, ring), "a long, b long"
    )


def _link_batches(
    ring: RingSegments, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by tile. A batch's last tile is buffered, as it may continue in the next."""
    rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [rows, [column.to_numpy() for column in batch.columns]], axis=1
        )
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        yield _link_tiles(ring, *rows[:, :last_tile_start])
        rows = rows[:, last_tile_start:]
    yield _link_tiles(ring, *rows)


def _link_tiles(
    ring: RingSegments, tiles: np.ndarray, starts: np.ndarray, bits: np.ndarray
) -> pa.RecordBatch:
    """Compare rows at increasing offsets within each tile, vectorized across tiles, skipping connected pairs."""
    chain_masks = {
        length: np.array(
            [ring.mask(start, range(2 * length)) for start in range(ring.segments)],
            np.uint64,
        )
        for length in range(2, ring.segments)
    }
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    rows = roots = np.arange(len(tiles))
    for offset in count(1):
        rows = rows[rows + offset < tile_ends[rows]]
        if not len(rows):
            break
        candidates = rows[roots[rows] != roots[rows + offset]]
        diff_bits = (bits[candidates] ^ bits[candidates + offset]).view(np.uint64)
        for length, masks in chain_masks.items():
            is_viable = np.bitwise_count(
                diff_bits & masks[starts[candidates]]
            ) <= ring.budget(length)
            candidates = candidates[is_viable]
            diff_bits = diff_bits[is_viable]
        matches = candidates[np.bitwise_count(diff_bits) <= ring.distance]
        roots = _union_roots(roots, matches, matches + offset)
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch({"a": bits[is_non_root], "b": bits[roots[is_non_root]]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of the given pairs (vectorized union-find) and return each row's root."""
    while (roots[left] != roots[right]).any():
        higher = np.maximum(roots[left], roots[right])
        lower = np.minimum(roots[left], roots[right])
        roots = roots.copy()
        np.minimum.at(roots, higher, lower)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
