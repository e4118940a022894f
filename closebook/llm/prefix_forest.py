"""Approximate nearest neighbour search by cosine similarity with an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes vectors to long strings of random-hyperplane bits and stores the hashes in a sorted array, so rows with
a common prefix are adjacent. A query starts at its longest prefix match in every tree. The prefix is then shortened
across all trees in lockstep until a closer neighbour is unlikely to have been missed (Aumüller et al., 2019).
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from closebook.llm.batches import concat_ranges
from closebook.session import add_package_to_worker_path, get_shuffle_partitions
from closebook.workspace import stage, stage_with_metrics

# The tree number is packed into the bits above the hash, so a single sorted array holds all trees back to back.
HASH_BITS = 48
_WAVE_GROWTH_FACTOR = 4
_TILE_KEY = ["dimension", "shard", "block"]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    trees: int = 192,
    shard_rows: int = 8192,
    block_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each true neighbour is found with probability at least
    ``recall``, regardless of the data distribution: candidates are never capped, so hard queries just take longer.

    All rows are indexed in shards of about ``shard_rows``, each with its own forest, and queries are processed in
    blocks of about ``block_rows``. Shards are searched in waves of increasing size. A query's ``k``-th best score
    becomes its pruning threshold in the next wave, so the fraction of rows it scans falls as the table grows.

    Ties are broken by the smaller id, and a query never matches the row with its own id. Rows with a null id are
    dropped, as are vectors that are null, all zero, or contain a null or non-finite component. Duplicate ids are
    resolved by keeping the smallest vector. Only vectors of the same dimension are compared.
    """
    if k < 1 or not 0 < recall <= 1 or not 0 < trees < 2 ** (63 - HASH_BITS) - 1:
        raise ValueError(
            "k and trees must be positive, and recall above 0 and at most 1."
        )
    spark = vectors.sparkSession
    add_package_to_worker_path(spark)
    rows, num_shards = _partition_vectors(vectors, "shard", shard_rows)
    query_rows, num_blocks = _partition_vectors(queries, "block", block_rows)
    search_tile = partial(_search_tile, k, recall, trees, seed)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_k, wave_start = None, 0
    while wave_start < num_shards:
        wave_end = min(num_shards, _WAVE_GROWTH_FACTOR * max(wave_start, 1))
        wave_rows = rows.where(
            col("shard").between(wave_start, wave_end - 1)
        ).withColumn("block", _explode_range(0, num_blocks))
        wave_queries = _with_score_threshold(query_rows, top_k, k).withColumn(
            "shard", _explode_range(wave_start, wave_end)
        )
        # Set the partition count explicitly, because AQE would size partitions by bytes rather than by search cost.
        tiles = [
            side.repartition(get_shuffle_partitions(spark), *_TILE_KEY).groupBy(
                *_TILE_KEY
            )
            for side in (wave_rows, wave_queries)
        ]
        matches = (
            tiles[0]
            .cogroup(tiles[1])
            .applyInArrow(search_tile, "query_id long, vec_id long, score double")
        )
        matches = matches if top_k is None else matches.unionByName(top_k.drop("rank"))
        top_k = stage(
            matches.withColumn("rank", row_number().over(rank_window)).where(
                col("rank") <= k
            ),
            "neighbours",
        )
        wave_start = wave_end
    return top_k.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class Forest:
    """The LSH Forest for one shard.

    ``strings`` holds the sorted hashes with a sentinel at each end, and ``rows`` holds the row index of each hash.
    """

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    strings: np.ndarray
    rows: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, hashes: np.ndarray
    ) -> "Forest":
        """Build a forest from vectors and their hashes from ``compute_lsh_hashes``."""
        rows = np.argsort(hashes, axis=1).astype(np.int32)
        sorted_hashes = np.concatenate(
            [
                [0],
                np.take_along_axis(hashes, rows, axis=1).ravel(),
                [np.iinfo(np.int64).max],
            ]
        )
        return cls(
            ids,
            vectors,
            np.linalg.norm(vectors, axis=1),
            sorted_hashes,
            np.pad(rows.ravel(), 1),
        )

    def search(
        self,
        query_id: int,
        vector: np.ndarray,
        hashes: np.ndarray,
        k: int,
        recall: float,
        min_score: float = -math.inf,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids scoring at least ``min_score``, their scores, and the number of rows visited."""
        low = high = np.searchsorted(self.strings, hashes)
        visited = self.ids == query_id
        norm = np.linalg.norm(vector)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        while True:
            min_boundary_xor = min(
                (self.strings[low - 1] ^ hashes).min(),
                (self.strings[high] ^ hashes).min(),
            )
            depth = HASH_BITS - int(min_boundary_xor).bit_length()
            target_depth = _prefix_length_for_recall(min_score, recall, len(hashes))
            if depth < target_depth:
                return ids, scores, int(visited.sum())
            # Deep levels hold few rows, so ascend several at a time while far from the target depth.
            depth -= (depth - target_depth) // 3
            suffix_mask = (1 << HASH_BITS - depth) - 1
            new_low = np.searchsorted(self.strings, hashes & ~suffix_mask)
            new_high = np.searchsorted(self.strings, hashes | suffix_mask, side="right")
            reached = visited.copy()
            reached[
                self.rows[
                    concat_ranges(
                        np.append(new_low, high),
                        np.append(low - new_low, new_high - high),
                    )
                ]
            ] = True
            candidates = np.flatnonzero(reached & ~visited)
            low, high, visited = new_low, new_high, reached
            cosines = np.einsum(
                "ij,j->i", self.vectors.take(candidates, axis=0), vector
            ) / (self.norms[candidates] * norm)
            meets_threshold = cosines >= min_score
            ids = np.append(ids, self.ids[candidates[meets_threshold]])
            scores = np.append(scores, cosines[meets_threshold])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                min_score = scores[-1]


def compute_lsh_hashes(vectors: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """Return one row of random-hyperplane hashes per tree, each prefixed with the 1-based tree number."""
    rng = np.random.default_rng(seed)
    vectors_f32 = vectors.astype(np.float32)
    hash_bytes = np.zeros((trees, len(vectors), 8), np.uint8)
    for tree_bytes in hash_bytes:
        sign_bits = (
            vectors_f32 @ rng.standard_normal((vectors.shape[1], HASH_BITS), np.float32)
            > 0
        )
        tree_bytes[:, : HASH_BITS // 8] = np.packbits(sign_bits).reshape(
            len(vectors), -1
        )
    return (
        hash_bytes.view("<i8")[..., 0] | np.arange(1, trees + 1)[:, None] << HASH_BITS
    )


def _prefix_length_for_recall(cosine: float, recall: float, trees: int) -> int:
    """Return the longest prefix length at which vectors this similar collide in some tree with chance ``recall``."""
    collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
    per_tree_recall = 1 - (1 - recall) ** (1 / trees)
    if collision_prob**HASH_BITS >= per_tree_recall:
        return HASH_BITS
    return (
        int(math.log(per_tree_recall) / math.log(collision_prob))
        if collision_prob > 0
        else 0
    )


def _partition_vectors(
    df: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors with a partition column, and the number of partitions.

    Partitions are assigned by hashing the id, which spreads out duplicate vectors.
    """
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    rows = df.select(col("vec_id").cast("long"), vector).where(
        col("vec_id").isNotNull() & is_valid
    )
    rows, metrics = stage_with_metrics(
        rows.groupBy("vec_id").agg(F.min(vector).alias("vector")),
        "vectors",
        n=count("*"),
    )
    num_partitions = max(1, math.ceil(metrics["n"] / rows_per_partition))
    partition_id = pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
    return (
        rows.withColumns({"dimension": size("vector"), partition_col: partition_id}),
        num_partitions,
    )


def _explode_range(start: int, end: int) -> Column:
    return explode(sequence(lit(start), lit(end - 1)))


def _with_score_threshold(
    queries: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    if top_k is None:
        return queries.withColumn("floor", lit(None).cast("double"))
    thresholds = top_k.where(col("rank") == k).select(
        col("query_id").alias("vec_id"), col("score").alias("floor")
    )
    return queries.join(thresholds, "vec_id", "left")


def _search_tile(
    k: int, recall: float, trees: int, seed: int, rows: pa.Table, queries: pa.Table
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(rows) and len(queries):
        vectors = _to_scaled_matrix(rows)
        query_vectors = _to_scaled_matrix(queries)
        forest = Forest.build(
            rows["vec_id"].to_numpy(), vectors, compute_lsh_hashes(vectors, trees, seed)
        )
        hashes = compute_lsh_hashes(query_vectors, trees, seed).T
        thresholds = queries["floor"].fill_null(-math.inf).to_numpy()
        for i, query_id in enumerate(queries["vec_id"].to_numpy()):
            ids, scores, _ = forest.search(
                query_id, query_vectors[i], hashes[i].copy(), k, recall, thresholds[i]
            )
            results.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        ["query_id", "vec_id", "score"],
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as a float64 matrix, with each row scaled by a power of two.

    The scaling is exact and prevents overflow or underflow when computing norms.
    """
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
