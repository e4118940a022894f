"""Sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom, 2013).

Uses only built-in Spark functions (no UDFs) and collects only one number per shard to the driver.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from closebook.llm.expressions import long_array, row_key, text_or_empty
from closebook.llm.prefix_sums import with_exclusive_prefix_sum
from closebook.operators.skew import skew_safe_aggregate
from closebook.workspace import stage, stage_with_metrics


def assign_shards(
    doc_sizes: DataFrame,
    links: DataFrame,
    num_shards: int,
    *,
    max_steps: int = 10,
    tolerance: float = 0.001,
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (zero-based position in the shard) to narrow rows with a ``doc_id`` and a ``size``.

    Documents that appear in ``links`` ``(a, b)`` are first hash-partitioned, then migrate to the shard containing
    most of their neighbours, subject to quotas. Iteration stops after ``max_steps``, or once the fraction that moves
    is at most ``tolerance``. Shards above the mean size then evict the documents with the fewest local neighbours,
    and the evicted and unlinked documents fill the remaining capacity. Each final shard size differs from the mean by
    at most the size of the largest document, so a group larger than a shard is split.

    Ties are broken by hash. A null or negative size counts as 0. Self-links and links to null or unknown ids are
    ignored, and duplicate links count once. Rows that share an id move together, but each gets its own slot.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = greatest(col("size"), lit(0)).cast("long").alias("size")
    projected = doc_sizes.select("doc_id", size, struct("*").alias("row"))
    rows, metrics = stage_with_metrics(
        projected, "sized-rows", total=F.sum("size"), mean=avg("size")
    )
    capacity = (metrics["total"] or 0) / num_shards
    doc_hash = xxhash64("doc_id", lit(seed))
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    edges = stage(
        links.where("a != b")
        .select(inline(both_directions))
        .toDF("doc_id", "neighbour")
        .distinct(),
        "edges",
    )
    linked_docs = (
        rows.join(edges.select("doc_id").distinct(), "doc_id")
        .groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
    )
    assignments = linked_docs.withColumns(
        {"shard": pmod(doc_hash, lit(num_shards)).cast("int"), "at_home": lit(0)}
    )
    assignments = _propagate_labels(
        stage(assignments, "placed"), edges, capacity, doc_hash, max_steps, tolerance
    )
    partially_assigned = rows.join(
        _enforce_capacity(assignments, capacity, doc_hash), "doc_id", "left"
    )
    fully_assigned = _place_unassigned_rows(
        partially_assigned, num_shards, metrics["mean"] or 0, doc_hash
    )
    with_slots = with_exclusive_prefix_sum(
        fully_assigned,
        ["shard"],
        xxhash64(doc_hash),
        lit(1),
        tie_breakers=["doc_id", "size"],
    )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("before"))
    )
    return with_slots.select(output_row.alias("row")).select("row.*")


def build_group_edges(df: DataFrame, group_key: Column) -> DataFrame:
    """Build edges ``(a, b)`` from each document to the smallest id with the same ``group_key``, skipping null keys."""
    members = df.select(col("doc_id").alias("a"), group_key.alias("group"))
    representatives = skew_safe_aggregate(
        members, ["group"], b=F.min("a"), members=F.count("*")
    ).where("members > 1")
    return members.join(stage(representatives, "group-hubs"), "group").select("a", "b")


def compute_document_sizes(
    docs: DataFrame, overhead: int = 0, **extra_cols: Column
) -> DataFrame:
    """Build the input to ``assign_shards``: ``doc_id``, row ``key``, and ``size`` (UTF-8 bytes plus ``overhead``)."""
    size = (octet_length(text_or_empty()).cast("long") + overhead).alias("size")
    return docs.select(
        "doc_id",
        row_key().alias("key"),
        size,
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write documents to a new directory with one ``shard=N`` partition per shard, sorted by slot.

    ``assignments`` is the result of running ``assign_shards`` on the output of ``compute_document_sizes``.
    """
    distinct_docs = docs.select(
        row_key().alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    sharded = (
        distinct_docs.join(assignments.select("key", "shard", "slot"), "key")
        .select(output_row.alias("row"))
        .select("row.*")
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    capacity: float,
    doc_hash: Column,
    max_steps: int,
    tolerance: float,
) -> DataFrame:
    """Run label propagation, alternating between lower-id and higher-id neighbours so pairs never just swap shards."""
    directions = ["down", "up"]
    for _ in range(max_steps):
        count_exprs = {
            direction: count_if(col(f"{direction}.votes") > col("at_home"))
            for direction in directions
        }
        candidates, move_counts = stage_with_metrics(
            _find_candidate_moves(assignments, edges), "shard-options", **count_exprs
        )
        direction = next(
            (direction for direction in directions if move_counts[direction]), None
        )
        if direction is None:
            return candidates
        directions.sort(key=direction.__eq__)
        updated = _apply_moves(candidates, col(direction), capacity, doc_hash)
        assignments, metrics = stage_with_metrics(
            updated, "placed", moved=count_if("moved"), linked=F.count("*")
        )
        if (
            metrics["moved"] <= tolerance * metrics["linked"]
            and move_counts[directions[0]] <= tolerance * metrics["linked"]
        ):
            break
    return assignments


def _find_candidate_moves(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Find each linked document's same-shard neighbour count (``at_home``) and best target shard in each direction.

    ``down`` considers shards containing a lower-id neighbour, and ``up`` those containing a higher-id neighbour.
    """
    neighbours = assignments.select(
        col("doc_id").alias("neighbour"), col("shard").alias("to")
    )
    votes = edges.join(neighbours, "neighbour").groupBy("doc_id", "to")
    votes = votes.agg(
        F.count("*").alias("votes"),
        F.min("neighbour").alias("low"),
        F.max("neighbour").alias("high"),
    )
    candidate = struct("votes", xxhash64("low").alias("draw"), "to")
    return (
        votes.join(assignments.select("doc_id", "size", "shard"), "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.max(when(col("to") == col("shard"), col("votes")).otherwise(0)).alias(
                "at_home"
            ),
            F.max(when(col("low") < col("doc_id"), candidate)).alias("down"),
            F.max(when(col("high") > col("doc_id"), candidate)).alias("up"),
        )
    )


def _apply_moves(
    candidates: DataFrame, best_move: Column, capacity: float, doc_hash: Column
) -> DataFrame:
    """Move documents that gain local neighbours, largest gain first, up to each source-target shard pair's quota."""
    columns = ["doc_id", "size", "shard", "at_home"]
    has_gain = coalesce(best_move["votes"] > col("at_home"), lit(False))
    cost = col("at_home") - best_move["votes"]
    move_requests = candidates.where(has_gain).select(
        *columns, best_move["to"].alias("to"), cost.alias("cost")
    )
    with_offsets = with_exclusive_prefix_sum(
        move_requests, ["shard", "to"], doc_hash, col("size"), priority=["cost"]
    )
    within_quota = _document_midpoint() <= col("quota")
    updated = with_offsets.join(
        _compute_migration_quotas(candidates, move_requests, capacity), ["shard", "to"]
    ).select(
        "doc_id",
        "size",
        when(within_quota, col("to")).otherwise(col("shard")).alias("shard"),
        (col("at_home") - when(within_quota, col("cost")).otherwise(0)).alias(
            "at_home"
        ),
        within_quota.alias("moved"),
    )
    return updated.unionByName(
        candidates.where(~has_gain).select(*columns, lit(False).alias("moved"))
    )


def _compute_migration_quotas(
    assignments: DataFrame, move_requests: DataFrame, capacity: float
) -> DataFrame:
    """Compute the size allowed to move from ``shard`` to ``to``: matched reverse flow plus a share of free capacity."""
    demand = col("demand")
    flows = move_requests.groupBy("shard", "to").agg(F.sum("size").alias("demand"))
    shard_pair_window = Window.partitionBy(
        least("shard", "to"), greatest("shard", "to")
    )
    flows = flows.withColumn(
        "swap", least(demand, F.sum(demand).over(shard_pair_window) - demand)
    )
    free_capacity = greatest(capacity - F.sum("size"), lit(0.0)).alias("room")
    unmet_demand = demand - col("swap")
    granted_fraction = least(
        try_divide("room", F.sum(unmet_demand).over(Window.partitionBy("to"))), lit(1.0)
    )
    with_capacity = flows.join(
        assignments.groupBy(col("shard").alias("to")).agg(free_capacity), "to"
    )
    return with_capacity.select(
        "shard", "to", (col("swap") + unmet_demand * granted_fraction).alias("quota")
    )


def _enforce_capacity(
    assignments: DataFrame, capacity: float, doc_hash: Column
) -> DataFrame:
    """Evict documents from shards that exceed capacity and return the ``doc_id`` and ``shard`` of the rest."""
    if (
        not assignments.groupBy("shard")
        .agg(F.sum("size").alias("load"))
        .where(col("load") > capacity)
        .isEmpty()
    ):
        ranked = assignments.select(
            "doc_id", "size", "shard", (-col("at_home")).alias("looseness")
        )
        with_offsets = with_exclusive_prefix_sum(
            ranked, ["shard"], doc_hash, col("size"), priority=["looseness"]
        )
        assignments = stage(
            with_offsets.where(_document_midpoint() <= capacity), "placed"
        )
    return assignments.select("doc_id", "shard")


def _place_unassigned_rows(
    df: DataFrame, num_shards: int, mean_size: float, doc_hash: Column
) -> DataFrame:
    """Assign rows without a shard to the least loaded shards: large rows first, then small ones to balance the load."""
    df = stage(df.withColumn("small", col("size") <= mean_size), "settled-rows")
    unassigned = df.where(col("shard").isNull())
    unassigned = stage(
        with_exclusive_prefix_sum(
            unassigned, ["small"], doc_hash, col("size"), tie_breakers=["size"]
        ),
        "free-rows",
    )
    assigned = df.where(col("shard").isNotNull())
    for is_small in (False, True):
        pending = unassigned.where(col("small") == is_small)
        loads = dict(
            assigned.unionByName(pending.drop("before"))
            .groupBy("shard")
            .sum("size")
            .collect()
        )
        boundaries = _compute_fill_boundaries(
            [loads.get(shard, 0) for shard in range(num_shards)], loads.get(None, 0)
        )
        shard = when(
            col("size") > 0, _search_boundaries(boundaries, _document_midpoint())
        ).otherwise(pmod(doc_hash, lit(num_shards)))
        assigned = assigned.unionByName(
            pending.withColumn("shard", shard.cast("int")).drop("before")
        )
    return assigned


def _compute_fill_boundaries(loads: list[int], pending_size: int) -> list[int]:
    """Return each shard's start offset when ``pending_size`` is split to equalize the lowest loads (water-filling)."""
    target_load = min(
        (pending_size + cumulative_load) / count
        for count, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    return [
        round(boundary)
        for boundary in accumulate(
            (max(target_load - load, 0) for load in loads[:-1]), initial=0
        )
    ]


def _search_boundaries(boundaries: list[int], position: Column) -> Column:
    """Binary search for the index of the last boundary at or before ``position``."""
    boundary_array = long_array(boundaries)
    steps = lit([1 << power for power in reversed(range(len(boundaries).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(boundary_array, index + step) <= position, index + step
        ).otherwise(index),
    )


def _document_midpoint() -> Column:
    """Return the offset of a document's midpoint, used as its position when comparing against size limits."""
    return col("before") + col("size") / 2
