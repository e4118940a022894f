"""Graph traversal to any depth. Each iteration doubles the path length and is staged to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from closebook.workspace import stage_with_metrics


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return each node's ancestors with their shortest ``distance``, given edges (``tree``, ``node``, ``ancestor``).

    A shortest path longer than ``search_depth`` starts with one of exactly that length, so only those are extended.
    Cycles, multiple parents and duplicate edges are supported, and a node is never its own ancestor.
    """

    def stage_shortest_paths(paths: DataFrame) -> tuple[DataFrame, int | None]:
        non_self_paths = paths.where(col("node") != col("ancestor"))
        shortest_paths = non_self_paths.groupBy("tree", "node", "ancestor").agg(
            F.min("distance").alias("distance")
        )
        staged, metrics = stage_with_metrics(
            shortest_paths, "ancestors", longest=F.max("distance")
        )
        return staged, metrics["longest"]

    closure, max_distance = stage_shortest_paths(edges.withColumn("distance", lit(1)))
    search_depth = 1
    while max_distance == search_depth:
        frontier = closure.where(col("distance") == search_depth).select(
            "tree", "node", col("ancestor").alias("via")
        )
        next_hops = closure.select(
            "tree", col("node").alias("via"), "ancestor", "distance"
        )
        extended = frontier.join(next_hops, ["tree", "via"]).withColumn(
            "distance", col("distance") + search_depth
        )
        closure, max_distance = stage_shortest_paths(
            closure.unionByName(extended.drop("via"))
        )
        search_depth *= 2
    return closure


def find_chain_roots(nodes: DataFrame) -> DataFrame:
    """Find the chain root of every node that has a link, given unique nodes (``node``, ``link``, ``label``).

    Returns ``node``, ``root``, ``root_label``, ``depth`` and ``status``: ``complete`` when the root has no link,
    ``broken`` when its link matches no node, and ``loop``, with null root, label and depth, when it leads to a cycle.
    """
    status = col("status")
    targets = nodes.select("node", "link", "label").toDF(
        "link", "next_link", "next_label"
    )
    linked = nodes.where(col("link").isNotNull()).join(
        targets.withColumn("found", lit(True)), "link", "left"
    )
    has_target = col("found").isNotNull()
    first_hop = linked.select(
        "node",
        when(has_target, col("link")).otherwise(col("node")).alias("root"),
        when(has_target, col("next_label")).otherwise(col("label")).alias("root_label"),
        has_target.cast("int").alias("depth"),
        when(~has_target, "broken")
        .when(col("next_link").isNull(), "complete")
        .alias("status"),
    )
    progress_metrics = {"open": count_if(status.isNull()), "ended": count(status)}
    current, counts = stage_with_metrics(first_hop, "chains", **progress_metrics)
    resolved = current.where(status.isNotNull())
    # Each iteration resolves at least one finite chain, if any remain. Once none is resolved, the rest lead to cycles.
    while counts["open"] and counts["ended"]:
        pending = current.where(status.isNull())
        next_hops = resolved.unionByName(pending).withColumnRenamed("node", "via")
        extended = pending.select(
            "node", col("root").alias("via"), col("depth").alias("so_far")
        ).join(next_hops, "via")
        extended = extended.select(
            "node",
            "root",
            "root_label",
            (col("so_far") + col("depth")).alias("depth"),
            status,
        )
        current, counts = stage_with_metrics(extended, "chains", **progress_metrics)
        resolved = resolved.unionByName(current.where(status.isNotNull()))
    cyclic = current.where(status.isNull()).select("node", lit("loop").alias("status"))
    return resolved.unionByName(cyclic, allowMissingColumns=True)
