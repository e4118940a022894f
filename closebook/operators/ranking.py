"""Row numbers, ranks and medians within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    get,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    spark_partition_id,
    transform,
)

from closebook.operators.skew import skew_safe_aggregate
from closebook.workspace import stage, stage_with_metrics

# Maximum number of values per group to sort in memory: 800 kB of doubles.
MAX_IN_MEMORY_GROUP_ROWS = 100_000


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``row_no``, counting from 1 within each group, and the group's size as ``group_rows``.

    Rows are range-partitioned, so a large group spans many partitions. Each partition numbers its own rows, and the
    window runs only over partition sizes. ``order_cols`` must be unique per group, and ``group_cols`` must not be null.
    """
    partitioned = stage(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {"block": spark_partition_id(), "position": monotonically_increasing_id()}
        ),
        "ordered-rows",
    )
    group_window = Window.partitionBy(*group_cols)
    partition_stats = partitioned.groupBy(*group_cols, "block").agg(
        count("*").alias("size"), F.max("position").alias("last")
    )
    offsets = partition_stats.select(
        *group_cols,
        "block",
        (F.sum("size").over(group_window.orderBy("block")) - col("last")).alias(
            "offset"
        ),
        F.sum("size").over(group_window).alias("group_rows"),
    )
    numbered = partitioned.join(stage(offsets, "block-offsets"), [*group_cols, "block"])
    return numbered.select(
        *df.columns, (col("position") + col("offset")).alias("row_no"), "group_rows"
    )


def rank_rows(
    df: DataFrame, group_cols: Sequence[str], sort_key: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Apply ``number_rows`` ordered by a non-null ``sort_key``, and add a ``rank`` shared by rows with equal keys."""
    numbered = number_rows(df, group_cols, [sort_key, *tie_breakers])
    return numbered.join(
        skew_safe_aggregate(numbered, [*group_cols, sort_key], rank=F.min("row_no")),
        [*group_cols, sort_key],
    )


def compute_median_and_mad(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    row_key: Sequence[str],
    *,
    min_rows: int = 1,
    in_memory_rows: int = MAX_IN_MEMORY_GROUP_ROWS,
) -> DataFrame:
    """Compute the exact median (``centre``) and median absolute deviation (``spread``) per group.

    Groups are counted first, and those below ``min_rows`` are dropped. Groups of at most ``in_memory_rows`` are sorted
    as one array each; larger ones use a distributed sort. ``df`` is read several times, so pass a materialized table.
    """
    size = col("group_size")
    sizes = (
        df.groupBy(*group_cols)
        .agg(count("*").alias("group_size"))
        .where(size >= min_rows)
    )
    sizes, metrics = stage_with_metrics(
        sizes, "group-sizes", large=count_if(size > in_memory_rows)
    )
    values = df.select(*group_cols, *row_key, col(value_col).alias("value"))
    abs_deviations = sort_array(transform("sorted", lambda x: F.abs(x - col("centre"))))
    small_group_stats = (
        values.join(sizes.where(size <= in_memory_rows), list(group_cols), "left_semi")
        .groupBy(*group_cols)
        .agg(sort_array(collect_list("value")).alias("sorted"))
        .withColumn("centre", _median_of_sorted("sorted"))
        .withColumn("distances", abs_deviations)
        .select(*group_cols, "centre", _median_of_sorted("distances").alias("spread"))
    )
    if not metrics["large"]:
        return small_group_stats
    large_group_values = values.join(
        sizes.where(size > in_memory_rows), list(group_cols), "left_semi"
    )
    medians = stage(
        _distributed_median(large_group_values, group_cols, row_key, "centre"),
        "centres",
    )
    deviations_df = large_group_values.join(medians, list(group_cols)).withColumn(
        "value", F.abs(col("value") - col("centre"))
    )
    return small_group_stats.unionByName(
        medians.join(
            _distributed_median(deviations_df, group_cols, row_key, "spread"),
            list(group_cols),
        )
    )


def _median_of_sorted(array_col: str) -> Column:
    size = F.size(array_col)
    return (
        get(array_col, shiftright(size - 1, 1)) + get(array_col, shiftright(size, 1))
    ) / 2


def _distributed_median(
    values: DataFrame,
    group_cols: Sequence[str],
    row_key: Sequence[str],
    output_col: str,
) -> DataFrame:
    numbered = number_rows(values, group_cols, ["value", *row_key])
    is_middle_row = F.abs(2 * col("row_no") - col("group_rows") - 1) <= 1
    return (
        numbered.where(is_middle_row)
        .groupBy(*group_cols)
        .agg(avg("value").alias(output_col))
    )
