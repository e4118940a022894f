"""Helpers for handling data skew from hot keys, row explosion and highly compressed inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from closebook.session import get_shuffle_partitions


def skew_safe_key(*keys: str) -> Column:
    """Return a struct key for grouping or partitioning next to a join whose key is in ``keys`` and may be skewed.

    Adaptive query execution (AQE) splits a skewed join partition only when no adjacent operator reuses the join's
    partitioning. An aggregate or window over the plain key columns would reuse it. Wrapping the keys in a struct
    prevents that, and adds no cost if the join is executed as a broadcast join.
    """
    return struct(*keys)


def skew_safe_aggregate(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Group by ``skew_safe_key`` and return the key columns with the named aggregates."""
    grouped = df.groupBy(skew_safe_key(*keys).alias("group_key"))
    return grouped.agg(*(expr.alias(name) for name, expr in aggregates.items())).select(
        "group_key.*", *aggregates
    )


def hint_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of ``df``. Use when both sides grow with the source data.

    The planner estimates table size from compressed file size. Accounting data is so repetitive that it can be 100
    times larger in memory, so a table that looks small enough to broadcast can exhaust the heap.
    """
    return df.hint("merge")


def repartition_evenly(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition by a unique key to distribute rows evenly before a step that multiplies the row count.

    The partition count is explicit because AQE would choose it from the input size, not from the downstream work.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return df.repartition(num_partitions, unique_key)
