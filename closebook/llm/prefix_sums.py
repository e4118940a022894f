"""Prefix sums that scale to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct

from closebook.session import get_shuffle_partitions


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    hash_key: Column,
    weight: Column,
    *,
    priority: Sequence[str] = (),
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight`` per group, ordered by priority, hash key and tie-breakers.

    ``hash_key`` is a 64-bit hash, so its leading bits split every group into even buckets without sampling. Each
    bucket is sorted and summed independently, and the group-level window only sees the bucket totals. Group keys may
    be null. ``df`` is read twice, so pass a materialized DataFrame.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    bucketed = df.withColumn(
        "cell",
        struct(
            *group_cols,
            *priority,
            shiftright(hash_key, 64 - bucket_bits).alias("key_range"),
        ),
    )
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = running_window.partitionBy(
        *(col("cell")[name] for name in group_cols)
    ).orderBy("cell")
    bucket_totals = bucketed.groupBy("cell").agg(F.sum(weight).alias("total"))
    bucket_offsets = bucket_totals.select(
        "cell", (F.sum("total").over(group_window) - col("total")).alias("cell_offset")
    )
    local_sum = (
        F.sum(weight).over(
            running_window.partitionBy("cell").orderBy(hash_key, *tie_breakers)
        )
        - weight
    )
    return bucketed.join(bucket_offsets, "cell").select(
        *df.columns, (col("cell_offset") + local_sum).alias("before")
    )
