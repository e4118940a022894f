"""Write files to per-config output directories."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closebook.sinks.tables import (
    overwrite_partitions,
    list_owned_partitions,
    read_partitions,
)
from closebook.workspace import materialize_in_memory, run_concurrently

FILE_KEY = ["config_id", "file_name"]

Locations = Mapping[str, Sequence[int]]
"""Maps each output directory to the ids of the configs that write to it."""


def write_to_locations(
    lines: DataFrame, owned_df: DataFrame, locations: Locations, **options: str
) -> DataFrame:
    """Write text partitioned by ``FILE_KEY``, once per location, and read it back. Other files are left untouched."""
    spark, owned_df = lines.sparkSession, materialize_in_memory(owned_df)

    def write(path: str, config_ids: Sequence[int]) -> DataFrame:
        in_location = col("config_id").isin(*config_ids)
        overwrite_partitions(
            lines.where(in_location),
            path,
            FILE_KEY,
            owned_df.where(in_location),
            "text",
            **options
        )
        partition_dirs = list_owned_partitions(
            spark, path, FILE_KEY, owned_df.where(in_location)
        )
        return read_partitions(
            spark, path, partition_dirs, lines.schema, "text", **options
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(write, *item) for item in locations.items())),
    )
