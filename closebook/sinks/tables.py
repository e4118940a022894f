"""Table reads and idempotent writes, either by overwriting partitions or by appending only new rows."""

import re
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from closebook.workspace import (
    find_data_file,
    exists,
    has_data,
    run_concurrently,
    list_subfolders,
)

# Spark's partition directory naming: the placeholder for null values, and the characters it percent-encodes.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. The always-false filter lets the optimizer eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).where(lit(False))


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    data_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table's current contents, or return an empty DataFrame if nothing has been written yet."""
    if not has_data(spark, path):
        return empty_table(spark, schema)
    return spark.read.load(path, format=data_format, schema=schema, **options)


def read_partitions(
    spark: SparkSession,
    path: str,
    partition_dirs: Iterable[str],
    schema: StructType | str,
    data_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the ``partition_dirs`` that exist, without listing the rest of the table."""
    existing_dirs = [
        directory.replace("}", r"\}")
        for directory in partition_dirs
        if exists(spark, directory)
    ]
    if not existing_dirs:
        return empty_table(spark, schema)
    return spark.read.load(
        existing_dirs, format=data_format, schema=schema, basePath=path, **options
    )


def partition_path(parent: str, key: str, value: object) -> str:
    """Return the Hive-style directory path that Spark uses for a partition value."""
    name = (
        _NULL_PARTITION
        if value in (None, "")
        else _ESCAPED_CHARS_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", str(value)
        )
    )
    return f"{parent}/{key}={name}"


def append_new_rows(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append only the rows whose keys are not already in the table, so that the write is idempotent."""
    existing_df = read_table(rows.sparkSession, path, rows.schema)
    rows.join(existing_df, list(keys), "left_anti").write.mode("append").parquet(path)


def replace_partitions(
    rows: DataFrame, path: str, keys: Sequence[str], owned_df: DataFrame | None = None
) -> None:
    """Write ``rows`` as Parquet with ``overwrite_partitions``, rebalancing large partitions across tasks."""
    overwrite_partitions(rows.hint("rebalance", *keys), path, keys, owned_df)


def replace_and_read(
    rows: DataFrame, path: str, keys: Sequence[str], owned_df: DataFrame | None = None
) -> DataFrame:
    """Write ``rows`` like ``replace_partitions``, then read back the partitions owned by this write."""
    return overwrite_and_read(rows.hint("rebalance", *keys), path, keys, owned_df)


def overwrite_and_read(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    owned_df: DataFrame | None = None,
    data_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Write ``rows`` with ``overwrite_partitions``, then read back the partitions owned by this write."""
    spark = rows.sparkSession
    needs_pruning = owned_df is not None and has_data(spark, path)
    overwrite_partitions(rows, path, keys, owned_df, data_format, **options)
    read_dirs = (
        list_owned_partitions(spark, path, keys, owned_df)
        if needs_pruning
        else [path] * has_data(spark, path)
    )
    return read_partitions(
        spark, path, read_dirs, rows.schema, data_format, **options
    ).select(*rows.columns)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    owned_df: DataFrame | None = None,
    data_format: str = "parquet",
    **options: str,
) -> None:
    """Write ``rows`` partitioned by ``keys``, using dynamic partition overwrite.

    ``owned_df`` has a subset of the partition columns and lists the partitions this write is responsible for (default:
    all). Those are overwritten, or truncated if they no longer have any rows. Other partitions are not inspected.
    """
    spark = rows.sparkSession
    existing_dirs = (
        list_owned_partitions(spark, path, keys, owned_df)
        if has_data(spark, path)
        else []
    )
    # Dynamic overwrite only replaces partitions that receive rows, so a partition is stale if its old data file still
    # exists after the write. A partition with its own _SUCCESS marker has already been truncated.
    old_files = {
        folder: find_data_file(spark, folder)
        for folder in existing_dirs
        if not exists(spark, f"{folder}/_SUCCESS")
    }
    rows.write.save(
        path,
        data_format,
        "overwrite",
        list(keys),
        partitionOverwriteMode="dynamic",
        **options,
    )

    def truncate(folder: str) -> None:
        empty_table(spark, rows.drop(*keys).schema).write.save(
            folder, data_format, "overwrite", **options
        )

    run_concurrently(
        spark,
        *(
            partial(truncate, folder)
            for folder, file in old_files.items()
            if file and exists(spark, file)
        ),
    )


def list_owned_partitions(
    spark: SparkSession, path: str, keys: Sequence[str], owned_df: DataFrame | None
) -> list[str]:
    """List the existing partition directories matching ``owned_df``. Collects one row per output, but no file list."""
    if owned_df is None:
        partition_specs = [{}]
    else:
        string_df = owned_df.select(
            *(col(name).cast("string") for name in owned_df.columns)
        )
        partition_specs = [row.asDict() for row in set(string_df.collect())]
    existing_dirs = []
    for spec in partition_specs:
        candidate_dirs = [path]
        for key in keys:
            if key in spec:
                candidate_dirs = [
                    partition_path(parent, key, spec[key]) for parent in candidate_dirs
                ]
            else:
                candidate_dirs = [
                    child
                    for parent in candidate_dirs
                    for child in list_subfolders(spark, parent, f"{key}=")
                ]
        existing_dirs += [
            directory for directory in candidate_dirs if exists(spark, directory)
        ]
    return existing_dirs
