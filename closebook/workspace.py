"""Staging of intermediate results that survive executor loss, and concurrent submission of independent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Each running action holds its query plan, its broadcast tables and many Spark threads on the driver.
_MAX_CONCURRENT_ACTIONS = 4
# The number of actions that the current ``run_concurrently`` task may run at once.
_concurrency_limit: ContextVar[int] = ContextVar(
    "action_share", default=_MAX_CONCURRENT_ACTIONS
)
# The scratch folders registered with the innermost ``scratch_scope``.
_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="closebook-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/closebook/{purpose}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Like ``new_folder_path``, but register the path for cleanup by the enclosing ``scratch_scope``, if any."""
    scratch_path = new_folder_path(spark, purpose)
    if (scratch_paths := _scratch_folders.get()) is not None:
        scratch_paths.append(scratch_path)
    return scratch_path


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, or a unique path for a trial run if none is given."""
    return str(output).rstrip("/") if output else new_folder_path(spark, "output")


def has_data(spark: SparkSession, folder: str) -> bool:
    """Check whether a folder on any Hadoop file system has contents other than markers and uncommitted writes."""
    file_system, glob_pattern = _resolve_hadoop_path(spark, f"{folder}/[^_.]*")
    return bool(file_system.globStatus(glob_pattern))


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def list_subfolders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the paths directly under ``folder`` whose names start with ``prefix``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [
        f"{folder}/{name}"
        for entry in entries
        if (name := entry.getPath().getName()).startswith(prefix)
    ]


def find_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of one data file in a folder, or ``None``, without fetching the full listing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
            return f"{folder}/{name}"
    return None


def read_parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Read column names from the footer of a Parquet file, or of one in a folder. Schema inference would run a job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    files = file_system.listStatusIterator(hadoop_path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    while files.hasNext():
        file = files.next()
        if file.isFile() and file.getPath().getName().endswith(".parquet"):
            footer = parquet.ParquetFileReader.readFooter(file_system.getConf(), file)
            fields = footer.getFileMetaData().getSchema().getFields()
            return [fields.get(index).getName() for index in range(fields.size())]
    return []


def list_completed_tables(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the tables directly under ``folder`` that have a ``_SUCCESS`` marker."""
    file_system, glob_pattern = _resolve_hadoop_path(spark, f"{folder}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(glob_pattern) or ()
    )


def stage(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    This truncates the lineage and gives the planner the size on disk, so a staged table is broadcast if its files are
    under the session's threshold. Use ``hint_merge_join`` for one that grows with the source data and compresses well.
    """
    return _write_and_read(frame, new_scratch_path(frame.sparkSession, purpose))


def stage_with_metrics(
    frame: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``stage``, but also return table-level aggregates observed during the write."""
    observation = Observation()
    staged = stage(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        purpose,
    )
    return staged, observation.get


def materialize_in_memory(frame: DataFrame) -> DataFrame:
    """Collect control data (at most one row per config) to the driver so that downstream steps do not recompute it."""
    return frame.sparkSession.createDataFrame(frame.toArrow(), frame.schema)


@contextmanager
def staged_for_now(
    frame: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like ``stage``, but as a context manager that deletes the staging folder on exit."""
    staging_path = new_folder_path(frame.sparkSession, purpose)
    try:
        yield _write_and_read(frame, staging_path, partition_by)
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(
            frame.sparkSession, staging_path
        )
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that ``stage`` and ``new_scratch_path`` registered within the block."""
    scratch_paths: list[str] = []
    token = _scratch_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for scratch_path in scratch_paths:
            file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_path)
            file_system.delete(hadoop_path, True)


def stage_result(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate tables that it staged."""
    result_path = new_scratch_path(spark, purpose)
    with scratch_scope(spark):
        return _write_and_read(compute(), result_path)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions in a thread pool and return their results. All finish before any error is raised.

    The caller's concurrency limit is divided among the workers, so that nested calls do not exceed it.
    """
    num_workers = max(1, min(_concurrency_limit.get(), len(tasks)))
    context = copy_context()
    context.run(_concurrency_limit.set, _concurrency_limit.get() // num_workers)
    with ThreadPoolExecutor(max_workers=num_workers) as pool:
        futures = [
            pool.submit(context.copy().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]


def _write_and_read(
    frame: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    frame.write.parquet(folder, partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path; PySpark has no wrapper for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
