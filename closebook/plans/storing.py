"""Store a run's extracts as typed tables. The write order is always: start log entry, rows, watermarks, outcome."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from closebook.extracts.common import Extract, ExtractInputs
from closebook.extracts.journal import JOURNAL
from closebook.operators.requests import RATE_TYPE
from closebook.plans.destinations import TABLE
from closebook.plans.marks import JournalWindow, open_window
from closebook.plans.run import CloseRun
from closebook.sinks.tables import replace_and_read
from closebook.workspace import run_concurrently


class StoredExtract(NamedTuple):
    """A write result: the rows read back, the config IDs excluded by overflow, and the path, partitioned by config."""

    rows: DataFrame
    overflowed: list[int]
    path: str


def store_extracts(
    run: CloseRun, extracts: Sequence[Extract], *, skip_unasked: bool = False
) -> list[DataFrame]:
    """Store and log a run's extracts concurrently. Each is logged as soon as its own output is complete.

    An amount overflow fails only the affected config. On any other failure the remaining extracts still finish, the
    failing extract's configs are logged as failed, and the exception is raised at the end.
    """

    def store_and_log(extract: Extract) -> DataFrame:
        with run.logging_failure(extract):
            stored = store_rows(run, extract)
        log_stored_rows(run, extract, stored)
        return stored.rows

    run.log_start(extracts)
    extracts = [
        extract for extract in extracts if run.asks_for(extract) or not skip_unasked
    ]
    tasks = [partial(store_and_log, extract) for extract in extracts]
    if any(extract.config_type != RATE_TYPE for extract in extracts):
        tasks.append(run.store_scope)
    return run_concurrently(run.spark, *tasks)[: len(extracts)]


def store_rows(run: CloseRun, extract: Extract) -> StoredExtract:
    """Write an extract's rows. Journal watermarks are committed after a successful write, full or incremental."""
    if extract.config_type != JOURNAL.config_type:
        return write_rows(run, extract)
    open_table_window = partial(open_window, run, extract, TABLE)
    if extract.incremental:
        window = open_table_window()
        stored = write_increment(extract, window)
    else:
        stored, window = run_concurrently(
            run.spark, partial(write_rows, run, extract), open_table_window
        )
    window.without(stored.overflowed).commit()
    return stored


def write_rows(run: CloseRun, extract: Extract) -> StoredExtract:
    """Overwrite the partitions of the run's valid configs."""
    path = extract_table_path(run.folder, extract)

    def write(inputs: ExtractInputs) -> DataFrame:
        return replace_and_read(
            extract.rows(inputs),
            path,
            ["config_id"],
            inputs.requests.select("config_id"),
        )

    return StoredExtract(*extract.without_overflows(run.inputs(extract), write), path)


def write_increment(extract: Extract, window: JournalWindow) -> StoredExtract:
    """Write a window's rows to their own run partition, keeping those of earlier runs.

    A run number is reused until its watermarks are committed, so this overwrites any output of a failed attempt.
    """
    return write_run(extract, window.inputs, window.folder, window.run_no)


def write_run(
    extract: Extract, inputs: ExtractInputs, folder: str, run_no: int
) -> StoredExtract:
    """Write an extract's rows to the partition for ``run_no``."""
    path = f"{extract_table_path(folder, extract)}/run_no={run_no}"

    def write(remaining_inputs: ExtractInputs) -> DataFrame:
        return replace_and_read(extract.rows(remaining_inputs), path, ["config_id"])

    return StoredExtract(*extract.without_overflows(inputs, write), path)


def log_stored_rows(run: CloseRun, extract: Extract, stored: StoredExtract) -> None:
    """Log the outcome of each valid config, with its partition path and stored row count."""
    config_path = concat(lit(f"{stored.path}/config_id="), "config_id")
    run.log_outcome(
        extract,
        stored.rows.groupBy("config_id").count(),
        config_path,
        stored.overflowed,
    )


def extract_table_path(folder: str, extract: Extract) -> str:
    """Return the path of an extract's table in an output folder."""
    return f"{folder}/{extract.name}/rows"
