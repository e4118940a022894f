"""Backfill late-arriving journal lines that incremental runs skipped because the watermark was past their posting time."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set

from closebook.extracts.common import Extract, ExtractInputs
from closebook.extracts.journal import INCREMENTAL_JOURNAL, JOURNAL, gl_transactions
from closebook.functions.filters import is_flag_set
from closebook.operators.skew import hint_merge_join
from closebook.plans.destinations import TABLE
from closebook.plans.marks import (
    WATERMARK_KEY,
    get_configured_watermarks,
    read_watermarks,
)
from closebook.plans.run import CloseRun, start_run
from closebook.plans.storing import log_stored_rows, extract_table_path, write_run
from closebook.sinks.tables import (
    list_owned_partitions,
    read_partitions,
    replace_partitions,
)
from closebook.sources.books import Source
from closebook.workspace import scratch_scope, stage

_LATE_LINES_FOLDER = "GLTRAN_late"
_EARLIER_DELIVERIES_FOLDER = "GLTRAN_earlier"
_LINE_KEY = ["config_id", "documentnumber", "je_line_num"]


def backfill_late_lines(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write undelivered lines posted at or before each config's latest watermark as a new delivery.

    Returns the lines with ``missed_mark``, the watermark of the run that should have included them. A line counts as
    delivered if it was stored by ``incremental_journal_extract``, ``gl_journal_extract``, ``record_earlier_deliveries``
    or a previous backfill, so a rerun finds nothing. Existing deliveries and watermarks are not modified.
    """
    with scratch_scope(spark):
        run = start_run(
            spark,
            source,
            output,
            JOURNAL,
            job="late_journal_catch_up",
            where=is_flag_set("incremental_flag"),
        )
        columns = (*JOURNAL.columns, "missed_mark")
        late_extract = Extract(
            _LATE_LINES_FOLDER,
            JOURNAL.config_type,
            partial(_find_late_lines, run),
            columns,
            JOURNAL.layout,
        )
        run.log_start([late_extract])
        with run.logging_failure(late_extract):
            write_result = write_run(
                late_extract, run.inputs(late_extract), run.folder, run.number
            )
        log_stored_rows(run, late_extract, write_result)
        return write_result.rows


def record_earlier_deliveries(lines: DataFrame, output: str) -> None:
    """Store journal lines delivered before this output folder was in use, partitioned by config and delivery ``mark``."""
    delivered_lines = lines.select(*JOURNAL.columns, col("mark").cast("string"))
    partition_cols = ["config_id", "mark"]
    replace_partitions(
        delivered_lines,
        f"{output}/{_EARLIER_DELIVERIES_FOLDER}/rows",
        partition_cols,
        delivered_lines.select(*partition_cols).distinct(),
    )


def get_lines_within_watermarks(run: CloseRun, inputs: ExtractInputs) -> DataFrame:
    """Return journal lines posted at or before a watermark, with the earliest such watermark as ``mark``."""
    watermarks = get_configured_watermarks(run, inputs.requests).unionByName(
        read_watermarks(run.spark, run.folder, TABLE), True
    )
    period_watermarks = watermarks.join(
        inputs.requests, WATERMARK_KEY, "left_semi"
    ).groupBy("config_id")
    watermarks_by_config = stage(
        period_watermarks.agg(collect_set("high_mark").alias("marks")), "period-marks"
    )
    return (
        gl_transactions(inputs)
        .join(watermarks_by_config, "config_id")
        .withColumn("mark", _first_covering_watermark())
        .dropna(subset="mark")
    )


def _first_covering_watermark() -> Column:
    return array_min(
        F.filter("marks", lambda watermark: watermark >= col("posted_date"))
    )


def _find_late_lines(run: CloseRun, inputs: ExtractInputs) -> DataFrame:
    config_ids = inputs.requests.select("config_id")
    partition_cols_by_path = {
        run.path(_EARLIER_DELIVERIES_FOLDER, "rows"): ["config_id"],
        extract_table_path(run.folder, JOURNAL): ["config_id"],
        extract_table_path(run.folder, INCREMENTAL_JOURNAL): ["run_no", "config_id"],
        run.path(_LATE_LINES_FOLDER, "rows"): ["run_no", "config_id"],
    }
    schema = "config_id bigint, documentnumber bigint, je_line_num int"
    delivered_key_dfs = (
        read_partitions(
            run.spark,
            path,
            list_owned_partitions(run.spark, path, partition_cols, config_ids),
            schema,
        ).select(*_LINE_KEY)
        for path, partition_cols in partition_cols_by_path.items()
    )
    expected_lines = get_lines_within_watermarks(run, inputs).withColumnRenamed(
        "mark", "missed_mark"
    )
    return expected_lines.join(
        hint_merge_join(reduce(DataFrame.union, delivered_key_dfs)),
        _LINE_KEY,
        "left_anti",
    )
