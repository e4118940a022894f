"""Orchestrate the period close: run the extract for each config's type, or resume an interrupted run."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from closebook.extracts.assets import ASSET_BALANCES
from closebook.extracts.common import Extract
from closebook.extracts.exchange_rates import FX_RATES
from closebook.extracts.inventory import INVENTORY_BALANCES
from closebook.extracts.journal import INCREMENTAL_JOURNAL
from closebook.extracts.ledger import GL_BALANCES
from closebook.extracts.payables import AP_BALANCES
from closebook.extracts.receivables import AR_BALANCES
from closebook.functions.money import CENT_TOTAL_TYPE, CENTS_TYPE, coalesce_zero, total
from closebook.plans.destinations import TABLE
from closebook.plans.marks import read_watermarks
from closebook.plans.run import CloseRun, read_run_log, start_run
from closebook.plans.storing import extract_table_path, store_extracts
from closebook.sinks.tables import read_table
from closebook.sources.books import Source, open_books
from closebook.sources.schemas import to_ddl
from closebook.workspace import scratch_scope

# The default extract for each config type.
STANDARD_EXTRACTS = (
    GL_BALANCES,
    INCREMENTAL_JOURNAL,
    AP_BALANCES,
    AR_BALANCES,
    ASSET_BALANCES,
    INVENTORY_BALANCES,
    FX_RATES,
)
SUMMARY_COLUMNS = (
    "config_id",
    "config_code",
    "config_type",
    "status",
    "error_code",
    "record_count",
    "run_date",
)


def run_all_extracts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    config_id: int | None = None,
) -> DataFrame:
    """Run the standard extract for one or all configs, and return each config's status, error code and row count."""
    with scratch_scope(spark):
        run = start_run(
            spark,
            source,
            output,
            job="run_all_extracts",
            where=build_config_filter(config_id),
            keeps_scope=True,
        )
        return _store_requested_extracts(run, STANDARD_EXTRACTS)


def resume_extracts(
    spark: SparkSession,
    source: Source,
    output: str,
    extracts: Sequence[Extract] = STANDARD_EXTRACTS,
) -> DataFrame:
    """Run the configs whose latest run log entry in ``output`` is not a success for their ``run_ts``.

    Partial output from an interrupted run is overwritten, and completed output is left unchanged. Returns the summary
    of the attempted configs.
    """
    books = open_books(spark, source)
    pending_configs = books.extract_configs.join(
        _get_completed_configs(spark, output, extracts),
        ["config_id", "run_ts"],
        "left_anti",
    )
    books = books.with_tables(extract_configs=pending_configs)
    with scratch_scope(spark):
        run = start_run(
            spark, books, output, *extracts, job="resume_extracts", keeps_scope=True
        )
        return _store_requested_extracts(run, extracts)


def build_config_filter(config_id: int | None) -> Column | None:
    """Return a ``start_run`` filter for ``config_id``, or None if no id is given."""
    return None if config_id is None else col("config_id") == config_id


def _store_requested_extracts(run: CloseRun, extracts: Sequence[Extract]) -> DataFrame:
    store_extracts(run, extracts, skip_unasked=True)
    return run.summary().select(*SUMMARY_COLUMNS)


def get_completed_totals(
    spark: SparkSession, output: str, extracts: Sequence[Extract]
) -> DataFrame:
    """Return the completing run number and control totals of the stored rows for each config logged as complete.

    If a config failed, was interrupted or was invalid in its latest run, its earlier rows are stale and are excluded.
    """
    completed_configs = _get_completed_configs(spark, output, extracts)
    completed_configs = completed_configs.select(
        "config_id", "config_type", col("run_no").alias("finished_in_run")
    )
    return _with_stored_totals(completed_configs, output, extracts, config_id="bigint")


def get_increment_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return the low and high watermarks and control totals for each config and committed incremental journal run."""
    committed_runs = read_watermarks(spark, output).where(col("run_no").isNotNull())
    committed_runs = committed_runs.select(
        "config_id", "run_no", "low_mark", "high_mark"
    )
    totals = _with_stored_totals(
        committed_runs, output, [INCREMENTAL_JOURNAL], config_id="bigint", run_no="int"
    )
    return totals.withColumnRenamed("record_count", "line_count")


def _with_stored_totals(
    df: DataFrame, folder: str, extracts: Sequence[Extract], **key_types: str
) -> DataFrame:
    schema = to_ddl({"ccy2amt": CENTS_TYPE, **key_types})
    tables = (
        read_table(df.sparkSession, extract_table_path(folder, extract), schema)
        for extract in extracts
    )
    stored_rows = reduce(
        DataFrame.union, (table.select("ccy2amt", *key_types) for table in tables)
    )
    totals = stored_rows.groupBy(*key_types).agg(
        count("*").alias("rows"), total("ccy2amt", CENT_TOTAL_TYPE).alias("local")
    )
    return df.join(totals, list(key_types), "left").select(
        *df.columns,
        coalesce_zero("rows").alias("record_count"),
        coalesce_zero("local").alias("local_total")
    )


def _get_completed_configs(
    spark: SparkSession, output: str, extracts: Sequence[Extract]
) -> DataFrame:
    """Return each config's latest table write attempt, if it succeeded.

    Configs of an unknown type have no extract, so their attempts are matched by error code.
    """
    is_relevant = col("extract").isin(*(extract.name for extract in extracts)) | (
        col("error_code") == "UNKNOWN_TYPE"
    )
    attempts = read_run_log(spark, output).where(
        (col("destination") == TABLE) & is_relevant
    )
    latest_attempt = F.max(struct("run_no", "status", "config_type", "run_ts")).alias(
        "latest"
    )
    return (
        attempts.groupBy("config_id")
        .agg(latest_attempt)
        .select("config_id", "latest.*")
        .where(col("status") == "ok")
    )
