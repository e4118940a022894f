"""Jobs that export extracts as tab-separated files, job reports and JSON payload files.

Each job logs the file, row count or error code for every config that requests its output type, valid or not.
"""

import secrets
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from closebook.extracts.assets import ASSET_BALANCES
from closebook.extracts.common import Extract
from closebook.extracts.exchange_rates import FX_RATES
from closebook.extracts.inventory import INVENTORY_BALANCES
from closebook.extracts.journal import INCREMENTAL_JOURNAL
from closebook.extracts.ledger import GL_BALANCES
from closebook.extracts.payables import AP_BALANCES, AP_OPEN_BALANCES, AP_TRANSACTIONS
from closebook.extracts.receivables import AR_BALANCES, AR_TRANSACTIONS
from closebook.functions.filters import is_flag_set
from closebook.plans.close import STANDARD_EXTRACTS
from closebook.plans.destinations import JSON_OUTPUT, TEXT_OUTPUTS
from closebook.plans.extract_jobs import ready_for
from closebook.plans.publishing import publish_payloads, publish_text
from closebook.plans.run import CloseRun, start_run
from closebook.sinks.payloads import KEY_BYTES, PayloadSettings, explode_payload_rows
from closebook.sources.books import Source
from closebook.workspace import scratch_scope, run_concurrently


def export_text(
    spark: SparkSession,
    source: Source,
    output: str | None,
    *extracts: Extract,
    job: str,
    output_types: Sequence[str] = TEXT_OUTPUTS,
) -> DataFrame:
    """Export the extracts for every config that requests a file or a report, and return the written lines."""
    config_filter = col("output_type").isin(*output_types)
    with scratch_scope(spark):
        run = start_run(
            spark,
            source,
            output,
            *extracts,
            job=job,
            where=config_filter,
            publishes=True,
        )
        return _publish_extracts(run, extracts, publish_text)


def export_payloads(
    spark: SparkSession,
    source: Source,
    output: str | None,
    extracts: Sequence[Extract],
    settings: PayloadSettings,
    where: Column,
    job: str,
) -> DataFrame:
    """Export the extracts for the JSON configs that match ``where``. Returns one row per payload and position."""
    config_filter = (col("output_type") == JSON_OUTPUT) & where
    run = start_run(
        spark, source, output, *extracts, job=job, where=config_filter, publishes=True
    )
    return explode_payload_rows(
        _publish_extracts(run, extracts, partial(publish_payloads, settings=settings))
    ).select(
        "config_id",
        "file_name",
        "payload_id",
        "type",
        "cid",
        "mode",
        array_join("labels", "\t").alias("labels"),
        array_join("fields", "\t").alias("fields"),
    )


def _publish_extracts(
    run: CloseRun,
    extracts: Sequence[Extract],
    publish_fn: Callable[[CloseRun, Extract], DataFrame],
) -> DataFrame:
    run = reduce(ready_for, extracts, run)
    run.log_start(extracts)
    results = run_concurrently(
        run.spark, *(partial(publish_fn, run, extract) for extract in extracts)
    )
    return reduce(DataFrame.unionByName, results)


def gl_balance_file_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export general-ledger balances as files and reports in each config's layout, sorted by company."""
    return export_text(spark, source, output, GL_BALANCES, job="gl_balance_file_export")


def journal_batch_file_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export new journal lines as batch files and reports.

    Batch files have a batch id on line 2 and include the configured extra columns.
    """
    return export_text(
        spark, source, output, INCREMENTAL_JOURNAL, job="journal_batch_file_export"
    )


def ap_ar_file_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export payables and receivables balances as files and reports."""
    return export_text(
        spark, source, output, AP_BALANCES, AR_BALANCES, job="ap_ar_file_export"
    )


def ap_open_file_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export open payables as files and reports that include both the ledger id and name.

    A config whose ledger is not set up for open payables is logged as ``NOT_READY`` and listed in ``not_ready``.
    """
    return export_text(
        spark, source, output, AP_OPEN_BALANCES, job="ap_open_file_export"
    )


def subledger_transaction_file_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export payables and receivables transactions as files and reports, using the journal line sort order."""
    return export_text(
        spark,
        source,
        output,
        AP_TRANSACTIONS,
        AR_TRANSACTIONS,
        job="subledger_transaction_file_export",
    )


def asset_file_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export asset costs as files and reports, including asset class and number if the config enables them."""
    return export_text(spark, source, output, ASSET_BALANCES, job="asset_file_export")


def inventory_file_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export inventory values as files and reports."""
    return export_text(
        spark, source, output, INVENTORY_BALANCES, job="inventory_file_export"
    )


def fx_rate_file_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export exchange rates as files and reports in each config's date format.

    If there are no rates, only the header is written.
    """
    return export_text(spark, source, output, FX_RATES, job="fx_rate_file_export")


def json_payload_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: PayloadSettings = PayloadSettings(),
) -> DataFrame:
    """Export all standard extracts as unencrypted JSON payload files, with one audit row per payload."""
    is_unencrypted = ~is_flag_set("encrypt_flag")
    return export_payloads(
        spark,
        source,
        output,
        STANDARD_EXTRACTS,
        settings,
        is_unencrypted,
        "json_payload_export",
    )


def encrypted_payload_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: PayloadSettings | None = None,
) -> DataFrame:
    """Export general-ledger balances and journal lines as encrypted payload files, read back with the caller's key.

    ``settings`` may be omitted only for a trial run (no output folder), which then uses an ephemeral random key.
    """
    if settings is None and output is None:
        settings = PayloadSettings(key=secrets.token_bytes(KEY_BYTES))
    if settings is None or settings.key is None:
        raise ValueError("Encrypted payloads need a key.")
    extracts = (GL_BALANCES, INCREMENTAL_JOURNAL)
    return export_payloads(
        spark,
        source,
        output,
        extracts,
        settings,
        is_flag_set("encrypt_flag"),
        "encrypted_payload_export",
    )
