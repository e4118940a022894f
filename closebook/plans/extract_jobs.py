"""Jobs that write an extract to a typed table partitioned by config.

Each job validates its configs, overwrites their stored account lists and rows, and logs an error code or row count per
config. A config that cannot run does not affect the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from closebook.extracts.assets import ASSET_BALANCES
from closebook.extracts.common import Extract
from closebook.extracts.exchange_rates import FX_RATES, FX_RATES_WITHIN_TYPE
from closebook.extracts.inventory import INVENTORY_BALANCES
from closebook.extracts.journal import INCREMENTAL_JOURNAL, JOURNAL, NONZERO_JOURNAL
from closebook.extracts.ledger import GL_BALANCES, GL_LEAF_BALANCES
from closebook.extracts.payables import AP_BALANCES, AP_OPEN_BALANCES, AP_TRANSACTIONS
from closebook.extracts.receivables import (
    AR_BALANCES,
    AR_INVOICE_BALANCES,
    AR_TRANSACTIONS,
)
from closebook.operators.requests import check_payables_readiness
from closebook.plans.run import CloseRun, start_run
from closebook.plans.storing import store_extracts
from closebook.sinks.tables import replace_partitions
from closebook.sources.books import Source
from closebook.workspace import scratch_scope, stage_with_metrics


def run_extract(
    spark: SparkSession, source: Source, output: str | None, extract: Extract, job: str
) -> DataFrame:
    """Run one extract for all configs of its type, log it as ``job``, and return the stored rows."""
    with scratch_scope(spark):
        run = start_run(spark, source, output, extract, job=job, keeps_scope=True)
        return store_extracts(ready_for(run, extract), [extract])[0]


def ready_for(run: CloseRun, extract: Extract) -> CloseRun:
    """Return the run with a readiness check applied for open payables, or unchanged for any other extract.

    Configs whose ledger is not set up for open payables fail with ``NOT_READY``. They are also written to the extract's
    ``not_ready`` table, along with the ledger's missing prerequisites.
    """
    if extract is not AP_OPEN_BALANCES:
        return run
    requests = run.inputs(extract).requests.select("config_id", "ledger_id")
    not_ready = requests.join(
        check_payables_readiness(run.books.ledgers), "ledger_id"
    ).where(~col("ready"))
    not_ready, metrics = stage_with_metrics(
        not_ready, "not-ready", config_ids=collect_set("config_id")
    )
    replace_partitions(
        not_ready,
        run.path(extract.name, "not_ready"),
        ["config_id"],
        requests.select("config_id"),
    )
    return run.requiring(~col("config_id").isin(*metrics["config_ids"]), "NOT_READY")


def gl_balance_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract closing general-ledger balances by the configured segments, in reporting, ledger and transaction currency."""
    return run_extract(spark, source, output, GL_BALANCES, "gl_balance_extract")


def gl_balance_leaf_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract closing general-ledger balances, excluding summary and unlisted companies to avoid double counting."""
    return run_extract(
        spark, source, output, GL_LEAF_BALANCES, "gl_balance_leaf_extract"
    )


def gl_journal_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract all posted actual journal lines per requested period, ignoring stored watermarks and then advancing them."""
    return run_extract(spark, source, output, JOURNAL, "gl_journal_extract")


def gl_journal_nonzero_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract all posted nonzero journal lines, including budgets, disabled accounts and journals without a batch."""
    return run_extract(
        spark, source, output, NONZERO_JOURNAL, "gl_journal_nonzero_extract"
    )


def incremental_journal_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract the journal lines posted since each request's stored watermark, then advance the watermark.

    Late-arriving lines posted at or before the watermark are never picked up; use ``late_postings`` to find them.
    """
    return run_extract(
        spark, source, output, INCREMENTAL_JOURNAL, "incremental_journal_extract"
    )


def ap_balance_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract payables balances from inception to period end, per liability account and currency."""
    return run_extract(spark, source, output, AP_BALANCES, "ap_balance_extract")


def ap_open_balance_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract outstanding amounts of unpaid invoices.

    Configs whose ledger is not set up for open payables are listed in ``not_ready``.
    """
    return run_extract(
        spark, source, output, AP_OPEN_BALANCES, "ap_open_balance_extract"
    )


def ap_transaction_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract each requested period's invoices and payments for transaction matching, one row per entry."""
    return run_extract(spark, source, output, AP_TRANSACTIONS, "ap_transaction_extract")


def ar_balance_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract revenue, tax, freight, rounding and suspense billed up to period end, counted once per instalment."""
    return run_extract(spark, source, output, AR_BALANCES, "ar_balance_extract")


def ar_transaction_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract each requested period's billed lines for transaction matching, one row per line."""
    return run_extract(spark, source, output, AR_TRANSACTIONS, "ar_transaction_extract")


def asset_balance_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract the original cost of each asset in service at period end, by distribution account and asset class."""
    return run_extract(spark, source, output, ASSET_BALANCES, "asset_balance_extract")


def inventory_balance_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract on-hand inventory value at period end, per organization, item, account, cost type and category set."""
    return run_extract(
        spark, source, output, INVENTORY_BALANCES, "inventory_balance_extract"
    )


def fx_rate_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract the latest exchange rate per currency pair, deriving any missing inverse rates.

    A config without rates is logged as failed.
    """
    return run_extract(spark, source, output, FX_RATES, "fx_rate_extract")


def preview_extract(spark: SparkSession, source: Source, extract: Extract) -> DataFrame:
    """Return the rows that a full run of the extract would store, without storing or logging anything."""
    return extract.rows(start_run(spark, source, None, extract).inputs(extract))


def get_deduplicated_ar_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return receivables balances, counting each line once and translating its ledger-currency amount."""
    return preview_extract(spark, source, AR_INVOICE_BALANCES)


def get_latest_fx_rates_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest rate of the requested type per currency pair, even if another type has a newer rate."""
    return preview_extract(spark, source, FX_RATES_WITHIN_TYPE)
