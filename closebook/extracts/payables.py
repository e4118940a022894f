"""Payables extracts: inception-to-date balances, open items and period transactions. Credits are positive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count

from closebook.extracts.common import (
    MONEY_COLUMNS,
    PERIOD_COLUMNS,
    Extract,
    ExtractInputs,
    with_output_columns,
    with_account_description,
)
from closebook.extracts.layouts import balance_layout, transaction_layout
from closebook.functions.dates import date_of
from closebook.functions.filters import (
    is_payables,
    all_amounts_nonzero,
    is_on_or_before_day,
)
from closebook.functions.money import signed_amount, total
from closebook.operators.periods import collect_distinct_dates
from closebook.operators.requests import check_payables_readiness
from closebook.operators.scope import restrict_to_scope

BALANCE_KEY = ("config_id", "code_combination_id", "ccy3")


def get_payables_entries(ap_records: DataFrame) -> DataFrame:
    """Return invoices and payments with a non-null GL date, adding signed ``local`` and ``entered`` amounts."""
    return ap_records.where(
        is_payables("ENTRY") & col("gl_date").isNotNull()
    ).withColumns(
        {
            "local": signed_amount("acctd_rounded_cr", "acctd_rounded_dr"),
            "entered": signed_amount("entered_rounded_cr", "entered_rounded_dr"),
        }
    )


def get_open_items(ap_records: DataFrame) -> DataFrame:
    """Return unpaid invoices, with their outstanding amounts renamed to ``local`` and ``entered``."""
    column_mapping = {
        "acctd_rounded_rem_amount": "local",
        "entered_rounded_rem_amount": "entered",
    }
    return ap_records.where(is_payables("OPEN_ITEM")).withColumnsRenamed(column_mapping)


def compute_entry_totals(inputs: ExtractInputs) -> DataFrame:
    """Compute exact sums and entry counts through period end by ``BALANCE_KEY`` for in-scope accounts.

    Before the join to requests, entries are pre-aggregated by ``due_from``, the earliest requested period end that
    includes them.
    """
    requests = inputs.requests.select("config_id", "ledger_id", "periodenddate")
    due_from = array_min(
        F.filter(
            "period_ends", lambda period_end: is_on_or_before_day("gl_date", period_end)
        )
    )
    entries = get_payables_entries(inputs.books.ap_records)
    entries_with_period = entries.withColumn(
        "period_ends", collect_distinct_dates(requests, "periodenddate")
    ).withColumn("due_from", due_from)
    subtotals = _aggregate_by_ledger(entries_with_period, "due_from").join(
        requests, "ledger_id"
    )
    return _aggregate_by_account(
        subtotals.where(col("due_from") <= col("periodenddate")), inputs.accounts
    )


def ap_balances(inputs: ExtractInputs) -> DataFrame:
    """Compute period-end payables by liability account and currency. Hiding a segment does not merge accounts."""
    totals = compute_entry_totals(inputs).where(all_amounts_nonzero("local", "entered"))
    return with_output_columns(
        with_account_description(totals, inputs), inputs.requests
    )


def ap_open_balances(inputs: ExtractInputs) -> DataFrame:
    """Sum outstanding invoice amounts, regardless of date, for ledgers that pass ``check_payables_readiness``."""
    ready_ledgers = check_payables_readiness(inputs.books.ledgers).where("ready")
    requests = inputs.requests.select("config_id", "ledger_id").join(
        ready_ledgers, "ledger_id", "left_semi"
    )
    subtotals = _aggregate_by_ledger(get_open_items(inputs.books.ap_records))
    totals = _aggregate_by_account(
        subtotals.join(requests, "ledger_id"), inputs.accounts
    )
    balances = with_output_columns(
        with_account_description(
            totals.where(all_amounts_nonzero("local", "entered")), inputs
        ),
        inputs.requests,
    )
    return balances.withColumnsRenamed(
        {"ledger": "ledgerid", "ledger_name": "ledgername"}
    )


def ap_transactions(inputs: ExtractInputs) -> DataFrame:
    """Return one row per invoice or payment entry dated in the period. The rows sum to the net change in balance."""
    requests = inputs.requests.select(
        "config_id", "ledger_id", "periodstartdate", "periodenddate"
    )
    posting_date = date_of("gl_date")
    entries = (
        get_payables_entries(inputs.books.ap_records)
        .join(requests, "ledger_id")
        .where(posting_date.between(col("periodstartdate"), col("periodenddate")))
        .select(
            "config_id",
            "code_combination_id",
            "local",
            "entered",
            posting_date.alias("postingdate"),
            col("source_entity_id").alias("documentnumber"),
            col("party_id").alias("supplier"),
            col("trx_currency_code").alias("ccy3"),
        )
    )
    return with_output_columns(
        with_account_description(restrict_to_scope(entries, inputs.accounts), inputs),
        inputs.requests,
    )


def _aggregate_by_ledger(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Pre-aggregate before joining, to avoid shuffling every row of a high-volume liability account."""
    grouped = df.groupBy(
        "ledger_id",
        "code_combination_id",
        col("trx_currency_code").alias("ccy3"),
        *extra_keys
    )
    sum_exprs = (total(name).alias(name) for name in ("local", "entered"))
    return grouped.agg(*sum_exprs, count("*").alias("entry_count"))


def _aggregate_by_account(subtotals: DataFrame, accounts: DataFrame) -> DataFrame:
    totals = subtotals.groupBy(*BALANCE_KEY).agg(
        *(F.sum(name).alias(name) for name in ("local", "entered", "entry_count"))
    )
    return restrict_to_scope(totals, accounts)


_ACCOUNT_COLUMNS = ("config_id", "code_combination_id", "segments")

AP_BALANCES = Extract(
    "APBALS",
    "AP",
    ap_balances,
    (*_ACCOUNT_COLUMNS, "ledger", *PERIOD_COLUMNS, *MONEY_COLUMNS),
    partial(balance_layout, "APBALS", 14, "code_combination_id"),
)
AP_OPEN_BALANCES = Extract(
    "APBALS_open",
    "AP",
    ap_open_balances,
    (*_ACCOUNT_COLUMNS, "ledgerid", "ledgername", *PERIOD_COLUMNS, *MONEY_COLUMNS),
    partial(
        balance_layout,
        "APBALS",
        14,
        "code_combination_id",
        ledger=("ledgerid", "ledgername"),
    ),
)
AP_TRANSACTIONS = Extract(
    "APTRAN",
    "AP",
    ap_transactions,
    (
        *_ACCOUNT_COLUMNS,
        "ledger",
        "accountdescription",
        "periodenddate",
        "postingdate",
        "documentnumber",
        "supplier",
        *MONEY_COLUMNS,
    ),
    partial(transaction_layout, "APTRAN", "supplier"),
)
