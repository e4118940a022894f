"""Receivables extracts: cumulative billed amounts at period end and period accounting lines."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, count, lead, lit, struct

from closebook.extracts.common import (
    BALANCE_COLUMNS,
    MONEY_COLUMNS,
    NATURAL_ACCOUNT_SETUP_COLUMNS,
    Extract,
    ExtractInputs,
    with_output_columns,
    with_account_description,
)
from closebook.extracts.layouts import balance_layout, transaction_layout
from closebook.functions.dates import date_of
from closebook.functions.filters import (
    is_billed_line,
    is_record_type,
    all_amounts_nonzero,
    is_at_or_before_day_start,
)
from closebook.functions.money import coalesce_zero, multiply_by_count
from closebook.functions.segments import visible_segments
from closebook.operators.accounts import with_description, with_natural_account
from closebook.operators.periods import collect_distinct_dates
from closebook.operators.scope import is_in_scope, restrict_to_scope
from closebook.operators.skew import skew_safe_key, skew_safe_aggregate, hint_merge_join

# Instalments dated before this cutoff are placeholders.
FIRST_BILLING_DAY = "1950-01-01"


def ar_balances(
    inputs: ExtractInputs,
    *,
    once_per_invoice: bool = False,
    accounted_as_local: bool = False
) -> DataFrame:
    """Sum billed amounts through 00:00 on the period end date by visible segments, natural account and currency.

    The defaults preserve two conventions that downstream consumers rely on: each line is counted once per instalment
    of its invoice, and its invoice-currency ``amount`` is reported as the local amount. ``once_per_invoice`` and
    ``accounted_as_local`` disable these, respectively. Invoices from all ledgers that share the chart of accounts are
    included; receipts are excluded.

    To avoid join fan-out, lines are never joined to individual instalments or requests. Instalment counts are
    pre-aggregated by invoice and ``due_from``, the earliest requested period end that includes them, and requests are
    joined only to the account-level totals.
    """
    books, requests = inputs.books, inputs.requests
    instalment_counts = _count_instalments(books.ar_records, requests)
    weights = (
        _deduplicate_instalment_counts(instalment_counts)
        if once_per_invoice
        else instalment_counts.withColumn("due_until", lit(None).cast("date"))
    )
    local_col, entered_col = (
        ("acctd_amount", "amount") if accounted_as_local else ("amount", "acctd_amount")
    )
    account_totals = (
        books.ar_records.where(is_billed_line())
        .join(hint_merge_join(weights), "customer_trx_id")
        .groupBy("code_combination_id", "ccy3", "due_from", "due_until")
        .agg(
            F.sum(multiply_by_count(local_col, "weight")).alias("local"),
            F.sum(multiply_by_count(entered_col, "weight")).alias("entered"),
        )
    )
    request_config = requests.where(
        col("chart_of_accounts_id") == col("ledger_chart_id")
    ).select(
        "config_id",
        "chart_of_accounts_id",
        "periodenddate",
        "key_layout",
        *NATURAL_ACCOUNT_SETUP_COLUMNS
    )
    period_end = col("periodenddate")
    due_until = col("due_until")
    scoped_totals = (
        account_totals.join(inputs.accounts, "code_combination_id")
        .join(request_config, "chart_of_accounts_id")
        .where(
            is_in_scope()
            & (col("due_from") <= period_end)
            & (due_until.isNull() | (period_end < due_until))
        )
    )
    totals = (
        with_natural_account(scoped_totals)
        .withColumn("account_segments", visible_segments())
        .groupBy(
            "config_id",
            "account_segments",
            "natural_value_set",
            "natural_account",
            "ccy3",
        )
        .agg(F.sum("local").alias("local"), F.sum("entered").alias("entered"))
        .where(all_amounts_nonzero("entered"))
    )
    return with_output_columns(with_description(totals, books.segment_values), requests)


def ar_transactions(inputs: ExtractInputs) -> DataFrame:
    """Return the billed lines in the request's ledger for invoices whose first instalment is dated in the period.

    Each line appears once, with the date, customer and currency of that instalment. Its ledger-currency amount is
    reported as the local amount.
    """
    books, requests = inputs.books, inputs.requests
    first_instalment = F.min(struct("gl_date", "customer_id", "invoice_currency_code"))
    invoices = skew_safe_aggregate(
        _get_instalments(books.ar_records), ["customer_trx_id"], first=first_instalment
    )
    posting_date = date_of("first.gl_date")
    lines = (
        books.ar_records.where(is_billed_line())
        .join(invoices, "customer_trx_id")
        .join(
            requests.select(
                "config_id", "ledger_id", "periodstartdate", "periodenddate"
            ),
            "ledger_id",
        )
        .where(posting_date.between(col("periodstartdate"), col("periodenddate")))
        .select(
            "config_id",
            "code_combination_id",
            posting_date.alias("postingdate"),
            col("customer_trx_id").alias("documentnumber"),
            col("first.customer_id").alias("customer"),
            col("account_class").alias("accountclass"),
            col("first.invoice_currency_code").alias("ccy3"),
            coalesce_zero("acctd_amount").alias("local"),
            coalesce_zero("amount").alias("entered"),
        )
    )
    return with_output_columns(
        with_account_description(restrict_to_scope(lines, inputs.accounts), inputs),
        requests,
    )


def _get_instalments(ar_records: DataFrame) -> DataFrame:
    has_valid_date = col("gl_date") >= lit(FIRST_BILLING_DAY).cast("timestamp_ntz")
    return ar_records.where(
        is_record_type("SCHEDULE") & col("customer_id").isNotNull() & has_valid_date
    )


def _count_instalments(ar_records: DataFrame, requests: DataFrame) -> DataFrame:
    due_from = array_min(
        F.filter(
            "period_ends",
            lambda period_end: is_at_or_before_day_start("gl_date", period_end),
        )
    )
    return (
        _get_instalments(ar_records)
        .withColumn("period_ends", collect_distinct_dates(requests, "periodenddate"))
        .where(is_at_or_before_day_start("gl_date", array_max("period_ends")))
        .groupBy(
            "customer_trx_id",
            col("invoice_currency_code").alias("ccy3"),
            due_from.alias("due_from"),
        )
        .agg(count("*").alias("weight"))
    )


def _deduplicate_instalment_counts(instalment_counts: DataFrame) -> DataFrame:
    """Return one row of weight 1 per invoice and ``[due_from, due_until)`` interval.

    Each row takes the minimum currency code among the instalments due by ``due_from``.
    """
    invoice_window = Window.partitionBy(skew_safe_key("customer_trx_id")).orderBy(
        "due_from", col("ccy3").asc_nulls_last()
    )
    return instalment_counts.select(
        "customer_trx_id",
        "due_from",
        lit(1).alias("weight"),
        F.min("ccy3").over(invoice_window).alias("ccy3"),
        lead("due_from").over(invoice_window).alias("due_until"),
    ).where(~col("due_from").eqNullSafe(col("due_until")))


_build_layout = partial(balance_layout, "ARBALS", 10, "natural_account")

AR_BALANCES = Extract("ARBALS", "AR", ar_balances, BALANCE_COLUMNS, _build_layout)
AR_INVOICE_BALANCES = Extract(
    "ARBALS_once",
    "AR",
    partial(ar_balances, once_per_invoice=True, accounted_as_local=True),
    BALANCE_COLUMNS,
    _build_layout,
)
AR_TRANSACTIONS = Extract(
    "ARTRAN",
    "AR",
    ar_transactions,
    (
        "config_id",
        "code_combination_id",
        "segments",
        "ledger",
        "accountdescription",
        "periodenddate",
        "postingdate",
        "documentnumber",
        "customer",
        "accountclass",
        *MONEY_COLUMNS,
    ),
    partial(transaction_layout, "ARTRAN", "customer", "accountclass"),
)
