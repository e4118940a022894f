"""Reconcile the general ledger with its journals and four subledgers.

Null amounts are treated as 0, and duplicate rows are summed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, when

from closebook.extracts.inventory import STOCKED_ITEM_KEY
from closebook.extracts.payables import get_payables_entries
from closebook.functions.dates import date_of
from closebook.functions.filters import (
    is_actual,
    is_billed_line,
    is_current,
    is_record_type,
)
from closebook.functions.money import (
    CENT_TOTAL_TYPE,
    EXACT_TOTAL_TYPE,
    closing_balance,
    difference,
    extended_cost,
    coalesce_zero,
    period_activity,
    total,
)
from closebook.operators.journals import get_posted_actual_lines
from closebook.operators.periods import get_ledger_periods
from closebook.operators.skew import skew_safe_aggregate
from closebook.sources.books import Books, Source, open_books
from closebook.workspace import stage

_ACCOUNT_KEY = ["ledger_id", "code_combination_id"]
_PERIOD_ACCOUNT_KEY = ["ledger_id", "period_name", "code_combination_id"]


def balance_journal_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts whose stored period activity differs from the sum of their posted actual journal lines."""
    books = open_books(spark, source)
    balances = books.gl_balances.where(is_actual()).select(
        *_PERIOD_ACCOUNT_KEY, period_activity().alias("stored")
    )
    lines = get_posted_actual_lines(books).select(*_PERIOD_ACCOUNT_KEY, "amount")
    return (
        balances.unionByName(lines, allowMissingColumns=True)
        .groupBy(*_PERIOD_ACCOUNT_KEY)
        .agg(
            total("stored").alias("balance_net"),
            total("amount").alias("journal_net"),
            difference(total("stored"), total("amount")).alias("difference"),
            count("stored").alias("balance_rows"),
            count("amount").alias("line_count"),
        )
        .where(col("difference") != 0)
    )


def ap_gl_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile cumulative payables with each liability account's credit balance at the end of every closed period."""
    books = open_books(spark, source)
    entries = get_payables_entries(books.ap_records)
    payables = _compute_cumulative_totals(
        entries,
        "gl_date",
        closed_periods(books),
        from_start=True,
        subledger_amount=col("local"),
    )
    return _reconcile_with_ledger(payables, books, -closing_balance())


def ar_gl_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile billed amounts in each closed period with the credits to the same accounts.

    An invoice is dated by its earliest instalment, and each of its lines is counted once.
    """
    books = open_books(spark, source)
    schedules = books.ar_records.where(is_record_type("SCHEDULE"))
    invoice_dates = skew_safe_aggregate(
        schedules, ["customer_trx_id"], day=F.min(date_of("gl_date"))
    )
    billed_totals = (
        books.ar_records.where(
            is_billed_line() & col("code_combination_id").isNotNull()
        )
        .join(invoice_dates, "customer_trx_id")
        .join(closed_periods(books), "ledger_id")
        .where(col("day").between(col("start_date"), col("end_date")))
        .groupBy(*_PERIOD_ACCOUNT_KEY)
        .agg(total("acctd_amount").alias("subledger_amount"))
    )
    return _reconcile_with_ledger(billed_totals, books, -period_activity())


def asset_gl_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the cost of current in-service corporate assets with their cost accounts at each closed period end."""
    books = open_books(spark, source)
    asset_key = ["asset_id", "book_type_code"]
    cost_accounts = (
        books.asset_records.where(is_current("CATEGORY"))
        .groupBy(*asset_key)
        .agg(F.min("asset_cost_account_ccid").alias("code_combination_id"))
    )
    assets = (
        books.asset_records.where(
            is_current("BOOK") & (col("book_class") == "CORPORATE")
        )
        .groupBy("ledger_id", *asset_key)
        .agg(
            F.max("original_cost").alias("cost"),
            F.min("date_placed_in_service").alias("placed"),
        )
        .join(cost_accounts, asset_key)
    )
    in_service_costs = _compute_cumulative_totals(
        assets, "placed", closed_periods(books), subledger_amount=col("cost")
    )
    return _reconcile_with_ledger(in_service_costs, books, closing_balance())


def inventory_gl_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile cumulative stock receipts, at frozen cost, with the material accounts at each closed period end."""
    books = open_books(spark, source)
    frozen_costs = books.stock_records.where(
        is_record_type("COST") & (col("cost_type") == "Frozen")
    )
    receipts = (
        books.stock_records.where(is_record_type("ONHAND"))
        .withColumnRenamed("material_account", "code_combination_id")
        .join(
            skew_safe_aggregate(
                frozen_costs, STOCKED_ITEM_KEY, unit_cost=F.max("item_cost")
            ),
            STOCKED_ITEM_KEY,
            "left",
        )
    )
    stock_values = _compute_cumulative_totals(
        receipts,
        "date_received",
        closed_periods(books),
        subledger_amount=extended_cost("primary_transaction_quantity", "unit_cost"),
        uncosted_rows=col("unit_cost").isNull().cast("int"),
    )
    return _reconcile_with_ledger(
        stock_values, books, closing_balance(), CENT_TOTAL_TYPE
    )


def closed_periods(books: Books) -> DataFrame:
    """Return the periods for which each ledger has balance rows."""
    balance_periods = books.gl_balances.select("ledger_id", "period_name").distinct()
    periods = get_ledger_periods(books.ledgers).join(
        balance_periods, ["ledger_id", "period_name"]
    )
    return stage(
        periods.select("ledger_id", "period_name", "start_date", "end_date"),
        "closed-periods",
    )


def _compute_cumulative_totals(
    rows: DataFrame,
    date_column: str,
    periods: DataFrame,
    *,
    from_start: bool = False,
    **measures: Column
) -> DataFrame:
    """Compute each measure's cumulative sum per ledger, period and account through the period's last day.

    Rows are pre-aggregated by day, so an account's window partition has at most one row per calendar day. Each running
    total applies to the periods that end before the account's next day of activity. ``from_start`` also includes the
    periods before the account's first activity, filled with zeros.
    """
    account_window = Window.partitionBy(*_ACCOUNT_KEY).orderBy("day")
    end_date = col("end_date")
    next_day = col("next_day")
    is_effective = end_date >= col("day")
    return (
        rows.where(
            col(date_column).isNotNull() & col("code_combination_id").isNotNull()
        )
        .groupBy(*_ACCOUNT_KEY, date_of(date_column).alias("day"))
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
        .select(
            *_ACCOUNT_KEY,
            "day",
            lead("day").over(account_window).alias("next_day"),
            lag("day").over(account_window).isNull().alias("is_first"),
            *(F.sum(name).over(account_window).alias(name) for name in measures),
        )
        .join(periods, "ledger_id")
        .where(
            (is_effective | (lit(from_start) & col("is_first")))
            & (next_day.isNull() | (end_date < next_day))
        )
        .select(
            *_PERIOD_ACCOUNT_KEY,
            *(
                coalesce_zero(when(is_effective, col(name))).alias(name)
                for name in measures
            ),
        )
    )


def _reconcile_with_ledger(
    subledger: DataFrame,
    books: Books,
    amount: Column,
    result_type: str = EXACT_TOTAL_TYPE,
) -> DataFrame:
    """Compare ``subledger_amount`` with the sum of ``amount`` over the account's actual balance rows."""
    gl_totals = (
        books.gl_balances.where(is_actual())
        .groupBy(*_PERIOD_ACCOUNT_KEY)
        .agg(F.sum(amount).alias("gl_amount"))
    )
    subledger_amount = col("subledger_amount").cast(result_type)
    gl_amount = coalesce_zero("gl_amount").cast(result_type)
    return subledger.join(gl_totals, _PERIOD_ACCOUNT_KEY, "left").select(
        *_PERIOD_ACCOUNT_KEY,
        subledger_amount.alias("subledger_amount"),
        gl_amount.alias("gl_amount"),
        difference(subledger_amount, gl_amount).cast(result_type).alias("difference"),
        *subledger.drop(*_PERIOD_ACCOUNT_KEY, "subledger_amount").columns,
    )
