"""Reports on stored balances across all ledgers and periods, independent of extract configs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    lit,
    row_number,
    trunc,
    try_divide,
    when,
)

from closebook.functions.filters import is_actual, is_reportable_account
from closebook.functions.money import (
    CENT_TOTAL_TYPE,
    closing_balance,
    opening_balance,
    period_activity,
    strict_closing_balance,
    round_to_cents,
    total,
    translate_balance,
)
from closebook.operators.accounts import get_ledger_setup, with_ledger_accounts
from closebook.operators.graphs import find_ancestors
from closebook.operators.periods import get_ledger_periods
from closebook.operators.rates import with_asof_rate
from closebook.sources.books import Books, Source, open_books

GROUP_CURRENCY = "USD"
# Periods numbered above this are adjustment periods, which overlap a regular one.
REGULAR_PERIODS = 12

_PERIOD_KEY = ["ledger_id", "period_name"]


def closing_rates(periods: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the period-end ``rate`` from ledger currency to group currency to the output of ``get_ledger_periods``."""
    return with_asof_rate(
        periods, rates, col("ledger_currency"), lit(GROUP_CURRENCY), col("end_date")
    )


def company_balances(books: Books, periods: DataFrame) -> DataFrame:
    """Return local and USD actual closing balances by company and natural account for the ``closing_rates`` periods."""
    balances = books.gl_balances.where(is_actual()).withColumn(
        "local", strict_closing_balance()
    )
    group_cols = ["company", "natural_account", "account_type"]
    return (
        with_ledger_accounts(
            balances, books.ledgers, books.accounts.where(is_reportable_account())
        )
        .withColumn("company", col("account_segments")[0])
        .groupBy(*_PERIOD_KEY, *group_cols)
        .agg(F.sum("local").alias("local"))
        .join(periods, _PERIOD_KEY)
        .select(
            *_PERIOD_KEY,
            "period_num",
            col("end_date").alias("period_end"),
            *group_cols,
            round_to_cents("local").alias("local_amount"),
            translate_balance(
                "local", "rate", col("ledger_currency") == GROUP_CURRENCY
            ).alias("usd_amount"),
        )
    )


def consolidated_trial_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Build the group trial balance in USD per month, account type and ledger, with subtotals by type and by month.

    Calendars are aligned by period-end month. Amounts are not rounded again, so subtotals add up exactly.
    """
    books = open_books(spark, source)
    periods = get_ledger_periods(books.ledgers).where(
        col("period_num") <= REGULAR_PERIODS
    )
    rollup_cols = ["close_month", "account_type", "ledger_id"]
    level = when(grouping("account_type") == 1, "month").when(
        grouping("ledger_id") == 1, "type"
    )
    amount = col("usd_amount")
    measures = {
        "usd_debit": total(when(amount > 0, amount), CENT_TOTAL_TYPE),
        "usd_credit": total(when(amount < 0, -amount), CENT_TOTAL_TYPE),
        "usd_net": total(amount, CENT_TOTAL_TYPE),
        "untranslated_rows": count_if(
            col("local_amount").isNotNull() & amount.isNull()
        ),
    }
    return (
        company_balances(books, closing_rates(periods, books.daily_rates))
        .withColumn("close_month", trunc("period_end", "month"))
        .groupingSets([rollup_cols, rollup_cols[:2], rollup_cols[:1]], *rollup_cols)
        .agg(
            level.otherwise("ledger").alias("level"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .select("level", *rollup_cols, *measures)
    )


def summary_account_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up closing balances to every ancestor summary value of their natural account, at any depth."""
    books = open_books(spark, source)
    natural_value_sets = get_ledger_setup(books.ledgers).select(
        col("natural_value_set").alias("value_set_name")
    )
    natural_values = books.segment_values.join(
        natural_value_sets, "value_set_name", "left_semi"
    )
    edges = natural_values.select("value_set_name", "flex_value", "parent_flex_value")
    ancestors = find_ancestors(
        edges.toDF("tree", "node", "ancestor")
    ).withColumnsRenamed(
        {
            "tree": "natural_value_set",
            "node": "natural_account",
            "ancestor": "summary_value",
        }
    )
    natural_account_key = ["natural_value_set", "natural_account"]
    account_balances = (
        books.gl_balances.where(is_actual())
        .groupBy(*_PERIOD_KEY, "code_combination_id")
        .agg(F.sum(closing_balance()).alias("balance"))
    )
    return (
        with_ledger_accounts(account_balances, books.ledgers, books.accounts)
        .groupBy(*_PERIOD_KEY, *natural_account_key)
        .agg(F.sum("balance").alias("balance"), count("*").alias("accounts"))
        .join(ancestors, natural_account_key)
        .groupBy(*_PERIOD_KEY, "summary_value")
        .agg(
            total("balance").alias("local_balance"),
            F.sum("accounts").alias("account_count"),
            F.max("distance").alias("height"),
        )
    )


def top_balance_movements(
    spark: SparkSession, source: Source, top: int = 20
) -> DataFrame:
    """Return the ``top`` accounts by absolute balance movement in each ledger and period, for variance review."""
    books = open_books(spark, source)
    rank_window = Window.partitionBy(*_PERIOD_KEY).orderBy(
        F.abs("movement").desc(), "code_combination_id"
    )
    # Spark applies the row_number limit per task before the shuffle, so no task receives all of a period's accounts.
    top_accounts = (
        books.gl_balances.where(is_actual())
        .groupBy(*_PERIOD_KEY, "code_combination_id")
        .agg(
            total(opening_balance()).alias("opening"),
            total(period_activity()).alias("movement"),
        )
        .where(col("movement") != 0)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top)
    )
    return top_accounts.join(books.accounts, "code_combination_id", "left").select(
        *_PERIOD_KEY,
        "place",
        "code_combination_id",
        "concatenated_segments",
        "opening",
        "movement",
        try_divide(
            col("movement").cast("double"), F.abs("opening").cast("double")
        ).alias("change_ratio"),
    )
