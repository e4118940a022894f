"""Exchange rate analyses: daily versus closing rate translation, revaluation and cross rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from closebook.analysis.trial_balance import GROUP_CURRENCY, closing_rates
from closebook.functions.filters import has_currency_codes, is_actual
from closebook.functions.money import (
    CENT_TOTAL_TYPE,
    ENTERED_SUFFIX,
    LOCAL_SUFFIX,
    closing_balance,
    round_to_cents,
    total,
    translate,
)
from closebook.operators.journals import get_posted_actual_lines
from closebook.operators.periods import get_ledger_periods, collect_period_end_dates
from closebook.operators.rates import get_effective_rates, with_asof_rate
from closebook.sources.books import Source, open_books
from closebook.workspace import run_concurrently, stage, stage_with_metrics

# Assets and liabilities are revalued; equity, revenue and expenses stay at their historical rates.
MONETARY_ACCOUNT_TYPES = ("A", "L")

_PERIOD_KEY = ["ledger_id", "period_name"]


def journal_daily_rate_translation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare journal totals in USD at the daily and closing rates, per ledger, period and account.

    Rates are resolved once per ledger and day, and once per period. Lines missing either rate are counted but
    excluded from the USD totals.
    """
    books = open_books(spark, source)
    day_key = ["ledger_id", "default_effective_date"]
    ledger_days = (
        books.journal_headers.select(*day_key)
        .distinct()
        .join(books.ledgers, "ledger_id")
        .select(*day_key, "currency_code")
    )
    daily_rates = with_asof_rate(
        ledger_days,
        books.daily_rates,
        col("currency_code"),
        lit(GROUP_CURRENCY),
        col(day_key[1]),
        prefer_closing=False,
    )
    period_end_rates = closing_rates(
        get_ledger_periods(books.ledgers), books.daily_rates
    )
    rates_by_day, rates_by_period = run_concurrently(
        spark,
        lambda: stage(
            daily_rates.select(*day_key, col("rate").alias("daily_rate")), "daily-rates"
        ),
        lambda: stage(
            period_end_rates.select(*_PERIOD_KEY, col("rate").alias("closing_rate")),
            "closing-rates",
        ),
    )
    has_both_rates = col("daily_rate").isNotNull() & col("closing_rate").isNotNull()

    def sum_in_usd(rate_col: str) -> Column:
        return total(
            when(has_both_rates, translate("amount", rate_col)), CENT_TOTAL_TYPE
        )

    return (
        get_posted_actual_lines(books)
        .join(rates_by_period, _PERIOD_KEY)
        .join(rates_by_day, day_key)
        .groupBy(*_PERIOD_KEY, "code_combination_id")
        .agg(
            count("*").alias("line_count"),
            total("amount").alias("local_total"),
            count_if(~has_both_rates).alias("unrated_lines"),
            sum_in_usd("daily_rate").alias("usd_daily"),
            sum_in_usd("closing_rate").alias("usd_closing"),
        )
        .withColumn("difference", col("usd_closing") - col("usd_daily"))
    )


def foreign_balance_revaluation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute unrealised gains on foreign-currency assets and liabilities as closing-rate value minus booked value."""
    books = open_books(spark, source)
    rate_key = [*_PERIOD_KEY, "currency_code"]
    foreign_balances = (
        books.gl_balances.where(is_actual())
        .join(
            get_ledger_periods(books.ledgers).select(
                *_PERIOD_KEY, "ledger_currency", "end_date"
            ),
            _PERIOD_KEY,
        )
        .where(col("currency_code") != col("ledger_currency"))
    )
    rate_lookups = foreign_balances.select(
        *rate_key, "ledger_currency", "end_date"
    ).distinct()
    rates = with_asof_rate(
        rate_lookups,
        books.daily_rates,
        *map(col, ("currency_code", "ledger_currency", "end_date")),
    )
    monetary_accounts = books.accounts.where(
        col("account_type").isin(*MONETARY_ACCOUNT_TYPES)
    )
    return (
        foreign_balances.groupBy(*rate_key, "code_combination_id")
        .agg(
            F.sum(closing_balance(ENTERED_SUFFIX)).alias("entered"),
            F.sum(closing_balance(LOCAL_SUFFIX)).alias("booked"),
        )
        .join(monetary_accounts, "code_combination_id", "left_semi")
        .join(stage(rates.select(*rate_key, "rate"), "revaluation-rates"), rate_key)
        .select(
            *_PERIOD_KEY,
            "code_combination_id",
            "currency_code",
            round_to_cents("entered").alias("entered_balance"),
            round_to_cents("booked").alias("booked_balance"),
            translate("entered", "rate").alias("revalued_balance"),
        )
        .withColumn(
            "gain", round_to_cents(col("revalued_balance") - col("booked_balance"))
        )
    )


def cross_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Derive a USD rate for each currency and period end from the shortest path of quoted currency pairs.

    Runs a breadth-first search from USD for all period ends at once, until no new currency is reached.
    Ties between paths of equal length are broken by the sort order of the next currency.
    """
    books = open_books(spark, source)
    quoted_rates = get_effective_rates(
        books.daily_rates.where(has_currency_codes()),
        collect_period_end_dates(books.ledgers),
    )
    edges = quoted_rates.where(
        (col("rate") > 0) & (col("from_currency") != GROUP_CURRENCY)
    ).select(
        "as_of",
        col("from_currency").alias("currency"),
        col("to_currency").alias("next_currency"),
        "rate",
    )
    edges = stage(edges.withColumn("rate", col("rate").cast("double")), "rate-steps")
    visited = frontier = edges.where(col("next_currency") == GROUP_CURRENCY).select(
        "as_of",
        "currency",
        lit(1).alias("hops"),
        "next_currency",
        col("rate").alias("usd_rate"),
    )
    chained_rate = col("rate") * col("usd_rate")
    route = struct(
        (col("hops") + 1).alias("hops"), "next_currency", chained_rate.alias("usd_rate")
    )
    while True:
        next_hops = frontier.select(
            "as_of", col("currency").alias("next_currency"), "hops", "usd_rate"
        )
        best_routes = (
            edges.join(next_hops, ["as_of", "next_currency"])
            .join(visited, ["as_of", "currency"], "left_anti")
            .groupBy("as_of", "currency")
            .agg(F.min(route).alias("route"))
        )
        frontier, metrics = stage_with_metrics(
            best_routes.select("as_of", "currency", "route.*"),
            "rate-hops",
            rows=count("*"),
        )
        if not metrics["rows"]:
            return visited
        visited = visited.unionByName(frontier)
