"""Previews of the exchange rates in effect at each period end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from closebook.operators.periods import collect_period_end_dates
from closebook.operators.rates import (
    CURRENCY_PAIR_COLUMNS,
    get_latest_rates,
    get_effective_rates,
)
from closebook.sources.books import Source, open_books


def get_asof_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the effective translation rate for each currency pair and period end, with its tier and date."""
    books = open_books(spark, source)
    rates = get_effective_rates(
        books.daily_rates, collect_period_end_dates(books.ledgers)
    )
    return rates.select(
        *CURRENCY_PAIR_COLUMNS, "as_of", "tier", col("rate").cast("double"), "rate_date"
    )


def get_period_end_latest_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest stored rates for each currency pair and period end, unmodified, with their age in days."""
    books = open_books(spark, source)
    return get_latest_rates(
        books.daily_rates, collect_period_end_dates(books.ledgers)
    ).select(
        "as_of",
        *CURRENCY_PAIR_COLUMNS,
        "conversion_date",
        "conversion_type",
        "conversion_rate",
        datediff("as_of", "conversion_date").alias("age_days"),
    )
