"""Continuity checks for period balances and daily exchange rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, date_sub, datediff, lag, lead

from closebook.functions.filters import is_actual
from closebook.functions.money import (
    closing_balance,
    difference,
    opening_balance,
    total,
)
from closebook.operators.rates import CURRENCY_PAIR_COLUMNS
from closebook.sources.books import Source, open_books


def balance_rollforward_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find periods that follow a gap or whose opening balance differs from the prior closing balance, within a year."""
    series_key = ["ledger_id", "code_combination_id", "currency_code", "period_year"]
    year_window = Window.partitionBy(*series_key).orderBy("period_num")
    previous_num = col("previous_num")
    return (
        open_books(spark, source)
        .gl_balances.where(
            is_actual() & col("period_year").isNotNull() & col("period_num").isNotNull()
        )
        .groupBy(*series_key, "period_num")
        .agg(
            total(opening_balance()).alias("opening"),
            total(closing_balance()).alias("closing"),
        )
        .select(
            *series_key,
            "period_num",
            lag("period_num").over(year_window).alias("previous_num"),
            "opening",
            lag("closing").over(year_window).alias("previous_closing"),
        )
        .withColumn("difference", difference("opening", "previous_closing"))
        .where((col("difference") != 0) | (previous_num != col("period_num") - 1))
    )


def rate_gaps(spark: SparkSession, source: Source, min_days: int = 4) -> DataFrame:
    """Find gaps of at least ``min_days`` with no positive rate for a pair, when translation uses a stale rate."""
    rates = open_books(spark, source).daily_rates
    next_quote_date = lead("conversion_date").over(
        Window.partitionBy(*CURRENCY_PAIR_COLUMNS).orderBy("conversion_date")
    )
    gap_end = coalesce(
        date_sub("next_quote", 1), rates.agg(F.max("conversion_date")).scalar()
    )
    return (
        rates.where(col("conversion_rate") > 0)
        .select(*CURRENCY_PAIR_COLUMNS, "conversion_date")
        .distinct()
        .withColumn("next_quote", next_quote_date)
        .withColumn("gap_end", gap_end)
        .select(
            *CURRENCY_PAIR_COLUMNS,
            date_add("conversion_date", 1).alias("gap_start"),
            "gap_end",
            datediff("gap_end", "conversion_date").alias("gap_days"),
            col("next_quote").isNull().alias("still_open"),
        )
        .where(col("gap_days") >= min_days)
    )
