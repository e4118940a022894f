"""As-of lookups on historical exchange rates.

Rates are first aggregated to one row per currency pair and day. The window partition for a pair is therefore bounded
by the number of calendar days, however many quotes or duplicates the pair has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    last,
    lead,
    lit,
    struct,
    when,
)

from closebook.functions.money import RATE_TYPE, reciprocal

CURRENCY_PAIR_COLUMNS = ("from_currency", "to_currency")
# Rate types with this prefix are preferred for currency translation, rounded to this many decimal places.
CLOSING_TYPE_PREFIX = "Period End"
CLOSING_RATE_PLACES = 8


def _add_reverse_quotes(rates: DataFrame) -> DataFrame:
    """Return each quote twice: under its own pair, and under the inverse pair with ``reverse`` set."""
    directions = expr(
        "stack(2, from_currency, to_currency, false, to_currency, from_currency, true) AS (source, target, reverse)"
    )
    return rates.select(
        directions, "conversion_date", "user_conversion_type", "conversion_rate"
    ).withColumnsRenamed({"source": "from_currency", "target": "to_currency"})


def _aggregate_daily_quotes(rates: DataFrame) -> DataFrame:
    """Return the maximum ``closing``, ``direct`` and ``reverse`` rate per pair and day, each with its date."""
    rate = col("conversion_rate")
    is_reverse = col("reverse")
    conditions = {
        "closing": ~is_reverse
        & col("user_conversion_type").startswith(CLOSING_TYPE_PREFIX)
        & rate.isNotNull(),
        "direct": ~is_reverse,
        "reverse": is_reverse,
    }
    quotes = (
        when(
            bool_or(condition),
            struct(F.max(when(condition, rate)).alias("rate"), "conversion_date"),
        ).alias(quote_type)
        for quote_type, condition in conditions.items()
    )
    daily = (
        _add_reverse_quotes(rates)
        .groupBy(*CURRENCY_PAIR_COLUMNS, "conversion_date")
        .agg(*quotes)
    )
    return daily.withColumnRenamed("conversion_date", "day")


def with_asof_rate(
    lookups: DataFrame,
    rates: DataFrame,
    source: Column,
    target: Column,
    as_of: Column,
    *,
    prefer_closing: bool = True
) -> DataFrame:
    """Add the ``rate`` from ``source`` to ``target`` effective on ``as_of``, with its ``tier`` and ``rate_date``.

    The first tier with a result is used, however old its rate is:

    1. the latest period-end rate, rounded to eight decimal places (skipped unless ``prefer_closing``);
    2. the maximum rate of any type on the pair's latest day;
    3. the reciprocal of tier 2 for the inverse pair.

    Identical currencies convert at 1, with a null tier. Lookups are unioned with the quotes and forward-filled in date
    order, so the work is linear. Pass distinct lookups, and join the result to the facts.
    """
    keyed_lookups = lookups.select(
        source.alias("from_currency"),
        target.alias("to_currency"),
        as_of.alias("day"),
        struct("*").alias("lookup"),
    )
    is_lookup = col("lookup").isNotNull()
    asof_window = (
        Window.partitionBy(*CURRENCY_PAIR_COLUMNS)
        .orderBy("day", is_lookup)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_quotes = {
        quote_type: last(quote_type, ignorenulls=True).over(asof_window)
        for quote_type in ("closing", "direct", "reverse")
    }
    timeline = (
        _aggregate_daily_quotes(rates)
        .unionByName(keyed_lookups, allowMissingColumns=True)
        .withColumns(latest_quotes)
    )

    def build_candidate(tier: int | None, rate: Column, rate_date: Column) -> Column:
        fields = (
            lit(tier).cast("int").alias("tier"),
            rate.cast(RATE_TYPE).alias("rate"),
            rate_date.alias("rate_date"),
        )
        return when(rate.isNotNull(), struct(*fields))

    candidates = [
        build_candidate(
            None,
            when(col("from_currency") == col("to_currency"), 1),
            lit(None).cast("date"),
        )
    ]
    if prefer_closing:
        candidates.append(
            build_candidate(
                1,
                F.round("closing.rate", CLOSING_RATE_PLACES),
                col("closing.conversion_date"),
            )
        )
    candidates.append(
        build_candidate(2, col("direct.rate"), col("direct.conversion_date"))
    )
    candidates.append(
        build_candidate(3, reciprocal("reverse.rate"), col("reverse.conversion_date"))
    )
    return (
        timeline.where(is_lookup)
        .withColumn("answer", coalesce(*candidates))
        .select("lookup.*", "answer.*")
    )


def get_effective_rates(rates: DataFrame, dates: Column) -> DataFrame:
    """Return the as-of rate of every quoted pair, in both directions, for each ``as_of`` in the ``dates`` array."""
    source, target = (col(name) for name in CURRENCY_PAIR_COLUMNS)
    pairs = (
        _add_reverse_quotes(rates)
        .where(source != target)
        .select(*CURRENCY_PAIR_COLUMNS)
        .distinct()
    )
    lookups = pairs.withColumn("days", dates).select(
        *CURRENCY_PAIR_COLUMNS, explode("days").alias("as_of")
    )
    return with_asof_rate(lookups, rates, source, target, col("as_of"))


def get_latest_rates(
    rates: DataFrame, dates: Column, series_cols: Sequence[str] = CURRENCY_PAIR_COLUMNS
) -> DataFrame:
    """Return the latest rows of each series on or before each ``as_of`` in the ``dates`` array, keeping all ties."""
    valid_from = col("conversion_date")
    valid_to = col("superseded")
    effective_dates = F.filter(
        "days",
        lambda date: (date >= valid_from) & (valid_to.isNull() | (date < valid_to)),
    )
    latest_dates = (
        rates.select(*series_cols, valid_from)
        .distinct()
        .withColumns(
            {
                "superseded": lead(valid_from).over(
                    Window.partitionBy(*series_cols).orderBy(valid_from)
                ),
                "days": dates,
            }
        )
        .select(*series_cols, valid_from, explode(effective_dates).alias("as_of"))
    )
    return rates.join(latest_dates, [*series_cols, "conversion_date"])
