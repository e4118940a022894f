"""Fiscal calendar lookups and period resolution for requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_sub,
    format_string,
    get,
    inline,
    lit,
    monthname,
    pmod,
    size,
    when,
)

from closebook.functions.dates import date_of

# Request types whose cutoff date is looked up in the calendar. Other types derive the period name from its month.
CALENDAR_CUTOFF_TYPES = ("GLBAL", "FA", "INV")


def get_ledger_periods(ledgers: DataFrame) -> DataFrame:
    """Return one row per ledger and period, with the ledger's currency as ``ledger_currency``."""
    return ledgers.select(
        "ledger_id", col("currency_code").alias("ledger_currency"), inline("periods")
    )


def collect_distinct_dates(df: DataFrame, date_col: str) -> Column:
    """Return a scalar subquery with a column's distinct dates as an array. The calendar bounds its length."""
    return df.agg(collect_set(date_col)).scalar()


def collect_period_end_dates(ledgers: DataFrame) -> Column:
    """Return the distinct period end dates across all ledgers as an array."""
    return collect_distinct_dates(get_ledger_periods(ledgers), "end_date")


def period_by_cutoff(cutoff_date: Column) -> Column:
    """Return the entry of ``periods`` that contains the date, or null unless exactly one does."""
    matches = F.filter(
        "periods",
        lambda period: cutoff_date.between(period.start_date, period.end_date),
    )
    return when(size(matches) == 1, get(matches, 0))


def period_by_name(name: Column) -> Column:
    """Return the entry of ``periods`` with exactly that name, or null."""
    return get(F.filter("periods", lambda period: period.period_name == name), 0)


def format_period_name(date: Column) -> Column:
    """Return a name such as ``Sep-24``, built from date parts because date formatting fails on extreme dates."""
    return format_string("%s-%02d", monthname(date), pmod(F.year(date), lit(100)))


def with_periods(configs: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Resolve each config's period, by name or by subtracting ``cutoff_days`` from the run date.

    Replaces ``period_name`` and adds ``fiscalyear``, ``period``, ``periodstartdate`` and ``periodenddate``. They are
    null when ``error_code`` is set.
    """
    year = col("fiscal_year")
    name = col("period_name")
    cutoff_days = col("cutoff_days")
    cutoff_date = date_sub(date_of("run_ts"), cutoff_days)
    uses_cutoff = cutoff_days.isNotNull() & year.isNull() & name.isNull()
    uses_calendar = uses_cutoff & col("config_type").isin(*CALENDAR_CUTOFF_TYPES)
    lookup_name = when(uses_cutoff, format_period_name(cutoff_date)).otherwise(name)
    candidate = col("candidate")
    error_code = (
        when(
            cutoff_days.isNull() & (year.isNull() | name.isNull()),
            "PERIOD_DETAILS_NOT_FOUND",
        )
        .when(uses_calendar & candidate.isNull(), "PERIOD_DETAILS_NOT_FOUND")
        .when(year.isNull() & candidate.isNull(), "YEAR_NOT_FOUND")
        .when(
            candidate.isNull() | (candidate.period_year != year),
            "PERIOD_END_DATE_NOT_FOUND",
        )
    )
    resolved = when(col("error_code").isNull(), candidate)
    return (
        configs.join(ledgers.select("ledger_id", "periods"), "ledger_id", "left")
        .withColumn(
            "candidate",
            when(uses_calendar, period_by_cutoff(cutoff_date)).otherwise(
                period_by_name(lookup_name)
            ),
        )
        .withColumn("error_code", error_code)
        .withColumns(
            {
                "period_name": resolved.period_name,
                "fiscalyear": resolved.period_year,
                "period": resolved.period_num,
                "periodstartdate": resolved.start_date,
                "periodenddate": resolved.end_date,
            }
        )
        .drop("periods", "candidate", "fiscal_year")
    )
