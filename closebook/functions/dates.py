"""Date and timestamp expressions. Source timestamps are timezone-naive; nothing depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    date_sub,
    dayofmonth,
    expr,
    format_string,
    hour,
    minute,
    month,
    second,
    trunc,
    when,
    year,
)

from closebook.functions import ColumnOrName, as_column

# Supported request date masks, mapped to Spark datetime patterns.
DATE_PATTERNS = {
    "MM/DD/YYYY": "MM/dd/yyyy",
    "MMDDYYYY": "MMddyyyy",
    "DD/MM/YYYY": "dd/MM/yyyy",
    "DDMMYYYY": "ddMMyyyy",
}
FILE_DATE_MASK = "MM/DD/YYYY"
DEFAULT_RATE_DATE_MASK = "DD/MM/YYYY"


def date_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def start_of_day(date: ColumnOrName) -> Column:
    """Return the timestamp at 00:00 on the given date."""
    return as_column(date).cast("timestamp_ntz")


def initial_watermark() -> Column:
    """Return the starting watermark for a journal run with no previous extraction."""
    return expr("TIMESTAMP_NTZ '1900-01-01 00:00:00'")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative when ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def format_date(date: ColumnOrName, mask: str = FILE_DATE_MASK) -> Column:
    """Format a date using one of the masks in ``DATE_PATTERNS``."""
    return date_format(date_of(date), DATE_PATTERNS[mask])


def format_date_by_mask(date: ColumnOrName, mask: ColumnOrName) -> Column:
    """Format a date using a per-row mask. A null or unknown mask falls back to ``DD/MM/YYYY``."""
    branches = (
        when(as_column(mask) == name, format_date(date, name)) for name in DATE_PATTERNS
    )
    return coalesce(*branches, format_date(date, DEFAULT_RATE_DATE_MASK))


def format_run_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss`` (24-hour clock)."""
    parts = (
        extract_fn(timestamp)
        for extract_fn in (year, month, dayofmonth, hour, minute, second)
    )
    return format_string("%04d%02d%02d%02d%02d%02d", *parts)


def effective_date() -> Column:
    """Return the effective date of an exchange rate request.

    Uses ``base_date``, falling back to the run date. Mode ``LAST`` shifts it to the last day of the previous month,
    and ``FIRST`` to the first day of the same month.
    """
    base_date = coalesce("base_date", date_of("run_ts"))
    month_start = trunc(base_date, "month")
    mode = col("date_mode")
    return (
        when(mode == "LAST", date_sub(month_start, 1))
        .when(mode == "FIRST", month_start)
        .otherwise(base_date)
    )
