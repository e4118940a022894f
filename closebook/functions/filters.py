"""Predicates for filtering source rows."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length

from closebook.functions import ColumnOrName, as_column
from closebook.functions.dates import date_of, start_of_day

# Account types: asset, liability, owners' equity, revenue, expense.
ACCOUNT_TYPES = ("A", "L", "O", "R", "E")
BALANCE_SHEET_TYPES = ("A", "L", "O")
# Receivables account classes included in billed amounts.
BILLED_CLASSES = ("REV", "TAX", "ROUND", "SUSPENSE", "FREIGHT")
# Application ID of the payables subledger.
PAYABLES_APPLICATION_ID = 200


def is_flag_set(flag: ColumnOrName) -> Column:
    """Return true when a flag is exactly ``Y`` and false otherwise, including for null."""
    return as_column(flag).eqNullSafe("Y")


def is_actual() -> Column:
    """Match actuals, excluding budgets and encumbrances."""
    return col("actual_flag") == "A"


def is_posted() -> Column:
    """Match posted journal lines."""
    return col("status") == "P"


def is_reportable_account() -> Column:
    """Match enabled accounts with a known account type."""
    return (col("enabled_flag") == "Y") & col("account_type").isin(*ACCOUNT_TYPES)


def is_record_type(record_type: str) -> Column:
    """Match subledger rows of the given record type."""
    return col("record_type") == record_type


def is_payables(record_type: str) -> Column:
    """Match rows of the given record type that originate from the payables application."""
    return is_record_type(record_type) & (
        col("source_application_id") == PAYABLES_APPLICATION_ID
    )


def is_billed_line() -> Column:
    """Match receivables accounting lines whose account class is in ``BILLED_CLASSES``."""
    return is_record_type("DISTRIBUTION") & col("account_class").isin(*BILLED_CLASSES)


def is_current(record_type: str) -> Column:
    """Match current (not superseded) versions of asset rows of the given record type."""
    return is_record_type(record_type) & col("date_ineffective").isNull()


def has_currency_codes() -> Column:
    """Match rates between two three-character currency codes, which excludes statistical units."""
    return (length("from_currency") == 3) & (length("to_currency") == 3)


def is_on_or_before_day(timestamp: ColumnOrName, cutoff_date: ColumnOrName) -> Column:
    """Match timestamps on or before the cutoff date, ignoring the time of day."""
    return date_of(timestamp) <= as_column(cutoff_date)


def is_at_or_before_day_start(
    timestamp: ColumnOrName, cutoff_date: ColumnOrName
) -> Column:
    """Match timestamps at or before 00:00 on the cutoff date. Later times on that date are excluded."""
    return as_column(timestamp) <= start_of_day(cutoff_date)


def matches_if_set(value: ColumnOrName, filter_value: ColumnOrName) -> Column:
    """Build an optional equality filter. A null ``filter_value`` matches any non-null ``value``."""
    return as_column(value) == coalesce(filter_value, value)


def within_bounds(
    value: ColumnOrName, lower: ColumnOrName, upper: ColumnOrName
) -> Column:
    """Match values in an inclusive range, treating a null bound as unbounded."""
    value = as_column(value)
    lower = as_column(lower)
    upper = as_column(upper)
    return (lower.isNull() | (value >= lower)) & (upper.isNull() | (value <= upper))


def all_amounts_nonzero(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Match rows where every amount is non-null and nonzero."""
    condition = as_column(first) != 0
    for amount in others:
        condition &= as_column(amount) != 0
    return condition
