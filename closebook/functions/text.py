"""String cleaning for keys and descriptions, and fixed-width formatting for output files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lpad,
    ltrim,
    nullif,
    regexp_replace,
    replace,
    rpad,
    substring,
    trim,
    when,
)

from closebook.functions import ColumnOrName, as_column

# Matches any character except letters, decimal digits, apostrophes and spaces.
SPECIAL_CHARACTERS_PATTERN = r"[^\p{L}\p{Nd}' ]"
DESCRIPTION_WIDTH = 50
OVERFLOW_FILL_CHAR = "#"


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def join_values(values: ColumnOrName, separator: str = "|") -> Column:
    """Join an array into a delimited string. Null elements become empty strings, preserving positions."""
    return array_join(values, separator, "")


def strip_leading_zeros(text: ColumnOrName) -> Column:
    """Strip leading zeros. An all-zero string becomes ``0``."""
    stripped = ltrim(text, lit("0"))
    return when(stripped == "", substring(text, 1, 1)).otherwise(stripped)


def strip_special_characters(text: ColumnOrName) -> Column:
    """Remove all characters except letters, decimal digits, apostrophes and spaces."""
    return regexp_replace(text, SPECIAL_CHARACTERS_PATTERN, "")


def clean_key(text: Column, strip_zeros: Column, strip_special: Column) -> Column:
    """Strip leading zeros and then special characters, each only if its flag is true."""
    unpadded = when(strip_zeros, strip_leading_zeros(text)).otherwise(text)
    return when(strip_special, strip_special_characters(unpadded)).otherwise(unpadded)


def padded_description(text: ColumnOrName) -> Column:
    """Truncate or right-pad with spaces to ``DESCRIPTION_WIDTH``. Nulls are preserved."""
    return rpad(text, DESCRIPTION_WIDTH, " ")


def cleaned_description(text: ColumnOrName) -> Column:
    """Strip special characters and pad the description. Returns null if the stripped string is empty."""
    return padded_description(nullif(strip_special_characters(text), lit("")))


def single_line(text: ColumnOrName) -> Column:
    """Sanitize text for an unquoted field: null becomes an empty string, and each tab or line break a space."""
    sanitized = or_empty(text)
    for control_char in "\t\r\n":
        sanitized = replace(sanitized, lit(control_char), lit(" "))
    return sanitized


def format_amount(amount: ColumnOrName, integer_digits: int, scale: int = 2) -> Column:
    """Format an amount right-aligned, with room for a sign and no leading zero, e.g. ``-.50``.

    If the amount overflows ``integer_digits``, the field is filled with ``#``. Nulls are preserved.
    """
    amount = as_column(amount)
    width = integer_digits + scale + 2
    text = lpad(
        amount.try_cast(f"decimal({integer_digits + scale},{scale})").cast("string"),
        width,
        " ",
    )
    text = replace(replace(text, lit(" 0."), lit("  .")), lit("-0."), lit(" -."))
    return coalesce(text, when(amount.isNotNull(), OVERFLOW_FILL_CHAR * width))


def parse_amount(field: ColumnOrName) -> Column:
    """Parse a formatted amount, returning null for an empty or overflowed field."""
    return trim(field).try_cast("decimal(18,2)")
