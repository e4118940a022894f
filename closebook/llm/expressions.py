"""Column expressions shared by several operators."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build a non-null key for joining results back to documents. It distinguishes texts that share an id.

    The hash field is nullable to match the schema of a persisted copy. Otherwise Spark would cast one side of the
    join, and then shuffle the documents again for a later operation on the same key.
    """
    return struct(
        "doc_id",
        when(col("text").isNotNull(), xxhash64("text")).alias("text_hash"),
        *extra_cols,
    )


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"{NON_WHITESPACE_PATTERN}+"), 0)


def first_words(text: Column, num_words: Column) -> Column:
    """Truncate text after its first ``num_words`` words, preserving whitespace."""
    return array_join(
        F.slice(
            split(text, f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"),
            1,
            num_words.cast("int"),
        ),
        "",
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which gives the same result and is much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once where a lambda would otherwise re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build a non-empty array literal. It is sent to the JVM as one string, as ``lit`` would make a call per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
