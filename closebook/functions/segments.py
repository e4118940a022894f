"""Expressions for the nine account segments and the layout that maps them to a request's output key.

Layouts are read from each row at runtime, so a single query plan handles any number of requests.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    regexp_extract,
    struct,
    transform,
    try_element_at,
    when,
)

from closebook.functions import ColumnOrName, as_column
from closebook.functions.filters import is_flag_set
from closebook.functions.text import clean_key
from closebook.sources.schemas import SEGMENT_COLUMNS, SEGMENT_NUMBERS


def segment_array() -> Column:
    """Combine the nine segment columns into an array, referenced downstream as ``account_segments``."""
    return array(*SEGMENT_COLUMNS)


def segment_position(name: ColumnOrName) -> Column:
    """Parse the position from a name that is exactly ``SEGMENT1`` to ``SEGMENT9``; any other name gives null."""
    return regexp_extract(name, r"\ASEGMENT([1-9])\z", 1).try_cast("int")


def segment_at(position: ColumnOrName) -> Column:
    """Return the ``account_segments`` element at a 1-based position, or null for a null position."""
    return try_element_at("account_segments", as_column(position))


def visible_layout(layout: ColumnOrName) -> Column:
    """Return the visible entries of a config's layout, in order. An entry with a null position is a constant."""
    visible_entries = F.filter(
        coalesce(layout, array()), lambda entry: entry.segment_disp == "Y"
    )
    return transform(
        visible_entries,
        lambda entry: struct(
            segment_position(entry.segment_name).alias("position"),
            entry.segment_desc.alias("constant"),
            entry.segment_label.alias("label"),
            is_flag_set(entry.rm_leadzero).alias("strip_zeros"),
            is_flag_set(entry.rm_special_char).alias("strip_special"),
        ),
    )


def visible_segments() -> Column:
    """Null out the ``account_segments`` hidden by ``key_layout``. Extracts group by this before cleaning values."""
    return expr(
        f"array({', '.join(_visible_segment_sql(number) for number in SEGMENT_NUMBERS)})"
    )


def key_values() -> Column:
    """Return one value per ``key_layout`` entry: the cleaned segment or the unmodified constant."""
    return transform(
        "key_layout",
        lambda entry: when(entry.position.isNull(), entry.constant).otherwise(
            clean_key(
                segment_at(entry.position), entry.strip_zeros, entry.strip_special
            )
        ),
    )


def segment_sort_key(num_segments: int) -> Column:
    """Build a sort key on the first ``num_segments`` raw segments, if visible, in code point order with nulls last."""
    parts = (
        f"coalesce(concat('0', {_visible_segment_sql(number)}), '1')"
        for number in SEGMENT_NUMBERS[:num_segments]
    )
    return expr(f"array({', '.join(parts)})")


def _visible_segment_sql(number: int) -> str:
    return f"if(array_contains(key_layout.position, {number}), account_segments[{number - 1}], null)"
