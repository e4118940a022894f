"""Journal extract: posted general ledger journal lines."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    inline,
    size,
)

from closebook.extracts import layouts
from closebook.extracts.common import (
    MONEY_COLUMNS,
    Extract,
    ExtractInputs,
    with_output_columns,
    with_account_description,
)
from closebook.functions.dates import date_of, initial_watermark, format_date
from closebook.functions.filters import (
    is_flag_set,
    is_actual,
    is_posted,
    all_amounts_nonzero,
    within_bounds,
)
from closebook.functions.money import accounted_amount, entered_amount
from closebook.functions.segments import segment_sort_key
from closebook.operators.scope import restrict_to_scope
from closebook.operators.skew import hint_merge_join
from closebook.sources.schemas import JOURNAL_HEADERS, JOURNAL_LINES, get_string_columns

JOURNAL_COLUMNS = (
    "config_id",
    "segments",
    "ledger",
    "accountdescription",
    "periodenddate",
    "postingdate",
    "documentdate",
    "documentnumber",
    "je_line_num",
    *MONEY_COLUMNS,
)
# Allowlist for extra columns: string columns of the header (h) or line (l). Configured names are never run as code.
EXTRA_COLUMNS = {
    **{f"h.{name}": name for name in get_string_columns(JOURNAL_HEADERS)},
    **{f"l.{name}": name for name in get_string_columns(JOURNAL_LINES)},
}
_EXTRA_CASES_SQL = " ".join(
    f"WHEN '{name}' THEN {column}" for name, column in EXTRA_COLUMNS.items()
)
_EXTRA_VALUES_SQL = (
    f"transform(extras, extra -> CASE extra.column_name {_EXTRA_CASES_SQL} END)"
)
SEGMENT_SORT_DEPTH = 5


def get_requested_lines(
    inputs: ExtractInputs, *, between_marks: bool = False
) -> DataFrame:
    """Join each journal line to its header and to every request for its ledger and period.

    ``between_marks`` filters to lines posted between the request's ``low_mark`` and ``high_mark``, where set.
    """
    requests = inputs.requests.select(
        "config_id",
        col("ledger_id").alias("wanted_ledger"),
        col("period_name").alias("wanted_period"),
        *(("low_mark", "high_mark") if between_marks else ()),
    )
    join_condition = (col("ledger_id") == col("wanted_ledger")) & (
        col("period_name") == col("wanted_period")
    )
    if between_marks:
        join_condition &= within_bounds("posted_date", "low_mark", "high_mark")
    headers = inputs.books.journal_headers.join(requests, join_condition, "left_semi")
    lines = inputs.books.journal_lines.join(hint_merge_join(headers), "je_header_id")
    return lines.join(requests, join_condition).drop("wanted_ledger", "wanted_period")


def get_journal_detail(
    inputs: ExtractInputs, *, between_marks: bool = False
) -> DataFrame:
    """Return the posted, in-scope lines from ``get_requested_lines``, joined to their accounts."""
    return restrict_to_scope(
        get_requested_lines(inputs, between_marks=between_marks).where(is_posted()),
        inputs.accounts,
    )


def get_extracted_lines(
    inputs: ExtractInputs, *, between_marks: bool = False, all_nonzero: bool = False
) -> DataFrame:
    """Return the journal lines to extract, with ``local`` and ``entered`` amounts computed as debit minus credit.

    By default a line must be an actual, belong to a batch and use an enabled account; zero-amount lines are retained.
    ``all_nonzero`` skips those three filters and drops lines with a zero amount instead. ``between_marks`` filters to
    lines posted after the request's ``low_mark`` and at or before its ``high_mark``.
    """
    line_filter = (
        all_amounts_nonzero("local", "entered") if all_nonzero else _is_extractable()
    )
    return (
        get_journal_detail(inputs, between_marks=between_marks)
        .withColumns({"local": accounted_amount(), "entered": entered_amount()})
        .where(_is_after_watermark(between_marks) & line_filter)
        .withColumnRenamed("je_header_id", "documentnumber")
    )


def with_extras(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the request's enabled ``extras`` and an ``extra_values`` array with the line's values for those columns."""
    lines_with_extras = lines.join(
        requests.select("config_id", enabled_extras().alias("extras")), "config_id"
    )
    return lines_with_extras.withColumn("extra_values", expr(_EXTRA_VALUES_SQL))


def gl_transactions(
    inputs: ExtractInputs, *, between_marks: bool = False, all_nonzero: bool = False
) -> DataFrame:
    """Add account descriptions, translated amounts and extra columns to the output of ``get_extracted_lines``.

    Returns one row per request and journal line.
    """
    lines = get_extracted_lines(
        inputs, between_marks=between_marks, all_nonzero=all_nonzero
    ).withColumns(
        {
            "postingdate": date_of("posted_date"),
            "documentdate": date_of("creation_date"),
            "ccy3": col("currency_code"),
        }
    )
    return with_extras(
        with_output_columns(with_account_description(lines, inputs), inputs.requests),
        inputs.requests,
    )


def compute_high_water_marks(
    inputs: ExtractInputs, *, between_marks: bool = False
) -> DataFrame:
    """Add ``high_mark`` to each request: the latest posting time of its posted, in-scope lines, or null if none.

    The batch, actual and enabled filters are not applied, so the watermark is never earlier than an extracted line.
    Postings before the stored watermark cannot advance it, so ``between_marks`` lets an incremental run skip them.
    The same pass computes ``record_count``, the number of lines to extract under the default filters, which is used
    to lay out payloads.
    """
    lines = get_journal_detail(inputs, between_marks=between_marks)
    record_count = count_if(_is_after_watermark(between_marks) & _is_extractable())
    watermarks = lines.groupBy("config_id").agg(
        F.max("posted_date").alias("high_mark"), record_count.alias("record_count")
    )
    return inputs.requests.drop("high_mark").join(watermarks, "config_id", "left")


def enabled_extras() -> Column:
    """Return the enabled entries of a request's ``extras``, preserving their order."""
    return F.filter(coalesce("extras", array()), lambda extra: extra.display_yn == "Y")


def find_unknown_extras(requests: DataFrame) -> DataFrame:
    """Return the enabled extras whose column name is not in ``EXTRA_COLUMNS``. These render as empty fields."""
    extras = requests.select("config_id", inline(enabled_extras()))
    column_name = col("column_name")
    return extras.where(column_name.isNull() | ~column_name.isin(*EXTRA_COLUMNS)).drop(
        "display_yn"
    )


def _is_after_watermark(between_marks: bool) -> Column:
    return col("posted_date") > (
        greatest("low_mark", initial_watermark())
        if between_marks
        else initial_watermark()
    )


def _is_extractable() -> Column:
    return is_actual() & col("batch_name").isNotNull() & is_flag_set("enabled_flag")


def _build_layout() -> layouts.TextLayout:
    extras = enabled_extras()
    fields = [
        layouts.key_fields(),
        layouts.ledger_field(),
        layouts.description_field(),
        *(
            layouts.field(name, format_date(name))
            for name in ("periodenddate", "postingdate", "documentdate")
        ),
        layouts.field("documentnumber"),
        *layouts.money_fields(10),
        layouts.field_list(extras.column_label, "extra_values"),
    ]
    sort_keys = [segment_sort_key(SEGMENT_SORT_DEPTH), "documentnumber", "je_line_num"]
    return layouts.TextLayout(
        "GLTRAN", fields, sort_keys, batch_file=True, trailing_tab=size(extras) == 0
    )


JOURNAL = Extract("GLTRAN", "GLTRANS", gl_transactions, JOURNAL_COLUMNS, _build_layout)
NONZERO_JOURNAL = Extract(
    "GLTRAN_nonzero",
    "GLTRANS",
    partial(gl_transactions, all_nonzero=True),
    JOURNAL_COLUMNS,
    _build_layout,
)
INCREMENTAL_JOURNAL = Extract(
    "GLTRAN_incremental",
    "GLTRANS",
    partial(gl_transactions, between_marks=True),
    (*JOURNAL_COLUMNS, "low_mark", "high_mark"),
    _build_layout,
    incremental=True,
)
