"""Previews of the individual parts of a journal extract: text fields, extra columns, sort order and next watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from closebook.extracts.journal import (
    JOURNAL,
    SEGMENT_SORT_DEPTH,
    get_extracted_lines,
    compute_high_water_marks,
    find_unknown_extras,
    with_extras,
)
from closebook.functions.dates import format_date
from closebook.functions.money import accounted_amount, entered_amount
from closebook.functions.segments import segment_sort_key
from closebook.functions.text import join_values, format_amount
from closebook.operators.ranking import rank_rows
from closebook.plans.run import start_run
from closebook.sinks.tables import replace_partitions
from closebook.sources.books import Source, open_books

_LINE_KEY = ("config_id", "documentnumber", "je_line_num")
_DATE_COLUMNS = {
    "mdy_slash": "MM/DD/YYYY",
    "mdy": "MMDDYYYY",
    "dmy_slash": "DD/MM/YYYY",
    "dmy": "DDMMYYYY",
}


def render_journal_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Render each journal line's signed amounts as fixed-width text, and its creation date in each date format."""
    return open_books(spark, source).journal_lines.select(
        "je_header_id",
        "je_line_num",
        format_amount(accounted_amount(), 10).alias("local_text"),
        format_amount(entered_amount(), 10).alias("entered_text"),
        *(
            format_date("creation_date", mask).alias(name)
            for name, mask in _DATE_COLUMNS.items()
        ),
    )


def get_journal_extra_columns(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return each extracted line's configured extra columns. Unrecognised ones are written to ``unknown_extras``."""
    run = start_run(spark, source, output, JOURNAL)
    inputs = run.inputs(JOURNAL)
    path = run.path(JOURNAL.name, "unknown_extras")
    replace_partitions(
        find_unknown_extras(inputs.requests),
        path,
        ["config_id"],
        inputs.requests.select("config_id"),
    )
    return with_extras(get_extracted_lines(inputs), inputs.requests).select(
        *_LINE_KEY,
        size("extras").alias("extra_count"),
        join_values("extras.column_label").alias("extra_labels"),
        join_values("extra_values").alias("extra_values"),
    )


def order_journal_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each config's extracted lines in delivery order, sorting by the visible segments among the first five."""
    inputs = start_run(spark, source, None, JOURNAL).inputs(JOURNAL)
    lines = get_extracted_lines(inputs).join(
        inputs.requests.select("config_id", "key_layout"), "config_id"
    )
    keyed_lines = lines.select(
        *_LINE_KEY, segment_sort_key(SEGMENT_SORT_DEPTH).alias("sort_key")
    )
    ranked_lines = rank_rows(
        keyed_lines, ["config_id"], "sort_key", ["documentnumber", "je_line_num"]
    )
    return ranked_lines.select(
        *_LINE_KEY, col("rank").alias("sort_rank"), col("row_no").alias("line_no")
    )


def get_posting_high_watermarks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest posting time in each journal config's scope, which a run would commit as its next watermark."""
    watermarks = compute_high_water_marks(
        start_run(spark, source, None, JOURNAL).inputs(JOURNAL)
    )
    return watermarks.select("config_id", "fiscalyear", "period_name", "high_mark")
