"""Control totals for downstream receivers, computed only from the delivered files and payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    get,
    size,
    split,
    substring_index,
    try_to_date,
    when,
)

from closebook.extracts.journal import INCREMENTAL_JOURNAL
from closebook.functions.dates import DATE_PATTERNS, FILE_DATE_MASK
from closebook.functions.money import CENT_TOTAL_TYPE, total
from closebook.functions.text import parse_amount
from closebook.plans.exports import export_text
from closebook.sinks.payloads import (
    PayloadSettings,
    decode_payloads,
    explode_payload_rows,
)
from closebook.sinks.tables import replace_partitions
from closebook.sinks.text_files import CHANNELS, MONEY_LABELS
from closebook.sources.books import Source
from closebook.workspace import resolve_output_folder, stage, staged_for_now

# Header labels that appear consecutively in every journal layout. They are matched as a sequence because a
# configured key or extra column may have the same name as any one of them.
_FIXED_LABELS = (
    "postingdate",
    "documentdate",
    "documentnumber",
    *MONEY_LABELS.split("\t"),
)
_TOTAL_COLUMNS = {
    "global_total": "ccy1amt",
    "local_total": "ccy2amt",
    "entered_total": "ccy3amt",
}
_FILE_KEY = ["config_id", "file_name"]


def journal_file_control_totals(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the journal files and compute ``file_control_totals`` from the written output."""
    output_folder = resolve_output_folder(spark, output)
    job_name = "journal_file_control_totals"
    lines = export_text(
        spark,
        source,
        output_folder,
        INCREMENTAL_JOURNAL,
        job=job_name,
        output_types=CHANNELS["file"],
    )
    quarantine_path = f"{output_folder}/{INCREMENTAL_JOURNAL.name}/unreadable_lines"
    return file_control_totals(lines.where(col("channel") == "file"), quarantine_path)


def file_control_totals(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Compute counts, posting date ranges and totals per journal file and currency from ``read_text_files`` output.

    Each file is parsed using its own header. A line is malformed if its field count differs from the header's or an
    amount is not numeric, e.g. after an overflow. Malformed lines are counted, excluded from the totals and written to
    ``quarantine_path``.
    """
    line_kind = col("line_kind")
    line = col("line")
    header = F.max(when(line_kind == "header", line))
    file_headers = stage(
        lines.where(line_kind != "data")
        .groupBy(*_FILE_KEY)
        .agg(
            _fixed_offset(header).alias("offset"),
            size(split(header, "\t")).alias("field_count"),
            F.max(when(line_kind == "batch", line)).alias("batch_id"),
        ),
        "file-headers",
    )
    with staged_for_now(
        _parse_lines(
            lines.where(line_kind == "data").join(file_headers, _FILE_KEY, "left")
        ),
        "file-records",
    ) as records:
        malformed_records = records.where(col("problem").isNotNull()).select(
            *_FILE_KEY, "problem", line
        )
        replace_partitions(
            malformed_records,
            quarantine_path,
            _FILE_KEY,
            file_headers.select(*_FILE_KEY),
        )
        return stage(_aggregate_file_totals(records), "file-totals")


def _aggregate_file_totals(records: DataFrame) -> DataFrame:
    is_valid = col("problem").isNull()
    return records.groupBy("file_name", "ccy3", "batch_id").agg(
        count("*").alias("record_count"),
        count_distinct("documentnumber").alias("document_count"),
        F.min("posted").alias("first_posting"),
        F.max("posted").alias("last_posting"),
        count("problem").alias("unreadable_count"),
        *(
            total(when(is_valid, col(label)), CENT_TOTAL_TYPE).alias(name)
            for name, label in _TOTAL_COLUMNS.items()
        ),
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the typed fields needed for the totals. Raw text is retained only for lines with a ``problem``."""
    fields = split("line", "\t")
    has_null_amount = (
        col("ccy1amt").isNull() | col("ccy2amt").isNull() | col("ccy3amt").isNull()
    )
    problem = when(col("fields").isNull(), "field_count").when(
        has_null_amount, "amount"
    )
    return (
        lines.withColumn("fields", when(size(fields) == col("field_count"), fields))
        .withColumns(
            {
                label: parse_amount(_fixed_field(label))
                for label in _TOTAL_COLUMNS.values()
            }
        )
        .select(
            *_FILE_KEY,
            "batch_id",
            *_TOTAL_COLUMNS.values(),
            *(_fixed_field(label).alias(label) for label in ("ccy3", "documentnumber")),
            try_to_date(
                _fixed_field("postingdate"), DATE_PATTERNS[FILE_DATE_MASK]
            ).alias("posted"),
            problem.alias("problem"),
            when(problem.isNotNull(), col("line")).alias("line"),
        )
    )


def received_document_totals(
    payloads: DataFrame, settings: PayloadSettings
) -> DataFrame:
    """Compute line counts and totals per config and journal from payloads (``config_id``, ``body``).

    Overflowed amounts are skipped.
    """
    rows = explode_payload_rows(decode_payloads(payloads, settings))
    return (
        rows.withColumn("offset", _fixed_offset(array_join("labels", "\t")))
        .groupBy(
            "config_id",
            _fixed_field("documentnumber").cast("bigint").alias("documentnumber"),
        )
        .agg(
            count("*").alias("line_count"),
            total(parse_amount(_fixed_field("ccy1amt")), CENT_TOTAL_TYPE).alias(
                "global_total"
            ),
            total(parse_amount(_fixed_field("ccy2amt")), CENT_TOTAL_TYPE).alias(
                "local_total"
            ),
        )
    )


def _fixed_offset(header: Column) -> Column:
    """Return the number of fields preceding ``_FIXED_LABELS`` in a tab-separated header."""
    return size(split(substring_index(header, "\t".join(_FIXED_LABELS), 1), "\t")) - 1


def _fixed_field(label: str) -> Column:
    return get("fields", col("offset") + _FIXED_LABELS.index(label))
