"""Tab-separated files and job reports.

Each output is a directory named after its file. Concatenating its part files in name order gives that file: the header,
the batch id if any, then the data lines. This lets a large extract be sorted and written in parallel, not by one task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    create_map,
    explode,
    lit,
    when,
)

from closebook.sinks.locations import FILE_KEY, Locations, write_to_locations
from closebook.sinks.tables import overwrite_and_read, read_table
from closebook.workspace import materialize_in_memory, staged_for_now

LINE_END = "\r\n"
# Output types that enable each channel: S is a file, R a report, X both.
CHANNELS = {"file": ("S", "X"), "report": ("R", "X")}
# Label sequences that identify a header line. Data lines never match, because they have amounts in between.
MONEY_LABELS = "ccy1\tccy1amt\tccy2\tccy2amt\tccy3\tccy3amt"
RATE_LABELS = "date\tfromcurrency\ttocurrency\texchangerate"

_OUTPUT_KEYS = ["channel", *FILE_KEY]
_HEADER, _BATCH, _DATA = range(3)


def uses_channel(channel: str) -> Column:
    """Return a predicate for configs whose output type enables ``channel``."""
    return col("output_type").isin(*CHANNELS[channel])


def write_text_files(
    records: DataFrame,
    headers: DataFrame,
    path: str,
    locations: Locations | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write each request's records to its channels, overwriting outputs with the same name.

    ``records`` and ``headers`` come from a ``TextLayout``. With ``locations``, only reports are written under ``path``.
    Returns the lines read back from storage and the record ``count`` per ``config_id``.
    """
    channels = array_compact(
        array(*(when(uses_channel(channel), channel) for channel in CHANNELS))
    )
    is_batch = col("section") == _BATCH
    line_suffix = when(col("trailing_tab") & ~is_batch, "\t").otherwise("")
    # A global sort reads its input twice, so render the lines once and stage them until they are written. The staged
    # row index is a tiebreaker, which lets the sort split even a large group of duplicate lines across partitions.
    rendered = records.select(
        "config_id", "order", array_join("fields", "\t").alias("line")
    )
    with staged_for_now(
        rendered, "lines", ["config_id"] if locations else []
    ) as staged_df:
        headers = materialize_in_memory(
            headers.join(staged_df.groupBy("config_id").count(), "config_id", "left")
        )
        outputs = headers.select(
            explode(channels).alias("channel"), "config_id", "file_name", "trailing_tab"
        )
        lines = (
            staged_df.withColumns(
                {"section": lit(_DATA), "position": col("_metadata.row_index")}
            )
            .unionByName(_build_leading_lines(headers), allowMissingColumns=True)
            .join(outputs, "config_id")
            .where(~is_batch | (col("channel") == "file"))
            .withColumn("line", concat("line", line_suffix))
        )
        written = _write_lines(lines, outputs.select(*_OUTPUT_KEYS), path, locations)
    return _classify_lines(written), headers.select("config_id", "count")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines written by ``write_text_files`` under ``path``, each with its ``line_kind``."""
    schema = "line string, channel string, config_id bigint, file_name string"
    return _classify_lines(read_table(spark, path, schema, "text", lineSep=LINE_END))


def _write_lines(
    lines: DataFrame, owned_df: DataFrame, path: str, locations: Locations | None
) -> DataFrame:
    if not locations:
        return overwrite_and_read(
            _sort_for_write(lines, _OUTPUT_KEYS),
            path,
            _OUTPUT_KEYS,
            owned_df,
            "text",
            lineSep=LINE_END,
        )
    is_file = col("channel") == "file"
    file_lines = _sort_for_write(lines.where(is_file), FILE_KEY)
    file_keys = owned_df.where(is_file).select(*FILE_KEY)
    written = write_to_locations(
        file_lines, file_keys, locations, lineSep=LINE_END
    ).withColumn("channel", lit("file"))
    return written.unionByName(
        _write_lines(lines.where(~is_file), owned_df.where(~is_file), path, None)
    )


def _sort_for_write(lines: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Sort the lines by the output's partition columns first, so that the writer does not sort them again."""
    return lines.orderBy(*partition_cols, "section", "order", "position").select(
        "line", *partition_cols
    )


def _build_leading_lines(headers: DataFrame) -> DataFrame:
    headers_to_write = headers.where(
        col("count").isNotNull() | col("header_when_empty")
    )
    lines = create_map(
        lit(_HEADER), array_join("labels", "\t"), lit(_BATCH), col("batch_id")
    )
    return headers_to_write.select(
        "config_id", explode(lines).alias("section", "line")
    ).where(col("line").isNotNull())


def _classify_lines(lines: DataFrame) -> DataFrame:
    line = col("line")
    is_header = line.contains(MONEY_LABELS) | line.startswith(RATE_LABELS)
    return lines.select(
        "config_id",
        "channel",
        when(col("channel") == "file", col("file_name")).alias("file_name"),
        when(is_header, "header")
        .when(line.contains("\t"), "data")
        .otherwise("batch")
        .alias("line_kind"),
        line,
    )
