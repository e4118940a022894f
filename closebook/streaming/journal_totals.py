"""Streaming aggregates for the close: running totals of posted journals and daily posting counts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    pmod,
    shiftright,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from closebook.functions.dates import date_of, seconds_between
from closebook.functions.filters import is_actual, is_posted
from closebook.functions.money import total
from closebook.sinks.merged_table import MergedTable
from closebook.sinks.tables import partition_path, read_partitions
from closebook.streaming.feeds import create_stream_writer
from closebook.workspace import scratch_scope, stage, stage_with_metrics, staged_for_now

# A header is late if it became visible to readers more than this many seconds after it was posted.
LATE_AFTER_SECONDS = 3600

_SOURCE_KEY = ["ledger_id", "period_name", "je_source"]
_SUM_COLUMNS = ("line_count", "debit", "credit")
_SUMS_SCHEMA = "line_count bigint, debit decimal(38,8), credit decimal(38,8)"
_DAY_KEY = ["ledger_id", "posting_day"]
# Stored headers are distributed round-robin across this many partitions, in blocks of 2^16 consecutive IDs.
_HEADER_FOLDERS, _BLOCK_BITS = 1024, 16
_PENDING_BUCKETS = 8


def get_journal_totals_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the ``start_journal_totals`` table: line counts, debits and credits per ledger, period and source."""
    schema = f"ledger_id bigint, period_name string, je_source string, {_SUMS_SCHEMA}, last_posted timestamp_ntz"
    return MergedTable(spark, f"{output}/journal_totals/totals", schema, _SOURCE_KEY)


def start_journal_totals(
    headers: DataFrame, lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Join header and line streams, regardless of arrival order or delay, and aggregate the posted actual lines.

    A stream-stream join would keep every line in state indefinitely and send all lines of a bulk journal to one task.
    Instead, each batch's lines are pre-aggregated per journal, and only the sums still missing a header are buffered.
    """
    # Headers excluded from the totals are stored with a null posting time, so their lines do not stay pending.
    last_posted = when(is_actual(), col("posted_date")).alias("last_posted")
    header_rows = headers.select("je_header_id", *_SOURCE_KEY, last_posted)
    line_rows = lines.where(is_posted()).select(
        "je_header_id", lit(1), "accounted_dr", "accounted_cr"
    )
    combined_rows = header_rows.unionByName(
        line_rows.toDF("je_header_id", *_SUM_COLUMNS), allowMissingColumns=True
    )
    writer = create_stream_writer(combined_rows, f"{output}/journal_totals", interval)
    return writer.foreachBatch(partial(_merge_journal_batch, output)).start()


def _merge_journal_batch(output: str, batch: DataFrame, batch_no: int) -> None:
    """Join new lines to stored headers in their ID range and pending sums to new headers, then merge the results."""
    spark = batch.sparkSession
    folder = f"{output}/journal_totals"
    is_line = col("line_count").isNotNull()
    has_header = col("ledger_id").isNotNull()
    new_headers = batch.where(~is_line).drop(*_SUM_COLUMNS)
    partitioned_headers = new_headers.withColumns(
        {"block": _header_partition(), "batch": lit(batch_no)}
    )
    partitioned_headers.write.save(
        f"{folder}/headers",
        "parquet",
        "overwrite",
        ["block", "batch"],
        partitionOverwriteMode="dynamic",
    )
    schema = f"je_header_id bigint, {_SUMS_SCHEMA}"
    pending_table = MergedTable(
        spark, f"{folder}/waiting", schema, ["je_header_id"], _PENDING_BUCKETS
    )

    def merge_pending(stored: DataFrame, updates: DataFrame) -> DataFrame:
        unresolved = stored.join(updates.where(has_header), "je_header_id", "left_anti")
        return _aggregate_sums(
            unresolved.unionByName(updates.where(~has_header).select(*stored.columns)),
            "je_header_id",
        )

    with scratch_scope(spark):
        new_sums = _with_stored_headers(
            _aggregate_sums(batch.where(is_line), "je_header_id"),
            f"{folder}/headers",
            new_headers,
        )
        resolved_sums = (
            pending_table.read()
            .join(new_headers, "je_header_id")
            .withColumn("waited", lit(True))
        )
        journal_sums = stage(
            new_sums.withColumn("waited", lit(False)).unionByName(resolved_sums),
            "journal-sums",
        )
        # Merge the totals first, so that a replay after a failure can still read the pending sums it needs.
        batch_totals = _aggregate_by_source(
            journal_sums.where(col("last_posted").isNotNull())
        )
        totals_table = get_journal_totals_table(spark, output)
        totals_table.merge(
            batch_no,
            batch_totals,
            lambda stored, updates: _aggregate_by_source(stored.unionByName(updates)),
        )
        pending_table.merge(
            batch_no, journal_sums.where(col("waited") | ~has_header), merge_pending
        )


def _with_stored_headers(
    sums: DataFrame, path: str, template_df: DataFrame
) -> DataFrame:
    header_id = col("je_header_id")
    blocks = collect_set(_header_partition())
    sums, metrics = stage_with_metrics(
        sums, "line-sums", first=F.min(header_id), last=F.max(header_id), blocks=blocks
    )
    partition_paths = [
        partition_path(path, "block", block) for block in metrics["blocks"]
    ]
    headers = read_partitions(
        sums.sparkSession, path, partition_paths, template_df.schema
    ).select(*template_df.columns)
    return sums.join(
        headers.where(header_id.between(metrics["first"], metrics["last"])),
        "je_header_id",
        "left",
    )


def _header_partition() -> Column:
    return pmod(shiftright("je_header_id", _BLOCK_BITS), lit(_HEADER_FOLDERS))


def _aggregate_sums(df: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    aggs = {
        "line_count": F.sum("line_count"),
        "debit": total("debit"),
        "credit": total("credit"),
        **extra_aggs,
    }
    return df.groupBy(*keys).agg(*(expr.alias(name) for name, expr in aggs.items()))


def _aggregate_by_source(df: DataFrame) -> DataFrame:
    return _aggregate_sums(df, *_SOURCE_KEY, last_posted=F.max("last_posted"))


def get_daily_postings_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the ``start_daily_postings`` table: journal counts and delays per ledger and posting day."""
    schema = (
        "ledger_id bigint, posting_day date, journal_count bigint, late_count bigint, max_delay_seconds bigint, "
        "last_posted timestamp_ntz"
    )
    return MergedTable(spark, f"{output}/daily_postings/days", schema, _DAY_KEY)


def start_daily_postings(
    headers: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Count posted journals per ledger and day. A late-arriving header updates the stored row for its day.

    The state holds one row per ledger and day, and each batch emits only the days that it changed.
    """
    table = get_daily_postings_table(headers.sparkSession, output)
    delay = seconds_between("posted_date", "last_update_date")
    daily_stats = (
        headers.where(col("posted_date").isNotNull())
        .groupBy("ledger_id", date_of("posted_date").alias("posting_day"))
        .agg(
            count("*").alias("journal_count"),
            count_if(delay > LATE_AFTER_SECONDS).alias("late_count"),
            F.max(delay).alias("max_delay_seconds"),
            F.max("posted_date").alias("last_posted"),
        )
    )

    def upsert(batch: DataFrame, batch_no: int) -> None:
        # State is committed only if the batch is fully computed, so stage it even when a replay has nothing to merge.
        with staged_for_now(batch, "changed-days") as changed_days:
            table.merge(
                batch_no,
                changed_days,
                lambda stored, updates: stored.join(
                    updates, _DAY_KEY, "left_anti"
                ).unionByName(updates),
            )

    writer = create_stream_writer(daily_stats, f"{output}/daily_postings", interval)
    return writer.outputMode("update").foreachBatch(upsert).start()
