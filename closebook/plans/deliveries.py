"""Jobs that send extracts to an API as JSON payloads, using a caller-supplied sender."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from closebook.extracts.common import Extract
from closebook.extracts.journal import INCREMENTAL_JOURNAL
from closebook.extracts.ledger import GL_BALANCES
from closebook.functions.dates import format_run_timestamp
from closebook.functions.filters import is_flag_set
from closebook.functions.money import coalesce_zero, total
from closebook.plans.destinations import API, API_OUTPUT
from closebook.plans.marks import WATERMARK_KEY, get_latest_watermarks, read_watermarks
from closebook.plans.publishing import DEFAULT_ATTEMPTS, deliver
from closebook.plans.run import CloseRun, start_run
from closebook.sinks.outbox import Sender, is_accepted
from closebook.sinks.payloads import PayloadSettings, client_id
from closebook.sources.books import Source
from closebook.workspace import materialize_in_memory, scratch_scope


def is_delivery_requested() -> Column:
    """Return a condition that is true for configs with the API output type."""
    return col("output_type") == API_OUTPUT


def summarize_deliveries(status: DataFrame) -> DataFrame:
    """Return payload counts, row counts and the latest response per config. Failures take precedence over successes."""
    response = struct(
        ~is_accepted(),
        "attempts",
        "completed_at",
        "response_code",
        "response_description",
    )
    return (
        status.groupBy("config_id")
        .agg(
            F.max(response).alias("latest"),
            count("*").alias("payload_count"),
            F.sum("row_count").alias("rows_audited"),
            total(when(is_accepted(), col("row_count")), "bigint").alias(
                "rows_delivered"
            ),
        )
        .select(
            "config_id",
            "latest.attempts",
            "latest.response_code",
            "latest.response_description",
            "latest.completed_at",
            "payload_count",
            "rows_audited",
            "rows_delivered",
        )
    )


def deliver_journals(
    spark: SparkSession,
    source: Source,
    output: str,
    sender: Sender,
    settings: PayloadSettings,
    attempts: int = 1,
) -> DataFrame:
    """Send each API config's new journal lines, and return its sent counts, response code and resulting watermark."""
    with scratch_scope(spark):
        run = _start_delivery(
            spark, source, output, INCREMENTAL_JOURNAL, "journal_api_delivery"
        )
        delivery_summary = summarize_deliveries(
            deliver(run, INCREMENTAL_JOURNAL, sender, settings, attempts)
        )
        watermarks = get_latest_watermarks(read_watermarks(spark, run.folder, API))
        results = run.valid_requests.join(delivery_summary, "config_id", "left").join(
            watermarks, WATERMARK_KEY, "left"
        )
        return materialize_in_memory(
            results.select(
                "config_id",
                client_id().alias("cid"),
                when(
                    is_flag_set("batch_id_flag"),
                    format_run_timestamp("run_ts").cast("bigint"),
                ).alias("bid"),
                coalesce_zero("rows_audited").alias("rows_sent"),
                coalesce_zero("payload_count").alias("payload_count"),
                "response_code",
                col("mark").alias("mark_after"),
            )
        )


def deliver_balances(
    spark: SparkSession,
    source: Source,
    output: str,
    sender: Sender,
    settings: PayloadSettings,
    attempts: int = DEFAULT_ATTEMPTS,
) -> DataFrame:
    """Send each API config's general-ledger balances, retrying failed payloads. Returns the latest response per config."""
    with scratch_scope(spark):
        run = _start_delivery(
            spark, source, output, GL_BALANCES, "balance_api_delivery"
        )
        return materialize_in_memory(
            summarize_deliveries(
                deliver(run, GL_BALANCES, sender, settings, attempts)
            ).drop("payload_count")
        )


def _start_delivery(
    spark: SparkSession, source: Source, output: str, extract: Extract, job: str
) -> CloseRun:
    run = start_run(
        spark,
        source,
        output,
        extract,
        job=job,
        where=is_delivery_requested(),
        publishes=True,
    )
    run.log_start([extract])
    return run
