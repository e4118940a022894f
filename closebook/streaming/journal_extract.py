"""Streaming journal extract. Checkpoints replace the high-water marks, so late-arriving lines are delivered too."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebook.extracts.common import ExtractInputs
from closebook.extracts.journal import JOURNAL
from closebook.operators.pruning import filter_to_key_range
from closebook.plans.publishing import enqueue_payloads
from closebook.plans.run import CloseRun
from closebook.sinks.outbox import Outbox, Sender
from closebook.sinks.payloads import PayloadSettings
from closebook.sinks.tables import read_table, replace_partitions
from closebook.streaming.feeds import create_stream_writer
from closebook.workspace import scratch_scope

_ROWS_FOLDER = "GLTRAN_stream"
_DELIVERY_FOLDER = "GLTRAN_stream_delivery"


class DeliveryError(RuntimeError):
    """Raised when the receiver does not accept every payload in a batch."""


def start_journal_extract(
    run: CloseRun, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append extract rows for incoming lines, partitioned by batch and config. A replay overwrites its own output."""

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        path = run.path(_ROWS_FOLDER, "rows", f"batch={batch_no}")
        replace_partitions(
            JOURNAL.rows(_build_batch_inputs(run, batch)), path, ["config_id"]
        )

    return (
        create_stream_writer(lines, run.path(_ROWS_FOLDER), interval)
        .foreachBatch(write_batch)
        .start()
    )


def read_streamed_journal_rows(run: CloseRun) -> DataFrame:
    """Read all rows written so far by ``start_journal_extract``."""
    schema = JOURNAL.rows(run.inputs(JOURNAL)).schema
    return read_table(run.spark, run.path(_ROWS_FOLDER, "rows"), schema).select(
        *JOURNAL.columns
    )


def start_journal_delivery(
    run: CloseRun,
    lines: DataFrame,
    sender: Sender,
    settings: PayloadSettings,
    interval: str | None = None,
    on_delivered: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Audit and send each batch's extract rows as payloads, then call ``on_delivered`` with the batch number.

    Delivery is at least once: a batch is committed only after the receiver accepts all of it, and a rejection fails the
    query. A batch replayed after a restart resends the same payloads with the same IDs, so the receiver can deduplicate.
    """

    def deliver_batch(batch: DataFrame, batch_no: int) -> None:
        outbox = get_stream_outbox(run, batch_no)
        with scratch_scope(run.spark):
            enqueued = enqueue_payloads(
                outbox,
                JOURNAL,
                _build_batch_inputs(run, batch),
                settings,
                series=f"batch {batch_no}",
            )
            if failed_count := outbox.only(enqueued).send(sender, resend_accepted=True):
                raise DeliveryError(
                    f"{failed_count} payloads of batch {batch_no} were not accepted."
                )
        if on_delivered:
            on_delivered(batch_no)

    return (
        create_stream_writer(lines, run.path(_DELIVERY_FOLDER), interval)
        .foreachBatch(deliver_batch)
        .start()
    )


def get_stream_outbox(run: CloseRun, batch_no: int | None = None) -> Outbox:
    """Return the outbox of ``start_journal_delivery`` payloads and responses, for one batch or for all batches."""
    return Outbox(run.spark, run.path(_DELIVERY_FOLDER, "outbox"), batch_no)


def _build_batch_inputs(run: CloseRun, lines: DataFrame) -> ExtractInputs:
    """Build the extract inputs for one batch, pruning the stored headers to the batch's header ID range."""
    headers = filter_to_key_range(run.books.journal_headers, lines, "je_header_id")
    return replace(
        run.inputs(JOURNAL),
        books=run.books.with_tables(journal_headers=headers, journal_lines=lines),
    )
