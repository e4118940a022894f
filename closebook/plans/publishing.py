"""Publish an extract as text files, as JSON payload files, or through a sender.

Each publisher writes its output, commits its own journal watermarks, and then logs every config's outcome.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, when

from closebook.extracts.common import Extract, ExtractInputs, Written
from closebook.plans.destinations import API, JSON, TEXT
from closebook.plans.marks import open_window
from closebook.plans.run import CloseRun
from closebook.sinks.locations import Locations
from closebook.sinks.outbox import PAYLOAD_KEY, Outbox, Sender, is_accepted
from closebook.sinks.payloads import (
    PayloadIndex,
    PayloadSettings,
    build_payloads,
    client_id,
    payload_file_name,
    write_payload_files,
)
from closebook.sinks.text_files import write_text_files
from closebook.workspace import run_concurrently, staged_for_now

DEFAULT_ATTEMPTS = 3


def publish_text(
    run: CloseRun, extract: Extract, locations: Locations | None = None
) -> DataFrame:
    """Write tab-separated files and reports, and return their lines as read back from storage."""

    def write(inputs: ExtractInputs) -> tuple[DataFrame, DataFrame]:
        return write_text_files(
            *extract.rendered(inputs), run.path(extract.name, "text"), locations
        )

    (lines, counts), overflowed_ids = _write_replaceable_output(
        run, extract, TEXT, write
    )
    run.log_outcome(
        extract, counts, extract.text_layout.file_name(run.spark), overflowed_ids
    )
    return lines


def publish_payloads(
    run: CloseRun,
    extract: Extract,
    settings: PayloadSettings,
    locations: Locations | None = None,
) -> DataFrame:
    """Write JSON payload files, with an audit row per payload. Returns the payloads, read back and decoded."""
    folder = run.path(extract.name, "json")

    def write(inputs: ExtractInputs) -> tuple[DataFrame, PayloadIndex]:
        records, headers = extract.rendered(inputs)
        raw_payloads = build_payloads(
            records, headers, settings, rows_repeat=extract.text_layout.rows_repeat
        )
        with staged_for_now(
            raw_payloads, "payloads", ["config_id"] if locations else []
        ) as staged_payloads:
            index = PayloadIndex.of(staged_payloads)
            payloads = index.tell_apart(staged_payloads)
            decoded_payloads, _ = run_concurrently(
                run.spark,
                lambda: write_payload_files(
                    payloads, headers, f"{folder}/files", settings, locations
                ),
                lambda: Outbox(run.spark, folder, days=index.days).record(payloads),
            )
        return index.tell_apart(decoded_payloads), index

    (decoded_payloads, index), overflowed_ids = _write_replaceable_output(
        run, extract, JSON, write
    )
    counts = index.contents.groupBy("config_id").agg(F.sum("row_count").alias("count"))
    run.log_outcome(
        extract,
        counts,
        payload_file_name(extract.text_layout.file_name(run.spark)),
        overflowed_ids,
    )
    return decoded_payloads


def deliver(
    run: CloseRun,
    extract: Extract,
    sender: Sender,
    settings: PayloadSettings,
    max_attempts: int = 1,
) -> DataFrame:
    """Audit and send payloads, trying each up to ``max_attempts`` times. Returns their ``get_delivery_status`` rows.

    A journal request's watermark does not advance until all of its payloads are accepted. The next run resends pending
    payloads unchanged, along with its own. An incremental request does not batch their lines again, so the receiver
    never sees the same line under two IDs. Balances and rates are superseded by those of the next run.
    """
    outbox = get_outbox(run, extract)
    with run.logging_failure(extract):
        window = open_window(run, extract, API) if extract.incremental else None
        pending_payloads, overflowed_ids = extract.without_overflows(
            window.inputs if window else run.inputs(extract),
            lambda inputs: enqueue_payloads(outbox, extract, inputs, settings),
        )
        if window:
            window = window.without(overflowed_ids)
            pending_payloads = window.queue(pending_payloads)
        outbox = outbox.only(pending_payloads)
        outbox.send_until_accepted(sender, max_attempts)
        status = outbox.status()
        if window:
            failed_configs = (
                status.where(~is_accepted()).select("config_id").distinct().collect()
            )
            window.without([row.config_id for row in failed_configs]).commit()
    accepted_row_count = F.sum(when(is_accepted(), col("row_count")).otherwise(0))
    counts = status.groupBy("config_id").agg(
        accepted_row_count.alias("count"), bool_and(is_accepted()).alias("accepted")
    )
    run.log_outcome(
        extract,
        counts,
        client_id(),
        overflowed_ids,
        when(~col("accepted"), "DELIVERY_FAILED"),
    )
    return status


def get_outbox(run: CloseRun, extract: Extract) -> Outbox:
    """Return the outbox that stores an extract's outgoing payloads and their responses."""
    return Outbox(run.spark, run.path(extract.name, "outbox"))


def enqueue_payloads(
    outbox: Outbox,
    extract: Extract,
    inputs: ExtractInputs,
    settings: PayloadSettings,
    series: str = "",
) -> DataFrame:
    """Build the extract's payloads and add the new ones to the outbox. Returns the keys of all payloads built."""
    rows_repeat = extract.text_layout.rows_repeat
    raw_payloads = build_payloads(
        *extract.rendered(inputs),
        settings,
        series=series,
        with_batch_id=True,
        rows_repeat=rows_repeat,
    )
    with staged_for_now(raw_payloads, "payloads") as staged_payloads:
        index = PayloadIndex.of(staged_payloads)
        outbox.on(index.days).record(index.tell_apart(staged_payloads))
    return index.ids().select(*PAYLOAD_KEY)


def _write_replaceable_output(
    run: CloseRun,
    extract: Extract,
    destination: str,
    write: Callable[[ExtractInputs], Written],
) -> tuple[Written, list[int]]:
    """Write output that a rerun overwrites. Watermarks are committed only for configs whose output is complete."""
    with run.logging_failure(extract):
        if not extract.incremental:
            return extract.without_overflows(run.inputs(extract), write)
        window = open_window(run, extract, destination)
        result, overflowed_ids = extract.without_overflows(window.inputs, write)
        window.without(overflowed_ids).commit()
        return result, overflowed_ids
