"""Tests for API delivery. All senders and their responses are stubbed."""

from datetime import datetime
from pathlib import Path

import pytest

from closebook.plans.close import run_all_extracts
from closebook.plans.deliveries import deliver_balances, deliver_journals
from closebook.plans.exports import journal_batch_file_export
from closebook.plans.extract_jobs import incremental_journal_extract
from closebook.plans.run import read_run_log
from closebook.sinks.outbox import NO_RESPONSE_CODE, Outbox
from closebook.sinks.payloads import PayloadSettings
from tests.ledger_data import make_balance, config, header, line, values


def test_watermark_advances_after_all_payloads_succeed_and_only_failures_are_resent(
    spark, books, output
):
    def reject_one_payload_once(payload):
        assert '"bid":20240203140506,' in payload["body"]
        return (
            (503, "busy")
            if '"2.00"' in payload["body"] and payload["attempt"] == 1
            else (200, "OK")
        )

    source = books(
        extract_configs=[
            config(
                "GLTRANS", output_type="API", incremental_flag="Y", batch_id_flag="Y"
            )
        ],
        journal_headers=[header(1)],
        journal_lines=[line(1, i, i) for i in (1, 2, 3)],
    )

    def run_delivery():
        result_df = deliver_journals(
            spark, source, output, reject_one_payload_once, PayloadSettings(max_rows=1)
        )
        return values(result_df, "payload_count", "response_code", "mark_after")

    posted_at = datetime(2024, 1, 15, 9)
    assert [run_delivery(), run_delivery(), run_delivery()] == [
        [(3, 503, None)],
        [(3, 200, posted_at)],
        [(0, None, posted_at)],
    ]
    outbox = Outbox(spark, f"{output}/GLTRAN_incremental/outbox")
    assert values(outbox.status(), "attempts") == [1, 1, 2]


def test_new_lines_are_batched_separately_from_rejected_payload(spark, books, output):
    def run_delivery(status_code, *headers):
        source = books(
            extract_configs=[
                config("GLTRANS", output_type="API", incremental_flag="Y")
            ],
            journal_headers=list(headers),
            journal_lines=[line(1), line(2), line(2, 2)],
        )
        result_df = deliver_journals(
            spark, source, output, lambda payload: (status_code, ""), PayloadSettings()
        )
        return values(result_df, "rows_sent", "mark_after")

    assert run_delivery(503, header(1)) == [(1, None)]
    assert run_delivery(200, header(1), header(2, "2024-01-16")) == [
        (3, datetime(2024, 1, 16))
    ]
    status_df = Outbox(spark, f"{output}/GLTRAN_incremental/outbox").status()
    assert values(status_df, "row_count", "attempts", "response_code") == [
        (1, 2, 200),
        (2, 1, 200),
    ]


def test_retries_stop_at_max_attempts_and_exceptions_count_as_failures(
    spark, books, output
):
    def sender(payload):
        if payload["config_id"] == 1:
            raise ConnectionError("x" * 3000)
        return (200, "OK") if payload["attempt"] == 2 else (500, "try again")

    configs = [config("GLBAL", config_id, output_type="API") for config_id in (1, 2)]
    source = books(extract_configs=configs, gl_balances=[make_balance(5)])
    result_df = deliver_balances(spark, source, output, sender, PayloadSettings())
    assert values(
        result_df,
        "config_id",
        "attempts",
        "response_code",
        "response_description",
        "rows_delivered",
    ) == [
        (1, 3, NO_RESPONSE_CODE, "ConnectionError: ".ljust(1900, "x"), 0),
        (2, 2, 200, "OK", 1),
    ]


def test_raises_when_encryption_is_enabled_without_key(spark, books, output):
    source = books(
        extract_configs=[config("GLBAL", output_type="API", encrypt_flag="Y")],
        gl_balances=[make_balance(5)],
    )
    with pytest.raises(ValueError, match="no key"):
        deliver_balances(
            spark, source, output, lambda payload: (200, "OK"), PayloadSettings()
        )


def test_storing_or_exporting_lines_does_not_mark_them_delivered(spark, books, output):
    def make_source(output_type):
        configs = [config("GLTRANS", output_type=output_type, incremental_flag="Y")]
        lines = [line(1, line_num) for line_num in (1, 2, 3)]
        return books(
            extract_configs=configs, journal_headers=[header(1)], journal_lines=lines
        )

    assert values(
        run_all_extracts(spark, make_source("API"), output), "record_count"
    ) == [3]
    assert (
        journal_batch_file_export(spark, make_source("S"), output)
        .where("line_kind = 'data'")
        .count()
        == 3
    )
    result_dfs = [
        deliver_journals(
            spark, make_source("API"), output, lambda _: (200, ""), PayloadSettings()
        )
        for _ in range(2)
    ]
    assert [values(result_df, "rows_sent") for result_df in result_dfs] == [[3], [0]]


def test_rejected_payload_stays_pending_when_other_watermarks_advance(
    spark, books, output
):
    def make_source(**overrides):
        configs = [
            config("GLTRANS", output_type="API", incremental_flag="Y", **overrides)
        ]
        return books(
            extract_configs=configs,
            journal_headers=[header(1)],
            journal_lines=[line(1)],
        )

    deliver_journals(
        spark, make_source(), output, lambda _: (503, ""), PayloadSettings()
    )
    advanced_watermarks = [
        dict(
            fiscal_year=2024,
            period_name="Jan-24",
            last_extract_date=datetime(2024, 2, 1),
        )
    ]
    later_source = make_source(run_ts="2024-02-09", marks=advanced_watermarks)
    incremental_journal_extract(spark, later_source, output)
    deliver_journals(
        spark, later_source, output, lambda _: (200, ""), PayloadSettings()
    )
    assert values(
        read_run_log(spark, output), "run_no", "job", "error_code", "record_count"
    ) == [
        (1, "journal_api_delivery", "DELIVERY_FAILED", 0),
        (2, "incremental_journal_extract", None, 0),
        (3, "journal_api_delivery", None, 1),
    ]


def test_rejected_payload_stays_pending_when_config_moves_to_next_period(
    spark, books, output
):
    for period, code in (("Jan-24", 503), ("Feb-24", 200)):
        configs = [config("GLTRANS", output_type="API", period_name=period)]
        source = books(
            extract_configs=configs,
            journal_headers=[header(1)],
            journal_lines=[line(1)],
        )
        result_df = deliver_journals(
            spark, source, output, lambda _, code=code: (code, ""), PayloadSettings()
        )
        assert values(result_df, "rows_sent", "response_code") == [(1, code)]


def test_delivery_reads_only_pending_run_date_partitions(spark, books, output):
    def run_delivery(run_ts):
        source = books(
            extract_configs=[config("GLBAL", output_type="API", run_ts=run_ts)],
            gl_balances=[make_balance(5)],
        )
        return values(
            deliver_balances(
                spark, source, output, lambda _: (200, ""), PayloadSettings()
            ),
            "rows_delivered",
        )

    assert run_delivery("2024-02-01") == [1]
    old_partition_files = list(
        Path(output).glob("GLBALS/outbox/*/run_date=2024-02-01/part-*")
    )
    for file in old_partition_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")
    assert len(old_partition_files) == 2 and run_delivery("2024-02-02") == [1]
