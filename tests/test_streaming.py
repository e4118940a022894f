"""Tests for streaming queries that stop after each new input file and restart from their checkpoints."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from closebook.controls.receiver_totals import received_document_totals
from closebook.extracts.journal import JOURNAL
from closebook.extracts.payables import AP_BALANCES
from closebook.plans.run import start_run
from closebook.sinks.merged_table import MergedTable
from closebook.sinks.payloads import PayloadSettings
from closebook.streaming import journal_extract, journal_totals, payables, rates
from closebook.streaming.feeds import read_feed
from tests.ledger_data import (
    config,
    header,
    line,
    make_payable,
    make_rate,
    values,
    write_table,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes rows to a new file in a table's feed and returns the streaming DataFrame."""
    file_counter = count()

    def append_rows(table, *rows):
        write_table(tmp_path / table / f"{next(file_counter)}.parquet", table, rows)
        return read_feed(spark, str(tmp_path / table), table)

    return append_rows


@pytest.fixture
def with_replay(monkeypatch):
    """Return a function that fails a query between its next merge and the checkpoint commit, then restarts it."""
    original_merge = MergedTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise RuntimeError("made-up stop")

    def run_with_replay(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up stop"
        ):
            patch.setattr(MergedTable, "merge", merge_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_replay


def test_late_lines_are_extracted_once(spark, books, output, arrive):
    headers = [header(1, "2024-01-02"), header(2, "2024-01-30")]
    source = books(extract_configs=[config("GLTRANS")], journal_headers=headers)
    run = start_run(spark, source, output, JOURNAL)
    for lines in ([line(2), line(9)], [line(1), line(1, 2, account_id=99)]):
        journal_extract.start_journal_extract(
            run, arrive("journal_lines", *lines)
        ).awaitTermination()
    extracted_df = journal_extract.read_streamed_journal_rows(run)
    assert values(extracted_df, "documentnumber", "ccy1amt") == [
        (1, "11.00"),
        (2, "11.00"),
    ]


def test_rejected_batch_is_replayed_with_same_ids(spark, books, output, arrive):
    source = books(
        extract_configs=[config("GLTRANS", output_type="API")],
        journal_headers=[header(1)],
    )
    run = start_run(spark, source, output, JOURNAL)
    settings = PayloadSettings()

    def deliver(lines_df, status_code):
        query = journal_extract.start_journal_delivery(
            run, lines_df, lambda payload: (status_code, "made up"), settings
        )
        query.awaitTermination()

    stream_df = arrive("journal_lines", line(1, 1))
    with pytest.raises(StreamingQueryException, match="not accepted"):
        deliver(stream_df, 503)
    deliver(arrive("journal_lines", line(1, 2)), 200)
    outbox = journal_extract.get_stream_outbox(run)
    assert values(outbox.status(), "attempts", "response_code") == [(1, 200), (2, 200)]
    totals_df = received_document_totals(
        outbox.audit().select("config_id", "body"), settings
    )
    assert values(totals_df, "documentnumber", "line_count", "local_total") == [
        (1, 2, "20.00")
    ]


def test_totals_include_lines_arriving_before_or_after_header(
    spark, output, arrive, with_replay
):
    initial_streams = arrive("journal_headers", header(1)), arrive(
        "journal_lines", line(2, 1, 1), line(3), line(9)
    )
    journal_totals.start_journal_totals(*initial_streams, output).awaitTermination()
    headers_df = arrive("journal_headers", header(2), header(3, actual_flag="B"))
    lines_df = arrive(
        "journal_lines", line(1, 1, 2), line(2, 2, 4), line(2, 3, status="U")
    )
    with_replay(
        lambda: journal_totals.start_journal_totals(headers_df, lines_df, output)
    )
    totals_df = journal_totals.get_journal_totals_table(spark, output).read()
    assert values(totals_df, "je_source", "line_count", "debit") == [
        (None, 3, "7.00000000")
    ]


def test_old_unmatched_line_does_not_make_later_batches_scan_old_headers(
    spark, output, arrive
):
    initial_streams = arrive("journal_headers", header(2)), arrive(
        "journal_lines", line(1), line(2)
    )
    journal_totals.start_journal_totals(*initial_streams, output).awaitTermination()
    (old_headers_file,) = Path(output, "journal_totals", "headers").rglob("part-*")
    # Deliberately corrupt the file so that any attempt to read it fails.
    old_headers_file.write_bytes(b"unreadable")
    later_streams = arrive("journal_headers", header(1_000_000)), arrive(
        "journal_lines", line(1_000_000)
    )
    journal_totals.start_journal_totals(*later_streams, output).awaitTermination()
    assert values(
        journal_totals.get_journal_totals_table(spark, output).read(), "line_count"
    ) == [2]


def test_late_header_updates_daily_postings(spark, output, arrive, with_replay):
    initial_df = arrive(
        "journal_headers",
        header(1, "2024-01-02"),
        header(2, "2024-01-20"),
        header(3, None),
    )
    with_replay(lambda: journal_totals.start_daily_postings(initial_df, output))
    late_df = arrive(
        "journal_headers",
        header(4, "2024-01-02", last_update_date="2024-01-02 01:00:01"),
    )
    journal_totals.start_daily_postings(late_df, output).awaitTermination()
    daily_postings_df = journal_totals.get_daily_postings_table(spark, output).read()
    assert values(
        daily_postings_df,
        "posting_day",
        "journal_count",
        "late_count",
        "max_delay_seconds",
    ) == [
        (date(2024, 1, 2), 2, 1, 3601),
        (date(2024, 1, 20), 1, 0, 0),
    ]


def test_older_rate_does_not_overwrite_newer_rate(spark, output, arrive, with_replay):
    rates.start_current_rates(
        arrive("daily_rates", make_rate(2, "2024-01-20")), output
    ).awaitTermination()
    invalid_rates = (
        make_rate(0, "2024-01-21"),
        make_rate(None, "2024-01-22"),
        make_rate(1, pair="STAT/USD"),
    )
    stream_df = arrive(
        "daily_rates",
        make_rate(3, "2024-01-05"),
        make_rate(2, "2024-01-20"),
        *invalid_rates,
    )
    with_replay(lambda: rates.start_current_rates(stream_df, output))
    assert values(
        rates.get_current_rates_table(spark, output).read(), "conversion_date"
    ) == [date(2024, 1, 20)]
    assert rates.read_quarantined_rates(spark, output).count() == 3


def test_payables_round_after_aggregation_and_exclude_settled_balances(
    spark, books, output, arrive, with_replay
):
    run = start_run(spark, books(extract_configs=[config("AP")]), output, AP_BALANCES)
    initial_df = arrive(
        "ap_records", make_payable("0.004"), make_payable(5, trx_currency_code="CHF")
    )
    payables.start_payables_balances(run, initial_df).awaitTermination()
    later_df = arrive(
        "ap_records",
        make_payable("0.004", "2020-01-01"),
        make_payable(-5, trx_currency_code="CHF"),
    )
    with_replay(lambda: payables.start_payables_balances(run, later_df))
    assert values(
        payables.read_current_payables_balances(run), "ccy3", "ccy2amt", "entry_count"
    ) == [("EUR", "0.01", 2)]
