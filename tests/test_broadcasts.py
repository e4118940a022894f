"""Tests that jobs broadcast only control data. Tables that grow with ledger volume use shuffle joins, regardless of file size."""

import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from closebook.extracts.journal import JOURNAL
from closebook.plans.catch_up import backfill_late_lines
from closebook.plans.close import resume_extracts, run_all_extracts
from closebook.plans.deliveries import deliver_journals
from closebook.plans.exports import (
    gl_balance_file_export,
    journal_batch_file_export,
    json_payload_export,
)
from closebook.plans.extract_jobs import incremental_journal_extract
from closebook.plans.publication import publish_close
from closebook.plans.run import read_run_log, start_run
from closebook.sinks.payloads import PayloadSettings
from closebook.streaming import journal_extract
from closebook.streaming.feeds import read_feed
from tests.ledger_data import (
    make_asset_records,
    make_balance,
    config,
    header,
    make_invoice_records,
    line,
    make_payable,
    make_stock_records,
    values,
    write_table,
)

HIGH_CARDINALITY_KEYS = {
    "code_combination_id",
    "concatenated_segments",
    "asset_cost_account_ccid",
    "reserve_account_ccid",
    "je_header_id",
    "documentnumber",
    "customer_trx_id",
    "asset_id",
    "inventory_item_id",
    "payload_id",
}


@pytest.fixture
def broadcast_keys(monkeypatch, capsys):
    """Return a function that finds the ``HIGH_CARDINALITY_KEYS`` used as broadcast join keys in any DataFrame the test wrote."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capturing_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    def get_broadcast_keys():
        for df in written_dfs:
            df.explain()
        broadcast_joins = re.findall(
            r"BroadcastHashJoin (\[.*?\], \[.*?\])", capsys.readouterr().out
        )
        assert broadcast_joins, "Control data should be broadcast."
        return HIGH_CARDINALITY_KEYS.intersection(
            re.findall(r"(\w+)#", " ".join(broadcast_joins))
        )

    monkeypatch.setattr(DataFrameWriter, "__init__", capturing_init)
    return get_broadcast_keys


def test_balance_export_shuffles_accounts(spark, books, output, broadcast_keys):
    source = books(extract_configs=[config("GLBAL")], gl_balances=[make_balance(5)])
    assert values(gl_balance_file_export(spark, source, output), "line_kind") == [
        "data",
        "header",
    ]
    assert not broadcast_keys()


def test_incremental_journal_extract_shuffles_headers_and_lines(
    spark, books, output, broadcast_keys
):
    configs = [config("GLTRANS", incremental_flag="Y")]
    source = books(
        extract_configs=configs, journal_headers=[header(1)], journal_lines=[line(1)]
    )
    assert values(
        incremental_journal_extract(spark, source, output), "documentnumber"
    ) == [1]
    assert not broadcast_keys()


def test_payload_export_shuffles_stock_costs_and_categories(
    spark, books, output, broadcast_keys
):
    configs = [config("INV", output_type="JSON", org_from=1, org_to=9)]
    source = books(extract_configs=configs, stock_records=make_stock_records([3], 2))
    assert values(json_payload_export(spark, source, output), "type") == ["INV"]
    assert not broadcast_keys()


def test_resumed_run_shuffles_invoices_and_instalments(
    spark, books, output, broadcast_keys
):
    source = books(
        extract_configs=[config("AR")],
        ar_records=make_invoice_records(1, [("REV", 50, 45)], ["2024-01-05"]),
    )
    assert values(resume_extracts(spark, source, output), "status", "record_count") == [
        ("ok", 1)
    ]
    assert not broadcast_keys()


def test_full_run_shuffles_asset_costs_and_classes(
    spark, books, output, broadcast_keys
):
    source = books(
        extract_configs=[config("FA")],
        asset_records=make_asset_records("CORP", [900], [1]),
    )
    assert values(
        run_all_extracts(spark, source, output), "status", "record_count"
    ) == [("ok", 1)]
    assert not broadcast_keys()


@pytest.fixture
def feed(spark, tmp_path):
    write_table(tmp_path / "feed" / "0.parquet", "journal_lines", [line(1)])
    return read_feed(spark, str(tmp_path / "feed"), "journal_lines")


def test_streaming_extract_shuffles_headers_and_accounts(
    spark, books, output, feed, broadcast_keys
):
    run = start_run(
        spark,
        books(extract_configs=[config("GLTRANS")], journal_headers=[header(1)]),
        output,
        JOURNAL,
    )
    journal_extract.start_journal_extract(run, feed).awaitTermination()
    assert values(
        journal_extract.read_streamed_journal_rows(run), "documentnumber"
    ) == [1]
    assert not broadcast_keys()


def test_jobs_sharing_run_log_shuffle_journals_and_accounts(
    spark, books, output, broadcast_keys
):
    configs = [config("GLTRANS", 1), config("GLTRANS", 2, output_type="API")]
    source = books(
        extract_configs=configs, journal_headers=[header(1)], journal_lines=[line(1)]
    )
    journal_batch_file_export(spark, source, output)
    # The API response is stubbed.
    deliver_journals(spark, source, output, lambda _: (200, "OK"), PayloadSettings())
    assert values(
        read_run_log(spark, output), "config_id", "status", "record_count"
    ) == [(1, "ok", 1), (2, "ok", 1)]
    assert not broadcast_keys()


def test_publish_close_shuffles_accounts_for_each_extract(
    spark, books, output, broadcast_keys
):
    configs = [config("GLBAL", 1, output_type="R"), config("AP", 2, output_type="R")]
    source = books(
        extract_configs=configs,
        gl_balances=[make_balance(5)],
        ap_records=[make_payable(7)],
    )
    assert values(publish_close(spark, source, output), "config_id", "local_total") == [
        (1, "5.00"),
        (2, "7.00"),
    ]
    assert not broadcast_keys()


def test_backfill_shuffles_delivered_lines(spark, books, output, broadcast_keys):
    def make_source(*header_ids):
        journals = dict(
            journal_headers=[*map(header, header_ids)],
            journal_lines=[*map(line, header_ids)],
        )
        return books(
            extract_configs=[config("GLTRANS", incremental_flag="Y")], **journals
        )

    incremental_journal_extract(spark, make_source(1), output)
    assert values(
        backfill_late_lines(spark, make_source(1, 2), output), "documentnumber"
    ) == [2]
    assert not broadcast_keys()


def test_streaming_delivery_shuffles_headers_and_accounts(
    spark, books, output, feed, broadcast_keys
):
    source = books(
        extract_configs=[config("GLTRANS", output_type="API")],
        journal_headers=[header(1)],
    )
    run = start_run(spark, source, output, JOURNAL)
    # The API response is stubbed.
    journal_extract.start_journal_delivery(
        run, feed, lambda _: (200, "OK"), PayloadSettings()
    ).awaitTermination()
    assert values(
        journal_extract.get_stream_outbox(run).status(), "row_count", "response_code"
    ) == [(1, 200)]
    assert not broadcast_keys()


@pytest.fixture
def accept_second_attempt():
    """Return a stub sender that responds with 503 on the first attempt and 200 on retries."""
    return lambda payload: (200, "OK") if payload["attempt"] > 1 else (503, "busy")


def test_retried_delivery_shuffles_responses(
    spark, books, output, accept_second_attempt, broadcast_keys
):
    configs = [config("GLTRANS", output_type="API")]
    source = books(
        extract_configs=configs, journal_headers=[header(1)], journal_lines=[line(1)]
    )
    deliver_journals(
        spark, source, output, accept_second_attempt, PayloadSettings(), attempts=2
    )
    assert values(read_run_log(spark, output), "status", "record_count") == [("ok", 1)]
    assert not broadcast_keys()


def test_replayed_batch_shuffles_stored_payloads(
    spark, books, output, feed, accept_second_attempt, broadcast_keys
):
    source = books(
        extract_configs=[config("GLTRANS", output_type="API")],
        journal_headers=[header(1)],
    )
    run = start_run(spark, source, output, JOURNAL)
    with pytest.raises(StreamingQueryException, match="not accepted"):
        journal_extract.start_journal_delivery(
            run, feed, accept_second_attempt, PayloadSettings()
        ).awaitTermination()
    journal_extract.start_journal_delivery(
        run, feed, accept_second_attempt, PayloadSettings()
    ).awaitTermination()
    assert values(
        journal_extract.get_stream_outbox(run).status(), "attempts", "response_code"
    ) == [(2, 200)]
    assert not broadcast_keys()
