"""Tests for the byte-exact output of tab-separated file exports."""

import random
from pathlib import Path

from closebook.controls.receiver_totals import file_control_totals
from closebook.extracts.layouts import INSTANCE_SETTING
from closebook.plans.exports import (
    ap_ar_file_export,
    ap_open_file_export,
    asset_file_export,
    fx_rate_file_export,
    gl_balance_file_export,
    inventory_file_export,
    journal_batch_file_export,
    subledger_transaction_file_export,
)
from closebook.plans.run import read_run_log
from closebook.sinks.text_files import read_text_files
from tests.ledger_data import (
    make_account,
    make_asset_records,
    make_balance,
    config,
    header,
    make_invoice_records,
    make_ledger,
    line,
    make_open_item,
    make_payable,
    make_displayed_segment,
    make_stock_records,
    make_segment_value,
    values,
)

MONEY_COLUMNS = ["ccy1", "ccy1amt", "ccy2", "ccy2amt", "ccy3", "ccy3amt"]
PERIOD = ["accountdescription", "fiscalyear", "period"]


def format_tsv(*rows):
    return "".join("\t".join(fields) + "\r\n" for fields in rows)


def format_money_fields(
    width, reporting_amount, local_amount, entered_currency, entered_amount
):
    return [
        "USD",
        reporting_amount.rjust(width),
        "EUR",
        local_amount.rjust(width),
        entered_currency,
        entered_amount.rjust(width),
    ]


def list_part_files(output, channel="file"):
    return sorted(Path(output).glob(f"*/text/channel={channel}/*/*/part-*"))


def read_channel_text(output, channel="file"):
    return b"".join(
        part_file.read_bytes() for part_file in list_part_files(output, channel)
    ).decode()


def test_gl_balance_export_writes_file_and_report(spark, books, output):
    source = books(
        segment_values=[make_segment_value("1000", 'Cash\t"é"\r\n')],
        extract_configs=[
            config("GLBAL", output_type="X", exclude_ledger="N", show_period_end="Y")
        ],
        gl_balances=[make_balance("-0.5", currency_code="CHF", period_net_cr=None)],
    )
    gl_balance_file_export(spark, source, output)
    columns = [
        "key1",
        "key2",
        "ledger",
        "accountdescription",
        "fiscalyear",
        "period",
        "periodenddate",
    ]
    columns += ["ccy1", "ccy1amt", "ccy2", "ccy2amt", "ccy3", "ccy3amt"]
    fields = ["01", "1000", "1", 'Cash "é"'.ljust(50), "2024", "01", "01/31/2024"]
    fields += ["USD", "-.55".rjust(18), "EUR", "-.50".rjust(18), "CHF", ""]
    assert (
        read_channel_text(output)
        == read_channel_text(output, "report")
        == "\t".join(columns) + "\r\n" + "\t".join(fields) + "\r\n"
    )
    assert (
        list_part_files(output)[0].parent.name
        == "file_name=GLBALS_MAIN_CLOSE_1_20240203140506.txt"
    )

    assert (
        gl_balance_file_export(
            spark, books(extract_configs=[config("GLBAL", output_type="X")]), output
        ).count()
        == 0
    )
    assert read_channel_text(output) == ""


def test_ap_open_export_writes_file_and_logs_not_ready_ledger(spark, books, output):
    ready_ledger = make_ledger(
        definition_codes=["AP_1"],
        definition_sources=["Payables"],
        subledger_sources=["Payables"],
    )
    configs = [
        config("AP", 1, exclude_ledger="N"),
        config("AP", 2, ledger_id=2),
        config("AP", 3, ledger_id=9),
    ]
    source = books(
        ledgers=[ready_ledger, make_ledger(ledger_id=2)],
        extract_configs=configs,
        ap_records=[
            make_open_item(100, 90),
            make_open_item("20.005", 18, "2030-01-01"),
            make_open_item(5, 5, ledger_id=2),
        ],
    )
    ap_open_file_export(spark, source, output)
    assert read_channel_text(output) == format_tsv(
        ["key1", "key2", "ledgerid", "ledgername", *PERIOD, *MONEY_COLUMNS],
        [
            "01",
            "1000",
            "1",
            "Main",
            "Cash".ljust(50),
            "2024",
            "01",
            *format_money_fields(18, "132.01", "120.01", "CHF", "108.00"),
        ],
    )
    assert values(
        read_run_log(spark, output),
        "config_id",
        "error_code",
        "record_count",
        "file_name",
    ) == [
        (1, None, 1, "APBALS_MAIN_CLOSE_1_20240203140506.txt"),
        (2, "NOT_READY", 0, None),
        (3, "PERIOD_END_DATE_NOT_FOUND", 0, None),
    ]
    assert values(
        spark.read.parquet(f"{output}/APBALS_open/not_ready"),
        "config_id",
        "definition_count",
    ) == [(2, 0)]


def test_ap_and_ar_exports_use_different_amount_widths(spark, books, output):
    source = books(
        extract_configs=[config("AP", 1), config("AR", 2)],
        ap_records=[
            make_payable(30, "2024-01-31 23:59:59"),
            make_payable(-10),
            make_payable(99, "2024-02-01"),
        ],
        ar_records=make_invoice_records(
            1,
            [("REV", 50, 45), ("REC", 50, 45)],
            ["2024-01-05", "2024-01-31", "2024-01-31 00:00:01"],
        ),
    )
    ap_ar_file_export(spark, source, output)
    columns = ["key1", "key2", *PERIOD, *MONEY_COLUMNS]
    common_fields = ["01", "1000", "Cash".ljust(50), "2024", "01"]
    assert read_channel_text(output) == format_tsv(
        columns,
        [*common_fields, *format_money_fields(18, "22.00", "20.00", "EUR", "20.00")],
        columns,
        [*common_fields, *format_money_fields(14, "110.00", "100.00", "CHF", "90.00")],
    )


def test_inventory_export_writes_expected_file(spark, books, output):
    source = books(
        extract_configs=[config("INV", org_from=1, org_to=9)],
        stock_records=make_stock_records([3, "1.5"], "2.01"),
    )
    inventory_file_export(spark, source, output)
    item_fields = dict(
        orgid="4",
        orgcode="M1",
        orgdescription="Mill",
        costtype="Frozen",
        categoryset="6",
        item="8",
    )
    assert read_channel_text(output) == format_tsv(
        ["key1", "key2", *item_fields, *PERIOD, *MONEY_COLUMNS],
        [
            "01",
            "1000",
            *item_fields.values(),
            "Cash".ljust(50),
            "2024",
            "1",
            *format_money_fields(17, "9.95", "9.05", "EUR", "9.05"),
        ],
    )


def test_journal_export_preserves_sort_order_across_part_files(
    spark, books, output, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    companies = ["02", "1", "10", "2", "B", "a", None]
    rng = random.Random(1)
    lines = [
        line(1, line_num, line_num, rng.randrange(len(companies)))
        for line_num in range(1, 301)
    ]
    source = books(
        accounts=[
            make_account(account_id, company, "1000")
            for account_id, company in enumerate(companies)
        ],
        extract_configs=[
            config(
                "GLTRANS",
                output_type="X",
                layout=[
                    make_displayed_segment(2),
                    make_displayed_segment(1, rm_leadzero="Y"),
                ],
            )
        ],
        journal_headers=[header(1)],
        journal_lines=lines,
    )
    journal_batch_file_export(spark, source, output)
    header_line, batch_id, *data_lines, trailing_text = read_channel_text(output).split(
        "\r\n"
    )
    assert len(list_part_files(output)) > 1
    assert (header_line[-8:], batch_id, trailing_text) == (
        "ccy3amt\t",
        "20240203140506",
        "",
    )
    sorted_lines = sorted(lines, key=lambda row: row["code_combination_id"])
    assert [float(text.split("\t")[-2]) for text in data_lines] == [
        row["je_line_num"] for row in sorted_lines
    ]
    assert read_channel_text(output, "report").split("\r\n") == [
        header_line,
        *data_lines,
        "",
    ]


def test_journal_export_is_idempotent_and_incremental(spark, books, output):
    def export_and_count(run_ts, headers):
        configs = [config("GLTRANS", incremental_flag="Y", run_ts=run_ts)]
        source = books(
            extract_configs=configs,
            journal_headers=headers,
            journal_lines=[line(1), line(2), line(2, 2)],
        )
        return (
            journal_batch_file_export(spark, source, output)
            .where("line_kind = 'data'")
            .count()
        )

    initial_headers = [header(1)]
    all_headers = [header(1), header(2, "2024-01-16")]
    assert [
        export_and_count("2024-02-01", initial_headers),
        export_and_count("2024-02-01", initial_headers),
        export_and_count("2024-02-02", all_headers),
    ] == [1, 1, 2]
    assert export_and_count("2024-02-01", all_headers) == 1
    assert (
        read_text_files(spark, f"{output}/GLTRAN_incremental/text")
        .where("line_kind = 'data'")
        .count()
        == 3
    )


def test_identical_lines_do_not_skew_part_files(spark, books, output, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    source = books(extract_configs=[config("AP")], ap_records=[make_payable(5)] * 400)
    subledger_transaction_file_export(spark, source, output)
    line_counts = [
        part_file.read_bytes().count(b"\n") for part_file in list_part_files(output)
    ]
    assert sum(line_counts) == 401 and max(line_counts) < 100


def test_asset_class_is_cleaned_when_configured(spark, books):
    cleaning_options = dict(class_rm_leadzero="Y", class_rm_special_char="Y")
    configs = [
        config("FA", 1, show_asset_class="Y"),
        config("FA", 2, show_asset_class="Y", **cleaning_options),
    ]
    source = books(
        extract_configs=configs,
        asset_records=make_asset_records("CORP", [5], [1], "0016-10"),
    )
    lines = values(
        asset_file_export(spark, source).where("line_kind = 'data'"),
        "config_id",
        "line",
    )
    assert [text.split("\t")[2] for _, text in lines] == ["0016-10", "1610"]


def test_fx_rate_export_writes_header_when_no_rates_match(spark, books, output):
    session = spark.newSession()
    session.conf.set(INSTANCE_SETTING, "test")
    lines_df = fx_rate_file_export(
        session, books(extract_configs=[config("FX", rate_type="Budget")]), output
    )
    assert values(lines_df, "file_name") == ["FXRATE_TEST_CLOSE_1_20240203140506.txt"]
    assert (
        read_channel_text(output)
        == "date\tfromcurrency\ttocurrency\texchangerate\ttypeid\r\n"
    )


def test_control_totals_quarantine_malformed_lines(spark, books, output):
    source = books(
        extract_configs=[
            config(
                "GLTRANS",
                layout=[
                    make_displayed_segment(1, "ccy3"),
                    make_displayed_segment(2, "documentnumber"),
                ],
            )
        ],
        journal_headers=[header(1)],
        journal_lines=[line(1, 1, "-0.5"), line(1, 2, 10**10), line(1, 3, 3)],
    )
    journal_batch_file_export(spark, source, output)
    # Add a deliberately truncated line to simulate a malformed record.
    (list_part_files(output)[0].parent / "part-99999.txt").write_bytes(b"01\t1000\r\n")
    totals_df = file_control_totals(
        read_text_files(spark, f"{output}/GLTRAN_incremental/text"),
        f"{output}/unreadable",
    )
    assert values(
        totals_df,
        "ccy3",
        "record_count",
        "document_count",
        "unreadable_count",
        "local_total",
    ) == [
        ("EUR", 3, 1, 1, "2.50"),
        (None, 1, 0, 1, "0.00"),
    ]
    assert values(spark.read.parquet(f"{output}/unreadable"), "problem") == [
        "amount",
        "field_count",
    ]
