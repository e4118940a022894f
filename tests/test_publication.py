"""End-to-end tests for publishing the close, using stub senders and responses and a dummy encryption key."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from closebook.plans.destinations import API, JSON, TEXT
from closebook.plans.marks import read_watermarks
from closebook.plans.publication import publish_close
from closebook.plans.run import read_run_log
from closebook.sinks.payloads import PayloadSettings
from tests.ledger_data import (
    make_asset_records,
    make_balance,
    config,
    with_failing_column,
    header,
    make_invoice_records,
    line,
    make_payable,
    make_stock_records,
    values,
)

CHANNELS = {
    "S": ["file"],
    "R": ["report"],
    "X": ["file", "report"],
    "JSON": ["json"],
    "API": ["api"],
}
# Expected row count and ledger-currency total per extract type for the test data below.
EXPECTED_TOTALS = {
    "GLBAL": (2, "11.00"),
    "GLTRANS": (3, "30.00"),
    "AP": (1, "7.00"),
    "AR": (1, "50.00"),
    "FA": (1, "900.00"),
    "INV": (1, "6.00"),
    "FX": (2, "0.00"),
}
DIRECTORIES = [
    dict(directory_id=i, directory_path=path)
    for i, path in enumerate(["out", "out/month end/", "../up"])
]


def test_publishes_every_extract_type_to_every_channel(spark, books, output):
    cases = list(enumerate(product(EXPECTED_TOTALS, CHANNELS)))
    options = dict(org_from=1, org_to=9, show_asset_class="Y", incremental_flag="Y")
    configs = [
        config(
            config_type, i, output_type=output_type, encrypt_flag="NY"[i % 2], **options
        )
        for i, (config_type, output_type) in cases
    ]
    source = books(
        extract_configs=configs,
        config_outputs=[
            dict(
                config_id=i,
                output_location=DIRECTORIES[output_type == "X"]["directory_path"],
                class_rm_leadzero="Y",
            )
            for i, (_, output_type) in cases
        ],
        output_directories=DIRECTORIES,
        gl_balances=[make_balance(5), make_balance(6, currency_code="CHF")],
        journal_headers=[header(1)],
        journal_lines=[line(1, line_num) for line_num in (1, 2, 3)],
        ap_records=[make_payable(7)],
        ar_records=make_invoice_records(1, [("REV", 50, 45)], ["2024-01-05"]),
        asset_records=make_asset_records("CORP", [900], [1], "0016"),
        stock_records=make_stock_records([3], 2),
    )
    summary_df = publish_close(
        spark, source, output, PayloadSettings(key=bytes(32)), lambda _: (200, "OK")
    )
    assert values(
        summary_df, "config_id", "channel", "status", "record_count", "local_total"
    ) == [
        (i, channel, "ok", *EXPECTED_TOTALS[config_type])
        for i, (config_type, output_type) in cases
        for channel in CHANNELS[output_type]
    ]
    file_names = [
        path.name.removeprefix("file_name=")
        for path in Path(output, "out").rglob("file_name=*")
    ]
    assert (
        sorted(file_names) == values(summary_df.dropna(subset="file_name"), "file_name")
        and len(file_names) == 21
    )
    asset_files = Path(output, "out", "month end").glob("*/file_name=FABALS*/part-*")
    assert "\t16\t" in "".join(path.read_text() for path in asset_files)
    assert [
        values(read_watermarks(spark, output, destination), "config_id")
        for destination in (TEXT, JSON, API)
    ] == [[5, 6, 7], [8], [9]]


def test_failed_configs_are_logged_and_not_published(spark, books, output):
    output_types = ["X", "JSON", "API", "API", None, "S", "JSON", "S"]
    configs = [
        config("GLBAL", config_id, output_type=output_type)
        for config_id, output_type in enumerate(output_types)
    ]
    configs += [
        config("PAYROLL", 8),
        config("FX", 9, output_type="R", rate_type="Budget"),
    ]
    configs += [
        config("GLBAL", config_id, output_type=output_type, period_name="Feb-24")
        for config_id, output_type in ((10, "R"), (11, "API"))
    ]
    locations = {0: "out", 1: "out", 5: "Out", 7: "../up"}
    source = books(
        extract_configs=configs,
        config_outputs=[
            dict(config_id=config_id, output_location=location)
            for config_id, location in locations.items()
        ],
        output_directories=DIRECTORIES,
        gl_balances=[
            make_balance(5),
            make_balance(6, currency_code="CHF"),
            *[make_balance(9 * 10**15, period_name="Feb-24")] * 2,
        ],
    )
    with pytest.raises(ValueError, match="no sender"):
        publish_close(spark, source, output)
    publish_close(
        spark,
        source,
        output,
        sender=lambda payload: (200 if payload["config_id"] == 2 else 403, ""),
    )
    assert values(
        read_run_log(spark, output),
        "config_id",
        "error_code",
        "record_count",
        "file_name",
    ) == [
        (0, None, 2, "GLBALS_MAIN_CLOSE_0_20240203140506.txt"),
        (1, None, 2, "J_GLBALS_MAIN_CLOSE_1_20240203140506.txt"),
        (2, None, 2, None),
        (3, "DELIVERY_FAILED", 0, None),
        (4, None, 0, None),
        *((config_id, "NO_DIR", 0, None) for config_id in (5, 6, 7)),
        (8, "UNKNOWN_TYPE", 0, None),
        (9, "NO_DATA", 0, None),
        *((config_id, "AMOUNT_OVERFLOW", 0, None) for config_id in (10, 11)),
    ]
    assert sorted(path.name for path in Path(output, "out").glob("config_id=*")) == [
        "config_id=0",
        "config_id=1",
    ]


def test_extract_exception_is_logged_and_other_extracts_complete(spark, books, output):
    configs = [config("GLBAL", 1, output_type="R"), config("AP", 2, output_type="R")]
    source = books(
        extract_configs=configs,
        gl_balances=[make_balance(5)],
        ap_records=[make_payable(7)],
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        publish_close(
            spark,
            with_failing_column(spark, source, "ap_records", "acctd_rounded_cr"),
            output,
        )
    assert values(read_run_log(spark, output), "config_id", "error_code") == [
        (1, None),
        (2, "EXTRACT_FAILED"),
    ]
    assert values(
        publish_close(spark, source, output, config_id=2), "config_id", "local_total"
    ) == [(2, "7.00")]
