"""Tests for close runs: the run log, watermarks, failure handling and resuming."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from closebook.extracts.ledger import GL_BALANCES
from closebook.extracts.payables import AP_BALANCES
from closebook.plans.catch_up import backfill_late_lines
from closebook.plans.close import (
    get_completed_totals,
    get_increment_totals,
    resume_extracts,
    run_all_extracts,
)
from closebook.plans.extract_jobs import (
    gl_balance_extract,
    gl_journal_extract,
    incremental_journal_extract,
)
from closebook.plans.marks import JournalWindow, read_watermarks
from closebook.plans.run import read_run_log, start_run
from closebook.workspace import get_shared_folder
from tests.ledger_data import (
    make_balance,
    config,
    with_failing_column,
    header,
    line,
    make_payable,
    make_rate,
    values,
)


def make_timestamp(time):
    return datetime.fromisoformat(f"2024-01-15 {time}")


def test_rerun_overwrites_with_empty_result_and_logs_every_config(spark, books, output):
    configs = [config("GLBAL", 1), config("GLBAL", 2, global_currency="XXX")]
    assert (
        gl_balance_extract(
            spark, books(extract_configs=configs, gl_balances=[make_balance(5)]), output
        ).count()
        == 1
    )
    assert (
        gl_balance_extract(spark, books(extract_configs=configs), output).count() == 0
    )
    assert values(
        read_run_log(spark, output),
        "run_no",
        "config_id",
        "status",
        "error_code",
        "record_count",
    ) == [
        (1, 1, "ok", None, 1),
        (1, 2, "error", "CONVERSION_RATE_NOT_FOUND", 0),
        (2, 1, "ok", None, 0),
        (2, 2, "error", "CONVERSION_RATE_NOT_FOUND", 0),
    ]
    assert values(spark.read.parquet(f"{output}/account_scope"), "config_id") == [1]


def test_runs_single_config_and_reports_no_data_for_empty_fx_extract(
    spark, books, output
):
    source = books(
        extract_configs=[config("GLBAL", 1), config("FX", 2, rate_type="Budget")],
        gl_balances=[make_balance(5)],
    )
    assert values(
        run_all_extracts(spark, source, output, config_id=2), "config_id", "error_code"
    ) == [(2, "NO_DATA")]
    assert not Path(output, "GLBALS").exists()


def test_resume_reruns_only_incomplete_configs(spark, books, output):
    configs = [config("GLBAL", 1), config("AP", 2)]
    source = books(
        extract_configs=configs,
        gl_balances=[make_balance(5)],
        ap_records=[make_payable(7)],
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        run_all_extracts(
            spark,
            with_failing_column(spark, source, "ap_records", "acctd_rounded_cr"),
            output,
        )
    assert values(read_run_log(spark, output), "config_id", "error_code") == [
        (1, None),
        (2, "EXTRACT_FAILED"),
    ]
    completed_files = set(Path(output, "GLBALS").rglob("*"))
    assert values(resume_extracts(spark, source, output), "config_id") == [2]
    assert resume_extracts(spark, source, output).count() == 0
    assert set(Path(output, "GLBALS").rglob("*")) == completed_files
    totals_df = get_completed_totals(spark, output, [GL_BALANCES, AP_BALANCES])
    assert values(totals_df, "config_id", "finished_in_run", "local_total") == [
        (1, 1, "5.00"),
        (2, 2, "7.00"),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_or_out_of_range_cutoff_fails_only_affected_config(
    spark, books, output, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    invalid_config = config(
        "AP", 5, fiscal_year=None, period_name=None, cutoff_days=999_999_999
    )
    cases = [
        (config_type, currency)
        for config_type in ("GLBAL", "GLTRANS")
        for currency in ("USD", "XAU")
    ]
    source = books(
        extract_configs=[
            invalid_config,
            *(
                config(config_type, i, global_currency=currency)
                for i, (config_type, currency) in enumerate(cases, 1)
            ),
        ],
        daily_rates=[make_rate("1.10"), make_rate(1_000_000, pair="EUR/XAU")],
        gl_balances=[make_balance(12_345_678_901)],
        journal_headers=[header(1)],
        journal_lines=[line(1, 1, 12_345_678_901), line(1, 2, 1)],
    )
    assert values(
        run_all_extracts(spark, source, output),
        "config_id",
        "error_code",
        "record_count",
    ) == [
        (1, None, 1),
        (2, "AMOUNT_OVERFLOW", 0),
        (3, None, 2),
        (4, "AMOUNT_OVERFLOW", 0),
        (5, "YEAR_NOT_FOUND", 0),
    ]
    assert values(
        spark.read.parquet(f"{output}/GLBALS/rows"), "config_id", "ccy1amt"
    ) == [(1, "13580246791.10")]
    assert values(read_watermarks(spark, output), "config_id") == [3]


def test_latest_attempt_determines_config_completion(spark, books, output):
    def read_totals():
        return values(
            get_completed_totals(spark, output, [AP_BALANCES]),
            "finished_in_run",
            "local_total",
        )

    initial_source, corrected_source = (
        books(extract_configs=[config("AP")], ap_records=[make_payable(amount)])
        for amount in (7, 9)
    )
    run_all_extracts(spark, initial_source, output)
    with pytest.raises(PySparkException, match="made-up failure"):
        run_all_extracts(
            spark,
            with_failing_column(
                spark, corrected_source, "ap_records", "acctd_rounded_cr"
            ),
            output,
        )
    assert read_totals() == []
    resume_extracts(spark, corrected_source, output)
    assert read_totals() == [(3, "9.00")]
    start_run(spark, corrected_source, output, AP_BALANCES).log_start([AP_BALANCES])
    assert read_totals() == []
    resume_extracts(spark, corrected_source, output)
    assert read_totals() == [(5, "9.00")]
    run_all_extracts(
        spark, books(extract_configs=[config("AP", global_currency=None)]), output
    )
    assert read_totals() == []


def test_stored_extract_cleans_up_scratch_tables(spark, books, output):
    source = books(extract_configs=[config("GLBAL")], gl_balances=[make_balance(5)])
    paths_before = set(Path(get_shared_folder(spark)).glob("closebook/*"))
    assert [gl_balance_extract(spark, source, output).count() for _ in range(2)] == [
        1,
        1,
    ]
    assert set(Path(get_shared_folder(spark)).glob("closebook/*")) == paths_before


def test_late_arriving_lines_are_backfilled_once_without_advancing_watermarks(
    spark, books, output
):
    def make_source(*times):
        return books(
            extract_configs=[config("GLTRANS", incremental_flag="Y")],
            journal_headers=[
                header(header_id, make_timestamp(time))
                for header_id, time in enumerate(times)
            ],
            journal_lines=[line(header_id) for header_id in range(len(times))],
        )

    incremental_journal_extract(spark, make_source("09:00"), output)
    incremental_journal_extract(spark, make_source("09:00", "11:00"), output)
    full_source = make_source("09:00", "11:00", "09:00", "09:01", "12:00")
    late_lines_df = backfill_late_lines(spark, full_source, output)
    assert backfill_late_lines(spark, full_source, output).count() == 0
    assert values(late_lines_df, "documentnumber", "missed_mark") == [
        (2, make_timestamp("09:00")),
        (3, make_timestamp("11:00")),
    ]
    assert values(
        incremental_journal_extract(spark, full_source, output), "documentnumber"
    ) == [4]


def test_incremental_runs_do_not_duplicate_or_lose_lines_after_failure(
    spark, books, output
):
    cutoff_config = config(
        "GLTRANS",
        incremental_flag="Y",
        fiscal_year=None,
        period_name=None,
        cutoff_days=5,
    )

    def make_source(*times):
        return books(
            extract_configs=[cutoff_config],
            journal_headers=[
                header(header_id, make_timestamp(time))
                for header_id, time in enumerate(times)
            ],
            journal_lines=[line(header_id) for header_id in range(len(times))],
        )

    initial_source = make_source("09:00", "10:00")
    updated_source = make_source("09:00", "10:00", "09:30", "10:00", "11:00")
    assert values(
        incremental_journal_extract(spark, initial_source, output), "documentnumber"
    ) == [0, 1]
    with pytest.raises(PySparkException, match="made-up failure"):
        incremental_journal_extract(
            spark,
            with_failing_column(spark, updated_source, "journal_lines", "accounted_dr"),
            output,
        )
    assert values(
        incremental_journal_extract(spark, updated_source, output), "documentnumber"
    ) == [4]
    assert incremental_journal_extract(spark, updated_source, output).count() == 0
    assert values(
        get_increment_totals(spark, output),
        "run_no",
        "low_mark",
        "high_mark",
        "line_count",
    ) == [
        (1, datetime(1900, 1, 1), make_timestamp("10:00"), 2),
        (2, make_timestamp("10:00"), make_timestamp("11:00"), 1),
        (3, make_timestamp("11:00"), make_timestamp("11:00"), 0),
    ]


def test_retry_overwrites_output_of_run_that_failed_before_watermark_commit(
    spark, books, output, monkeypatch
):
    def fail_commit(window):
        raise RuntimeError("made-up stop")

    configs = [config("GLTRANS", incremental_flag="Y")]
    source = books(
        extract_configs=configs, journal_headers=[header(1)], journal_lines=[line(1)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(JournalWindow, "commit", fail_commit)
        incremental_journal_extract(spark, source, output)
    incremental_journal_extract(spark, source, output)
    assert values(
        spark.read.parquet(f"{output}/GLTRAN_incremental/rows"),
        "run_no",
        "documentnumber",
    ) == [(1, 1)]


def test_full_run_ignores_watermark_and_advances_it_past_unextracted_journals(
    spark, books, output
):
    watermarks = [
        dict(
            fiscal_year=2024,
            period_name="Jan-24",
            last_extract_date=make_timestamp("09:30"),
        )
    ]
    source = books(
        extract_configs=[config("GLTRANS", incremental_flag="Y", marks=watermarks)],
        journal_headers=[
            header(1, make_timestamp("09:00")),
            header(2, make_timestamp("12:00"), actual_flag="B"),
        ],
        journal_lines=[line(1), line(2)],
    )
    assert values(gl_journal_extract(spark, source, output), "documentnumber") == [1]
    assert values(read_watermarks(spark, output), "high_mark") == [
        make_timestamp("12:00")
    ]
