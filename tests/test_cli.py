"""Tests for the command-line interface."""

import pytest

from closebook.cli import main
from tests.ledger_data import make_balance, config, values


def test_help_lists_available_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert (
        "publish_close" in help_text
        and "rate_gaps" in help_text
        and "export_text" not in help_text
    )


def test_job_accepts_job_specific_options_and_saves_result(spark, books, output):
    source = books(gl_balances=[make_balance(i, i) for i in (1, 2, 3)])
    main(["top_balance_movements", source, "--top", "2", "--save", output])
    assert values(spark.read.parquet(output), "place", "code_combination_id") == [
        (1, 3),
        (2, 2),
    ]


def test_config_id_option_filters_configs(spark, books, capsys):
    source = books(
        extract_configs=[config("AP", 1), config("AP", 2, period_name="Feb-24")]
    )
    main(["resolve_periods", source, "--config-id", "2"])
    stdout = capsys.readouterr().out
    assert "Feb-24" in stdout and "Jan-24" not in stdout


def test_only_option_filters_by_ledger_and_period(spark, books, output):
    source = books(gl_balances=[make_balance(1), make_balance(2, period_name="Feb-24")])
    main(["gl_balance_backfill", source, "--only", "1:Feb-24", "--output", output])
    assert values(
        spark.read.parquet(f"{output}/company_balances/rows"), "period_name"
    ) == ["Feb-24"]
