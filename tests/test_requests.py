"""Tests for resolving a request's period, exchange rates and account scope."""

from datetime import date

from closebook.previews.accounts import get_account_layout_keys, account_scope
from closebook.previews.rates import get_asof_rates
from closebook.previews.requests import validate_requests
from tests.ledger_data import (
    make_account,
    config,
    make_ledger,
    make_period,
    make_rate,
    make_displayed_segment,
    values,
)


def test_validation_resolves_period_or_reports_first_error(spark, books):
    adjustment_period = make_period(1) | dict(
        period_name="Adj-24", period_num=13, start_date=date(2024, 1, 31)
    )
    no_period = dict(fiscal_year=None, period_name=None)
    cases = [
        (config("GLBAL", **no_period, cutoff_days=4), "Jan-24", None),
        (config("GLBAL", **no_period, cutoff_days=3), None, "PERIOD_DETAILS_NOT_FOUND"),
        (config("AP", **no_period, cutoff_days=3), "Jan-24", None),
        (config("AP", **no_period, cutoff_days=400), None, "YEAR_NOT_FOUND"),
        (config("AR", fiscal_year=None), None, "PERIOD_DETAILS_NOT_FOUND"),
        (
            config("AR", fiscal_year=None, period_name="Mar-24", cutoff_days=3),
            "Mar-24",
            None,
        ),
        (
            config("FA", fiscal_year=2025, global_currency=None),
            None,
            "PERIOD_END_DATE_NOT_FOUND",
        ),
        (
            config("FA", period_name=None, cutoff_days=4),
            None,
            "PERIOD_END_DATE_NOT_FOUND",
        ),
        (config("INV", ledger_id=99), None, "PERIOD_END_DATE_NOT_FOUND"),
        (
            config("INV", ledger_id=2, global_currency=None),
            "Jan-24",
            "GLOBAL_CURRENCY_CODE_NOT_FOUND",
        ),
        (config("GLTRANS", ledger_id=2), "Jan-24", "LOCAL_CURRENCY_CODE_NOT_FOUND"),
        (
            config("GLTRANS", global_currency="eur"),
            "Jan-24",
            "CONVERSION_RATE_NOT_FOUND",
        ),
    ]
    source = books(
        ledgers=[
            make_ledger(periods=[make_period(1), adjustment_period, make_period(3)]),
            make_ledger(ledger_id=2, currency_code=None),
        ],
        extract_configs=[
            case[0] | dict(config_id=config_id) for config_id, case in enumerate(cases)
        ],
    )
    actual = values(
        validate_requests(spark, source), "config_id", "period_name", "error_code"
    )
    assert actual == [(config_id, *case[1:]) for config_id, case in enumerate(cases)]


def test_asof_rates_follow_tier_precedence(spark, books):
    rates = [
        make_rate("1.100000004", "2023-12-31"),
        make_rate("1.20", "2024-01-30", "Spot"),
        make_rate("1.30", "2024-02-29"),
        make_rate("1.50", "2024-01-02", "Spot", "GBP/USD"),
        make_rate("1.30", "2024-01-30", "Spot", "GBP/USD"),
        make_rate("1.31", "2024-01-30", "Corporate", "GBP/USD"),
        make_rate(100, "2024-01-30", "Spot", "USD/JPY"),
        make_rate(125, "2024-01-30", "Corporate", "USD/JPY"),
        make_rate(0, "2024-01-30", "Spot", "USD/INR"),
        make_rate(3, "2024-01-02", "Spot", "CHF/USD"),
        make_rate(None, "2024-01-30", "Spot", "CHF/USD"),
        make_rate(2, "2024-01-01", "Spot", "USD/CHF"),
    ]
    asof_rates_df = get_asof_rates(spark, books(daily_rates=rates * 2)).where(
        "to_currency = 'USD' AND as_of = '2024-01-31'"
    )
    assert values(asof_rates_df, "from_currency", "tier", "rate", "rate_date") == [
        ("CHF", 3, 0.5, date(2024, 1, 1)),
        ("EUR", 1, 1.1, date(2023, 12, 31)),
        ("GBP", 2, 1.31, date(2024, 1, 30)),
        ("INR", None, None, None),
        ("JPY", 3, 0.008, date(2024, 1, 30)),
    ]


def test_rules_compare_lexicographically_and_exclude_exact_tokens(spark, books):
    companies = ["10", "100", "2", "20", "200", None, "*", "10,20"]
    rules = [
        dict(segment1_from="10", segment1_to="20"),
        dict(segment1_exclude="10, 20,,0,100,2,200"),
        {},
    ]
    source = books(
        accounts=[
            make_account(account_id, company)
            for account_id, company in enumerate(companies)
        ],
        extract_configs=[
            config("GLBAL", rules=rules),
            config("GLBAL", 2, rules=[]),
            config("GLBAL", 3, rules=None),
        ],
    )
    scope_df = account_scope(spark, source)
    companies_by_rule = {}
    for config_id, rule_no, account_id in values(
        scope_df, "config_id", "rule_no", "code_combination_id"
    ):
        companies_by_rule.setdefault((config_id, rule_no), []).append(
            companies[account_id]
        )
    assert companies_by_rule == {
        (1, 1): ["10", "100", "2", "20", "10,20"],
        (1, 2): ["20", "*", "10,20"],
        (1, 3): ["10", "100", "2", "20", "200", None, "10,20"],
    }


def test_scope_refresh_can_clear_one_config_without_affecting_others(
    spark, books, output
):
    account_scope(
        spark, books(extract_configs=[config("GLBAL", 1), config("GLBAL", 2)]), output
    )
    assert (
        account_scope(
            spark, books(extract_configs=[config("GLBAL", 1, rules=[])]), output
        ).count()
        == 0
    )
    assert values(spark.read.parquet(f"{output}/account_scope"), "config_id") == [2]


def test_scope_matches_on_segment_combination_and_preserves_layout_order(spark, books):
    layout = [
        make_displayed_segment(2, rm_leadzero="Y"),
        dict(
            segment_name="SEGMENT10",
            segment_desc="0-x",
            segment_disp="Y",
            rm_leadzero="Y",
        ),
        make_displayed_segment(1, segment_disp="N"),
        make_displayed_segment(9),
    ]
    accounts = [
        make_account(1, "01", "007"),
        make_account(2, "01", "007", account_type="E"),
        make_account(3, "02", "1", account_type="E"),
    ]
    source = books(
        accounts=accounts,
        extract_configs=[config("GLBAL", layout=layout, balance_sheet_only="Y")],
    )
    assert values(
        get_account_layout_keys(spark, source),
        "code_combination_id",
        "labels",
        "segments",
    ) == [
        (1, "key2||key9", "7|0-x|"),
        (2, "key2||key9", "7|0-x|"),
    ]
