"""Tests for the analysis jobs: estimates against exact results, held-out classifier accuracy, and edge cases."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col

from closebook.analysis.asset_history import asset_cost_as_of
from closebook.analysis.currency import cross_rates
from closebook.analysis.expectations import (
    account_type_suggestion,
    balance_trend_forecast,
)
from closebook.analysis.sizing import (
    QUANTILES,
    approx_amount_quantiles,
    approx_journal_cardinality,
)
from tests.ledger_data import (
    make_account,
    make_balance,
    header,
    make_ledger,
    line,
    make_period,
    make_rate,
    values,
)

POSTED_LINES_JOIN = "journal_lines JOIN journal_headers USING (je_header_id)"


def test_cardinality_estimates_are_within_tolerance(spark, tables, duck):
    exact_counts = duck.execute(f"""
        SELECT ledger_id, period_name, count(*), count(DISTINCT code_combination_id), count(DISTINCT invoice_identifier)
        FROM {POSTED_LINES_JOIN} WHERE status = 'P' GROUP BY ledger_id, ROLLUP (period_name)
    """).fetchall()
    estimates = {
        tuple(row[:2]): row[2:]
        for row in approx_journal_cardinality(spark, tables).collect()
    }
    assert len(estimates) == len(exact_counts)
    for ledger_id, period_name, expected_line_count, *exact_distinct in exact_counts:
        line_count, *approx_distinct = estimates[ledger_id, period_name]
        assert line_count == expected_line_count
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.05, abs=2)


def test_invoice_estimate_is_zero_without_invoice_references(spark, books):
    estimates_df = approx_journal_cardinality(
        spark, books(journal_headers=[header(1)], journal_lines=[line(1)])
    )
    assert values(
        estimates_df, "period_name", "account_estimate", "invoice_estimate"
    ) == [("Jan-24", 1, 0), (None, 1, 0)]


def test_quantiles_are_observed_values_within_rank_tolerance(spark, tables, duck):
    groups = duck.execute(f"""
        SELECT ledger_id, account_type, list_sort(list(size))
        FROM (SELECT *, abs(coalesce(accounted_dr, 0) - coalesce(accounted_cr, 0)) AS size FROM {POSTED_LINES_JOIN})
        JOIN accounts USING (code_combination_id) WHERE status = 'P' AND actual_flag = 'A' AND size > 0 GROUP BY ALL
    """).fetchall()
    estimates = {
        tuple(row[:2]): row for row in approx_amount_quantiles(spark, tables).collect()
    }
    assert len(estimates) == len(groups)
    for ledger_id, account_type, amounts in groups:
        row, tolerance = estimates[ledger_id, account_type], 0.002 * len(amounts) + 1
        assert (row.line_count, row.max_amount) == (len(amounts), amounts[-1])
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision(spark, books):
    amounts = ["1.50000000", "12345678901.12345678", "98765432109.87654321"]
    source = books(
        accounts=[make_account(1, "01", account_type=None)],
        journal_headers=[header(1)],
        journal_lines=[
            line(1, line_num, amount) for line_num, amount in enumerate(amounts)
        ],
    )
    assert values(approx_amount_quantiles(spark, source), "p50", "p99") == [
        tuple(amounts[1:])
    ]


def test_suggestions_beat_majority_class_baseline_on_held_out_lines(
    spark, tables, duck
):
    ((majority_type, held_out_count),) = duck.execute("""
        SELECT mode(account_type), (SELECT count(*) FROM journal_lines) - count(*)
        FROM journal_lines JOIN accounts USING (code_combination_id)
        WHERE account_type IN ('A', 'L', 'O', 'R', 'E') AND creation_date < '2024-10-01'
    """).fetchall()
    rows = account_type_suggestion(spark, tables).collect()
    assert len(rows) == held_out_count and all(
        row.suggested_type and 0 <= row.confidence <= 1 for row in rows
    )
    labeled_rows = [row for row in rows if row.actual_type]
    gain = sum(
        (row.suggested_type == row.actual_type) - (row.actual_type == majority_type)
        for row in labeled_rows
    )
    assert len(labeled_rows) >= 500 and gain / len(labeled_rows) >= 0.15


def test_suggestions_come_only_from_training_lines(spark, books):
    source = books(
        accounts=[
            make_account(1, "01", account_type="R"),
            make_account(2, "02", account_type="A"),
        ],
        journal_lines=[
            line(1, 1, description="Sales"),
            line(1, 2, None, 2, creation_date=None, description="未知"),
        ],
    )
    columns = ("je_line_num", "suggested_type", "confidence")
    assert values(account_type_suggestion(spark, source), *columns) == [(2, "R", 1.0)]
    assert values(account_type_suggestion(spark, source, "2000-01-01"), *columns) == [
        (1, None, None),
        (2, None, None),
    ]


def test_forecast_detects_small_trend_in_large_balance_with_missing_period(
    spark, books
):
    balances = [
        make_balance(f"900000000000000.0{period_num}", period_num=period_num)
        for period_num in (1, 2, 4, 5)
    ]
    (row,) = balance_trend_forecast(
        spark, books(gl_balances=[*balances, make_balance(7, period_num=13)])
    ).collect()
    assert (row.period_count, row.slope, row.forecast) == (
        4,
        pytest.approx(0.01),
        pytest.approx(9e14),
    )


def test_cross_rates_use_shortest_path_and_break_ties_by_currency_code(spark, books):
    quotes = {
        "EUR/USD": 2,
        "GBP/USD": 3,
        "CHF/GBP": 5,
        "CHF/EUR": 7,
        "CHF/SEK": 4,
        "NOK/DKK": 1,
        "ZAR/USD": -1,
    }
    source = books(
        ledgers=[make_ledger(periods=[make_period(1)])],
        daily_rates=[make_rate(rate, pair=pair) for pair, rate in quotes.items()],
    )
    assert values(
        cross_rates(spark, source), "currency", "hops", "next_currency", "usd_rate"
    ) == [
        ("CHF", 2, "EUR", 14.0),
        ("EUR", 1, "USD", 2.0),
        ("GBP", 1, "USD", 3.0),
        ("SEK", 3, "CHF", 3.5),
    ]


def test_asset_cost_falls_back_to_older_version_when_newer_expires(spark, books):
    def make_version(cost, valid_from, valid_to=None):
        book_record = dict(
            asset_id=1,
            record_type="BOOK",
            book_type_code="CORP",
            ledger_id=1,
            original_cost=cost,
        )
        return book_record | dict(
            date_placed_in_service="2020-01-01",
            date_effective=valid_from,
            date_ineffective=valid_to,
        )

    source = books(
        asset_records=[
            make_version(100, "2020-01-01"),
            make_version(7, "2024-02-01", "2024-03-01"),
        ]
    )
    costs_df = asset_cost_as_of(spark, source).withColumn(
        "cost", col("total_cost").cast("int")
    )
    assert values(costs_df, "period_name", "cost", "overlap_count") == [
        ("Feb-24", 7, 1),
        ("Jan-24", 100, 0),
        ("Mar-24", 100, 0),
    ]
