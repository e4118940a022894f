"""Edge-case tests for the accounting controls."""

from datetime import date

from closebook.controls.continuity import rate_gaps
from closebook.controls.journal_checks import duplicate_journals, late_postings
from closebook.controls.reconciliations import ap_gl_reconciliation
from tests.ledger_data import (
    make_balance,
    header,
    line,
    make_payable,
    make_rate,
    values,
)


def test_late_postings_compare_only_against_strictly_earlier_arrivals(spark, books):
    timestamps = {
        1: ("2024-01-15 10:00", "2024-01-15 10:00"),
        2: ("2024-01-15 09:00", "2024-01-15 10:00"),
        3: ("2024-01-15 10:00", "2024-01-15 11:00"),
        4: ("2024-01-15 09:59", "2024-01-20 08:00"),
        5: ("2024-01-21 08:00", "2024-01-21 08:00"),
    }
    source = books(
        journal_headers=[
            header(header_id, posted_at, last_update_date=arrived_at)
            for header_id, (posted_at, arrived_at) in timestamps.items()
        ],
        journal_lines=[line(header_id) for header_id in timestamps],
    )
    assert values(late_postings(spark, source), "je_header_id", "seconds_behind") == [
        (3, 0),
        (4, 60),
    ]


def test_duplicate_detection_compares_nonzero_lines_as_multisets(spark, books):
    amounts = {
        1: [5, 5, -7],
        2: [-7, 0, 5, 5],
        3: [5, -7, -7],
        4: [5, 5, -7],
        5: [0],
        6: [0],
    }
    source = books(
        journal_headers=[
            header(header_id, reversed_je_header_id=1 if header_id == 4 else None)
            for header_id in amounts
        ],
        journal_lines=[
            line(header_id, *line_args)
            for header_id in amounts
            for line_args in enumerate(amounts[header_id])
        ],
    )
    assert values(
        duplicate_journals(spark, source),
        "je_header_id",
        "first_header_id",
        "line_count",
        "debit",
    ) == [
        (1, 1, 3, "10.00000000"),
        (2, 1, 3, "10.00000000"),
    ]


def test_ap_reconciliation_covers_closed_periods_before_and_after_entries(spark, books):
    source = books(
        ap_records=[
            make_payable(30, "2024-02-29 23:59:59"),
            make_payable(4, "2024-04-01"),
        ],
        gl_balances=[make_balance(-1), make_balance(-30, period_name="Mar-24")],
    )
    assert values(
        ap_gl_reconciliation(spark, source),
        "period_name",
        "subledger_amount",
        "gl_amount",
    ) == [
        ("Jan-24", "0.00000000", "1.00000000"),
        ("Mar-24", "30.00000000", "30.00000000"),
    ]


def test_invalid_rates_do_not_close_gaps(spark, books):
    quotes = [
        make_rate(1, "2024-01-01"),
        make_rate(1, "2024-01-05"),
        make_rate(0, "2024-01-07"),
        make_rate(1, "2024-01-10"),
    ]
    source = books(daily_rates=[*quotes, make_rate(None, "2024-01-20", pair="GBP/USD")])
    assert values(rate_gaps(spark, source), "gap_start", "gap_days", "still_open") == [
        (date(2024, 1, 6), 4, False),
        (date(2024, 1, 11), 10, True),
    ]
