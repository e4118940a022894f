"""Tests for reconciliations and reports, using datasets small enough to verify by hand."""

from datetime import date

from closebook.analysis.aging import ap_open_item_aging
from closebook.analysis.currency import (
    foreign_balance_revaluation,
    journal_daily_rate_translation,
)
from closebook.analysis.trial_balance import consolidated_trial_balance
from closebook.controls.completeness import journal_exclusion_reasons
from closebook.controls.reconciliations import (
    ar_gl_reconciliation,
    asset_gl_reconciliation,
    inventory_gl_reconciliation,
)
from closebook.plans.extract_jobs import ar_transaction_extract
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
    make_rate,
    make_stock_records,
    values,
)

COMPARISON_COLUMNS = ("period_name", "subledger_amount", "gl_amount", "difference")


def test_ar_transactions_are_assigned_to_period_of_first_instalment(spark, books):
    records = [
        *make_invoice_records(
            1,
            [("REV", 100, 90), ("TAX", None, "0.045"), ("REC", 100, 90)],
            ["2024-02-28", "2024-01-31 23:00"],
        ),
        *make_invoice_records(2, [("REV", 5, 5)], ["2023-12-31", "2024-01-15"]),
        *make_invoice_records(3, [("FREIGHT", -8, -7)], ["1900-01-01", "2024-01-01"]),
        *make_invoice_records(4, [("REV", 6, 6)], []),
    ]
    transactions_df = ar_transaction_extract(
        spark, books(extract_configs=[config("AR")], ar_records=records)
    )
    assert values(
        transactions_df,
        "documentnumber",
        "accountclass",
        "postingdate",
        "ccy1amt",
        "ccy2amt",
        "ccy3amt",
    ) == [
        (1, "REV", date(2024, 1, 31), "99.00", "90.00", "100.00"),
        (1, "TAX", date(2024, 1, 31), "0.05", "0.05", "0.00"),
        (3, "FREIGHT", date(2024, 1, 1), "-7.70", "-7.00", "-8.00"),
    ]
    assert set(values(transactions_df, "accountdescription", "customer", "ccy3")) == {
        ("Cash", 3, "CHF")
    }


def test_ar_reconciliation_counts_billed_amounts_once_against_period_credit_activity(
    spark, books
):
    records = make_invoice_records(
        1,
        [("REV", 100, 90), ("TAX", 10, 9), ("REC", 110, 99)],
        ["2024-01-31 23:00:00", "2024-02-28"],
    )
    balances = [
        make_balance(4, period_net_cr_beq=100),
        make_balance(-50, actual_flag="B"),
        make_balance(-1, period_name="Feb-24"),
    ]
    source = books(
        ar_records=records + make_invoice_records(2, [("REV", 5, 5)], ["2024-03-01"]),
        gl_balances=balances,
    )
    assert values(ar_gl_reconciliation(spark, source), *COMPARISON_COLUMNS) == [
        ("Jan-24", "99.00000000", "96.00000000", "3.00000000")
    ]


def test_asset_reconciliation_counts_each_asset_once_at_max_cost_per_closed_period(
    spark, books
):
    balances = [
        make_balance(100, begin_balance_dr_beq=800),
        make_balance(0, period_name="Feb-24", begin_balance_dr_beq=850),
    ]
    source = books(
        asset_records=make_asset_records("CORP", [700, 900], [1, 2]),
        gl_balances=balances,
    )
    assert values(asset_gl_reconciliation(spark, source), *COMPARISON_COLUMNS) == [
        ("Feb-24", "900.00000000", "850.00000000", "50.00000000"),
        ("Jan-24", "900.00000000", "900.00000000", "0.00000000"),
    ]


def test_inventory_reconciliation_values_cumulative_quantity_at_max_frozen_cost(
    spark, books
):
    uncosted_record = make_stock_records([7], None)[0] | dict(inventory_item_id=9)
    records = [
        *make_stock_records([3, "1.5"], "2.01", "2024-01-31 18:00:00"),
        *make_stock_records([-1], 1, "2024-02-01"),
        uncosted_record,
    ]
    source = books(
        stock_records=records,
        gl_balances=[make_balance(9), make_balance(7, 2, period_name="Feb-24")],
    )
    assert values(
        inventory_gl_reconciliation(spark, source), *COMPARISON_COLUMNS, "uncosted_rows"
    ) == [
        ("Feb-24", "7.04", "0.00", "7.04", 1),
        ("Jan-24", "9.05", "9.00", "0.05", 1),
    ]


def test_trial_balance_rolls_up_by_level_and_counts_untranslated_rows(spark, books):
    source = books(
        ledgers=[
            make_ledger(),
            make_ledger(ledger_id=2, currency_code="USD"),
            make_ledger(ledger_id=3, currency_code="XXX"),
        ],
        accounts=[
            make_account(1, "01", "1000"),
            make_account(2, "01", "2000", account_type="L"),
        ],
        gl_balances=[
            make_balance(100),
            make_balance(-40, 2),
            make_balance(-5, ledger_id=2),
            make_balance(9, ledger_id=3),
        ],
    )
    columns = (
        "level",
        "account_type",
        "ledger_id",
        "usd_debit",
        "usd_credit",
        "usd_net",
        "untranslated_rows",
    )
    assert values(consolidated_trial_balance(spark, source), *columns) == [
        ("ledger", "A", 1, "110.00", "0.00", "110.00", 0),
        ("ledger", "A", 2, "0.00", "5.00", "-5.00", 0),
        ("ledger", "A", 3, "0.00", "0.00", "0.00", 1),
        ("ledger", "L", 1, "0.00", "44.00", "-44.00", 0),
        ("month", None, None, "110.00", "49.00", "61.00", 1),
        ("type", "A", None, "110.00", "5.00", "105.00", 1),
        ("type", "L", None, "0.00", "44.00", "-44.00", 0),
    ]


def test_foreign_currency_assets_are_revalued_at_period_end_rate(spark, books):
    def make_foreign_balance(
        entered_amount, booked_amount, currency="CHF", account_id=1
    ):
        return make_balance(
            entered_amount,
            account_id,
            currency_code=currency,
            period_net_dr_beq=booked_amount,
        )

    source = books(
        accounts=[
            make_account(1, "01", "1000"),
            make_account(2, "01", "4000", account_type="R"),
        ],
        daily_rates=[
            make_rate("1.05", pair="CHF/EUR"),
            make_rate(2, "2024-02-01", pair="CHF/EUR"),
        ],
        gl_balances=[
            make_foreign_balance(60, 61),
            make_foreign_balance(40, 41),
            make_foreign_balance(8, 9, "GBP"),
            make_foreign_balance(1, 1, account_id=2),
            make_balance(3),
        ],
    )
    revalued_df = foreign_balance_revaluation(spark, source)
    assert values(
        revalued_df,
        "currency_code",
        "entered_balance",
        "booked_balance",
        "revalued_balance",
        "gain",
    ) == [
        ("CHF", "100.00", "102.00", "105.00", "3.00"),
        ("GBP", "8.00", "9.00", None, None),
    ]


def test_journal_lines_are_translated_individually_at_daily_rate(spark, books):
    source = books(
        daily_rates=[make_rate("1.10"), make_rate("1.25", "2024-01-10", "Spot")],
        journal_headers=[header(1), header(2, default_effective_date="2024-01-09")],
        journal_lines=[
            line(1, 1, "0.10"),
            line(1, 2, "0.10"),
            line(2, 1, 7),
            line(1, 3, 99, status="U"),
        ],
    )
    columns = (
        "line_count",
        "local_total",
        "unrated_lines",
        "usd_daily",
        "usd_closing",
        "difference",
    )
    assert values(journal_daily_rate_translation(spark, source), *columns) == [
        (3, "7.20000000", 1, "0.26", "0.22", "-0.04")
    ]


def test_each_line_in_period_gets_first_matching_exclusion_reason(spark, books):
    source = books(
        extract_configs=[config("GLTRANS", rules=[dict(segment1_to="01")])],
        accounts=[
            make_account(1, "01", "1000"),
            make_account(2, "02", "1", enabled_flag="N"),
            make_account(3, "02", "1000"),
        ],
        journal_headers=[
            header(1),
            header(2, None, actual_flag="B"),
            header(3, actual_flag="B", batch_name=None),
            header(4, batch_name=None),
            header(5, period_name="Feb-24"),
        ],
        journal_lines=[
            *(line(1, n, n, n) for n in (1, 2, 3, 4)),
            *(line(n, 1, 10 * n, 4) for n in (2, 3, 4, 5)),
        ],
    )
    reasons_df = journal_exclusion_reasons(spark, source)
    assert {
        row.reason: (row.line_count, row.debit) for row in reasons_df.collect()
    } == {
        "extracted": (1, 1),
        "disabled_account": (1, 2),
        "out_of_scope": (1, 3),
        "no_account": (1, 4),
        "not_posted": (1, 20),
        "not_actual": (1, 30),
        "no_batch": (1, 40),
    }


def test_open_items_are_bucketed_by_age_in_whole_days(spark, books):
    item_dates = [
        "2025-01-01",
        "2024-12-31 23:59:59",
        "2024-12-01",
        "2024-11-30 23:59:59",
        "2024-10-02",
        "2024-10-01",
        None,
    ]
    items = [
        make_open_item(2**i, 0, item_date, party_id=7)
        for i, item_date in enumerate(item_dates)
    ]
    aging_df = ap_open_item_aging(spark, books(ap_records=items))
    assert {
        row.bucket: (row.item_count, row.supplier_count, row.local_amount)
        for row in aging_df.collect()
    } == {
        "future": (1, 1, 1),
        "0-30": (2, 1, 6),
        "31-60": (1, 1, 8),
        "61-90": (1, 1, 16),
        "over 90": (1, 1, 32),
        "undated": (1, 1, 64),
    }
