"""Example-based tests for each extract, including intended behaviour that is easy to mistake for a bug."""

from closebook.extracts.assets import ASSET_BALANCES
from closebook.extracts.exchange_rates import FX_RATES, FX_RATES_WITHIN_TYPE
from closebook.extracts.inventory import INVENTORY_BALANCES
from closebook.extracts.journal import JOURNAL, NONZERO_JOURNAL
from closebook.extracts.ledger import GL_BALANCES, GL_LEAF_BALANCES
from closebook.extracts.payables import AP_BALANCES, AP_TRANSACTIONS
from closebook.extracts.receivables import AR_BALANCES, AR_INVOICE_BALANCES
from closebook.plans.extract_jobs import ap_open_balance_extract, preview_extract
from closebook.previews.journals import get_journal_extra_columns
from tests.ledger_data import (
    make_account,
    make_asset_records,
    make_balance,
    config,
    header,
    make_ledger,
    line,
    make_payable,
    make_rate,
    make_displayed_segment,
    make_segment_value,
    values,
)

AMOUNT_COLUMNS = ("ccy1amt", "ccy2amt", "ccy3amt")


def test_closing_balances_in_three_currencies(spark, books):
    local_amounts = dict(
        begin_balance_dr_beq=100,
        begin_balance_cr_beq=20,
        period_net_dr_beq=50,
        period_net_cr_beq=10,
    )
    entered_amounts = {
        name.removesuffix("_beq"): 2 * amount for name, amount in local_amounts.items()
    }
    balances = [
        make_balance(0, **local_amounts, **entered_amounts),
        make_balance(0, **local_amounts, **entered_amounts, currency_code="CHF"),
        make_balance(7, currency_code="GBP", begin_balance_cr_beq=None),
        make_balance(999, actual_flag="B"),
    ]
    overlapping_rules = [dict(rule_name="All"), dict(segment1_from="01")]
    source = books(
        extract_configs=[config("GLBAL", rules=overlapping_rules)], gl_balances=balances
    )
    assert values(
        preview_extract(spark, source, GL_BALANCES), "ccy3", *AMOUNT_COLUMNS
    ) == [
        ("CHF", "132.00", "120.00", "240.00"),
        ("EUR", "132.00", "120.00", "120.00"),
        ("GBP", None, None, "7.00"),
    ]


def test_balances_are_grouped_by_description_before_segment_cleaning(spark, books):
    accounts = [
        make_account(1, "01", "1000"),
        make_account(2, "01", "1010"),
        make_account(3, "01", "2000"),
        make_account(4, "001", "1000"),
    ]
    source = books(
        accounts=accounts,
        segment_values=[
            make_segment_value("1000", "Cash"),
            make_segment_value("1000", "Till"),
            make_segment_value("1010", "Cash"),
            make_segment_value("2000", "Loans"),
        ],
        extract_configs=[
            config("GLBAL", layout=[make_displayed_segment(1, rm_leadzero="Y")])
        ],
        gl_balances=[
            make_balance(2**account_id, account_id) for account_id in (1, 2, 3, 4)
        ],
    )
    assert values(
        preview_extract(spark, source, GL_BALANCES),
        "segments",
        "accountdescription",
        "ccy2amt",
    ) == [
        ("1", "Cash", "16.00"),
        ("1", "Cash", "6.00"),
        ("1", "Loans", "8.00"),
    ]


def test_leaf_in_multiple_value_sets_is_counted_once(spark, books):
    segment_values = [
        make_segment_value("01"),
        make_segment_value("01", value_set_name="COMPANIES", language_code="F"),
        make_segment_value("T", value_set_name="COMPANIES", summary_flag="Y"),
        make_segment_value("02", value_set_name="ELSEWHERE"),
    ]
    source = books(
        accounts=[
            make_account(account_id, company)
            for account_id, company in enumerate(["01", "T", "02", None])
        ],
        segment_values=segment_values,
        extract_configs=[config("GLBAL")],
        gl_balances=[make_balance(5, account_id) for account_id in range(4)],
    )
    assert values(
        preview_extract(spark, source, GL_LEAF_BALANCES), "segments", "ccy2amt"
    ) == [("01|", "5.00")]


def test_journal_and_nonzero_journal_extracts_apply_different_filters(spark, books):
    source = books(
        accounts=[
            make_account(1, "01", "1000"),
            make_account(2, "01", "1010", enabled_flag=None),
        ],
        extract_configs=[config("GLTRANS")],
        journal_headers=[
            header(1),
            header(2, actual_flag="B"),
            header(3, batch_name=None),
            header(4, None),
        ],
        journal_lines=[
            *(line(header_id) for header_id in (1, 2, 3, 4, 5)),
            line(1, 2, amount=0),
            line(1, 3, account_id=2),
            line(1, 4, status="U"),
        ],
    )
    key_columns = ("documentnumber", "je_line_num")
    assert values(preview_extract(spark, source, JOURNAL), *key_columns) == [
        (1, 1),
        (1, 2),
    ]
    assert values(preview_extract(spark, source, NONZERO_JOURNAL), *key_columns) == [
        (1, 1),
        (1, 3),
        (2, 1),
        (3, 1),
    ]


def test_extras_without_matching_text_column_are_empty_and_reported(
    spark, books, output
):
    column_names = [
        "l.description",
        "l.accounted_dr",
        "upper(h.journal_name)",
        None,
        "h.journal_name",
    ]
    extras = [
        dict(column_name=name, column_label="x", display_yn="Y")
        for name in column_names
    ]
    source = books(
        extract_configs=[config("GLTRANS", extras=extras)],
        journal_headers=[header(1)],
        journal_lines=[line(1, description=" a\tb ")],
    )
    assert values(get_journal_extra_columns(spark, source, output), "extra_values") == [
        " a\tb ||||Journal 1"
    ]
    assert (
        values(spark.read.parquet(f"{output}/GLTRAN/unknown_extras"), "column_name")
        == column_names[1:4]
    )


def test_payables_include_entire_last_day_and_drop_balances_with_any_zero_amount(
    spark, books
):
    entries = [
        make_payable(100, "2023-06-01"),
        make_payable(20, "2024-01-31 15:00:00"),
        make_payable(3, "2024-02-01"),
        make_payable(4, None),
        make_payable(5, source_application_id=222),
        make_payable(6, trx_currency_code="CHF", entered_rounded_cr=0),
        make_payable(7, trx_currency_code=None),
    ]
    source = books(extract_configs=[config("AP")], ap_records=entries)
    assert values(preview_extract(spark, source, AP_BALANCES), "ccy3", "ccy2amt") == [
        ("EUR", "120.00"),
        (None, "7.00"),
    ]
    assert values(preview_extract(spark, source, AP_TRANSACTIONS), "ccy2amt") == [
        "20.00",
        "6.00",
        "7.00",
    ]


def test_open_payables_require_exactly_one_definition(spark, books, output):
    ledger_sources = dict(
        definition_sources=["Payables"], subledger_sources=["Payables", "Assets"]
    )
    open_item = dict(
        record_type="OPEN_ITEM",
        acctd_rounded_rem_amount=8,
        entered_rounded_rem_amount=9,
    )
    source = books(
        ledgers=[
            make_ledger(definition_codes=["OWED"], **ledger_sources),
            make_ledger(ledger_id=2, definition_codes=["OLD", "NEW"]),
        ],
        extract_configs=[config("AP", 1), config("AP", 2, ledger_id=2)],
        ap_records=[
            make_payable(None, "2030-01-01", ledger_id=ledger_id, **open_item)
            for ledger_id in (1, 2)
        ],
    )
    balances_df = ap_open_balance_extract(spark, source, output)
    assert values(balances_df, "config_id", *AMOUNT_COLUMNS) == [
        (1, "8.80", "8.00", "9.00")
    ]
    assert values(
        spark.read.parquet(f"{output}/APBALS_open/not_ready"),
        "config_id",
        "definition_count",
    ) == [(2, 2)]


def test_ar_balances_count_per_instalment_and_invoice_balances_per_invoice(
    spark, books
):
    def make_instalment(gl_date, currency="USD", customer_id=1):
        schedule = dict(
            customer_id=customer_id, invoice_currency_code=currency, gl_date=gl_date
        )
        return dict(customer_trx_id=1, record_type="SCHEDULE") | schedule

    distribution = dict(
        code_combination_id=1, account_class="REV", amount=100, acctd_amount=110
    )
    records = [
        dict(customer_trx_id=1, record_type="DISTRIBUTION") | distribution,
        make_instalment("2024-01-05"),
        make_instalment("2024-01-31 00:00:00"),
        make_instalment("2024-01-31 15:00:00", "CHF"),
        make_instalment("2024-01-05", customer_id=None),
        make_instalment("1900-01-01"),
    ]
    source = books(
        extract_configs=[config("AR", 1), config("AR", 2, period_name="Feb-24")],
        ar_records=records,
    )
    columns = ("config_id", "ccy3", "ccy2amt", "ccy3amt")
    assert values(preview_extract(spark, source, AR_BALANCES), *columns) == [
        (1, "USD", "200.00", "220.00"),
        (2, "CHF", "100.00", "110.00"),
        (2, "USD", "200.00", "220.00"),
    ]
    assert values(preview_extract(spark, source, AR_INVOICE_BALANCES), *columns) == [
        (1, "USD", "110.00", "100.00"),
        (2, "CHF", "110.00", "100.00"),
    ]


def test_asset_cost_is_counted_per_distinct_account_and_deduplicated_across_books(
    spark, books
):
    source = books(
        accounts=[
            make_account(1, "01", "1000", "North"),
            make_account(2, "01", "1000", "South"),
        ],
        extract_configs=[
            config("FA", 1, book_type_code="A"),
            config("FA", 2),
            config("FA", 3, class_from=1001),
        ],
        asset_records=make_asset_records("A", [1000, 1000], [1, 2])
        + make_asset_records("B", [1000, 30], [1]),
    )
    assert values(
        preview_extract(spark, source, ASSET_BALANCES),
        "config_id",
        "accountdescription",
        "ccy2amt",
    ) == [
        (1, "Cash", "2000.00"),
        (2, "Cash", "2030.00"),
    ]


def test_inventory_is_valued_per_cost_type_and_category(spark, books):
    def make_record(record_type, **columns):
        return (
            dict(inventory_item_id=1, organization_id=5, record_type=record_type)
            | columns
        )

    receipt = dict(ledger_id=1, material_account=1, date_received="2024-01-02")
    records = [
        *(
            make_record("ONHAND", primary_transaction_quantity=quantity, **receipt)
            for quantity in (3, 4, None)
        ),
        make_record("COST", cost_type="Frozen", item_cost="2.5"),
        make_record("COST", cost_type="Average"),
        *(make_record("CATEGORY", category_set_id=set_id) for set_id in (1, 2, 2)),
    ]
    configs = [config("INV", 1, org_from=1, org_to=9), config("INV", 2, org_from=1)]
    balances_df = preview_extract(
        spark, books(extract_configs=configs, stock_records=records), INVENTORY_BALANCES
    )
    assert values(balances_df, "config_id", "costtype", "categoryset", "ccy2amt") == [
        (1, "Average", 1, "0.00"),
        (1, "Average", 2, "0.00"),
        (1, "Frozen", 1, "17.50"),
        (1, "Frozen", 2, "35.00"),
    ]


def test_fx_rates_include_inverses_and_are_superseded_by_newer_rates_of_other_types(
    spark, books
):
    rates = [
        make_rate("1.25", "2024-01-30", "Corporate"),
        make_rate("1.6", "2024-01-30", "Corporate", "GBP/USD"),
        make_rate("1.7", "2024-01-31", "Spot", "GBP/USD"),
        make_rate("0.000000004", "2024-01-30", "Corporate", "XAU/USD"),
        make_rate(1, "2024-01-30", "Corporate", "STAT/USD"),
    ]
    source = books(
        extract_configs=[config("FX", rate_type="Corporate")], daily_rates=rates
    )
    columns = ("fromcurrency", "tocurrency", "exchangerate")
    latest_rates = [
        ("EUR", "USD", "1.25000"),
        ("USD", "EUR", "0.80000"),
        ("XAU", "USD", "0.00000"),
    ]
    superseded_rates = [("GBP", "USD", "1.60000"), ("USD", "GBP", "0.62500")]
    assert values(preview_extract(spark, source, FX_RATES), *columns) == latest_rates
    assert values(
        preview_extract(spark, source, FX_RATES_WITHIN_TYPE), *columns
    ) == sorted(latest_rates + superseded_rates)
