"""Tests for fixed-width formatting, text cleaning and date functions."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import lit

from closebook.functions import dates, text
from closebook.previews.requests import get_fx_effective_dates
from tests.ledger_data import config, values


def evaluate_column_function(spark, function, cases):
    """Apply a column function to each key of ``cases`` and return a dict mapping each key to its result."""
    return dict(
        zip(
            cases,
            spark.range(1).select(*(function(lit(case)) for case in cases)).first(),
        )
    )


def test_amounts_are_right_aligned_without_leading_zero(spark):
    expected = {
        Decimal("-12.5"): "  -12.50",
        Decimal("0.5"): "     .50",
        Decimal("-0.5"): "    -.50",
        Decimal("-0.004"): "     .00",
        Decimal("10"): "   10.00",
        Decimal("12.345"): "   12.35",
        Decimal("-9999.994"): "-9999.99",
        Decimal("9999.995"): "########",
        None: None,
    }
    assert (
        evaluate_column_function(
            spark, lambda amount: text.format_amount(amount, 4), expected
        )
        == expected
    )


def test_parses_formatted_amounts(spark):
    expected = {
        "    -.50": Decimal("-0.50"),
        "   12.35": Decimal("12.35"),
        "########": None,
        "": None,
    }
    assert evaluate_column_function(spark, text.parse_amount, expected) == expected


def test_clean_key_strips_leading_zeros_before_removing_special_characters(spark):
    expected = {
        "000": "0",
        "0-012": "012",
        "00O'B_1 x": "O'B1 x",
        "é東٣²": "é東٣",
        "0\n": "",
        "100": "100",
    }
    assert (
        evaluate_column_function(
            spark, lambda key: text.clean_key(key, lit(True), lit(True)), expected
        )
        == expected
    )


def test_description_width_is_measured_in_code_points(spark):
    expected_padded = {"😀" * 60: "😀" * 50, "a\tb": "a\tb".ljust(50), None: None}
    expected_cleaned = {" R&D (東)": " RD 東".ljust(50), "#?!": None}
    assert (
        evaluate_column_function(spark, text.padded_description, expected_padded)
        == expected_padded
    )
    assert (
        evaluate_column_function(spark, text.cleaned_description, expected_cleaned)
        == expected_cleaned
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    before_gap, in_gap = (
        lit(timestamp).cast("timestamp_ntz")
        for timestamp in ("2024-03-10 01:30:00", "2024-03-10 02:30:05")
    )
    row = (
        spark.range(1)
        .select(
            dates.format_run_timestamp(in_gap),
            dates.seconds_between(before_gap, in_gap),
        )
        .first()
    )
    assert tuple(row) == ("20240310023005", 3605)


def test_fx_effective_dates_apply_date_mode_and_mask(spark, books):
    configs = [
        config("FX", 1, base_date="2024-03-31", date_mode="LAST", date_mask="MMDDYYYY"),
        config("FX", 2, base_date="2024-03-31", date_mode="FIRST", date_mask="YYYY"),
        config("FX", 3, date_mode="last", date_mask="MM/DD/YYYY"),
    ]
    effective_dates_df = get_fx_effective_dates(spark, books(extract_configs=configs))
    assert values(effective_dates_df, "config_id", "effective_date", "date_text") == [
        (1, date(2024, 2, 29), "02292024"),
        (2, date(2024, 3, 1), "01/03/2024"),
        (3, date(2024, 2, 3), "02/03/2024"),
    ]
