"""Tests for decimal arithmetic, using Python's exact decimal results as the reference."""

import random
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql.functions import lit

from closebook.functions import money

DECIMAL_CONTEXT = Context(prec=100, rounding=ROUND_HALF_UP)


def round_half_up(value, scale):
    return value.quantize(Decimal(1).scaleb(-scale), context=DECIMAL_CONTEXT)


def random_decimal(rng, integer_digits, scale):
    bound = 10 ** rng.randint(1, integer_digits + scale)
    return Decimal(rng.randint(-bound, bound)).scaleb(-scale, DECIMAL_CONTEXT)


def test_translation_rounding_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    pairs = [
        (random_decimal(rng, 11, 13), random_decimal(rng, 4, 18)) for _ in range(2000)
    ]
    # Products just below, at and just above a rounding midpoint, where intermediate rounding would change the result.
    for rate in (
        "0.333333333333333333",
        "0.333333333333333334",
        "0.006666666666666667",
        "0.999999999999999999",
        "1",
    ):
        for amount in (
            "0.015",
            "0.0015",
            "0.005",
            "0.0005",
            "0.75",
            "2.25",
            "30000000000.015",
            "0",
        ):
            pairs += [
                (sign * Decimal(amount), rate_sign * Decimal(rate))
                for sign in (1, -1)
                for rate_sign in (1, -1)
            ]
    df = spark.createDataFrame(pairs, "amount decimal(29,13), rate decimal(28,18)")
    result_cols = money.translate("amount", "rate"), money.translate_balance(
        "amount", "rate", lit(False)
    )
    for amount, rate, rounded_once, rounded_twice in df.select(
        "*", *result_cols
    ).collect():
        product = DECIMAL_CONTEXT.multiply(amount, rate)
        assert (rounded_once, rounded_twice) == (
            round_half_up(product, 2),
            round_half_up(round_half_up(product, 3), 2),
        ), (amount, rate)


def test_balances_round_twice_unless_currencies_match(spark):
    amount = lit(Decimal("1.0046"))
    unit_rate = lit(1)
    result_df = spark.range(1).select(
        money.translate(amount, unit_rate),
        money.translate_balance(amount, unit_rate, lit(False)),
        money.translate_balance(amount, unit_rate, lit(True)),
        money.translate(amount, lit(None)),
    )
    assert tuple(result_df.first()) == (
        Decimal("1.00"),
        Decimal("1.01"),
        Decimal("1.00"),
        None,
    )


def test_reciprocals_round_once(spark):
    rng = random.Random(2)
    rates = [random_decimal(rng, 6, 18) for _ in range(2000)] + [
        Decimal(0),
        Decimal("1e-18"),
    ]
    df = spark.createDataFrame([(rate,) for rate in rates], "rate decimal(28,18)")
    for rate, inverse in df.select("rate", money.reciprocal("rate")).collect():
        assert inverse == (
            round_half_up(DECIMAL_CONTEXT.divide(1, rate), 18) if rate else None
        )


def test_extended_cost_preserves_full_precision(spark):
    rng = random.Random(3)
    pairs = [
        (random_decimal(rng, 8, 5), random_decimal(rng, 7, 8)) for _ in range(1000)
    ]
    df = spark.createDataFrame(pairs, "quantity decimal(28,5), cost decimal(24,8)")
    for quantity, cost, product in df.select(
        "*", money.extended_cost("quantity", "cost")
    ).collect():
        assert product == DECIMAL_CONTEXT.multiply(quantity, cost)


def test_difference_of_totals_preserves_eight_decimal_places(spark):
    left, right = (
        lit(Decimal(text)).cast(money.EXACT_TOTAL_TYPE)
        for text in ("5.00000002", "5.00000001")
    )
    assert spark.range(1).select(money.difference(left, right)).first()[0] == Decimal(
        "0.00000001"
    )
