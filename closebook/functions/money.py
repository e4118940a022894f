"""Exact decimal arithmetic on amounts and rates. All rounding is half away from zero.

Spark silently reduces the scale when a result type would exceed 38 digits of precision. The casts in this
module keep every intermediate type within that limit.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    raise_error,
    signum,
    try_divide,
    try_multiply,
    when,
)

from closebook.functions import ColumnOrName, as_column

CENTS_TYPE = "decimal(18,2)"
CENT_TOTAL_TYPE = "decimal(38,2)"
EXACT_TOTAL_TYPE = "decimal(38,8)"
RATE_TYPE = "decimal(37,18)"
UNROUNDED_TYPE = "decimal(32,13)"

# Spark error class for numeric overflow.
OUT_OF_RANGE_ERROR = "NUMERIC_VALUE_OUT_OF_RANGE"

LOCAL_SUFFIX = "_beq"
ENTERED_SUFFIX = ""


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def signed_amount(positive_side: ColumnOrName, negative_side: ColumnOrName) -> Column:
    """Return ``positive_side - negative_side`` for an entry, treating nulls as 0."""
    return coalesce_zero(positive_side) - coalesce_zero(negative_side)


def accounted_amount() -> Column:
    """Return a journal line's debit minus credit in the ledger currency."""
    return signed_amount("accounted_dr", "accounted_cr")


def entered_amount() -> Column:
    """Return a journal line's debit minus credit in the journal currency."""
    return signed_amount("entered_dr", "entered_cr")


def opening_balance(suffix: str = LOCAL_SUFFIX) -> Column:
    """Return the opening debit minus credit for ``LOCAL_SUFFIX`` or ``ENTERED_SUFFIX``, treating nulls as 0."""
    return signed_amount(f"begin_balance_dr{suffix}", f"begin_balance_cr{suffix}")


def period_activity(suffix: str = LOCAL_SUFFIX) -> Column:
    """Return a balance row's net debit minus credit for the period, treating nulls as 0."""
    return signed_amount(f"period_net_dr{suffix}", f"period_net_cr{suffix}")


def closing_balance(suffix: str = LOCAL_SUFFIX) -> Column:
    """Return the opening balance plus period activity, treating nulls as 0."""
    return opening_balance(suffix) + period_activity(suffix)


def strict_closing_balance(suffix: str = LOCAL_SUFFIX) -> Column:
    """Return the opening balance plus period activity, or null if any of the four amounts is null."""
    debit = col(f"begin_balance_dr{suffix}") + col(f"period_net_dr{suffix}")
    credit = col(f"begin_balance_cr{suffix}") + col(f"period_net_cr{suffix}")
    return debit - credit


def total(amount: ColumnOrName, result_type: str = EXACT_TOTAL_TYPE) -> Column:
    """Aggregate function: sum the amounts, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(result_type)


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Subtract one total from another, preserving all eight decimal places."""
    return as_column(left).cast("decimal(37,8)") - as_column(right).cast(
        "decimal(37,8)"
    )


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to two decimal places."""
    return as_column(amount).cast(CENTS_TYPE)


def overflows_cents_type(
    amount: ColumnOrName, rate: ColumnOrName | None = None, scale: int = 2
) -> Column:
    """Check whether an amount, or ``amount * rate`` rounded to ``scale``, overflows ``CENTS_TYPE``. Never raises."""
    value = as_column(amount)
    if rate is not None:
        value = F.round(
            try_multiply(
                value.try_cast(UNROUNDED_TYPE), as_column(rate).cast(RATE_TYPE)
            ),
            scale,
        )
    return as_column(amount).isNotNull() & value.try_cast(CENTS_TYPE).isNull()


def raise_on_overflow(result: Column, amount: ColumnOrName) -> Column:
    """Return ``result``, raising if it is null for a non-null ``amount``, as happens on overflow in non-ANSI mode."""
    return coalesce(
        result, when(as_column(amount).isNotNull(), raise_error(OUT_OF_RANGE_ERROR))
    )


def multiply_by_count(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Multiply a stored amount or quantity by an integer ``count``."""
    return as_column(amount) * as_column(count).cast("decimal(13,0)")


def extended_cost(quantity: ColumnOrName, unit_cost: ColumnOrName) -> Column:
    """Multiply quantity by unit cost, preserving all thirteen decimal places."""
    units = as_column(quantity).cast("decimal(28,5)")
    whole, fraction = _split_whole_and_fraction(as_column(unit_cost), 8)
    return ((units * whole).cast(UNROUNDED_TYPE) + units * fraction).cast(
        UNROUNDED_TYPE
    )


def reciprocal(rate: ColumnOrName) -> Column:
    """Return the inverse of a stored rate, rounded once to 18 decimal places, or null for a zero rate."""
    # A decimal(2,0) dividend gives the quotient a scale of exactly 18.
    return try_divide(
        lit(1).cast("decimal(2,0)"), as_column(rate).cast("decimal(28,18)")
    ).cast(RATE_TYPE)


def translate(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Convert an amount at an exchange rate, rounding once to two decimal places."""
    return round_to_cents(rounded_product(amount, rate, 2))


def translate_balance(
    amount: ColumnOrName, rate: ColumnOrName, same_currency: Column
) -> Column:
    """Convert a balance at an exchange rate, rounding to three decimal places and then two, so 1.0046 becomes 1.01."""
    return when(same_currency, round_to_cents(amount)).otherwise(
        round_to_cents(rounded_product(amount, rate, 3))
    )


def rounded_product(amount: ColumnOrName, rate: ColumnOrName, scale: int) -> Column:
    """Round the exact product of an amount and a rate to ``scale`` decimal places (at most five).

    The product has up to 31 decimal places, and Spark rounds it to six. This double rounding only matters when the
    intermediate value is a tie and the exact product is smaller in magnitude, so the exact residual is computed only
    for ties.
    """
    amount = as_column(amount).cast(UNROUNDED_TYPE)
    rate = as_column(rate).cast(RATE_TYPE)
    product = (amount * rate).cast("decimal(24,6)")
    rounded = F.round(product, scale)
    rounding_delta = rounded - product
    is_tie = F.abs(rounding_delta) == lit(Decimal(5).scaleb(-scale - 1))
    exact_is_smaller = signum(_product_residual(amount, rate, product)) == -signum(
        product
    )
    return when(is_tie & exact_is_smaller, product - rounding_delta).otherwise(rounded)


def _split_whole_and_fraction(value: Column, scale: int) -> tuple[Column, Column]:
    whole = value.cast("decimal(19,0)")
    return whole, (value - whole).cast(f"decimal({scale},{scale})")


def _product_residual(amount: Column, rate: Column, product: Column) -> Column:
    """Compute ``amount * rate - product`` exactly, using partial products that each fit in 38 digits."""
    amount_whole, amount_fraction = _split_whole_and_fraction(amount, 13)
    rate_whole, rate_fraction = _split_whole_and_fraction(rate, 18)
    residual = -product
    for partial_product in (
        amount_whole * rate_whole,
        amount_whole * rate_fraction,
        amount_fraction * rate_whole,
    ):
        residual = residual.cast(RATE_TYPE) + partial_product.cast(RATE_TYPE)
    return residual.cast("decimal(20,18)") + amount_fraction * rate_fraction
