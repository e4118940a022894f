"""Exact binomial tail probability as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    get,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

_LOG_FACTORIAL_TABLE_SIZE = 64


def binomial_p_value(failures: Column, trials: Column, failure_rate: float) -> Column:
    """Return the lower-tail p-value ``P(X <= failures)`` under ``failure_rate``, or 1 unless below the expected count.

    The p-value is at most a significance level if and only if the Clopper-Pearson upper bound at that level is at most
    ``failure_rate``. The sum covers the largest term and those below it, and is truncated after twelve standard
    deviations, where terms are negligible at double precision.
    """
    k, n = failures.cast("long"), trials.cast("long")
    log_binomial_coeff = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    largest_term = exp(
        log_binomial_coeff
        + k * math.log(failure_rate)
        + (n - k) * math.log1p(-failure_rate)
    )
    min_k = greatest(k - ceil(12 * sqrt(n * failure_rate)) - 50, lit(0))
    relative_sum = aggregate(
        sequence(min_k, k),
        lit(0.0),
        lambda acc, i: 1 + acc * i / (n - i + 1) * ((1 - failure_rate) / failure_rate),
    )
    return when(k < n * failure_rate, largest_term * relative_sum).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    """Compute ``log(n!)`` by table lookup for small ``n``, else by Stirling's series (accurate to double precision)."""
    lookup_table = lit(
        [math.lgamma(value + 1) for value in range(_LOG_FACTORIAL_TABLE_SIZE)]
    )
    x = greatest(n, lit(_LOG_FACTORIAL_TABLE_SIZE)).cast("double")
    stirling_approx = (
        (x + 0.5) * log(x)
        - x
        + math.log(2 * math.pi) / 2
        + (1 / 12 - (1 / 360 - 1 / 1260 / x**2) / x**2) / x
    )
    return when(
        n < _LOG_FACTORIAL_TABLE_SIZE, get(lookup_table, n.cast("int"))
    ).otherwise(stirling_approx)
