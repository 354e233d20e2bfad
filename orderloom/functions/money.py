"""Exact sums and ratios of monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(38,2)"
CENT = Decimal("0.01")


def total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return zero_if_null(F.sum(amount))


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to ``MONEY_TYPE``."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero. Using ``/`` would convert to double."""
    return call_function("div", numerator, lit(denominator))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(
    numerator: Column, count: Column, scale: int, half_even: bool = False
) -> Column:
    """Divide an amount by a count, rounding once to ``scale`` decimal places. Return null if the count is zero.

    Spark's decimal division keeps as few as six places, so double rounding can round up quotients
    just below a half. Truncating to one extra digit with integer division avoids this.
    Ties round away from zero, or to the even digit if ``half_even`` is set.
    """
    scaled = numerator.cast(MONEY_TYPE) * 10 ** (scale + 1)
    divisor = nullif(count, lit(0))
    truncated = integer_divide(scaled, divisor) * lit(Decimal(1).scaleb(-scale - 1))
    if half_even:
        return when(scaled % divisor == 0, bround(truncated, scale)).otherwise(
            F.round(truncated, scale)
        )
    return F.round(truncated, scale)


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast decimal columns to double for consumers that expect floating-point numbers."""
    return df.withColumns({name: col(name).cast("double") for name in columns})
