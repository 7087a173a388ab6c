"""Sums and ratios of counts. A ratio is null when its denominator is null or zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIFTEEN_DIGITS = 10**15


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def widen_to_decimal(count: Column) -> Column:
    """Cast a count to decimal to avoid 64-bit overflow in sums and products."""
    return count.cast("decimal(19,0)")


def ratio(numerator: Column, denominator: Column, per: int = 1) -> Column:
    """Return `per * numerator / denominator` as a double."""
    return F.try_divide(numerator.cast("double") * per, denominator.cast("double"))


def rounded_ratio(
    numerator: Column, denominator: Column, digits: int, per: int = 1
) -> Column:
    """Return the exact ratio, rounded half away from zero.

    Decimal division avoids floating-point error, so 100 * 23 / 160 reliably rounds to 14.38.
    """
    exact_ratio = F.try_divide(
        (numerator * per).cast("decimal(18,0)"), widen_to_decimal(denominator)
    )
    return F.round(exact_ratio, digits).cast("double")


def fraction_sort_key(numerator: Column, denominator: Column) -> list[Column]:
    """Return sort keys for fractions of counts that tie if and only if the fractions are equal.

    Doubles cannot distinguish close fractions of large counts. Unequal fractions with denominators of up
    to 15 digits differ within 30 decimal places, so long division to that precision orders them exactly.
    """
    divisor = F.nullif(denominator, F.lit(0))
    first_dividend = widen_to_decimal(numerator % divisor) * _FIFTEEN_DIGITS
    second_dividend = widen_to_decimal(first_dividend % divisor) * _FIFTEEN_DIGITS
    return [
        F.call_function("div", dividend, divisor)
        for dividend in (numerator, first_dividend, second_dividend)
    ]
