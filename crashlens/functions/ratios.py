"""Ratios of counts, using exact arithmetic wherever a threshold or sort order depends on them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS_PER_STEP = 13


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)


def wide(count_col: str) -> Column:
    """Cast a count column to decimal so that the product of two counts cannot overflow."""
    return F.col(count_col).cast("decimal(18,0)")


def rounded_percent(numerator_col: str, denominator_col: str) -> Column:
    """Return the ratio as an integer percentage, rounded half up."""
    return F.call_function(
        "div",
        F.col(numerator_col) * 200 + F.col(denominator_col),
        F.col(denominator_col) * 2,
    )


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key for a non-negative fraction by long division to 52 decimal places.

    This distinguishes any two fractions with denominators up to 10**25, whereas doubles are only reliable up to 10**8.
    """
    digit_groups = []
    for _ in range(4):
        scaled = numerator * 10**_DIGITS_PER_STEP
        digit_groups.append(F.call_function("div", scaled, denominator))
        numerator = scaled % denominator
    return F.array(*digit_groups)
